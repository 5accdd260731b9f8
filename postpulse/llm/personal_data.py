"""Personal data in texts: exact patterns, and keys, passwords, names and addresses found by labelers that vote."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.storage import stored

# Possessive quantifiers keep matching linear in very long texts. A match may
# start only where a run of its characters starts or the last match ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
CREDENTIAL = r"(?:\G|(?<![A-Za-z0-9+/_-]))(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{16,}+"
# A short value behind a colon or an equals sign.
PASSWORD = r"(?<=[:=]|[:=][ \"']|[:=] [\"'])[^\s\"'<>,;:=/]{5,15}+(?![^\s\"'<>,;])"
BEFORE_PASSWORD = r"[:=](?:[ \"']| [\"'])?[^\s\"'<>,;:=/]{5}"  # quick to search for; every text with a match of PASSWORD has it
# Two or three capitalised words; a house number with one to four of them.
NAME = r"(?=\p{Lu})(?<![\p{L}'-])\p{Lu}[\p{L}'-]++(?: \p{Lu}[\p{L}'-]++){1,2}"
ADDRESS = r"(?=[0-9])(?<![\p{L}0-9.,:/-])[0-9]{1,5}[A-Za-z]? \p{Lu}[\p{L}'-]++(?: \p{Lu}[\p{L}'-]++){0,3}"
CONTEXT = 24         # characters before a span that labelers see
ROUNDS = 50
SPANS = "array<struct<kind:string,start:int,end:int,match:string,before:string>>"
CREDENTIAL_WORDS = r"(?i)(token|secret|passw|pwd|api.?key|bearer|credential|private.?key)"
PASSWORD_WORDS = r"(?i)(passw|passcode|passphrase|pwd|secret|\bpin\b|login)[^:=]{0,8}[:=][ \"']*$"
NAME_WORDS = r"(?i)(\bname(?: is|:)|\bmr\.?|\bmrs\.?|\bms\.?|\bdr\.?|\bcontact:?|\bdear|regards,|sincerely,|\bi am|\bi'm|\bsigned:?) *$"
PLACE_WORDS = r"(?i)(\baddress(?: is|:)?|\blives? at|\bhome at|\bresid\w+ at|\bship(?:ped)? to:?|\bdeliver(?:ed)? to:?|\p{L},) *$"
# Common given names in English texts.
GIVEN_NAMES = """
Aaron Adam Alan Albert Alex Alexander Alice Amanda Amy Andrea Andrew Angela Anna Anne Anthony Arthur Barbara Benjamin Betty Brian
Carl Carol Caroline Catherine Charles Charlotte Christina Christine Christopher Daniel David Deborah Dennis Diana Donald Donna Dorothy
Edward Elizabeth Emily Emma Eric Eva Frank Gary George Grace Gregory Hannah Harold Heather Helen Henry Jack Jacob James Jane Janet Jason
Jennifer Jessica Joan John Jonathan Jose Joseph Joshua Juan Judith Julia Julie Justin Karen Katherine Kathleen Keith Kelly Kenneth Kevin
Laura Lauren Linda Lisa Louis Margaret Maria Marie Mark Martha Martin Mary Matthew Megan Melissa Michael Michelle Mohammed Nancy Nathan
Nicholas Nicole Olivia Pamela Patricia Patrick Paul Peter Philip Rachel Ralph Raymond Rebecca Richard Robert Roger Ronald Rose Ruth Ryan
Samuel Sandra Sara Sarah Scott Sharon Simon Sophia Stephanie Stephen Steven Susan Teresa Thomas Timothy Victoria Walter William Zachary
""".split()
# Words that end the name of a street, and words that names of places, firms and dates hold.
STREETS = r"\b(Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Dr|Boulevard|Blvd|Court|Ct|Place|Square|Terrace|Way|Close|Crescent|Highway)$"
NO_PERSON = (r"\b(The|This|New|North|South|East|West|United|Street|Avenue|Road|Lane|City|County|University|College|Park|River|Lake|Inc|Ltd|Corp|Company|"
             r"January|February|March|April|May|June|July|August|September|October|November|December|Monday|Tuesday|Wednesday|Thursday|Friday|Saturday|Sunday)\b")


def spans(text: str, kind: str, pattern: str, valid: Column | None = None) -> Column:
    """The pattern's matches in order: kind, start, end (code points, end exclusive), match, before."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def add(found: Column, piece: Column) -> Column:
        start = found["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), piece["match"].alias("match"), F.right(piece["gap"], F.lit(CONTEXT)).alias("before"))
        return F.struct(end.alias("at"), F.when(piece["match"].isNull(), found["spans"]).otherwise(F.concat(found["spans"], F.array(span))).alias("spans"))

    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")), add, lambda found: found["spans"])


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def base_spans(text: str) -> Column:
    """Emails, IP addresses, payment cards and phone numbers, by kind and then by start."""
    part_fits = lambda p: F.regexp_replace(p, "^0+", "").rlike("^([0-9]{0,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$")
    checks = {"email": (EMAIL, "@", lambda m: F.lit(True)),
              "ip": (IP, ".", lambda m: F.forall(F.split(m, r"\."), part_fits)),
              "card": (CARD, "", lambda m: F.length(digits(m)).between(13, 19) & F.call_function("luhn_check", digits(m))),
              "phone": (PHONE, "+", lambda m: F.length(digits(m)).between(9, 15))}

    def of(kind: str) -> Column:
        pattern, sign, fits = checks[kind]
        found = F.filter(spans(text, kind, pattern), lambda s: fits(s["match"]))
        return F.when(F.contains(text, F.lit(sign)), found).otherwise(F.array().cast(SPANS))

    return F.concat(*map(of, checks))


def credential_votes(match: Column, before: Column) -> dict[str, Column]:
    share = F.length(digits(match)) / F.length(match)
    return {"shape": F.when(match.rlike("^([0-9a-f]{32,}|[0-9A-F]{32,}|[A-Za-z0-9+/_-]{40,})$"), 1).when(match.rlike("[a-z]{8}"), -1).otherwise(0),
            "words": F.when(before.rlike(CREDENTIAL_WORDS), 1).otherwise(0),
            "context": F.when(before.rlike(r"[=:]\s*[\"']?$"), 1).otherwise(-1),
            "mixture": F.when(share.between(0.2, 0.85), 1).otherwise(-1)}


def credential_features(match: Column, before: Column) -> dict[str, Column]:
    return {"size": F.least(F.floor(F.length(match) / 8), F.lit(8)).cast("int"),
            "digits": F.floor(5 * F.length(digits(match)) / F.length(match)).cast("int"),
            "letters": F.when(match.rlike("^[0-9a-f]+$"), 1).when(match.rlike("^[0-9A-F]+$"), 2).when(match.rlike("[/_+-]"), 3).otherwise(0),
            "assigned": F.when(before.rlike(r"[=:]\s*[\"']?$"), 1).otherwise(0),
            "named": F.when(before.rlike(CREDENTIAL_WORDS), 1).otherwise(0)}


def password_votes(match: Column, before: Column) -> dict[str, Column]:
    return {"context": F.when(before.rlike(PASSWORD_WORDS), 1).otherwise(-1),
            "mixture": F.when(match.rlike(r"\p{L}") & match.rlike(r"[^\p{L}.]"), 1).otherwise(-1),
            "shape": F.when(match.rlike(r"^(\p{L}+|[0-9.]+)[.)]?$"), -1).otherwise(0)}


def name_votes(match: Column, before: Column) -> dict[str, Column]:
    return {"gazetteer": F.when(F.substring_index(match, " ", 1).isin(GIVEN_NAMES), 1).otherwise(-1),
            "context": F.when(before.rlike(NAME_WORDS), 1).otherwise(0),
            "shape": F.when(match.rlike(NO_PERSON), -1).otherwise(0)}


def address_votes(match: Column, before: Column) -> dict[str, Column]:
    return {"gazetteer": F.when(match.rlike(STREETS), 1).otherwise(-1),
            "context": F.when(before.rlike(PLACE_WORDS), 1).otherwise(0),
            "shape": F.when(match.rlike("^[0-9]+ [^ ]+$"), -1).otherwise(0)}


def with_size(votes: Callable[[Column, Column], dict[str, Column]]) -> Callable[[Column, Column], dict[str, Column]]:
    """Features of a short span: what the labelers look at, and its length."""
    return lambda match, before: votes(match, before) | {"size": F.least(F.floor(F.length(match) / 4), F.lit(8)).cast("int")}


# For each kind: the pattern of candidates, what each labeler says of one (1 it is personal data, -1 it is
# not, 0 no opinion), and what the final classifier sees. Votes and features have a few values only.
LEARNED = {"credential": (CREDENTIAL, credential_votes, credential_features),
           "password": (PASSWORD, password_votes, with_size(password_votes)),
           "name": (NAME, name_votes, with_size(name_votes)),
           "address": (ADDRESS, address_votes, with_size(address_votes))}


def label_model(patterns: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """The probability of a credential for each pattern of votes, by expectation-maximisation.

    Labelers are taken to err independently. How often each gives a vote for
    credentials and for others is estimated in turn with the probabilities,
    which start at the share of positive votes.
    """
    belief = {p: min(max((sum(v > 0 for v in p) + 0.5) / (len([v for v in p if v]) + 1), 0.05), 0.95) for p in patterns}
    for _ in range(ROUNDS):
        total = [1.0 + sum(n * (b if y else 1 - b) for (p, n), b in zip(patterns.items(), belief.values(), strict=True)) for y in (0, 1)]
        rates = {(k, v, y): (0.5 + sum(n * (belief[p] if y else 1 - belief[p]) for p, n in patterns.items() if p[k] == v)) / (total[y] + 0.5)
                 for k in range(len(next(iter(patterns), ()))) for v in (-1, 0, 1) for y in (0, 1)}
        for p in patterns:
            odds = log(total[1] / total[0]) + sum(log(rates[k, v, 1] / rates[k, v, 0]) for k, v in enumerate(p))
            belief[p] = 1 / (1 + exp(-max(min(odds, 30), -30)))
    return belief


def train_classifier(counts: list[tuple[tuple[int, ...], tuple[int, ...], int]]) -> tuple[float, list[dict[int, float]]]:
    """Prior log-odds, and for each feature the log-odds of its values, from (votes, features, spans) counts."""
    patterns: dict[tuple[int, ...], int] = {}
    for pattern, _, n in counts:
        patterns[pattern] = patterns.get(pattern, 0) + n
    belief = label_model(patterns)
    total = [1.0, 1.0]
    seen: dict[tuple[int, int], list[float]] = {}
    for pattern, values, n in counts:
        for y, weight in enumerate((n * (1 - belief[pattern]), n * belief[pattern])):
            total[y] += weight
            for key in enumerate(values):
                seen.setdefault(key, [0.5, 0.5])[y] += weight
    width = max((k for k, _ in seen), default=-1) + 1
    return log(total[1] / total[0]), [{v: log(w[1] / total[1]) - log(w[0] / total[0]) for (k, v), w in seen.items() if k == i} for i in range(width)]


def personal_data(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """doc_id, base, learned: arrays of spans (kind, start, end, match, before) for every row of ``docs``.

    ``base`` has every email, IP address, card and phone number that the exact
    rules find. ``learned`` has what classifiers take for keys and tokens
    (credential), short passwords, names of people, and street addresses in
    English form. They learn without labels: several labelers vote on each
    candidate of the corpus, and how far to trust them follows from how they
    agree. Only counts of vote and feature patterns, a few thousand at most,
    reach the driver. Null texts count as empty.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    candidates = {kind: spans("text", kind, rule) for kind, (rule, _, _) in LEARNED.items()}
    candidates["password"] = F.when(F.col("text").rlike(BEFORE_PASSWORD), candidates["password"]).otherwise(F.array().cast(SPANS))
    found = stored(rows.select("doc_id", base_spans("text").alias("base"), F.concat(*candidates.values()).alias("candidates")), "spans")
    # Only now, as Spark would search the text for base spans again for every candidate.
    free = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    found = found.withColumn("candidates", F.filter("candidates", free))

    span = found.select(F.explode("candidates").alias("s")).select("s.*")
    of_kind = lambda part: F.coalesce(*(F.when(F.col("kind") == kind, F.array(*rules[part](F.col("match"), F.col("before")).values())) for kind, rules in LEARNED.items()))
    patterns = span.groupBy("kind", of_kind(1).alias("votes"), of_kind(2).alias("features")).count().collect()

    def fits(kind: str, s: Column) -> Column:
        prior, weights = train_classifier(sorted((tuple(r["votes"]), tuple(r["features"]), r["count"]) for r in patterns if r["kind"] == kind))
        odds = F.lit(prior)
        for known, value in zip(weights, LEARNED[kind][2](s["match"], s["before"]).values(), strict=False):
            odds = odds + reduce(lambda c, item: c.when(value == item[0], item[1]), known.items(), F.when(F.lit(False), 0.0)).otherwise(0.0)
        return (s["kind"] == kind) & (odds > 0)

    return found.select("doc_id", "base", F.filter("candidates", lambda s: reduce(Column.__or__, (fits(kind, s) for kind in LEARNED))).alias("learned"))


def listed(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def corpus_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in ``documents``."""
    found = personal_data(spark.read.parquet(f"{root}/documents.parquet"))
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, ("email", "ip", "card", "phone")), F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.concat("base", "learned")).alias("spans"))
