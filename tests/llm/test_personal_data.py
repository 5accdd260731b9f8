"""Spans of personal data against Python's regular expressions."""

import hashlib
import re

from pyspark.sql import functions as F

from postpulse.llm.personal_data import corpus_personal_data, label_model, listed, personal_data


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15))
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, rule, fits in rules for m in re.finditer(rule, text or "") if fits(m[0]))


def test_corpus_spans(spark, sf_mid):
    got = {r.doc_id: r for r in corpus_personal_data(spark, sf_mid).collect()}
    texts = dict(map(tuple, spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "text").collect()))
    assert got.keys() == texts.keys()
    tokens = found = 0
    for i, text in texts.items():
        assert got[i].base_sha256 == hashlib.sha256(expected(text).encode()).hexdigest()
        assert got[i].spans.startswith(expected(text))
        places = {f"credential:{m.start(1)}:{m.end(1)}" for m in re.finditer(r'token = "([0-9a-f]{40})"', text)}
        tokens += len(places)
        found += len(places & set(got[i].spans.split(",")))
    assert found == tokens > 0


def test_odd_texts(frame):
    # Addresses and numbers below are made up for the test.
    texts = [None, "", "é😀 a.b@c.de.f, x@y @z.com a@b.c_d@e.f.g", "1.2.3.4.5.6.7.8 999.1.1.1 0001.02.3.4 1.2.3", "4111 1111 1111 1111-", "1 " * 20_000,
             "+1 (415) 555-0100 +49-30.5550100) +1 2", "a" * 100_000 + "@b.cd", "9" * 50_000, "4111111111111111 4111111111111111", "%a@b.c.%d@e.f", "1234567812345670.1.2.3"]
    docs = frame(list(enumerate(texts)) + [(1, "x@y.z")]).withColumn("base", F.lit(1))
    got = personal_data(docs).select("doc_id", listed(F.col("base")).alias("found")).collect()
    assert sorted(map(tuple, got)) == sorted([*((i, expected(t)) for i, t in enumerate(texts)), (1, "email:0:5")])
    assert personal_data(frame([])).count() == 0


def test_label_model_trusts_labelers_that_agree():
    belief = label_model({(1, 1, 1): 40, (-1, -1, 1): 30, (-1, -1, -1): 30, (1, 1, -1): 38})
    assert belief[1, 1, -1] > 0.9 and belief[-1, -1, 1] < 0.1


def test_names_addresses_and_short_passwords(frame):
    # People, places and passwords are made up for the test.
    people, streets = ["John Smith", "Mary O'Neill", "Peter Van Dyke", "Zorba Quill"], ["12 Main Street", "7 Old Mill Road", "221B Baker Street"]
    secrets, plain = ["hunter2", "s3cr3t!x", "blue-42-sky"], ["We met in New York on 12 March and saw Central Park.", "Opening hours: daily. Note: closed, see below: section 4", "Room 12 Berlin was full. The Great Lakes froze."]
    texts = [f"Hello, my name is {people[i % 4]}. I live at {streets[i % 3]}, Springfield. password: {secrets[i % 3]} thanks" for i in range(60)]
    found = personal_data(frame(enumerate(texts + plain * 40))).select("doc_id", "learned").collect()
    for r in found:
        got = {(s.kind, s.match) for s in r.learned}
        i = r.doc_id
        assert got == ({("name", people[i % 4]), ("address", streets[i % 3]), ("password", secrets[i % 3])} if i < 60 else set())
