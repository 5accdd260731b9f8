"""Recurring line templates are dropped from all documents but the first."""

import math
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from postpulse.llm.repeated_lines import corpus_line_dedup, without_recurring_lines


def test_templates_with_fields(frame):
    rows = [(i, f"text number{i} of its own alpha{'abcdefghij'[i]}\nPage {i} of 99 was printed by user{i} on demand\nShared under the open licence terms by {'kimloresta'[i]}ra here") for i in range(10)]
    rows += [(20, None), (21, ""), (22, "\n\n"), (23, "only here\nand there " + "word " * 30_000), (24, "Page 7 of 99 was printed by user7 on demand")]
    out = {r.doc_id: r for r in without_recurring_lines(frame(rows).withColumn("leaf", F.lit(1))).collect()}
    assert out[0].text == rows[0][1] and out[0].n_dropped == 0
    for i in range(1, 10):
        assert out[i].text == rows[i][1].split("\n")[0] and (out[i].n_lines, out[i].n_dropped) == (3, 2)
    assert (out[20].text, out[20].n_lines) == (None, 0) and out[21].text == "" and out[22].text == "\n\n" and out[22].n_dropped == 0
    assert out[23].text == rows[13][1] and out[24].text == ""
    assert without_recurring_lines(frame([])).count() == 0


def plain_version(texts):
    """Which lines go, by the definition, from a dictionary of whole texts."""
    lines = [(i, line, tuple("<f>" if re.search("[0-9]", t) else t for t in re.findall(r"[^\x20\x09-\x0D]+", line)))
             for i, text in texts.items() for line in (text or "").split("\n")]
    lines = [x for x in lines if x[2]]
    leaf = lambda tokens: (len(tokens), tokens[:3])
    documents, places, leaf_lines = defaultdict(set), Counter(), Counter()
    for i, _, tokens in lines:
        documents[leaf(tokens)].add(i)
        leaf_lines[leaf(tokens)] += 1
        places.update((leaf(tokens), k, t) for k, t in enumerate(tokens))

    def template(tokens):
        needed = math.ceil(0.7 * len(tokens)) - sum(t != "<f>" for t in tokens[:3])
        later = {k: places[leaf(tokens), k, t] for k, t in enumerate(tokens) if k >= 3 and t != "<f>"}
        if len(documents[leaf(tokens)]) < 5 or len(later) < needed:
            return None
        usual = sorted(later.values(), reverse=True)[needed - 1] if needed > 0 else leaf_lines[leaf(tokens)]
        return leaf(tokens), tuple((k, tokens[k]) for k, n in later.items() if 2 * n >= usual)

    found = defaultdict(set)
    for i, _, tokens in lines:
        found[template(tokens)].add(i)
    return Counter(i for i, _, tokens in lines if (t := template(tokens)) and len(found[t]) >= 5 and i > min(found[t]))


def test_corpus_matches_plain_version(spark, sf_mid):
    corpus = spark.read.parquet(f"{sf_mid}/documents.parquet")
    texts = {r.doc_id: r.text for r in corpus.collect()}
    want = plain_version(texts)
    assert sum(want.values()) > 100
    assert {r.doc_id: r.n_dropped for r in without_recurring_lines(corpus).collect() if r.n_dropped} == dict(want)


def test_fields_do_not_depend_on_the_number_of_lines(frame):
    name = lambda k: "".join(chr(97 + int(d)) for d in str(k))
    for n in (4, 20):
        rows = [(n * i + k, f"Read the full report about {name(i)} by {name(k)} on our example site") for i in range(n) for k in range(n)]
        assert sum(r.n_dropped for r in without_recurring_lines(frame(rows)).collect()) == n * n - 1


def test_lines_of_one_document_make_no_template(frame):
    rows = [(1, "\n".join(f"Step {k} of the short guide" for k in range(5))), (2, "Step 9 of the short guide")]
    assert all(r.n_dropped == 0 for r in without_recurring_lines(frame(rows)).collect())


def test_rows_without_id_repeated_rows_and_clashing_columns(frame):
    line = "a line that many documents have in common"
    docs = frame([(i, f"{line}\nown{'abcdefgh'[i]}") for i in range(6)] + [(5, f"{line}\nownf"), (None, line)])
    docs = docs.withColumns({c: F.lit("x") for c in ("_id", "_dropped", "id", "shape", "n_lines", "first")})
    rows = without_recurring_lines(docs).collect()
    assert len(rows) == 8 and {r._dropped for r in rows} == {"x"}
    assert sorted((r.doc_id or -1, r.n_dropped) for r in rows) == [(-1, 0), (-1, 0), (1, 1), (2, 1), (3, 1), (4, 1), (5, 1), (5, 1)]


def test_lines_of_few_documents_stay(frame):
    rows = [(i, "a line that four documents have in common") for i in range(4)] + [(9, "a line that\n" * 9)]
    assert all(r.n_dropped == 0 for r in without_recurring_lines(frame(rows)).collect())


def test_corpus_keeps_every_document(spark, corpus, sf_small):
    rows = corpus_line_dedup(spark, sf_small).collect()
    assert len(rows) == corpus.count() and 0 < sum(r.n_dropped for r in rows) < sum(r.n_lines for r in rows) / 2
