"""Near-duplicate groups against all pairs of full shingle sets."""

import re
from itertools import combinations

from pyspark.sql import functions as F

from postpulse.llm.near_duplicates import confirmed_pairs, fine_sketches, near_duplicates, pairs_between_groups


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
            x, y = top(a), top(b)
            group[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), top(i), top(i) == i) for i in sets}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_groups_match_brute_force_on_a_corpus(corpus):
    rows = [tuple(r) for r in corpus.select("doc_id", "text").collect()]
    assert found(near_duplicates(corpus)) == brute_force(rows)


def test_chains_copies_and_odd_rows(frame):
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(words[i:i + 40])) for i in range(20)]              # each overlaps its neighbours
    rows += [(100 + i, " ".join(words[:30] + [f"x{i}"])) for i in range(30)]  # copies with another last word
    rows += [(200, None), (201, ""), (202, " \t\n"), (203, "One two"), (204, "one\ttwo "), (205, "one two three"),
             (206, "É a b c d"), (207, "é a b c d"), (208, "same " * 50_000), (209, "same " * 9)]
    assert found(near_duplicates(frame(rows))) == brute_force(rows)


def test_short_texts_are_not_ruled_out_between_groups(spark):
    texts = []
    for i in range(300):
        words = [f"{i}x{k}" for k in range(8 + i % 40)]
        texts += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:-((len(words) - 4) // 4)]))]  # 75 % alike or a little more
    candidates = fine_sketches(spark.createDataFrame(texts, "id long, text string"))
    members = candidates.select(F.floor(F.col("id") / 2).alias("key"), "id", F.col("id").alias("component"))
    assert {tuple(r) for r in pairs_between_groups(members, candidates).collect()} == {(2 * i + 1, 2 * i) for i in range(300)}


def test_empty_table_and_extra_columns(frame):
    assert near_duplicates(frame([])).count() == 0
    docs = frame([(1, "a b c d e f"), (2, "a b c d e f")]).withColumns({c: F.lit(1) for c in ("id", "key", "component", "sketch")})
    assert found(near_duplicates(docs)) == {1: (2, 1, True), 2: (2, 1, False)}


def test_a_task_runs_one_comparison_at_a_time(spark):
    texts = [(1, "one two three four five six"), (2, "One two three four five six"), (3, "seven eight nine ten eleven")]
    candidates = fine_sketches(spark.createDataFrame(texts, "id long, text string")).localCheckpoint()
    pairs = confirmed_pairs(spark.createDataFrame([(2, 1), (3, 1)], "a long, b long"), candidates)
    assert [tuple(r) for r in pairs.collect()] == [(2, 1)]
    assert pairs._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
