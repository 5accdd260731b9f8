"""Leaked items against a search of every window."""

import random
from collections import Counter

from postpulse.llm.contamination import corpus_leaks, leaks


def runs(words):
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def brute_force(docs, items):
    found = set()
    for doc_id, text in docs:
        words = (text or "").lower().split()
        for item_id, item in items:
            want = runs((item or "").lower().split())
            n = sum(want.values()) + 4
            for i in range(max(len(words) - n, 0) + 1 if want else 0):
                if not want.keys() & runs(words[i:i + n]).keys():
                    continue
                have = runs(words[i:i + n])
                if sum((have & want).values()) >= 0.75 * sum((have | want).values()):
                    found.add((doc_id, item_id))
    return found


def test_leaks_match_brute_force(spark, corpus, sf_small):
    items = spark.read.parquet(f"{sf_small}/benchmark.parquet")
    want = brute_force([tuple(r) for r in corpus.select("doc_id", "text").collect()], [tuple(r) for r in items.select("item_id", "text").collect()])
    got = corpus_leaks(spark, sf_small).collect()
    assert want and {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want)


def test_edited_items_and_odd_rows(spark, frame):
    item = [f"q{i}" for i in range(40)]
    edited = [*item[:20], "other", *item[21:]]
    docs = [(1, "x y " + " ".join(item).upper() + " z"), (2, " ".join(item[:38] + ["a", "b"])), (3, " ".join(item[:20])), (4, None), (5, ""),
            (6, " ".join(edited)), (7, " ".join(item) + " pad" * 50_000), (7, "repeat"), (8, "a b c")]
    items = [(1, " ".join(item)), (2, None), (3, ""), (4, "a b c"), (5, " ".join(item)), (6, "same " * 30)]
    table = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaks(frame(docs), table).collect()} == brute_force(docs, items) >= {(1, 1), (7, 5)}
    assert leaks(frame([]), table).count() == 0 == leaks(frame(docs), table.filter("false")).count()


def test_most_edited_items_are_found_wherever_they_stand(spark, frame):
    random.seed(4)
    word = lambda: "".join(random.choices("abcdefgh", k=4))
    items = [(i, " ".join(word() for _ in range(random.randint(12, 60)))) for i in range(150)]
    docs = []
    for i, text in items:
        words = text.split()
        if len(words) > 45:
            words[random.randrange(len(words))] = word()  # one word in the middle
        elif len(words) > 24:
            words = words[random.randint(0, 2):len(words) - random.randint(0, 1)]  # cut off at the edges
        around = [[word() for _ in range(random.choice((0, 30)))] for _ in range(2)]
        docs.append((i, " ".join([*around[0], *words, *around[1]])))
    want = brute_force(docs, items)
    found = {(r.doc_id, r.item_id) for r in leaks(frame(docs), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert len(want) > 130 and found <= want and len(found) >= 0.98 * len(want)
