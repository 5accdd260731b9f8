"""Vector clusters against plain whole-number arithmetic over all vectors."""

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from postpulse.llm.centroids import clusters, vector_clusters


def plain_clusters(rows, k=8, rounds=10, size=64):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    digest = lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest()
    centroids = [v for _, v in sorted(kept, key=lambda r: digest(r[0]))[:k]]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min(range(len(centroids)), key=lambda c: (gap(v, centroids[c]), c))
    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, v in kept:
            groups[nearest(v)].append(v)
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    out = [(i, nearest(v), gap(v, centroids[nearest(v)])) for i, v in kept]
    inertia = [sum(d for _, c, d in out if c == k) for k in range(len(centroids))]
    return sorted((i, c, d, inertia[c], sum(inertia), centroids[c]) for i, c, d in out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_table_matches_plain_version(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding").collect()
    want = [(*r[:5], hashlib.sha256(",".join(map(str, r[5])).encode()).hexdigest()) for r in plain_clusters([tuple(r) for r in rows])]
    assert sorted(map(tuple, vector_clusters(spark, root).collect())) == want


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.0, 0.0]), (2, [0.0, 1.0]), (2, [0.0, 1.0]), (3, [5.0, -5.0]), (4, None), (5, [1.0]), (6, [nan, 1.0]), (7, [inf, 1.0]),
            (8, [None, 1.0]), (9, [0.0, 0.5]), (10, [-0.0001, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("x"))
    got = sorted(map(tuple, clusters(vectors, k=3, size=2).collect()))
    assert got == plain_clusters(rows, k=3, size=2)
    assert len({r[1] for r in clusters(vectors.filter("vec_id < 3"), size=2).collect()}) == 2  # fewer vectors than clusters
    assert clusters(vectors.filter("vec_id = 4"), size=2).count() == 0
    with pytest.raises(Exception, match="cannot be clustered exactly"):
        clusters(spark.createDataFrame([(1, [1e30, 0.0])], vectors.schema[:2]), size=2).collect()
