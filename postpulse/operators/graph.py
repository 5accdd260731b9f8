"""Graph jobs on DataFrames: PageRank over the mention graph and hashtag co-occurrence components.

Both are iterative: a round is a few joins and aggregations over edge and vertex
DataFrames, and the state is checkpointed as it goes so lineage (and recovery
after a lost executor) stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import text as tx
from postpulse.operators.posts import unique_posts
from postpulse.session import checkpoint_root

DAMPING = 0.85


def mention_edges(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes: handle; edges: src, dst, weight) of the lower-cased mention graph."""
    posts = unique_posts(feed, F.lower("user_handle").alias("author"), tx.mentions("text").alias("m"))
    edges = (posts.select(F.col("author").alias("src"), F.explode(F.array_distinct("m")).alias("dst"))
             .filter(F.col("dst") != F.col("src"))
             .groupBy("src", "dst").agg(F.count("*").cast("double").alias("weight")))
    nodes = (posts.select(F.col("author").alias("handle"))
             .union(edges.select(F.col("dst").alias("handle"))).distinct())
    return nodes, edges


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = DAMPING, tol: float = 1e-10,
             max_iter: int = 300) -> DataFrame:
    """handle, score: the PageRank fixed point, dangling mass spread evenly, scores summing to 1.

    Each round's ranks are checkpointed to the shared checkpoint folder (every
    round refers to the previous ranks twice, so unmaterialised lineage would
    double per round); a two-row aggregate over the checkpointed ranks, split
    by whether a node has out-links, returns the next round's dangling mass and
    this round's L1 change together.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "handle string, score double")
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    links = (edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p"))
             .checkpoint())
    has_out = out_w.select(F.col("src").alias("handle"), F.lit(True).alias("has_out"))
    ranks = (nodes.join(has_out, "handle", "left")
             .select("handle", F.coalesce("has_out", F.lit(False)).alias("has_out"),
                     F.lit(1.0 / n).alias("score"))
             .checkpoint())
    dangling = ranks.filter(~F.col("has_out")).select(F.sum("score")).first()[0] or 0.0
    for i in range(1, max_iter + 1):
        contrib = (links.join(ranks.select(F.col("handle").alias("src"), "score"), "src")
                   .groupBy("dst").agg(F.sum(F.col("score") * F.col("p")).alias("c")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = (ranks.join(contrib.withColumnRenamed("dst", "handle"), "handle", "left")
               .select("handle", "has_out", (F.lit(base) + damping * F.coalesce("c", F.lit(0.0))).alias("score"),
                       F.col("score").alias("old")))
        new = new.checkpoint()
        stats = {r["has_out"]: r for r in new.groupBy("has_out").agg(
            F.sum("score").alias("mass"), F.sum(F.abs(F.col("score") - F.col("old"))).alias("delta")).collect()}
        ranks = new.drop("old")
        dangling = stats[False]["mass"] if False in stats else 0.0
        if sum(r["delta"] for r in stats.values()) < tol:
            break
    return ranks.select("handle", "score")


def tag_links(feed: DataFrame, min_posts: int = 3) -> DataFrame:
    """a, b (a < b): hashtag pairs that occur together in at least ``min_posts`` distinct posts.

    Only hashtags used in ``min_posts`` posts can take part, so the others are
    dropped before pairs are formed; pairs are formed within one post's
    distinct hashtags, a set bounded by that post's length.
    """
    posts = unique_posts(feed, F.array_distinct(tx.hashtags("text")).alias("tags"))
    occ = posts.select("post_id", F.explode("tags").alias("tag"))
    frequent = occ.groupBy("tag").agg(F.count("*").alias("n")).filter(F.col("n") >= min_posts).select("tag")
    kept = occ.join(frequent, "tag")
    left = kept.select("post_id", F.col("tag").alias("a"))
    right = kept.select("post_id", F.col("tag").alias("b"))
    pairs = left.join(right, "post_id").filter(F.col("a") < F.col("b"))
    return pairs.groupBy("a", "b").agg(F.count("*").alias("n")).filter(F.col("n") >= min_posts).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """node, component: every linked node with the smallest node it can reach.

    ``links`` has two columns of one orderable type; direction, repeats and
    self-links do not matter. Alternating large-star and small-star steps hang
    every node ever closer to its smallest reachable node, so the number of
    rounds grows with the logarithm of the longest chain. The loop ends when a
    round changes no edge; there is no round limit. Edges are checkpointed to
    the shared folder each round, which keeps lineage one round deep.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    edges = (links.filter(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        # Large star: every larger neighbour of u moves to u's smallest neighbour (or u itself).
        around = edges.union(edges.select("v", "u"))
        least = around.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = (around.filter("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        # Small star: the smaller neighbours of u, and u, move to the smallest of them.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = (large.join(least, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", "m")).distinct().checkpoint())
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(edges.select("v", "v").distinct()))


def connected_components(links: DataFrame) -> DataFrame:
    """tag, cluster: every linked tag with the smallest tag of its component."""
    return components(links.select("a", "b")).toDF("tag", "cluster")


def with_cluster_size(labels: DataFrame) -> DataFrame:
    """Adds cluster_size; counted by aggregation so a giant component is not one window partition."""
    sizes = labels.groupBy("cluster").agg(F.count("*").alias("cluster_size"))
    return labels.join(sizes, "cluster").select("tag", "cluster", "cluster_size")
