"""Clusters of vectors around their means, with the work dealt out by column blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.llm.storage import stored

SCALE = 1024        # components are floored to whole 1024ths, so that all sums are exact
LARGEST = 1 << 17   # components from here on would overflow the sums of their squares
SHARD_WIDTH = 32    # columns of one block


def compact(a: np.ndarray) -> np.ndarray:
    """The same whole numbers in the smallest type that holds them, for the shuffle."""
    return a.astype(np.promote_types(np.min_scalar_type(a.min(initial=0)), np.min_scalar_type(a.max(initial=0))))


def whole(components: np.ndarray) -> np.ndarray:
    if np.abs(components).max(initial=0) >= LARGEST:
        raise OverflowError(f"vectors with components of {LARGEST} or more cannot be clustered exactly")
    return np.floor(SCALE * components.astype(np.float64)).astype(np.int64)


def distances(block: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of each row to each centroid, over the columns of this block only."""
    block = block.astype(np.int64)
    return compact(np.stack([((block - c) ** 2).sum(axis=1) for c in centroids], axis=1))


def cluster_sums(block: np.ndarray, labels: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Component sums and numbers of the rows of each cluster."""
    sums = np.stack([block[labels == c].sum(axis=0, dtype=np.int64) for c in range(k)])
    return sums, np.bincount(labels, minlength=k)


def column_blocks(vectors: DataFrame, vector: str, vec_id: str, size: int) -> DataFrame:
    """chunk, shard, ids, block: runs of vectors cut into blocks of columns; the first block has the ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = whole(batch.column(vector).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)).astype(np.int32)
            starts = range(0, size, SHARD_WIDTH)
            blocks = [rows[:, s:s + SHARD_WIDTH].tobytes() for s in starts]
            held = pa.ListArray.from_arrays(pa.array([0] + [batch.num_rows] * len(starts), pa.int32()), batch.column(vec_id))
            yield pa.RecordBatch.from_arrays([pa.array([chunk] * len(starts), pa.int64()), pa.array(range(len(starts)), pa.int32()),
                                              held, pa.array(blocks, pa.binary())], ["chunk", "shard", "ids", "block"])
            chunk += 1

    schema = T.StructType([T.StructField("chunk", T.LongType()), T.StructField("shard", T.IntegerType()),
                           T.StructField("ids", T.ArrayType(vectors.schema[vec_id].dataType)), T.StructField("block", T.BinaryType())])
    return vectors.select(vec_id, vector).mapInArrow(run, schema)


def all_distances(blocks: RDD, slices: dict[int, np.ndarray], tasks: int) -> RDD:
    """Each chunk's distances to all centroids: every block adds its part."""
    shared = blocks.context.broadcast(slices)
    parts = blocks.map(lambda x: (x[0][0], distances(x[1], shared.value[x[0][1]])))
    return parts.reduceByKey(lambda a, b: compact(a.astype(np.int64) + b.astype(np.int64)), tasks)


def moved(blocks: RDD, nearest: RDD, slices: dict[int, np.ndarray], tasks: int) -> dict[int, np.ndarray]:
    """New centroids: each shard averages its own columns over the clusters' rows."""
    shards, k = len(slices), len(slices[0])
    labels = nearest.flatMap(lambda x: [((x[0], shard), x[1]) for shard in range(shards)]).partitionBy(tasks)
    sums = (blocks.join(labels, tasks).map(lambda x: (x[0][1], cluster_sums(*x[1], k)))
            .reduceByKey(lambda a, b: (a[0] + b[0], a[1] + b[1]), min(shards, tasks)))
    shared = blocks.context.broadcast(slices)
    mean = lambda old, total, n: np.where(n[:, None] > 0, total // np.maximum(n, 1)[:, None], old)
    return sums.map(lambda x: (x[0], mean(shared.value[x[0]], *x[1]))).collectAsMap()


def clusters(vectors: DataFrame, k: int = 8, rounds: int = 10, size: int = 64, seed: int = 3,
             vector: str = "embedding", vec_id: str = "vec_id") -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia, centroid: the nearest of ``k`` means for every vector.

    Vectors with another number of components than ``size``, or with a null or
    infinite one, are left out. The first centroids are the vectors with the
    smallest hashes of seed and id, so fewer vectors than ``k`` make fewer
    clusters. In every round each vector joins its nearest centroid (the one with the
    smaller number on a tie), and centroids move to the floored mean of their
    vectors; one without vectors stays. ``distance`` is squared, and inertia
    sums it up over a cluster and over all.

    Rows that repeat an id count as often as they occur, also with a null id.
    All arithmetic is on whole numbers, so results don't depend on partitions.
    """
    spark = vectors.sparkSession
    usable = F.coalesce((F.size(vector) == size) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))
    vectors = vectors.select(vec_id, vector).filter(usable)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(vec_id).cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), vector).limit(k).collect()
    labelled = T.StructType([vectors.schema[vec_id], T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
    if not first:
        return with_totals(spark.createDataFrame([], labelled), [], vec_id)

    start = whole(np.array([r[vector] for r in first]))
    slices = {shard: start[:, at:at + SHARD_WIDTH] for shard, at in enumerate(range(0, size, SHARD_WIDTH))}
    table = stored(column_blocks(vectors, vector, vec_id, size), "column-blocks")
    rows = table.select("chunk", "shard", "block").rdd
    tasks = max(rows.getNumPartitions(), spark.sparkContext.defaultParallelism)
    unpack = lambda r: ((r.chunk, r.shard), compact(np.frombuffer(r.block, np.int32).reshape(-1, min(SHARD_WIDTH, size - r.shard * SHARD_WIDTH))))
    # Dealt out once: labels are dealt the same way, so that joins leave the blocks in place.
    blocks = rows.map(unpack).partitionBy(tasks)
    for _ in range(rounds):
        nearest = all_distances(blocks, slices, tasks).mapValues(lambda d: compact(d.argmin(axis=1)))
        new = moved(blocks, nearest, slices, tasks)
        if all(np.array_equal(new[s], slices[s]) for s in slices):
            break  # nothing moves any more
        slices = new

    found = all_distances(blocks, slices, tasks).map(lambda x: (x[0], x[1].argmin(axis=1).astype("<i4").tobytes(), x[1].min(axis=1).astype("<i8").tobytes()))
    found = spark.createDataFrame(found, "chunk long, cluster binary, distance binary")

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, cluster, distance in zip(batch.column("ids"), batch.column("cluster"), batch.column("distance"), strict=True):
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(np.frombuffer(cluster.as_py(), "<i4")), pa.array(np.frombuffer(distance.as_py(), "<i8"))], labelled.names)

    ids = table.filter("shard = 0").select("chunk", "ids")
    result = stored(ids.join(found, "chunk").select("ids", "cluster", "distance").mapInArrow(unfold, labelled), "clusters")
    inertia = {r.cluster: r.total for r in result.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    centroids = np.concatenate([slices[s] for s in sorted(slices)], axis=1).tolist()
    summary = [(c, total, sum(inertia.values()), centroids[c]) for c, total in inertia.items()]
    return with_totals(result, summary, vec_id)


def with_totals(labelled: DataFrame, summary: list[tuple], vec_id: str) -> DataFrame:
    totals = labelled.sparkSession.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return labelled.join(totals, "cluster").select(vec_id, "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of the ``embeddings`` table, with a digest of each vector's centroid."""
    found = clusters(spark.read.parquet(f"{root}/embeddings.parquet"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
