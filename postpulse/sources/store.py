"""Stored results: per-location top-k snapshots and an append-only history.

Snapshots live in ``<root>/<kind>/v=<n>/location=<L>/``.  Each write adds a
new version holding only the locations it carries and is made visible by a
``_committed_<n>`` marker written after the Spark job commits; a reader takes,
for every location, its rows from the newest committed version that has that
location.  Replacing a location therefore never exposes it empty, a write with
no rows changes nothing, other locations stay untouched, and replaying a write
only adds an identical version.  A store object removes the versions it
wrote itself once two newer committed versions cover their locations;
versions written by earlier runs are left in place.

Paths go through the Hadoop FileSystem API, so the same code works on local
disk, HDFS or object stores.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER = "_committed_"
APPLIED = "_applied_"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _list(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def _touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def _delete(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


class SnapshotStore:
    """Versioned snapshots partitioned by one key column (a location by default).

    ``write(rows, tag)`` records ``tag`` in the commit marker, so callers can
    tell which inputs a committed version already reflects (``committed_tags``).
    """

    def __init__(self, spark: SparkSession, root: str, kind: str, schema: T.StructType, keep: int = 2,
                 key: str = "location"):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/{kind}"
        self.schema = schema  # row columns, without the key
        self.keep = keep
        self.key = key
        # Versions written through this object; only these are ever pruned, so
        # a run never removes what an earlier run wrote.
        self._written: set[int] = set()

    def _markers(self) -> list[tuple[int, str]]:
        out = []
        for n in _list(self.spark, self.path):
            if n.startswith(MARKER):
                version, _, tag = n[len(MARKER):].partition("_")
                out.append((int(version), tag))
        return sorted(out)

    def committed_versions(self) -> list[int]:
        return [v for v, _ in self._markers()]

    def committed_tags(self) -> set[str]:
        """Tags of every committed write, including writes whose versions were pruned."""
        kept = {t for _, t in self._markers() if t}
        pruned = {n[len(APPLIED):] for n in _list(self.spark, self.path) if n.startswith(APPLIED)}
        return kept | pruned

    def _keys_of(self, version: int) -> list[str]:
        names = _list(self.spark, f"{self.path}/v={version}")
        prefix = f"{self.key}="
        return [n[len(prefix):] for n in names if n.startswith(prefix)]

    def write(self, rows: DataFrame, tag: str = "") -> int | None:
        """Replace the snapshots of the keys present in ``rows``; returns the new version.

        The rows are written once (no driver round trip); an empty write leaves
        nothing behind and changes nothing.
        """
        existing = [int(n[2:]) for n in _list(self.spark, self.path) if n.startswith("v=")]
        version = max(self.committed_versions() + existing + [0]) + 1
        out = rows.select(*[f.name for f in self.schema.fields], self.key)
        out.write.mode("overwrite").partitionBy(self.key).parquet(f"{self.path}/v={version}")
        if not self._keys_of(version):
            _delete(self.spark, f"{self.path}/v={version}")
            return None
        _touch(self.spark, f"{self.path}/{MARKER}{version}_{tag}")
        self._written.add(version)
        self._prune()
        return version

    def _latest(self) -> dict[str, list[int]]:
        per_key: dict[str, list[int]] = {}
        for v in self.committed_versions():
            for k in self._keys_of(v):
                per_key.setdefault(k, []).append(v)
        return per_key

    def _prune(self) -> None:
        needed = {v for vs in self._latest().values() for v in vs[-self.keep:]}
        for v, tag in self._markers():
            if v not in needed and v in self._written:
                if tag:
                    _touch(self.spark, f"{self.path}/{APPLIED}{tag}")
                _delete(self.spark, f"{self.path}/{MARKER}{v}_{tag}")
                _delete(self.spark, f"{self.path}/v={v}")

    def read(self, keys: list[str] | None = None) -> DataFrame:
        """Current rows of every key (or of ``keys``); a missing snapshot reads as empty."""
        full = T.StructType(self.schema.fields + [T.StructField(self.key, T.StringType())])
        # Folder names escape some characters of a key, such as quotes.
        latest = {k: vs[-1] for k, vs in self._latest().items() if keys is None or unquote(k) in keys}
        if not latest:
            return self.spark.createDataFrame([], full)
        paths = [f"{self.path}/v={v}/{self.key}={k}" for k, v in sorted(latest.items())]
        with_version = T.StructType(full.fields + [T.StructField("v", T.IntegerType())])
        return (self.spark.read.schema(with_version).option("basePath", self.path).parquet(*paths)
                .select(*[f.name for f in full.fields]))

    def read_location(self, location: str) -> DataFrame:
        return self.read([location])


TAG_SNAPSHOT = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("tag", T.StringType()),
    T.StructField("tag_count", T.LongType()),
])

WORD_SNAPSHOT = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("word", T.StringType()),
    T.StructField("word_count", T.LongType()),
])

CONTENT_SNAPSHOT = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("content", T.StringType()),
    T.StructField("content_count", T.LongType()),
])


def history_location(location_col) -> F.Column:
    """The history writer files the location 'us' as 'USA'; other names are kept."""
    return F.when(location_col == "us", F.lit("USA")).otherwise(location_col)


class HistoryTable:
    """Append-only history of time-stamped counts, one committed folder per UTC day.

    ``append`` skips days that are already committed, so replaying a day adds
    nothing and earlier rows are never rewritten.
    """

    SCHEMA = T.StructType([
        T.StructField("time", T.TimestampType()),
        T.StructField("location", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("count", T.LongType()),
    ])

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def committed_days(self) -> list[str]:
        return sorted(n[len(MARKER):] for n in _list(self.spark, self.path) if n.startswith(MARKER))

    def append(self, rows: DataFrame, days: list[str]) -> list[str]:
        """Append ``rows`` (with a ``day`` string column) for the given days not yet committed."""
        done = set(self.committed_days())
        todo = [d for d in days if d not in done]
        if not todo:
            return []
        fresh = rows.filter(F.col("day").isin(todo)).select(
            F.col("time"), history_location(F.col("location")).alias("location"), "tag",
            F.col("count").cast("long"), "day")
        (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(self.path))
        for d in todo:
            _touch(self.spark, f"{self.path}/{MARKER}{d}")
        return todo

    def read(self) -> DataFrame:
        days = self.committed_days()
        if not days:
            return self.spark.createDataFrame([], self.SCHEMA)
        return (self.spark.read.schema(self.SCHEMA).parquet(*[f"{self.path}/day={d}" for d in days])
                .select("time", "location", "tag", "count"))
