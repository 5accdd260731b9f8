"""A stored log of the micro-batches of a stream: how long each took, and which missed the refresh."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from postpulse.functions import time as tm

REFRESH_SECONDS = 60.0
ROWS = "run_id string, batch_id long, started_at timestamp, input_rows long, seconds double, state_rows long"


class RefreshLog(StreamingQueryListener):
    """Appends a row to ``folder`` for every batch of the stream called ``name``, by day of its start."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark, self.folder, self.name = spark, folder, name
        self.runs: set[str] = set()
        self.ended = threading.Event()

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self.runs.add(str(event.runId))

    def onQueryProgress(self, event) -> None:
        p = event.progress
        if p.name != self.name:
            return
        row = (str(p.runId), p.batchId, p.timestamp, p.numInputRows, p.batchDuration / 1000, sum(s.numRowsTotal for s in p.stateOperators))
        rows = self.spark.createDataFrame([row], ROWS.replace("timestamp", "string")).withColumn("started_at", F.to_timestamp("started_at"))
        rows.withColumn("day", tm.utc_day("started_at")).coalesce(1).write.mode("append").partitionBy("day").parquet(self.folder)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if str(event.runId) in self.runs:
            self.ended.set()


@contextmanager
def logged(spark: SparkSession, folder: str, name: str, patience: float = 300.0) -> Iterator[None]:
    """Log the stream called ``name`` that runs inside, until its last batch has been written to ``folder``."""
    log = RefreshLog(spark, folder, name)
    spark.streams.addListener(log)
    try:
        yield
        if not log.ended.wait(patience):  # events arrive after the stream has ended
            raise TimeoutError(f"the end of stream {name} was not reported within {patience} s")
    finally:
        spark.streams.removeListener(log)


def read_log(spark: SparkSession, folder: str, refresh_seconds: float = REFRESH_SECONDS) -> DataFrame:
    """The logged batches, and whether each ``missed`` the refresh. A batch that ran again has a row for each run."""
    rows = spark.read.schema(f"{ROWS}, day date").parquet(folder)
    return rows.drop("day").withColumn("missed", F.col("seconds") > refresh_seconds)
