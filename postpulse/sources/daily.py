"""Tables that grow by whole UTC days: a load summarises only the posts of days that no earlier load covers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import time as tm
from postpulse.sources.store import _list

LOAD = "until="


class DailyLoads:
    """Stored rows in one folder per load, named by the last day that the load covers.

    A folder counts once Spark has put its success marker there, so a load that
    failed is read by nobody and simply done again. Earlier loads are never
    rewritten: a day should be loaded when its late posts have come in.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def loads(self) -> list[str]:
        names = [n for n in _list(self.spark, self.path) if n.startswith(LOAD)]
        return sorted(n for n in names if "_SUCCESS" in _list(self.spark, f"{self.path}/{n}"))

    def covered_until(self) -> dt.date | None:
        loads = self.loads()
        return dt.date.fromisoformat(loads[-1][len(LOAD):]) if loads else None

    def unseen(self, rows: DataFrame, ts: str = "ts") -> tuple[DataFrame, dt.date | None]:
        """Rows of later days than any load covers, and the last of these days. The time filter reaches the scan."""
        covered = self.covered_until()
        if covered:
            rows = rows.filter(F.col(ts) >= tm.utc_start(covered + dt.timedelta(days=1)))
        return rows, rows.agg(F.max(tm.utc_day(ts))).first()[0]

    def write(self, rows: DataFrame, last_day: dt.date) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{LOAD}{last_day}")

    def add(self, rows: DataFrame, summarise, ts: str = "ts") -> None:
        """Store ``summarise`` of the rows of all days not covered yet; with none, nothing happens."""
        new, last_day = self.unseen(rows, ts)
        if last_day:
            self.write(summarise(new), last_day)

    def read(self, schema, latest_only: bool = False) -> DataFrame:
        """The rows of all loads, or of the last one."""
        loads = self.loads()[-1:] if latest_only else self.loads()
        if not loads:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{n}" for n in loads])
