"""A Parquet table holding one row per key, kept current by upserts.

An upsert writes only the changed rows, into a new folder, and then appends one
row to the table's log that names the folder. Folders not named there don't
exist for a reader, so a run that stops at any moment leaves the table as it was,
and nothing is ever overwritten. A reader takes the latest row of each key. After
``fold_after`` upserts the latest rows are written as a new starting point, so
reads stay short. Applying the same changes twice, as a restarted stream may,
leaves the same table.

Folders that a newer starting point has replaced are left to the storage's
retention rules; the log tells which ones are in use.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.output import read_if_written

VERSION = "_version"
LOG_SCHEMA = "version long, folder string, whole boolean"


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: list[str], fold_after: int = 16):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.fold_after = fold_after

    def _parts(self) -> list:
        """Log rows in use, oldest first: the last starting point and the changes since."""
        written = read_if_written(self.spark, f"{self.path}/log", LOG_SCHEMA)
        if written is None:
            return []
        # All of the log comes here anyway; sorting it in Spark would read it twice and shuffle it.
        log = sorted(written.collect(), key=lambda part: part.version)
        start = max((i for i, part in enumerate(log) if part.whole), default=0)
        return log[start:]

    def exists(self) -> bool:
        return bool(self._parts())

    def _latest(self, parts: list) -> DataFrame:
        rows = None
        for part in parts:
            own = self.spark.read.parquet(f"{self.path}/{part.folder}").withColumn(VERSION, F.lit(part.version))
            rows = own if rows is None else rows.unionByName(own)
        if len(parts) == 1:
            return rows.drop(VERSION)
        columns = [name for name in rows.columns if name != VERSION]
        latest = rows.groupBy(*[F.col(k).alias(f"_key_{k}") for k in self.keys]).agg(
            F.max_by(F.struct(*columns), VERSION).alias("_row"))
        return latest.select("_row.*")

    def read(self) -> DataFrame:
        return self._latest(self._parts())

    def _add(self, rows: DataFrame, version: int, whole: bool) -> None:
        folder = f"rows-{version}-{uuid.uuid4()}"
        rows.write.parquet(f"{self.path}/{folder}")
        # One task writes the log row as one file, so it appears at once or not at all.
        (self.spark.createDataFrame([(version, folder, whole)], LOG_SCHEMA)
         .coalesce(1).write.mode("append").parquet(f"{self.path}/log"))

    def initialize(self, rows: DataFrame) -> None:
        """Write the starting rows, replacing any earlier table."""
        parts = self._parts()
        self._add(rows, parts[-1].version + 1 if parts else 0, True)

    def upsert(self, changes: DataFrame) -> None:
        """Replace (or add) the rows of the keys in ``changes``; NULL keys match NULL."""
        parts = self._parts()
        if not parts:
            self.initialize(changes)
            return
        self._add(changes, parts[-1].version + 1, False)
        if len(parts) >= self.fold_after:
            self.initialize(self.read())
