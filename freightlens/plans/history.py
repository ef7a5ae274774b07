"""A table's whole history, kept from successive full exports.

A version is a row as it stood in consecutive exports. Applying an export closes the versions of rows that
changed or disappeared and opens new ones. It writes one new folder with the versions closed by
it and all versions open after it, and then logs the export. What is not in the log doesn't exist for a
reader, so a run that stops midway leaves the history as it was and can simply be repeated.
Earlier folders are never changed: their closed versions stay in use, their open ones are superseded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .output import read_if_written


class TableHistory:
    """The versions of a table's rows under ``path``; ``key`` tells its rows apart."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key

    def applied(self) -> list[dt.date]:
        """Days of the exports in the history, in order."""
        log = read_if_written(self.spark, f"{self.path}/log")
        return [] if log is None else sorted(row["applied"] for row in log.distinct().collect())

    def _versions(self, days: list[dt.date]) -> DataFrame:
        """All versions, open or closed, with the day and state they were written in."""
        rows = self.spark.read.parquet(f"{self.path}/versions")
        return rows.where(F.col("export_day").cast("date").isin(days))

    def read(self) -> DataFrame:
        """Every version with ``valid_from`` and ``valid_to``, the latter NULL while the version lasts."""
        days = self.applied()
        in_use = (F.col("state") == "closed") | (F.col("export_day").cast("date") == F.lit(days[-1]))
        return self._versions(days).where(in_use).drop("export_day", "state")

    def as_of(self, day: dt.date) -> DataFrame:
        """The table as it stood on a day."""
        return self.read().where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))
                                 ).drop("valid_from", "valid_to")

    def apply(self, export: DataFrame, day: dt.date) -> bool:
        """Merge the full export of a day; returns False, and changes nothing, if it was merged before.

        Exports must come in order of their days, each with one row per key. Rows are the same if
        all columns are equal byte for byte, NULLs included.
        """
        days = self.applied()
        if day in days:
            return False
        if days and day < days[-1]:
            raise ValueError(f"the export of {day} is older than that of {days[-1]}, which is already merged")
        new = export.select(F.col(self.key).alias("_key"), F.struct(*export.columns).alias("_new"))
        if days:
            last = self._versions(days[-1:]).where("state = 'open'")
            old = last.select(F.col(self.key).alias("_old_key"), F.struct(*export.columns).alias("_old"), "valid_from")
            both = new.join(old, F.col("_key").eqNullSafe(F.col("_old_key")), "full")
        else:
            none = F.lit(None)
            both = new.withColumns({"_old": none.cast(new.schema["_new"].dataType), "valid_from": none.cast("date")})
        same = F.col("_old").eqNullSafe(F.col("_new"))
        today, never = F.lit(day), F.lit(None).cast("date")

        def version(row: str, since: F.Column, until: F.Column, state: str) -> F.Column:
            return F.struct(F.col(row).alias("row"), since.alias("valid_from"), until.alias("valid_to"), F.lit(state).alias("state"))

        versions = F.array(
            F.when(F.col("_old").isNotNull() & ~same, version("_old", F.col("valid_from"), today, "closed")),
            F.when(F.col("_new").isNotNull(), version("_new", F.when(same, F.col("valid_from")).otherwise(today), never, "open")))
        (both.select(F.explode(F.filter(versions, lambda v: v.isNotNull())).alias("v"))
         .select("v.row.*", "v.valid_from", "v.valid_to", "v.state")
         .write.mode("overwrite").partitionBy("state").parquet(f"{self.path}/versions/export_day={day}"))
        # One row in one file appears at once or not at all.
        self.spark.createDataFrame([(day,)], "applied date").coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        return True
