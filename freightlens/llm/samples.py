"""Bounded training samples and shared pieces of the learned operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(key: str, folds: int = 5) -> Column:
    """The fold of a row: the CRC-32 of its key as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def sample_rows(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` rows, chosen by a hash of their key so that reruns choose the same."""
    return rows.orderBy(F.xxhash64(F.lit("training sample"), F.col(key)), key).limit(size)


def sample_each(rows: DataFrame, group: str, key: str, size: int, groups: int) -> DataFrame:
    """At most ``size`` rows in all, spread evenly over the ``groups`` largest groups, by the same hash.

    One pass finds the sample of every group. A row takes part only if its hash is
    among the lowest of its group, by a margin that leaves over twice as many as
    wanted, so few rows are moved even from a group that holds most of the table.
    """
    largest = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).orderBy(F.desc("_n"), group).limit(groups)
    found = largest.count()
    each = -(-size // max(found, 1))
    drawn = F.xxhash64(F.lit("training sample"), F.col(key))
    low = drawn / F.lit(2.0 ** 64) + 0.5 <= (2 * each + 50) / F.col("_n")
    place = F.row_number().over(Window.partitionBy(group).orderBy(drawn, key))
    return rows.join(F.broadcast(largest), group).where(low).withColumn("_place", place).where(F.col("_place") <= each).drop("_n", "_place")
