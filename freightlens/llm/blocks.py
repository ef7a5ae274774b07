"""Comparing the members of long lists in blocks, so that no task holds a whole list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_blocks(listed: DataFrame, lists: list[str], member: str, size: int) -> DataFrame:
    """Prepare lists of members for comparison; lists with a single member are dropped.

    Lists of up to ``size`` members stay whole. Longer ones are cut into blocks
    by a hash of the member, and every pair of blocks ``(_i, _j)`` becomes a group of
    its own: a row is repeated once per block of its list, and every two members
    meet in some group. ``_own`` is the member's block.
    """
    lengths = listed.groupBy(*lists).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / size).cast("int")
    return (listed.join(lengths, lists)
            .withColumn("_own", F.pmod(F.xxhash64(member), blocks).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumns({"_i": F.least("_own", "_other"), "_j": F.greatest("_own", "_other")})
            .drop("_n", "_other"))
