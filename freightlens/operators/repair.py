"""Repair of references typed in other case or with stray spaces."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .common import join_dimension
from .quality import FOREIGN_KEYS


def folded(code: str | Column) -> Column:
    """A code without leading and trailing spaces and in lower case."""
    return F.lower(F.trim(code))


class Repair(NamedTuple):
    """The repaired tables, every repaired value with its new code, and the counts per reference column."""

    tables: dict[str, DataFrame]
    log: DataFrame
    report: DataFrame


def reference_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Every distinct value of every reference column with its number of rows; each table is read once."""
    parts = []
    for table in dict.fromkeys(child for child, *_ in FOREIGN_KEYS):
        columns = [F.struct(F.lit(column).alias("column_name"), F.lit(parent).alias("parent"), F.col(column).alias("value"))
                   for child, column, parent, _ in FOREIGN_KEYS if child == table]
        parts.append(tables[table].select(F.lit(table).alias("table_name"), F.explode(F.array(*columns)).alias("x"))
                     .select("table_name", "x.*").where(F.col("value").isNotNull()))
    return (reduce(DataFrame.unionByName, parts).groupBy("table_name", "column_name", "parent", "value")
            .agg(F.count(F.lit(1)).alias("row_count")))


def repair_reference_codes(tables: dict[str, DataFrame]) -> Repair:
    """Replace references that match no parent key by the one key they match without regard to case and outer spaces.

    A reference that equals a parent key is sound. One that equals exactly one key
    after folding both becomes that key. All others are unresolved and stay. Parent keys never change.

    All reference columns are reduced to their distinct values and settled together, so a code
    that many rows share is looked up once. Only the repaired values, mostly few, are then
    joined to the tables.
    """
    parents = {parent: key for _, _, parent, key in FOREIGN_KEYS}
    keys = reduce(DataFrame.unionByName, [tables[parent].select(F.lit(parent).alias("parent"), F.col(key).alias("code"))
                                          .where(F.col(key).isNotNull()) for parent, key in parents.items()])
    by_folded = (keys.groupBy("parent", folded("code").alias("folded"))
                 .agg(F.min("code").alias("code"), F.max("code").alias("last"), F.collect_set("code").alias("codes")))
    # Values meet all keys of the same folded form at once: an equal one makes them sound, a single one repairs them.
    sound = F.array_contains("codes", F.col("value"))
    repaired = ~sound & (F.col("code") == F.col("last"))
    ensure_checkpoint_dir(keys.sparkSession)
    values = (reference_values(tables).withColumn("folded", folded("value")).join(by_folded, ["parent", "folded"], "left")
              .select("table_name", "column_name", "value", "row_count", F.coalesce(sound, F.lit(False)).alias("sound"),
                      F.when(repaired, F.col("code")).alias("code")).checkpoint())
    log = values.where(F.col("code").isNotNull()).select("table_name", "column_name", "value", F.col("code").alias("new_code"), "row_count")

    every = keys.sparkSession.createDataFrame([(child, column) for child, column, *_ in FOREIGN_KEYS],
                                              "table_name string, column_name string")
    rows = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("row_count"))), F.lit(0)).alias
    report = (every.join(values, ["table_name", "column_name"], "left").groupBy("table_name", "column_name")
              .agg(rows(F.col("sound"))("sound_rows"), rows(F.col("code").isNotNull())("repaired_rows"),
                   rows(~F.col("sound") & F.col("code").isNull())("unresolved_rows")))

    result = dict(tables)
    for table, column, *_ in FOREIGN_KEYS:
        codes = log.where((F.col("table_name") == table) & (F.col("column_name") == column)).select(
            F.col("value").alias(column), "new_code")
        columns = tables[table].columns
        result[table] = (join_dimension(result[table], codes, column, "left")
                         .withColumn(column, F.coalesce("new_code", column)).select(*columns))
    return Repair(result, log, report)


def _repair_sql() -> str:
    parts = []
    for child, column, parent, key in FOREIGN_KEYS:
        parts.append(f"""
SELECT '{child}' AS table_name, '{column}' AS column_name,
       CAST(count(*) FILTER (equal > 0) AS BIGINT) AS sound_rows,
       CAST(count(*) FILTER (equal = 0 AND alike = 1) AS BIGINT) AS repaired_rows,
       CAST(count(*) FILTER (equal = 0 AND alike <> 1) AS BIGINT) AS unresolved_rows
FROM (SELECT (SELECT count(*) FROM {parent} p WHERE p.{key} = c.{column}) AS equal,
             (SELECT count(DISTINCT p.{key}) FROM {parent} p WHERE lower(trim(p.{key}, ' ')) = lower(trim(c.{column}, ' '))) AS alike
      FROM {child} c WHERE c.{column} IS NOT NULL)""")
    return "\nUNION ALL\n".join(parts)


REPAIR_REFERENCE_CODES = _repair_sql()
