"""Schema changes and column defaults when loading exported batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def evolve_schema(batches: list[DataFrame], schema: T.StructType | None = None) -> DataFrame:
    """Read batches written before and after columns were added as one table.

    Batches lacking a column read NULL in it. With ``schema`` the result has
    exactly those columns, in that order and with those types; otherwise the
    widest batch's columns come first.
    """
    merged = batches[0]
    for batch in batches[1:]:
        merged = merged.unionByName(batch, allowMissingColumns=True)
    if schema is None:
        return merged
    present = set(merged.columns)
    return merged.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def read_batches(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """Read Parquet batches of one table, each with the columns it was written with.

    Every batch keeps its own stored schema; ``evolve_schema`` then widens
    them to ``schema``, so batches from before a column was added read NULL
    in it.
    """
    return evolve_schema([spark.read.parquet(p) for p in paths], schema)


def apply_date_defaults(df: DataFrame, column: str, as_of: dt.date,
                        schema: T.StructType | None = None) -> DataFrame:
    """Give an absent date column its declared default, the load date ``as_of``.

    A batch that has the column keeps its values, explicit NULLs included;
    only a missing column takes the default. With ``schema`` the columns are
    put in declared order and types.
    """
    if column not in df.columns:
        df = df.withColumn(column, F.lit(as_of).cast("date"))
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
