"""Client names: folding a column into one text per group, and normalizing names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def concat_names(df: DataFrame, name: str, order_by: str, group_by: list[str],
                 sep: str = "", chunk_prefix: int = 7) -> DataFrame:
    """Fold ``name`` into one text per group, in ascending ``order_by`` (byte order).

    NULL names are skipped and there is no length limit; a group without names
    gets empty text. ``name_count`` counts the names folded.

    The fold runs in two steps so that no task sorts a whole group: rows are
    first folded per (group, ``order_by`` prefix), in parallel, and the chunk
    texts are then joined in prefix order; a chunk without names adds nothing,
    not even a separator. Byte order of prefixes agrees with
    byte order of the whole values, so the result equals one ordered fold.
    """
    prefix = F.substring(F.col(order_by), 1, chunk_prefix).alias("_chunk")
    named = df.select(*group_by, order_by, name, prefix)
    chunks = (named.groupBy(*group_by, "_chunk")
              .agg(F.count(name).alias("_names"),
                   F.expr(f"listagg(`{name}`, {_sql_text(sep)}) "
                          f"WITHIN GROUP (ORDER BY `{order_by}`)").alias("_text")))
    pieces = F.array_sort(F.collect_list(F.struct(
        F.coalesce(F.col("_chunk"), F.lit("")).alias("k"), F.col("_chunk").isNotNull().alias("n"),
        F.col("_text").alias("t"))))
    return (chunks.groupBy(*group_by)
            .agg(F.sum("_names").cast("bigint").alias("name_count"), pieces.alias("_pieces"))
            .select(*group_by, "name_count",
                    F.array_join(F.transform("_pieces", lambda p: p["t"]), sep).alias("names")))


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def normalize_name(text: str | None) -> str | None:
    """Unicode NFC, outer white space removed, inner runs of white space made one space,
    lower-cased by the Unicode default mapping. Empty results become NULL."""
    if text is None:
        return None
    folded = " ".join(unicodedata.normalize("NFC", text).split()).lower()
    return folded or None


def normalized_name(column):
    """Vectorized ``normalize_name`` of a string column, evaluated on Arrow batches."""
    def normalize_batch(names: pd.Series) -> pd.Series:
        return names.map(lambda name: normalize_name(name) if isinstance(name, str) else None)

    return F.pandas_udf(normalize_batch, T.StringType())(column)
