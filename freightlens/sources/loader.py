"""Nightly load of the raw exports into typed tables.

Each export is read with its declared schema, re-sent exact copies are dropped,
and every distinct row whose first column is missing or shared with another
distinct row is moved to a quarantine table tagged with its table name. The
outputs are written in overwrite mode, so a rerun replaces them and a run
stopped midway is simply rerun.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.common import join_dimension
from .tables import FREIGHT_TABLES, read_table

# How often a distinct row came in the export.
COPIES = "_copies"


def shared_keys(distinct: DataFrame) -> DataFrame:
    """The values of the first column that several distinct rows hold, each once."""
    key = distinct.columns[0]
    return (distinct.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(key))


def split_clean_rows(df: DataFrame, already_distinct: bool = False,
                     conflicts: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Distinct rows split into (written, quarantined) by their first column.

    A distinct row is written when its first column is non-NULL and no other
    distinct row has the same value; all others are quarantined. Values are
    not altered. Distinct rows treat NULL as equal to NULL.

    ``conflicts`` may give the rows' ``shared_keys``, persisted, so that they
    are found once for both parts. They are counted first: conflicts are rare,
    and a short list of them is broadcast, which leaves the rows in place.
    """
    key = df.columns[0]
    distinct = df if already_distinct else df.distinct()
    conflicts = shared_keys(distinct) if conflicts is None else conflicts
    written = join_dimension(distinct.where(F.col(key).isNotNull()), conflicts, key, "left_anti")
    quarantined = (distinct.where(F.col(key).isNull())
                   .unionByName(join_dimension(distinct, conflicts, key, "left_semi")))
    return written, quarantined


def load_raw_tables(spark: SparkSession, base_dir: str, out_dir: str,
                    tables: tuple[str, ...] = FREIGHT_TABLES, parallel_jobs: int = 4) -> DataFrame:
    """Load every raw export into ``out_dir/tables/<name>`` and report the counts.

    Quarantined rows of all tables go to ``out_dir/quarantine``, one folder per
    table, each row serialized as JSON beside its table name so that tables of
    different schemas share one layout. Returns one row per table:
    ``rows_read``, ``rows_distinct``, ``rows_written``, ``rows_quarantined``.
    """
    root = out_dir.rstrip("/")

    def load(name: str) -> tuple[str, int, int, int, int]:
        raw = read_table(spark, base_dir, name)
        # Both outputs are cut from the same distinct rows. Keeping them, and how
        # often each came, spares another pass over the export for either output and the counts.
        distinct = (raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias(COPIES))
                    .persist(StorageLevel.MEMORY_AND_DISK))
        conflicts = shared_keys(distinct).persist(StorageLevel.MEMORY_AND_DISK)
        written, quarantined = split_clean_rows(distinct, already_distinct=True, conflicts=conflicts)
        # The rows are counted while they are written.
        counts = F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(COPIES), F.lit(0)).alias("read")
        stored, held = Observation(), Observation()
        (written.observe(stored, *counts).drop(COPIES)
         .write.mode("overwrite").parquet(f"{root}/tables/{name}"))
        # The folder name carries the table name, so reading the quarantine
        # root yields (row, table_name) for every table at once.
        (quarantined.observe(held, *counts)
         .select(F.to_json(F.struct(*[F.col(c) for c in raw.columns])).alias("row"))
         .write.mode("overwrite").parquet(f"{root}/quarantine/table_name={name}"))
        conflicts.unpersist()
        distinct.unpersist()
        clean, set_aside = stored.get, held.get
        return (name, clean["read"] + set_aside["read"], clean["rows"] + set_aside["rows"],
                clean["rows"], set_aside["rows"])

    # The tables load independently; several are submitted at once so small
    # tables do not wait behind the large ones.
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        report = list(pool.map(load, tables))
    return spark.createDataFrame(report, "table_name string, rows_read bigint, rows_distinct bigint, "
                                         "rows_written bigint, rows_quarantined bigint")
