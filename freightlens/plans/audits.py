"""Data-quality jobs over a whole export folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.names import concat_names
from ..operators import quality, repair
from ..sources.tables import FREIGHT_TABLES, FreightTables, table_path
from .output import result_path, write_result


def _all_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    t = FreightTables(spark, base_dir)
    return {name: t.table(name) for name in FREIGHT_TABLES}


def audit_primary_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.audit_primary_keys(_all_tables(spark, base_dir))


def audit_reception_uniqueness(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.audit_reception_uniqueness(FreightTables(spark, base_dir).receptions)


def audit_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.audit_foreign_keys(_all_tables(spark, base_dir))


def audit_declared_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.audit_declared_status(FreightTables(spark, base_dir).shipments)


def audit_text_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.audit_text_lengths(_all_tables(spark, base_dir))


def data_quality_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the violating rows with a side table per check, then count them.

    The counts are taken from the written side tables, so the checks run once.
    Returns the written summary table.
    """
    path = result_path(spark, base_dir, "data_quality_audit_violations")
    found = quality.violating_rows(_all_tables(spark, base_dir))
    found.write.mode("overwrite").partitionBy("check").parquet(path)
    written = spark.read.schema(found.schema).parquet(path)
    return write_result(spark, quality.summarize_violations(written), base_dir, "data_quality_audit")


def client_duplicate_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.client_duplicate_candidates(FreightTables(spark, base_dir).client_accounts)


def client_names_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Client names folded into one text per segment (``notes``), in client-id order."""
    clients = FreightTables(spark, base_dir).client_accounts
    return concat_names(clients, "client_name", "client_id", ["notes"]).select(
        "notes", "name_count", "names")


def repair_reference_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all tables with repaired references as a new export, and a log of the repairs.

    The new export folder can be read like the one it was made from, which stays as
    it is. Returns the written counts per reference column.
    """
    tables = _all_tables(spark, base_dir)
    result = repair.repair_reference_codes(tables)
    for name, rows in result.tables.items():
        rows.write.mode("overwrite").parquet(table_path(result_path(spark, base_dir, "repaired_export"), name))
    result.log.write.mode("overwrite").parquet(result_path(spark, base_dir, "repaired_references"))
    return write_result(spark, result.report, base_dir, "repair_reference_codes")
