"""Loading jobs for exported batches whose layout changed over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..sources.evolve import apply_date_defaults, read_batches
from ..sources.tables import SCHEMAS


def merge_container_payment_schemas(spark: SparkSession, batch_paths: list[str],
                                    out_path: str) -> DataFrame:
    """Read container payment batches from before and after ``container_id`` and
    ``voucher`` were added as one table, and write it with the widened schema."""
    merged = read_batches(spark, batch_paths, SCHEMAS["container_payments"])
    merged.write.mode("overwrite").parquet(out_path)
    return spark.read.schema(SCHEMAS["container_payments"]).parquet(out_path)


def expenses_with_load_date(expenses: DataFrame, as_of: dt.date) -> DataFrame:
    """Expense rows in declared column order, an absent ``expense_date`` set to the load date."""
    return apply_date_defaults(expenses, "expense_date", as_of, SCHEMAS["expenses"])
