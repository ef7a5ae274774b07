"""Planning analytics jobs over an export folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import analytics, treasury
from ..sources.tables import FreightTables


def approx_distinct_clients_by_destination_month(spark: SparkSession, base_dir: str) -> DataFrame:
    t = FreightTables(spark, base_dir)
    return analytics.approx_distinct_clients_by_destination_month(t.shipments, t.parcels)


def approx_parcel_weight_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    t = FreightTables(spark, base_dir)
    return analytics.approx_parcel_weight_quantiles(t.shipments, t.parcels)


def heavy_hitter_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.heavy_hitter_clients(FreightTables(spark, base_dir).parcels)


def parcel_audit_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.parcel_audit_sample(FreightTables(spark, base_dir).parcels)


def expense_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.expense_outliers(FreightTables(spark, base_dir).expenses)


def transit_time_model(spark: SparkSession, base_dir: str) -> DataFrame:
    t = FreightTables(spark, base_dir)
    return analytics.transit_time_model(t.shipments, t.parcels, t.receptions)


def receipts_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    payments = FreightTables(spark, base_dir).payments
    return analytics.receipts_forecast(treasury.monthly_payments(payments))
