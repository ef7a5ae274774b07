"""Streaming jobs that keep reports current as new rows arrive.

Each job reads its feeds with Structured Streaming from folders of Parquet
files, in file order, a bounded number of files per micro-batch. Per-key state
(first reception per shipment, running totals per client, month or container,
the ids already seen) lives in Spark's state store under the job's checkpoint
folder, together with the stream's progress. Every micro-batch emits the keys
it changed with their full current values, and those rows are upserted into the
report table, so a job stopped at any point resumes from its checkpoint
without losing or double counting rows.

No watermark is set: a payment dated months back still updates its month, and
a re-sent copy arriving at any time is still recognised. The state therefore
grows with the number of distinct ids; ``build_session`` selects the RocksDB
state store provider, which keeps it on local disk rather than the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.expressions import (PENDING, charge, dec, month_start, period_columns,
                                     reception_text, status, zero)
from ..sources.tables import SCHEMAS
from .keyed_table import KeyedTable


def read_feed(spark: SparkSession, path: str, schema: T.StructType,
              files_per_batch: int = 16) -> DataFrame:
    """A stream of the Parquet files arriving in ``path``, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


def _run_to_end(changes: DataFrame, checkpoint: str, merge) -> None:
    """Process everything available now, in micro-batches, then stop."""
    query = (changes.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(merge)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


# Shipment status from a reception feed

def tracking_rows(shipments: DataFrame, first_receptions: DataFrame) -> DataFrame:
    """Shipment tracking rows from shipments and their first reception dates."""
    rows = shipments.join(first_receptions, "shipment_id", "left")
    return rows.select("shipment_id", "ship_date", "destination_id", "label",
                       status("ship_date", "reception_date").alias("status"),
                       reception_text("reception_date", PENDING).alias("reception_text"))


def shipment_status_stream(spark: SparkSession, shipments: DataFrame, receptions_path: str,
                           table_path: str, checkpoint: str, files_per_batch: int = 16) -> DataFrame:
    """Keep every shipment's status current as receptions arrive.

    The state is the earliest non-NULL reception date per shipment, so a late
    reception with an earlier date replaces the one applied before it.
    """
    table = KeyedTable(spark, table_path, ["shipment_id"])
    none = spark.createDataFrame([], "shipment_id string, reception_date date")
    if not table.exists():
        table.initialize(tracking_rows(shipments, none))
    first = (read_feed(spark, receptions_path, SCHEMAS["receptions"], files_per_batch)
             .where(F.col("shipment_id").isNotNull())
             .groupBy("shipment_id").agg(F.min("reception_date").alias("reception_date")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.upsert(tracking_rows(shipments.join(batch, "shipment_id", "left_semi"), batch))

    _run_to_end(first, checkpoint, merge)
    return table.read()


# Client balances from parcel and payment feeds

def _balance_rows(clients: DataFrame, totals: DataFrame) -> DataFrame:
    rows = clients.select("client_id", "client_name").join(totals, "client_id", "inner")
    amount_due = dec(zero("amount_due"), 38, 5)
    amount_paid = dec(zero("amount_paid"), 38, 2)
    return rows.select("client_id", "client_name",
                       F.col("parcel_count").cast("bigint").alias("parcel_count"),
                       dec("total_weight", 38, 3).alias("total_weight"),
                       amount_due.alias("amount_due"), amount_paid.alias("amount_paid"),
                       dec(amount_paid - amount_due, 38, 5).alias("balance"))


def client_balance_stream(spark: SparkSession, clients: DataFrame, parcels_path: str,
                          payments_path: str, table_path: str, checkpoint: str,
                          files_per_batch: int = 16) -> DataFrame:
    """Keep weight-billed client balances (payments minus freight due) current.

    Parcel and payment ids already seen are remembered in the state store, so
    a re-sent copy counts once even when it arrives batches or restarts later.
    """
    table = KeyedTable(spark, table_path, ["client_id"])
    if not table.exists():
        table.initialize(_balance_rows(clients, clients.select(
            "client_id", F.lit(None).cast("bigint").alias("parcel_count"),
            F.lit(None).cast("decimal(38,3)").alias("total_weight"),
            F.lit(None).cast("decimal(38,5)").alias("amount_due"),
            F.lit(None).cast("decimal(38,2)").alias("amount_paid"))))
    parcels = (read_feed(spark, parcels_path, SCHEMAS["parcels"], files_per_batch)
               .dropDuplicates(["parcel_id"])
               .select("client_id", F.lit(1).alias("parcel"), "weight_kg",
                       charge("weight_kg", "price_per_kg").alias("charge"),
                       F.lit(None).cast("decimal(18,2)").alias("amount")))
    payments = (read_feed(spark, payments_path, SCHEMAS["payments"], files_per_batch)
                .dropDuplicates(["payment_id"])
                .select("client_id", F.lit(None).cast("int").alias("parcel"),
                        F.lit(None).cast("decimal(12,3)").alias("weight_kg"),
                        F.lit(None).cast("decimal(25,5)").alias("charge"), "amount"))
    totals = (parcels.unionByName(payments).where(F.col("client_id").isNotNull())
              .groupBy("client_id")
              .agg(F.sum("parcel").alias("parcel_count"), F.sum("weight_kg").alias("total_weight"),
                   F.sum("charge").alias("amount_due"), F.sum("amount").alias("amount_paid")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.upsert(_balance_rows(clients, batch))

    _run_to_end(totals, checkpoint, merge)
    return table.read()


# Monthly receipts from the payment feed

def monthly_receipts_stream(spark: SparkSession, payments_path: str, table_path: str,
                            checkpoint: str, files_per_batch: int = 16) -> DataFrame:
    """Keep monthly payment counts and receipts current, late payments included."""
    table = KeyedTable(spark, table_path, ["period"])
    months = (read_feed(spark, payments_path, SCHEMAS["payments"], files_per_batch)
              .dropDuplicates(["payment_id"])
              .groupBy(month_start("payment_date").alias("period"))
              .agg(F.count(F.lit(1)).alias("payment_count"),
                   dec(F.sum("amount"), 38, 2).alias("receipts")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.select(*period_columns("period"), "payment_count", "receipts"))

    _run_to_end(months, checkpoint, merge)
    if not table.exists():
        return spark.createDataFrame([], "period date, year int, month int, month_name string, "
                                         "payment_count bigint, receipts decimal(38,2)")
    return table.read()


# Container load from package and reception feeds

def _load_rows(containers: DataFrame, dispatches: DataFrame, totals: DataFrame) -> DataFrame:
    d = dispatches.select("dispatch_id", "dispatch_date")
    rows = containers.join(d, "dispatch_id", "left").join(totals, "container_id", "inner")
    return rows.select("container_id", "container_number", "dispatch_date",
                       status("dispatch_date", "reception_date").alias("status"),
                       reception_text("reception_date", PENDING).alias("reception_text"),
                       "capacity_feet", dec(zero("feet_loaded"), 38, 3).alias("feet_loaded"),
                       zero("package_count").cast("bigint").alias("package_count"))


def container_load_stream(spark: SparkSession, containers: DataFrame, dispatches: DataFrame,
                          packages_path: str, receptions_path: str, table_path: str,
                          checkpoint: str, files_per_batch: int = 16) -> DataFrame:
    """Keep each container's load and status current as packages and receptions arrive."""
    table = KeyedTable(spark, table_path, ["container_id"])
    if not table.exists():
        table.initialize(_load_rows(containers, dispatches, containers.select(
            "container_id", F.lit(None).cast("decimal(22,3)").alias("feet_loaded"),
            F.lit(None).cast("bigint").alias("package_count"),
            F.lit(None).cast("date").alias("reception_date"))))
    packages = (read_feed(spark, packages_path, SCHEMAS["container_packages"], files_per_batch)
                .select("container_id", "feet", F.col("package_id"),
                        F.lit(None).cast("date").alias("reception_date")))
    receptions = (read_feed(spark, receptions_path, SCHEMAS["receptions"], files_per_batch)
                  .select("container_id", F.lit(None).cast("decimal(12,3)").alias("feet"),
                          F.lit(None).cast("string").alias("package_id"), "reception_date"))
    totals = (packages.unionByName(receptions).where(F.col("container_id").isNotNull())
              .groupBy("container_id")
              .agg(F.sum("feet").alias("feet_loaded"),
                   F.count("package_id").alias("package_count"),
                   F.min("reception_date").alias("reception_date")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.upsert(_load_rows(containers, dispatches, batch))

    _run_to_end(totals, checkpoint, merge)
    return table.read()


# Clean payment table from the payment feed

def payment_feed_ingest(spark: SparkSession, payments_path: str, table_path: str,
                        checkpoint: str, files_per_batch: int = 16) -> DataFrame:
    """Append each payment once to a clean table, however often it is re-sent.

    The ids already written are kept in the state store; the file sink commits
    each micro-batch's files atomically in its log, so a restart neither loses
    nor repeats a payment.
    """
    query = (read_feed(spark, payments_path, SCHEMAS["payments"], files_per_batch)
             .dropDuplicates(["payment_id"])
             .writeStream.format("parquet").outputMode("append")
             .option("path", table_path).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(SCHEMAS["payments"]).parquet(table_path)
