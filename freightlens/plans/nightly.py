"""The nightly run: load the raw exports, publish the main reports, purge old shipments."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import accounts, containers, maintenance, shipments, treasury
from ..operators.common import distinct_parcels, distinct_payments, mark_distinct
from ..sources import loader
from ..sources.tables import FreightTables
from .output import result_path, write_result

# Reports published by the nightly run, in build order.
PUBLISHED_REPORTS = ("client_balance_credit", "client_balance_due", "shipment_tracking",
                     "shipment_summary", "shipment_cost", "container_load", "container_margins",
                     "container_client_balance", "container_client_invoices", "cash_on_hand")


def load_raw_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the twelve raw exports into typed tables with copies dropped and conflicts quarantined."""
    out = result_path(spark, base_dir, "load_raw_tables")
    report = loader.load_raw_tables(spark, base_dir, out)
    return write_result(spark, report, base_dir, "load_raw_tables_report")


def cash_on_hand_from_costs(t: FreightTables, costs: DataFrame) -> DataFrame:
    """The cash-on-hand chain built over a shipment cost table."""
    budget = treasury.monthly_budget(t.budgets)
    ledger = treasury.monthly_ledger(
        treasury.budget_vs_shipments(budget, treasury.monthly_shipments(costs)),
        treasury.monthly_payments(t.payments))
    return treasury.cash_on_hand(treasury.monthly_net(ledger))


def build_reports(t: FreightTables) -> dict[str, Callable[[dict[str, DataFrame]], DataFrame]]:
    """Builders of the published reports over one set of tables.

    Each builder receives the reports published before it, so the cash chain
    reads the written shipment costs instead of recomputing them.
    """
    return {
        "client_balance_credit": lambda done: accounts.client_balance_credit(
            t.client_accounts, t.parcels, t.payments),
        "client_balance_due": lambda done: accounts.client_balance_due(
            t.client_accounts, t.parcels, t.payments),
        "shipment_tracking": lambda done: shipments.shipment_tracking(t.shipments, t.receptions),
        "shipment_summary": lambda done: shipments.shipment_summary(
            t.shipments, t.parcels, t.receptions, t.expenses, t.destinations),
        "shipment_cost": lambda done: shipments.shipment_cost(
            t.shipments, t.receptions, t.destinations, t.parcels, t.expenses),
        "container_load": lambda done: containers.container_load(
            t.containers, t.dispatches, t.receptions, t.container_packages),
        "container_margins": lambda done: containers.container_margins(
            t.containers, t.dispatches, t.receptions, t.container_packages,
            t.container_payments, t.expenses),
        "container_client_balance": lambda done: containers.container_client_balance(
            t.client_accounts, t.container_packages, t.container_payments),
        "container_client_invoices": lambda done: containers.container_client_invoices(
            t.container_packages, t.client_accounts, t.containers),
        "cash_on_hand": lambda done: cash_on_hand_from_costs(t, done["shipment_cost"]),
    }


def publish_reports(spark: SparkSession, base_dir: str, parallel_jobs: int = 4) -> DataFrame:
    """Build the main reports, write each under one folder and register it by name.

    Each report is written in overwrite mode to its own folder and registered
    as a temporary view of that name over the written files, so reading a
    report by name gives exactly the rows written. A run stopped midway is
    rerun from the start and leaves the same outputs. Returns one row per
    report with its row count.
    """
    raw = FreightTables(spark, base_dir)
    # Four reports read parcels and payments without re-sent copies. The copies
    # are dropped once, the result is written as a table of its own
    # and marked distinct, so no report shuffles the largest table again for it
    # and each reads only the columns it needs.
    # No published report shows the free texts, so they are left out.
    def without_copies(name: str, rows: DataFrame, key: str) -> DataFrame:
        return mark_distinct(write_result(spark, rows, base_dir, f"published_inputs/{name}"), key)

    t = raw.replace(
        parcels=without_copies("parcels", distinct_parcels(raw.parcels.drop("details")), "parcel_id"),
        payments=without_copies("payments", distinct_payments(raw.payments.drop("reason")), "payment_id"))
    builders = build_reports(t)
    published: dict[str, DataFrame] = {}

    def publish(name: str) -> None:
        path = result_path(spark, base_dir, f"published/{name}")
        builders[name](published).write.mode("overwrite").parquet(path)
        published[name] = spark.read.parquet(path)

    # Reports that read only raw tables are independent Spark jobs; submitting
    # them together lets the scheduler fill the cluster with several of them.
    # The cash chain reads the written shipment costs, so it runs after them.
    first = [name for name in PUBLISHED_REPORTS if name != "cash_on_hand"]
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        for future in [pool.submit(publish, name) for name in first]:
            future.result()
    publish("cash_on_hand")
    counts = []
    for name in PUBLISHED_REPORTS:
        published[name].createOrReplaceTempView(name)
        counts.append(spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("report_name"), "row_count"))
    summary = counts[0]
    for more in counts[1:]:
        summary = summary.unionByName(more)
    return summary


def shipment_purge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purge shipments shipped before July 2020 with their receptions, unless still referenced.

    Writes the remaining shipments and receptions tables and returns the
    written per-candidate report.
    """
    t = FreightTables(spark, base_dir)
    result = maintenance.shipment_purge(t.shipments, t.receptions, t.parcels, t.expenses)
    report = write_result(spark, result.report, base_dir, "shipment_purge")
    result.shipments.write.mode("overwrite").parquet(
        result_path(spark, base_dir, "shipment_purge_remaining/shipments"))
    result.receptions.write.mode("overwrite").parquet(
        result_path(spark, base_dir, "shipment_purge_remaining/receptions"))
    return report
