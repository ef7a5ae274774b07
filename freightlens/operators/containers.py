"""Container-billed freight: load, status, margins and invoices per container.

Every per-container measure is aggregated on its own fact table first
(packages, container payments, expenses, receptions) and only the one-row-per-
container results are joined. Joining raw fact tables to each other would
multiply rows and inflate sums; aggregating first also lets the shuffles carry
partial sums instead of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import (PENDING, charge, dec, month_start, reception_text, status,
                                     zero)
from .common import exact_quantile_positions, left_join_lookup


def dispatched_containers(containers: DataFrame, dispatches: DataFrame) -> DataFrame:
    """Containers with the date and destination of their dispatch (NULL without one)."""
    d = dispatches.select("dispatch_id", "dispatch_date",
                          F.col("destination_id").alias("dispatch_destination_id"))
    return containers.join(d, "dispatch_id", "left")


def first_container_reception(receptions: DataFrame) -> DataFrame:
    """Earliest non-NULL reception date per container.

    A container received in two receptions counts once, at its first arrival.
    """
    return (receptions.where(F.col("container_id").isNotNull())
            .groupBy("container_id")
            .agg(F.min("reception_date").alias("reception_date")))


def package_totals(packages: DataFrame) -> DataFrame:
    """Per container: package count, feet loaded and charges receivable."""
    return (packages.groupBy("container_id")
            .agg(F.count("package_id").alias("package_count"),
                 F.sum("feet").alias("feet_loaded"),
                 F.sum(charge("feet", "price_per_foot")).alias("receivable")))


def container_tracking(containers: DataFrame, dispatches: DataFrame,
                       receptions: DataFrame) -> DataFrame:
    """Status of each container for each of its receptions.

    One row per container and matching reception row, or one row for a
    container never received; a container received twice appears twice.
    """
    recs = (receptions.where(F.col("container_id").isNotNull())
            .select("container_id", "reception_date"))
    rows = (dispatched_containers(containers, dispatches)
            .join(recs, "container_id", "left"))
    return rows.select("container_id", "container_number", "dispatch_date",
                       status("dispatch_date", "reception_date").alias("status"))


def _container_base(containers: DataFrame, dispatches: DataFrame, receptions: DataFrame,
                    packages: DataFrame) -> DataFrame:
    base = (dispatched_containers(containers, dispatches)
            .join(first_container_reception(receptions), "container_id", "left")
            .join(package_totals(packages), "container_id", "left"))
    return base.withColumn("status", status("dispatch_date", "reception_date"))


def container_load(containers: DataFrame, dispatches: DataFrame, receptions: DataFrame,
                   packages: DataFrame) -> DataFrame:
    """Load of each container: status, first reception, capacity, feet loaded and package count."""
    base = _container_base(containers, dispatches, receptions, packages)
    return base.select(
        "container_id", "container_number", "dispatch_date", "status",
        reception_text("reception_date", PENDING).alias("reception_text"),
        "capacity_feet",
        dec(zero("feet_loaded"), 38, 3).alias("feet_loaded"),
        zero("package_count").cast("bigint").alias("package_count"))


def _margin_rows(containers: DataFrame, dispatches: DataFrame, receptions: DataFrame,
                 packages: DataFrame, container_payments: DataFrame,
                 expenses: DataFrame) -> DataFrame:
    received = (container_payments.groupBy("container_id")
                .agg(F.sum("amount").alias("received")))
    spent = (expenses.where(F.col("container_id").isNotNull())
             .groupBy("container_id").agg(F.sum("amount").alias("expenses")))
    base = (_container_base(containers, dispatches, receptions, packages)
            .join(received, "container_id", "left")
            .join(spent, "container_id", "left"))
    receivable = dec(zero("receivable"), 38, 5)
    received_c = dec(zero("received"), 38, 2)
    expenses_c = dec(zero("expenses"), 38, 2)
    return base.select(
        "container_id", "container_number", "status", "capacity_feet",
        dec(zero("feet_loaded"), 38, 3).alias("feet_loaded"),
        zero("package_count").cast("bigint").alias("package_count"),
        receivable.alias("receivable"),
        received_c.alias("received"),
        expenses_c.alias("expenses"),
        dec(receivable - received_c, 38, 5).alias("outstanding"),
        dec(receivable - expenses_c, 38, 5).alias("gross_margin"),
        "dispatch_destination_id", "dispatch_date")


MARGIN_COLUMNS = ("container_id", "container_number", "status", "capacity_feet", "feet_loaded",
                  "package_count", "receivable", "received", "expenses", "outstanding",
                  "gross_margin")


def container_margins(containers: DataFrame, dispatches: DataFrame, receptions: DataFrame,
                      packages: DataFrame, container_payments: DataFrame,
                      expenses: DataFrame) -> DataFrame:
    """Margin of each container.

    ``receivable`` is the sum of feet times price per foot of its packages,
    ``received`` its container payments, ``expenses`` its expenses;
    ``outstanding = receivable - received`` and
    ``gross_margin = receivable - expenses``. Zero-filled, unrounded.
    """
    return _margin_rows(containers, dispatches, receptions, packages, container_payments,
                        expenses).select(*MARGIN_COLUMNS)


def margin_by_destination_month(containers: DataFrame, dispatches: DataFrame,
                                receptions: DataFrame, packages: DataFrame,
                                container_payments: DataFrame, expenses: DataFrame) -> DataFrame:
    """Container margins rolled up by dispatch destination and dispatch month."""
    rows = _margin_rows(containers, dispatches, receptions, packages, container_payments,
                        expenses)
    return (rows.groupBy(F.col("dispatch_destination_id").alias("destination_id"),
                         month_start("dispatch_date").alias("period"))
            .agg(F.count("container_id").alias("container_count"),
                 dec(F.sum("receivable"), 38, 5).alias("receivable"),
                 dec(F.sum("received"), 38, 2).alias("received"),
                 dec(F.sum("expenses"), 38, 2).alias("expenses"),
                 dec(F.sum("gross_margin"), 38, 5).alias("gross_margin")))


def container_client_invoices(packages: DataFrame, clients: DataFrame,
                              containers: DataFrame) -> DataFrame:
    """Invoice total per container and client from the packages.

    Packages of a NULL or unknown container are gathered under ``NONE``;
    packages of an unknown client keep a NULL client. Containers without
    packages do not appear. Pairs are pre-summed before the lookups, so the
    joins see one row per (container, client) pair rather than per package.
    Pairs without a container or a client match nothing and are spread over all tasks.
    """
    pairs = (packages.groupBy("container_id", "client_id")
             .agg(F.sum(charge("feet", "price_per_foot")).alias("invoice_total")))
    known_containers = containers.select("container_id", F.lit(True).alias("_known_container"))
    known_clients = clients.select("client_id", "client_name", "phone",
                                   F.lit(True).alias("_known_client"))
    contained = left_join_lookup(pairs, known_containers, "container_id", "client_id")
    resolved = (left_join_lookup(contained, known_clients, "client_id", "container_id")
                .select(F.when(F.col("_known_container"), F.col("container_id"))
                        .otherwise(F.lit("NONE")).alias("container_id"),
                        F.when(F.col("_known_client"), F.col("client_id")).alias("client_id"),
                        "client_name", "phone", "invoice_total"))
    return (resolved.groupBy("container_id", "client_id", "client_name", "phone")
            .agg(dec(F.sum("invoice_total"), 38, 5).alias("invoice_total"))
            .select("client_id", "client_name", "phone", "container_id", "invoice_total"))


def container_client_balance(clients: DataFrame, packages: DataFrame,
                             container_payments: DataFrame) -> DataFrame:
    """Container-freight balance of every client: package charges due minus payments made.

    Zero-filled and unrounded; a positive balance means the client owes.
    """
    due = (packages.groupBy("client_id")
           .agg(F.count("package_id").alias("package_count"),
                F.sum("feet").alias("feet_used"),
                F.sum(charge("feet", "price_per_foot")).alias("amount_due")))
    paid = container_payments.groupBy("client_id").agg(F.sum("amount").alias("amount_paid"))
    rows = (clients.select("client_id", "client_name")
            .join(due, "client_id", "left")
            .join(paid, "client_id", "left"))
    amount_due = dec(zero("amount_due"), 38, 5)
    amount_paid = dec(zero("amount_paid"), 38, 2)
    return rows.select(
        "client_id", "client_name",
        zero("package_count").cast("bigint").alias("package_count"),
        dec(zero("feet_used"), 38, 3).alias("feet_used"),
        amount_due.alias("amount_due"),
        amount_paid.alias("amount_paid"),
        dec(amount_due - amount_paid, 38, 5).alias("balance"))


def container_utilization(containers: DataFrame, packages: DataFrame) -> DataFrame:
    """Feet loaded against capacity for each container with a positive capacity."""
    loaded = packages.groupBy("container_id").agg(F.sum("feet").alias("feet_loaded"))
    rows = (containers.where(F.col("capacity_feet") > 0)
            .select("container_id", "capacity_feet")
            .join(loaded, "container_id", "left"))
    feet = dec(zero("feet_loaded"), 38, 3)
    return rows.select(
        "container_id", "capacity_feet", feet.alias("feet_loaded"),
        (feet.cast("double") / F.col("capacity_feet").cast("double")).alias("fill_ratio"),
        (feet > F.col("capacity_feet")).alias("over_capacity"))


def container_payment_mismatch(container_payments: DataFrame, packages: DataFrame,
                               containers: DataFrame) -> DataFrame:
    """Container payments by a client with no package in the (known) container paid for."""
    owners = packages.select("container_id", "client_id").distinct()
    return (container_payments
            .where(F.col("client_id").isNotNull() & F.col("container_id").isNotNull())
            .join(containers.select("container_id"), "container_id", "left_semi")
            .join(owners, ["container_id", "client_id"], "left_anti")
            .select("payment_id", "payment_date", "client_id", "container_id", "amount"))


def container_turnaround_by_destination(containers: DataFrame, dispatches: DataFrame,
                                        receptions: DataFrame) -> DataFrame:
    """Days from dispatch to first reception of containers, per dispatch destination.

    Containers count when their dispatch has a date and they have a non-NULL
    first reception; the days can be zero or negative. Per destination (NULL
    is one group): count, min, median (the ceil(n/2)-th smallest), 90th
    percentile (the ceil(0.9 n)-th smallest), max and mean. The order
    statistics are exact, taken on a per-destination histogram of days.
    """
    days = (dispatched_containers(containers, dispatches)
            .join(first_container_reception(receptions), "container_id", "inner")
            .where(F.col("dispatch_date").isNotNull() & F.col("reception_date").isNotNull())
            .select(F.col("dispatch_destination_id").alias("destination_id"),
                    F.datediff("reception_date", "dispatch_date").alias("turnaround_days")))
    n = F.col("n")
    ranks = exact_quantile_positions(days, ["destination_id"], "turnaround_days", {
        "median_days": F.floor((n + 1) / 2),
        "p90_days": F.floor((n * 9 + 9) / 10),
    })
    stats = (days.groupBy("destination_id")
             .agg(F.count(F.lit(1)).alias("received_count"),
                  F.min("turnaround_days").alias("min_days"),
                  F.max("turnaround_days").alias("max_days"),
                  F.avg(F.col("turnaround_days").cast("double")).alias("avg_days")))
    return (stats.join(ranks, stats["destination_id"].eqNullSafe(ranks["destination_id"]), "inner")
            .select(stats["destination_id"], "received_count",
                    F.col("min_days").cast("int").alias("min_days"),
                    F.col("median_days").cast("int").alias("median_days"),
                    F.col("p90_days").cast("int").alias("p90_days"),
                    F.col("max_days").cast("int").alias("max_days"), "avg_days"))
