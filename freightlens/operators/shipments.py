"""Weight-billed shipments: status, destinations, parcels, expenses and cost.

A shipment's status comes from its ship date and its earliest reception. Its
freight is the sum of weight times price per kilogram over its parcels (re-sent
copies once); its other costs are the expenses carrying its id and no
container. Parcels and expenses that match no shipment are gathered on one row
with a NULL ``shipment_id``, as the reports of the weight-billing line show
them.

Per-shipment sums are aggregated before they meet the shipments, and NULL keys,
which can never match, are split off before outer joins so that they do not
all hash to one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import (DECLARED_STATUSES, PENDING, PENDING_SUMMARY,
                                     PENDING_UNASSIGNED, STATUS_IN_TRANSIT, STATUS_RECEIVED, charge,
                                     dec, month_start, reception_text, round2, status, zero)
from .common import (distinct_parcels, exact_quantile_positions, join_dimension, parcel_totals,
                     unused_keys)


def first_shipment_reception(receptions: DataFrame) -> DataFrame:
    """Earliest non-NULL reception date per shipment; container receptions play no part."""
    return (receptions.where(F.col("shipment_id").isNotNull())
            .groupBy("shipment_id")
            .agg(F.min("reception_date").alias("reception_date")))


def shipments_received(shipments: DataFrame, receptions: DataFrame) -> DataFrame:
    """Shipments with their first reception date and computed status."""
    return (shipments.join(first_shipment_reception(receptions), "shipment_id", "left")
            .withColumn("status", status("ship_date", "reception_date")))


def shipment_tracking(shipments: DataFrame, receptions: DataFrame,
                      placeholder: str = PENDING) -> DataFrame:
    """Every shipment with its computed status and reception date or placeholder."""
    return shipments_received(shipments, receptions).select(
        "shipment_id", "ship_date", "destination_id", "label", "status",
        reception_text("reception_date", placeholder).alias("reception_text"))


def shipments_with_destinations(shipments: DataFrame, receptions: DataFrame,
                                destinations: DataFrame) -> DataFrame:
    """Tracked shipments with their destination name, plus destinations no shipment uses.

    The unused destinations come last with every shipment column NULL. The
    destination lookup is broadcast when small, so a popular destination does
    not gather its shipments in one task.
    """
    names = destinations.select("destination_id", "destination_name")
    tracked = join_dimension(shipment_tracking(shipments, receptions), names, "destination_id")
    unused = unused_keys(names, "destination_id", shipments, "destination_id")
    return (tracked.unionByName(unused, allowMissingColumns=True)
            .select("shipment_id", "ship_date", "destination_id", "label", "status",
                    "reception_text", "destination_name"))


def shipment_parcel_lines(shipments: DataFrame, receptions: DataFrame, destinations: DataFrame,
                          parcels: DataFrame) -> DataFrame:
    """Shipments with destinations full-joined to their parcels.

    Empty shipments and unused destinations keep one row with NULL parcel
    columns; parcels of a NULL or unknown shipment keep one row with NULL
    shipment columns. Rows with a NULL key never match, so they bypass the
    join instead of hashing to a single task.
    """
    left = shipments_with_destinations(shipments, receptions, destinations)
    lines = (distinct_parcels(parcels)
             .withColumnRenamed("shipment_id", "parcel_shipment_id")
             .withColumn("charge", dec(charge("weight_kg", "price_per_kg"), 38, 5)))
    keyed_left = left.where(F.col("shipment_id").isNotNull())
    keyed_lines = lines.where(F.col("parcel_shipment_id").isNotNull())
    joined = keyed_left.join(keyed_lines,
                             keyed_left["shipment_id"] == keyed_lines["parcel_shipment_id"],
                             "full")
    rows = (joined
            .unionByName(left.where(F.col("shipment_id").isNull()), allowMissingColumns=True)
            .unionByName(lines.where(F.col("parcel_shipment_id").isNull()),
                         allowMissingColumns=True))
    return rows.select("shipment_id", "ship_date", "destination_id", "label", "status",
                       "reception_text", "destination_name", "parcel_id", "client_id",
                       "parcel_shipment_id", "weight_kg", "price_per_kg", "details", "charge")


def _unassigned_parcel_row(shipments: DataFrame, destinations: DataFrame,
                           per_shipment: DataFrame) -> DataFrame:
    """The one row gathering parcels of no shipment (and unused destinations).

    It exists when some parcel's shipment is NULL or unknown, or some
    destination is used by no shipment. Its sums cover the unmatched parcels.
    """
    unmatched = per_shipment.join(shipments.select("shipment_id"), "shipment_id", "left_anti")
    unused = (unused_keys(destinations.select("destination_id"), "destination_id",
                          shipments, "destination_id")
              .select(F.lit(0).cast("bigint").alias("parcel_count")))
    contributors = unmatched.drop("shipment_id").unionByName(unused, allowMissingColumns=True)
    return (contributors.agg(F.count(F.lit(1)).alias("_rows"),
                             F.sum("parcel_count").alias("parcel_count"),
                             F.sum("total_weight").alias("total_weight"),
                             F.sum("freight").alias("freight"))
            .where(F.col("_rows") > 0).drop("_rows"))


ROUNDED_COLUMNS = ("shipment_id", "ship_date", "status", "reception_text", "parcel_count", "label",
                   "destination_name", "total_weight", "freight")


def _rounded(rows: DataFrame, *kept: str) -> DataFrame:
    return rows.select("shipment_id", "ship_date", "status", "reception_text",
                       zero("parcel_count").cast("bigint").alias("parcel_count"),
                       "label", "destination_name",
                       dec(zero(round2("total_weight")), 38, 2).alias("total_weight"),
                       dec(zero(round2("freight")), 38, 2).alias("freight"), *kept)


def rounded_shipment_rows(received: DataFrame, destinations: DataFrame,
                          per_shipment: DataFrame | None = None) -> DataFrame:
    """Rows of the given shipments with rounded parcel measures, zero-filled.

    ``received`` holds shipments with their first ``reception_date`` and
    ``status``; ``per_shipment`` holds unrounded parcel totals per shipment.
    Without it, ``received`` carries these totals and its ``other_costs`` itself,
    and the latter stay in the result.
    """
    names = destinations.select("destination_id", "destination_name")
    tracked = join_dimension(received, names, "destination_id")
    tracked = tracked.withColumn("reception_text", reception_text("reception_date", PENDING))
    if per_shipment is None:
        return _rounded(tracked, "other_costs")
    return _rounded(tracked.join(per_shipment, "shipment_id", "left"))


def rounded_unassigned_row(shipments: DataFrame, destinations: DataFrame,
                           per_shipment: DataFrame) -> DataFrame:
    """The rounded row gathering the parcels of no shipment, when there is one."""
    row = (_unassigned_parcel_row(shipments, destinations, per_shipment)
           .withColumn("reception_text", F.lit(PENDING_UNASSIGNED)))
    empty = shipments.select(*[F.lit(None).cast(t).alias(c) for c, t in (
        ("shipment_id", "string"), ("ship_date", "timestamp_ntz"), ("status", "string"),
        ("label", "string"), ("destination_name", "string"))]).limit(0)
    return _rounded(row.unionByName(empty, allowMissingColumns=True))


def with_other_costs(rows: DataFrame, other_costs: DataFrame | None = None) -> DataFrame:
    """Add rounded, zero-filled other costs and the total cost to rounded shipment rows.

    NULL keys never match, so the unassigned row keeps NULL in both. Without
    ``other_costs``, the rows carry their unrounded sums in a column of that name.
    """
    joined = rows if other_costs is None else rows.join(other_costs, "shipment_id", "left")
    other = F.when(F.col("shipment_id").isNotNull(), dec(zero(round2("other_costs")), 38, 2))
    return (joined.withColumn("other_costs", other)
            .withColumn("total_cost", dec(F.col("freight") + F.col("other_costs"), 38, 2))
            .select(*ROUNDED_COLUMNS, "other_costs", "total_cost"))


def _rounded_shipment_rows(shipments: DataFrame, receptions: DataFrame,
                           destinations: DataFrame, parcels: DataFrame) -> DataFrame:
    """Shipment rows and the unassigned row, with rounded parcel measures."""
    per_shipment = parcel_totals(distinct_parcels(parcels), "shipment_id")
    shipped = rounded_shipment_rows(shipments_received(shipments, receptions), destinations,
                                    per_shipment)
    return shipped.unionByName(rounded_unassigned_row(shipments, destinations, per_shipment))


def shipment_totals(shipments: DataFrame, receptions: DataFrame, destinations: DataFrame,
                    parcels: DataFrame) -> DataFrame:
    """Per shipment: parcel count, weight and freight rounded to cents, zero-filled.

    One more row with a NULL ``shipment_id`` gathers the parcels of no shipment
    (it also appears when a destination is unused); its reception text is
    ``A confirmer`` and its shipment columns are NULL.
    """
    return _rounded_shipment_rows(shipments, receptions, destinations, parcels)


def shipment_cost(shipments: DataFrame, receptions: DataFrame, destinations: DataFrame,
                  parcels: DataFrame, expenses: DataFrame) -> DataFrame:
    """Cost of every shipment: rounded freight plus rounded other costs.

    Other costs are the shipment's expenses without container, rounded to
    cents and zero-filled. NULL keys never match, so the unassigned row has
    NULL ``other_costs`` and ``total_cost``.
    """
    rows = _rounded_shipment_rows(shipments, receptions, destinations, parcels)
    return with_other_costs(rows, shipment_other_costs(expenses))


def shipment_expenses(expenses: DataFrame) -> DataFrame:
    """Expenses of the weight-billed line: those not carrying a container."""
    return expenses.where(F.col("container_id").isNull())


def shipment_other_costs(expenses: DataFrame) -> DataFrame:
    """Unrounded sum of expense amounts per shipment id (NULL id included)."""
    return (shipment_expenses(expenses).groupBy("shipment_id")
            .agg(F.sum("amount").alias("other_costs")))


def shipment_manifest(shipments: DataFrame, parcels: DataFrame,
                      destinations: DataFrame) -> DataFrame:
    """Shipments that carry parcels with their stored status, weight, count and freight.

    Driven by the parcels: empty shipments do not appear, and parcels of a
    NULL or unknown shipment form one row with a NULL ``shipment_id``.
    Unrounded; sorted by ship date, NULL first.
    """
    per_shipment = parcel_totals(distinct_parcels(parcels), "shipment_id")
    names = destinations.select("destination_id", "destination_name")
    known = join_dimension(shipments.select("shipment_id", "ship_date", "label", "destination_id",
                                            "declared_status"), names, "destination_id")
    carried = known.join(per_shipment, "shipment_id", "inner")
    unmatched = (per_shipment.join(shipments.select("shipment_id"), "shipment_id", "left_anti")
                 .agg(F.count(F.lit(1)).alias("_rows"),
                      F.sum("parcel_count").alias("parcel_count"),
                      F.sum("total_weight").alias("total_weight"),
                      F.sum("freight").alias("freight"))
                 .where(F.col("_rows") > 0).drop("_rows"))
    rows = carried.unionByName(unmatched, allowMissingColumns=True)
    return (rows.select("shipment_id", "ship_date", "destination_name", "declared_status", "label",
                        dec("total_weight", 38, 3).alias("total_weight"),
                        F.col("parcel_count").cast("bigint").alias("parcel_count"),
                        dec("freight", 38, 5).alias("freight"))
            .orderBy(F.col("ship_date").asc_nulls_first()))


def shipment_expense_lines(shipments: DataFrame, expenses: DataFrame) -> DataFrame:
    """All shipments full-joined to their expenses (container expenses left out).

    An expense of a NULL or unknown shipment keeps one row with NULL shipment
    columns; NULL keys bypass the join.
    """
    ships = shipments.select("shipment_id", "label")
    costs = (shipment_expenses(expenses)
             .select(F.col("shipment_id").alias("expense_shipment_id"), "expense_id",
                     "expense_date", "description", "amount"))
    keyed = costs.where(F.col("expense_shipment_id").isNotNull())
    joined = ships.join(keyed, ships["shipment_id"] == keyed["expense_shipment_id"], "full")
    rows = joined.unionByName(costs.where(F.col("expense_shipment_id").isNull()),
                              allowMissingColumns=True)
    return rows.select("shipment_id", "label", "expense_id", "expense_date", "description",
                       "amount")


def shipment_expense_totals(shipments: DataFrame, expenses: DataFrame) -> DataFrame:
    """Other costs per shipment rounded to cents, zero-filled, with unassigned expenses on one row."""
    costs = shipment_other_costs(expenses)
    per_shipment = shipments.select("shipment_id").join(costs, "shipment_id", "left")
    unassigned = (costs.join(shipments.select("shipment_id"), "shipment_id", "left_anti")
                  .agg(F.count(F.lit(1)).alias("_rows"), F.sum("other_costs").alias("other_costs"))
                  .where(F.col("_rows") > 0).drop("_rows"))
    rows = per_shipment.unionByName(unassigned, allowMissingColumns=True)
    return rows.select("shipment_id", dec(zero(round2("other_costs")), 38, 2).alias("other_costs"))


def shipment_summary(shipments: DataFrame, parcels: DataFrame, receptions: DataFrame,
                     expenses: DataFrame, destinations: DataFrame) -> DataFrame:
    """Per-shipment summary: status, parcels, weight, freight and other costs, unrounded.

    A NULL weight counts as 0 in the weight and in its freight term; a NULL
    price makes its term NULL. Without parcels, count, weight, freight and
    total cost are NULL even when the shipment has expenses.
    """
    lines = distinct_parcels(parcels)
    weight = zero("weight_kg")
    per_shipment = (lines.groupBy("shipment_id")
                    .agg(F.count("parcel_id").alias("parcel_count"),
                         F.sum(weight).alias("total_weight"),
                         F.sum(weight * F.col("price_per_kg")).alias("freight")))
    names = destinations.select("destination_id", "destination_name")
    tracked = join_dimension(shipments_received(shipments, receptions), names, "destination_id")
    rows = (tracked.join(per_shipment, "shipment_id", "left")
            .join(shipment_other_costs(expenses), "shipment_id", "left"))
    freight = dec("freight", 38, 5)
    other = dec(zero("other_costs"), 38, 2)
    return rows.select("shipment_id", "ship_date", "status",
                       reception_text("reception_date", PENDING_SUMMARY).alias("reception_text"),
                       F.col("parcel_count").cast("bigint").alias("parcel_count"), "label",
                       "destination_name",
                       dec("total_weight", 38, 3).alias("total_weight"),
                       freight.alias("freight"), other.alias("other_costs"),
                       dec(freight + other, 38, 5).alias("total_cost"))


def destination_monthly_volume(shipments: DataFrame, parcels: DataFrame) -> DataFrame:
    """Shipments, parcels, weight and freight per destination and ship month, unrounded."""
    per_shipment = parcel_totals(distinct_parcels(parcels), "shipment_id")
    rows = shipments.select("shipment_id", "destination_id",
                            month_start("ship_date").alias("period")) \
        .join(per_shipment, "shipment_id", "left")
    return (rows.groupBy("destination_id", "period")
            .agg(F.count("shipment_id").alias("shipment_count"),
                 zero(F.sum("parcel_count")).cast("bigint").alias("parcel_count"),
                 dec(zero(F.sum("total_weight")), 38, 3).alias("total_weight"),
                 dec(zero(F.sum("freight")), 38, 5).alias("freight")))


def received_transit_days(shipments: DataFrame, receptions: DataFrame) -> DataFrame:
    """Received shipments with ``transit_days``: first reception minus ship day."""
    return (shipments.where(F.col("ship_date").isNotNull())
            .join(first_shipment_reception(receptions), "shipment_id", "inner")
            .where(F.col("reception_date").isNotNull())
            .withColumn("transit_days",
                        F.datediff(F.col("reception_date"), F.to_date("ship_date"))))


def transit_time_by_destination(shipments: DataFrame, receptions: DataFrame) -> DataFrame:
    """Transit days per destination: count, min, median, 90th percentile, max and mean.

    The median is the ceil(n/2)-th smallest value and the 90th percentile the
    ceil(0.9 n)-th, both exact, found on a per-destination histogram of days.
    """
    days = received_transit_days(shipments, receptions).select("destination_id", "transit_days")
    n = F.col("n")
    ranks = exact_quantile_positions(days, ["destination_id"], "transit_days", {
        "median_days": F.floor((n + 1) / 2),
        "p90_days": F.floor((n * 9 + 9) / 10),
    })
    stats = (days.groupBy("destination_id")
             .agg(F.count(F.lit(1)).alias("received_count"),
                  F.min("transit_days").alias("min_days"),
                  F.max("transit_days").alias("max_days"),
                  F.avg(F.col("transit_days").cast("double")).alias("avg_days")))
    return (stats.join(ranks, stats["destination_id"].eqNullSafe(ranks["destination_id"]), "inner")
            .select(stats["destination_id"], "received_count",
                    F.col("min_days").cast("int").alias("min_days"),
                    F.col("median_days").cast("int").alias("median_days"),
                    F.col("p90_days").cast("int").alias("p90_days"),
                    F.col("max_days").cast("int").alias("max_days"),
                    "avg_days"))


def reception_backlog(shipments: DataFrame, receptions: DataFrame,
                      as_of: dt.date = dt.date(2025, 6, 30), days: int = 60) -> DataFrame:
    """Shipments in transit that left more than ``days`` days before ``as_of``."""
    waiting = F.datediff(F.lit(as_of), F.to_date("ship_date"))
    return (shipments_received(shipments, receptions)
            .where((F.col("status") == STATUS_IN_TRANSIT) & (waiting > days))
            .select("shipment_id", "ship_date", "destination_id",
                    waiting.cast("int").alias("days_waiting")))


def declared_status_mismatch(shipments: DataFrame, receptions: DataFrame) -> DataFrame:
    """Shipments whose hand-entered status is missing, invalid or contradicts the dates."""
    declared = F.col("declared_status")
    waiting, shipped = DECLARED_STATUSES
    issue = (F.when(declared.isNull(), F.lit("missing"))
             .when(~declared.isin(*DECLARED_STATUSES), F.lit("invalid"))
             .when((declared == waiting) & (F.col("status") == STATUS_RECEIVED),
                   F.lit("contradicts"))
             .when((declared == shipped) & F.col("ship_date").isNull(), F.lit("contradicts")))
    return (shipments_received(shipments, receptions)
            .select("shipment_id", "declared_status", "status", issue.alias("issue"))
            .where(F.col("issue").isNotNull()))
