"""Billing over both business lines: dated freight lines, monthly invoices and client retention.

A line is a parcel billed by weight or a container package billed by feet. It is dated by
the day its shipment or its container's dispatch left.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import charge, dec, month_start, round2, zero
from ..session import ensure_checkpoint_dir
from .accounts import client_balance_credit
from .common import (distinct_parcels, join_counted, join_dimension, join_salting_hot_keys, left_join_lookup,
                     number_in_order)
from .containers import container_client_balance

WEIGHT, CONTAINER = "WEIGHT", "CONTAINER"


def freight_lines(parcels: DataFrame, shipments: DataFrame, packages: DataFrame, containers: DataFrame,
                  dispatches: DataFrame) -> DataFrame:
    """Every parcel and package as given: ``business``, ``line_id``, ``client_id``, ``sent_on`` and ``charge``.

    ``sent_on`` is NULL for lines of no known or no dated shipment or dispatch, ``charge`` where a factor is missing.
    """
    shipped = shipments.select("shipment_id", F.to_date("ship_date").alias("sent_on"))
    dispatched = left_join_lookup(containers.select("container_id", "dispatch_id"),
                                  dispatches.select("dispatch_id", F.col("dispatch_date").alias("sent_on")),
                                  "dispatch_id", "container_id").select("container_id", "sent_on")

    def lines(business: str, rows: DataFrame, line: str, lookup: DataFrame, key: str, amount: F.Column) -> DataFrame:
        needed = rows.select(F.col(line).alias("line_id"), "client_id", key, dec(amount, 38, 5).alias("charge"))
        return left_join_lookup(needed, lookup, key, "line_id").select(
            F.lit(business).alias("business"), "line_id", "client_id", "sent_on", "charge")

    return lines(WEIGHT, parcels, "parcel_id", shipped, "shipment_id", charge("weight_kg", "price_per_kg")).unionByName(
        lines(CONTAINER, packages, "package_id", dispatched, "container_id", charge("feet", "price_per_foot")))


class InvoiceRun(NamedTuple):
    """One row per invoice, every billed line with its invoice, and the lines that can't be billed."""

    invoices: DataFrame
    lines: DataFrame
    unbilled: DataFrame


def split_known_clients(summed: DataFrame, clients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``summed`` whose client has an account, and the ids of the other clients.

    Few clients have no account, so those are looked up once and left out. As long as
    they fit a broadcast, the sums stay where they are. ``client_id`` is never NULL in ``summed``.
    """
    unknown = (summed.select("client_id").distinct()
               .join(clients.select("client_id"), "client_id", "left_anti").checkpoint())
    return join_dimension(summed, unknown, "client_id", "left_anti"), unknown


def monthly_invoice_run(clients: DataFrame, parcels: DataFrame, shipments: DataFrame, packages: DataFrame,
                        containers: DataFrame, dispatches: DataFrame) -> InvoiceRun:
    """One invoice per client and month over both business lines, numbered from 1 without gaps.

    Invoices are numbered by month, then client. Each line is either on one invoice or
    unbilled with its ``reason``: no client, unknown client, no charge, or no month.
    Invoices are summed before they are sorted, and the lines of a client with a large share
    of an invoice run are spread over several tasks when they get their number.
    """
    ensure_checkpoint_dir(parcels.sparkSession)
    lines = freight_lines(distinct_parcels(parcels), shipments, packages, containers, dispatches)
    lines = lines.withColumn("period", month_start("sent_on")).drop("sent_on").checkpoint()
    reason = (F.when(F.col("client_id").isNull(), "NO CLIENT").when(F.col("charge").isNull(), "NO CHARGE")
              .when(F.col("period").isNull(), "NO MONTH"))
    complete = lines.where(reason.isNull())
    totals = [dec(zero(F.sum(F.when(F.col("business") == business, F.col("charge")))), 38, 5).alias(name)
              for business, name in ((WEIGHT, "weight_freight"), (CONTAINER, "container_freight"))]
    summed = complete.groupBy("client_id", "period").agg(F.count(F.lit(1)).alias("line_count"), *totals).checkpoint()
    billable, unknown = split_known_clients(summed, clients)
    invoices = number_in_order(billable, ["period", "client_id"], "invoice_no")
    invoices = invoices.select("invoice_no", "client_id", "period", "line_count", "weight_freight", "container_freight",
                               dec(round2(F.col("weight_freight") + F.col("container_freight")), 38, 2).alias("total"))
    numbered = join_counted(complete, invoices.select("invoice_no", "client_id", "period", F.col("line_count").alias("_n")),
                            ["client_id", "period"], "line_id")
    unbilled = (lines.withColumn("reason", reason).where(F.col("reason").isNotNull())
                .unionByName(join_dimension(complete, unknown, "client_id", "inner").withColumn("reason", F.lit("UNKNOWN CLIENT"))))
    columns = ["business", "line_id", "client_id", "period", "charge"]
    return InvoiceRun(invoices, numbered.select("invoice_no", *columns), unbilled.select("reason", *columns))


# Months that fit into one bitmap; the sign bit stays free.
MONTHS_PER_WORD = 63


def client_retention_by_cohort(clients: DataFrame, parcels: DataFrame, shipments: DataFrame, packages: DataFrame,
                               containers: DataFrame, dispatches: DataFrame) -> DataFrame:
    """How many clients of each starting month ship again in each month after it.

    A client's active months are the set bits of a few numbers. They merge by bitwise or
    before the shuffle, so repeated freight of a month adds nothing, and every client ends
    as a row per 63 months. A cohort's clients are then counted by the distance of each set bit from their first.
    """
    month = F.year("sent_on") * 12 + F.month("sent_on") - 1
    word = F.floor(F.col("month") / MONTHS_PER_WORD).cast("int")
    active = (freight_lines(parcels, shipments, packages, containers, dispatches)
              .where(F.col("client_id").isNotNull() & F.col("sent_on").isNotNull())
              .select("client_id", month.alias("month")).withColumn("word", word)
              .withColumn("bit", F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("month") - F.col("word") * MONTHS_PER_WORD))
              .groupBy("client_id", "word").agg(F.bit_or("bit").alias("bits"))
              .join(clients.select("client_id"), "client_id", "left_semi"))
    places = F.filter(F.sequence(F.lit(0), F.lit(MONTHS_PER_WORD - 1)), lambda i: F.getbit("bits", i) == 1)
    months = F.transform(places, lambda i: F.col("word") * MONTHS_PER_WORD + i)
    since = F.col("month") - F.col("first")
    counted = (active.withColumn("months", months).groupBy("client_id")
               .agg(F.min(F.array_min("months")).alias("first"), F.flatten(F.collect_list("months")).alias("months"))
               .select("first", F.explode("months").alias("month"))
               .groupBy("first", since.cast("int").alias("months_since")).agg(F.count(F.lit(1)).alias("active_clients")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_clients"))).over(Window.partitionBy("first"))
    return (counted.withColumn("cohort_size", size)
            .select(F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort"),
                    "months_since", "active_clients", "cohort_size",
                    (F.col("active_clients") / F.col("cohort_size")).alias("retention")))


def arrival_notices(clients: DataFrame, shipments: DataFrame, parcels: DataFrame, payments: DataFrame, containers: DataFrame,
                    packages: DataFrame, container_payments: DataFrame, receptions: DataFrame) -> DataFrame:
    """What each client has to collect from every shipment and container that arrived, and what they owe in all.

    Freight arrives with its earliest dated reception. ``balance_due`` covers both business
    lines and is positive where the client owes. Lines are summed per client and
    shipment or container first; the notices of a client with very many are spread over several tasks.
    """
    def waiting(kind: str, carriers: DataFrame, key: str, lines: DataFrame, amount: F.Column) -> DataFrame:
        arrived = (receptions.where(F.col(key).isNotNull() & F.col("reception_date").isNotNull())
                   .groupBy(key).agg(F.min("reception_date").alias("arrival_date")).join(carriers.select(key), key, "left_semi"))
        sums = (lines.where(F.col(key).isNotNull() & F.col("client_id").isNotNull()).groupBy(key, "client_id")
                .agg(F.count(F.lit(1)).alias("item_count"), dec(zero(F.sum("weight_kg")), 38, 3).alias("total_weight"),
                     dec(zero(F.sum(amount)), 38, 5).alias("charge")))
        return sums.join(arrived, key).select(F.lit(kind).alias("freight_type"), F.col(key).alias("freight_id"), "client_id",
                                              "arrival_date", "item_count", "total_weight", "charge")

    notices = (waiting("shipment", shipments, "shipment_id", distinct_parcels(parcels), charge("weight_kg", "price_per_kg"))
               .unionByName(waiting("container", containers, "container_id", packages, charge("feet", "price_per_foot"))))
    credit = client_balance_credit(clients, parcels, payments).select("client_id", F.col("balance").alias("credit"))
    owed = container_client_balance(clients, packages, container_payments).select("client_id", "balance")
    balances = (clients.select("client_id", "client_name", "phone").join(credit, "client_id").join(owed, "client_id")
                .withColumn("balance_due", dec(F.col("balance") - F.col("credit"), 38, 5)).drop("balance", "credit"))
    ensure_checkpoint_dir(clients.sparkSession)
    return join_salting_hot_keys(notices.checkpoint(), balances, "client_id", "freight_id").select(
        "freight_type", "freight_id", "client_id", "client_name", "phone", "arrival_date", "item_count", "total_weight",
        "charge", "balance_due")


ARRIVAL_NOTICES = """
WITH p AS (SELECT DISTINCT * FROM parcels), y AS (SELECT DISTINCT * FROM payments),
lines AS (SELECT 'shipment' AS kind, shipment_id AS id, client_id, weight_kg, weight_kg * price_per_kg AS charge FROM p
          UNION ALL SELECT 'container', container_id, client_id, weight_kg, feet * price_per_foot FROM container_packages),
moves AS (SELECT client_id, charge AS owed FROM lines UNION ALL SELECT client_id, -amount FROM y
          UNION ALL SELECT client_id, -amount FROM container_payments),
arrived AS (SELECT 'shipment' AS kind, shipment_id AS id, min(reception_date) AS day FROM receptions
            WHERE shipment_id IN (SELECT shipment_id FROM shipments) GROUP BY shipment_id
            UNION ALL SELECT 'container', container_id, min(reception_date) FROM receptions
            WHERE container_id IN (SELECT container_id FROM containers) GROUP BY container_id)
SELECT l.kind AS freight_type, l.id AS freight_id, c.client_id, c.client_name, c.phone, a.day AS arrival_date,
       CAST(count(*) AS BIGINT) AS item_count, coalesce(sum(l.weight_kg), 0) AS total_weight, coalesce(sum(l.charge), 0) AS charge,
       coalesce((SELECT sum(m.owed) FROM moves m WHERE m.client_id = c.client_id), 0) AS balance_due
FROM lines l JOIN client_accounts c ON c.client_id = l.client_id JOIN arrived a ON a.kind = l.kind AND a.id = l.id
WHERE a.day IS NOT NULL GROUP BY l.kind, l.id, c.client_id, c.client_name, c.phone, a.day
"""

_LINES = """
  SELECT p.parcel_id AS line_id, p.client_id, p.weight_kg * p.price_per_kg AS weight, NULL AS feet,
         CAST(date_trunc('month', s.ship_date) AS DATE) AS period
  FROM (SELECT DISTINCT * FROM parcels) p LEFT JOIN shipments s ON s.shipment_id = p.shipment_id
  UNION ALL
  SELECT k.package_id, k.client_id, NULL, k.feet * k.price_per_foot, CAST(date_trunc('month', d.dispatch_date) AS DATE)
  FROM container_packages k LEFT JOIN containers c ON c.container_id = k.container_id
  LEFT JOIN dispatches d ON d.dispatch_id = c.dispatch_id
"""

MONTHLY_INVOICE_RUN = f"""
WITH lines AS ({_LINES}),
i AS (SELECT client_id, period, count(*) AS n, coalesce(sum(weight), 0) AS w, coalesce(sum(feet), 0) AS f
      FROM lines WHERE period IS NOT NULL AND coalesce(weight, feet) IS NOT NULL
       AND client_id IN (SELECT client_id FROM client_accounts)
      GROUP BY client_id, period)
SELECT CAST(row_number() OVER (ORDER BY period, client_id) AS BIGINT) AS invoice_no, client_id, period,
       CAST(n AS BIGINT) AS line_count, CAST(w AS DECIMAL(38,5)) AS weight_freight,
       CAST(f AS DECIMAL(38,5)) AS container_freight, CAST(round(w + f, 2) AS DECIMAL(38,2)) AS total
FROM i
"""

CLIENT_RETENTION_BY_COHORT = f"""
WITH lines AS ({_LINES}),
active AS (SELECT DISTINCT client_id, period FROM lines
           WHERE period IS NOT NULL AND client_id IN (SELECT client_id FROM client_accounts)),
started AS (SELECT client_id, min(period) AS cohort FROM active GROUP BY client_id),
sizes AS (SELECT cohort, count(*) AS n FROM started GROUP BY cohort)
SELECT s.cohort, CAST(date_diff('month', s.cohort, a.period) AS INTEGER) AS months_since,
       CAST(count(*) AS BIGINT) AS active_clients, CAST(any_value(z.n) AS BIGINT) AS cohort_size,
       count(*) / any_value(z.n) AS retention
FROM active a JOIN started s ON s.client_id = a.client_id JOIN sizes z ON z.cohort = s.cohort
GROUP BY s.cohort, a.period
"""
