"""Double-entry journal of both business lines and its monthly trial balance."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import dec, month_start
from .billing import WEIGHT, freight_lines
from .common import distinct_parcels, distinct_payments

RECEIVABLE, CASH = "receivable", "cash"
ACCOUNTS = (RECEIVABLE, "weight_freight", "container_freight", CASH, "expenses", "budget")


class Journal(NamedTuple):
    """The posted entries and the rows that can't be posted, with the reason."""

    entries: DataFrame
    unposted: DataFrame


def journal(parcels: DataFrame, shipments: DataFrame, packages: DataFrame, containers: DataFrame, dispatches: DataFrame,
            payments: DataFrame, container_payments: DataFrame, expenses: DataFrame, budgets: DataFrame) -> Journal:
    """One entry per charge, payment, expense and budget line: its date, amount, and the accounts debited and credited.

    Negative amounts stay negative on the same sides. Rows without an amount or a date are not posted.
    """
    freight = freight_lines(distinct_parcels(parcels), shipments, packages, containers, dispatches)
    is_weight = F.col("business") == WEIGHT
    rows = freight.select(
        F.when(is_weight, "parcels").otherwise("container_packages").alias("source_table"), F.col("line_id").alias("source_key"),
        F.col("sent_on").alias("entry_date"), F.lit(RECEIVABLE).alias("debited"),
        F.when(is_weight, "weight_freight").otherwise("container_freight").alias("credited"), F.col("charge").alias("amount"))
    for table, source, key, date, debited, credited in (
            ("payments", distinct_payments(payments), "payment_id", "payment_date", CASH, RECEIVABLE),
            ("container_payments", container_payments, "payment_id", "payment_date", CASH, RECEIVABLE),
            ("expenses", expenses, "expense_id", "expense_date", "expenses", CASH),
            ("budgets", budgets, "budget_id", "budget_date", CASH, "budget")):
        rows = rows.unionByName(source.select(
            F.lit(table).alias("source_table"), F.col(key).alias("source_key"), F.col(date).alias("entry_date"),
            F.lit(debited).alias("debited"), F.lit(credited).alias("credited"), dec("amount", 38, 5).alias("amount")))
    reason = F.when(F.col("amount").isNull(), "NO AMOUNT").when(F.col("entry_date").isNull(), "NO DATE")
    rows = rows.withColumn("reason", reason)
    return Journal(rows.where(F.col("reason").isNull()).drop("reason"), rows.where(F.col("reason").isNotNull()))


def trial_balance(entries: DataFrame) -> DataFrame:
    """Opening, debits, credits and closing of every account for each month from the first entry to the last.

    Entries are summed per month and account first; only those sums are laid over
    the months without gaps and accumulated.
    """
    sides = F.array(F.struct(F.col("debited").alias("account"), F.col("amount").alias("debit"), F.lit(0).cast("decimal(38,5)").alias("credit")),
                    F.struct(F.col("credited").alias("account"), F.lit(0).cast("decimal(38,5)").alias("debit"), F.col("amount").alias("credit")))
    sums = (entries.select(month_start("entry_date").alias("period"), F.explode(sides).alias("x")).select("period", "x.*")
            .groupBy("period", "account").agg(F.sum("debit").alias("debit"), F.sum("credit").alias("credit")))
    months = F.sequence(F.min("period"), F.max("period"), F.expr("interval 1 month"))
    every = (sums.agg(months.alias("months")).select(F.explode("months").alias("period"))
             .withColumn("account", F.explode(F.array(*map(F.lit, ACCOUNTS)))))
    so_far = Window.partitionBy("account").orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    debit, credit = (dec(F.coalesce(side, F.lit(0)), 38, 5) for side in ("debit", "credit"))
    return (every.join(sums, ["period", "account"], "left").select("period", "account", debit.alias("debit"), credit.alias("credit"))
            .withColumn("closing", dec(F.sum(F.col("debit") - F.col("credit")).over(so_far), 38, 5))
            .select("period", "account", dec(F.col("closing") - F.col("debit") + F.col("credit"), 38, 5).alias("opening"),
                    "debit", "credit", "closing"))


GENERAL_LEDGER = """
WITH e AS (
  SELECT s.ship_date AS day, 'receivable' AS d, 'weight_freight' AS c, CAST(p.weight_kg * p.price_per_kg AS DECIMAL(38,5)) AS amount
  FROM (SELECT DISTINCT * FROM parcels) p JOIN shipments s ON s.shipment_id = p.shipment_id
  UNION ALL SELECT d.dispatch_date, 'receivable', 'container_freight', k.feet * k.price_per_foot
  FROM container_packages k JOIN containers c ON c.container_id = k.container_id JOIN dispatches d ON d.dispatch_id = c.dispatch_id
  UNION ALL SELECT payment_date, 'cash', 'receivable', amount FROM (SELECT DISTINCT * FROM payments)
  UNION ALL SELECT payment_date, 'cash', 'receivable', amount FROM container_payments
  UNION ALL SELECT expense_date, 'expenses', 'cash', amount FROM expenses
  UNION ALL SELECT budget_date, 'cash', 'budget', amount FROM budgets),
posted AS (SELECT CAST(date_trunc('month', day) AS DATE) AS period, d, c, amount FROM e WHERE day IS NOT NULL AND amount IS NOT NULL),
months AS (SELECT CAST(unnest(generate_series((SELECT min(period) FROM posted), (SELECT max(period) FROM posted), INTERVAL 1 MONTH)) AS DATE) AS period),
grid AS (SELECT period, account FROM months, (VALUES ('receivable'), ('weight_freight'), ('container_freight'), ('cash'), ('expenses'), ('budget')) a(account)),
debits AS (SELECT period, d AS account, sum(amount) AS x FROM posted GROUP BY ALL),
credits AS (SELECT period, c AS account, sum(amount) AS x FROM posted GROUP BY ALL),
m AS (SELECT g.period, g.account, coalesce(d.x, 0) AS debit, coalesce(c.x, 0) AS credit FROM grid g
      LEFT JOIN debits d ON d.period = g.period AND d.account = g.account
      LEFT JOIN credits c ON c.period = g.period AND c.account = g.account)
SELECT a.period, a.account,
       coalesce((SELECT sum(b.debit - b.credit) FROM m b WHERE b.account = a.account AND b.period < a.period), 0) AS opening,
       a.debit, a.credit, (SELECT sum(b.debit - b.credit) FROM m b WHERE b.account = a.account AND b.period <= a.period) AS closing
FROM m a
"""
