"""Monthly treasury: budgets, shipment costs and receipts per month, and the cash chain.

Months are keyed by ``period``, the first day of the month, so a chain step
from one month to the previous is date arithmetic and crosses year ends. Rows
without a date form one undated group whose period columns are NULL; an
undated period matches nothing in the month joins.

The month-level tables have one row per calendar month, so the cash windows
below order all of them in one partition: a century of months is 1,200 rows.
Fact rows never enter such a window; they are aggregated to months first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import dec, month_name, month_start, period_columns, round2, zero
from .common import distinct_payments
from .enrich import link_previous_period

# First accounting month of the cash chain.
DEFAULT_START = dt.date(2021, 9, 1)

SHIPMENT_MEASURES = ("parcel_count", "shipment_count", "total_weight", "freight", "other_costs",
                     "total_cost")


def monthly_budget(budgets: DataFrame) -> DataFrame:
    """Operating budget per calendar month, newest first; undated lines form one row."""
    return (budgets.groupBy(month_start("budget_date").alias("period"))
            .agg(dec(F.sum("amount"), 38, 2).alias("budget"))
            .select(*period_columns("period"), "budget")
            .orderBy(F.col("period").desc_nulls_last()))


def _by_month_number(rows: DataFrame, date: str) -> DataFrame:
    """Rows keyed by calendar month number alone, merging the same month of every year."""
    number = F.month(date)
    return rows.withColumn("month", number).withColumn("month_name", month_name(
        F.make_date(F.lit(2000), number, F.lit(1))))


def monthly_shipments(shipment_costs: DataFrame, merge_years: bool = False) -> DataFrame:
    """Monthly sums of per-shipment cost rows by ship month, oldest first.

    The input rows are already rounded per shipment, so months add rounded
    cents. Expenses fall in their shipment's month, not their own; undated
    shipments and the unassigned row form the undated group. With
    ``merge_years`` the rows are grouped by month number alone, merging the
    same month of different years, and carry no ``period`` or ``year``.
    """
    measures = [F.sum("parcel_count").cast("bigint").alias("parcel_count"),
                F.count("shipment_id").alias("shipment_count"),
                dec(F.sum("total_weight"), 38, 2).alias("total_weight"),
                dec(F.sum("freight"), 38, 2).alias("freight"),
                dec(F.sum("other_costs"), 38, 2).alias("other_costs"),
                dec(F.sum("total_cost"), 38, 2).alias("total_cost")]
    if merge_years:
        return (_by_month_number(shipment_costs, "ship_date").groupBy("month", "month_name")
                .agg(*measures).orderBy(F.col("month").asc_nulls_first()))
    return (shipment_costs.groupBy(month_start("ship_date").alias("period"))
            .agg(*measures)
            .select(*period_columns("period"), *SHIPMENT_MEASURES)
            .orderBy(F.col("period").asc_nulls_first()))


def monthly_payments(payments: DataFrame, merge_years: bool = False) -> DataFrame:
    """Number and total of weight-billed payments per calendar month, newest first.

    With ``merge_years`` the payments are grouped by month number alone.
    """
    measures = [F.count(F.lit(1)).alias("payment_count"),
                dec(F.sum("amount"), 38, 2).alias("receipts")]
    paid = distinct_payments(payments)
    if merge_years:
        return (_by_month_number(paid, "payment_date").groupBy("month", "month_name")
                .agg(*measures).orderBy(F.col("month").desc_nulls_last()))
    return (paid.groupBy(month_start("payment_date").alias("period"))
            .agg(*measures)
            .select(*period_columns("period"), "payment_count", "receipts")
            .orderBy(F.col("period").desc_nulls_last()))


def budget_vs_shipments(budget: DataFrame, shipments_by_month: DataFrame) -> DataFrame:
    """Budget months beside the shipment totals of the same month."""
    measures = shipments_by_month.select("period", *SHIPMENT_MEASURES)
    return (budget.join(measures, "period", "left")
            .select("period", "year", "month", "month_name", "budget", *SHIPMENT_MEASURES)
            .orderBy(F.col("period").desc_nulls_last()))


def monthly_ledger(budget_shipments: DataFrame, payments_by_month: DataFrame) -> DataFrame:
    """Budget months with shipment totals and payment receipts, newest first."""
    receipts = payments_by_month.select("period", "payment_count", "receipts")
    return (budget_shipments.join(receipts, "period", "left")
            .select("period", "year", "month", "month_name", "budget", *SHIPMENT_MEASURES,
                    "payment_count", "receipts")
            .orderBy(F.col("period").desc_nulls_last()))


def monthly_net(ledger: DataFrame) -> DataFrame:
    """Zero-filled ledger with ``net = round(budget + receipts - total_cost, 2)``."""
    filled = ledger.select(
        "period", "year", "month", "month_name",
        dec(zero("budget"), 38, 2).alias("budget"),
        zero("parcel_count").cast("bigint").alias("parcel_count"),
        zero("shipment_count").cast("bigint").alias("shipment_count"),
        dec(zero("total_weight"), 38, 2).alias("total_weight"),
        dec(zero("freight"), 38, 2).alias("freight"),
        dec(zero("other_costs"), 38, 2).alias("other_costs"),
        dec(zero("total_cost"), 38, 2).alias("total_cost"),
        zero("payment_count").cast("bigint").alias("payment_count"),
        dec(zero("receipts"), 38, 2).alias("receipts"))
    net = round2(F.col("budget") + F.col("receipts") - F.col("total_cost"))
    return filled.withColumn("net", dec(net, 38, 2)).orderBy(F.col("period").desc_nulls_last())


def _dated(net: DataFrame) -> DataFrame:
    return net.where(F.col("period").isNotNull())


def _by_month() -> Window:
    return Window.orderBy("period")


def _previous_month_net(net: DataFrame, start: dt.date):
    """``(previous_net or NULL, previous row exists)`` for the calendar month before each period."""
    w = _by_month()
    prev_period = F.lag("period").over(w)
    has_previous = ((prev_period == F.add_months(F.col("period"), -1))
                    & (F.col("period") != F.lit(start)))
    return F.when(has_previous, F.lag("net").over(w)), has_previous


def prior_months_total(net: DataFrame, start: dt.date = DEFAULT_START) -> DataFrame:
    """For each month, the total net of the months from ``start`` up to, not including, it.

    Missing months in between are simply absent from the sum.
    """
    counted = F.when(F.col("period") >= F.lit(start), F.col("net"))
    earlier = _by_month().rowsBetween(Window.unboundedPreceding, -1)
    total = zero(F.sum(counted).over(earlier))
    return _dated(net).select("period", dec(total, 38, 2).alias("prior_total"))


def previous_month_net(net: DataFrame, start: dt.date = DEFAULT_START) -> DataFrame:
    """For each month, the net of the calendar month before it, or 0 (also 0 for ``start``)."""
    previous, _ = _previous_month_net(net, start)
    return _dated(net).select("period", dec(zero(previous), 38, 2).alias("previous_net"))


def cash_two_month(net: DataFrame, start: dt.date = DEFAULT_START) -> DataFrame:
    """Each month's net plus the previous calendar month's net.

    ``previous_net`` is 0 without such a month, and ``closing`` is then NULL.
    """
    previous, has_previous = _previous_month_net(net, start)
    closing = F.when(has_previous, round2(F.col("net") + previous))
    return _dated(net).select("period", "net",
                              dec(zero(previous), 38, 2).alias("previous_net"),
                              dec(closing, 38, 2).alias("closing"))


def _chain_months(net: DataFrame, start: dt.date) -> DataFrame:
    """Months from ``start`` onward, stopping before the first missing calendar month."""
    rows = _dated(net).where(F.col("period") >= F.lit(start))
    position = F.row_number().over(_by_month()) - 1
    offset = F.months_between(F.col("period"), F.lit(start)).cast("int")
    return (rows.withColumn("_position", position)
            .where(F.col("_position") == offset).drop("_position"))


CHAIN_COLUMNS = ("period", "budget", "receipts", "total_cost", "net", "opening", "closing")


def cash_on_hand(net: DataFrame, start: dt.date = DEFAULT_START) -> DataFrame:
    """Monthly cash position carried forward from ``start`` by its fixed recurrence.

    ``opening(start) = 0``, ``closing(start) = net(start)``, and for a later
    month ``closing(m) = closing(m-1) + flow(m-1) + net(m)`` with
    ``flow = receipts - total_cost``. The previous month's flow is already part
    of its net, so this counts it twice; the recurrence is kept as this report
    defines it, and ``cash_running_balance`` is the sound ledger. It is
    evaluated in closed form, ``closing(m) = sum(net[start..m]) +
    sum(flow[start..m-1])``, with running sums instead of recursion.
    """
    months = _chain_months(net, start)
    upto = _by_month().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = _by_month().rowsBetween(Window.unboundedPreceding, -1)
    flow = F.col("receipts") - F.col("total_cost")
    closing = F.sum("net").over(upto) + zero(F.sum(flow).over(before))
    chained = months.withColumn("closing", dec(closing, 38, 2))
    opening = zero(F.lag("closing").over(_by_month()))
    return chained.withColumn("opening", dec(opening, 38, 2)).select(*CHAIN_COLUMNS)


def cash_running_balance(net: DataFrame, start: dt.date = DEFAULT_START) -> DataFrame:
    """The sound cash ledger: opening is the sum of earlier nets, closing adds this month's."""
    months = _chain_months(net, start)
    before = _by_month().rowsBetween(Window.unboundedPreceding, -1)
    opening = dec(zero(F.sum("net").over(before)), 38, 2)
    return (months.withColumn("opening", opening)
            .withColumn("closing", dec(F.col("opening") + F.col("net"), 38, 2))
            .select(*CHAIN_COLUMNS))


def daily_cash_movements(payments: DataFrame, container_payments: DataFrame,
                         expenses: DataFrame) -> DataFrame:
    """Cash in from both payment tables and cash out from all expenses, per day."""
    cash_in = (distinct_payments(payments).select(F.col("payment_date").alias("day"),
                                                  F.col("amount").alias("receipts"))
               .unionByName(container_payments.select(F.col("payment_date").alias("day"),
                                                      F.col("amount").alias("receipts"))))
    cash_out = expenses.select(F.col("expense_date").alias("day"),
                               F.col("amount").alias("spending"))
    moves = (cash_in.unionByName(cash_out, allowMissingColumns=True)
             .where(F.col("day").isNotNull()))
    receipts = dec(zero(F.sum("receipts")), 38, 2)
    spending = dec(zero(F.sum("spending")), 38, 2)
    return (moves.groupBy("day")
            .agg(receipts.alias("receipts"), spending.alias("spending"))
            .withColumn("net", dec(F.col("receipts") - F.col("spending"), 38, 2)))


def budget_month_links(budgets: DataFrame, start: dt.date = DEFAULT_START) -> DataFrame:
    """Each budget month, the month its cash is carried forward from, and whether that one has a budget.

    ``previous_found`` is false where the chain of months is broken, and for the
    first accounting month, which has no previous one.
    """
    months = budgets.select(month_start("budget_date").alias("period")).dropna().distinct()
    known = months.select(F.col("period").alias("previous_period"), F.lit(True).alias("_found"))
    return (link_previous_period(months, start).join(known, "previous_period", "left")
            .select("period", "previous_period", F.coalesce("_found", F.lit(False)).alias("previous_found")))


def seasonal_month_totals(costs: DataFrame, payments: DataFrame) -> DataFrame:
    """Shipment and payment totals per month of the year, all years merged.

    A row with a NULL month gathers what is undated on either side.
    """
    sums = [c for c in SHIPMENT_MEASURES if not c.endswith("_count")] + ["receipts"]
    both = monthly_shipments(costs, merge_years=True).unionByName(
        monthly_payments(payments, merge_years=True), allowMissingColumns=True)
    counts = [zero(F.sum(c)).cast("bigint").alias(c) for c in ("parcel_count", "shipment_count", "payment_count")]
    total = both.groupBy("month", "month_name").agg(*counts, *[dec(F.sum(c), 38, 2).alias(c) for c in sums])
    return total.select("month", "month_name", *SHIPMENT_MEASURES, "payment_count", "receipts")
