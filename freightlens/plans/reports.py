"""Report jobs: each takes a session and an export folder and returns its result.

A job reads the freight tables it needs from ``base_dir`` with their declared
schemas, builds the report from the operators, and, where the report is a
published table, writes it under the session's output folder and returns the
written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import accounts, containers, graphs, shipments, treasury
from ..sources.tables import FreightTables
from .output import write_result


def _tables(spark: SparkSession, base_dir: str) -> FreightTables:
    return FreightTables(spark, base_dir)


# Client accounts

def client_payment_history(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return accounts.client_payment_history(t.client_accounts, t.payments)


def client_parcel_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return accounts.client_parcel_lines(t.client_accounts, t.parcels)


def client_amount_due(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return accounts.client_amount_due(t.client_accounts, t.parcels)


def client_amount_paid(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return accounts.client_amount_paid(t.client_accounts, t.payments)


def client_balance_due(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    report = accounts.client_balance_due(t.client_accounts, t.parcels, t.payments)
    return write_result(spark, report, base_dir, "client_balance_due")


def client_balance_credit(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    report = accounts.client_balance_credit(t.client_accounts, t.parcels, t.payments)
    return write_result(spark, report, base_dir, "client_balance_credit")


def top_clients_by_freight(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return accounts.top_clients_by_freight(t.client_accounts, t.parcels)


def client_monthly_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return accounts.client_monthly_statement(t.client_accounts, t.parcels, t.shipments,
                                             t.payments)


def receivables_aging(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return accounts.receivables_aging(t.client_accounts, t.parcels, t.shipments, t.payments)


def client_profitability(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return accounts.client_profitability(t.client_accounts, t.parcels, t.container_packages,
                                         t.expenses)


# Shipments

def shipment_tracking(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    report = shipments.shipment_tracking(t.shipments, t.receptions)
    return write_result(spark, report, base_dir, "shipment_tracking")


def shipments_with_destinations(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return shipments.shipments_with_destinations(t.shipments, t.receptions, t.destinations)


def shipment_parcel_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return shipments.shipment_parcel_lines(t.shipments, t.receptions, t.destinations, t.parcels)


def shipment_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return shipments.shipment_totals(t.shipments, t.receptions, t.destinations, t.parcels)


def shipment_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    report = shipments.shipment_cost(t.shipments, t.receptions, t.destinations, t.parcels,
                                     t.expenses)
    return write_result(spark, report, base_dir, "shipment_cost")


def shipment_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return shipments.shipment_manifest(t.shipments, t.parcels, t.destinations)


def shipment_expense_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return shipments.shipment_expense_lines(t.shipments, t.expenses)


def shipment_expense_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return shipments.shipment_expense_totals(t.shipments, t.expenses)


def shipment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    report = shipments.shipment_summary(t.shipments, t.parcels, t.receptions, t.expenses,
                                        t.destinations)
    return write_result(spark, report, base_dir, "shipment_summary")


def destination_monthly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return shipments.destination_monthly_volume(t.shipments, t.parcels)


def transit_time_by_destination(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return shipments.transit_time_by_destination(t.shipments, t.receptions)


def reception_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return shipments.reception_backlog(t.shipments, t.receptions)


def declared_status_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return shipments.declared_status_mismatch(t.shipments, t.receptions)


def year_spine(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return graphs.year_spine(spark, t.shipments, "ship_date")


# Containers

def container_tracking(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return containers.container_tracking(t.containers, t.dispatches, t.receptions)


def container_load(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    report = containers.container_load(t.containers, t.dispatches, t.receptions,
                                       t.container_packages)
    return write_result(spark, report, base_dir, "container_load")


def container_margins(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    report = containers.container_margins(t.containers, t.dispatches, t.receptions,
                                          t.container_packages, t.container_payments, t.expenses)
    return write_result(spark, report, base_dir, "container_margins")


def margin_by_destination_month(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return containers.margin_by_destination_month(t.containers, t.dispatches, t.receptions,
                                                  t.container_packages, t.container_payments,
                                                  t.expenses)


def container_client_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    report = containers.container_client_invoices(t.container_packages, t.client_accounts,
                                                  t.containers)
    return write_result(spark, report, base_dir, "container_client_invoices")


def container_client_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    report = containers.container_client_balance(t.client_accounts, t.container_packages,
                                                 t.container_payments)
    return write_result(spark, report, base_dir, "container_client_balance")


def container_turnaround_by_destination(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return containers.container_turnaround_by_destination(t.containers, t.dispatches,
                                                          t.receptions)


def container_utilization(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return containers.container_utilization(t.containers, t.container_packages)


def container_payment_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return containers.container_payment_mismatch(t.container_payments, t.container_packages,
                                                 t.containers)


# Monthly treasury

def _shipment_costs(t: FreightTables) -> DataFrame:
    return shipments.shipment_cost(t.shipments, t.receptions, t.destinations, t.parcels,
                                   t.expenses)


def _monthly_net(t: FreightTables) -> DataFrame:
    budget = treasury.monthly_budget(t.budgets)
    by_month = treasury.monthly_shipments(_shipment_costs(t))
    ledger = treasury.monthly_ledger(treasury.budget_vs_shipments(budget, by_month),
                                     treasury.monthly_payments(t.payments))
    return treasury.monthly_net(ledger)


def monthly_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    return treasury.monthly_budget(_tables(spark, base_dir).budgets)


def link_previous_period(spark: SparkSession, base_dir: str) -> DataFrame:
    return treasury.budget_month_links(_tables(spark, base_dir).budgets)


def seasonal_month_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = _tables(spark, base_dir)
    return treasury.seasonal_month_totals(_shipment_costs(tables), tables.payments)


def monthly_shipments(spark: SparkSession, base_dir: str) -> DataFrame:
    return treasury.monthly_shipments(_shipment_costs(_tables(spark, base_dir)))


def monthly_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return treasury.monthly_payments(_tables(spark, base_dir).payments)


def budget_vs_shipments(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return treasury.budget_vs_shipments(treasury.monthly_budget(t.budgets),
                                        treasury.monthly_shipments(_shipment_costs(t)))


def monthly_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    budget = treasury.budget_vs_shipments(treasury.monthly_budget(t.budgets),
                                          treasury.monthly_shipments(_shipment_costs(t)))
    return treasury.monthly_ledger(budget, treasury.monthly_payments(t.payments))


def monthly_net(spark: SparkSession, base_dir: str) -> DataFrame:
    return _monthly_net(_tables(spark, base_dir))


def prior_months_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return treasury.prior_months_total(_monthly_net(_tables(spark, base_dir)))


def previous_month_net(spark: SparkSession, base_dir: str) -> DataFrame:
    return treasury.previous_month_net(_monthly_net(_tables(spark, base_dir)))


def cash_two_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return treasury.cash_two_month(_monthly_net(_tables(spark, base_dir)))


def cash_on_hand(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly chain (budget, shipments, payments, net) and the cash carried on it, written."""
    report = treasury.cash_on_hand(_monthly_net(_tables(spark, base_dir)))
    return write_result(spark, report, base_dir, "cash_on_hand")


def cash_running_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    report = treasury.cash_running_balance(_monthly_net(_tables(spark, base_dir)))
    return write_result(spark, report, base_dir, "cash_running_balance")


def daily_cash_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return treasury.daily_cash_movements(t.payments, t.container_payments, t.expenses)
