"""Small hand-built freight tables with known answers.

The rows cover a half-cent tie (p2), an empty shipment with an expense (s3), a
received but undated shipment (s4), an expense outside its shipment's month
(e2), two Septembers (y1, y5), a month before the first accounting month (b0),
a year end (b6), a missing month (b7), a container received twice (k1) and a
node under no root (5).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from freightlens.sources.tables import SCHEMAS


def d(text: str | None) -> dt.date | None:
    return dt.date.fromisoformat(text) if text else None


def ts(text: str | None) -> dt.datetime | None:
    return dt.datetime.fromisoformat(text) if text else None


def n(text: str | None) -> Decimal | None:
    return Decimal(text) if text is not None else None


def _frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows],
                                 schema)


def tables(spark: SparkSession) -> dict[str, DataFrame]:
    t = {}
    t["destinations"] = _frame(spark, "destinations", [
        {"destination_id": "d1", "destination_name": "Goma"},
        {"destination_id": "d2", "destination_name": "Paris"},
        {"destination_id": "d3", "destination_name": "Dubai"}])
    t["client_accounts"] = _frame(spark, "client_accounts", [
        {"client_id": "c1", "client_name": "Amani"}, {"client_id": "c2", "client_name": "Bora"},
        {"client_id": "c3", "client_name": "Chiku"}, {"client_id": "c4", "client_name": "Dada"}])
    t["shipments"] = _frame(spark, "shipments", [
        {"shipment_id": "s1", "ship_date": ts("2021-09-05"), "destination_id": "d1",
         "declared_status": "EXPEDIE"},
        {"shipment_id": "s2", "ship_date": ts("2021-10-12"), "destination_id": "d2",
         "declared_status": "EXPEDIE"},
        {"shipment_id": "s3", "ship_date": ts("2021-11-03"), "declared_status": "EN ATTENTE"},
        {"shipment_id": "s4", "destination_id": "d1", "declared_status": "EN ATTENTE"}])
    t["receptions"] = _frame(spark, "receptions", [
        {"reception_id": "r1", "shipment_id": "s1", "reception_date": d("2021-09-20")},
        {"reception_id": "r2", "shipment_id": "s4", "reception_date": d("2021-10-01")},
        {"reception_id": "q1", "container_id": "k1", "reception_date": d("2022-02-01")},
        {"reception_id": "q2", "container_id": "k1", "reception_date": d("2022-02-03")}])
    t["parcels"] = _frame(spark, "parcels", [
        {"parcel_id": "p1", "client_id": "c1", "shipment_id": "s1", "weight_kg": n("10"),
         "price_per_kg": n("5")},
        {"parcel_id": "p2", "client_id": "c2", "shipment_id": "s1", "weight_kg": n("2.5"),
         "price_per_kg": n("4.01")},
        {"parcel_id": "p3", "client_id": "c1", "shipment_id": "s2", "weight_kg": n("4"),
         "price_per_kg": n("10")},
        {"parcel_id": "p4", "client_id": "c2", "shipment_id": "s2", "price_per_kg": n("8")},
        {"parcel_id": "p5", "client_id": "c1", "weight_kg": n("1"), "price_per_kg": n("7")},
        {"parcel_id": "p6", "shipment_id": "s2", "weight_kg": n("3"), "price_per_kg": n("2")},
        # A re-sent exact copy, which every report counts once.
        {"parcel_id": "p1", "client_id": "c1", "shipment_id": "s1", "weight_kg": n("10"),
         "price_per_kg": n("5")}])
    t["payments"] = _frame(spark, "payments", [
        {"payment_id": "y1", "client_id": "c1", "payment_date": d("2021-09-10"), "amount": n("80")},
        {"payment_id": "y2", "client_id": "c1", "payment_date": d("2021-10-15"), "amount": n("10")},
        {"payment_id": "y3", "client_id": "c3", "payment_date": d("2021-10-20"), "amount": n("25")},
        {"payment_id": "y4", "client_id": "c3", "payment_date": d("2022-01-08"), "amount": n("5")},
        {"payment_id": "y5", "client_id": "c1", "payment_date": d("2022-09-02"), "amount": n("2")},
        {"payment_id": "y1", "client_id": "c1", "payment_date": d("2021-09-10"),
         "amount": n("80")}])
    t["expenses"] = _frame(spark, "expenses", [
        {"expense_id": "e1", "shipment_id": "s1", "expense_date": d("2021-09-06"), "amount": n("12")},
        {"expense_id": "e2", "shipment_id": "s1", "expense_date": d("2021-10-02"), "amount": n("3")},
        {"expense_id": "e3", "shipment_id": "s3", "expense_date": d("2021-11-04"), "amount": n("20")},
        {"expense_id": "e4", "expense_date": d("2021-11-09"), "amount": n("9")},
        {"expense_id": "x1", "container_id": "k1", "amount": n("100")},
        {"expense_id": "x2", "container_id": "k1", "amount": n("60")},
        {"expense_id": "x3", "container_id": "k2", "amount": n("35")}])
    t["budgets"] = _frame(spark, "budgets", [
        {"budget_id": b, "budget_date": d(day), "amount": n(amount)} for b, day, amount in [
            ("b0", "2021-08-01", "70"), ("b1", "2021-09-01", "100"), ("b2", "2021-09-15", "50"),
            ("b3", "2021-10-01", "100"), ("b4", "2021-11-01", "40"), ("b5", "2021-12-01", "10"),
            ("b6", "2022-01-01", "10"), ("b7", "2022-03-01", "30")]])
    t["dispatches"] = _frame(spark, "dispatches", [
        {"dispatch_id": "v1", "dispatch_date": d("2022-01-10"), "destination_id": "d1"},
        {"dispatch_id": "v2", "destination_id": "d2"}])
    t["containers"] = _frame(spark, "containers", [
        {"container_id": "k1", "dispatch_id": "v1", "capacity_feet": n("40")},
        {"container_id": "k2", "dispatch_id": "v1", "capacity_feet": n("20")},
        {"container_id": "k3", "dispatch_id": "v2", "capacity_feet": n("20")}])
    t["container_packages"] = _frame(spark, "container_packages", [
        {"package_id": "g1", "client_id": "c1", "container_id": "k1", "feet": n("10"),
         "price_per_foot": n("30")},
        {"package_id": "g2", "client_id": "c2", "container_id": "k1", "feet": n("5"),
         "price_per_foot": n("40")},
        {"package_id": "g3", "client_id": "c1", "container_id": "k3", "feet": n("2"),
         "price_per_foot": n("25")},
        {"package_id": "g4", "client_id": "c2", "feet": n("1"), "price_per_foot": n("15")},
        {"package_id": "g5", "container_id": "k1", "feet": n("3"), "price_per_foot": n("10")}])
    t["container_payments"] = _frame(spark, "container_payments", [
        {"payment_id": "z1", "client_id": "c1", "container_id": "k1", "amount": n("200")},
        {"payment_id": "z2", "client_id": "c2", "container_id": "k1", "amount": n("250")},
        {"payment_id": "z3", "client_id": "c3", "amount": n("20")}])
    t["nodes"] = spark.createDataFrame(
        [(1, None, "ALL"), (2, 1, "SEA"), (3, 1, "LAND"), (4, 3, "TRUCK"), (5, 99, "LOST")],
        "node_id bigint, parent_id bigint, name string")
    t["routes"] = spark.createDataFrame([("A", "B"), ("A", "C"), ("B", "C"), ("C", "D")],
                                        "origin string, target string")
    return t
