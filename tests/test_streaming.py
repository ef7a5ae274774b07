"""Streaming and incremental jobs over small feeds, including stops and restarts.

Each job is run on part of its feed, stopped, and run again after the rest of
the feed has arrived; the result must equal the batch report over all rows.
"""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest

import golden
from compare import normalized
from freightlens.operators import containers, shipments, treasury
from freightlens.plans.incremental import ShipmentCostMerger
from freightlens.sources.tables import SCHEMAS
from freightlens.streaming import jobs


@pytest.fixture(scope="module")
def t(spark):
    return golden.tables(spark)


def _feed(spark, folder, table, rows_per_file):
    """Write each list of row dicts as one file of the feed, in order."""
    path = os.path.join(folder, "feed", table)
    for rows in rows_per_file:
        schema = SCHEMAS[table]
        spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows],
                              schema).coalesce(1).write.mode("append").parquet(path)
    return path


def _rows_of(df, table):
    return [r.asDict() for r in df.collect()]


def same_rows(a, b):
    return normalized([tuple(r) for r in a.collect()]) == normalized(
        [tuple(r) for r in b.select(*a.columns).collect()])


def test_shipment_status_stream_takes_a_late_earlier_reception(spark, t):
    folder = tempfile.mkdtemp(prefix="status-")
    late = {"reception_id": "r9", "shipment_id": "s1", "reception_date": golden.d("2021-09-15")}
    receptions = _rows_of(t["receptions"], "receptions")
    feed = _feed(spark, folder, "receptions", [receptions[:2]])
    args = (spark, t["shipments"], feed, f"{folder}/table", f"{folder}/checkpoint", 1)
    jobs.shipment_status_stream(*args)
    _feed(spark, folder, "receptions", [receptions[2:] + [late]])
    result = {r["shipment_id"]: r["reception_text"] for r in jobs.shipment_status_stream(*args).collect()}
    assert result == {"s1": "2021-09-15", "s2": "A CONFIRMER", "s3": "A CONFIRMER",
                      "s4": "2021-10-01"}


def test_monthly_receipts_stream_updates_earlier_months(spark, t):
    folder = tempfile.mkdtemp(prefix="receipts-")
    payments = _rows_of(t["payments"], "payments")
    late = {"payment_id": "y9", "client_id": "c2", "payment_date": golden.d("2021-09-30"),
            "amount": Decimal("4.50")}
    feed = _feed(spark, folder, "payments", [payments[:4]])
    args = (spark, feed, f"{folder}/table", f"{folder}/checkpoint", 1)
    jobs.monthly_receipts_stream(*args)
    _feed(spark, folder, "payments", [payments[4:] + [late], payments[:2]])
    result = jobs.monthly_receipts_stream(*args)
    everything = t["payments"].unionByName(spark.createDataFrame(
        [tuple(late.get(f.name) for f in SCHEMAS["payments"].fields)], SCHEMAS["payments"]))
    assert same_rows(treasury.monthly_payments(everything), result)


def test_container_load_stream(spark, t):
    folder = tempfile.mkdtemp(prefix="load-")
    packages = _rows_of(t["container_packages"], "container_packages")
    receptions = _rows_of(t["receptions"], "receptions")
    package_feed = _feed(spark, folder, "container_packages", [packages[:2]])
    reception_feed = _feed(spark, folder, "receptions", [receptions[:3]])
    args = (spark, t["containers"], t["dispatches"], package_feed, reception_feed,
            f"{folder}/table", f"{folder}/checkpoint", 1)
    jobs.container_load_stream(*args)
    _feed(spark, folder, "container_packages", [packages[2:]])
    _feed(spark, folder, "receptions", [receptions[3:]])
    result = jobs.container_load_stream(*args)
    expected = containers.container_load(t["containers"], t["dispatches"], t["receptions"],
                                         t["container_packages"])
    assert same_rows(expected, result)


def test_payment_feed_ingest_writes_each_payment_once(spark, t):
    folder = tempfile.mkdtemp(prefix="ingest-")
    payments = _rows_of(t["payments"], "payments")
    feed = _feed(spark, folder, "payments", [payments[:3]])
    args = (spark, feed, f"{folder}/table", f"{folder}/checkpoint", 1)
    jobs.payment_feed_ingest(*args)
    _feed(spark, folder, "payments", [payments[3:], payments[:3]])
    result = jobs.payment_feed_ingest(*args)
    assert sorted(r["payment_id"] for r in result.collect()) == ["y1", "y2", "y3", "y4", "y5"]


def test_incremental_shipment_cost_is_idempotent(spark, t):
    folder = tempfile.mkdtemp(prefix="incremental-")
    merger = ShipmentCostMerger(spark, folder, t["shipments"], t["destinations"])
    parcels = t["parcels"].collect()
    expenses = t["expenses"].collect()
    receptions = t["receptions"].collect()

    def part(rows, table, lo, hi):
        return spark.createDataFrame(rows[lo:hi], SCHEMAS[table])

    batches = [(0, 3, 0, 2, 0, 1), (3, 5, 2, 5, 1, 3), (5, 7, 5, 7, 3, 4)]
    for k, (p0, p1, e0, e1, r0, r1) in enumerate(batches):
        assert merger.merge(k, part(parcels, "parcels", p0, p1), part(expenses, "expenses", e0, e1),
                            part(receptions, "receptions", r0, r1))
    assert not merger.merge(1, part(parcels, "parcels", 3, 5), part(expenses, "expenses", 2, 5),
                            part(receptions, "receptions", 1, 3))
    expected = shipments.shipment_cost(t["shipments"], t["receptions"], t["destinations"],
                                       t["parcels"], t["expenses"])
    assert same_rows(expected, merger.table())
