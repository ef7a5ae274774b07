"""The nightly jobs: published reports readable by name, idempotent loading, the purge's tables."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import compare, data_dir, normalized
from freightlens.operators.reference_sql import REFERENCE_SQL
from freightlens.plans import nightly
from freightlens.plans.output import result_path
from freightlens.sources import loader
from freightlens.sources.tables import SCHEMAS, FreightTables


@pytest.fixture(scope="module")
def base():
    return data_dir("odd")


def test_published_reports_read_back_by_name(spark, base):
    summary = {r["report_name"]: r["row_count"]
               for r in nightly.publish_reports(spark, base).collect()}
    assert set(summary) == set(nightly.PUBLISHED_REPORTS)
    for name in ("container_margins", "client_balance_credit", "cash_on_hand"):
        table = spark.table(name)
        assert table.count() == summary[name]
        assert compare(table.select(*table.columns), base, REFERENCE_SQL[name]) is None


def test_loading_twice_gives_the_same_tables(spark, base):
    first = sorted(tuple(r) for r in nightly.load_raw_tables(spark, base).collect())
    out = result_path(spark, base, "load_raw_tables")
    parcels = normalized([tuple(r) for r in spark.read.parquet(f"{out}/tables/parcels").collect()])
    second = sorted(tuple(r) for r in nightly.load_raw_tables(spark, base).collect())
    assert first == second
    assert parcels == normalized(
        [tuple(r) for r in spark.read.parquet(f"{out}/tables/parcels").collect()])
    stored = spark.read.parquet(f"{out}/tables/shipments")
    assert stored.schema.simpleString() == SCHEMAS["shipments"].simpleString()
    assert stored.groupBy("shipment_id").count().where("count > 1").count() == 0


def _budgets(spark, rows):
    return spark.createDataFrame([(k, None if day is None else dt.date(2024, 1, day), Decimal(x)) for k, day, x in rows],
                                 SCHEMAS["budgets"])


def test_loading_reads_the_export_once_and_counts_what_it_wrote(spark, tmp_path):
    rows = [("b1", 1, 5), ("b1", 1, 5), ("b1", 1, 5), ("b2", 2, 5), ("b2", 3, 5), ("b2", 3, 5), ("b3", None, 5),
            ("b3", None, 5), (None, 1, 5), (None, 1, 5), (None, 2, 5), (" b1", 1, 5), ("B1", 1, 5)]
    export, out = str(tmp_path / "export"), str(tmp_path / "out")
    _budgets(spark, rows).write.parquet(f"{export}/budgets.parquet")
    spark.createDataFrame([], SCHEMAS["destinations"]).write.parquet(f"{export}/destinations.parquet")
    report = loader.load_raw_tables(spark, export, out, ("budgets", "destinations"))
    # The next export arrives before the report is looked at.
    _budgets(spark, [("b9", 1, 1)]).write.mode("overwrite").parquet(f"{export}/budgets.parquet")
    assert sorted(map(tuple, report.collect())) == [("budgets", 13, 8, 4, 4), ("destinations", 0, 0, 0, 0)]
    stored = spark.read.parquet(f"{out}/tables/budgets")
    assert stored.columns == SCHEMAS["budgets"].names
    assert sorted(r.budget_id for r in stored.collect()) == [" b1", "B1", "b1", "b3"]
    held = [json.loads(r.row) for r in spark.read.parquet(f"{out}/quarantine").where("table_name = 'budgets'").collect()]
    assert sorted((r.get("budget_id") or "", r["budget_date"]) for r in held) == [
        ("", "2024-01-01"), ("", "2024-01-02"), ("b2", "2024-01-02"), ("b2", "2024-01-03")]


def test_purge_removes_only_unreferenced_old_shipments(spark, base):
    report = nightly.shipment_purge(spark, base)
    t = FreightTables(spark, base)
    removed = {r["shipment_id"] for r in report.where("outcome = 'removed'").collect()}
    remaining = spark.read.parquet(result_path(spark, base, "shipment_purge_remaining/shipments"))
    kept_receptions = spark.read.parquet(
        result_path(spark, base, "shipment_purge_remaining/receptions"))
    assert remaining.count() == t.shipments.count() - len(removed)
    assert remaining.where(F.col("shipment_id").isin(list(removed) or ["-"])).count() == 0
    gone = t.receptions.where(F.col("shipment_id").isin(list(removed) or ["-"])).count()
    assert kept_receptions.count() == t.receptions.count() - gone
    assert remaining.columns == t.shipments.columns
