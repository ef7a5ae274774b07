"""Settlement, invoices, retention and repaired references against plain computations on small tables."""

import datetime as dt
import random
from decimal import Decimal

from compare import data_dir
from freightlens.operators.common import join_counted, left_join_lookup, number_in_order
from freightlens.plans import audits
from freightlens.plans.output import result_path
from freightlens.sources.tables import FreightTables


def test_repaired_tables_need_no_repair(spark):
    base = data_dir("odd")
    first = audits.repair_reference_codes(spark, base).collect()
    assert sum(r.repaired_rows for r in first) > 0
    repaired = result_path(spark, base, "repaired_export")
    before, after = FreightTables(spark, base), FreightTables(spark, repaired)
    for name in ("parcels", "containers", "client_accounts", "budgets"):
        assert after.table(name).columns == before.table(name).columns
        kept = [c for c in after.table(name).columns if c not in ("client_id", "shipment_id", "dispatch_id")] or ["client_id"]
        assert after.table(name).select(kept).exceptAll(before.table(name).select(kept)).isEmpty()
        assert after.table(name).count() == before.table(name).count()
    log = spark.read.parquet(result_path(spark, base, "repaired_references"))
    assert log.selectExpr("sum(row_count)").first()[0] == sum(r.repaired_rows for r in first)
    again = audits.repair_reference_codes(spark, repaired).collect()
    assert sum(r.repaired_rows for r in again) == 0
    assert ({(r.table_name, r.column_name): r.sound_rows for r in again}
            == {(r.table_name, r.column_name): r.sound_rows + r.repaired_rows for r in first})


def test_rows_are_numbered_in_order_over_many_tasks(spark):
    rows = spark.range(5000).selectExpr("id % 71 as a", "5000 - id as b").repartition(7)
    found = [(r.a, r.b, r.n) for r in number_in_order(rows, ["a", "b"], "n").collect()]
    assert [r[:2] for r in sorted(found, key=lambda r: r[2])] == sorted(r[:2] for r in found)
    assert sorted(r[2] for r in found) == list(range(1, 5001))
    assert number_in_order(rows.limit(0), ["a", "b"], "n").count() == 0


def test_hot_and_missing_keys_join_like_all_others(spark):
    rows = spark.range(4000).selectExpr("id", "case when id % 3 = 0 then null when id % 2 = 0 then 'hot' else cast(id as string) end as k")
    rows = rows.withColumn("id", rows.id.cast("string"))
    lookup = spark.createDataFrame([("hot", 1), ("5", 2), ("9", 3), (None, 4)], "k string, v int")
    expected = sorted(map(tuple, rows.join(lookup, "k", "left").select("id", "k", "v").collect()))
    assert sorted(map(tuple, left_join_lookup(rows, lookup, "k", "id").select("id", "k", "v").collect())) == expected
    counted = rows.where("k is not null").groupBy("k").count().withColumnRenamed("count", "_n")
    found = join_counted(rows, counted, ["k"], "id", "left")
    assert found.count() == rows.count() and found.where("k = 'hot' and _n = 1333").count() == 1333
