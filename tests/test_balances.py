"""Hand-worked balances, shares and folded names, and tables whose writing stops midway."""

import itertools
from decimal import Decimal

import pytest

from freightlens.functions.names import concat_names
from freightlens.plans.output import result_path
from freightlens.sources.tables import SCHEMAS
from freightlens.streaming.keyed_table import KeyedTable


def frame(spark, table, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMAS[table].fields) for r in rows], SCHEMAS[table])


def lines(rows):
    return [{"parcel_id": f"p{i}", "package_id": f"k{i}", "client_id": c, "shipment_id": s, "container_id": s, "weight_kg": Decimal(w),
             "feet": Decimal(w), "price_per_kg": Decimal(1), "price_per_foot": Decimal(1)} for i, (c, s, w) in enumerate(rows)]


def test_nameless_chunks_add_no_separator(spark):
    rows = spark.createDataFrame([("C0000001", "A", "g"), ("C0000102", None, "g"), ("C0000203", "B", "g"), ("C1", None, "h")],
                                 "id string, name string, kind string")
    found = {r.kind: r.names for r in concat_names(rows, "name", "id", ["kind"], sep=",").collect()}
    assert found == {"g": "A,B", "h": ""}


def test_exports_of_one_date_keep_separate_results(spark):
    paths = {result_path(spark, f"/data/{place}/2025-06-30", "x") for place in ("north", "south")}
    assert len(paths) == 2
    assert result_path(spark, "/data/north/2025-06-30/", "x") in paths


def test_a_log_that_cannot_be_read_is_no_new_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"])
    assert not table.exists()
    # What a first write leaves behind that stopped before its end.
    (tmp_path / "t" / "log" / "_temporary").mkdir(parents=True)
    assert not table.exists()
    # Made up for the test: a damaged file.
    (tmp_path / "t" / "log" / "part-0.parquet").write_bytes(b"damaged, not Parquet")
    with pytest.raises(Exception, match="part-0.parquet"):
        table.upsert(spark.createDataFrame([(1, "a")], "k int, v string"))
    assert [x.name for x in (tmp_path / "t").iterdir()] == ["log"]


def test_upsert_that_stops_at_any_moment(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"], fold_after=3)
    rows = lambda items: spark.createDataFrame(list(items), "k int, v string")
    table.initialize(rows([(i, "old") for i in range(50)] + [(None, "old")]))
    expected = {i: "old" for i in [*range(50), None]}
    create = spark.createDataFrame
    for step in range(8):
        changes = {step: f"new{step}", None: f"n{step}", 100 + step: "added"}
        frame_ = rows(changes.items())
        # The rows are written, but the run stops before the log names them.
        monkeypatch.setattr(spark, "createDataFrame", lambda *a, **b: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            table.upsert(frame_)
        monkeypatch.setattr(spark, "createDataFrame", create)
        assert dict(map(tuple, table.read().collect())) == expected
        table.upsert(frame_)
        expected |= changes
        assert sorted(map(str, table.read().collect())) == sorted(f"Row(k={k}, v={v!r})" for k, v in expected.items())


def test_log_is_read_by_one_job(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"])
    for value in range(12):
        table.upsert(spark.createDataFrame([(1, value)], "k int, v int"))
    spark.sparkContext.setJobGroup("log", "reading the log")
    try:
        assert table.exists()
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("log")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) == 1
    assert [tuple(r) for r in table.read().collect()] == [(1, 11)]


@pytest.mark.parametrize("order", list(itertools.permutations(range(3)))[1::2])
def test_batches_merge_in_any_order(spark, tmp_path, order):
    from freightlens.plans.incremental import ShipmentCostMerger

    shipments = frame(spark, "shipments", [{"shipment_id": "s1"}])
    merger = ShipmentCostMerger(spark, str(tmp_path), shipments, frame(spark, "destinations", []))
    parcels = lines([("a", "s1", 10), ("a", "s1", 5), ("a", "s1", 5)])
    for k in order:
        # Every batch sends the first parcel again.
        batch = frame(spark, "parcels", [parcels[k], parcels[0]])
        number = 2025063012 + k
        assert merger.merge(number, batch, frame(spark, "expenses", []), frame(spark, "receptions", []))
        assert not merger.merge(number, batch, frame(spark, "expenses", []), frame(spark, "receptions", []))
    row = merger.table().where("shipment_id = 's1'").first()
    assert (row.parcel_count, row.freight) == (3, 20)


def test_a_merge_opens_only_the_ranges_of_its_own_keys(spark, tmp_path):
    from freightlens.operators.shipments import shipment_cost
    from freightlens.plans.incremental import ShipmentCostMerger

    shipments = frame(spark, "shipments", [{"shipment_id": f"S{n:05}"} for n in range(600)])
    others = [frame(spark, name, []) for name in ("receptions", "destinations", "expenses")]
    merger = ShipmentCostMerger(spark, str(tmp_path), shipments, others[1])
    opened, seen = [], merger.opened

    def counting(name, batches, ranges):
        rows = seen(name, batches, ranges)
        opened[-1] += rows.count()
        return rows

    merger.opened = counting
    everything = []
    for k in range(6):
        # 600 parcels of 100 new shipments, and an old parcel once more.
        rows = [{"parcel_id": f"P{n:06}", "shipment_id": f"S{n // 6:05}", "weight_kg": Decimal(1), "price_per_kg": Decimal(2)}
                for n in [*range(600 * k, 600 * (k + 1)), 0]]
        everything += rows
        opened.append(0)
        merger.merge(k, frame(spark, "parcels", rows), others[2], others[0])
    assert max(opened[2:]) <= opened[1] < 1200
    expected = shipment_cost(shipments, others[0], others[1], frame(spark, "parcels", everything), others[2])
    assert sorted(map(str, merger.table().collect())) == sorted(map(str, expected.collect()))


def test_a_merge_looks_through_the_shipments_once(spark, tmp_path, monkeypatch):
    from freightlens.plans.incremental import ShipmentCostMerger

    shipments = frame(spark, "shipments", [{"shipment_id": "s1", "destination_id": "d1"}])
    merger = ShipmentCostMerger(spark, str(tmp_path), shipments, frame(spark, "destinations", [{"destination_id": "d1"}]))
    upsert, plans = merger.costs.upsert, []

    def noting(changes):
        plans.append(changes._jdf.queryExecution().optimizedPlan().toString())
        upsert(changes)

    monkeypatch.setattr(merger.costs, "upsert", noting)
    merger.merge(0, frame(spark, "parcels", lines([("a", "s1", 10), ("a", None, 5)])), frame(spark, "expenses", []), frame(spark, "receptions", []))
    # Only the shipments have this column; what is kept of them for all merges is no scan.
    scans = [line for line in plans[0].splitlines() if "LogicalRDD" in line and "declared_status" in line]
    assert len(scans) == 1
    assert {r.shipment_id: r.freight for r in merger.table().collect()} == {"s1": 10, None: 5}


def test_month_links_and_seasons(spark):
    import datetime as dt

    from freightlens.operators import treasury

    day = dt.date
    budgets = frame(spark, "budgets", [{"budget_date": d} for d in (day(2021, 8, 3), day(2021, 9, 1), day(2021, 10, 2), day(2021, 10, 9),
                                                                    day(2021, 12, 1), day(2022, 1, 1), None)])
    found = {r.period: (r.previous_period, r.previous_found) for r in treasury.budget_month_links(budgets).collect()}
    assert found == {day(2021, 8, 1): (day(2021, 7, 1), False), day(2021, 9, 1): (None, False), day(2021, 10, 1): (day(2021, 9, 1), True),
                     day(2021, 12, 1): (day(2021, 11, 1), False), day(2022, 1, 1): (day(2021, 12, 1), True)}
    from freightlens.operators.shipments import shipment_cost

    shipments = frame(spark, "shipments", [{"shipment_id": f"s{y}", "ship_date": dt.datetime(y, 3, 1)} for y in (2021, 2022)])
    parcels = frame(spark, "parcels", lines([("a", "s2021", 4), ("a", "s2022", 5), ("a", None, 6)]))
    payments = frame(spark, "payments", [{"payment_id": "1", "payment_date": day(2022, 5, 1), "amount": Decimal(3)},
                                         {"payment_id": "2", "amount": Decimal(8)}])
    costs = shipment_cost(shipments, frame(spark, "receptions", []), frame(spark, "destinations", []), parcels, frame(spark, "expenses", []))
    rows = {r.month: (r.month_name, r.parcel_count, r.shipment_count, r.freight, r.payment_count, r.receipts)
            for r in treasury.seasonal_month_totals(costs, payments).collect()}
    assert rows == {3: ("MARS", 2, 2, 9, 0, None), 5: ("MAI", 0, 0, None, 1, 3), None: (None, 1, 0, 6, 1, 8)}
