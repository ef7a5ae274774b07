"""Approximate, sampled and learned reports checked against exact answers and baselines."""

from __future__ import annotations

import math
import unicodedata

import pytest
from pyspark.sql import functions as F

import golden
from compare import data_dir, normalized
from freightlens.functions.names import concat_names, normalize_name
from freightlens.operators import analytics, quality, shipments, treasury
from freightlens.sources.tables import FreightTables


@pytest.fixture(scope="module")
def tables(spark):
    return FreightTables(spark, data_dir("sf0.01"))


def test_approx_distinct_clients_within_bound(tables):
    t = tables
    got = {(r["destination_id"], r["period"]): r["clients_estimate"]
           for r in analytics.approx_distinct_clients_by_destination_month(
               t.shipments, t.parcels).collect()}
    exact = (t.parcels.where(F.col("client_id").isNotNull())
             .join(t.shipments.select("shipment_id", "destination_id",
                                      F.trunc(F.to_date("ship_date"), "month").alias("period")),
                   "shipment_id")
             .groupBy("destination_id", "period").agg(F.countDistinct("client_id").alias("n")))
    want = {(r["destination_id"], r["period"]): r["n"] for r in exact.collect()}
    assert got.keys() == want.keys()
    for key, n in want.items():
        assert abs(got[key] - n) <= 0.05 * n + 1


def test_approx_weight_quantiles_rank_error(tables):
    t = tables
    result = analytics.approx_parcel_weight_quantiles(t.shipments, t.parcels).collect()
    weights = (t.parcels.dropDuplicates(["parcel_id"]).where(F.col("weight_kg").isNotNull())
               .join(t.shipments.select("shipment_id", "destination_id"), "shipment_id")
               .groupBy("destination_id").agg(F.sort_array(F.collect_list("weight_kg")).alias("w")))
    groups = {r["destination_id"]: r["w"] for r in weights.collect()}
    assert {r["destination_id"] for r in result} == set(groups)
    for r in result:
        values = groups[r["destination_id"]]
        n = len(values)
        assert r["parcel_count"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            positions = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert positions
            assert min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_heavy_hitters_cover_every_large_client(tables):
    result = {r["client_id"]: r for r in analytics.heavy_hitter_clients(tables.parcels).collect()}
    counts = (tables.parcels.dropDuplicates(["parcel_id"]).where(F.col("client_id").isNotNull())
              .groupBy("client_id").count().collect())
    total = sum(r["count"] for r in counts)
    for r in counts:
        if r["count"] >= 0.01 * total:
            assert r["client_id"] in result
            assert abs(result[r["client_id"]]["parcel_estimate"] - r["count"]) <= 0.001 * total
        if r["count"] < 0.009 * total:
            assert r["client_id"] not in result


def test_audit_sample_is_repeatable_and_proportional(tables):
    t = tables
    first = analytics.parcel_audit_sample(t.parcels, seed=5)
    second = analytics.parcel_audit_sample(t.parcels, seed=5)
    assert normalized([tuple(r) for r in first.collect()]) == normalized(
        [tuple(r) for r in second.collect()])
    assert first.groupBy("parcel_id").count().where("count > 1").count() == 0
    stratum = F.coalesce(F.col("destination_id"), F.lit("<none>"))
    population = (t.parcels.dropDuplicates(["parcel_id"])
                  .join(t.shipments.select("shipment_id", "destination_id"), "shipment_id", "left")
                  .groupBy(stratum.alias("s")).count())
    drawn = (first.join(t.shipments.select("shipment_id", "destination_id"), "shipment_id", "left")
             .groupBy(stratum.alias("s")).count())
    k = {r["s"]: r["count"] for r in drawn.collect()}
    for r in population.collect():
        expected = 0.001 * r["count"]
        assert abs(k.get(r["s"], 0) - expected) <= 4 * math.sqrt(expected) + 1


def test_transit_model_beats_the_destination_median(tables):
    t = tables
    predicted = analytics.transit_time_model(t.shipments, t.parcels, t.receptions)
    examples = shipments.received_transit_days(t.shipments, t.receptions)
    cutoff = F.lit("2024-07-01").cast("timestamp_ntz")
    train = examples.where(F.col("ship_date") < cutoff)
    test = examples.where(F.col("ship_date") >= cutoff)

    def lower_median(values):
        values = sorted(values)
        return values[(len(values) + 1) // 2 - 1]

    by_dest = {}
    for r in train.select("destination_id", "transit_days").collect():
        by_dest.setdefault(r["destination_id"], []).append(r["transit_days"])
    overall = lower_median([v for vs in by_dest.values() for v in vs])
    medians = {k: lower_median(v) for k, v in by_dest.items()}
    guesses = {r["shipment_id"]: r["predicted_days"] for r in predicted.collect()}
    rows = test.select("shipment_id", "destination_id", "transit_days").collect()
    assert set(guesses) == {r["shipment_id"] for r in rows}
    model = sum(abs(guesses[r["shipment_id"]] - r["transit_days"]) for r in rows)
    baseline = sum(abs(medians.get(r["destination_id"], overall) - r["transit_days"]) for r in rows)
    assert model <= baseline + 1e-9


def test_receipts_forecast_beats_last_years_month(tables):
    monthly = treasury.monthly_payments(tables.payments)
    forecast = {str(r["period"]): r["forecast_receipts"]
                for r in analytics.receipts_forecast(monthly).collect()}
    actual = {str(r["period"]): float(r["receipts"] or 0) for r in monthly.collect()
              if r["period"] is not None}
    months = [f"2025-0{m}-01" for m in range(1, 7)]
    assert sorted(forecast) == months
    model = sum(abs(forecast[m] - actual.get(m, 0.0)) for m in months)
    seasonal = sum(abs(actual.get(m.replace("2025", "2024"), 0.0) - actual.get(m, 0.0))
                   for m in months)
    assert model <= seasonal + 1e-6


def test_duplicate_candidates_match_a_plain_python_grouping(spark):
    # Made-up names: the same person typed with other case, spacing and accent encodings.
    names = [("C1", "Jean  Dupont"), ("C2", " jean dupont"), ("C3", "René Kabila"),
             ("C4", "RENÉ KABILA"), ("C5", "Rene Kabila"), ("C6", None), ("C7", "   "),
             ("C8", "Amina\tBakari"), ("C9", "amina bakari "), ("C0", "Solo"),
             ("CA", "Rene\u0301 kabila")]
    clients = spark.createDataFrame(names, "client_id string, client_name string")
    got = {r["normalized_name"]: (r["client_count"], list(r["client_ids"]))
           for r in quality.client_duplicate_candidates(clients).collect()}
    groups = {}
    for cid, name in names:
        key = normalize_name(name) if name is not None else None
        if key:
            groups.setdefault(key, []).append(cid)
    want = {k: (len(v), sorted(v)) for k, v in groups.items() if len(v) > 1}
    assert got == want
    assert got[unicodedata.normalize("NFC", "rené kabila")][1] == ["C3", "C4", "CA"]


@pytest.mark.parametrize("prefix", [1, 2, 3, 10])
def test_name_fold_in_chunks_equals_one_ordered_fold(spark, prefix):
    rows = [(f"C{i:03d}", None if i % 7 == 0 else f"n{i} ", "A" if i % 3 else None)
            for i in range(120)]
    df = spark.createDataFrame(rows, "client_id string, client_name string, notes string")
    got = {r["notes"]: (r["name_count"], r["names"])
           for r in concat_names(df, "client_name", "client_id", ["notes"],
                                 chunk_prefix=prefix).collect()}
    want = {}
    for cid, name, notes in sorted(rows):
        count, text = want.get(notes, (0, ""))
        want[notes] = (count + (name is not None), text + (name or ""))
    assert got == want


@pytest.mark.parametrize("accuracy", [10, 100])
def test_bracketed_quantiles_equal_sorting(spark, accuracy):
    from freightlens.operators.common import exact_quantiles

    rng = __import__("random").Random(accuracy)
    # One group holds most rows, with many repeated values; others are small.
    rows = [("big", rng.randint(0, 400)) for _ in range(3000)]
    rows += [("mid", rng.randint(-50, 50)) for _ in range(200)] + [("one", 7)]
    df = spark.createDataFrame(rows, "g string, v int")
    n = F.col("n")
    targets = {"lo": (0.5, F.floor((n + 1) / 2)), "hi": (0.5, F.floor(n / 2) + 1),
               "p90": (0.9, F.floor((n * 9 + 9) / 10))}
    got = {r["g"]: (r["n"], r["lo"], r["hi"], r["p90"])
           for r in exact_quantiles(df, ["g"], "v", targets, accuracy).collect()}
    for g in ("big", "mid", "one"):
        values = sorted(v for k, v in rows if k == g)
        size = len(values)
        want = (size, values[(size + 1) // 2 - 1], values[size // 2],
                values[(9 * size + 9) // 10 - 1])
        assert got[g] == want


def test_hot_key_join_equals_plain_join(spark):
    from freightlens.operators.common import join_salting_hot_keys

    facts = spark.createDataFrame([(f"f{i}", "hot" if i % 3 == 0 else f"k{i % 50}")
                                   for i in range(900)] + [("fx", None)], "id string, key string")
    dim = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"K{i}") for i in range(40)],
                                "key string, name string")
    split = join_salting_hot_keys(facts, dim, "key", "id", share=0.2, salts=8)
    plain = facts.join(dim, "key", "inner")
    assert normalized([tuple(r) for r in split.select("key", "id", "name").collect()]) == \
        normalized([tuple(r) for r in plain.select("key", "id", "name").collect()])


def test_shipment_parcel_counts_add_up_to_the_parcels(tables):
    t = tables
    totals = shipments.shipment_totals(t.shipments, t.receptions, t.destinations, t.parcels)
    counted = totals.agg(F.sum("parcel_count")).first()[0]
    assert counted == t.parcels.dropDuplicates(["parcel_id"]).count()


def test_cash_on_hand_exceeds_the_ledger_by_earlier_flows(tables):
    t = tables
    costs = shipments.shipment_cost(t.shipments, t.receptions, t.destinations, t.parcels,
                                    t.expenses)
    net = treasury.monthly_net(treasury.monthly_ledger(
        treasury.budget_vs_shipments(treasury.monthly_budget(t.budgets),
                                     treasury.monthly_shipments(costs)),
        treasury.monthly_payments(t.payments)))
    carried = {r["period"]: r for r in treasury.cash_on_hand(net).collect()}
    sound = {r["period"]: r for r in treasury.cash_running_balance(net).collect()}
    assert carried.keys() == sound.keys() and carried
    earlier_flows = 0
    for period in sorted(carried):
        assert carried[period]["closing"] - sound[period]["closing"] == earlier_flows
        earlier_flows += carried[period]["receipts"] - carried[period]["total_cost"]
