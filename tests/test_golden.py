"""Reports over the small hand-built tables, against answers worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

import golden
from freightlens.operators import containers, graphs, shipments, treasury


@pytest.fixture(scope="module")
def t(spark):
    return golden.tables(spark)


def rows(df, columns):
    out = []
    for r in df.select(*columns).collect():
        out.append(tuple(float(v) if isinstance(v, Decimal) else v for v in r))
    return sorted(out, key=lambda r: tuple((v is not None, str(v)) for v in r))


def expect(data, columns):
    parsed = []
    for line in data.strip().splitlines():
        values = []
        for v in line.split(","):
            if v == "":
                values.append(None)
            elif v == '""':
                values.append("")
            else:
                try:
                    values.append(float(v))
                except ValueError:
                    values.append(v)
        parsed.append(tuple(values))
    return sorted(parsed, key=lambda r: tuple((v is not None, str(v)) for v in r))


def same(df, columns, data):
    got = [tuple(float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else v
                 for v in r) for r in rows(df, columns)]
    want = expect(data, columns)
    assert sorted(got, key=str) == sorted(want, key=str)


def test_container_client_balance(t):
    df = containers.container_client_balance(t["client_accounts"], t["container_packages"],
                                             t["container_payments"])
    same(df, ["client_id", "package_count", "feet_used", "amount_due", "amount_paid", "balance"], """
c1,2,12,350,200,150
c2,2,6,215,250,-35
c3,0,0,0,20,-20
c4,0,0,0,0,0""")


def test_shipment_cost_gathers_unassigned_parcels(t):
    df = shipments.shipment_cost(t["shipments"], t["receptions"], t["destinations"], t["parcels"],
                                 t["expenses"])
    same(df, ["shipment_id", "status", "reception_text", "parcel_count", "total_weight", "freight",
              "other_costs", "total_cost"], """
s1,RECU,2021-09-20,2,12.5,60.03,15,75.03
s2,EN COURS,A CONFIRMER,3,7,46,0,46
s3,EN COURS,A CONFIRMER,0,0,0,20,20
s4,INCONNU,2021-10-01,0,0,0,0,0
,,A confirmer,1,1,7,,""")


def test_shipment_summary_is_null_without_parcels(t):
    df = shipments.shipment_summary(t["shipments"], t["parcels"], t["receptions"], t["expenses"],
                                    t["destinations"])
    same(df, ["shipment_id", "parcel_count", "total_weight", "freight", "other_costs",
              "total_cost"], """
s1,2,12.5,60.025,15,75.025
s2,3,7,46,0,46
s3,,,,20,
s4,,,,0,""")


def test_container_margins_count_a_double_reception_once(t):
    df = containers.container_margins(t["containers"], t["dispatches"], t["receptions"],
                                      t["container_packages"], t["container_payments"],
                                      t["expenses"])
    same(df, ["container_id", "status", "feet_loaded", "package_count", "receivable", "received",
              "expenses", "outstanding", "gross_margin"], """
k1,RECU,18,3,530,450,160,80,370
k2,EN COURS,0,0,0,0,35,0,-35
k3,INCONNU,2,1,50,0,0,50,50""")


def test_container_tracking_repeats_a_container_received_twice(t):
    df = containers.container_tracking(t["containers"], t["dispatches"], t["receptions"])
    assert sorted(r["container_id"] for r in df.collect()) == ["k1", "k1", "k2", "k3"]


def test_container_client_invoices_use_none_for_unknown_containers(t):
    df = containers.container_client_invoices(t["container_packages"], t["client_accounts"],
                                              t["containers"])
    same(df, ["container_id", "client_id", "invoice_total"], """
k1,c1,300
k1,c2,200
k1,,30
k3,c1,50
NONE,c2,15""")


def _net(t):
    costs = shipments.shipment_cost(t["shipments"], t["receptions"], t["destinations"],
                                    t["parcels"], t["expenses"])
    ledger = treasury.monthly_ledger(
        treasury.budget_vs_shipments(treasury.monthly_budget(t["budgets"]),
                                     treasury.monthly_shipments(costs)),
        treasury.monthly_payments(t["payments"]))
    return treasury.monthly_net(ledger)


def test_monthly_net(t):
    got = {str(r["period"]): (float(r["budget"]), float(r["receipts"]), float(r["total_cost"]),
                              float(r["net"])) for r in _net(t).collect()}
    assert got == {
        "2021-08-01": (70, 0, 0, 70), "2021-09-01": (150, 80, 75.03, 154.97),
        "2021-10-01": (100, 35, 46, 89), "2021-11-01": (40, 0, 20, 20),
        "2021-12-01": (10, 0, 0, 10), "2022-01-01": (10, 5, 0, 15), "2022-03-01": (30, 0, 0, 30)}


def _by_period(df, *columns):
    return {str(r["period"]): tuple(None if r[c] is None else float(r[c]) for c in columns)
            for r in df.collect()}


def test_prior_months_total_continues_over_gaps(t):
    got = _by_period(treasury.prior_months_total(_net(t)), "prior_total")
    assert got == {"2021-08-01": (0,), "2021-09-01": (0,), "2021-10-01": (154.97,),
                   "2021-11-01": (243.97,), "2021-12-01": (263.97,), "2022-01-01": (273.97,),
                   "2022-03-01": (288.97,)}


def test_cash_two_month_needs_the_previous_calendar_month(t):
    got = _by_period(treasury.cash_two_month(_net(t)), "previous_net", "closing")
    assert got == {"2021-08-01": (0, None), "2021-09-01": (0, None),
                   "2021-10-01": (154.97, 243.97), "2021-11-01": (89, 109),
                   "2021-12-01": (20, 30), "2022-01-01": (10, 25), "2022-03-01": (0, None)}


def test_previous_month_net_is_zero_at_start(t):
    got = _by_period(treasury.previous_month_net(_net(t)), "previous_net")
    assert got["2021-09-01"] == (0,) and got["2021-10-01"] == (154.97,)
    assert got["2022-03-01"] == (0,)


def test_cash_on_hand_counts_last_months_flow_twice_and_stops_at_a_gap(t):
    got = _by_period(treasury.cash_on_hand(_net(t)), "opening", "closing")
    assert got == {"2021-09-01": (0, 154.97), "2021-10-01": (154.97, 248.94),
                   "2021-11-01": (248.94, 257.94), "2021-12-01": (257.94, 247.94),
                   "2022-01-01": (247.94, 262.94)}


def test_cash_running_balance_is_the_sound_ledger(t):
    got = _by_period(treasury.cash_running_balance(_net(t)), "opening", "closing")
    assert got == {"2021-09-01": (0, 154.97), "2021-10-01": (154.97, 243.97),
                   "2021-11-01": (243.97, 263.97), "2021-12-01": (263.97, 273.97),
                   "2022-01-01": (273.97, 288.97)}


def test_cash_on_hand_is_empty_without_the_start_month(t):
    assert treasury.cash_on_hand(_net(t).where("period <> date'2021-09-01'")).count() == 0


def test_monthly_budget_names_months_without_accents(t):
    got = {str(r["period"]): (r["month_name"], float(r["budget"]))
           for r in treasury.monthly_budget(t["budgets"]).collect()}
    assert got["2021-09-01"] == ("SEPTEMBRE", 150.0)
    assert got["2021-08-01"] == ("AOUT", 70.0)
    assert got["2021-12-01"] == ("DECEMBRE", 10.0)


def test_hierarchy_paths(t):
    got = [(r["node_id"], r["level"], r["path"], r["display_name"])
           for r in graphs.hierarchy_paths(t["nodes"]).collect()]
    assert got == [(1, 0, "", "ALL"), (3, 1, "LAND", " LAND"), (4, 2, "LANDTRUCK", "  TRUCK"),
                   (2, 1, "SEA", " SEA")]


def test_route_walks(t):
    got = {r["town"]: r["walk_count"] for r in graphs.route_walks(t["routes"]).collect()}
    assert got == {"A": 1, "B": 2, "C": 4, "D": 4}


def test_route_walks_fail_on_a_cycle(spark, t):
    cyclic = t["routes"].unionByName(spark.createDataFrame([("D", "A")], "origin string, target string"))
    with pytest.raises(graphs.CycleError):
        graphs.route_walks(cyclic, max_depth=10)


def test_route_min_hops_survive_a_cycle(spark, t):
    cyclic = t["routes"].unionByName(spark.createDataFrame([("D", "A")], "origin string, target string"))
    got = {(r["origin"], r["town"]): r["hops"] for r in graphs.route_min_hops(cyclic).collect()}
    assert got[("A", "D")] == 2 and got[("D", "C")] == 2 and got[("B", "A")] == 3
    assert ("A", "A") not in got


def test_hierarchy_fails_when_deeper_than_the_limit(spark):
    chain = spark.createDataFrame([(i, i - 1 if i else None, f"n{i}") for i in range(6)],
                                  "node_id bigint, parent_id bigint, name string")
    assert graphs.hierarchy_paths(chain, max_depth=5).count() == 6
    with pytest.raises(graphs.CycleError):
        graphs.hierarchy_paths(chain, max_depth=4)


def test_enrich_operators(spark, t):
    import datetime as dt

    from freightlens.operators import enrich

    labelled = enrich.label_months(t["budgets"], "budget_date")
    linked = enrich.link_previous_period(labelled, dt.date(2021, 9, 1))
    got = {(str(r["period"]), r["year"], r["month"], r["month_name"], str(r["previous_period"]))
           for r in linked.collect()}
    assert ("2022-01-01", 2022, 1, "JANVIER", "2021-12-01") in got
    assert ("2021-09-01", 2021, 9, "SEPTEMBRE", "None") in got
    classified = enrich.classify_status(t["shipments"].join(t["receptions"], "shipment_id", "left"),
                                        "ship_date", "reception_date")
    assert {r["shipment_id"]: r["status"] for r in classified.collect()} == {
        "s1": "RECU", "s2": "EN COURS", "s3": "EN COURS", "s4": "INCONNU"}


def test_monthly_rollups_can_merge_years(t):
    by_number = {r["month"]: (r["month_name"], r["payment_count"], float(r["receipts"]))
                 for r in treasury.monthly_payments(t["payments"], merge_years=True).collect()}
    # Two Septembers (2021 and 2022) fall in one row.
    assert by_number[9] == ("SEPTEMBRE", 2, 82.0)
    costs = shipments.shipment_cost(t["shipments"], t["receptions"], t["destinations"],
                                    t["parcels"], t["expenses"])
    merged = treasury.monthly_shipments(costs, merge_years=True)
    assert "period" not in merged.columns and "year" not in merged.columns


def test_route_walks_expand_to_one_row_per_walk(t):
    rows = [r["town"] for r in graphs.route_walks(t["routes"], expand=True).collect()]
    assert sorted(rows) == ["A", "B", "B"] + ["C"] * 4 + ["D"] * 4
