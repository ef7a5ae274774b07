"""Client balances on random small tables against a plain Python computation.

The tables are generated: random client codes (some unknown, some NULL),
NULL weights, prices and amounts, and exact re-sent copies of rows.
"""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from freightlens.sources.tables import SCHEMAS

CLIENTS = ["c1", "c2", "c3"]
codes = st.sampled_from(CLIENTS + ["cX", None])
weights = st.one_of(st.none(), st.decimals(min_value=-5, max_value=50, places=3))
prices = st.one_of(st.none(), st.decimals(min_value=0, max_value=20, places=2))
amounts = st.one_of(st.none(), st.decimals(min_value=-10, max_value=500, places=2))

parcel_rows = st.lists(st.tuples(codes, weights, prices), max_size=12)
payment_rows = st.lists(st.tuples(codes, amounts), max_size=8)


def expected_balances(parcels, payments):
    out = {}
    for client in CLIENTS:
        mine = [p for p in parcels if p[1] == client]
        weights_ = [p[3] for p in mine if p[3] is not None]
        charges = [p[3] * p[4] for p in mine if p[3] is not None and p[4] is not None]
        paid = [p[3] for p in payments if p[2] == client and p[3] is not None]
        due = sum(charges, Decimal(0))
        received = sum(paid, Decimal(0))
        out[client] = (len(mine) or None, sum(weights_, Decimal(0)) if weights_ else None,
                       due, received, received - due)
    return out


def _round2(value: Decimal) -> Decimal:
    from decimal import ROUND_HALF_UP

    return value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def expected_costs(ships, dests, receptions, parcels, expenses):
    import datetime as dt

    known = {s[0] for s in ships}
    out = {}
    for sid, shipped, dest in ships:
        dates = [r[1] for r in receptions if r[2] == sid and r[1] is not None]
        first = min(dates) if dates else None
        status = "INCONNU" if shipped is None else ("EN COURS" if first is None else "RECU")
        mine = [p for p in parcels if p[2] == sid]
        weight = sum((p[3] for p in mine if p[3] is not None), Decimal(0))
        freight = sum((p[3] * p[4] for p in mine if p[3] is not None and p[4] is not None),
                      Decimal(0))
        other = sum((e[5] for e in expenses
                     if e[2] == sid and e[3] is None and e[5] is not None), Decimal(0))
        text = first.isoformat() if isinstance(first, dt.date) else "A CONFIRMER"
        out[sid] = (status, text, len(mine), _round2(weight), _round2(freight), _round2(other),
                    _round2(freight) + _round2(other))
    lost = [p for p in parcels if p[2] not in known]
    used = {s[2] for s in ships}
    if lost or any(d not in used for d in dests):
        weight = sum((p[3] for p in lost if p[3] is not None), Decimal(0))
        freight = sum((p[3] * p[4] for p in lost if p[3] is not None and p[4] is not None),
                      Decimal(0))
        out[None] = (None, "A confirmer", len(lost), _round2(weight), _round2(freight), None, None)
    return out


ship_dates = st.one_of(st.none(), st.dates())
day = st.one_of(st.none(), st.dates())
shipment_codes = st.sampled_from(["s0", "s1", "s2", "sX", None])


@settings(max_examples=12, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(ship_dates, st.sampled_from(["d0", "d1", None])), min_size=1,
                max_size=3),
       st.lists(st.tuples(shipment_codes, day), max_size=4),
       st.lists(st.tuples(shipment_codes, weights, prices), max_size=10),
       st.lists(st.tuples(shipment_codes, st.booleans(), amounts), max_size=6),
       st.integers(min_value=0, max_value=2))
def test_shipment_cost_matches_python(spark, ship_specs, reception_specs, parcel_specs,
                                      expense_specs, copies):
    import datetime as dt

    from freightlens.operators import shipments

    ships = [(f"s{i}", d, dest) for i, (d, dest) in enumerate(ship_specs)]
    dests = ["d0", "d1", "d2"]
    receptions = [(f"r{i}", d, s, None, None) for i, (s, d) in enumerate(reception_specs)]
    parcels = [(f"p{i}", None, s, w, pr, None) for i, (s, w, pr) in enumerate(parcel_specs)]
    expenses = [(f"e{i}", None, s, "k1" if boxed else None, None, a)
                for i, (s, boxed, a) in enumerate(expense_specs)]
    shipment_rows = [(sid, dt.datetime.combine(d, dt.time()) if d else None, None, dest, None,
                      None) for sid, d, dest in ships]
    result = shipments.shipment_cost(
        spark.createDataFrame(shipment_rows, SCHEMAS["shipments"]),
        spark.createDataFrame(receptions, SCHEMAS["receptions"]),
        spark.createDataFrame([(d, d.upper()) for d in dests], SCHEMAS["destinations"]),
        spark.createDataFrame(parcels + parcels[:copies], SCHEMAS["parcels"]),
        spark.createDataFrame(expenses, SCHEMAS["expenses"]))
    got = {r["shipment_id"]: (r["status"], r["reception_text"], r["parcel_count"],
                              r["total_weight"], r["freight"], r["other_costs"], r["total_cost"])
           for r in result.collect()}
    assert got == expected_costs(ships, dests, receptions, parcels, expenses)


container_codes = st.sampled_from(["k0", "k1", "k2", "kX", None])


@settings(max_examples=10, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.sampled_from(["v0", "v1", "vX", None]), min_size=1, max_size=3),
       st.lists(st.tuples(container_codes, day), max_size=4),
       st.lists(st.tuples(container_codes, weights, prices), max_size=8),
       st.lists(st.tuples(container_codes, amounts), max_size=4),
       st.lists(st.tuples(container_codes, amounts), max_size=4))
def test_container_margins_match_python(spark, dispatch_of, reception_specs, package_specs,
                                        payment_specs, expense_specs):
    from freightlens.operators import containers

    import datetime as dt

    # v0 is dispatched without a date, v1 with one; vX and NULL match no dispatch.
    dispatch_dates = {"v0": None, "v1": dt.date(2024, 1, 2)}
    containers_rows = [(f"k{i}", None, v, None, None, f"N{i}") for i, v in enumerate(dispatch_of)]
    dispatches = [(v, d, None, None) for v, d in dispatch_dates.items()]
    receptions = [(f"r{i}", d, None, k, None) for i, (k, d) in enumerate(reception_specs)]
    packages = [(f"g{i}", None, None, None, f, p, k) for i, (k, f, p) in enumerate(package_specs)]
    pays = [(f"z{i}", None, a, None, k, None) for i, (k, a) in enumerate(payment_specs)]
    costs = [(f"x{i}", None, None, k, None, a) for i, (k, a) in enumerate(expense_specs)]
    result = containers.container_margins(
        spark.createDataFrame(containers_rows, SCHEMAS["containers"]),
        spark.createDataFrame(dispatches, SCHEMAS["dispatches"]),
        spark.createDataFrame(receptions, SCHEMAS["receptions"]),
        spark.createDataFrame(packages, SCHEMAS["container_packages"]),
        spark.createDataFrame(pays, SCHEMAS["container_payments"]),
        spark.createDataFrame(costs, SCHEMAS["expenses"]))
    got = {r["container_id"]: (r["status"], r["feet_loaded"], r["package_count"],
                               r["receivable"], r["received"], r["expenses"], r["outstanding"],
                               r["gross_margin"]) for r in result.collect()}
    want = {}
    for cid, _, v, _, _, _ in containers_rows:
        shipped = dispatch_dates.get(v)
        received = [d for k, d in reception_specs if k == cid and d is not None]
        status = "INCONNU" if shipped is None else ("EN COURS" if not received else "RECU")
        mine = [(f, p) for k, f, p in package_specs if k == cid]
        feet = sum((f for f, _ in mine if f is not None), Decimal(0))
        receivable = sum((f * p for f, p in mine if f is not None and p is not None), Decimal(0))
        paid = sum((a for k, a in payment_specs if k == cid and a is not None), Decimal(0))
        spent = sum((a for k, a in expense_specs if k == cid and a is not None), Decimal(0))
        want[cid] = (status, feet, len(mine), receivable, paid, spent, receivable - paid,
                     receivable - spent)
    assert got == want


money = st.decimals(min_value=-1000, max_value=1000, places=2)


@settings(max_examples=15, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(min_value=-3, max_value=14), money, money, money),
                min_size=1, max_size=12, unique_by=lambda r: r[0]))
def test_cash_chain_closed_form_equals_the_recurrence(spark, months):
    import datetime as dt

    from freightlens.operators import treasury

    start = dt.date(2021, 9, 1)

    def month(offset):
        total = start.year * 12 + start.month - 1 + offset
        return dt.date(total // 12, total % 12 + 1, 1)

    rows = [(month(k), budget, receipts, cost, budget + receipts - cost)
            for k, budget, receipts, cost in months]
    net = spark.createDataFrame(rows, "period date, budget decimal(38,2), receipts decimal(38,2), "
                                      "total_cost decimal(38,2), net decimal(38,2)")
    by_period = {r[0]: r for r in rows}
    carried, sound = {}, {}
    period, previous = start, None
    while period in by_period:
        _, _, receipts, cost, value = by_period[period]
        if previous is None:
            carried[period] = (Decimal(0), value)
            sound[period] = (Decimal(0), value)
        else:
            last = by_period[previous]
            opening = carried[previous][1]
            carried[period] = (opening, opening + (last[2] - last[3]) + value)
            sound[period] = (sound[previous][1], sound[previous][1] + value)
        previous, period = period, month((period.year - start.year) * 12
                                         + period.month - start.month + 1)
    got_carried = {r["period"]: (r["opening"], r["closing"])
                   for r in treasury.cash_on_hand(net, start).collect()}
    got_sound = {r["period"]: (r["opening"], r["closing"])
                 for r in treasury.cash_running_balance(net, start).collect()}
    assert got_carried == carried
    assert got_sound == sound


@settings(max_examples=10, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(min_value=0, max_value=14)),
                          st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))),
                min_size=1, max_size=15))
def test_hierarchy_paths_match_a_plain_walk(spark, specs):
    from freightlens.operators import graphs

    # Node i has the given parent (possibly missing, itself or part of a cycle) and name.
    nodes = [(i, parent, name) for i, (parent, name) in enumerate(specs)]
    df = spark.createDataFrame(nodes, "node_id bigint, parent_id bigint, name string")
    want = {}
    frontier = [(i, name, 0, "") for i, parent, name in nodes if parent is None]
    while frontier:
        nxt = []
        for node, name, level, path in frontier:
            want[node] = (None if name is None else " " * level + name, level, path)
            for child, parent, child_name in nodes:
                if parent == node:
                    child_path = None if path is None or child_name is None else path + child_name
                    nxt.append((child, child_name, level + 1, child_path))
        frontier = nxt
    got = {r["node_id"]: (r["display_name"], r["level"], r["path"])
           for r in graphs.hierarchy_paths(df).collect()}
    assert got == want


@settings(max_examples=10, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from("ABCDEF"), st.sampled_from("ABCDEF")), min_size=1,
                max_size=12))
def test_fewest_hops_match_breadth_first_search(spark, edges):
    from freightlens.operators import graphs

    routes = spark.createDataFrame(edges, "origin string, target string")
    want = {}
    for origin in {a for a, _ in edges}:
        seen, frontier, hops = {origin}, [origin], 0
        while frontier:
            hops += 1
            nxt = []
            for town in frontier:
                for a, b in edges:
                    if a == town and b not in seen:
                        seen.add(b)
                        nxt.append(b)
                        want[(origin, b)] = hops
            frontier = nxt
    got = {(r["origin"], r["town"]): r["hops"] for r in graphs.route_min_hops(routes).collect()}
    assert got == want


@settings(max_examples=8, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from("ABCDE"), st.sampled_from("ABCDE"))
                .filter(lambda e: e[0] < e[1]), min_size=1, max_size=10))
def test_walk_counts_match_enumeration(spark, edges):
    from freightlens.operators import graphs

    # Edges only go forward in the alphabet, so the network has no cycle.
    want = {}

    def walk(town):
        want[town] = want.get(town, 0) + 1
        for a, b in edges:
            if a == town:
                walk(b)

    for origin in {a for a, _ in edges}:
        walk(origin)
    routes = spark.createDataFrame(edges, "origin string, target string")
    got = {r["town"]: r["walk_count"] for r in graphs.route_walks(routes).collect()}
    assert got == want
