"""The loading plan against placing packages one by one."""

import random
from collections import defaultdict
from decimal import Decimal

from compare import data_dir
from freightlens.operators.packing import container_load_plan
from freightlens.plans import packing
from freightlens.plans.output import result_path
from freightlens.sources.tables import SCHEMAS, FreightTables


def one_by_one(containers, packages):
    dispatch = {c.container_id: c.dispatch_id for c in containers if c.dispatch_id is not None}
    room = defaultdict(list)
    for c in sorted(containers, key=lambda c: (-(c.capacity_feet or 0), c.container_id)):
        room[c.dispatch_id].append([c.container_id, c.capacity_feet or 0])
    planned = {}
    for p in sorted((p for p in packages if p.feet and p.feet > 0 and p.container_id in dispatch), key=lambda p: (-p.feet, p.package_id)):
        own = dispatch[p.container_id]
        taken = next((c for c in room[own] if c[1] >= p.feet), None)
        if taken:
            taken[1] -= p.feet
        planned[p.package_id] = (own, p.container_id, taken and taken[0])
    return planned


def rows_by_package(plan):
    rows = plan.collect()
    found = {r.package_id: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_plan_equals_placing_one_by_one(spark):
    source = random.Random(8)
    containers, packages = [], []
    for i in range(160):
        # Dispatch 0 holds a third of the containers, most of them alike.
        dispatch = source.choice([None, "0", "0", *map(str, range(1, 5))])
        capacity = source.choice([None, 0, -1, 2, 2, 2, 3, 5, 7.5])
        containers.append((f"K{i}", None if capacity is None else Decimal(str(capacity)), dispatch, None, None, None))
    for i in range(3000):
        feet = source.choice([None, 0, -2, 0.001, 0.4, 0.4, 0.4, 0.7, 1, 1.3, 2, 6, 9, round(source.random() + 0.001, 3)])
        at = source.choice([None, "K?", *(f"K{source.randrange(160)}" for _ in range(8))])
        packages.append((f"G{i}", None, None, None, None if feet is None else Decimal(str(feet)), None, at))
    source.shuffle(packages)
    containers = spark.createDataFrame(containers, SCHEMAS["containers"])
    packages = spark.createDataFrame(packages, SCHEMAS["container_packages"])
    expected = one_by_one(containers.collect(), packages.collect())
    assert rows_by_package(container_load_plan(containers, packages)) == expected
    assert len({planned for _, _, planned in expected.values()}) > 50
    assert container_load_plan(containers, packages.limit(0)).count() == 0
    assert {planned for _, _, planned in rows_by_package(
        container_load_plan(containers.withColumn("capacity_feet", containers.capacity_feet * 0), packages)).values()} == {None}


def test_exported_tables_are_planned_and_waiting_packages_listed(spark):
    for name in ("odd", "sf0.001"):
        base = data_dir(name)
        t = FreightTables(spark, base)
        expected = one_by_one(t.containers.collect(), t.container_packages.collect())
        assert rows_by_package(packing.container_load_plan(spark, base)) == expected
        waiting = spark.read.parquet(result_path(spark, base, "container_packages_waiting"))
        assert sorted(r.package_id for r in waiting.collect()) == sorted(k for k, v in expected.items() if v[2] is None)
