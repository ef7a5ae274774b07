"""Planning which container of a dispatch takes each package.

Packages are placed largest first, each into the first container with room.
Taken one by one, that would make a large dispatch a single long task. But
packages of equal length fill equal containers by plain division. The plan is
therefore made from counts: how many packages there are of each length, and how
many containers of each capacity. Spark counts both before they are brought
together, so a dispatch costs its one task a row per distinct length or
capacity, however many packages it has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import join_dimension, left_join_lookup, number_in_order

# Consecutive packages that look for their stretch of the plan together.
BLOCK = 256


def _plan_dispatch(table: pa.Table) -> pa.Table:
    """Stretches of consecutive package numbers, and the containers that take them.

    The packages from ``_from`` to ``_to`` go into the containers from number
    ``_slot`` on, ``_each`` into every one.
    """
    table = table.combine_chunks().sort_by([("_size", "descending")])
    size, first, count, is_container = (table[name].to_numpy() for name in ("_size", "_first", "_count", "_is_container"))
    # Neighbouring containers with the same room left are one entry of these three.
    room, place, alike = size[is_container], first[is_container], count[is_container]
    loads = list(zip(*(column[~is_container].tolist() for column in (size, first, count))))
    found = []
    for length, number, packages in loads:
        useful = room >= loads[-1][0]
        room, place, alike = room[useful], place[useful], alike[useful]
        each = np.minimum(room // length, packages)
        reach = np.cumsum(each * alike)
        begin, end = np.minimum(reach - each * alike, packages), np.minimum(reach, packages)
        some = end > begin
        found.append(np.stack([number + begin, number + end - 1, place, each])[:, some])
        part = np.flatnonzero(some & (end < reach))
        room = np.where(some, room - each * length, room)
        if len(part):
            # The last containers used are not all full: some are, one may be in part, the others stay as they were.
            at = part[0]
            full, rest = divmod(int(end[at] - begin[at]), int(each[at]))
            before = int(room[at] + each[at] * length)
            pieces = [(int(room[at]), full), (before - rest * length, int(rest > 0)), (before, int(alike[at]) - full - (rest > 0))]
            shifts = np.cumsum([0, full, rest > 0])
            room, alike, place = (np.concatenate([old[:at], new, old[at + 1:]]) for old, new in (
                (room, [r for r, _ in pieces]), (alike, [n for _, n in pieces]), (place, place[at] + shifts)))
            room, alike, place = room[alike > 0], alike[alike > 0], place[alike > 0]
    columns = np.concatenate(found, axis=1) if found else np.zeros((4, 0), dtype=np.int64)
    return pa.table(dict(zip(("_from", "_to", "_slot", "_each"), columns.astype(np.int64))))


def container_load_plan(containers: DataFrame, packages: DataFrame) -> DataFrame:
    """Plan the loading of every dispatch so that no container is overloaded.

    A dispatch's packages are those with a length above 0 that are now in one of
    its containers. They are placed largest first (then by id), each into the
    first container with room, largest container first (then by id). A container
    of unknown capacity takes nothing. Returns one row per package with its
    dispatch, its current container and the planned one, NULL if it has to wait.
    """
    thousandths = lambda name: (F.col(name) * 1000).cast("long")
    ships = containers.where(F.col("dispatch_id").isNotNull())
    loaded = join_dimension(packages.where("feet > 0").select("package_id", "container_id", thousandths("feet").alias("_size")),
                            ships.select("container_id", "dispatch_id"), "container_id", "inner")
    loaded = number_in_order(loaded.withColumn("_order", -F.col("_size")), ["dispatch_id", "_order", "package_id"], "_number")
    open_ = ships.where("capacity_feet > 0").select("dispatch_id", F.col("container_id").alias("planned_container_id"),
                                                    thousandths("capacity_feet").alias("_size"))
    open_ = number_in_order(open_.withColumn("_order", -F.col("_size")), ["dispatch_id", "_order", "planned_container_id"], "_number")

    def alike(rows: DataFrame, is_container: bool) -> DataFrame:
        return rows.groupBy("dispatch_id", "_size").agg(
            F.min("_number").alias("_first"), F.count(F.lit(1)).alias("_count"), F.lit(is_container).alias("_is_container"))

    plan = (alike(loaded, False).union(alike(open_, True)).groupBy("dispatch_id")
            .applyInArrow(_plan_dispatch, "_from long, _to long, _slot long, _each long"))
    block = lambda name: F.floor(F.col(name) / BLOCK)
    plan = plan.withColumn("_block", F.explode(F.sequence(block("_from"), block("_to"))))
    placed = loaded.join(plan, (block("_number") == F.col("_block")) & F.col("_number").between(F.col("_from"), F.col("_to")), "left")
    placed = placed.select("package_id", "dispatch_id", F.col("container_id").alias("current_container_id"), "_number",
                           F.expr("_slot + (_number - _from) div _each").alias("_slot"))
    # Waiting packages have no place.
    return left_join_lookup(placed, open_.select(F.col("_number").alias("_slot"), "planned_container_id"), "_slot", "_number").select(
        "package_id", "dispatch_id", "current_container_id", "planned_container_id")
