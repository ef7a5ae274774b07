"""Planning the loading of containers over an export folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import packing
from ..sources.tables import FreightTables
from .output import write_result


def container_load_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the loading plan of all dispatches, and the packages that have to wait; returns the plan."""
    t = FreightTables(spark, base_dir)
    plan = write_result(spark, packing.container_load_plan(t.containers, t.container_packages), base_dir, "container_load_plan")
    write_result(spark, plan.where("planned_container_id is null"), base_dir, "container_packages_waiting")
    return plan
