"""Writing job results as tables under the session's output folder."""

from __future__ import annotations

import hashlib
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ..session import output_dir


def source_tag(base_dir: str) -> str:
    """A folder-safe tag naming the export a result was built from.

    The folder's name makes it readable and a hash of the whole path makes it
    unique, so exports of one date from two places keep separate results.
    """
    path = base_dir.rstrip("/")
    last = re.sub(r"[^A-Za-z0-9_.-]", "_", path.rsplit("/", 1)[-1]) or "export"
    return f"{last}-{hashlib.sha256(path.encode()).hexdigest()[:12]}"


def result_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """Folder of one named result built from one export."""
    return f"{output_dir(spark).rstrip('/')}/{source_tag(base_dir)}/{name}"


def write_result(spark: SparkSession, df: DataFrame, base_dir: str, name: str) -> DataFrame:
    """Write a result as a Parquet table, replacing any earlier run, and read it back.

    Overwrite mode makes reruns idempotent; the returned frame scans the
    written files, so later use never recomputes the job.
    """
    path = result_path(spark, base_dir, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def read_if_written(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing has been written yet.

    With a schema given, what a write that stopped before its end left behind reads as an empty table.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
