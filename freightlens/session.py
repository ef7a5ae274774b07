"""Spark session settings and the shared folders jobs write to.

Every job runs on a session the caller owns. These helpers only read the
session's settings; they set a value themselves only where the session leaves
it unset, so a cluster's own configuration always wins.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings a freight reporting session benefits from. Adaptive execution
# re-plans joins at run time (broadcasting sides that turn out small, splitting
# skewed partitions such as the one large client account) and coalesces the
# many small shuffle partitions that monthly and per-destination rollups leave.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Lineage cuts are whole copies of intermediate tables; drop each once unused.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (ids already seen, running totals) grows with the number
    # of distinct keys; RocksDB keeps it on local disk instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

OUTPUT_CONF_KEY = "spark.freightlens.output.dir"


def build_session(app_name: str = "freightlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    A cluster launch passes no master and keeps its own shuffle partition count.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir")


def output_dir(spark: SparkSession) -> str:
    """Folder under which jobs write their result tables.

    Taken from ``spark.freightlens.output.dir`` when set, otherwise a folder in
    the session's warehouse, which a cluster places on shared storage.
    """
    configured = spark.conf.get(OUTPUT_CONF_KEY, None)
    return configured or _join(warehouse_dir(spark), "freightlens")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    When the session names none, a folder in the warehouse is used, so that
    lineage cuts and stream progress land on the same shared storage as the
    tables rather than on one machine's disk.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    configured = configured or spark.conf.get("spark.checkpoint.dir", None)
    return configured or _join(warehouse_dir(spark), "freightlens_checkpoints")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable and return its folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(checkpoint_root(spark))
    return sc.getCheckpointDir()


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """Progress and state folder of one named streaming job.

    It sits directly under the checkpoint root, not under the per-application
    folder ``checkpoint()`` uses, so a restarted job finds its progress again.
    """
    return _join(checkpoint_root(spark), "streams", name)
