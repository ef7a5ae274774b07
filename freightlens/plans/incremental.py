"""Maintaining the shipment cost table from daily batches instead of rebuilding it.

Each run merges one batch of new parcels, expenses and receptions. The batch's
contribution is first reduced to per-shipment deltas, written under the
batch's own partition of three delta tables; only the shipments a batch
touches are then recomputed, from its own deltas and those of all merged batches, and
upserted into the cost table. A batch is recorded as merged only after its
upsert. Rerunning a batch, whether recorded or interrupted midway, rewrites the
same deltas and the same rows, so nothing is lost or counted twice.

Batches may be merged in any order. Parcels may be re-sent in another batch; the
ids of parcels already taken are kept, and a batch's parcels are reduced to those
no merged batch has taken.

Ids are usually given out in order, so a batch holds recent parcels of recent
shipments and a few old ones. All state is therefore cut by key range: keys that
start alike share a folder, and a merge opens only the folders its own keys fall
in. Its cost follows the size of the batch, not that of everything merged before.
Where ids are random, every folder is opened and the results are the same. The
opened deltas of all three kinds are summed in one shuffle and meet the shipments
in one join, so that even then a merge moves each opened row once.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import status
from ..operators import shipments as ship_ops
from ..operators.common import distinct_parcels, parcel_totals
from ..streaming.keyed_table import KeyedTable
from .output import read_if_written

# Columns of the state tables, beside their partitions ``batch`` and ``range``.
STATE = {
    "parcels_seen": "parcel_id string, shipment_id string, weight_kg decimal(12,3), price_per_kg decimal(12,2)",
    "parcel_deltas": "shipment_id string, parcel_count bigint, total_weight decimal(22,3), freight decimal(35,5)",
    "expense_deltas": "shipment_id string, other_costs decimal(28,2)",
    "reception_deltas": "shipment_id string, reception_date date",
}
# Most key ranges that the shipments, or the parcels of the first batch, are cut into.
FIRST_RANGES = 16
# Most folders of a batch, whatever later keys look like.
MAX_RANGES = 4096
# What a merge needs of a parcel; the rest is never shuffled or kept.
PARCEL_COLUMNS = ("parcel_id", "shipment_id", "weight_kg", "price_per_kg")
# Parcels of no known shipment are summed up for one row of the table, so they stay together.
UNASSIGNED = -1


def common_start(keys: DataFrame, key: str, ranges: int = FIRST_RANGES, longest: int = 24) -> int | None:
    """How many leading characters cut the keys into as many ranges as possible, but at most about ``ranges``.

    None when there is no key.
    """
    counts = keys.agg(*[F.approx_count_distinct(F.substring(key, 1, n)) for n in range(1, longest + 1)]).first()
    return sum(1 for n in counts if n <= ranges) if counts[0] else None


def key_range(key: str, start: int) -> Column:
    """The folder of a key: one for all keys with the same ``start`` characters."""
    return F.pmod(F.xxhash64(F.substring(key, 1, start)), F.lit(MAX_RANGES)).cast("int")


class ShipmentCostMerger:
    """Shipment costs kept current under ``state_dir`` by merging numbered batches."""

    def __init__(self, spark: SparkSession, state_dir: str, shipments: DataFrame,
                 destinations: DataFrame):
        self.spark = spark
        self.root = state_dir.rstrip("/")
        self.shipments = shipments
        self.destinations = destinations
        self.costs = KeyedTable(spark, f"{self.root}/shipment_cost", ["shipment_id"])
        # Only the destinations in use, for the row of parcels without a shipment: each merge needs them.
        self.used = (shipments.select("destination_id").distinct()
                     .withColumn("shipment_id", F.lit(None).cast("string")).persist(StorageLevel.MEMORY_AND_DISK))

    def _path(self, name: str, batch: int | None = None) -> str:
        base = f"{self.root}/{name}"
        return base if batch is None else f"{base}/batch={batch}"

    def opened(self, name: str, batches: set[int], ranges: set[int]) -> DataFrame:
        """The rows of a state table that these batches wrote in these key ranges; no other file is read."""
        return (self.spark.read.schema(f"{STATE[name]}, batch long, range int").parquet(self._path(name))
                .where(F.col("batch").isin(sorted(batches)) & F.col("range").isin(sorted(ranges))))

    def merged_batches(self) -> set[int]:
        log = read_if_written(self.spark, self._path("merged"), "merged long")
        return set() if log is None else {r["merged"] for r in log.collect()}

    def _range(self, key: str, keys: DataFrame) -> Column:
        """The folder of a key, cut as the first keys suggested and the same ever since."""
        path = self._path(f"starts/{key}")
        kept = read_if_written(self.spark, path, "start int")
        known = kept.first() if kept is not None else None
        start = known["start"] if known else common_start(keys, key)
        # A first batch without parcels leaves the choice to the next one.
        if not known and (start is not None or keys is self.shipments):
            self.spark.createDataFrame([(start or 0,)], "start int").coalesce(1).write.mode("overwrite").parquet(path)
        return key_range(key, start or 0)

    def table(self) -> DataFrame:
        return self.costs.read()

    def _cost_rows(self, totals: DataFrame, unmatched: DataFrame) -> DataFrame:
        """Rows of the cost table: for shipments with their unrounded totals, and for the parcels of no shipment."""
        received = totals.withColumn("status", status("ship_date", "reception_date"))
        rows = ship_ops.rounded_shipment_rows(received, self.destinations).unionByName(
            ship_ops.rounded_unassigned_row(self.used, self.destinations, unmatched), allowMissingColumns=True)
        return ship_ops.with_other_costs(rows)

    def _initialize(self) -> None:
        nothing = {name: F.lit(None).cast(kind) for name, kind in (
            ("parcel_count", "bigint"), ("total_weight", "decimal(22,3)"), ("freight", "decimal(35,5)"),
            ("other_costs", "decimal(28,2)"), ("reception_date", "date"))}
        no_parcels = self.spark.createDataFrame([], STATE["parcel_deltas"])
        self.costs.initialize(self._cost_rows(self.shipments.withColumns(nothing), no_parcels))

    def merge(self, batch: int, parcels: DataFrame, expenses: DataFrame,
              receptions: DataFrame) -> bool:
        """Merge one batch; returns False when the batch was merged before."""
        merged = self.merged_batches()
        if batch in merged:
            return False
        if not self.costs.exists():
            self._initialize()

        parcel_range, shipment_range = self._range("parcel_id", parcels), self._range("shipment_id", self.shipments)
        fresh = distinct_parcels(parcels.select(*PARCEL_COLUMNS))
        if merged:
            ranges = {r[0] for r in parcels.select(parcel_range).distinct().collect()}
            fresh = fresh.join(self.opened("parcels_seen", merged, ranges).select("parcel_id"), "parcel_id", "left_anti")

        def write(name: str, rows: DataFrame) -> None:
            # Rebalanced, so that a folder gets few files and a large one is still written by several tasks.
            (rows.hint("rebalance", F.col("range")).write.partitionBy("range").mode("overwrite")
             .parquet(self._path(name, batch)))

        # Written first and summed from there, so that the batch is deduplicated once.
        write("parcels_seen", fresh.withColumn("range", parcel_range))
        taken = self.spark.read.schema(STATE["parcels_seen"]).parquet(self._path("parcels_seen", batch))
        known = self.shipments.select("shipment_id", F.lit(True).alias("_known"))
        outputs = {
            "parcel_deltas": (parcel_totals(taken, "shipment_id").join(known, "shipment_id", "left")
                              .withColumn("range", F.when(F.col("_known"), shipment_range).otherwise(UNASSIGNED)).drop("_known")),
            "expense_deltas": ship_ops.shipment_other_costs(expenses).withColumn("range", shipment_range),
            "reception_deltas": ship_ops.first_shipment_reception(receptions).withColumn("range", shipment_range),
        }
        # The three writes are independent jobs, submitted together.
        with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
            list(pool.map(write, outputs, outputs.values()))

        deltas = ("parcel_deltas", "expense_deltas", "reception_deltas")
        own = None
        for name in deltas:
            part = (self.spark.read.schema(f"{STATE[name]}, range int").parquet(self._path(name, batch))
                    .where((F.col("range") != UNASSIGNED) & F.col("shipment_id").isNotNull()).select("shipment_id", "range"))
            own = part if own is None else own.unionByName(part)
        ranges = {r["range"] for r in own.select("range").distinct().collect()}
        touched = own.select("shipment_id").distinct()
        opened = None
        for name in deltas:
            part = self.opened(name, merged | {batch}, ranges).where(F.col("shipment_id").isNotNull())
            opened = part if opened is None else opened.unionByName(part, allowMissingColumns=True)
        # Hashed, not sorted: a batch touches far fewer shipments than there are deltas and shipments to look through.
        totals = (opened.join(touched.hint("shuffle_hash"), "shipment_id", "left_semi").groupBy("shipment_id")
                  .agg(F.sum("parcel_count").alias("parcel_count"),
                       F.sum("total_weight").alias("total_weight"),
                       F.sum("freight").alias("freight"),
                       F.sum("other_costs").alias("other_costs"),
                       F.min("reception_date").alias("reception_date")))
        unmatched = self.opened("parcel_deltas", merged | {batch}, {UNASSIGNED})
        self.costs.upsert(self._cost_rows(self.shipments.join(totals.hint("shuffle_hash"), "shipment_id"), unmatched))

        (self.spark.createDataFrame([(batch,)], "merged long").write.mode("overwrite")
         .parquet(self._path("merged", batch)))
        return True
