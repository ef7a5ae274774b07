"""Mixing documents of several sources to target weights, with exact block quotas per output shard.

Every source is cut into blocks of documents. A source that must give more words
than it has is drawn in several passes, and the last pass takes part of its
blocks, in an order fixed by a hash. Where a document is too long for the words
still open, the blocks after it fill them. A splitting tree then halves the output
shards again and again and deals each half its share of every source's blocks by
a multivariate hypergeometric draw: each shard gets a random mixture as if all
blocks had been shuffled, yet the quotas add up exactly and no block is dealt
twice. Only block counts are drawn centrally; documents never leave the tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.common import MAX_BROADCAST_ROWS
from ..session import ensure_checkpoint_dir
from .substrings import word_count

MAX_PASSES = 3
BLOCK_DOCUMENTS = 256
MAX_BLOCKS = 65_536
SHARD_WORDS = 4_000_000
CYCLE = (1, 2, 3)


def source_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Words to take of each source.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on and
    share the sum of all sizes. No target exceeds ``MAX_PASSES`` times the
    source's size; what that cuts off is shared among the others by weight.
    """
    order = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: CYCLE[i % len(CYCLE)] for i, name in enumerate(order)}
    targets, left, open_sources = {}, float(sum(sizes.values())), order
    while open_sources:
        unit = left / sum(weights[name] for name in open_sources)
        full = [name for name in open_sources if unit * weights[name] > MAX_PASSES * sizes[name]]
        if not full:
            return targets | {name: unit * weights[name] for name in open_sources}
        for name in full:
            targets[name] = float(MAX_PASSES * sizes[name])
            left -= targets[name]
        open_sources = [name for name in open_sources if name not in targets]
    return targets


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Deal each source's number of blocks to the shards; rows are shards, columns sources."""
    result = np.zeros((shards, len(quotas)), dtype=np.int64)
    random = np.random.default_rng(seed)
    parts = [(0, shards, quotas.astype(np.int64))]
    while parts:
        first, last, held = parts.pop()
        if last - first == 1:
            result[first] = held
            continue
        middle = (first + last) // 2
        share = int(held.sum()) * (middle - first) // (last - first)
        left = random.multivariate_hypergeometric(held, share, method="marginals")
        parts += [(first, middle, left), (middle, last, held - left)]
    return result


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Whole documents that fill what the full blocks leave open, the largest first."""
    rows = rows.sort_values(["_size", "_order"], ascending=[False, True])
    room, taken = float(rows["_room"].iloc[0]), []
    for size in rows["_size"]:
        taken.append(size <= room)
        room -= size if taken[-1] else 0
    return rows.loc[taken, ["_name", "_order", "_size"]]


def _fill_rooms(documents: DataFrame, rooms: dict[str, tuple[int, float]]) -> tuple[DataFrame | None, int]:
    """Documents that fill each source's open words until none left out would fit, and their number.

    ``documents`` has ``_name``, ``_order``, ``_size`` and ``_at``, the place of the
    document's block; ``rooms`` has the first place to look at and the open words of
    each source. A round takes every document that fits, block by block, up to the
    block that holds more than is open, and fills the rest from that block. The next
    round goes on behind that block: what was passed is too long for the words still open.
    """
    spark, found, number = documents.sparkSession, None, 0
    by_source = Window.partitionBy("_name").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    while rooms := {name: (at, room) for name, (at, room) in rooms.items() if room >= 1}:
        state = spark.createDataFrame([(name, *x) for name, x in rooms.items()], "_name string, _start int, _open double")
        state = F.broadcast(state) if len(rooms) <= MAX_BROADCAST_ROWS else state
        fitting = documents.join(state, "_name").where("_at >= _start and _size between 1 and _open")
        blocks = (fitting.groupBy("_name", "_at", "_open").agg(F.sum("_size").alias("_words"))
                  .withColumn("_until", F.sum("_words").over(by_source)))
        whole = F.col("_until") <= F.col("_open")
        ends = blocks.groupBy("_name").agg(
            F.min(F.when(~whole, F.col("_at"))).alias("_edge"),
            (F.first("_open") - F.coalesce(F.max(F.when(whole, F.col("_until"))), F.lit(0))).alias("_room")).collect()
        if not ends:
            break
        edges = spark.createDataFrame([tuple(row) for row in ends], "_name string, _edge int, _room double")
        edges = F.broadcast(edges) if len(ends) <= MAX_BROADCAST_ROWS else edges
        fitting = fitting.join(edges, "_name")
        taken = (fitting.where("_edge is null or _at < _edge").select("_name", "_order", "_size")
                 .union(fitting.where("_at = _edge").select("_name", "_order", "_size", "_room")
                        .groupBy("_name").applyInPandas(_fill, "_name string, _order long, _size long"))).checkpoint()
        sums = {row._name: row for row in taken.groupBy("_name").agg(
            F.sum("_size").alias("words"), F.count(F.lit(1)).alias("n")).collect()}
        found, number = taken if found is None else found.union(taken), number + sum(row.n for row in sums.values())
        rooms = {row._name: (row._edge + 1, rooms[row._name][1] - sums[row._name].words)
                 for row in ends if row._edge is not None}
    return found, number


def mix_sources(documents: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                shards: int | None = None, seed: int = 1) -> DataFrame:
    """Add ``mix``, a struct that says how often each document is taken and into which shards.

    Fields: ``size`` (words), ``source_size``, ``target`` (words to take of the
    source), ``taken`` (words taken, repeats counted) and ``shards`` (one entry
    per copy). Without a number of ``shards`` there is one for every
    ``SHARD_WORDS`` words, so shards keep their size as the data grow. Each source misses its target by less than its smallest document
    with words that the last pass leaves out. Null texts have no words, null sources form one source, rows with
    equal keys are taken alike, and a column named ``mix`` is replaced.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    name = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    order = F.xxhash64(F.lit(seed), F.col(key))
    sizes = documents.select(name.alias("_name"), order.alias("_order"),
                             word_count(text).cast("long").alias("_size")).checkpoint()
    totals = sizes.groupBy("_name").agg(F.sum("_size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    if not totals:
        return documents.withColumn("mix", F.lit(None).cast(
            "struct<size:bigint,source_size:bigint,target:double,taken:bigint,shards:array<int>>"))
    totals = sorted(totals, key=lambda row: (row._name == "", row._name))
    targets = source_targets({row._name[1:] if row._name else None: row["size"] for row in totals})
    plan = []
    for row in totals:
        target = targets[row._name[1:] if row._name else None]
        passes = min(int(target // row["size"]), MAX_PASSES) if row["size"] else 1
        room = 0.0 if passes == MAX_PASSES or not row["size"] else target - passes * row["size"]
        plan.append((row._name, row["size"], target, passes, room,
                     int(min(max(row.n // BLOCK_DOCUMENTS, 1), MAX_BLOCKS))))
    sources = spark.createDataFrame(
        plan, "_name string, source_size long, target double, _passes int, _room double, _blocks int")
    sources = F.broadcast(sources) if len(plan) <= MAX_BROADCAST_ROWS else sources
    block = F.pmod(F.col("_order"), F.col("_blocks")).cast("int").alias("_block")

    # At most MAX_BLOCKS rows per source: running totals decide which blocks the last pass takes.
    by_source = Window.partitionBy("_name").orderBy(F.xxhash64(F.lit(seed + 1), "_block"), "_block")
    blocks = (sizes.join(sources, "_name").groupBy("_name", block, "_passes", "_room").agg(F.sum("_size").alias("_words"))
              .withColumns({"_until": F.sum("_words").over(by_source.rowsBetween(Window.unboundedPreceding, 0)),
                            "_at": F.row_number().over(by_source)}))
    starts = F.col("_until") - F.col("_words")
    blocks = (blocks.withColumn("_whole", (F.col("_until") <= F.col("_room")) & (F.col("_room") > 0))
              .withColumn("_part", (F.col("_until") > F.col("_room")) & (starts < F.col("_room")))
              .withColumn("_left", F.col("_room") - starts)
              .withColumn("_draws", F.col("_passes") + (F.col("_whole") | F.col("_part")).cast("int"))
              .checkpoint())
    drawn = {row._name: row.n for row in blocks.groupBy("_name").agg(F.sum("_draws").alias("n")).collect()}
    shards = shards or max(1, min(sum(row[1] for row in plan) // SHARD_WORDS, sum(drawn.values()) // 4))
    quotas = split_quotas(np.array([drawn[row[0]] for row in plan]), shards, seed)
    shard, column = np.nonzero(quotas)
    ends = np.cumsum(quotas, 0)[shard, column]
    dealt = spark.createDataFrame(pd.DataFrame({
        "_name": [plan[i][0] for i in column], "_shard": shard, "_from": ends - quotas[shard, column] + 1, "_to": ends}),
        "_name string, _shard int, _from int, _to int")
    dealt = dealt.select("_name", "_shard", F.explode(F.sequence("_from", "_to")).alias("_turn"))
    turn = Window.partitionBy("_name").orderBy(F.xxhash64(F.lit(seed + 2), "_block", "_pass"), "_block", "_pass")
    dealt = (blocks.where("_draws > 0").withColumn("_pass", F.explode(F.sequence(F.lit(1), F.col("_draws"))))
             .withColumn("_turn", F.row_number().over(turn)).join(dealt, ["_name", "_turn"])
             .groupBy("_name", "_block")
             .agg(F.transform(F.array_sort(F.collect_list(F.struct("_pass", "_shard"))),
                              lambda x: x["_shard"]).alias("_shards"), F.first("_part").alias("_part")))
    dealt = F.broadcast(dealt) if sum(row[5] for row in plan) <= MAX_BROADCAST_ROWS else dealt

    # The block that the open words end in and those behind it, one row per key.
    edges = {row._name: (row._at, row._left) for row in blocks.where("_part").select("_name", "_at", "_left").collect()}
    picked = None
    if edges:
        places = blocks.where("_room > 0 and not _whole").select("_name", "_block", "_at")
        places = F.broadcast(places) if sum(row[5] for row in plan) <= MAX_BROADCAST_ROWS else places
        behind = (sizes.join(sources, "_name").withColumn("_block", block).join(places, ["_name", "_block"])
                  .groupBy("_name", "_order", "_at").agg(F.sum("_size").alias("_size")).checkpoint())
        picked, number = _fill_rooms(behind, edges)
    if picked is None:
        picked, number = sizes.limit(0), 0
    picked = picked.select("_name", "_order", F.lit(True).alias("_picked"))
    picked = F.broadcast(picked) if number <= MAX_BROADCAST_ROWS else picked

    rows = (documents.drop("mix").withColumns({"_name": name, "_order": order, "_size": word_count(text).cast("long")})
            .join(sources, "_name").withColumn("_block", block)
            .join(dealt, ["_name", "_block"], "left").join(picked, ["_name", "_order"], "left"))
    full = F.coalesce("_shards", F.array().cast("array<int>"))
    partial, chosen = F.coalesce("_part", F.lit(False)), F.col("_picked").isNotNull()
    # Documents picked behind the partial block have no block to go with; a hash deals them evenly.
    own = F.pmod(F.xxhash64(F.lit(seed + 3), "_order"), F.lit(shards)).cast("int")
    taken = (F.when(partial & ~chosen, F.slice(full, 1, F.size(full) - 1))
             .when(~partial & chosen, F.concat(full, F.array(own))).otherwise(full))
    return rows.withColumn("_taken", taken).withColumn("mix", F.struct(
        F.col("_size").alias("size"), "source_size", "target",
        (F.col("_size") * F.size("_taken")).alias("taken"), F.col("_taken").alias("shards"))).select(
            *[c for c in documents.columns if c != "mix"], "mix")


def write_order(mixed: DataFrame, key: str = "doc_id", seed: int = 1) -> DataFrame:
    """The mixture itself: each document once per copy taken, a partition per shard, shuffled within it."""
    columns = [c for c in mixed.columns if c != "mix"]
    copies = mixed.select(*columns, F.posexplode("mix.shards").alias("_copy", "_shard"))
    return (copies.repartition("_shard")
            .sortWithinPartitions("_shard", F.xxhash64(F.lit(seed), key, "_copy")).select(*columns))
