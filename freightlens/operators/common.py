"""Small building blocks the report operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import charge
from ..session import ensure_checkpoint_dir

# Largest dimension, in rows, that is ever broadcast to every task. A side is
# counted before it is broadcast; beyond this bound the join is shuffled.
MAX_BROADCAST_ROWS = 200_000


DISTINCT_MARK = "freightlens.distinct"


def mark_distinct(df: DataFrame, key: str) -> DataFrame:
    """Record in the schema that ``df`` holds each ``key`` once, so later steps skip deduplication."""
    return df.withColumn(key, F.col(key).alias(key, metadata={DISTINCT_MARK: True}))


def _is_marked(df: DataFrame, key: str) -> bool:
    return bool(df.schema[key].metadata.get(DISTINCT_MARK))


def distinct_parcels(parcels: DataFrame) -> DataFrame:
    """Parcels with re-sent copies removed.

    A repeated ``parcel_id`` is always an exact copy of the whole row, so
    deduplicating on the id alone is the same as on the whole row and hashes
    one column instead of six. The shuffle is by ``parcel_id``, which is
    uniform even when one client owns a large share of the parcels. Parcels
    already marked distinct (``mark_distinct``) are returned as they are.
    """
    if _is_marked(parcels, "parcel_id"):
        return parcels
    return parcels.dropDuplicates(["parcel_id"])


def distinct_payments(payments: DataFrame) -> DataFrame:
    """Weight-billed payments with re-sent copies removed (see ``distinct_parcels``)."""
    if _is_marked(payments, "payment_id"):
        return payments
    return payments.dropDuplicates(["payment_id"])


def parcel_totals(parcels: DataFrame, key: str) -> DataFrame:
    """Per ``key``: parcel count, summed weight and summed freight charge.

    Sums skip NULL terms and are NULL when there is nothing to sum. The
    aggregate combines map-side, so a key owning a large share of the parcels
    still sends one partial row per map task through the shuffle.
    """
    return (parcels.groupBy(key)
            .agg(F.count("parcel_id").alias("parcel_count"),
                 F.sum("weight_kg").alias("total_weight"),
                 F.sum(charge("weight_kg", "price_per_kg")).alias("freight")))


def unused_keys(parent: DataFrame, parent_key: str, child: DataFrame, child_key: str) -> DataFrame:
    """Parent rows whose key no child row holds.

    The child side is reduced to its distinct keys first, which combines
    map-side, so a skewed child key does not land whole in one task.
    """
    used = (child.select(F.col(child_key).alias(parent_key))
            .where(F.col(parent_key).isNotNull()).distinct())
    return parent.join(used, parent_key, "left_anti")


def join_dimension(facts: DataFrame, dimension: DataFrame, on, how: str = "left",
                   max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join a fact table to a lookup table, broadcasting the lookup only when it is small.

    The lookup's rows are counted first. Within ``max_rows`` it is broadcast,
    so skewed fact keys (a popular destination) never gather in one task and
    the fact side is not shuffled at all; beyond it the join is shuffled and
    left to adaptive execution.
    """
    if dimension.count() <= max_rows:
        return facts.join(F.broadcast(dimension), on, how)
    return facts.join(dimension, on, how)


def exact_quantile_positions(values: DataFrame, group_cols: list[str], value_col: str,
                             positions: dict[str, Column]) -> DataFrame:
    """Exact order statistics per group, found on a value histogram.

    ``positions`` maps an output name to an expression of the group size
    ``n`` giving the 1-based rank wanted (``(n + 1) / 2`` for a lower median).
    Values are first counted per (group, value), which combines map-side; the
    running counts then run in a window per group over its distinct values
    only, so a group with many rows but few distinct values stays small.
    Returns the group columns, ``n`` and one column per position.
    """
    hist = values.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_c"))
    ordered = Window.partitionBy(*group_cols).orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group_cols)
    hist = (hist.withColumn("_cum", F.sum("_c").over(ordered))
            .withColumn("n", F.sum("_c").over(whole)))
    picks = []
    for name, rank in positions.items():
        hit = (F.col("_cum") - F.col("_c") < rank) & (F.col("_cum") >= rank)
        picks.append(F.max(F.when(hit, F.col(value_col))).alias(name))
    return hist.groupBy(*group_cols).agg(F.max("n").alias("n"), *picks)


def join_salting_hot_keys(facts: DataFrame, dimension: DataFrame, key: str, spread_by: str,
                          share: float = 0.01, salts: int = 64,
                          counted: DataFrame | None = None) -> DataFrame:
    """Inner join of facts to a dimension with the hottest keys spread over many tasks.

    Fact keys are counted first (the count combines map-side; ``counted`` may
    give a cheaper frame with the same keys, such as the rows before
    deduplication). A key holding at least ``share`` of the rows is hot; there
    are at most ``1 / share`` hot keys. Each hot fact row gets a salt from a
    hash of its ``spread_by`` value, and each hot key's dimension row is
    repeated once per salt, so the join on (key, salt) sends a hot key's rows
    to ``salts`` tasks instead of one. Other keys keep salt 0. The facts are
    read once; only the hot dimension rows are multiplied, at most
    ``salts / share`` of them. The hash is deterministic, so a retried task
    salts its rows the same way.
    """
    source = facts if counted is None else counted
    per_key = source.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = per_key.agg(F.sum("_n")).first()[0] or 0
    hot = [r[key] for r in per_key.where(F.col("_n") >= F.lit(share * total)).select(key).collect()]
    if not hot:
        return facts.join(dimension, key, "inner")
    is_hot = F.col(key).isin(hot)
    salted_facts = facts.withColumn(
        "_salt", F.when(is_hot, F.pmod(F.xxhash64(F.col(spread_by)), F.lit(salts)))
        .otherwise(F.lit(0)).cast("int"))
    every_salt = F.sequence(F.lit(0), F.lit(salts - 1))
    salted_dimension = dimension.withColumn(
        "_salt", F.explode(F.when(is_hot, every_salt).otherwise(F.array(F.lit(0)))))
    return salted_facts.join(salted_dimension, [key, "_salt"], "inner").drop("_salt")


def exact_quantiles(values: DataFrame, group_cols: list[str], value_col: str,
                    targets: dict[str, tuple[float, Column]], accuracy: int = 1000) -> DataFrame:
    """Exact order statistics per group for values with many distinct values.

    ``targets`` maps an output name to ``(q, rank)``: the fraction the rank is
    near and the 1-based rank as an expression of the group size ``n``. A
    mergeable ``percentile_approx`` sketch first brackets each fraction: its
    rank error is at most ``n / accuracy``, so the values at ``q -+ 3 / accuracy``
    enclose the wanted one in groups of more than ``3 * accuracy`` rows. Only
    rows inside the bracket are ranked, offset by the exact count of rows below
    it; smaller groups are ranked whole. Targets near the same fraction (the
    two middles of an even median) share one bracket. No task ever sorts a
    large group. Returns the group columns, ``n`` and one column per target.
    """
    margin = 3.0 / accuracy
    small = 3 * accuracy
    by_fraction: dict[float, list[str]] = {}
    for name, (q, _) in targets.items():
        by_fraction.setdefault(q, []).append(name)
    fractions = []
    for q in by_fraction:
        fractions += [max(q - margin, 0.0), min(q + margin, 1.0)]
    stats = (values.groupBy(*group_cols)
             .agg(F.count(F.lit(1)).alias("n"),
                  F.percentile_approx(value_col, fractions, accuracy).alias("_b")))
    result = stats.select(*group_cols, "n")
    for i, names in enumerate(by_fraction.values()):
        bounds = stats.select(*group_cols, "n", F.col("_b")[2 * i].alias("_lo"),
                              F.col("_b")[2 * i + 1].alias("_hi"))
        rows = values.join(bounds, group_cols, "inner")
        whole = F.col("n") <= small
        inside = whole | ((F.col(value_col) >= F.col("_lo")) & (F.col(value_col) <= F.col("_hi")))
        below = ~whole & (F.col(value_col) < F.col("_lo"))
        # One pass: rows inside the bracket are counted per value, rows below
        # it on one row per group with a NULL value; rows above are dropped.
        hist = (rows.where(inside | below)
                .select(*group_cols, "n", F.when(inside, F.col(value_col)).alias(value_col),
                        below.alias("_is_below"))
                .groupBy(*group_cols, value_col, "_is_below")
                .agg(F.count(F.lit(1)).alias("_c"), F.max("n").alias("n")))
        ordered = Window.partitionBy(*group_cols).orderBy(F.col("_is_below").desc(), value_col) \
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = (hist.withColumn("_cum", F.sum("_c").over(ordered))
                  .where(~F.col("_is_below")))
        picks = []
        for name in names:
            rank = targets[name][1]
            hit = (F.col("_cum") - F.col("_c") < rank) & (F.col("_cum") >= rank)
            picks.append(F.max(F.when(hit, F.col(value_col))).alias(name))
        result = result.join(ranked.groupBy(*group_cols).agg(*picks), group_cols, "left")
    return result


def left_join_lookup(rows: DataFrame, lookup: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Left join to a table with one row per key; rows without a key are spread over all tasks.

    A missing key never matches, but all rows with one would hash to the same task.
    They are therefore placed by ``spread_by`` instead.
    """
    placed = rows.withColumns({"_missing": F.col(key).isNull(), "_place": F.coalesce(key, spread_by)})
    others = lookup.where(F.col(key).isNotNull()).withColumns({"_missing": F.lit(False), "_place": F.col(key)}).drop(key)
    return placed.join(others, ["_missing", "_place"], "left").drop("_missing", "_place")


def number_in_order(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Number rows 1, 2, 3 and so on in the order of columns that tell all rows apart.

    The rows are sorted across many tasks and written once. Only the number of rows in each
    sorted partition reaches the driver, which tells where each partition's numbers start.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    placed = rows.orderBy(*order).withColumns(
        {"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}).checkpoint()
    shifts, total = [], 0
    for part in placed.groupBy("_part").agg(F.count(F.lit(1)).alias("n"), F.min("_at").alias("first")).orderBy("_part").collect():
        shifts.append((part["_part"], total + 1 - part["first"]))
        total += part["n"]
    starts = rows.sparkSession.createDataFrame(shifts, "_part int, _shift long")
    return (placed.join(F.broadcast(starts), "_part").withColumn(name, F.col("_at") + F.col("_shift"))
            .drop("_part", "_at", "_shift"))


# A key is dealt to one task for each of these shares of all rows that it holds.
PARTS = 1000


def hot_parts(counted: DataFrame, keys: list[str], parts: int = PARTS) -> DataFrame:
    """Keys that hold over ``2 / parts`` of all rows, and over how many tasks to spread each.

    ``counted`` has one row per key with its number of rows ``_n``. At most
    ``parts / 2`` keys can be that hot, so the result is always small enough to
    broadcast or collect. A key gets one part for each ``1 / parts`` of the rows.
    """
    total = counted.agg(F.sum("_n")).first()[0] or 0
    share = F.floor(F.col("_n") * parts / F.lit(max(total, 1))).cast("int")
    return counted.select(*keys, share.alias("_parts")).where("_parts > 1")


def join_counted(rows: DataFrame, counted: DataFrame, keys: list[str], spread_by: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``counted``, which has one row per key and its number of rows ``_n``.

    The rows of a hot key are dealt to several tasks by a hash of ``spread_by``,
    and the key's one counted row is repeated for each of them. No other row is
    repeated. ``_n`` stays in the result. ``counted`` is read three times, so
    checkpoint it first.
    """
    hot = F.broadcast(hot_parts(counted, keys))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = rows.join(hot, keys, "left").withColumn("_part", F.pmod(F.xxhash64(spread_by), parts).cast("int"))
    repeated = counted.join(hot, keys, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.drop("_parts").join(repeated.drop("_parts"), [*keys, "_part"], how).drop("_part")
