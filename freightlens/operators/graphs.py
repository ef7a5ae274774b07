"""Series, hierarchies and routes: recursive walks as one join per level.

Each level is a distributed join of the current frontier with the edge list.
The frontier is written to the session's reliable checkpoint folder after
every level, which cuts the growing lineage and lets a lost executor's work be
recomputed from the last level rather than from the start. A walk that is
still growing after ``max_depth`` levels means a cycle, and the job fails
instead of returning partial rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .common import number_in_order

DEFAULT_MAX_DEPTH = 100


class CycleError(RuntimeError):
    """Raised when a walk is still growing after the depth limit."""


def _cut(frontier: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(frontier.sparkSession)
    return frontier.checkpoint(eager=True)


def year_spine(spark: SparkSession, dated: DataFrame, date_col: str, first: int = 2000,
               last: int = 2029) -> DataFrame:
    """Rows per calendar year over a fixed spine of years, empty years as 0."""
    years = spark.range(first, last + 1).select(F.col("id").cast("int").alias("year"))
    counts = (dated.where(F.col(date_col).isNotNull())
              .groupBy(F.year(date_col).alias("year")).agg(F.count(F.lit(1)).alias("row_count")))
    return (years.join(F.broadcast(counts.where(F.col("year").between(first, last))), "year",
                       "left")
            .select("year", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
            .orderBy("year"))


def hierarchy_paths(nodes: DataFrame, max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    """Walk a parent-child tree from its roots.

    Roots (NULL parent) have level 0 and path ``''``. A child's path is its
    parent's path followed directly by its own name; root names never enter a
    path. ``display_name`` is the name indented by ``level`` spaces. A NULL
    name makes its display name and the paths below it NULL. Nodes under no
    root are omitted. Sorted by path, then node id.
    """
    tree = nodes.select("node_id", "parent_id", "name")
    children = tree.where(F.col("parent_id").isNotNull())
    frontier = _cut(tree.where(F.col("parent_id").isNull())
                    .select("node_id", "name", F.lit(0).alias("level"), F.lit("").alias("path")))
    levels = [frontier]
    level = 0
    while True:
        parents = frontier.select(F.col("node_id").alias("parent_id"),
                                  F.col("path").alias("parent_path"))
        reached_next = _cut(children.join(parents, "parent_id", "inner")
                            .select("node_id", "name", F.lit(level + 1).alias("level"),
                                    F.concat(F.col("parent_path"), F.col("name")).alias("path")))
        if reached_next.isEmpty():
            break
        level += 1
        if level > max_depth:
            raise CycleError(f"hierarchy still growing after level {max_depth}")
        levels.append(reached_next)
        frontier = reached_next
    reached = levels[0]
    for more in levels[1:]:
        reached = reached.unionByName(more)
    return (reached.select(F.concat(F.repeat(F.lit(" "), F.col("level")), F.col("name"))
                           .alias("display_name"),
                           F.col("node_id").cast("bigint").alias("node_id"),
                           F.col("level").cast("int").alias("level"), "path")
            .orderBy(F.col("path").asc_nulls_first(), "node_id"))


def route_walks(routes: DataFrame, max_depth: int = DEFAULT_MAX_DEPTH,
                expand: bool = False) -> DataFrame:
    """Number of walks through a route network by the town where each walk ends.

    Every distinct departure town starts one walk of length 0; a walk ending
    at a town extends once along each edge leaving it. Walks are carried as
    counts per end town, so a network with exponentially many walks stays one
    row per town and level. With ``expand`` the result is the bag of walks
    itself, one ``town`` row per walk, generated from the counts where the
    rows are written.
    """
    edges = routes.select("origin", "target")
    frontier = _cut(edges.select(F.col("origin").alias("town")).distinct()
                    .select("town", F.lit(1).cast("bigint").alias("walks")))
    levels = [frontier]
    depth = 0
    while True:
        extended = _cut(frontier.join(edges, frontier["town"] == edges["origin"], "inner")
                        .groupBy(F.col("target").alias("town"))
                        .agg(F.sum("walks").alias("walks")))
        if extended.isEmpty():
            break
        depth += 1
        if depth > max_depth:
            raise CycleError(f"walks of length {max_depth} can still be extended")
        levels.append(extended)
        frontier = extended
    walks = levels[0]
    for more in levels[1:]:
        walks = walks.unionByName(more)
    counts = walks.groupBy("town").agg(F.sum("walks").cast("bigint").alias("walk_count"))
    if expand:
        return counts.select("town", F.explode(F.sequence(F.lit(1).cast("bigint"),
                                                          F.col("walk_count"))).alias("_walk")) \
            .select("town")
    return counts.orderBy("town")


# Origins that one bitmap holds; the sign bit stays free.
ORIGINS_PER_WORD = 63


def route_min_hops(routes: DataFrame) -> DataFrame:
    """Fewest legs from every town to every other town it can reach.

    A breadth-first search from 63 origins at once: a row holds a town and, as the bits of
    one number, the origins that reach it. Each level moves the bits found last along
    the edges, merges them by bitwise or, and keeps only bits that no earlier level had set,
    so every pair of towns is found at its smallest hop count and written once,
    and cycles end the search instead of prolonging it.
    """
    edges = _cut(routes.select(F.col("origin").alias("town"), "target").distinct())
    origins = _cut(number_in_order(edges.select(F.col("town").alias("origin")).distinct(), ["origin"], "number"))
    word = F.floor(F.col("number") / ORIGINS_PER_WORD).alias("word")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("number") % ORIGINS_PER_WORD).cast("int"))
    found = _cut(origins.select(F.col("origin").alias("town"), word, bit.alias("bits"))
                 .groupBy("town", "word").agg(F.bit_or("bits").alias("bits")))
    levels = [found.withColumn("hops", F.lit(0))]
    while True:
        earlier = levels[0]
        for level in levels[1:]:
            earlier = earlier.unionByName(level)
        earlier = earlier.groupBy("town", "word").agg(F.bit_or("bits").alias("seen"))
        step = (found.join(edges, "town").groupBy(F.col("target").alias("town"), "word").agg(F.bit_or("bits").alias("bits")))
        fresh = F.col("bits").bitwiseAND(F.bitwise_not(F.coalesce("seen", F.lit(0).cast("bigint"))))
        found = _cut(step.join(earlier, ["town", "word"], "left").select("town", "word", fresh.alias("bits")).where("bits != 0"))
        if found.isEmpty():
            break
        levels.append(found.withColumn("hops", F.lit(len(levels))))
    reached = levels[0]
    for level in levels[1:]:
        reached = reached.unionByName(level)
    places = F.filter(F.sequence(F.lit(0), F.lit(ORIGINS_PER_WORD - 1)), lambda i: F.getbit("bits", i) == 1)
    return (reached.select("town", "hops", "word", F.explode(places).alias("place"))
            .withColumn("number", F.col("word") * ORIGINS_PER_WORD + F.col("place")).join(origins, "number")
            .where(F.col("origin") != F.col("town")).select("origin", "town", F.col("hops").cast("int").alias("hops"))
            .orderBy("origin", "town"))
