"""Near-duplicate vectors by a pivot-permutation index, and exact nearest vectors by a pivot table."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .blocks import pair_blocks
from .components import connected_components
from .samples import sample_rows

PIVOTS = 64
PREFIX = 6
SAMPLE = 2000
BLOCK = 2048


def usable(vector: str | Column) -> Column:
    """Whether a vector is not null, has components and holds only finite ones."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & ~bad, F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow list column of equal lengths as rows of doubles."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _local_roots(linked: np.ndarray) -> np.ndarray:
    """The smallest row index reachable from each row of a symmetric link matrix."""
    roots = np.arange(len(linked))
    rows, columns = np.nonzero(linked)
    while len(rows):
        before = roots.copy()
        np.minimum.at(roots, rows, roots[columns])
        roots = roots[roots]
        if (before == roots).all():
            break
    return roots


def link_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                 threshold: float = 0.98, pivots: int = PIVOTS, prefix: int = PREFIX) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    Every vector is described by its ``prefix`` nearest pivots. It is listed
    under each pair of them, so two vectors meet exactly when they share two
    pivots or more, and every meeting pair is then verified in double precision.
    Pivots are random points with the mean and spread of ``SAMPLE`` rows.

    Returns the key, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest key reachable) and ``kept`` (whether that is
    its own key). Equal vectors are compared once for all of them. Long lists
    are compared in blocks by several tasks; only counts and one link per vector
    leave a block. Vectors that are null, zero, or hold null or infinite
    components, and those without a label, link with nothing; vectors of
    different lengths never meet. Rows that repeat a key count as vectors of
    their own with a common key.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).alias("_id"), F.col(label).alias("_label"), F.col(vector).cast("array<double>").alias("_vector"))
    nonzero = F.exists("_vector", lambda x: x != 0)
    valid = rows.where(usable("_vector") & nonzero & F.col("_label").isNotNull() & F.col("_id").isNotNull())
    valid = valid.withColumns({"_group": F.concat_ws(":", F.size("_vector"), F.col("_label").cast("string")),
                               "_print": F.xxhash64("_label", "_vector"), "_print2": F.xxhash64(F.lit(1), "_vector")})
    same = ["_group", "_print", "_print2"]
    classes = valid.groupBy(*same).agg(F.min("_id").alias("_class"), F.count(F.lit(1)).alias("_copies"),
                                       F.first("_vector").alias("_vector"))

    sample = sample_rows(valid.select("_id", "_vector"), "_id", SAMPLE).select("_vector").toPandas()["_vector"]
    points = {}
    for size in {len(x) for x in sample}:
        known = _unit(np.stack([x for x in sample if len(x) == size]))
        points[size] = _unit(known.mean(0) + (known.std(0) + 1e-6) * np.random.default_rng(1).normal(size=(pivots, size)))
    names = np.array(list(combinations(range(pivots), 2)), dtype=np.int32)
    number = np.zeros((pivots, pivots), dtype=np.int32)
    number[names[:, 0], names[:, 1]] = np.arange(len(names))
    pair_at = np.array(list(combinations(range(prefix), 2)))

    def nearest(unit: np.ndarray) -> np.ndarray:
        size = unit.shape[1]
        at = points.get(size)
        if at is None:
            at = _unit(np.random.default_rng(size).normal(size=(pivots, size)))
        return np.sort(np.argpartition(-(unit @ at.T), prefix, axis=1)[:, :prefix], axis=1)

    @F.arrow_udf("array<int>")
    def lists(column: pa.Array) -> pa.Array:
        lengths = np.array([len(x) for x in column])
        result = np.zeros((len(column), len(pair_at)), dtype=np.int32)
        for size in np.unique(lengths):
            at = np.flatnonzero(lengths == size)
            near = nearest(_unit(matrix(column.take(pa.array(at)))))
            result[at] = number[near[:, pair_at[:, 0]], near[:, pair_at[:, 1]]]
        found = pa.array(result.ravel())
        return pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1, dtype=np.int32) * len(pair_at)), found)

    listed = classes.withColumn("_list", F.explode(lists("_vector")))
    listed = pair_blocks(listed, ["_group", "_list"], "_class", BLOCK).select(
        "_group", "_list", "_i", "_j", "_own", "_class", "_copies", "_vector")

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("_class")
        unit = _unit(matrix(table["_vector"].combine_chunks()))
        first, second = names[table["_list"][0].as_py()]
        marks = np.zeros((len(unit), pivots), dtype=np.float32)
        np.put_along_axis(marks, nearest(unit), 1, axis=1)
        marks = marks[:, :second + 1]
        # Vectors may share several pairs of pivots; only the list of the two smallest counts them.
        linked = (unit @ unit.T >= threshold) & (marks @ marks.T == 2)
        np.fill_diagonal(linked, False)
        block = table["_own"].to_numpy()
        if table["_i"][0].as_py() != table["_j"][0].as_py():
            linked &= block[:, None] != block[None, :]
        counts = linked @ table["_copies"].to_numpy()
        ids, some = table["_class"].to_numpy(), counts > 0
        return pa.table({"_class": ids[some], "_links": counts[some].astype(np.int64), "_root": ids[_local_roots(linked)][some]})

    found = listed.groupBy("_group", "_list", "_i", "_j").applyInArrow(
        compare, "_class bigint, _links bigint, _root bigint").groupBy("_class", "_root").agg(F.sum("_links").alias("_links"))
    found = found.checkpoint()
    components = connected_components(found, "_class", "_root")
    counts = found.groupBy("_class").agg(F.sum("_links").alias("_links"))
    classes = (classes.select(*same, "_class", "_copies").join(counts, "_class", "left")
               .join(components, F.col("_class") == F.col("node"), "left")
               .select(*same, (F.col("_copies") - 1 + F.coalesce("_links", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "_class").alias("component_id")))
    linked = valid.select("_id", *same).join(classes, same).select("_id", "n_links", "component_id")
    alone = rows.where(~(usable("_vector") & nonzero & F.col("_label").isNotNull() & F.col("_id").isNotNull())
                       | F.col("_vector").isNull()).select("_id", F.lit(0).cast("long"), F.col("_id").cast("long"))
    return linked.union(alone).select(F.col("_id").alias(key), "n_links", "component_id",
                                      F.coalesce(F.col("_id") == F.col("component_id"), F.lit(True)).alias("kept"))


TABLE_PIVOTS = 32


def nearest_by_product(vectors: DataFrame, queries: Column, k: int = 5, key: str = "vec_id",
                       vector: str = "embedding", scale: int = 256) -> DataFrame:
    """Exact ``k`` highest inner products of each query with all other vectors.

    Components are first turned into ``floor(scale * x)``, so scores are whole
    numbers and ties are exact. ``queries`` is a condition that picks the query
    rows. Distances of every vector to ``TABLE_PIVOTS`` pivots are computed once.
    By the triangle inequality they bound the distance of a query and a candidate
    from below and, with both lengths, their product from above. Candidates are
    evaluated in the order of that bound until it falls below the k-th score.

    Queries and candidates meet in blocks, and each block pair returns at most k
    rows per query. Returns ``query_id``, ``rank`` from 1, the key of the
    candidate and ``score``; ties go to the smaller key. Vectors that are null or
    hold null or infinite components and rows without a key take no part; of
    rows that repeat a key the smallest vector counts; vectors of another length
    than the query's are no candidates.
    """
    doubles = F.col(vector).cast("array<double>")
    rows = (vectors.where(usable(doubles) & F.col(key).isNotNull())
            .select(F.col(key).cast("long").alias("_id"), queries.alias("_asks"),
                    F.transform(doubles, lambda x: F.floor(x * scale).cast("double")).alias("_vector"))
            .groupBy("_id").agg(F.min("_vector").alias("_vector"), F.max("_asks").alias("_asks")))
    sample = sample_rows(rows.select("_id", "_vector"), "_id", TABLE_PIVOTS).toPandas()["_vector"]
    pivots = {size: np.stack([x for x in sample if len(x) == size]) for size in {len(x) for x in sample}}

    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(x) for x in batch.column(1)])
            for size in np.unique(lengths):
                part = batch.take(pa.array(np.flatnonzero(lengths == size)))
                x, at = matrix(part.column(1)), pivots.get(int(size), np.zeros((1, int(size))))
                table = np.sqrt(np.maximum((x ** 2).sum(1)[:, None] + (at ** 2).sum(1) - 2 * x @ at.T, 0))
                yield pa.record_batch({**{n: part.column(n) for n in part.schema.names},
                                       "_table": pa.array(list(table), pa.list_(pa.float64()))})

    rows = rows.mapInArrow(distances, "_id bigint, _vector array<double>, _asks boolean, _table array<double>")
    counted = rows.groupBy(F.size("_vector").alias("_size")).agg(
        F.ceil(F.count(F.lit(1)) / (2 * BLOCK)).cast("int").alias("_parts"),
        F.ceil(F.count_if("_asks") / BLOCK).cast("int").alias("_sets"))
    sized = rows.withColumn("_size", F.size("_vector")).join(F.broadcast(counted), "_size")
    part, group = F.pmod(F.xxhash64("_id"), "_parts").cast("int"), F.pmod(F.xxhash64("_id"), "_sets").cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["_size", "_part", "_set", "_asking", "_id", "_vector", "_table"]
    asking = sized.where("_asks").withColumns({"_set": group, "_asking": F.lit(True)}).withColumn("_part", every("_parts"))
    offered = sized.where("_sets > 0").withColumns({"_part": part, "_asking": F.lit(False)}).withColumn("_set", every("_sets"))

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asks = table["_asking"].to_numpy()
        ids, x, to_pivots = table["_id"].to_numpy(), matrix(table["_vector"].combine_chunks()), matrix(table["_table"].combine_chunks())
        others, y, other_table = ids[~asks], x[~asks], to_pivots[~asks]
        lengths, found = (y ** 2).sum(1), []
        for own, q, own_table in zip(ids[asks], x[asks], to_pivots[asks]):
            nearest = np.abs(other_table - own_table).max(1, initial=0) if len(others) else np.zeros(0)
            squares = (q @ q) + lengths
            # Half a unit above the bound: rounding of the distances never hides a whole-number score.
            bound = (squares - nearest ** 2) / 2 + 0.5 + 1e-9 * squares
            bound[others == own] = -np.inf
            order = np.argsort(-bound)
            scores, taken = np.zeros(0), np.zeros(0, dtype=np.int64)
            for at in range(0, len(order), 256):
                chunk = order[at:at + 256]
                if bound[chunk[0]] == -np.inf or len(scores) == k and bound[chunk[0]] < scores[-1]:
                    break
                chunk = chunk[others[chunk] != own]
                scores, taken = np.concatenate([scores, y[chunk] @ q]), np.concatenate([taken, others[chunk]])
                best = np.lexsort((taken, -scores))[:k]
                scores, taken = scores[best], taken[best]
            found.append((np.full(len(taken), own), taken, scores.astype(np.int64)))
        joined = [np.concatenate(column) for column in zip(*found)] if found else [np.zeros(0, dtype=np.int64)] * 3
        return pa.table(dict(zip(("query_id", "_id", "score"), joined)))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "_id")
    return (asking.select(*columns).union(offered.select(*columns)).groupBy("_size", "_part", "_set")
            .applyInArrow(search, "query_id bigint, _id bigint, score bigint")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("_id").alias(key), "score"))
