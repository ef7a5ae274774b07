"""Near-duplicate documents by order min-hashing, verified by banded alignment.

Candidates come from five-word shingles, each labelled with how often it occurred
before. A sketch keeps the few labelled shingles that a random order
ranks lowest, in the order of the text, so two texts agree in a sketch when they
share content and keep its order. Texts that agree in any sketch are aligned word by
word: they are near copies if enough words of the longer one pair up in the same order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.common import join_counted
from ..session import ensure_checkpoint_dir
from .components import connected_components
from .words import find_words, mix, segments, window_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 20
SKETCH_SHINGLES = 2
# Texts that are compared in one task: so many, and of so many bytes together.
BLOCK = 2048
BLOCK_BYTES = 16 << 20


def labelled_shingles(texts: pa.Array, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``(shingle, occurrence)`` in text order, and each text's range of them.

    A text with fewer words than a shingle is one shingle; one without words has none.
    """
    words = find_words(texts)
    positions, hashes = window_hashes(words, width)
    text = words.text_of_word()[positions]
    for short in np.unique(words.counts[(words.counts > 0) & (words.counts < width)]):
        at, whole = window_hashes(words, int(short))
        own = words.text_of_word()[at]
        fits = words.counts[own] == short
        text, hashes, positions = (np.concatenate(x) for x in ((text, own[fits]), (hashes, whole[fits]), (positions, at[fits])))
    order = np.argsort(positions, kind="stable")
    text, hashes = text[order], hashes[order]
    order = np.lexsort((hashes, text))
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
    starts = np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
    occurrence = np.empty(len(order), dtype=np.uint64)
    occurrence[order] = np.arange(len(order)) - starts
    return mix(hashes + occurrence * np.uint64(0x9E3779B97F4A7C15)), np.searchsorted(text, np.arange(len(texts) + 1))


def order_sketches(shingles: np.ndarray, offsets: np.ndarray, sketches: int = SKETCHES,
                   kept: int = SKETCH_SHINGLES) -> np.ndarray:
    """One hash per sketch of each non-empty text: its ``kept`` lowest shingles in text order."""
    filled = np.flatnonzero(np.diff(offsets))
    result = np.zeros((len(filled), sketches), dtype=np.uint64)
    if not len(filled):
        return result
    starts = offsets[:-1][filled]
    text = np.repeat(np.arange(len(filled)), np.diff(offsets)[filled])
    highest = np.iinfo(np.uint64).max
    for sketch in range(sketches):
        rank = mix(shingles ^ np.uint64(0xA24BAED4963EE407 * (sketch + 1) % (1 << 64)))
        chosen = []
        for _ in range(kept):
            hit = np.flatnonzero(rank == np.minimum.reduceat(rank, starts)[text])
            hit = hit[np.unique(text[hit], return_index=True)[1]]
            chosen.append(hit)
            rank[hit] = highest
        for at in np.sort(np.stack(chosen), axis=0):
            result[:, sketch] = mix(result[:, sketch] * np.uint64(31) + shingles[at])
    return result


def aligned(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    """Whether aligning two sequences of words pairs ``similarity`` of the longer one's in the same order.

    To reach it, the places of two paired words can't lie further apart than the words
    that may stay unpaired, so only that band around the diagonal is aligned. One number holds a
    row of the alignment, a bit per word of ``a`` that is cleared once the best pairing grows there.
    """
    need = int(np.ceil(similarity * max(len(a), len(b)) - 1e-9))
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[:short] != b[:short])
    start = int(differ[0]) if len(differ) else short
    differ = np.flatnonzero(a[::-1][:short - start] != b[::-1][:short - start])
    end = int(differ[0]) if len(differ) else short - start
    a, b, need = a[start:len(a) - end], b[start:len(b) - end], need - start - end
    if need <= 0 or min(len(a), len(b)) < need:
        return need <= 0
    band = len(a) + len(b) - 2 * need
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    near, row = (1 << 2 * band + 1) - 1, full
    for j, word in enumerate(b.tolist()):
        if word in places:
            reach = near << j - band if j > band else near >> band - j
            here = row & places[word] & reach
            row = (row + here | row - here) & full
    return len(a) - row.bit_count() >= need


def _occurrences(codes: np.ndarray, member: np.ndarray) -> np.ndarray:
    """The words numbered so that the second, third ... occurrence of a word within a text counts as another word."""
    order = np.lexsort((codes, member))
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = (codes[order][1:] != codes[order][:-1]) | (member[order][1:] != member[order][:-1])
    starts = np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
    seen = np.empty(len(order), dtype=np.int64)
    seen[order] = np.arange(len(order)) - starts
    return np.unique(codes * (seen.max(initial=0) + 1) + seen, return_inverse=True)[1]


def group_members(sequences: list[np.ndarray], similarity: float) -> np.ndarray:
    """The first member reachable from each through links of enough similarity.

    A member that was reached is only compared with members not reached yet, so a
    group of copies costs a few passes and not a comparison of all its pairs. Only
    members that share enough words, in whatever order, are aligned.
    """
    lengths = np.array([len(x) for x in sequences])
    words = np.unique(np.concatenate(sequences), return_inverse=True)[1]
    codes = _occurrences(words, np.repeat(np.arange(len(sequences)), lengths))
    starts = np.concatenate([[0], np.cumsum(lengths)])
    roots = np.full(len(sequences), -1)
    marks = np.zeros(codes.max() + 1, dtype=bool)
    left = np.arange(len(sequences))
    held, bounds = codes, starts[:-1]
    for first in range(len(sequences)):
        if roots[first] >= 0:
            continue
        roots[first], waiting = first, [first]
        while waiting:
            at = waiting.pop()
            open_ = roots[left] < 0
            if not open_.any():
                break
            if open_.sum() < 0.7 * len(left):
                left = left[open_]
                held = np.concatenate([codes[starts[i]:starts[i + 1]] for i in left])
                bounds = np.concatenate([[0], np.cumsum(lengths[left])])[:-1]
                open_ = np.ones(len(left), dtype=bool)
            own = slice(starts[at], starts[at + 1])
            marks[codes[own]] = True
            shared = np.add.reduceat(marks[held], bounds, dtype=np.int64)
            marks[codes[own]] = False
            near = open_ & (shared >= similarity * np.maximum(lengths[at], lengths[left]) - 1e-9)
            for other in left[near]:
                if aligned(words[own], words[starts[other]:starts[other + 1]], similarity):
                    roots[other] = first
                    waiting.append(other)
    return roots


def _blocks(weight: str) -> Column:
    return F.greatest(F.ceil(weight), F.lit(1)).cast("int")


def _pairs_left(placed: DataFrame, components: DataFrame) -> DataFrame:
    """Places where members of large lists still meet: those that no chain of links joins yet.

    ``placed`` has the members of lists larger than a block. The largest component
    of a list needs no comparison within itself, so its members meet only the
    others. Each member gets its own block and the range of blocks it meets.
    """
    classes = (placed.join(components, F.col("_id") == F.col("node"), "left")
               .select("_id", "_list", "_weight", F.coalesce("component", "_id").alias("_class")))
    sizes = classes.groupBy("_list", "_class").agg(F.sum("_weight").alias("_size"), F.count(F.lit(1)).alias("_rows"))
    largest = (sizes.groupBy("_list").agg(F.max(F.struct("_size", "_class")).alias("_main"), F.sum("_size").alias("_whole"),
                                          F.count(F.lit(1)).alias("_classes"), F.sum("_rows").alias("_n"))
               .where("_classes > 1").withColumn("_rest", F.col("_whole") - F.col("_main._size")).checkpoint())
    mains, others = _blocks("_main._size"), _blocks("_rest")
    is_main, order = F.col("_class") == F.col("_main._class"), F.xxhash64("_id", "_list")
    return join_counted(classes, largest, ["_list"], "_id").select(
        "_id", "_list", F.when(is_main, F.pmod(order, mains)).otherwise(mains + F.pmod(order, others)).cast("int").alias("_own"),
        F.when(is_main, mains).otherwise(0).alias("_from"), (mains + others - 1).alias("_to"))


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text",
                    similarity: float = SIMILARITY, block: int = BLOCK) -> DataFrame:
    """Group documents whose words align to at least ``similarity`` of the longer text.

    Returns the key, ``class_id`` (the smallest key of the group, reached through
    any chain of links) and ``kept`` (whether the document is that one). Exact
    copies are grouped by their hash first and only one of them is compared.

    Texts that agree in a sketch are brought together under the smallest key among them, so
    texts that agree in many sketches mostly meet once. Such lists are cut into blocks of
    about ``block`` texts. Each block is compared within itself, and then only texts that no chain
    of links joins yet are compared across blocks, so a large group of near copies
    costs about as many comparisons as it has members. Texts agree in a sketch if both its shingles
    are the lowest of either text: of two texts with one word in ten changed, evenly spread, about one pair in forty
    agrees in none of twenty sketches, and more similar ones far less often.

    Documents without words or without a key are groups of their own. Rows that
    repeat a key are one document, so all of them are kept or none.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    rows = documents.select(F.col(key).cast("long").alias("_id"), F.coalesce(text, F.lit("")).alias("_text"))
    rows = rows.withColumns({"_print": F.xxhash64("_text"), "_print2": F.xxhash64(F.lit("second hash"), "_text")})
    prints, same = rows.select("_id", "_print", "_print2"), ["_print", "_print2"]
    copies = prints.groupBy(*same).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").checkpoint()

    @F.arrow_udf("array<bigint>")
    def sketch(texts: pa.Array) -> pa.Array:
        lists = []
        for _, part in segments(texts):
            shingles, offsets = labelled_shingles(part)
            filled = np.diff(offsets) > 0
            values = pa.array(order_sketches(shingles, offsets).view(np.int64).ravel())
            ends = np.concatenate([[0], np.cumsum(filled * SKETCHES)]).astype(np.int32)
            lists.append(pa.ListArray.from_arrays(pa.array(ends), values))
        return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int64()))

    @F.arrow_udf("binary")
    def sequence(texts: pa.Array) -> pa.Array:
        found = []
        for _, part in segments(texts):
            words = find_words(part)
            # Half of each hash is enough within a group of similar texts.
            hashes = words.hashes.astype(np.uint32)
            found += [hashes[a:b].tobytes() for a, b in zip(words.offsets[:-1], words.offsets[1:])]
        return pa.array(found, pa.binary())

    weight = F.lit(1 / block) + F.octet_length("_text") / BLOCK_BYTES
    sketches = rows.where("_id is not null").select("_id", "_print", "_print2", weight.alias("_weight"), sketch("_text").alias("_sketches"))
    one_each = sketches.groupBy(*same).agg(F.min("_id").alias("_id"), F.first("_weight").alias("_weight"), F.first("_sketches").alias("_sketches"))
    agreed = ["_sketch", "_value"]
    listed = one_each.select("_id", "_weight", "_sketches").checkpoint().select("_id", "_weight", F.posexplode("_sketches").alias(*agreed))
    shared = (listed.groupBy(*agreed).agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_list")).where("_n > 1").checkpoint())
    members = join_counted(listed, shared, agreed, "_id").select("_id", "_weight", "_list").distinct().checkpoint()
    lists = members.groupBy("_list").agg(F.count(F.lit(1)).alias("_n"), F.sum("_weight").alias("_whole")).checkpoint()
    # Every list is cut differently, so blocks of one group overlap from list to list.
    own = F.pmod(F.xxhash64("_id", "_list"), _blocks("_whole")).cast("int")
    placed = join_counted(members, lists, ["_list"], "_id").withColumn("_own", own).checkpoint()
    sequences = (rows.select("_id", "_text").join(members.select("_id").distinct(), "_id", "left_semi")
                 .select("_id", sequence("_text").alias("_sequence")).checkpoint())

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("_id")
        ids = table["_id"].to_numpy()
        roots = ids[group_members([np.frombuffer(blob, dtype=np.uint32) for blob in table["_sequence"].to_pylist()], similarity)]
        return pa.table({"a": ids[roots != ids], "b": roots[roots != ids]})

    def links(places: DataFrame) -> DataFrame:
        """Links found where members meet; ``places`` has their own block and the range of blocks they meet."""
        held = places.groupBy("_id").agg(F.collect_set(F.struct("_list", "_own", "_from", "_to")).alias("_places"))
        met = (sequences.join(held, "_id").select("_id", "_sequence", F.explode("_places").alias("_place"))
               .select("_id", "_sequence", "_place.*").withColumn("_other", F.explode(F.sequence("_from", "_to")))
               .select("_id", "_sequence", "_list", F.least("_own", "_other").alias("_i"), F.greatest("_own", "_other").alias("_j")))
        return met.groupBy("_list", "_i", "_j").applyInArrow(compare, "a bigint, b bigint")

    components = connected_components(links(placed.withColumns({"_from": F.col("_own"), "_to": F.col("_own")})))
    left = _pairs_left(placed.where(_blocks("_whole") > 1), components).checkpoint()
    if not left.isEmpty():
        components = connected_components(links(left).union(components.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    worded = F.col("_text").rlike(r"[^\x20\x09-\x0D]")
    whole = (join_counted(rows.select("_id", *same, worded.alias("_worded")), copies, same, "_id", "left")
             .withColumn("_class", F.when(F.col("_worded") & F.col("_id").isNotNull(), F.coalesce("_first", "_id"))
                         .otherwise(F.col("_id")))
             .join(components, F.col("_class") == F.col("node"), "left"))
    found = F.coalesce("component", "_class")
    return whole.select(F.col("_id").alias(key), found.alias("class_id"),
                        F.coalesce(found == F.col("_id"), F.lit(True)).alias("kept"))
