"""Removal of word passages that repeat across documents.

A window is a run of consecutive words, identified by its Rabin-Karp hash.
Spark counts in which documents each window occurs; every window that a
document with a smaller key holds too is marked, overlapping marked windows
merge into maximal intervals, and those words are cut.

Most windows occur once, so they are not all shuffled. Every window has an
anchor, the smallest hash among the half-length windows inside it. Equal windows
have equal anchors, and neighbouring windows mostly share theirs, so about one
anchor per thirteen words is counted first. Only windows whose anchor also
occurs in another text can repeat, and only those are then counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.common import hot_parts, join_counted
from ..session import ensure_checkpoint_dir
from .words import Words, find_words, segments, window_hashes

WINDOW_WORDS = 50
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of words of a text; null texts have none."""
    return F.coalesce(F.regexp_count(F.col(text) if isinstance(text, str) else text, F.lit(WORD_PATTERN)), F.lit(0))


def _anchored_windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, window hash and anchor of every window."""
    half = max(width // 2, 1)
    positions, grams = window_hashes(words, half)
    smallest = np.full(len(words.hashes), np.iinfo(np.uint64).max, dtype=np.uint64)
    smallest[positions] = grams
    span, reach = width - half + 1, 1
    while 2 * reach <= span:
        smallest[:len(smallest) - reach] = np.minimum(smallest[:len(smallest) - reach], smallest[reach:])
        reach *= 2
    firsts, hashes = window_hashes(words, width)
    return firsts, hashes, np.minimum(smallest[firsts], smallest[firsts + span - reach])


def repeated_windows(documents: DataFrame, key: str, text: str, width: int,
                     carry: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """``documents`` keyed by ``_id`` and ``_print``, and the windows to remove per document.

    The second frame has ``_copied`` (an earlier document has the very same
    text, so all its windows repeat) and ``_marked``, the first words of single
    repeated windows.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    source = documents.select(F.col(key).alias("_id"), F.coalesce(text, F.lit("")).alias("_text"),
                              F.struct(F.lit(0).alias("_"), *carry).alias("_rest"))
    source = source.withColumn("_print", F.xxhash64("_text"))
    same = ["_id", "_print"]

    # Whole copies: one narrow row per document decides, so their windows need no counting.
    prints = source.select("_id", "_print", F.xxhash64(F.lit("second hash"), "_text").alias("_print2"))
    groups = prints.groupBy("_print", "_print2").agg(
        F.min("_id").alias("_first"), F.max("_id").alias("_last"), F.count(F.lit(1)).alias("_n"))
    groups = groups.where("_first < _last").drop("_last").checkpoint()
    copies = (join_counted(prints, groups, ["_print", "_print2"], "_id")
              .where("_first < _id").select(*same).distinct().withColumn("_copied", F.lit(True)))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in segments(batch.column(2)):
                words = find_words(part)
                windows, _, anchor = _anchored_windows(words, width)
                row = words.text_of_word()[windows]
                order = np.lexsort((anchor, row))
                row, anchor = row[order], anchor[order]
                fresh = np.ones(len(row), dtype=bool)
                fresh[1:] = (row[1:] != row[:-1]) | (anchor[1:] != anchor[:-1])
                taken = pa.array(row[fresh] + first)
                yield pa.record_batch({"_id": batch.column(0).take(taken), "_print": batch.column(1).take(taken),
                                       "_anchor": pa.array(anchor[fresh].view(np.int64))})

    # Both joins of the texts below read the same columns, so the texts are shuffled once for both.
    columns = source.select("_id", "_print", "_text", "_rest")
    id_type = source.schema["_id"].dataType.simpleString()
    found = source.select("_id", "_print", "_text").mapInArrow(anchors, f"_id {id_type}, _print bigint, _anchor bigint")
    shared = (found.groupBy("_anchor")
              .agg(F.min("_print").alias("_low"), F.max("_print").alias("_high"), F.count(F.lit(1)).alias("_n"))
              .where("_low < _high").select("_anchor", "_n").checkpoint())
    hints = join_counted(found, shared, ["_anchor"], "_id").groupBy(*same).agg(F.collect_set("_anchor").alias("_anchors"))

    # A window occurs at most as often as its anchor, so the hot anchors tell which windows to spread.
    hot = sorted((row["_anchor"] % (1 << 64), row["_parts"]) for row in hot_parts(shared, ["_anchor"]).collect())
    hot_anchors = np.array([anchor for anchor, _ in hot] + [np.iinfo(np.uint64).max], dtype=np.uint64)
    parts_of_hot = np.array([parts for _, parts in hot] + [1], dtype=np.int32)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in segments(batch.column(2)):
                words = find_words(part)
                firsts, hashes, anchor = _anchored_windows(words, width)
                row = words.text_of_word()[firsts]
                hinted = batch.column(3).slice(first, len(part))
                wanted = np.unique(hinted.flatten().to_numpy().view(np.uint64))
                kept = np.isin(anchor, wanted)
                taken = pa.array(row[kept] + first)
                place = np.searchsorted(hot_anchors, anchor[kept])
                parts = np.where(hot_anchors[place] == anchor[kept], parts_of_hot[place], np.int32(1))
                yield pa.record_batch({
                    "_id": batch.column(0).take(taken), "_print": batch.column(1).take(taken),
                    "_at": pa.array((firsts - words.offsets[:-1][row])[kept].astype(np.int32)),
                    "_window": pa.array(hashes[kept].view(np.int64)), "_parts": pa.array(parts)})

    candidates = (columns.join(hints, same, "left").join(copies, same, "left")
                  .where("_anchors is not null and _copied is null")
                  .select("_id", "_print", "_text", "_anchors", "_rest")
                  .mapInArrow(windows, f"_id {id_type}, _print bigint, _at int, _window bigint, _parts int"))
    firsts = (candidates.groupBy("_window")
              .agg(F.min("_id").alias("_first"), F.max("_id").alias("_last"), F.max("_parts").alias("_parts"))
              .where("_first < _last")
              .select("_window", "_first", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part")))
    dealt = candidates.withColumn("_part", F.pmod(F.xxhash64("_id"), "_parts").cast("int")).drop("_parts")
    marked = (dealt.join(firsts, ["_window", "_part"]).where("_first < _id")
              .groupBy(*same).agg(F.collect_list("_at").alias("_marked")))
    return columns, marked.join(copies, same, "full")


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text",
                   width: int = WINDOW_WORDS, carry: Sequence[str] = ()) -> DataFrame:
    """Cut every word covered by a window that also starts in a document with a smaller key.

    Returns one row per document: the key, ``kept_text`` (the text without the
    removed words and the white space after them), ``n_words``, ``n_removed``
    and ``removed``, the maximal intervals of removed words as structs
    ``(first, last)``, followed by the columns named in ``carry``. Windows are judged on the input, not on what is left.

    Null texts count as empty. Texts shorter than a window lose nothing. Rows
    with equal keys do not remove each other's words, and rows without a key
    neither lose words nor cause removals. Windows are compared by 64-bit
    hashes after their anchors matched, so a chance match is below one in ten
    million windows even among 10**12 repeated ones.
    """
    columns, marks = repeated_windows(documents, key, text, width, carry)

    @F.arrow_udf("kept string, removed array<struct<first:int,last:int>>")
    def cut(texts: pa.Array, marked: pa.Array, copied: pa.Array) -> pa.Array:
        kept, removed = [], []
        for i in range(len(texts)):
            if not texts[i].is_valid:
                kept.append(None)
                removed.append([])
                continue
            words = find_words(texts.slice(i, 1))
            n = len(words.starts)
            if copied[i].as_py():
                starts = np.arange(max(n - width + 1, 0))
            else:
                starts = marked[i].values.to_numpy()
            steps = np.zeros(n + 1, dtype=np.int64)
            np.add.at(steps, starts, 1)
            np.add.at(steps, starts + width, -1)
            gone = np.concatenate([[False], np.cumsum(steps)[:n] > 0, [False]])
            begins, ends = np.flatnonzero(gone[1:] & ~gone[:-1]), np.flatnonzero(~gone[1:] & gone[:-1])
            whole, pieces, at = words.data.tobytes(), [], 0
            for a, b in zip(begins, ends):
                pieces.append(whole[at:words.starts[a]])
                at = words.starts[b] if b < n else len(whole)
            pieces.append(whole[at:])
            kept.append(b"".join(pieces).decode("utf-8"))
            removed.append([{"first": int(a), "last": int(b) - 1} for a, b in zip(begins, ends)])
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()),
             pa.array(removed, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))],
            names=["kept", "removed"])

    touched = F.col("_marked").isNotNull() | F.col("_copied").isNotNull()
    rows = columns.join(marks, ["_id", "_print"], "left")
    rows = rows.withColumn("_cut", cut(F.when(touched, F.col("_text")), "_marked", "_copied"))
    removed = F.col("_cut.removed")
    return rows.select(
        F.col("_id").alias(key), F.coalesce("_cut.kept", "_text").alias("kept_text"),
        word_count("_text").cast("long").alias("n_words"),
        F.aggregate(removed, F.lit(0).cast("long"), lambda n, x: n + x["last"] - x["first"] + 1).alias("n_removed"),
        removed.alias("removed"), *[F.col("_rest")[name].alias(name) for name in carry])
