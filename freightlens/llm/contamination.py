"""Benchmark questions and answers that occur in documents, found by one Aho-Corasick automaton.

Texts are brought to a common form: search terms in lower case, one space between
them. Every run of ten terms of a benchmark item is a pattern of the automaton, which
finds all of them in one pass over a document. Each hit is mapped back to the term's
place in the original text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .tokens import Spans, find_terms
from .words import segments, text_bytes

WINDOW_TERMS = 10
# Bytes of patterns in one automaton, which takes some fifty bytes of memory for each.
PATTERN_BYTES = 4 << 20


def spaced_terms(spans: Spans) -> tuple[bytes, np.ndarray]:
    """All terms with one space around each and a line break before each text, and where the space after each term is."""
    total = int(spans.lengths.sum())
    word = np.repeat(np.arange(len(spans.starts)), spans.lengths)
    before = np.cumsum(spans.lengths) - spans.lengths
    # Each term is preceded by the terms and spaces before it and by two bytes for every text up to its own.
    starts = before + np.arange(len(spans.starts)) + 2 * (spans.text_of_word() + 1)
    within = np.arange(total) - before[word]
    joined = np.full(total + len(spans.starts) + 2 * (len(spans.offsets) - 1) + 1, 0x20, dtype=np.uint8)
    joined[starts[word] + within] = spans.data[spans.starts[word] + within]
    breaks = np.concatenate([[0], np.cumsum(spans.lengths)])[spans.offsets[:-1]] + spans.offsets[:-1]
    joined[breaks + 2 * np.arange(len(breaks))] = 0x0A
    return joined.tobytes(), starts + spans.lengths


def item_windows(texts: pa.Array, width: int = WINDOW_TERMS) -> list[list[bytes]]:
    """The different runs of ``width`` terms of each text; a shorter text is one run, one without terms has none."""
    joined, _ = spaced_terms(find_terms(texts))
    found = []
    for text in joined.split(b"\n")[1:]:
        terms = text.split()
        runs = range(max(len(terms) - width, 0) + 1) if terms else ()
        found.append(sorted({b" " + b" ".join(terms[i:i + width]) + b" " for i in runs}))
    return found


@lru_cache(maxsize=1)
def _automaton(patterns: tuple[tuple[bytes, tuple[str, ...]], ...]) -> ahocorasick.Automaton:
    """Kept between batches, so a worker builds it once."""
    automaton = ahocorasick.Automaton()
    for pattern, items in patterns:
        automaton.add_word(pattern.decode("latin-1"), (pattern.count(b" ") - 1, items))
    automaton.make_automaton()
    return automaton


def _matches(texts: pa.Array, patterns) -> tuple[np.ndarray, list[list[dict]], list[list[str]]]:
    """Per text: its number of terms, the merged runs of terms inside matches, and the items matched."""
    spans = find_terms(texts)
    joined, ends = spaced_terms(spans)
    runs, items = [[] for _ in range(len(texts))], defaultdict(set)
    # An automaton without patterns can't be asked.
    hits = [(end, *value) for end, value in _automaton(patterns).iter(joined.decode("latin-1"))] if patterns else []
    if hits:
        last = np.searchsorted(ends, [end for end, _, _ in hits])
        first = last - np.array([length for _, length, _ in hits]) + 1
        text = np.searchsorted(spans.offsets, last, side="right") - 1
        for at, (_, _, found) in zip(text.tolist(), hits):
            items[at].update(found)
        steps = np.zeros(len(ends) + 1, dtype=np.int64)
        np.add.at(steps, first, 1)
        np.add.at(steps, last + 1, -1)
        marked = np.cumsum(steps)[:-1] > 0
        before = np.concatenate([[False], marked])
        before[spans.offsets[:-1]] = False
        after = np.concatenate([marked, [False]])[1:]
        after[spans.offsets[1:][spans.counts > 0] - 1] = False
        data, text_offsets = text_bytes(texts)
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        for a, b in zip(np.flatnonzero(marked & ~before[:-1]).tolist(), np.flatnonzero(marked & ~after).tolist()):
            at = int(np.searchsorted(spans.offsets, a, side="right")) - 1
            base = characters[text_offsets[at]]
            runs[at].append({"first": a - int(spans.offsets[at]), "last": b - int(spans.offsets[at]),
                             "start": int(characters[spans.starts[a]] - base),
                             "end": int(characters[spans.starts[b] + spans.lengths[b]] - base)})
    return spans.counts, runs, [sorted(items[at]) if at in items else [] for at in range(len(texts))]


_RUN = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])


def _scan(text: str | Column, patterns) -> Column:
    @F.arrow_udf("n_terms bigint, runs array<struct<first:int,last:int,start:int,end:int>>, items array<string>")
    def scan(texts: pa.Array) -> pa.Array:
        parts = []
        for _, part in segments(texts):
            counts, runs, items = _matches(part, patterns)
            parts.append(pa.StructArray.from_arrays(
                [pa.array(counts.astype(np.int64)), pa.array(runs, pa.list_(_RUN)), pa.array(items, pa.list_(pa.string()))],
                names=["n_terms", "runs", "items"]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(
            [("n_terms", pa.int64()), ("runs", pa.list_(_RUN)), ("items", pa.list_(pa.string()))]))

    return scan(text)


def pattern_blocks(items: DataFrame, item: str, text: str, width: int, size: int) -> Iterator[tuple]:
    """The patterns of all items with the items that hold each, in blocks of about ``size`` bytes."""
    @F.arrow_udf("array<binary>")
    def windows(texts: pa.Array) -> pa.Array:
        return pa.array(item_windows(texts, width), pa.list_(pa.binary()))

    pairs = items.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("_item"),
                         F.explode(windows(F.coalesce(text, F.lit("")))).alias("_window")).distinct()
    ensure_checkpoint_dir(items.sparkSession)
    pairs = pairs.checkpoint()
    total = pairs.agg(F.sum(F.octet_length("_window") + F.octet_length("_item"))).first()[0] or 0
    blocks = total // size + 1
    for block in range(blocks):
        held = defaultdict(list)
        for row in pairs.where(F.pmod(F.xxhash64("_window", "_item"), F.lit(blocks)) == block).collect():
            held[bytes(row["_window"])].append(row["_item"])
        yield tuple((window, tuple(sorted(held[window]))) for window in sorted(held))


def find_contamination(documents: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id",
                       item_text: str = "text", width: int = WINDOW_TERMS, output: str = "contamination",
                       size: int = PATTERN_BYTES) -> DataFrame:
    """Add to every document which of its terms lie in runs of ``width`` terms that a benchmark item holds too.

    ``output`` is a struct of ``n_terms``, ``n_hit`` (terms inside any match), ``runs``
    (terms ``first`` to ``last`` of the document, and the characters from ``start`` up to
    ``end`` that they take in the original text) and ``items``, the ids of the items
    found, as text and in order. Runs may overlap if there are several automata.

    Items of fewer terms than a run match as a whole, items without terms never.
    Null texts have no terms. Items without an id go by the empty id, and rows that repeat an
    id are one item. An automaton takes patterns of about ``size`` bytes; for larger
    benchmarks the documents are scanned once for each, with the results so far written between scans.
    """
    rows = documents
    for at, patterns in enumerate(pattern_blocks(items, item, item_text, width, size)):
        if at:
            rows = rows.checkpoint()
        found = _scan(F.col(text), patterns)
        rows = rows.withColumn("_found", found)
        rows = rows.withColumn(output, F.col("_found") if not at else F.struct(
            "_found.n_terms", F.concat(f"{output}.runs", "_found.runs").alias("runs"),
            F.array_union(f"{output}.items", "_found.items").alias("items"))).drop("_found")
    runs = F.array_sort(f"{output}.runs")
    # Terms beyond the furthest one counted so far, run by run.
    hit = F.aggregate(runs, F.struct(F.lit(0).alias("reach"), F.lit(0).cast("long").alias("n")), lambda held, run: F.struct(
        F.greatest(held["reach"], run["last"] + 1).alias("reach"),
        (held["n"] + F.greatest(run["last"] + 1 - F.greatest(held["reach"], run["first"]), F.lit(0))).alias("n")), lambda held: held["n"])
    return rows.withColumn(output, F.struct(f"{output}.n_terms", hit.alias("n_hit"), runs.alias("runs"),
                                            F.array_sort(f"{output}.items").alias("items")))
