"""How text filters interact: what each removes alone, after others, and on average over all orders.

The measures that the filters need come from one pass of a table-driven transducer
over the UTF-8 bytes of each text. It has two states, outside and inside a word;
for every state and byte a table names the events to count. Words go as byte
ranges into a hash table that compares the bytes before it takes two words for one.
"""

from __future__ import annotations

import json
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .tokens import find_spans, same_bytes
from .words import mix, segments, span_hashes, text_bytes

WORD, CAPITAL, CODE_POINT, SYMBOL = 1, 2, 4, 8
OUTSIDE, INSIDE = 0, 1
SYMBOLS = b"#$%&*|"


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The state after each byte, and the events of each byte by the state before it."""
    after = np.full(256, INSIDE, dtype=np.uint8)
    after[[0x20, *range(0x09, 0x0E)]] = OUTSIDE
    events = np.zeros((2, 256), dtype=np.uint8)
    events[OUTSIDE, after == INSIDE] |= WORD
    events[:, 0x41:0x5B] |= CAPITAL
    events[:, list(SYMBOLS)] |= SYMBOL
    # All bytes but the second to fourth of a character.
    events[:, [*range(0x80), *range(0xC0, 0x100)]] |= CODE_POINT
    return after, events


AFTER, EVENTS = _tables()


def distinct_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Positions of the first-placed word of every group of words that are equal within one text.

    All words enter a hash table at once. A word stays where it finds an equal one or
    a free place, and moves on to the next place otherwise.
    """
    hashes = mix(span_hashes(data, starts, lengths) ^ text.astype(np.uint64))
    places = 1 << max(4, (2 * len(starts)).bit_length())
    table = np.full(places, -1, dtype=np.int64)
    at = (hashes & np.uint64(places - 1)).astype(np.int64)
    waiting = np.arange(len(starts))
    while len(waiting):
        free = waiting[table[at[waiting]] < 0]
        table[at[free]] = free
        owner = table[at[waiting]]
        placed = (text[waiting] == text[owner]) & (lengths[waiting] == lengths[owner])
        check = np.flatnonzero(placed & (waiting != owner))
        placed[check] = same_bytes(data, starts[waiting[check]], data, starts[owner[check]], lengths[waiting[check]])
        waiting = waiting[~placed]
        at[waiting] = (at[waiting] + 1) & (places - 1)
    return table[table >= 0]


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Numbers of words, distinct words, capitals, code points and symbols of each text; null texts are empty."""
    data, offsets = text_bytes(texts)
    states = AFTER[data]
    before = np.zeros(len(data) + 1, dtype=np.uint8)
    before[1:] = states
    before[offsets] = OUTSIDE
    events = EVENTS[before[:-1], data]
    filled = np.flatnonzero(np.diff(offsets))

    def count(event: int) -> np.ndarray:
        counts = np.zeros(len(texts), dtype=np.int64)
        if len(filled):
            counts[filled] = np.add.reduceat(events & event != 0, offsets[filled], dtype=np.int64)
        return counts

    spans = find_spans(data, states == INSIDE, offsets)
    text = spans.text_of_word()
    distinct = text[distinct_words(spans.data, spans.starts, spans.lengths, text)]
    return {"words": count(WORD), "distinct_words": np.bincount(distinct, minlength=len(texts)),
            "capitals": count(CAPITAL), "code_points": count(CODE_POINT), "symbols": count(SYMBOL)}


def text_measures(text: str | Column) -> Column:
    """The measures of ``measure_texts`` as a struct column."""
    @F.arrow_udf("words bigint, distinct_words bigint, capitals bigint, code_points bigint, symbols bigint")
    def measures(texts: pa.Array) -> pa.Array:
        parts = [pa.StructArray.from_arrays(list(map(pa.array, found.values())), names=list(found))
                 for found in (measure_texts(part) for _, part in segments(texts))]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(
            [(name, pa.int64()) for name in ("words", "distinct_words", "capitals", "code_points", "symbols")]))

    return measures(text)


def standard_filters(measures: str) -> dict[str, Column]:
    """When a text fails each of the four filters that look at one text alone."""
    of = {name: F.col(f"{measures}.{name}") for name in ("words", "distinct_words", "capitals", "code_points", "symbols")}
    return {"A": of["words"] < 100,
            "B": 100 * of["distinct_words"] < 80 * of["words"],
            "C": 100 * of["capitals"] > 10 * of["code_points"],
            "D": of["symbols"] > 0}


def count_failures(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   part: str = "lang", copies: str = "E") -> tuple[DataFrame, list[str]]:
    """Documents per part and set of failed filters, and the filters' names.

    The set is a number with one bit per filter. Beside the standard filters there
    is one for ``copies``: a text fails it if a document with a smaller key has the
    same text. Copies agree in all other filters, so it is enough to count all
    documents and to take away the first one of each text; no group of copies is ever
    brought together. ``good`` and ``toxic`` count the documents labelled so.

    Null texts are empty and a null part is an empty string. Rows that repeat a key are
    copies of the first one where their texts are equal, and a missing key is smaller than all others.
    A key labelled more than once counts as good or toxic if any of its labels says so.
    """
    rows = documents.select(F.col(key).alias("_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                            F.coalesce(text, F.lit("")).alias("_text"))
    rows = rows.select("_id", "part", F.xxhash64("_text").alias("_print"),
                       F.xxhash64(F.lit("second hash"), "_text").alias("_print2"), text_measures("_text").alias("_m"))
    alone = standard_filters("_m")
    bits = sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(alone.values())), F.lit(0))
    marks = labels.groupBy(F.col(key).alias("_id")).agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                                        F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = (rows.withColumn("failed", bits).drop("_m").join(marks, "_id", "left")
            .select("_id", "part", "_print", "_print2", "failed", F.coalesce("good", F.lit(0)).alias("good"),
                    F.coalesce("toxic", F.lit(0)).alias("toxic")))
    described = ["part", "failed", "good", "toxic"]
    ensure_checkpoint_dir(documents.sparkSession)
    rows = rows.checkpoint()
    copied = F.col("failed").bitwiseOR(1 << len(alone))
    one = F.lit(1).cast("long").alias("n")
    first = rows.groupBy("_print", "_print2").agg(F.min(F.struct("_id", *described)).alias("x")).select("x.*")
    counted = (rows.select("part", copied.alias("failed"), "good", "toxic", one)
               .union(first.select(*described, one))
               .union(first.select("part", copied.alias("failed"), "good", "toxic", -one)))
    return (counted.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"),
        F.sum(F.col("n") * F.col("toxic")).alias("toxic")), [*alone, copies])


def filter_interactions(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                        part: str = "lang") -> DataFrame:
    """Effect of every filter at every step of every order in which the filters can be applied.

    One row per part, ``filter_order`` and ``step``, zeros included, counting the
    part's documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (its
    filter would have removed them, but an earlier one did), ``unique_fails`` (only
    its filter removes them), ``good_lost`` and ``toxic_lost`` (removed here and
    labelled so). ``shapley`` is what the filter removes in all orders together;
    divided by the number of orders it is the filter's fair share of all removals.

    See ``count_failures`` for the filters and for odd rows. Without documents there is no row.
    """
    counted, names = count_failures(documents, labels, key, text, part)
    bit = {name: 1 << i for i, name in enumerate(names)}
    steps = [{"filter_order": "".join(order), "step": at + 1, "own": bit[order[at]],
              "earlier": sum(bit[name] for name in order[:at])}
             for order in permutations(names) for at in range(len(names))]
    every_step = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,own:int,earlier:int>>")
    failed, n = F.col("failed"), F.col("n")
    own, earlier = failed.bitwiseAND(F.col("own")) != 0, failed.bitwiseAND(F.col("earlier")) != 0
    removed = own & ~earlier
    number = lambda condition, value=n: F.sum(F.when(condition, value).otherwise(0))
    # Of the filters that a document fails, each comes first in an equal share of the orders.
    share = n * F.lit(factorial(len(names))) / F.bit_count("failed")
    return (counted.select("*", F.explode(every_step).alias("s")).select("*", "s.*")
            .groupBy("part", "filter_order", "step")
            .agg(number(~own & ~earlier).alias("kept"), number(removed).alias("removed"),
                 number(own & earlier).alias("redundant"), number(failed == F.col("own")).alias("unique_fails"),
                 number(removed, F.col("good")).alias("good_lost"), number(removed, F.col("toxic")).alias("toxic_lost"),
                 number(own, share).cast("long").alias("shapley")))
