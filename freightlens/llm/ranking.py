"""Ranked search for the documents that match each question best, through bit-sliced Bloom signatures.

Documents are taken in blocks. A block's signature is a matrix of bits: every document is a
column, and each of its terms sets a few rows picked by the term's hash. And-ing the rows
of a question's term gives a bitmap of the documents that may hold it, never missing
one that does. There is one such matrix for terms that occur at all and one for each
higher number of occurrences, so the bitmaps, summed with the terms' weights, bound every
document's score from above. Only documents whose bound reaches the question's best
scores so far are then scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tokens import find_terms, same_bytes
from .words import mix, padded, segments, span_hashes

SIGNATURE_ROWS = 8192
ROWS_PER_TERM = 3
# A term is entered again at each of these numbers of occurrences.
LEVELS = (1, 2, 4)
BLOCK_DOCUMENTS = 1024
# Bytes of question texts that are searched for at once.
QUESTION_BYTES = 1 << 18
FULL = 1_000_000


@dataclass
class Questions:
    """The terms of a bounded set of questions, in one list sorted by hash, and each question's terms in it."""

    ids: list
    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    terms: list[np.ndarray]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int64))

    @classmethod
    def of(cls, rows: list[tuple]) -> Questions:
        """From pairs of an id and a text; rows that repeat an id are one question with the terms of all."""
        held: dict = {}
        for key, text in rows:
            spans = find_terms(pa.array([text], pa.string()))
            held.setdefault(key, set()).update(
                spans.data[a:a + n].tobytes() for a, n in zip(spans.starts.tolist(), spans.lengths.tolist()))
        every = sorted(set().union(*held.values()))
        lengths = np.array([len(term) for term in every], dtype=np.int64)
        data, starts = padded(np.frombuffer(b"".join(every), dtype=np.uint8)), np.cumsum(lengths) - lengths
        hashes = span_hashes(data, starts, lengths)
        order = np.argsort(hashes, kind="stable")
        place = {every[at]: i for i, at in enumerate(order.tolist())}
        return cls(list(held), data, starts[order], lengths[order], hashes[order],
                   [np.array(sorted(place[term] for term in terms), dtype=np.int64) for terms in held.values()])

    def find(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
             hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the given words are terms of a question, and which terms they are."""
        if not len(self.hashes):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        words, terms = np.arange(len(starts)), np.searchsorted(self.hashes, hashes)
        found = []
        while len(words):
            near = (terms < len(self.hashes)) & (self.hashes[np.minimum(terms, len(self.hashes) - 1)] == hashes[words])
            words, terms = words[near], terms[near]
            equal = lengths[words] == self.lengths[terms]
            equal[equal] = same_bytes(data, starts[words[equal]], self.data, self.starts[terms[equal]], lengths[words[equal]])
            found.append((words[equal], terms[equal]))
            # Different terms of one hash lie beside each other.
            words, terms = words[~equal], terms[~equal] + 1
        return np.concatenate([w for w, _ in found] or [words]), np.concatenate([t for _, t in found] or [terms])


def _frequencies(texts: pa.Array, questions: Questions) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms per text; the texts, question terms and counts that occur together; and all hashes by text."""
    spans = find_terms(texts)
    hashes = span_hashes(spans.data, spans.starts, spans.lengths)
    text = spans.text_of_word()
    words, terms = questions.find(spans.data, spans.starts, spans.lengths, hashes)
    pairs, counts = np.unique(terms * len(texts) + text[words], return_counts=True)
    # The text's number takes the place of the highest bits, so one plain sort groups equal terms of a text.
    shift = np.uint64(64 - BLOCK_DOCUMENTS.bit_length())
    return spans.counts, pairs % len(texts), pairs // len(texts), counts, (text.astype(np.uint64) << shift) | (hashes >> np.uint64(64) - shift)


def _rows_of(hashes: np.ndarray, level: int) -> np.ndarray:
    """The rows of the signature that a term sets, from the part of its hash that ``_frequencies`` keeps."""
    spread = mix(hashes ^ np.uint64(level))
    return np.stack([(spread >> np.uint64(20 * i)) % np.uint64(SIGNATURE_ROWS) for i in range(ROWS_PER_TERM)]).astype(np.int64)


def _may_hold(keys: np.ndarray, documents: int, terms: np.ndarray) -> list[np.ndarray]:
    """Per level, one row per question term that tells which documents may hold it so often."""
    shift = np.uint64(64 - BLOCK_DOCUMENTS.bit_length())
    kept = (np.uint64(1) << shift) - np.uint64(1)
    distinct, counts = np.unique(keys, return_counts=True)
    found = []
    for level in LEVELS:
        own = distinct[counts >= level]
        matrix = np.zeros((SIGNATURE_ROWS, documents), dtype=bool)
        matrix[_rows_of(own & kept, level), (own >> shift).astype(np.int64)] = True
        slices = np.packbits(matrix, axis=1)
        bitmaps = np.bitwise_and.reduce(slices[_rows_of(terms >> np.uint64(64) - shift, level)], axis=0)
        found.append(np.unpackbits(bitmaps, axis=1, count=documents).view(bool))
    return found


def _saturation(times: np.ndarray | int, slope: np.ndarray) -> np.ndarray:
    """How much of a term's weight so many occurrences earn in a document of this relative length."""
    return (1_000_000_000 * times) // (1000 * times + 8 * slope)


class BestDocuments:
    """The best documents found so far for each question."""

    def __init__(self, questions: Questions, documents: int, terms: int, top: int):
        self.questions, self.documents, self.terms, self.top = questions, documents, max(terms, 1), top
        self.scores = [np.zeros(0, dtype=np.int64) for _ in questions.ids]
        self.keys = [np.zeros(0, dtype=np.int64) for _ in questions.ids]
        self.scored = 0

    def add(self, keys: np.ndarray, texts: pa.Array) -> None:
        """Search one block of documents."""
        counts, text, term, times, hashes = _frequencies(texts, self.questions)
        # Python's integers, for 64 bits could be too few for the product.
        slope = 10 + (90 * counts.astype(object) * self.documents // self.terms).astype(np.int64)
        frequency = np.zeros((len(self.questions.hashes), len(texts)), dtype=np.int32)
        frequency[term, text] = times
        levels = _may_hold(hashes, len(texts), self.questions.hashes)
        reach = [_saturation(level - 1, slope) for level in LEVELS[1:]] + [np.full(len(texts), FULL)]
        gains = np.diff(np.stack([np.zeros(len(texts), dtype=np.int64), *reach]), axis=0)
        for at, terms in enumerate(self.questions.terms):
            weights = self.questions.weights[terms]
            bound = sum(gain * (weights @ level[terms]) for gain, level in zip(gains, levels))
            likely = np.argpartition(-bound, self.top)[:self.top] if len(bound) > self.top else np.arange(len(bound))
            self._score(at, likely[bound[likely] > 0], terms, weights, frequency, slope, keys)
            bound[likely] = 0
            least = self.scores[at][-1] if len(self.scores[at]) == self.top else 1
            self._score(at, np.flatnonzero(bound >= least), terms, weights, frequency, slope, keys)

    def _score(self, at: int, chosen: np.ndarray, terms: np.ndarray, weights: np.ndarray, frequency: np.ndarray,
               slope: np.ndarray, keys: np.ndarray) -> None:
        if not len(chosen):
            return
        self.scored += len(chosen)
        times = frequency[np.ix_(terms, chosen)].astype(np.int64)
        scores = np.concatenate([self.scores[at], weights @ _saturation(times, slope[chosen])])
        found = np.concatenate([self.keys[at], keys[chosen]])
        best = np.lexsort((found, -scores))[:self.top]
        best = best[scores[best] > 0]
        self.scores[at], self.keys[at] = scores[best], found[best]


def _statistics(documents: DataFrame, questions: Questions) -> tuple[int, int, np.ndarray]:
    """Documents with any term, their terms, and the number of documents that hold each question term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(questions.hashes) + 2, dtype=np.int64)
        for batch in batches:
            for _, part in segments(batch.column(0), rows=BLOCK_DOCUMENTS):
                counts, _, terms, _, _ = _frequencies(part, questions)
                totals[:-2] += np.bincount(terms, minlength=len(questions.hashes))
                totals[-2:] += (counts > 0).sum(), counts.sum()
        yield pa.record_batch({"term": pa.array(np.arange(len(totals))), "n": pa.array(totals)})

    found = documents.select("_text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    totals = np.zeros(len(questions.hashes) + 2, dtype=np.int64)
    for row in found.collect():
        totals[row["term"]] = row["n"]
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def rank_documents(documents: DataFrame, questions: DataFrame, key: str = "doc_id", text: str = "text",
                   question: str = "item_id", question_text: str = "text", top: int = 10,
                   size: int = QUESTION_BYTES) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each question.

    Returns ``question``, ``rank`` from 1, ``key`` (a whole number) and ``score``; equal scores rank by
    ascending key. Terms are runs of letters, digits and non-ASCII characters, A to Z lower-cased.
    A term weighs more the fewer documents hold it, and earns more of its weight the more often it
    occurs and the shorter the document is, in whole numbers throughout.

    Questions are searched for in groups of about ``size`` bytes of text, each in two passes over the
    documents: one counts, one searches. Each task keeps its own best documents only.
    Null texts have no terms. Rows that repeat a question's id are one question; documents
    without a key count for the weights but are not returned, and rows that repeat one are ranked each.
    """
    rows = documents.select(F.col(key).cast("long").alias("_key"), F.coalesce(text, F.lit("")).alias("_text"))
    asked = questions.select(F.col(question).cast("string").alias("_question"), F.coalesce(question_text, F.lit("")).alias("_text"))
    total = asked.agg(F.sum(F.octet_length("_text") + 8)).first()[0] or 0
    groups = total // size + 1
    parts = []
    for group in range(groups):
        held = Questions.of([tuple(row) for row in asked.where(F.pmod(F.xxhash64("_question"), F.lit(groups)) == group).collect()])
        n, length, holding = _statistics(rows, held)
        held.weights = np.floor(1000 * np.log((2 * n + 2) / (2 * holding + 1))).astype(np.int64)
        parts.append(rows.where("_key is not null").mapInArrow(
            _searcher(held, n, length, top), "_question string, _key bigint, _score bigint"))
    found = parts[0]
    for more in parts[1:]:
        found = found.union(more)
    best = [F.desc("_score"), F.col("_key")]
    # Every task sends its best; they are cut down in parts before one task sees a whole question.
    some = Window.partitionBy("_question", F.pmod(F.xxhash64("_key"), F.lit(64))).orderBy(*best)
    found = found.withColumn("_rank", F.row_number().over(some)).where(F.col("_rank") <= top)
    found = found.withColumn("_rank", F.row_number().over(Window.partitionBy("_question").orderBy(*best)))
    return found.where(F.col("_rank") <= top).select(
        F.col("_question").cast(questions.schema[question].dataType).alias(question), F.col("_rank").alias("rank"), F.col("_key").alias(key), F.col("_score").alias("score"))


def _searcher(questions: Questions, documents: int, terms: int, top: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(questions, documents, terms, top)
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for first, part in segments(batch.column(1), rows=BLOCK_DOCUMENTS):
                best.add(keys[first:first + len(part)], part)
        counts = [len(keys) for keys in best.keys]
        which = pa.array(np.repeat(np.arange(len(counts)), counts))
        if len(which):
            yield pa.record_batch({"_question": pa.array(questions.ids, pa.string()).take(which),
                                   "_key": pa.array(np.concatenate(best.keys)), "_score": pa.array(np.concatenate(best.scores))})

    return search
