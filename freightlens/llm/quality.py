"""Document quality by attention over passages.

A document is a bag of passages and only the document carries a label. Every
passage is encoded on its own, a gated attention network learns from the
document labels how much each passage counts, and the weighted sum of the
encodings is scored. A long document with one bad stretch is thus judged by
that stretch instead of by its average.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .samples import sample_rows
from .words import find_words, segments, window_hashes

PASSAGE_WORDS = 64
MAX_TRAINING_DOCUMENTS = 4000

_LETTER_GROUPS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:", b"!?",
    b"|\\/_=~^<>{}[]", b"#$%&*@+", b"\n", bytes(range(0x80, 0x100)),
)
N_FEATURES = len(_LETTER_GROUPS) + 6


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Surface features of each passage, and each text's range of passages.

    A passage is ``PASSAGE_WORDS`` consecutive words; a text has one at least.
    Features are shares of letter cases, digits and symbol groups, word
    lengths, and how much of the passage repeats itself or earlier text.
    """
    words = find_words(texts)
    per_text = np.maximum(1, -(-words.counts // PASSAGE_WORDS))
    offsets = np.concatenate([[0], np.cumsum(per_text)])
    text_of_word = words.text_of_word()
    rank = np.arange(len(words.hashes)) - words.offsets[text_of_word]
    passage = offsets[text_of_word] + rank // PASSAGE_WORDS
    n = offsets[-1]
    features = np.zeros((n, N_FEATURES), dtype=np.float32)
    if not len(words.hashes):
        return features, offsets
    filled, first = np.unique(passage, return_index=True)
    count = np.bincount(passage, minlength=n)[filled]
    last = first + count - 1
    begin, end = words.starts[first], words.ends[last]
    size = np.maximum(end - begin, 1)
    for i, group in enumerate(_LETTER_GROUPS):
        member = np.zeros(256, dtype=bool)
        member[list(group)] = True
        prefix = np.concatenate([[0], np.cumsum(member[words.data], dtype=np.int64)])
        features[filled, i] = (prefix[end] - prefix[begin]) / size
    k = len(_LETTER_GROUPS)
    features[filled, k] = np.log1p(size / count) / 3
    features[filled, k + 1] = np.log1p(count) / 4
    same = np.zeros(len(passage), dtype=bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text_of_word[1:] == text_of_word[:-1])
    features[filled, k + 2] = np.bincount(passage, same, n)[filled] / count
    ordered = np.lexsort((words.hashes, passage))
    seen = np.zeros(len(passage), dtype=bool)
    seen[1:] = (words.hashes[ordered][1:] == words.hashes[ordered][:-1]) & (
        passage[ordered][1:] == passage[ordered][:-1])
    features[filled, k + 3] = np.bincount(passage[ordered], seen, n)[filled] / count
    positions, windows = window_hashes(words, 4)
    if len(positions):
        texts_of = text_of_word[positions]
        ordered = np.lexsort((positions, windows, texts_of))
        again = np.zeros(len(positions), dtype=bool)
        again[1:] = (windows[ordered][1:] == windows[ordered][:-1]) & (
            texts_of[ordered][1:] == texts_of[ordered][:-1])
        features[filled, k + 4] = np.bincount(passage[positions[ordered]], again, n)[filled] / count
    symbol_end = ~np.isin(words.data[words.ends - 1], np.frombuffer(b".,;:)\"'", dtype=np.uint8)) & (
        words.data[words.ends - 1] < 0x30)
    features[filled, k + 5] = np.bincount(passage, symbol_end, n)[filled] / count
    return features, offsets


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class GatedAttention:
    """Gated attention pooling with a logistic score, trained by Adam on whole bags.

    ``scores`` needs only the arrays in ``weights``, so a fitted model is a few
    kilobytes and travels to the tasks inside the function that uses it.
    """

    def __init__(self, hidden: int = 16, gates: int = 8, steps: int = 250, rate: float = 0.02,
                 decay: float = 1e-4, seed: int = 0):
        self.hidden, self.gates, self.steps = hidden, gates, steps
        self.rate, self.decay, self.seed = rate, decay, seed
        self.center = self.scale = self.weights = None

    def fit(self, passages: np.ndarray, offsets: np.ndarray, labels: np.ndarray) -> GatedAttention:
        random = np.random.default_rng(self.seed)
        self.center, self.scale = passages.mean(0), passages.std(0) + 0.02
        draw = lambda *shape: random.normal(0, 1 / np.sqrt(shape[0]), shape)
        share = np.clip(labels.mean(), 0.01, 0.99)
        self.weights = [draw(passages.shape[1], self.hidden), np.zeros(self.hidden),
                        draw(self.hidden, self.gates), draw(self.hidden, self.gates), draw(self.gates),
                        draw(self.hidden), np.array(np.log(share / (1 - share)))]
        means = [np.zeros_like(w) for w in self.weights]
        squares = [np.zeros_like(w) for w in self.weights]
        for step in range(1, self.steps + 1):
            for i, slope in enumerate(self._slopes(passages, offsets, labels)):
                slope = slope + self.decay * self.weights[i]
                means[i] = 0.9 * means[i] + 0.1 * slope
                squares[i] = 0.99 * squares[i] + 0.01 * slope ** 2
                move = means[i] / (1 - 0.9 ** step) / (np.sqrt(squares[i] / (1 - 0.99 ** step)) + 1e-8)
                self.weights[i] = self.weights[i] - self.rate * move
        return self

    def _forward(self, passages: np.ndarray, offsets: np.ndarray):
        encode, shift, content, gate, attend, score, base = self.weights
        x = (passages - self.center) / self.scale
        encoded = np.tanh(np.clip(x, -8, 8) @ encode + shift)
        signal, opening = np.tanh(encoded @ content), _sigmoid(encoded @ gate)
        raw = (signal * opening) @ attend
        bag = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        grown = np.exp(raw - np.maximum.reduceat(raw, offsets[:-1])[bag])
        attention = grown / np.add.reduceat(grown, offsets[:-1])[bag]
        pooled = np.add.reduceat(attention[:, None] * encoded, offsets[:-1])
        return x, encoded, signal, opening, bag, attention, pooled, _sigmoid(pooled @ score + base)

    def _slopes(self, passages: np.ndarray, offsets: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        _, _, content, gate, attend, score, _ = self.weights
        x, encoded, signal, opening, bag, attention, pooled, predicted = self._forward(passages, offsets)
        error = (predicted - labels) / len(labels)
        to_pooled = (error[:, None] * score)[bag]
        to_attention = (encoded * to_pooled).sum(1)
        mean = np.add.reduceat(attention * to_attention, offsets[:-1])[bag]
        to_raw = attention * (to_attention - mean)
        to_gated = to_raw[:, None] * attend
        to_signal = to_gated * opening * (1 - signal ** 2)
        to_opening = to_gated * signal * opening * (1 - opening)
        to_encoded = attention[:, None] * to_pooled + to_signal @ content.T + to_opening @ gate.T
        to_input = to_encoded * (1 - encoded ** 2)
        return [np.clip(x, -8, 8).T @ to_input, to_input.sum(0), encoded.T @ to_signal,
                encoded.T @ to_opening, (signal * opening).T @ to_raw, pooled.T @ error, error.sum()]

    def scores(self, passages: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self._forward(passages, offsets)[-1]


def fit_quality(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                label: str = "quality", max_documents: int = MAX_TRAINING_DOCUMENTS) -> GatedAttention | None:
    """Learn quality from labelled documents.

    At most ``max_documents`` labelled rows are used, chosen by a hash of their
    key; their passages are encoded by Spark and only the encodings come to the
    driver. Null labels and labels without a document are ignored. Returns None
    when fewer than two classes are left to learn from.
    """
    known = labels.select(key, F.col(label).cast("double").alias("_label")).dropna()
    chosen = sample_rows(known.groupBy(key).agg(F.max("_label").alias("_label")), key, max_documents)
    rows = documents.select(key, F.col(text).alias("_text")).join(F.broadcast(chosen), key).select("_label", "_text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in segments(batch.column(1)):
                features, offsets = encode_passages(part)
                blobs = [features[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.record_batch({"_label": batch.column(0).slice(first, len(part)),
                                       "_features": pa.array(blobs, pa.binary())})

    learned = rows.mapInArrow(encode, "_label double, _features binary").toPandas()
    if learned["_label"].nunique() < 2:
        return None
    learned = learned.sort_values(["_label", "_features"])
    bags = [np.frombuffer(blob, dtype=np.float32).reshape(-1, N_FEATURES) for blob in learned["_features"]]
    offsets = np.concatenate([[0], np.cumsum([len(bag) for bag in bags])])
    return GatedAttention().fit(np.concatenate(bags).astype(np.float64), offsets,
                                learned["_label"].to_numpy())


def score_quality(documents: DataFrame, model: GatedAttention | None, text: str = "text",
                  output: str = "quality_score") -> DataFrame:
    """Add a score from 0 to 1 to every document; higher means that a good label is likelier.

    Whole texts are scored. Null and empty texts are one empty passage and get
    its score; without a model every score is 0.5. A column named like the
    output is replaced.
    """
    if model is None:
        return documents.withColumn(output, F.lit(0.5))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.scores(*encode_passages(part)) for _, part in segments(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return documents.withColumn(output, score(F.col(text)))
