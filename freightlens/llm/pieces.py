"""SentencePiece encoding by unigram Viterbi search over a double-array trie, and decoding.

The best segmentation of a text maximizes the sum of its pieces' log scores.
Texts are cut where no piece can span, mostly at word ends, so the search
runs once per distinct word instead of once per occurrence, and for thousands of
words at a time with numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import padded, segments, span_hashes, text_bytes

MARKER = "▁"
UNKNOWN_PENALTY = 10.0
BATCH_WORDS = 8192
CACHED_WORDS = 250_000
WINDOW = 1024

# Encoded words of this process by vocabulary; a worker keeps them between its tasks.
_ENCODED: dict[str, dict[int, bytes]] = {}


def build_trie(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A double-array trie of distinct keys: ``base``, ``check`` and ``value`` (the key's index or -1).

    The child of state s by byte b is ``base[s] + b``, if its ``check`` is s.
    """
    order = sorted(range(len(keys)), key=keys.__getitem__)
    size = 1 << 16
    base, check, value = (np.full(size, -1, dtype=np.int32) for _ in range(3))
    check[0], free = 0, 1
    waiting = [(0, 0, len(order), 0)]
    while waiting:
        state, first, last, depth = waiting.pop()
        if len(keys[order[first]]) == depth:
            value[state] = order[first]
            first += 1
        children: list[tuple[int, int, int]] = []
        while first < last:
            byte, start = keys[order[first]][depth], first
            while first < last and keys[order[first]][depth] == byte:
                first += 1
            children.append((byte, start, first))
        if not children:
            continue
        bytes_ = np.array([c[0] for c in children])
        while True:
            if free + 2 * WINDOW >= size:
                base, check, value = (np.concatenate([x, np.full(size, -1, dtype=np.int32)]) for x in (base, check, value))
                size *= 2
            # Try all free slots of a window at once; a window without room for these children is left behind.
            places = free + np.flatnonzero(check[free:free + WINDOW] < 0) - bytes_[0]
            places = places[places > 0]
            fits = (check[places[:, None] + bytes_] < 0).all(1)
            if fits.any():
                at = int(places[fits.argmax()])
                break
            free += WINDOW // 2
        base[state] = at
        check[at + bytes_] = state
        waiting += [(at + byte, start, end, depth + 1) for byte, start, end in children]
    return base, check, value


@dataclass
class Vocabulary:
    """Pieces with log scores, their trie and the tables for decoding.

    Inside, a space stands for the white-space marker. A marker character in a text
    then matches no piece and is spelled in bytes, so that decoding restores it.
    """

    name: str
    scores: np.ndarray
    trie: tuple[np.ndarray, np.ndarray, np.ndarray]
    byte_ids: np.ndarray
    unknown_id: int
    contents: np.ndarray
    content_offsets: np.ndarray
    spans: np.ndarray

    @classmethod
    def of(cls, pieces: list[str], scores: list[float], kinds: list[str]) -> Vocabulary:
        """``kinds`` are ``normal``, ``byte`` (as ``<0x41>``), ``unknown`` or ``control`` for each piece."""
        raw = [piece.replace(MARKER, " ").encode() if kind == "normal" else bytes([int(piece[3:5], 16)]) if kind == "byte" else b""
               for piece, kind in zip(pieces, kinds)]
        normal = [i for i, kind in enumerate(kinds) if kind == "normal" and raw[i]]
        base, check, value = build_trie([raw[i] for i in normal])
        value = np.where(value >= 0, np.array([*normal, -1], dtype=np.int32)[value], -1)
        byte_ids = np.full(256, -1, dtype=np.int32)
        for i, kind in enumerate(kinds):
            if kind == "byte":
                byte_ids[raw[i][0]] = i
        spans = np.zeros((256, 256), dtype=bool)
        for i in normal:
            codes = np.frombuffer(raw[i], dtype=np.uint8)
            spans[codes[:-1], codes[1:]] = True
        spans[:, 0x80:0xC0] = True
        unknown = kinds.index("unknown") if "unknown" in kinds else -1
        name = str(hash((tuple(pieces), tuple(scores))))
        return cls(name, np.array(scores, dtype=np.float64), (base, check, value), byte_ids, unknown,
                   np.frombuffer(b"".join(raw), dtype=np.uint8), np.concatenate([[0], np.cumsum([len(x) for x in raw])]), spans)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a SentencePiece model file.

        Models of merges hold ranks instead of log scores; a piece of rank r then
        gets the log score ``-log(r + 1)``, as word frequencies fall with their rank.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        kinds = ["byte" if model.is_byte(i) else "unknown" if model.is_unknown(i) else
                 "control" if model.is_control(i) or model.is_unused(i) else "normal" for i in ids]
        scores = [model.get_score(i) for i in ids]
        if all(score == int(score) for score in scores) and min(scores) < -1:
            scores = [-float(np.log(1 - score)) if kind == "normal" else 0.0 for score, kind in zip(scores, kinds)]
        return cls.of([model.id_to_piece(i) for i in ids], scores, kinds)

    def encode_words(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """The best pieces of each byte range, as packed 32-bit ids."""
        base, check, value = self.trie
        width, n = int(lengths.max()), len(starts)
        columns = np.arange(width)
        text = np.where(columns < lengths[:, None], data[np.minimum(starts[:, None] + columns, len(data) - 1)], 0).astype(np.int32)
        normal = self.scores[value[value >= 0]]
        penalty = (normal.min() if len(normal) else 0.0) - UNKNOWN_PENALTY
        best = np.full((width + 1, n), -np.inf)
        best[0] = 0
        came = np.zeros((width + 1, n), dtype=np.int32)
        piece = np.full((width + 1, n), -1, dtype=np.int32)
        for start in range(width):
            rows = np.flatnonzero((best[start] > -np.inf) & (lengths > start))
            if not len(rows):
                continue
            lead = text[rows, start]
            size = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
            single = np.zeros(len(rows), dtype=bool)
            reached, state, own = best[start, rows], np.zeros(len(rows), dtype=np.int32), np.arange(len(rows))
            for end in range(start + 1, width + 1):
                following = base[state] + text[rows[own], end - 1]
                go = (base[state] >= 0) & (check[following] == state) & (lengths[rows[own]] >= end)
                own, state = own[go], following[go]
                if not len(own):
                    break
                found = value[state]
                some = found >= 0
                at, found = own[some], found[some]
                single[at[size[at] == end - start]] = True
                score = reached[at] + self.scores[found]
                better = score > best[end, rows[at]]
                at, row = at[better], rows[at[better]]
                best[end, row], came[end, row], piece[end, row] = score[better], start, found[better]
            # A character without a piece of its own is unknown as a whole.
            at = np.flatnonzero(~single)
            row, end = rows[at], np.minimum(start + size[at], lengths[rows[at]])
            score = reached[at] + penalty
            better = score > best[end, row]
            row, end = row[better], end[better]
            best[end, row], came[end, row], piece[end, row] = score[better], start, -1
        result = []
        for i, (end, whole) in enumerate(zip(lengths.tolist(), text.astype(np.uint8))):
            ids: list[int] = []
            while end:
                start, found = int(came[end, i]), int(piece[end, i])
                if found >= 0:
                    ids.append(found)
                else:
                    spelled = self.byte_ids[whole[start:end]]
                    ids += [self.unknown_id] if (spelled < 0).any() else spelled[::-1].tolist()
                end = start
            result.append(np.array(ids[::-1], dtype=np.int32).tobytes())
        return result

    def encode(self, texts: pa.Array) -> pa.Array:
        """Piece ids of each text; null and empty texts have none."""
        known = _ENCODED.setdefault(self.name, {})
        data, offsets = text_bytes(texts)
        filled = np.diff(offsets) > 0
        # Like every word, the first one starts with a space.
        data = np.insert(data, offsets[:-1][filled], 0x20)
        offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
        if not len(data):
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))
        cut = np.ones(len(data), dtype=bool)
        cut[1:] = ~self.spans[data[:-1], data[1:]]
        cut[offsets[:-1][filled]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        hashes = span_hashes(padded(data), starts, ends - starts)
        distinct, at, which = np.unique(hashes, return_index=True, return_inverse=True)
        names = distinct.tolist()
        if len(known) > CACHED_WORDS:
            known.clear()
        new = np.array([i for i, name in enumerate(names) if name not in known], dtype=np.int64)
        lengths = (ends - starts)[at]
        new = new[np.argsort(lengths[new], kind="stable")]
        first = 0
        while first < len(new):
            # Working arrays hold a cell per byte, so long words go in smaller batches.
            last = first + BATCH_WORDS
            while last > first + 1 and (last - first) * lengths[new[min(last, len(new)) - 1]] > BATCH_WORDS * 64:
                last = first + (last - first) // 2
            batch = new[first:last]
            for i, ids in zip(batch.tolist(), self.encode_words(data, starts[at[batch]], lengths[batch])):
                known[names[i]] = ids
            first = last
        encoded = [known[name] for name in names]
        counts = np.array([len(ids) // 4 for ids in encoded])
        flat, begins = np.frombuffer(b"".join(encoded), dtype=np.int32), np.cumsum(counts) - counts
        ids, totals = gather(flat, begins[which], counts[which])
        word_offsets = np.searchsorted(starts, offsets)
        return pa.ListArray.from_arrays(pa.array(totals[word_offsets].astype(np.int32)), pa.array(ids))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Texts of lists of piece ids: markers become spaces and bytes characters again.

        The space before the first word is dropped. Control and unknown pieces
        have no text, and bytes that form no character become U+FFFD.
        """
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(ids.fill_null([]).value_lengths().to_numpy(zero_copy_only=False))])
        sizes = np.diff(self.content_offsets)
        data, totals = gather(self.contents, self.content_offsets[flat], sizes[flat])
        bounds, whole = totals[ends], data.tobytes()
        return pa.array([whole[a + (whole[a:a + 1] == b" " and b > a):b].decode("utf-8", "replace")
                         for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())], pa.string())


def gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``values[start:start + count]`` for all ranges; also returns where each begins."""
    totals = np.concatenate([[0], np.cumsum(counts)])
    return values[np.repeat(starts - totals[:-1], counts) + np.arange(totals[-1])], totals


def encode_texts(documents: DataFrame, vocabulary: Vocabulary, text: str = "text", output: str = "token_ids") -> DataFrame:
    """Add the piece ids of every whole text; null and empty texts have none. A column named like the output is replaced."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        parts = [vocabulary.encode(part) for _, part in segments(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return documents.withColumn(output, encode(F.col(text)))


def decode_texts(documents: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids", output: str = "decoded") -> DataFrame:
    """Add the text that piece ids stand for; null ids give an empty text. A column named like the output is replaced."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        parts = [vocabulary.decode(rows.slice(at, 512)) for at in range(0, len(rows), 512)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return documents.withColumn(output, decode(F.col(ids)))
