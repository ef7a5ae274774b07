"""Encoding against the SentencePiece library, and exact round trips."""

import os
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from freightlens.llm.pieces import Vocabulary, build_trie, decode_texts, encode_texts


def field(number, value):
    """One field of a serialized protocol buffer."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def varint(value):
    return bytes([value]) if value < 128 else bytes([value & 127 | 128]) + varint(value >> 7)


def unigram_model(path):
    """A small unigram model with byte fallback and made-up scores."""
    source = random.Random(4)
    normal = {"▁", "▁▁", "▁a", "▁the", "ab", "abc", "é", "th", "▁th", "e"} | set("abcdehtxyz")
    normal |= {"".join(source.choices("abcdeht", k=source.randrange(2, 5))) for _ in range(150)}
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)] + [(f"<0x{i:02X}>", 0.0, 6) for i in range(256)]
    pieces += [(piece, -source.uniform(2, 12), 1) for piece in sorted(normal)]
    data = b"".join(field(1, field(1, piece.encode()) + field(2, score) + field(3, kind)) for piece, score, kind in pieces)
    data += field(2, field(3, 1) + field(35, 1))
    data += field(3, field(1, b"identity") + field(3, 1) + field(4, 0) + field(5, 1))
    path.write_bytes(data)
    return str(path)


def test_same_pieces_as_the_library(tmp_path):
    path = unigram_model(tmp_path / "u.model")
    library, own = SentencePieceProcessor(model_file=path), Vocabulary.load(path)
    source = random.Random(5)
    texts = ["", "a", "  the  abc ", "ü", "漢字 abc", "é\né"]
    texts += ["".join(source.choices("abcdehtxyz é\n", k=source.randrange(1, 80))) for _ in range(300)]
    encoded = own.encode(pa.array(texts))
    same = 0
    for text, ids in zip(texts, encoded.to_pylist()):
        # Two segmentations can have the same pieces in another order and so the same score.
        assert sorted(ids) == sorted(library.encode(text)), text
        same += ids == library.encode(text)
    assert same >= 0.9 * len(texts)
    assert own.decode(encoded).to_pylist() == texts


def test_trie():
    keys = [b"a", b"ab", b"abc", b"\xff\x00", b"b"]
    base, check, value = build_trie(keys)
    for i, key in enumerate(keys):
        state = 0
        for byte in key:
            assert check[base[state] + byte] == state
            state = base[state] + byte
        assert value[state] == i


def test_round_trip_in_spark(spark):
    vocabulary = Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [None, "", " ", "  a", "a▁b", "<s> </s> <0x41>", "naïve 漢字 🙂\r\n\t", "x" * 100000, "word " * 50000, "\x00", "same", "same"]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    found = decode_texts(encode_texts(rows, vocabulary), vocabulary).collect()
    assert {r.doc_id: r.decoded for r in found} == {i: t or "" for i, t in enumerate(texts)}
    assert encode_texts(rows.limit(0), vocabulary).count() == 0
    assert vocabulary.decode(pa.array([None, [1, 2], [3 + 0xC3]], pa.list_(pa.int32()))).to_pylist() == ["", "", "�"]


@pytest.mark.parametrize("byte", [0, 255])
def test_words_without_pieces(byte):
    own = Vocabulary.of(["<unk>", "a"], [0.0, -1.0], ["unknown", "normal"])
    assert own.encode(pa.array([chr(byte) + "a"])).to_pylist() == [[0, 0, 1]]
    assert np.isfinite(own.scores).all()
