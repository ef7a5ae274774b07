"""Archives written, read back and compared with the pages and with hashlib."""

import base64
import gzip
import hashlib
import uuid

import pytest

from freightlens.llm.warc import VERSION, assemble_captures, base32_sha1, read_archives, write_archives
from pyspark.sql import functions as F


def digest(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_round_trip(spark, tmp_path):
    tricky = f"a\r\n\r\n{VERSION}Content-Length: 3\r\n\r\nabc{VERSION}"
    pages = [(7, "http://x.org/a?b#c", "same"), (3, "http://x.org", "same"), (5, "bad url\r\nX: 1", "same"), (1, None, tricky),
             (2, "http://y.org/é", None), (4, "http://y.org/", ""), (8, "u", "\r\n\r\n"), (9, "u", "é" * 300000), (None, "n", "alone")]
    frame = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, payload string")
    write_archives(frame, str(tmp_path / "a"))
    records = read_archives(spark, str(tmp_path / "a"))
    assert records.count() == 3 * len(pages)
    found = assemble_captures(records).collect()
    assert len(found) == len(pages)
    kinds = {}
    for row in found:
        notes = dict(x.split(": ") for x in row.metadata.payload.decode().split("\r\n") if x)
        key = int(notes["page-id"]) if "page-id" in notes else None
        text = next(p[2] for p in pages if p[0] == key) or ""
        kinds[key] = row.record_type, notes.get("refers-to-page-id")
        assert row.declared_digest == "sha1:" + digest(text.encode())
        assert row.payload == (text.encode() if row.record_type == "response" else b"")
        assert row.request.header.startswith("GET ") and row.n_request == row.n_metadata == 1
    assert kinds == {7: ("revisit", "3"), 3: ("response", None), 5: ("revisit", "3"), 1: ("response", None), 2: ("response", None),
                     4: ("revisit", "2"), 8: ("response", None), 9: ("response", None), None: ("response", None)}


def test_no_pages_and_small_payloads(spark, tmp_path):
    frame = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    write_archives(frame.limit(0), str(tmp_path / "a"))
    assert assemble_captures(read_archives(spark, str(tmp_path / "a"))).count() == 0
    write_archives(frame, str(tmp_path / "b"), min_payload=3)
    assert [r.record_type for r in assemble_captures(read_archives(spark, str(tmp_path / "b"))).collect()] == ["response"] * 3


def test_truncated_archive(spark, tmp_path):
    (tmp_path / "x.gz").write_bytes(gzip.compress(f"{VERSION}WARC-Type: response\r\nContent-Length: 9\r\n\r\nabc".encode()))
    with pytest.raises(Exception, match="ends within a record"):
        read_archives(spark, str(tmp_path)).collect()


def record(version, text):
    return f"WARC/{version}\r\nWARC-Type: resource\r\nX: WARC/1.0\r\nContent-Length: {len(text)}\r\n\r\n{text}\r\n\r\n"


def test_both_versions_and_foreign_content(spark, tmp_path):
    texts = ["a", "", "WARC/1.0\r\nb", "WARC/1.WARC/1.1", "c" * 5000]
    for version in ("1.0", "1.1"):
        (tmp_path / f"{version}.warc.gz").write_bytes(gzip.compress("".join(record(version, t) for t in texts).encode()))
    found = [bytes(r.payload).decode() for r in read_archives(spark, str(tmp_path)).collect()]
    assert sorted(found) == sorted(2 * texts)
    for name, content in {"old": record("1.0", "a") + record("0.9", "b"), "first": "x" + record("1.0", "a")}.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "x.gz").write_bytes(gzip.compress(content.encode()))
        with pytest.raises(Exception, match="else between records|ends within"):
            read_archives(spark, str(tmp_path / name)).collect()


def test_digest(spark):
    values = [uuid.uuid5(uuid.NAMESPACE_DNS, str(i)).bytes for i in range(200)] + [b""]
    found = spark.createDataFrame([(v,) for v in values], "v binary").select("v", base32_sha1(F.col("v"))).collect()
    assert all(row[1] == digest(bytes(row[0])) for row in found)
