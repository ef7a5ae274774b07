"""Web archives: writing captures, reading records and joining them into transactions.

A capture is written as three WARC records: the response (or, where another
page already holds the same payload, a revisit that refers to it), the request
and a metadata record. The last two name the first in ``WARC-Concurrent-To``.
Spark's text source writes and reads the files, so archives may lie in any store
Spark reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.common import join_counted
from ..session import ensure_checkpoint_dir

VERSION = "WARC/1.1\r\n"
# What every record of version 1.0 or 1.1 begins with.
BEGIN = "WARC/1."
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, date string, concurrent_to array<string>, "
                 "refers_to string, declared_digest string, header string, payload binary")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32."""
    digest = F.sha1(payload)
    # Fifteen hexadecimal digits are twelve digits of base 32.
    parts = [F.lpad(F.conv(F.substring(digest, at, size), 16, 32), size * 4 // 5, "0")
             for at, size in ((1, 15), (16, 15), (31, 10))]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(role: str, key: Column) -> Column:
    """A name-based UUID: the same page and role give the same identifier."""
    name = F.md5(F.concat(F.lit(role + ":"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"))
    part = lambda at, size: F.substring(name, at, size)
    return F.concat(F.lit("<urn:uuid:"), part(1, 8), F.lit("-"), part(9, 4), F.lit("-3"), part(14, 3), F.lit("-8"),
                    part(18, 3), F.lit("-"), part(21, 12), F.lit(">"))


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html",
                   min_payload: int = 0, captured: str = "2025-06-30T00:00:00Z") -> None:
    """Write a capture per page as gzip WARC files into the new folder ``path``.

    Of pages with equal payloads of at least ``min_payload`` bytes, the one with
    the smallest key is a response and the others are revisits that refer to it.
    A null page is an empty payload, a null address leaves the address out, and
    rows that repeat a key are written again with the same identifiers.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).alias("_key"), F.col(url).alias("_url"), payload.alias("_payload"))
    rows = rows.withColumns({"_digest": base32_sha1(F.col("_payload")), "_bytes": F.octet_length("_payload")})
    repeated = (rows.where(F.col("_bytes") >= min_payload).groupBy("_digest", "_bytes")
                .agg(F.min("_key").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").checkpoint())
    # One page may be a large part of all, so its payloads are dealt to many tasks.
    rows = join_counted(rows, repeated, ["_digest", "_bytes"], "_key", "left")

    def lines(*fields: Column | str) -> Column:
        """Header lines; a null field leaves its line out."""
        return F.concat(*[F.coalesce(F.concat(F.lit(f) if isinstance(f, str) else f, F.lit("\r\n")), F.lit(""))
                          for f in fields], F.lit("\r\n"))

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(name + ": "), value.cast("string"))

    def record(kind: Column | str, own: Column, content: str, block: Column, *fields: Column) -> Column:
        kind = F.lit(kind) if isinstance(kind, str) else kind
        address = F.regexp_replace(F.col("_url"), r"[\x00-\x20]", "%20")
        head = lines(field("WARC-Type", kind), field("WARC-Record-ID", own), f"WARC-Date: {captured}",
                     field("WARC-Target-URI", address), *fields, f"Content-Type: {content}",
                     field("Content-Length", F.octet_length(block)))
        return F.concat(F.lit(VERSION), head, block)

    revisit = F.col("_first").isNotNull() & ~F.col("_first").eqNullSafe(F.col("_key"))
    capture = _record_id("response", F.col("_key"))
    answer = F.concat(lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", field("Content-Length", F.col("_bytes"))),
                      F.when(revisit, "").otherwise(F.col("_payload").cast("string")))
    host = F.regexp_extract("_url", r"^[a-zA-Z]+://([^/?#\s]*)", 1)
    target = F.regexp_replace(F.regexp_extract("_url", r"^[a-zA-Z]+://[^/?#]*([^#]*)", 1), r"[\x00-\x20]", "%20")
    request = lines(F.concat(F.lit("GET "), F.when(F.coalesce(target, F.lit("")) == "", "/").otherwise(target),
                             F.lit(" HTTP/1.1")), field("Host", host))
    notes = lines(field("page-id", F.col("_key")), F.when(revisit, field("refers-to-page-id", F.col("_first"))))
    belongs = field("WARC-Concurrent-To", capture)
    records = F.array(
        record(F.when(revisit, "revisit").otherwise("response"), capture, "application/http;msgtype=response", answer,
               field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("_digest"))),
               F.when(revisit, field("WARC-Refers-To", _record_id("response", F.col("_first")))),
               F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}"))),
        record("request", _record_id("request", F.col("_key")), "application/http;msgtype=request", request, belongs),
        record("metadata", _record_id("metadata", F.col("_key")), "application/warc-fields", notes, belongs))
    rows.select(F.explode(records)).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def _fields(head: bytes) -> dict[str, list[str]]:
    found: dict[str, list[str]] = {}
    for line in head.decode("utf-8", "replace").split("\r\n"):
        name, colon, value = line.partition(":")
        if colon:
            found.setdefault(name.strip().lower(), []).append(value.strip())
    return found


def _parse(head: bytes, block: bytes) -> dict:
    fields = _fields(head)
    one = lambda name: fields.get(name, [None])[0]
    header, payload = "", block
    if (one("content-type") or "").startswith("application/http"):
        start, _, payload = block.partition(b"\r\n\r\n")
        header = start.decode("utf-8", "replace")
    return {"record_id": one("warc-record-id"), "record_type": one("warc-type"), "target_uri": one("warc-target-uri"),
            "date": one("warc-date"), "concurrent_to": fields.get("warc-concurrent-to", []),
            "refers_to": one("warc-refers-to"), "declared_digest": one("warc-payload-digest"), "header": header,
            "payload": payload}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzip WARC files of version 1.0 or 1.1 in a folder, a row each.

    Each file is read in order by one task, a record at a time. The start of the version
    line separates the rows Spark reads; where a record holds these letters itself, the
    declared length shows that it goes on and the pieces are rejoined.
    A file that ends within a record, or holds anything between records, raises an error.
    """
    kinds = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                       ("date", pa.string()), ("concurrent_to", pa.list_(pa.string())), ("refers_to", pa.string()),
                       ("declared_digest", pa.string()), ("header", pa.string()), ("payload", pa.binary())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: list[bytes] = []
        size, whole, head, current = 0, None, b"", None
        for batch in batches:
            rows, held = [], 0
            for piece, file in zip(batch.column(0), batch.column(1).to_pylist()):
                piece = piece.as_py()
                if pieces and file != current:
                    break
                current = file
                if not pieces and not piece:
                    continue
                pieces.append(piece)
                size += len(piece) + (len(BEGIN) if len(pieces) > 1 else 0)
                if whole is None:
                    head, found, _ = BEGIN.encode().join(pieces).partition(b"\r\n\r\n")
                    length = _fields(head).get("content-length")
                    if pieces[0][:3] not in (b"0\r\n", b"1\r\n") or found and not length:
                        raise ValueError(f"{file} holds a record without a length, or something else between records")
                    whole = len(head) + 4 + int(length[0]) if found else None
                if whole is not None and size >= whole:
                    content = BEGIN.encode().join(pieces)
                    if content[whole:].strip(b"\r\n"):
                        raise ValueError(f"{file} holds something else between records")
                    rows.append(_parse(head, content[len(head) + 4:whole]))
                    held += whole
                    pieces, size, whole = [], 0, None
                if held > 1 << 23:
                    yield pa.RecordBatch.from_pylist(rows, schema=kinds)
                    rows, held = [], 0
            else:
                yield pa.RecordBatch.from_pylist(rows, schema=kinds)
                continue
            break
        if pieces:
            raise ValueError(f"{current} ends within a record")

    lines = spark.read.option("lineSep", BEGIN).option("pathGlobFilter", "*.gz").text(path)
    return lines.select(F.col("value").cast("binary"), F.input_file_name()).mapInArrow(parse, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: the response or revisit with its request and metadata.

    Requests and metadata find their capture through ``concurrent_to``. Columns
    of the response stay as they are; ``request`` and ``metadata`` are structs of
    the same columns, null where there is none. Of several requests or metadata
    records of one capture, the one with the smallest identifier is taken and
    ``n_request`` and ``n_metadata`` tell how many there were.
    """
    captures = records.where(F.col("record_type").isin("response", "revisit"))
    for kind in ("request", "metadata"):
        others = records.where(F.col("record_type") == kind)
        named = others.select(F.explode("concurrent_to").alias("_capture"), F.struct(*records.columns).alias("_record"))
        named = named.groupBy("_capture").agg(
            F.min_by("_record", F.col("_record.record_id")).alias(kind), F.count(F.lit(1)).alias(f"n_{kind}"))
        captures = (captures.join(named, F.col("record_id") == F.col("_capture"), "left").drop("_capture")
                    .fillna(0, [f"n_{kind}"]))
    return captures
