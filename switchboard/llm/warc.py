"""WARC archives of web pages, written and read back chunk by chunk."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from switchboard.session import ensure_checkpoint_dir

CHUNK = 1 << 20          # payload bytes per row and per write
ARCHIVE_BYTES = 1 << 28  # a new archive is begun beyond this many payload bytes
REVISIT_BYTES = 1000     # shorter payloads are stored again each time

_CHUNK_TABLE = ("page_id string, record_type string, refers_to string, payload_bytes long, payload_digest string, "
                "chunk_no long, is_last boolean, chunk binary")


def _record_id(page_id: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, page_id)}>"


def _field(value: str) -> str:
    """A header value on one line; control characters are percent-encoded, and ``%`` is kept apart from them."""
    return "".join(f"%{ord(c):02X}" if ord(c) < 32 or c in "%\x7f" else c for c in value)


def _plain(value: str | None) -> str | None:
    if value is None or "%" not in value:
        return value
    first, *rest = value.split("%")
    return first + "".join(chr(int(part[:2], 16)) + part[2:] for part in rest)


def _headers(row: dict, date: str) -> bytes:
    """The record's own header and the stored HTTP header, which states the full length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(row["page_id"] or str(uuid.uuid4())),
        "WARC-Date": date,
        "WARC-Target-URI": row["url"] and _field(row["url"]).replace(" ", "%20"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode(),
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": _record_id(row["refers_to"]) if revisit else None,
        "Page-ID": row["page_id"] and _field(row["page_id"]),
        "Refers-To-Page-ID": _field(row["refers_to"]) if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(http) + (0 if revisit else row["size"])),
    }
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n").encode() + http


def write_archives(pages: DataFrame, folder: str, date: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write a record per row into gzipped archives under ``folder``; returns their paths as ``(archive)``.

    Of rows with equal payloads of ``REVISIT_BYTES`` or more, those with the
    largest id are stored as responses and the others as revisits that name it.  A
    null payload is empty; a null id is stored without one and never referred to.
    Repeated rows give repeated records.  An empty table writes no archive.

    Payloads reach the writer as rows of ``CHUNK`` bytes, so a record is never
    held whole there.  Archives have new names in each attempt at a task, and only
    those of the attempt that succeeded are returned.  ``folder`` is a path or URI
    that all executors reach.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "size": F.length("payload").cast("long")})
    originals = (rows.where(f"size >= {REVISIT_BYTES}").groupBy("digest")
                 .agg(F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    parts = f"sequence(0L, greatest(0L, CASE WHEN refers_to IS NULL THEN (size - 1) div {CHUNK} ELSE 0L END))"
    chunks = (rows.join(originals, "digest", "left")
              .withColumn("refers_to", F.expr("CASE WHEN original > id OR (id IS NULL AND original IS NOT NULL) THEN CAST(original AS string) END"))
              .selectExpr("CAST(id AS string) AS page_id", "url", "digest", "size", "refers_to", "payload", f"explode({parts}) AS chunk_no")
              .selectExpr("page_id", "url", "digest", "size", "refers_to", "chunk_no",
                          f"CASE WHEN refers_to IS NULL THEN substring(payload, int(chunk_no * {CHUNK} + 1), {CHUNK}) END AS chunk"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        written, out, name, packer = 0, None, "", None
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                if row["chunk_no"] == 0:
                    if out is None or written >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                            yield pa.record_batch({"archive": [name]})
                        name, written = f"{base}/{uuid.uuid4().hex}.warc.gz", 0
                        store.create_dir(base)
                        out = store.open_output_stream(name, compression=None)
                    packer = zlib.compressobj(1, wbits=31)  # each record is a gzip member
                    out.write(packer.compress(_headers(row, date)))
                out.write(packer.compress(row["chunk"] or b""))
                written += len(row["chunk"] or b"")
                if row["refers_to"] is not None or (row["chunk_no"] + 1) * CHUNK >= row["size"]:
                    out.write(packer.compress(b"\r\n\r\n") + packer.flush())
        if out is not None:
            out.close()
            yield pa.record_batch({"archive": [name]})

    return chunks.mapInArrow(run, "archive string").checkpoint()


def _pieces(stream) -> Iterator[tuple[bytes, bool]]:
    """Decompressed pieces of at most ``CHUNK`` bytes, and whether one ends a record."""
    unpacker, data = zlib.decompressobj(wbits=31), b""
    while data or (data := stream.read(1 << 18)):
        piece = unpacker.decompress(data, CHUNK)
        if unpacker.eof:
            data, unpacker = unpacker.unused_data, zlib.decompressobj(wbits=31)
            yield piece, True
        else:
            data = unpacker.unconsumed_tail
            yield piece, False


def _records(stream, with_data: bool) -> Iterator[dict]:
    head, fields = b"", None
    for piece, ends in _pieces(stream):
        if fields is None:
            head += piece
            if head.count(b"\r\n\r\n") < 2 and not ends:
                continue
            own, http, piece = head.split(b"\r\n\r\n", 2)
            read = lambda block: dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:])
            fields, size, head = read(own), int(read(http)["Content-Length"]), b""
            digest, done, number = hashlib.sha1(), 0, 0
            stated = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
            row = {"page_id": _plain(fields.get("Page-ID")), "record_type": fields["WARC-Type"], "refers_to": _plain(fields.get("Refers-To-Page-ID"))}
            if row["record_type"] == "revisit":
                yield row | {"payload_bytes": size, "payload_digest": stated, "chunk_no": 0, "is_last": True, "chunk": None}
        if row["record_type"] == "response" and (number == 0 or done < size):
            piece = piece[:size - done]
            digest.update(piece)
            done += len(piece)
            if done == size and digest.hexdigest() != stated:
                raise ValueError(f"the payload of page {row['page_id']} does not have the digest that its record states")
            if piece or size == 0:
                yield row | {"payload_bytes": done, "payload_digest": digest.hexdigest(), "chunk_no": number,
                             "is_last": done == size, "chunk": piece if with_data else None}
                number += 1
        if ends:
            fields = None


def read_archives(archives: DataFrame, folder: str, with_data: bool = True) -> DataFrame:
    """The chunk table of archives that ``write_archives`` returned.

    A row is one chunk of a record, with the bytes and the SHA-1 digest (bare hex)
    of the payload up to and including it; where ``is_last``, they are those of the
    whole payload, which has then been compared with the record's own digest.  A
    revisit is one row without data that states the full payload it stands for.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        schema = pa.schema([("page_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("chunk_no", pa.int64()), ("is_last", pa.bool_()), ("chunk", pa.binary())])
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                with store.open_input_stream(name, compression=None) as stream:
                    rows, held = [], 0
                    for row in _records(stream, with_data):
                        rows.append(row)
                        held += len(row["chunk"] or b"")
                        if held >= 4 * CHUNK or len(rows) == 2000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)
    return archives.mapInArrow(run, _CHUNK_TABLE)
