"""Write pages as WARC archives, and make archives of one long gzip stream readable at random.

Spark's text writer gives archives whose records share one gzip stream. The normaliser inflates such
a stream once, rewrites every record as a gzip member of its own, and writes an index of offsets
beside the new archive, so that single records can be read without the ones before.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Iterator
from hashlib import sha256
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
LEAST_REVISIT_BYTES = 100
CHUNK = 1 << 20
INDEX = "page_id long, record_type string, refers_to long, payload_digest string, payload_bytes long, archive string, offset long, length long"


def write_archives(pages: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z", id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html") -> None:
    """Write one WARC record per page to new gzip files under ``path``.

    Pages of one payload (by SHA-256, from LEAST_REVISIT_BYTES bytes on) are stored once: the one
    with the smallest id is the response, the others are revisits that refer to it. A null payload
    is empty, a null URL leaves out its header. Revisits are found from digests and ids alone and then
    joined on the page's own id, so a payload that many pages share never meets in one task. Rows that
    repeat the smallest id are all responses. Ids must be whole numbers.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(payload_col, F.lit("")).alias("payload"))
    described = rows.withColumn("bytes", F.octet_length("payload")).withColumn("digest", F.sha2("payload", 256))
    digests = described.where(F.col("bytes") >= LEAST_REVISIT_BYTES).select("id", "digest")
    first = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("pages")).where("pages > 1").drop("pages")
    revisits = digests.join(first, "digest").where("id != first").distinct()
    known = described.join(revisits, ["id", "digest"], "left")
    revisit = F.col("first").isNotNull()
    field = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    body = F.concat(F.lit(HTTP_HEAD), F.when(revisit, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit("WARC/1.0\r\n"), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("id"), F.lit(">"))),
        field("WARC-Date", F.lit(date)), field("WARC-Target-URI", F.regexp_replace("url", r"[\s\p{Cntrl}]", "%20")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        field("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("first"), F.lit(">")))),
        field("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        field("X-Payload-Length", F.when(revisit, F.col("bytes").cast("string"))),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        field("Content-Length", F.octet_length(body).cast("string")), F.lit("\r\n"), body)
    known.select(record.alias("value")).write.option("compression", "gzip").option("lineSep", RECORD_END).text(path)


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes, int]]:
    """Headers, whole bytes and header length of every record of a gzip WARC, inflated in one pass.

    Reads streams of one or several members. A file cut short raises ValueError.
    """
    inflater, held = zlib.decompressobj(31), bytearray()

    def more() -> bool:
        nonlocal inflater
        data = inflater.unused_data if inflater.eof else b""
        if inflater.eof:
            inflater = zlib.decompressobj(31)
        data = data or stream.read(CHUNK)
        held.extend(inflater.decompress(data))
        return bool(data)

    while True:
        while (end := held.find(b"\r\n\r\n")) < 0:
            if not more():
                if held.strip():
                    raise ValueError("the archive ends inside a record's headers")
                return
        headers = dict(line.split(": ", 1) for line in held[:end].decode().split("\r\n")[1:])
        length = end + 4 + int(headers["Content-Length"]) + len(RECORD_END)
        while len(held) < length:
            if not more():
                raise ValueError("the archive ends inside a record")
        yield headers, bytes(held[:length]), end + 4
        del held[:length]


def _page(urn: str | None) -> int | None:
    return int(urn.removeprefix("<urn:page:").removesuffix(">")) if urn else None


def normalise(source: str, target: str) -> list[dict]:
    """Rewrite the archive at ``source`` with one gzip member per record and return its index.

    Both files appear under their final names only when complete, so that a task that is run
    again leaves whole files. The index lies beside the archive as JSON lines.
    """
    store, path = fs.FileSystem.from_uri(source)
    new = fs.FileSystem.from_uri(target)[1]
    part, entries, offset = f"{new}.{uuid4().hex}", [], 0
    with store.open_input_stream(path, compression=None) as stream, store.open_output_stream(part, compression=None) as out:
        for headers, record, start in records(stream):
            deflater = zlib.compressobj(1, zlib.DEFLATED, 31)
            member = deflater.compress(record) + deflater.flush()
            out.write(member)
            entries.append({"page_id": _page(headers["WARC-Record-ID"]), "record_type": headers["WARC-Type"],
                            "archive": target, "offset": offset, "length": len(member)})
            offset += len(member)
    with store.open_output_stream(f"{part}.idx", compression=None) as out:
        for entry in entries:
            out.write(json.dumps(entry).encode() + b"\n")
    store.move(part, new)
    store.move(f"{part}.idx", f"{new}.idx")
    return entries


def _normalised(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for source in batch.column("path").to_pylist():
            name = source.rsplit("/", 1)[1].split(".")[0]
            entries = normalise(source, f"{folder}/{name}.warc.gz")
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}.warc.gz"]), pa.array([len(entries)], pa.int64())],
                                             ["archive", "records"])


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Normalise every gzip archive under ``source`` into ``target``: (archive, records).

    Each task streams whole files with bounded memory. Both folders must be reachable by every
    executor under their full URI.
    """
    fs.FileSystem.from_uri(target)[0].create_dir(fs.FileSystem.from_uri(target)[1])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    return files.repartition(max(1, files.count()), "path").mapInArrow(
        lambda batches: _normalised(batches, target), "archive string, records long")


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive in batch.column("archive").to_pylist():
            store, path = fs.FileSystem.from_uri(archive)
            with store.open_input_stream(f"{path}.idx", compression=None) as stream:
                index = [json.loads(line) for line in stream.readall().splitlines()]
            rows = []
            with store.open_input_file(path) as file:
                for entry in index:
                    file.seek(entry["offset"])
                    headers, record, start = next(records(pa.BufferReader(file.read(entry["length"]))))
                    payload = record[record.index(b"\r\n\r\n", start) + 4:-len(RECORD_END)]
                    revisit = headers["WARC-Type"] == "revisit"
                    rows.append(entry | {
                        "refers_to": _page(headers.get("WARC-Refers-To")),
                        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else sha256(payload).hexdigest(),
                        "payload_bytes": int(headers["X-Payload-Length"]) if revisit else len(payload)})
            names = [f.split()[0] for f in INDEX.split(", ")]
            types = [pa.int64() if f.endswith("long") else pa.string() for f in INDEX.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in zip(names, types)], names)


def read_archives(archives: DataFrame) -> DataFrame:
    """Read normalised archives (column ``archive``) back through their indexes, one row per record.

    Responses are measured and digested from the payload itself, revisits from their headers.
    """
    return archives.select("archive").mapInArrow(_read, INDEX)
