"""WARC archives compressed record by record with a shared Zstandard dictionary.

A dictionary is trained on a bounded sample of the records. Each archive file
begins with a skippable frame that holds the dictionary, so it can be read alone,
and each record is one frame, so records can be read alone too. Files are
written by Spark's own text writer, on any file system and with its commit protocol:
a record is a value, and the line separator is an empty skippable frame.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrate.session import scratch_path

#: Magic number of the frame with the dictionary, and of the empty frames between records.
DICTIONARY_FRAME = 0x184D2A5D
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
DICTIONARY_SIZE = 64 * 1024
SAMPLE_ROWS = 1_000
SAMPLE_BYTES = 64 * 1024
READ_STEP = 256 * 1024
REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def train_dictionary(pages: DataFrame, date: str) -> bytes:
    """A dictionary from up to ``SAMPLE_ROWS`` payloads chosen by hash, each read up to ``SAMPLE_BYTES``.

    Ids are drawn first, so that only the payloads drawn leave their tasks.
    Empty when the sample is too small to learn from; records are then compressed without one.
    """
    chosen = pages.where("size > 0 and id is not null").select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS)
    rows = (pages.where("size > 0").join(F.broadcast(chosen), "id").select("id", F.substring("payload", 1, SAMPLE_BYTES).alias("payload"))
            .dropDuplicates(["id"]).collect())
    samples = [record_head(str(r.id), "", "response", "", len(r.payload), None, date) + bytes(r.payload) for r in sorted(rows, key=lambda r: r.id)]
    try:
        return zstandard.train_dictionary(DICTIONARY_SIZE, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def record_head(page: str, url: str, kind: str, digest: str, size: int, refers_to: int | None, date: str) -> bytes:
    """Header lines of one record, up to and with the empty line."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {' '.join(url.split())}", f"WARC-Payload-Digest: sha256:{digest}"]
    if kind == "revisit":
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    else:
        lines.append("Content-Type: text/html")
    return "\r\n".join([*lines, f"WARC-Payload-Length: {size}",
                        f"Content-Length: {size if kind == 'response' else 0}", "", ""]).encode()


def _write(dictionary: bytes, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(level=3, dict_data=own)
        first = struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary
        for batch in batches:
            frames = [first] if first else []
            first = b""
            for r in zip(*(batch.column(c).to_pylist() for c in ("id", "url", "kind", "digest", "size", "refers_to", "payload"))):
                page, url, kind, digest, size, refers_to, payload = r
                body = payload or b"" if kind == "response" else b""
                head = record_head("" if page is None else str(page), url or "", kind, digest, size, refers_to, date)
                frames.append(packer.compress(head + body + b"\r\n\r\n"))
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["value"])
    return run


def read_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of every record of one archive file."""
    at, unpacker = 0, zstandard.ZstdDecompressor()
    view = memoryview(data)
    while at < len(data):
        magic = int.from_bytes(view[at:at + 4], "little")
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            size = int.from_bytes(view[at + 4:at + 8], "little")
            if magic == DICTIONARY_FRAME and size:
                unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(view[at + 8:at + 8 + size])))
            at += 8 + size
            continue
        frame = unpacker.decompressobj()
        parts = []
        while not frame.eof:
            step = view[at:at + READ_STEP]
            parts.append(frame.decompress(step))
            at += len(step) - len(frame.unused_data)
        record = b"".join(parts)
        head, _, rest = record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield fields, rest[:int(fields["Content-Length"])]


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   written_at: dt.datetime | None = None) -> None:
    """Write one record per row as archive files under ``path``.

    The payload is the html in UTF-8; null counts as empty. Of equal payloads of at
    least ``REVISIT_BYTES`` bytes the one with the smallest id is a response and the
    others are revisits of it; shorter ones are all responses. Rows without an id
    are responses, and so are repeated rows of the smallest id. Extra columns are ignored. All records bear the
    time ``written_at`` (now by default), as tables of pages do not tell when a page was fetched.
    """
    date = (written_at or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    source = (pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
              .withColumn("size", F.length("payload").cast("long")).withColumn("digest", F.sha2("payload", 256)))
    first = (source.where(f"size >= {REVISIT_BYTES}").groupBy("digest")
             .agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    kind = F.when(F.col("id") > F.col("first_id"), "revisit").otherwise("response")
    records = (source.join(first, "digest", "left").withColumn("kind", kind)
               .withColumn("refers_to", F.when(F.col("kind") == "revisit", F.col("first_id"))))
    records.mapInArrow(_write(train_dictionary(source, date), date), "value binary").select(
        F.col("value").cast("string")).write.option("lineSep", SEPARATOR).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archive files under ``path``: page_id, url, record_type, refers_to, payload and
    the length and digest of the full payload, which a revisit takes from its header."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda urn: int(urn) if (urn := urn.removeprefix("<urn:page:").removesuffix(">")) else None
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for f, payload in read_records(content.as_py()):
                    whole = f["WARC-Type"] == "response"
                    digest = hashlib.sha256(payload).hexdigest() if whole else f["WARC-Payload-Digest"].removeprefix("sha256:")
                    rows.append({"page_id": number(f["WARC-Record-ID"]), "url": f["WARC-Target-URI"], "record_type": f["WARC-Type"],
                                 "refers_to": None if whole else number(f["WARC-Refers-To"]), "payload": payload if whole else None,
                                 "payload_bytes": len(payload) if whole else int(f["WARC-Payload-Length"]), "payload_digest": digest})
                    held += len(payload)
                    if held > 16_000_000:
                        yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, SCHEMA)
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        run, "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string")


SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all ``pages``, read the archives back and list their records."""
    path = scratch_path(spark, "warc")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
