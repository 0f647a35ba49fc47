"""Web pages as WARC archives, compressed record by record with a shared dictionary.

Each archive begins with a skippable Zstandard frame that holds the dictionary,
built from a sample of the records themselves. Every record is a frame of its
own, so a reader can start at any record. An empty skippable frame stands between
records; any Zstandard reader passes over it. Pages whose content another page
already has are archived as revisits of it.

Spark writes and commits the archives, so a lost executor leaves no partial file.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashstar.llm.lineage import new_folder

DICTIONARY_BYTES, SAMPLE_ROWS, LEVEL = 1 << 16, 400, 3
#: Between records: a skippable frame without content.
BETWEEN = b"P*M\x18\x00\x00\x00\x00"
_DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DATE = "1970-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, original: int | None, date: str = _DATE) -> bytes:
    """One WARC record; with ``original`` a revisit, which has the response's headers and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if url:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if original is not None:
        lines += [f"WARC-Refers-To: <urn:page:{original}>", f"WARC-Profile: {_REVISIT}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(samples: list[bytes]) -> bytes:
    """A Zstandard dictionary, or nothing where there is too little to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes() if len(samples) >= 8 else b""
    except zstandard.ZstdError:
        return b""


def originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """(digest, original): for contents that several pages share, the page with the largest id."""
    digests = pages.where(F.octet_length("payload") >= min_bytes).select(F.sha1("payload").alias("digest"), "page_id")
    return digests.groupBy("digest").agg(F.max("page_id").alias("original"), F.min("page_id").alias("other")).where("original > other").drop("other")


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, date: str = _DATE) -> None:
    """Archive every (page_id, url, html) row below ``path``, which must be new; null html is empty.

    Rows that repeat the id of a response are responses too, and so are rows without an id.
    """
    pages = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    sample = [record(r.page_id, r.url, bytes(r.payload), None, date) for r in pages.limit(SAMPLE_ROWS).collect()]
    shared = pages.sparkSession.sparkContext.broadcast(build_dictionary(sample))
    known = originals(pages, min_bytes)
    small = F.octet_length("payload") < min_bytes
    marked = pages.withColumn("digest", F.sha1("payload")).join(known, "digest", "left").select(
        "page_id", "url", "payload", F.when(~small & (F.col("original") != F.col("page_id")), F.col("original")).alias("original")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw = shared.value
        packer = zstandard.ZstdCompressor(LEVEL, dict_data=zstandard.ZstdCompressionDict(raw) if raw else None)
        head = [_DICTIONARY_MAGIC + len(raw).to_bytes(4, "little") + raw]
        for b in batches:
            columns = [b.column(c) for c in ("page_id", "url", "payload", "original")]
            for at in range(0, b.num_rows, 256):
                frames = [packer.compress(record(*(c[i].as_py() for c in columns), date)) for i in range(at, min(at + 256, b.num_rows))]
                yield pa.RecordBatch.from_arrays([pa.array(head + frames, pa.binary())], ["frame"])
                head = []

    frames = marked.mapInArrow(run, "frame binary").select(F.col("frame").cast("string").alias("value"))
    frames.write.option("lineSep", BETWEEN.decode("latin-1")).text(path)


def records_of(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record of an archive, unpacked one after the other."""
    if archive[:4] != _DICTIONARY_MAGIC:
        raise ValueError("the archive does not begin with a dictionary frame")
    size = int.from_bytes(archive[4:8], "little")
    raw = archive[8 : 8 + size]
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw) if raw else None)
    stream = io.BufferedReader(unpacker.stream_reader(archive[8 + size :], read_across_frames=True), 1 << 16)
    while line := stream.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError("a record does not begin with its version")
        headers = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        yield headers, stream.read(int(headers["Content-Length"]))
        stream.read(4)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, url, payload_bytes, payload_digest, record_type, refers_to, html) of every archived record.

    Size and digest of a response are taken from its payload, those of a revisit
    from its headers; a revisit has no html.
    """
    number = lambda urn: int(found[1]) if (found := re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")) else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
        flush = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        rows, held = [], 0
        for b in batches:
            for content in b.column("content"):
                for headers, block in records_of(content.as_buffer().to_pybytes()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    response = headers["WARC-Type"] == "response"
                    size = len(payload) if response else int(re.search(rb"Content-Length: (\d+)", http)[1])
                    digest = payload_digest(payload) if response else headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    rows.append((number(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), size, digest, headers["WARC-Type"], number(headers.get("WARC-Refers-To")), payload.decode() if response else None))
                    held += len(payload)
                    if held > 1 << 23 or len(rows) >= 4096:
                        yield flush(rows)
                        rows, held = [], 0
        if rows:
            yield flush(rows)

    columns = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string"
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, columns)


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages in shared storage, and list the records as read back."""
    path = new_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    return read_archives(spark, path).drop("html")
