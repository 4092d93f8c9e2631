"""Write pages to WARC archives and read archives as a table of payload chunks.

Writing: a page becomes a ``response`` record, or a ``revisit`` record if a
page with a smaller id has the same payload. The HTTP body is stored in
chunked transfer encoding, so an archive's lines are never much longer than
a chunk, however long a payload is without a line break.

Reading: archives are read line by line. Every payload arrives as rows of
(record_id, chunk_no, data) with the running length and SHA-256 digest, so
no task holds more than a chunk of a record.

Both sides use Spark's text files, which reach any store Spark can. A
gzipped archive is read by one task, so archives are kept to a size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 16
# Archives hold payloads of about so many bytes before compression.
ARCHIVE_BYTES = 32 << 20
# Shorter payloads are stored each time; a revisit record would not be smaller.
LEAST_SHARED = 100

CHUNKS = ("record_id string, record_type string, target_uri string, refers_to string, chunk_no int, data binary, "
          "bytes_so_far long, digest_so_far string, last boolean, complete boolean, payload_bytes long, payload_digest string")


def classify_pages(pages: DataFrame) -> DataFrame:
    """Length, digest and, for repeated payloads, the page that stores it: page_id, payload_bytes,
    payload_digest, refers_to.

    Of pages with equal payloads of ``LEAST_SHARED`` bytes or more, the one
    with the smallest page_id stores it. NULL html is an empty payload.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    told = pages.select("page_id", F.octet_length(payload).cast("long").alias("payload_bytes"),
                        F.sha2(payload, 256).alias("payload_digest"))
    first = told.where(F.col("payload_bytes") >= LEAST_SHARED).groupBy("payload_digest").agg(
        F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return told.join(first.drop("copies"), "payload_digest", "left").select(
        "page_id", "payload_bytes", "payload_digest",
        F.when(F.col("first_id") != F.col("page_id"), F.col("first_id")).alias("refers_to"))


def _pieces(chunk_bytes: int, date: str):
    """Turn pages into the lines of WARC records; the writer ends each with a line feed."""
    def record(page: dict) -> Iterator[bytes]:
        html = (page["html"] or "").encode("utf-8", "surrogatepass") if page["refers_to"] is None else b""
        head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        if page["refers_to"] is None:
            head += b"Transfer-Encoding: chunked\r\n\r\n"
            sizes = [min(chunk_bytes, len(html) - i) for i in range(0, len(html), chunk_bytes)]
            length = len(head) + sum(len(b"%x\r\n" % n) + n + 2 for n in sizes) + len(b"0\r\n\r\n")
        else:
            head += b"Content-Length: %d\r\n\r\n" % page["payload_bytes"]
            sizes, length = [], len(head)
        fields = {"WARC-Type": "response" if page["refers_to"] is None else "revisit",
                  "WARC-Record-ID": f"<urn:page:{page['page_id']}>", "WARC-Date": date,
                  "WARC-Target-URI": "".join((page["url"] or "").split()),
                  "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
                  "X-Payload-Length": page["payload_bytes"]}
        if page["refers_to"] is not None:
            fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                       "WARC-Refers-To": f"<urn:page:{page['refers_to']}>"}
        fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": length}
        lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v != "")
        yield b"WARC/1.1\r\n" + lines.encode("utf-8", "surrogatepass") + b"\r\n" + head[:-1]
        for i, n in enumerate(sizes):
            yield b"%x\r\n" % n + html[i * chunk_bytes:i * chunk_bytes + n] + b"\r"
        yield (b"0\r\n\r\n" if page["refers_to"] is None else b"") + b"\r\n\r"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, held = [], 0
            for i in range(batch.num_rows):
                for line in record({k: batch.column(k)[i].as_py() for k in batch.schema.names}):
                    lines.append(line)
                    held += len(line)
                    if held >= 64 * chunk_bytes:
                        yield pa.RecordBatch.from_arrays([pa.array(lines, pa.binary())], names=["value"])
                        lines, held = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.binary())], names=["value"])

    return run


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z",
                   chunk_bytes: int = CHUNK_BYTES, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one record per page to gzipped WARC files in a new folder.

    ``pages`` has page_id, url and html; white space in a url is dropped, and
    a NULL url leaves the target out. Pages without an id are stored whole. ``date`` goes into every
    record.
    """
    told = classify_pages(pages).withColumn("page", F.struct("page_id"))
    total = told.agg(F.sum("payload_bytes")).first()[0] or 0
    archives = max(-(-total // archive_bytes), pages.sparkSession.sparkContext.defaultParallelism)
    # One row per page_id, so that rows with the same id, or none, are neither lost nor repeated.
    stored = told.groupBy("page").agg(F.collect_set(F.struct("payload_digest", "payload_bytes", "refers_to")).alias("payloads"))
    # The join keeps this partitioning, so payloads move once.
    spread = pages.select(F.struct("page_id").alias("page"), "url", "html").repartition(archives, "page")
    digest = F.sha2(F.coalesce(F.col("html"), F.lit("")).cast("binary"), 256)
    own = F.when(F.size("payloads") == 1, F.get("payloads", F.lit(0))).otherwise(
        F.get(F.filter("payloads", lambda p: p["payload_digest"] == digest), F.lit(0)))
    spread.join(stored, "page").select("page.page_id", "url", "html", own.alias("own")).select(
        "page_id", "url", "html", "own.*").mapInArrow(_pieces(chunk_bytes, date), "value binary").select(
        F.col("value").cast("string").alias("value")).write.option("compression", "gzip").text(path)


class _BrokenOff(Exception):
    """An archive ends within a record."""


def _next(lines: Iterator[bytes]) -> bytes:
    for line in lines:
        return line
    raise _BrokenOff


class _Record:
    """One record while its lines are read."""

    def __init__(self) -> None:
        self.fields: dict[str, str] = {}
        self.digest, self.read, self.chunk_no = hashlib.sha256(), 0, 0

    def row(self, data: bytes, last: bool, complete: bool | None = None) -> tuple:
        self.digest.update(data)
        self.read += len(data)
        f = self.fields
        out = (f.get("warc-record-id"), f.get("warc-type"), f.get("warc-target-uri"), f.get("warc-refers-to"),
               self.chunk_no, data, self.read, self.digest.hexdigest(), last, complete,
               int(f.get("x-payload-length", self.read)), f.get("warc-payload-digest", "").rpartition(":")[2])
        self.chunk_no += 1
        return out


def _parse(lines: Iterator[bytes]) -> Iterator[tuple]:
    """Payload chunks of the records in one archive's lines, which come without their line feeds."""
    for line in lines:
        if line.startswith(b"WARC/"):
            record = _Record()
            try:
                yield from _payload(record, lines)
                yield record.row(b"", True, True)
            except _BrokenOff:
                yield record.row(b"", True, False)


def _payload(record: _Record, lines: Iterator[bytes]) -> Iterator[tuple]:
    """Read a record's fields, then its payload."""
    while line := _next(lines).rstrip(b"\r"):
        name, _, value = line.decode("utf-8", "surrogatepass").partition(":")
        record.fields[name.lower()] = value.strip()
    left = int(record.fields.get("content-length", 0))
    http, chunked = record.fields.get("content-type", "").startswith("application/http"), False
    while http and left > 0:
        line = _next(lines)
        left -= len(line) + 1
        chunked |= line.lower().startswith(b"transfer-encoding:") and b"chunked" in line.lower()
        if line == b"\r":
            break
    if chunked:
        while size := int(_next(lines).split(b";")[0], 16):
            held = 0
            parts = []
            while held < size + 2:  # the chunk and the line end after it
                line = _next(lines) + b"\n"
                parts.append(line)
                held += len(line)
            yield record.row(b"".join(parts)[:size], False)
    else:
        while left > 0:
            line = (_next(lines) + b"\n")[:left]
            left -= len(line)
            yield record.row(line, False)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Payload chunks of all records in a folder of WARC files.

    Rows of a record are numbered from 0 and carry the length and digest of
    the payload up to and including themselves. The row with ``last`` ends a
    record and has no data; a record without payload has that row alone.
    ``complete`` is set on that row, and false if the archive ends within the
    record; then its unfinished chunk is missing. ``payload_bytes`` and
    ``payload_digest`` are what the record states, which for a revisit is all
    there is.

    Each file is read by one task. Files that Spark would split, those not
    compressed, are put together again first.
    """
    names = [c.split()[0] for c in CHUNKS.split(", ")]
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}
    schema = pa.schema([(n, kinds[c.split()[1]]) for n, c in zip(names, CHUNKS.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = ((f, x.as_py()) for batch in batches
                 for f, x in zip(batch.column("file").to_numpy(), batch.column("value")))
        rows, held = [], 0
        for row in (r for _, archive in groupby(lines, itemgetter(0)) for r in _parse(x for _, x in archive)):
            rows.append(row)
            held += len(row[5]) + 200
            if held >= 64 * CHUNK_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def lines(names: str) -> DataFrame:
        return spark.read.option("lineSep", "\n").option("pathGlobFilter", names).text(path).select(
            F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("line"), F.col("value").cast("binary").alias("value"))

    plain = lines("*[!z]").repartition("file").sortWithinPartitions("file", "start", "line")
    return lines("*z").select("file", "value").mapInArrow(run, CHUNKS).unionByName(
        plain.select("file", "value").mapInArrow(run, CHUNKS))


def archived_records(chunks: DataFrame) -> DataFrame:
    """One row per record: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Length and digest of a response are those of the payload as read, those of
    a revisit the stated ones.
    """
    def number(uri: str):
        return F.regexp_extract(uri, r"(-?\d+)>$", 1)

    stored = F.col("record_type") == "response"
    return chunks.where("last").select(
        number("record_id").try_cast("long").alias("page_id"),
        F.when(stored, F.col("bytes_so_far")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(stored, F.col("digest_so_far")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", F.when(F.col("refers_to").isNotNull(), number("refers_to").try_cast("long")).alias("refers_to"))
