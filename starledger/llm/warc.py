"""Write pages into WARC archives and read them back through a two-level capture index.

The index sorts captures by their reversed host name and path, packs them into
compressed blocks, and keeps the first key of each block in a sparse directory.
A lookup searches the directory, unpacks the blocks that may hold the key and
reads only the byte ranges named there.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from bisect import bisect_right
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators.ordered import group_table
from starledger.session import new_work_dir, ship_package, stored

END = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
#: The profile of revisit records whose payload equals an earlier one.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Smaller payloads are always stored in full.
REVISIT_BYTES = 1000
FILE_RECORDS = 2000
BLOCK_CAPTURES = 3000
CAPTURE = "key string, file string, offset bigint, length bigint"


def header_value(text: Column) -> Column:
    """A value that stays on its header line: control characters and blanks become underscores."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x00-\x20\x7F]", "_")


def write_archives(pages: DataFrame, path: str, least: int = REVISIT_BYTES, records: int = FILE_RECORDS) -> None:
    """Write one WARC record per row of ``pages(page_id, url, html)`` under ``path``.

    Of equal payloads of at least ``least`` bytes the one with the largest id is
    written in full and the others become revisit records that name it.
    """
    html = F.coalesce("html", F.lit(""))
    known = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).cast("long").alias("size"),
                         F.sha1(html.cast("binary")).alias("digest"))
    copies = group_table(known.where(F.col("size") >= least).groupBy("digest", "size").agg(
        F.max("page_id").alias("full"), F.count("*").alias("copies")).where("copies > 1").select(
        F.col("digest").alias("same"), F.col("size").alias("same_size"), "full"))
    joined = known.join(copies, (F.col("digest") == F.col("same")) & (F.col("size") == F.col("same_size")), "left")
    revisit = F.coalesce(F.col("full") != F.col("page_id"), F.lit(False))
    body = F.concat(F.lit(HTTP), F.when(revisit, F.lit("")).otherwise(F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), header_value(F.col("url")),
        F.lit("\r\nWARC-Date: 1970-01-01T00:00:00Z\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nWARC-Payload-Length: "), F.col("size").cast("string"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {SAME_PAYLOAD}\r\nWARC-Refers-To: <urn:page:"),
                                 F.col("full").cast("string"), F.lit(">")))
        .otherwise(F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit(END), body)
    # The blank lines behind every record are the writer's line separator.
    joined.select(record.alias("value")).write.option("lineSep", END).option("maxRecordsPerFile", records).text(path)


def archive_files(spark: SparkSession, path: str) -> DataFrame:
    """``path, content`` of each archive file; files are small, as ``FILE_RECORDS`` bounds them."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def sort_key(url: str) -> str:
    """Reversed host name, then path and query: ``com,example,www)/a?b``."""
    try:
        parts = urlsplit(url)
        host, rest = parts.hostname or "", parts.path + ("?" + parts.query if parts.query else "")
    except ValueError:  # a broken address is kept as it is
        host, rest = "", url
    return ",".join(reversed(host.split("."))) + ")" + (rest or "/")


def headers(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])


def records(content: memoryview):
    """``(offset, length, headers)`` of each record; bodies are skipped by their declared length."""
    raw, at = bytes(content), 0
    while at < len(raw):
        body = raw.index(END.encode(), at) + len(END)
        head = headers(raw[at:body - len(END)])
        end = body + int(head["Content-Length"])
        yield at, end - at, head
        at = end + len(END)


def build_index(spark: SparkSession, path: str, captures: int = BLOCK_CAPTURES) -> DataFrame:
    """The capture index of all archives under ``path``: ``first_key, last_key, captures`` and the packed ``block``."""
    ship_package(spark)

    def scan(batches):
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = [(sort_key(h["WARC-Target-URI"]), file, at, size) for at, size, h in records(content.as_buffer())]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)] if rows else
                                                 [pa.array([], t) for t in (pa.string(), pa.string(), pa.int64(), pa.int64())],
                                                 names=["key", "file", "offset", "length"])

    def pack(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, captures):
                part = batch.slice(start, captures)
                lines = "\n".join("\t".join(map(str, row)) for row in zip(*(c.to_pylist() for c in part.columns)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column(0)[0].as_py()]), pa.array([part.column(0)[-1].as_py()]),
                     pa.array([part.num_rows], pa.int64()), pa.array([zlib.compress(lines.encode("utf-8"))])],
                    names=["first_key", "last_key", "captures", "block"])

    found = archive_files(spark, path).mapInArrow(scan, CAPTURE)
    ordered = found.repartitionByRange("key", "file", "offset").sortWithinPartitions("key", "file", "offset")
    return stored(ordered.mapInArrow(pack, "first_key string, last_key string, captures bigint, block binary"),
                  "capture-index")


def unpack(blocks: DataFrame) -> DataFrame:
    """All captures of index blocks."""
    def run(batches):
        for batch in batches:
            for block in batch.column(0):
                rows = [line.split("\t") for line in zlib.decompress(block.as_py()).decode("utf-8").split("\n")]
                keys, files, offsets, lengths = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(files), pa.array(map(int, offsets)), pa.array(map(int, lengths))],
                    names=["key", "file", "offset", "length"])
    return blocks.select("block").mapInArrow(run, CAPTURE)


def find_captures(index: DataFrame, urls: list[str]) -> DataFrame:
    """The captures of a few addresses: a binary search in the directory picks the blocks to unpack."""
    directory = index.select("first_key", "last_key").orderBy("first_key", "last_key").collect()  # one row per block
    keys, firsts = sorted({sort_key(u) for u in urls}), [r.first_key for r in directory]
    wanted = set()
    for key in keys:
        at = bisect_right(firsts, key) - 1
        while at >= 0 and directory[at].last_key >= key:
            wanted.add(firsts[at])
            at -= 1
    return unpack(index.where(F.col("first_key").isin(sorted(wanted)))).where(F.col("key").isin(keys))


def read_captures(spark: SparkSession, path: str, captures: DataFrame) -> DataFrame:
    """The records at the given places, checked against their digests.

    Returns ``page_id, url, payload_bytes, payload_digest, record_type,
    refers_to`` and ``payload`` (NULL for revisits, whose payload is that of the
    page they refer to).
    """
    ship_package(spark)
    ranges = group_table(captures.groupBy("file").agg(F.collect_list(F.struct("offset", "length")).alias("ranges")),
                         max_rows=2000)
    files = archive_files(spark, path).join(ranges, F.col("path") == F.col("file")).select("content", "ranges")
    page = re.compile(r"<urn:page:(-?\d*)>")
    schema = ("page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
              "refers_to bigint, payload string")

    def read(raw: memoryview, at: int, length: int):
        record = bytes(raw[at:at + length])
        cut = record.index(END.encode())
        head = headers(record[:cut])
        number = lambda name: int(found) if (found := page.match(head.get(name, "")) and page.match(head[name])[1]) else None
        payload = record[record.index(END.encode(), cut + len(END)) + len(END):]
        digest, size, kind = head["WARC-Payload-Digest"].removeprefix("sha1:"), int(head["WARC-Payload-Length"]), head["WARC-Type"]
        if kind == "response":
            if (hashlib.sha1(payload).hexdigest(), len(payload)) != (digest, size):
                raise ValueError(f"damaged record at byte {at}: {head['WARC-Record-ID']}")
        return (number("WARC-Record-ID"), head["WARC-Target-URI"], size, digest, kind, number("WARC-Refers-To"),
                payload.decode("utf-8", "replace") if kind == "response" else None)

    def run(batches):
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
        names = [part.split()[0] for part in schema.split(", ")]
        for batch in batches:
            for content, places in zip(batch.column(0), batch.column(1)):
                raw = memoryview(content.as_buffer())
                rows = [read(raw, p["offset"], p["length"]) for p in places.as_py()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return files.mapInArrow(run, schema)


def archive_round_trip(spark: SparkSession, base_path: str) -> DataFrame:
    """Write all pages into archives, index them, and read every record back through the index."""
    path = new_work_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{base_path}/pages.parquet"), path)
    return read_captures(spark, path, unpack(build_index(spark, path))).drop("payload", "url")
