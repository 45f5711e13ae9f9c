"""Writing web pages as WARC archives and reading archives of any origin.

The reader splits archives among tasks at fixed offsets. A record's payload
may itself hold what looks like a record, so no task can tell alone where its
first true record starts. Each task therefore follows the chain of every
candidate start in its range, from record to successor, to where it leaves
the range. Pointer jumping over those exits from the start of each file finds
the one true entry into every range, and only records on that chain are read.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtbase.llm.common import saved

#: Payloads under this size are always written in full.
REVISIT_BYTES = 1000
#: Bytes of an archive that one task reads.
RANGE_BYTES = 32 << 20
#: Bytes of a record first read for its header; a longer header is read on to its end.
HEADER_BYTES = 64 << 10
#: Bytes read at once when searching.
BLOCK_BYTES = 4 << 20
START = re.compile(rb"WARC/1\.[01]\r\n")
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "path string, offset long, record_id string, record_type string, refers_to string, target_uri string, "
    "payload binary, payload_bytes long, payload_digest string"
)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for each page (``page_id``, ``url``, ``html``) to uncompressed archives in the folder ``path``.

    Of pages with the same payload of at least 1,000 bytes the one with the
    largest ``page_id`` is written as a response and the others as revisits of
    it, without the payload. Missing html is an empty payload, a missing url an
    empty target; rows that repeat a ``page_id`` are revisits of each other
    only if one id is larger. No pages give archives without records.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    repeated = saved(
        rows.where(F.octet_length("payload") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "original"),
        "repeated-payloads",
    )
    end = "\r\n"
    page = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(end))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{end}Content-Type: text/html; charset=utf-8{end}"),
        line("Content-Length", F.octet_length("payload").cast("string")),
        F.lit(end),
    )
    revisit = F.coalesce(F.col("original") > F.col("page_id"), F.lit(False))
    block = F.concat("http", F.when(F.col("revisit"), F.lit("")).otherwise(F.col("payload")))
    target = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]+", "%20")
    record = F.concat(
        F.lit(f"WARC/1.1{end}"),
        line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        line("WARC-Record-ID", page("page_id")),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", target),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(
            F.col("revisit"), F.concat(line("WARC-Refers-To", page("original")), line("WARC-Profile", F.lit(REVISIT)))
        ).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length("block").cast("string")),
        F.lit(end),
        "block",
    )
    (
        rows.join(repeated, "digest", "left")
        .withColumn("revisit", revisit)
        .withColumn("http", http)
        .withColumn("block", block)
        .select(record.alias("value"))
        .write.option("lineSep", end * 2)
        .text(path)
    )


def _open(path: str) -> pa.NativeFile:
    system, name = fs.FileSystem.from_uri(path)
    return system.open_input_file(name)


def _headers(block: bytes) -> dict[bytes, bytes]:
    pairs = (x.partition(b":") for x in block.split(b"\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


class Header(NamedTuple):
    """The text from a record's first line to the next blank line; ``end`` is None if there is none."""

    start: int
    end: int | None
    length: bytes | None


def _header(file: pa.NativeFile, at: int, later: Header | None = None) -> Header | None:
    """The header that starts at ``at``, if any; where it runs into ``later``, that one's end is taken over, not read again."""
    left = (later.start if later else file.size()) - at
    head = file.read_at(min(HEADER_BYTES, left), at)
    if not START.match(head):
        return None
    while (blank := head.find(b"\r\n\r\n")) < 0 and len(head) < left:
        head += file.read_at(min(len(head), left - len(head)), at + len(head))
    if blank >= 0:
        return Header(at, at + blank, _headers(head[:blank]).get(b"content-length"))
    if not later:
        return Header(at, None, None)
    own = _headers(head + b"WARC/1.1").get(b"content-length")  # the last line goes on with the first of the later header
    return Header(at, later.end, own if later.length is None else later.length)


def _successor(file: pa.NativeFile, header: Header | None) -> int | None:
    """Where the record after the one with this header starts; None if it is no whole record."""
    if not header or header.end is None or not (header.length or b"").isdigit():
        return None
    end = header.end + 4 + int(header.length)
    return end + 4 if end + 4 <= file.size() and file.read_at(4, end) == b"\r\n\r\n" else None


def _candidates(file: pa.NativeFile, first: int, end: int) -> Iterator[int]:
    """Offsets in [first, end) where the text of a record's first line stands."""
    longest = len(b"WARC/1.1\r\n")
    for at in range(first, end, BLOCK_BYTES):
        until = min(at + BLOCK_BYTES, end)
        for m in START.finditer(file.read_at(min(until + longest - 1, file.size()) - at, at)):
            yield at + m.start()


def _exits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every candidate of a range, where its chain of records leaves the range."""
    for batch in batches:
        for row in batch.to_pylist():
            with _open(row["path"]) as file:
                found = list(_candidates(file, row["first"], row["end"]))
                leaves: dict[int, int | None] = {}
                header = None
                for at in reversed(found):
                    header = _header(file, at, header)
                    following = _successor(file, header)
                    leaves[at] = leaves.get(following) if following and following < row["end"] else following
            known = {at: out for at, out in leaves.items() if out is not None}
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["path"]] * len(known), pa.string()), pa.array(known, pa.int64()), pa.array(known.values(), pa.int64())],
                ["path", "offset", "exit"],
            )


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every record from a range's true entry to its end."""
    names = [x.split()[0] for x in RECORDS.split(", ")]
    for batch in batches:
        for row in batch.to_pylist():
            with _open(row["path"]) as file:
                at, rows, held = row["entry"], [], 0
                while at < row["end"] and (following := _successor(file, _header(file, at))):
                    record = _record(row["path"], at, file.read_at(following - 4 - at, at))
                    rows.append(record)
                    held += len(record["payload"] or b"")
                    if held > BLOCK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _SCHEMA).select(names)
                        rows, held = [], 0
                    at = following
                yield pa.RecordBatch.from_pylist(rows, _SCHEMA).select(names)


_KINDS = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
_SCHEMA = pa.schema([(name, _KINDS[kind]) for name, kind in (x.split() for x in RECORDS.split(", "))])


def _record(path: str, at: int, data: bytes) -> dict:
    head, _, block = data.partition(b"\r\n\r\n")
    fields = _headers(head)
    text = lambda name: fields[name].decode("utf-8", "replace") if name in fields else None
    kind, digest = text(b"warc-type"), text(b"warc-payload-digest")
    http, payload = {}, block
    if fields.get(b"content-type", b"").startswith(b"application/http"):
        first, _, payload = block.partition(b"\r\n\r\n")
        http = _headers(first)
    if kind == "revisit":  # the payload is that of the record it refers to
        size = http.get(b"content-length", b"")
        payload, length, digest = None, int(size) if size.isdigit() else None, digest and digest.partition(":")[2]
    else:
        length, digest = len(payload), hashlib.sha1(payload).hexdigest()
    return {
        "path": path, "offset": at, "record_id": text(b"warc-record-id"), "record_type": kind,
        "refers_to": text(b"warc-refers-to"), "target_uri": text(b"warc-target-uri"),
        "payload": payload, "payload_bytes": length, "payload_digest": digest,
    }


def read_archives(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the uncompressed archives in the folder ``path``, one row each.

    ``payload_bytes`` and ``payload_digest`` (SHA-1) are computed from the
    payload; a revisit has those its header states and no payload. Text in a
    payload that looks like a record is not one. What follows a broken record
    in its file is not reachable and not returned. Empty files and folders
    give no rows. ``path`` must be a place that pyarrow can open on every
    executor, such as a shared folder, HDFS or S3.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    ranges = saved(
        files.select("path", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))).alias("first"), "length")
        .select("path", F.col("first").cast("long"), F.least("length", F.col("first") + range_bytes).alias("end"))
        .repartition(F.col("path"), F.col("first")),
        "archive-ranges",
    )
    apart = ranges.repartition(max(1, ranges.count()), "path", "first")
    exits = saved(apart.mapInArrow(_exits, "path string, offset long, exit long"), "archive-exits")
    entries = exits.select("path", F.col("exit").alias("offset")).distinct()
    jumps = saved(exits.join(entries.union(ranges.where("first = 0").select("path", "first")).distinct(), ["path", "offset"]), "jumps")
    reached = saved(ranges.where("first = 0").select("path", F.col("first").alias("offset")), "reached")
    left = ranges.groupBy("path").count().agg(F.max("count")).first()[0] or 0
    while left > 1:  # each round doubles the number of ranges that a jump crosses
        further = reached.join(jumps, ["path", "offset"]).select("path", F.col("exit").alias("offset"))
        reached = saved(reached.union(further).distinct(), "reached")
        beyond = jumps.select("path", F.col("offset").alias("exit"), F.col("exit").alias("beyond"))
        jumps = saved(jumps.join(beyond, ["path", "exit"]).select("path", "offset", F.col("beyond").alias("exit")), "jumps")
        left = (left + 1) // 2
    in_range = reached.withColumn("first", F.col("offset") - F.col("offset") % range_bytes)
    true_entries = in_range.join(ranges, ["path", "first"]).select("path", F.col("offset").alias("entry"), "end")
    return true_entries.repartition(max(1, ranges.count()), "path", "entry").mapInArrow(_records, RECORDS)
