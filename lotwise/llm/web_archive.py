"""Writes pages to WARC archives, reads them back, and orders the captures.

A payload is stored once; pages that repeat it become revisit records. Reading an
archive gives locally sorted runs of captures. They are cut at common boundaries,
and for each range a loser tree merges its runs by URL key and time, so that the
result is in order as a whole.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.texts import column, groups, settled
from lotwise.session import fresh_dir

CAPTURE = ("url_key string, captured string, page_id long, url string, record_type string, payload_bytes long, "
           "payload_digest string, refers_to long, archive string, offset long")
CAPTURE_NAMES = [field.split()[0] for field in CAPTURE.split(", ")]
ORDER = ("url_key", "captured", "page_id")
# Archives are read whole, so each holds at most about this many bytes of payload; pages
# of more than LONG bytes are stored apart from the others, fewer to a file.
ARCHIVE_BYTES, LONG = 128 << 20, 64 << 10
CAPTURES_PER_RANGE = 50_000
LINE = "\r\n"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: five hexadecimal digits are four of base 32."""
    quads = F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: F.lpad(
        F.conv(F.substring(F.sha1(payload), i * 5 + 1, F.lit(5)), 16, 32), 4, "0"))
    return F.translate(F.array_join(quads, ""), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, captured: str, smallest: int = 0) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) into gzipped WARC
    files in the new folder ``path``.

    Of rows whose payloads are equal and have ``smallest`` bytes or more, the one with
    the smallest page_id is a response and the others revisit it. Rows that repeat
    that page_id, and rows without a page_id where none of the payload's rows has
    one, are responses too. A missing html is an empty payload; a missing url
    becomes ``about:blank``. A page_id that is no whole number counts as missing.
    """
    payload = F.coalesce(column("html"), F.lit(""))

    def digested(chosen: DataFrame) -> DataFrame:
        return chosen.select(column("page_id").try_cast("long").alias("page_id"), column("url").alias("url"),
                             payload.alias("payload"), payload_digest(payload).alias("digest"))

    rows = digested(pages)
    shared = settled(rows.where(F.octet_length("payload") >= smallest).groupBy("digest")
                     .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    marked = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))

    def header(name: str, value: Column | str) -> Column:
        """One header line; none for a null value."""
        return F.coalesce(F.concat(F.lit(name + ": "), value if isinstance(value, Column) else F.lit(value), F.lit(LINE)), F.lit(""))

    def record_id(page: Column) -> Column:
        h = F.md5(F.concat_ws("/", F.lit(captured), "digest", page.cast("string")))
        return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(h, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))

    http = F.concat(F.lit("HTTP/1.1 200 OK" + LINE), header("Content-Type", "text/html; charset=utf-8"),
                    header("Content-Length", F.octet_length("payload").cast("string")), F.lit(LINE))
    block = F.concat(http, F.when(F.col("revisit"), "").otherwise(F.col("payload")))
    url = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20]", "%20")
    revisit = F.col("revisit")
    record = F.concat(
        F.lit("WARC/1.1" + LINE), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", record_id(F.col("page_id"))), header("WARC-Date", captured), header("WARC-Target-URI", url),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        header("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        header("WARC-Refers-To", F.when(revisit, record_id(F.col("first")))),
        header("X-Page-Id", F.col("page_id").cast("string")),
        header("X-Refers-To-Page", F.when(revisit, F.col("first").cast("string"))),
        header("Content-Type", "application/http; msgtype=response"),
        header("Content-Length", F.octet_length("block").cast("string")), F.lit(LINE), "block")

    def records(chosen: DataFrame) -> DataFrame:
        return (digested(chosen).join(shared, "digest", "left").withColumn("revisit", marked)
                .withColumn("block", block).select(record.alias("value")))

    size = F.octet_length(payload)
    longest = pages.where(size > LONG).agg(F.max(size)).first()[0]
    parts = [("usual", size <= LONG, LONG)] + ([("long", size > LONG, longest)] if longest else [])
    for name, chosen, most in parts:
        # The line separator ends each record with its two empty lines.
        (records(pages.where(chosen)).write.mode("errorifexists").option("lineSep", LINE * 2).option("compression", "gzip")
         .option("maxRecordsPerFile", max(1, ARCHIVE_BYTES // most)).text(f"{path}/{name}"))


def url_key(url: str) -> str:
    """Host from the top domain down, then path and query, in lower case."""
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}".lower()


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, headers, block) of each record of an uncompressed archive."""
    while line := stream.readline():
        offset = stream.tell() - len(line)
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record at byte {offset}")
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        if len(block) < int(headers["Content-Length"]) or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"the record at byte {offset} is cut short")
        yield offset, headers, block


def _captures(name: str, content: bytes) -> Iterator[tuple]:
    """The captures of one archive in the form of ``CAPTURE``; payloads are checked against their digests."""
    with gzip.open(io.BytesIO(content)) as stream:
        for offset, headers, block in read_records(stream):
            http, _, payload = block.partition(b"\r\n\r\n")
            digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
            size = int(http.rpartition(b"Content-Length: ")[2])
            if headers["WARC-Type"] == "response":
                size = len(payload)
                if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"{name}: the payload at byte {offset} does not match its digest")
            page, first = (int(headers[h]) if h in headers else None for h in ("X-Page-Id", "X-Refers-To-Page"))
            url = headers["WARC-Target-URI"]
            yield url_key(url), headers["WARC-Date"], page, url, headers["WARC-Type"], size, digest, first, name, offset


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The captures of all archives in a folder, as in ``CAPTURE``, without their payloads."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for name, content in zip(frame["path"], frame["content"]):
                found = pd.DataFrame(_captures(name, content), columns=CAPTURE_NAMES)
                yield found.astype({"page_id": "Int64", "refers_to": "Int64"})

    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").option("recursiveFileLookup", True).load(path)
            .select("path", "content").mapInPandas(rows, CAPTURE))


def sort_key(capture: dict) -> tuple:
    """URL key, time and page; captures without a page come last."""
    page = capture["page_id"]
    return capture["url_key"], capture["captured"], page is None, page or 0


def merged(runs: list[list[dict]]) -> Iterator[dict]:
    """Merge sorted runs with a tree of losers.

    Each inner node keeps the run that lost there, so the next capture is found by
    one comparison per level on the way up from the last winner.
    """
    n = len(runs)
    at = [0] * n
    heads = [(0, *sort_key(run[0])) if run else (1,) for run in runs]  # a finished run loses to all others
    losers = [-1] * n

    def play(run: int) -> int:
        """Send a run up from its leaf; the winner, or -1 while a node still waits."""
        node = (run + n) // 2
        while node:
            if losers[node] < 0:
                losers[node] = run
                return -1
            if heads[losers[node]] < heads[run]:
                losers[node], run = run, losers[node]
            node //= 2
        return run

    winner = -1
    for run in range(n):
        winner = max(winner, play(run))
    while n and heads[winner][0] == 0:
        yield runs[winner][at[winner]]
        at[winner] += 1
        left = at[winner] < len(runs[winner])
        heads[winner] = (0, *sort_key(runs[winner][at[winner]])) if left else (1,)
        winner = play(winner)


def capture_history(captures: DataFrame) -> DataFrame:
    """``captures`` in order of URL key, time and page over all partitions.

    Boundaries between ranges come from a sample of 100,000 captures at most; they
    only decide how even the ranges are. They cut through the captures of one URL.
    """
    captures = settled(captures)
    total = captures.count()
    n_ranges = min(10_000, -(-total // CAPTURES_PER_RANGE))
    sample = sorted((sort_key(r.asDict()) for r in captures.select(*ORDER).orderBy(F.xxhash64(*ORDER, "offset"))
                     .limit(min(100_000, 100 * n_ranges)).collect())) if n_ranges > 1 else []
    bounds = [sample[len(sample) * i // n_ranges] for i in range(1, n_ranges)] if sample else []

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Sort what a task reads and cut it at the boundaries."""
        for frame in batches:
            run = sorted(({k: None if pd.isna(v) else v for k, v in row.items()} for row in frame.to_dict("records")),
                         key=sort_key)
            cut: dict[int, list[dict]] = {}
            for capture in run:
                cut.setdefault(bisect_right(bounds, sort_key(capture)), []).append(capture)
            yield pd.DataFrame({"range": list(cut), "run": list(cut.values())})

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in groups(frames, ["range"]):
            out = pd.DataFrame(merged([[dict(c) for c in run] for run in group["run"]]), columns=CAPTURE_NAMES)
            yield out.astype({"page_id": "Int64", "refers_to": "Int64"})

    return (captures.mapInPandas(runs, f"range int, run array<struct<{CAPTURE.replace(' ', ':').replace(',:', ',')}>>")
            .repartitionByRange(max(1, n_ranges), "range").sortWithinPartitions("range").mapInPandas(merge, CAPTURE))


def archived(pages: DataFrame, captured: str = "2026-01-01T00:00:00Z", smallest: int = 0) -> DataFrame:
    """Write ``pages`` to archives in the shared work folder and return their capture history."""
    path = fresh_dir(pages.sparkSession, "archives")
    write_archives(pages, path, captured, smallest)
    return capture_history(read_archives(pages.sparkSession, path))
