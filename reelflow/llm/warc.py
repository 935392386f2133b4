"""Write web pages as WARC archives, read them back and merge their capture indexes.

Pages with equal payloads of at least ``least_bytes`` are stored once: the one with the
largest id is a response record, the others are revisit records that refer to it.
Archives are plain WARC 1.1 text, written and read through Spark's own file access, so
they may lie in any store that it knows.

Each archive's captures are sorted by URL key and time, which makes a run. Runs are cut
at common boundaries, and the parts between two boundaries are merged by a loser tree,
which compares each capture with about log2 of the number of runs others. Together the
parts hold the history of every URL in global order. A boundary is a full sort key, so the
captures of one much visited URL can be shared by several tasks.

A null payload is empty. A null URL is written as an empty one. Rows that repeat the
largest id of a group are all responses. A page without an id keeps a null id; it becomes
a response where its whole group has none.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm import text as tx
from reelflow.session import checkpoint_dir

_END = "\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CAPTURE = pa.struct([("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()),
                      ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                      ("payload_digest", pa.string()), ("refers_to", pa.int64()),
                      ("archive", pa.string()), ("offset", pa.int64())])
_COLUMNS = ("url_key string, captured_at string, page_id long, url string, record_type string, "
            "payload_bytes long, payload_digest string, refers_to long, archive string, offset long")


class Archives(NamedTuple):
    """``folder`` of archive files; ``boundaries``: sorted keys that cut all captures into
    parts of similar size."""

    folder: str
    boundaries: list[tuple]


def url_key(url: str) -> str:
    """The host's labels from the top level down, then path and query: pages of a site
    are neighbours. Scheme, user, port, leading www and fragment don't count."""
    host, rest = re.match(r"(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)", url, re.I | re.S).groups()
    host = re.sub(r":\d*$", "", host.lower()).removeprefix("www.")
    return ",".join(reversed(host.split("."))) + ")" + (rest or "/")


def _stamp(page_id: Column, captured_at: str | None) -> Column:
    """Capture time as WARC writes it; pages without one follow each other by id."""
    seconds = F.lit(1_735_689_600) + F.pmod(F.coalesce(page_id, F.lit(0)), F.lit(1_000_000_000))
    at = F.col(captured_at) if captured_at else F.timestamp_seconds(seconds)
    return F.date_format(F.to_utc_timestamp(at, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   captured_at: str | None = None, least_bytes: int = 1000, folder: str | None = None,
                   file_records: int = 2000, file_bytes: int = 1 << 28, part_rows: int = 50_000) -> Archives:
    """Write a record for each page to a new folder (beside the checkpoints by default). A
    file's payloads have at most ``file_bytes`` together, or it holds a single page."""
    spark = pages.sparkSession
    folder = folder or f"{checkpoint_dir(spark).rstrip('/')}/warc-{uuid.uuid4().hex}"
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"[\r\n]", "").alias("url"),
        payload.alias("payload"), F.octet_length(payload).alias("size"), F.sha1(payload.cast("binary")).alias("digest"),
        _stamp(F.col(id_col).cast("long"), captured_at).alias("at"))
    # Stored, so that Spark knows its size: as long as it is small, no payload is shuffled to meet it.
    kept = tx.stored(rows.where(F.col("size") >= least_bytes).groupBy("digest")
                     .agg(F.max("id").alias("kept"), F.count("*").alias("n")).where("n > 1"))
    known = rows.join(kept, "digest", "left")
    revisit = F.col("kept").isNotNull() & (F.col("id").isNull() | (F.col("id") < F.col("kept")))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("none")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size"), F.lit(_END))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), urn(F.col("id")), F.lit("\r\nWARC-Date: "), "at",
        F.lit("\r\nWARC-Target-URI: "), "url", F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: "), urn(F.col("kept")),
                                 F.lit(f"\r\nWARC-Profile: {_REVISIT}"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block), F.lit(_END))
    count, largest = rows.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    small = F.col("size") <= file_bytes // file_records
    # Pages so large that the usual number would overfill a file are written apart.
    for pages_of, most in ((small, file_records), (~small, file_bytes // max(largest, 1))):
        if pages_of is small or largest > file_bytes // file_records:
            (known.where(pages_of).select(F.concat(head, block)).write.mode("append").option("lineSep", _END)
             .option("maxRecordsPerFile", max(most, 1)).text(folder))
    # Boundaries only balance the work, so a sample of about 10,000 pages will do.
    sample = rows.select("url", "at", "id").sample(min(1.0, 10_000 / max(count, 1)), seed=7).collect()
    keys = sorted(_order(url_key(url), at, page) for url, at, page in sample)
    parts = -(-count // part_rows) if keys else 1
    return Archives(folder, [keys[len(keys) * i // parts] for i in range(1, parts)])


def _order(key: str, at: str, page_id: int | None) -> tuple:
    return key, at, page_id is not None, page_id or 0


def records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and block of each record of an archive."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        start, size = end + 4, int(fields["Content-Length"])
        yield at, fields, content[start:start + size]
        at = start + size + 4


def captures(archive: str, content: bytes) -> Iterator[dict]:
    """What an archive says of each capture. A response's digest is taken of its payload;
    a revisit's size and digest are those that its record repeats."""
    page = lambda urn: None if urn is None or urn == "<urn:page:none>" else int(urn[10:-1])
    for offset, fields, block in records(content):
        head, _, payload = block.partition(b"\r\n\r\n")
        revisit = fields["WARC-Type"] == "revisit"
        yield {"url_key": url_key(fields["WARC-Target-URI"]), "captured_at": fields["WARC-Date"],
               "page_id": page(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"],
               "record_type": fields["WARC-Type"],
               "payload_bytes": int(head.rpartition(b": ")[2]) if revisit else len(payload),
               "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit
               else hashlib.sha1(payload).hexdigest(),
               "refers_to": page(fields.get("WARC-Refers-To")), "archive": archive, "offset": offset}


def _key(capture: dict) -> tuple:
    return _order(capture["url_key"], capture["captured_at"], capture["page_id"])


def merge(runs: list[Iterable[dict]]) -> Iterator[dict]:
    """Merge sorted runs by a loser tree: each inner node keeps the run that lost there,
    so the next winner is found on one path from a leaf to the root."""
    feeds = [iter(run) for run in runs]
    size = 1 << max(len(feeds) - 1, 0).bit_length()
    heads = [next(feed, None) for feed in feeds] + [None] * (size - len(feeds))
    keys = [(head is None, _key(head) if head else (), i) for i, head in enumerate(heads)]
    losers, winners = [0] * size, [0] * size + [*range(size)]
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if keys[a] < keys[b] else (b, a)
    best = winners[1]
    while heads[best] is not None:
        yield heads[best]
        heads[best] = head = next(feeds[best], None)
        keys[best] = (head is None, _key(head) if head else (), best)
        node = (best + size) // 2
        while node:
            if keys[losers[node]] < keys[best]:
                losers[node], best = best, losers[node]
            node //= 2


def capture_histories(spark: SparkSession, archives: Archives) -> DataFrame:
    """A row for each record, with ``part`` and ``place``: in their order, captures are
    sorted by URL key, time and page id over all archives."""
    boundaries = archives.boundaries

    def sorted_runs(batches):
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                cut: list[list] = [[] for _ in range(len(boundaries) + 1)]
                for capture in sorted(captures(path.as_py(), content.as_py()), key=_key):
                    cut[bisect_right(boundaries, _key(capture))].append(capture)
                parts = [i for i, run in enumerate(cut) if run]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(parts, pa.int64()), pa.array([cut[i] for i in parts], pa.list_(_CAPTURE))],
                    names=["part", "run"])

    def merged(batches):
        runs: dict[int, list] = {}
        for batch in batches:
            for part, run in zip(batch.column(0).to_pylist(), batch.column(1)):
                runs.setdefault(part, []).append(run.values)
        for part, found in runs.items():
            rows = [*merge([(x.as_py() for x in run) for run in found])]
            columns = pa.array(rows, _CAPTURE).flatten()
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(rows), pa.int64()), pa.array(range(len(rows)), pa.int64()), *columns],
                names=["part", "place", *(f.name for f in _CAPTURE)])

    files = spark.read.format("binaryFile").load(archives.folder).select("path", "content")
    runs = files.mapInArrow(sorted_runs, f"part long, run array<struct<{_COLUMNS.replace(' ', ':').replace(',:', ',')}>>")
    return runs.repartition(len(boundaries) + 1, "part").mapInArrow(merged, f"part long, place long, {_COLUMNS}")
