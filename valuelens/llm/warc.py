"""Web captures as WARC files, and a global index merged from the files' own."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.llm.common import broadcast_if_small, written

BREAK = "\r\n"
HTTP_HEAD = f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK * 2}"
#: A record with a smaller payload is always stored in full.
SMALL_PAYLOAD = 1000
#: Files hold about this many bytes, so that one fits in a task's memory, and at most so many records.
FILE_BYTES = 128 << 20
FILE_RECORDS = 10_000
#: Index rows that one task merges at most, give or take the sampling of ranges.
RANGE_ROWS = 250_000
INDEX = ("url_key string, captured_at long, page_id long, payload_bytes long, payload_digest string, record_type string, "
         "refers_to long, file string, at long, length long")


def write_warc(pages: DataFrame, path: str) -> None:
    """Write a WARC record for each row of ``pages(page_id, url, html, captured_at)`` to a new folder.

    The payload is ``html`` in UTF-8; null is empty. ``captured_at`` is in seconds since 1970.
    Of captures with equal payloads of at least :data:`SMALL_PAYLOAD` bytes the one with
    the largest ``page_id`` is a response, and the others are revisits that refer to it.
    A missing url becomes ``urn:page:<page_id>``; control characters and spaces in urls are dropped.
    An empty table gives archives without records. Repeated rows are stored once each, under one record id.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "captured_at", html.alias("html"), F.octet_length(html).alias("size"),
                        F.sha1(html).alias("digest"),
                        F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7F]", ""), F.concat(F.lit("urn:page:"), "page_id")).alias("url"))
    copied = (rows.where(F.col("size") >= SMALL_PAYLOAD).groupBy("digest")
              .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    # Only digests that occur twice are joined; while they are few, no page is shuffled.
    rows = rows.join(broadcast_if_small(written(copied, "copied_payloads")), "digest", "left")
    revisit = F.coalesce(F.col("original") != F.col("page_id"), F.lit(False))
    time = F.date_format(F.to_utc_timestamp(F.timestamp_seconds("captured_at"), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.concat(F.lit("<urn:page:"), "page_id", F.lit(">")),
        "WARC-Target-URI": F.col("url"),
        "WARC-Date": time,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Payload-Length": F.col("size"),
        "WARC-Refers-To": F.when(revisit, F.concat(F.lit("<urn:page:"), "original", F.lit(">"))),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.lit(len(HTTP_HEAD)) + F.when(revisit, 0).otherwise(F.col("size")),
    }
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(BREAK)) for name, value in fields.items()]
    record = F.concat(F.lit(f"WARC/1.1{BREAK}"), *(F.coalesce(line, F.lit("")) for line in lines), F.lit(BREAK + HTTP_HEAD),
                      F.when(revisit, "").otherwise(F.col("html")))
    average = pages.agg(F.avg(F.octet_length("html"))).first()[0] or 0
    records = int(max(1, min(FILE_RECORDS, FILE_BYTES // (average + len(HTTP_HEAD)))))
    # Two line breaks end a record, so the text writer lays records out as the format asks.
    rows.select(record.alias("value")).write.options(lineSep=BREAK * 2, maxRecordsPerFile=records).text(path)


def read_capture_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files in ``path`` back and return one row per record, ordered by url key and capture time.

    Each file gives a run of index rows that is sorted on its own; the runs are written once. They are then
    dealt out by ranges of the order, narrow enough for a task's memory, and each range merges its runs with a loser tree.
    Sizes and digests are those of the whole payload; a response's payload is checked against its header.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    runs = written(files.mapInPandas(_sorted_runs, INDEX), "capture_runs")
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-runs.count() // RANGE_ROWS))
    return runs.repartitionByRange(ranges, *ORDER).mapInPandas(_merged_runs, INDEX)


ORDER = ["url_key", "captured_at", "page_id"]


def url_key(url: str) -> str:
    """The url with its host reversed (``com,example)/path``), so that a site's captures are neighbours."""
    parts = re.fullmatch(r"https?://(?:www\.)?([^/:?#]*)(?::\d+)?(.*)", url, re.IGNORECASE | re.DOTALL)
    return f"{','.join(reversed(parts[1].lower().split('.')))}){parts[2] or '/'}" if parts else url


def _sorted_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for files in batches:
        for path, content in zip(files["path"], files["content"]):
            rows = pd.DataFrame(_records(path, content), columns=[c.split()[0] for c in INDEX.split(", ")])
            yield rows.astype({"refers_to": "Int64"}).sort_values(ORDER)


def _records(path: str, content: bytes) -> Iterator[tuple]:
    at = 0
    while at < len(content):
        body = content.index(b"\r\n\r\n", at) + 4
        fields = dict(line.split(": ", 1) for line in content[at:body].decode().split(BREAK)[1:] if line)
        end = body + int(fields["Content-Length"])
        kind, digest, size = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["WARC-Payload-Length"])
        if kind == "response":
            payload = content[body + len(HTTP_HEAD):end]
            if (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
                raise ValueError(f"{path}: the record at byte {at} is damaged")
        time = int(pd.Timestamp(fields["WARC-Date"]).timestamp())
        refers_to = _page(fields["WARC-Refers-To"]) if kind == "revisit" else None
        yield (url_key(fields["WARC-Target-URI"]), time, _page(fields["WARC-Record-ID"]), size, digest, kind, refers_to, path, at, end - at)
        at = end + 4


def _page(record_id: str) -> int:
    return int(record_id[len("<urn:page:"):-1])


def _merged_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = pd.concat([pd.DataFrame(columns=[c.split()[0] for c in INDEX.split(", ")]), *batches], ignore_index=True)
    keys = list(zip(*(rows[c] for c in ORDER)))
    # Rows of one run arrive in order, so a new run starts wherever the order falls back.
    starts = [0, *(i for i in range(1, len(keys)) if keys[i] < keys[i - 1])]
    runs = [keys[a:b] for a, b in zip(starts, [*starts[1:], len(keys)])]
    order = []
    for k in merge_order(runs):
        order.append(starts[k])
        starts[k] += 1
    yield rows.loc[order]


def merge_order(runs: Sequence[Sequence]) -> Iterator[int]:
    """Which run to take the next item from, to merge sorted ``runs``; of equal items the earlier run's comes first.

    A loser tree: each inner node keeps the loser of its match, so a new item
    replays only the matches on its way to the root.
    """
    k, at = len(runs), [0] * len(runs)
    wins: Callable[[int, int], bool] = lambda a, b: _head(runs, at, a) < _head(runs, at, b)
    losers = [0] * k
    winners = [*([0] * k), *range(k)]
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if wins(a, b) else (b, a)
    best = winners[1] if k else 0
    for _ in range(sum(map(len, runs))):
        yield best
        at[best] += 1
        node = (best + k) // 2
        while node:
            if wins(losers[node], best):
                best, losers[node] = losers[node], best
            node //= 2


def _head(runs: Sequence[Sequence], at: list[int], run: int) -> tuple:
    """Orders runs by their next item; a finished run comes last."""
    done = at[run] == len(runs[run])
    return (done, () if done else runs[run][at[run]], run)
