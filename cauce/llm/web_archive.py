"""Web archives (WARC) written from pages, read back, and indexed as capture histories.

Archives are written by Spark's text writer, because a record of UTF-8 headers and HTML is text, so
any file system that Spark reaches will do. Each archive read back gives a run of captures sorted by
URL key and time; ranges of the keys are then merged from all runs by a loser tree.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.session import fresh_folder

from .frames import quoted

CAPTURE = pa.schema(
    [("url_key", pa.string()), ("captured", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("archive", pa.string())]
)
CAPTURE_TYPE = "url_key string, captured string, page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, archive string"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, id_col: str, url_col: str, html_col: str, captured: Column, least: int, records: int) -> None:
    """Write one record for each page, about ``records`` in an archive, as gzipped files in ``folder``.

    Of equal payloads of ``least`` bytes or more, the one with the largest id is a response and the
    others revisit it. Line breaks and blanks in a URL are percent-encoded.
    """
    payload = F.coalesce(F.col(quoted(html_col)).cast("string"), F.lit(""))
    rows = pages.select(F.col(quoted(id_col)).cast("long").alias("page_id"), F.col(quoted(url_col)).cast("string").alias("url"), payload.alias("html"), captured.alias("captured"))
    rows = rows.withColumn("digest", F.sha1("html")).withColumn("size", F.octet_length("html"))
    first = rows.where(F.col("size") >= least).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1")
    marked = rows.join(first, "digest", "left").withColumn("revisit", F.expr("coalesce(page_id < original, false)"))
    url = F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20"), r"[\x00-\x1F\x7F]", "")
    block = F.when(F.col("revisit"), F.lit(HTTP)).otherwise(F.concat(F.lit(HTTP), F.col("html")))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Date: "), F.date_format("captured", "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit("\r\nWARC-Target-URI: "), url,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"), F.lit("\r\nWARC-Payload-Length: "), F.col("size").cast("string"),
        F.when(F.col("revisit"), F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"), F.col("original").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"),
    )
    # The line separator is the end of a record.
    marked.select(F.concat(head, block).alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", records).text(folder)


def url_key(url: str) -> str:
    """The URL with its host's labels reversed, so that captures of a site sort together."""
    try:
        parts = urlsplit(url.lower())
        host = parts.hostname or ""
    except ValueError:
        return url.lower()
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def page_of(field: str | None) -> int | None:
    number = (field or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def records_of(archive: bytes) -> Iterator[tuple[dict[str, str], memoryview]]:
    """(headers, block) of each record."""
    at, whole = 0, memoryview(archive)
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        version, *lines = archive[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no record at byte {at}")
        fields = dict(line.split(": ", 1) for line in lines)
        at = end + 4 + int(fields["Content-Length"])
        yield fields, whole[end + 4 : at]
        at += 4


def order_key(row: dict) -> tuple:
    return row["url_key"], row["captured"], row["page_id"] is None, row["page_id"] or 0


def read_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The captures in each archive, sorted by URL key and time."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            run = []
            for fields, block in records_of(zlib.decompress(content.as_buffer(), 31)):
                payload = bytes(block).split(b"\r\n\r\n", 1)[1]
                digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["WARC-Payload-Length"])
                if fields["WARC-Type"] == "response":
                    if hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"damaged payload of {fields['WARC-Record-ID']} in {path}")
                    size = len(payload)
                url = fields["WARC-Target-URI"]
                run.append(
                    {
                        "url_key": url_key(url), "captured": fields["WARC-Date"], "page_id": page_of(fields["WARC-Record-ID"]), "url": url, "record_type": fields["WARC-Type"],
                        "payload_bytes": size, "payload_digest": digest, "refers_to": page_of(fields.get("WARC-Refers-To")), "archive": path.as_py().rpartition("/")[2],
                    }
                )
            yield pa.RecordBatch.from_pylist(sorted(run, key=order_key), schema=CAPTURE)


def merge_runs(runs: list[list], key: Callable) -> Iterator:
    """All entries of the sorted ``runs`` in order, by a tree of losers.

    Inner nodes 1 to k - 1 hold the run that lost there, so after each entry only the matches on the
    winner's way to the top are played again.
    """
    k = len(runs)
    at = [0] * k
    head = [(0, key(run[0])) if run else (1,) for run in runs]
    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if head[a] <= head[b] else (b, a)
    best = winners[1] if k else 0
    while k and head[best] != (1,):
        yield runs[best][at[best]]
        at[best] += 1
        head[best] = (0, key(runs[best][at[best]])) if at[best] < len(runs[best]) else (1,)
        node = (best + k) // 2
        while node:
            if head[losers[node]] < head[best]:
                best, losers[node] = losers[node], best
            node //= 2


def merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the parts of all runs that fall into this task's range of keys."""
    runs: dict[str, list[dict]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            runs.setdefault(row["archive"], []).append(row)
    held = []
    for row in merge_runs([sorted(run, key=order_key) for run in runs.values()], order_key):
        held.append(row)
        if len(held) == 10_000:
            yield pa.RecordBatch.from_pylist(held, schema=CAPTURE)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema=CAPTURE)


def capture_histories(spark: SparkSession, folder: str) -> DataFrame:
    """The index of all archives in ``folder``: captures in order of URL key, time and page id.

    Ranges are cut by all three, so the captures of one much-visited URL are shared out as well.
    """
    runs = spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(read_runs, CAPTURE_TYPE)
    return runs.repartitionByRange("url_key", "captured", "page_id").mapInArrow(merge_range, CAPTURE_TYPE)


def archive_pages(
    pages: DataFrame, folder: str | None = None, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", captured: Column | None = None, least: int = 1000, records: int = 2000
) -> DataFrame:
    """Write ``pages`` as WARC files to ``folder`` (new, or under the session's shared folder) and
    return their index, read back from the files.

    ``captured`` is the time of capture, by default now. A null html is an empty payload and a null URL
    an empty one; payloads under ``least`` bytes are always responses, and so are rows that repeat the
    largest id of their payload; without pages the index is empty.
    """
    target = folder or fresh_folder(pages.sparkSession, "archives")
    write_archives(pages, target, id_col, url_col, html_col, F.current_timestamp() if captured is None else captured, least, records)
    return capture_histories(pages.sparkSession, target)
