"""Web archives: pages written as WARC records, and one ordered history of all captures read from them."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.session import new_work_dir

LINE = "\r\n"
CAPTURES = (
    "url_key string, captured_at string, page_id long, url string, record_type string, refers_to long, "
    "payload_digest string, payload_bytes long, archive string, offset long"
)
NAMES = [field.split()[0] for field in CAPTURES.split(", ")]
#: The order of a capture history: URL, then time; the id settles what is left.
ORDER = NAMES[:3]


def _earlier_copies(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(page_id, digest, refers_to) of each page whose payload a page with a larger id repeats, once each."""
    keyed = pages.where(F.octet_length("html") >= least_bytes).select("page_id", F.sha1(F.encode("html", "utf-8")).alias("digest"))
    keyed = keyed.checkpoint()
    kept = keyed.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return keyed.join(kept, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value. Line breaks in values would end the header, so they go."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]", ""), F.lit(LINE)), F.lit(""))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000, most_broadcast: int = 1_000_000) -> None:
    """Write one record per page: a response with the html, or a revisit that refers to an equal one.

    Of equal payloads of ``least_bytes`` or more, the one with the largest
    page_id is kept. ``pages`` has page_id, url, html and captured_at (text in
    ISO form). A null html is an empty payload.
    """
    copies = _earlier_copies(pages, least_bytes).checkpoint()
    if copies.count() <= most_broadcast:
        copies = F.broadcast(copies)
    rows = pages.select("page_id", "url", "captured_at", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.encode("html", "utf-8"))).join(copies, ["page_id", "digest"], "left")
    revisit = F.col("refers_to").isNotNull()
    reply = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}"),
        _header("Content-Length", F.octet_length("html")), F.lit(LINE), F.when(revisit, "").otherwise(F.col("html")),
    )
    rows = rows.withColumn("reply", reply)
    record = F.concat(
        F.lit(f"WARC/1.0{LINE}"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.format_string("<urn:page:%d>", "page_id")),
        _header("WARC-Refers-To", F.when(revisit, F.format_string("<urn:page:%d>", "refers_to"))),
        _header("WARC-Date", F.col("captured_at")),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.lit(f"Content-Type: application/http; msgtype=response{LINE}"),
        _header("Content-Length", F.octet_length("reply")),
        F.lit(LINE), F.col("reply"),
    )
    # Two line breaks end a record, as they would end a line of text.
    rows.select(record.alias("value")).write.option("lineSep", LINE * 2).text(folder)


def url_key(url: str | None) -> str:
    """The host's parts from the top domain down, then the path and query; pages of a site sort together."""
    try:
        parts = urlsplit((url or "").strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return f"){url}"
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/").lower() + (f"?{parts.query.lower()}" if parts.query else "")


def read_records(archive: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Each record's offset, its headers by name, and its block."""
    at = 0
    while at < len(archive):
        head = archive.index(b"\r\n\r\n", at)
        lines = archive[at:head].decode().split(LINE)
        headers = dict(line.split(": ", 1) for line in lines[1:])
        start = head + 4
        end = start + int(headers["Content-Length"])
        if lines[0] != "WARC/1.0" or archive[end : end + 4] != b"\r\n\r\n":
            raise ValueError(f"no whole record at byte {at}")
        yield at, headers, archive[start:end]
        at = end + 4


def _capture(archive: str, offset: int, headers: dict[str, str], block: bytes) -> tuple:
    reply = dict(line.split(": ", 1) for line in block[: block.index(b"\r\n\r\n")].decode().split(LINE)[1:])
    number = lambda name: int(headers[name][len("<urn:page:") : -1]) if name in headers else None
    url = headers.get("WARC-Target-URI")
    return (
        url_key(url), headers.get("WARC-Date", ""), number("WARC-Record-ID"), url, headers["WARC-Type"], number("WARC-Refers-To"),
        headers["WARC-Payload-Digest"].removeprefix("sha1:"), int(reply["Content-Length"]), archive, offset,
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64() if field.endswith("long") else pa.string() for field in CAPTURES.split(", ")]
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], NAMES)


def _sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One run of captures for each archive, in the order of a history."""
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            run = sorted((_capture(path, *record) for record in read_records(content.as_py())), key=lambda row: row[:3])
            if run:
                yield _batch(run)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """All rows of the sorted runs in order, by a tree of losers.

    Each inner node keeps the run that lost there, so the next row takes one
    comparison a level on the way from the last winner's leaf to the top.
    """
    if not runs:
        return
    last = (1,)
    heads = [(0, run[0][:3], k) if run else last for k, run in enumerate(runs)]
    places, n = [0] * len(runs), len(runs)
    losers, winners = [0] * n, [0] * n + list(range(n))
    for node in range(n - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if heads[a] <= heads[b] else (b, a)
    best = winners[1] if n > 1 else 0
    while heads[best] != last:
        yield runs[best][places[best]]
        places[best] += 1
        heads[best] = (0, runs[best][places[best]][:3], best) if places[best] < len(runs[best]) else last
        node = (best + n) // 2
        while node:
            if heads[losers[node]] < heads[best]:
                best, losers[node] = losers[node], best
            node //= 2


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a key range's rows. They arrive run by run; a new run begins wherever the order breaks."""
    runs: list[list[tuple]] = []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if not runs or row[:3] < runs[-1][-1][:3]:
                runs.append([])
            runs[-1].append(row)
    out = []
    for row in merge_runs(runs):
        out.append(row)
        if len(out) == 10_000:
            yield _batch(out)
            out = []
    if out:
        yield _batch(out)


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """All captures in the archives of a folder, ordered by url_key, captured_at and page_id.

    Each archive gives a sorted run of captures. The runs are cut at common
    keys, so that each task merges one range of keys from all of them; a URL
    with very many captures spreads over several ranges by time.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    runs = files.mapInArrow(_sorted_runs, CAPTURES).checkpoint()
    return runs.repartitionByRange(*ORDER).mapInArrow(_merge, CAPTURES)


def archive_pages(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Write the pages to archives in a new folder of the session's shared one, and return their history.

    Pages need an id, and rows without one are left out. A repeated row has a
    record of its own each time. Pages are taken whole, and columns besides page_id,
    url, html and captured_at are ignored. An empty table has an empty history.
    """
    folder = new_work_dir(pages.sparkSession, "archives")
    write_archives(pages.where("page_id is not null"), folder, least_bytes)
    return read_history(pages.sparkSession, folder)
