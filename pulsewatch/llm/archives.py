"""Web archives in WARC format: written and read by Spark, with a globally ordered capture index.

Every archive file holds its captures in index order, so the index of a file is a sorted run.
The runs are cut at common limits, and each range of keys merges its pieces of all runs.
"""

from __future__ import annotations

import bisect
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.llm.losertree import merge_runs
from pulsewatch.llm.storage import written
from pulsewatch.session import new_run_dir

#: Payloads shorter than this are stored again rather than referred to.
MIN_REVISIT_BYTES = 1000
#: Archive files are closed at about this size, since a reader holds a whole one.
FILE_BYTES = 16_000_000
RANGE_CAPTURES = 100_000
SAMPLES_PER_RANGE = 32
END = "\r\n"
UNKNOWN_TIME = "1970-01-01T00:00:00Z"
CAPTURE = "page_id bigint, url string, url_key string, captured_at string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def url_key(url: Column) -> Column:
    """The URL with its host reversed, so that hosts of a domain sort together; NULL becomes empty."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rest = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "")
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest), F.lit(""))


def records(pages: DataFrame) -> DataFrame:
    """One WARC record per page (page_id, url, html, captured_at) as text, with its sort key.

    Of pages with equal payloads of 1000 bytes or more, that with the largest id holds the payload;
    the others are revisits of it. NULL payloads are empty. ``captured_at`` is text such as
    2024-01-01T00:00:00Z; where it is NULL, the first moment of 1970 stands for it.
    """
    payload = F.coalesce("html", F.lit(""))
    taken = F.coalesce("captured_at", F.lit(UNKNOWN_TIME)).alias("captured_at")
    own = pages.select("page_id", "url", taken, payload.alias("html"), F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("bytes"))
    # Only ids meet by payload, since one payload may be very common; the pages themselves are joined by id.
    large = own.filter(F.col("bytes") >= MIN_REVISIT_BYTES).select("page_id", "digest")
    first = large.groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    repeats = written(large.join(first, "digest").filter("page_id != first").distinct(), "archive-repeats")
    both = own.join(repeats, ["page_id", "digest"], "left")
    again = F.col("first").isNotNull()
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(END)), F.lit(""))
    safe = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.col("bytes"), F.lit(END * 2))
    block = F.concat(http, F.when(again, "").otherwise(F.col("html")))
    head = F.concat(
        F.lit(f"WARC/1.1{END}"),
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn("page_id")),
        line("WARC-Target-URI", safe),
        line("WARC-Date", F.col("captured_at")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(again, F.concat(line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")), line("WARC-Refers-To", urn("first")))).otherwise(""),
        F.lit(f"Content-Type: application/http; msgtype=response{END}Content-Length: "),
        F.octet_length(block).cast("string"),
        F.lit(END * 2),
    )
    return both.select(url_key(safe).alias("url_key"), "captured_at", "page_id", F.concat(head, block).alias("value"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write the pages, as :func:`records` takes them, as WARC files below ``path``, the captures of each file in
    index order: by URL key, time and page id."""
    size = pages.agg(F.avg(F.octet_length("html"))).first()[0] or 0
    ordered = records(pages).sortWithinPartitions("url_key", "captured_at", "page_id").select("value")
    ordered.write.option("lineSep", END * 2).option("maxRecordsPerFile", max(1, int(FILE_BYTES / (size + 600)))).text(path)


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record, by the lengths that the headers state."""
    at = 0
    while (stop := content.find(b"\r\n\r\n", at)) >= 0:
        lines = content[at:stop].decode().split(END)
        headers = dict(line.split(": ", 1) for line in lines[1:])
        end = stop + 4 + int(headers["Content-Length"])
        yield headers, content[stop + 4 : end]
        at = end + 4


def _capture(headers: dict[str, str], block: bytes) -> dict:
    """What the index says of a record; digest and length of a stored payload are taken from it."""
    number = lambda name: int(headers[name][10:-1]) if name in headers else None
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = headers["WARC-Type"] == "revisit"
    return {
        "page_id": number("WARC-Record-ID"), "url": headers.get("WARC-Target-URI"), "captured_at": headers["WARC-Date"],
        "payload_bytes": int(http.rpartition(b": ")[2]) if revisit else len(payload),
        "payload_digest": headers["WARC-Payload-Digest"][5:] if revisit else hashlib.sha1(payload).hexdigest(),
        "record_type": headers["WARC-Type"], "refers_to": number("WARC-Refers-To"),
    }


def surt(url: str | None) -> str:
    """:func:`url_key` for a single URL."""
    scheme, mark, rest = (url or "").partition("://")
    if not mark:
        return ")" + url if url else "" if url is None else ")"
    cut = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    return ",".join(reversed(rest[:cut].lower().split("."))) + ")" + rest[cut:]


def _order(capture: dict) -> tuple:
    return capture["url_key"], capture["captured_at"], -1 if capture["page_id"] is None else capture["page_id"]


def key_limits(pages: DataFrame) -> list[tuple]:
    """Places in the order of captures that cut the index of ``pages`` into ranges of about equal size, from a
    sample in proportion to them."""
    ranges = -(-pages.count() // RANGE_CAPTURES)
    if ranges < 2:
        return []
    keys = pages.select(
        url_key(F.col("url")).alias("k"), F.coalesce("captured_at", F.lit(UNKNOWN_TIME)).alias("at"), F.coalesce("page_id", F.lit(-1)).alias("page_id")
    )
    sample = sorted(map(tuple, keys.orderBy(F.xxhash64("k", "at", "page_id")).limit(ranges * SAMPLES_PER_RANGE).collect()))
    return sample[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]


def capture_index(spark: SparkSession, path: str, limits: list[tuple]) -> DataFrame:
    """All captures of the archives below ``path`` in global order: sort by ``range`` and ``position``.

    ``limits`` are (URL key, time, page id), ascending; a capture without a page id comes before the others.
    """
    fields = pa.schema([(f.split()[0], pa.int64() if f.endswith("bigint") else pa.string()) for f in CAPTURE.split(", ")])
    entry = pa.struct(list(fields))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                captures = [_capture(*record) for record in parse_archive(content.as_py())]
                for c in captures:
                    c["url_key"] = surt(c["url"])
                captures.sort(key=_order)  # already in order, up to the encoding of characters
                pieces: dict[int, list] = {}
                for c in captures:
                    pieces.setdefault(bisect.bisect_right(limits, _order(c)), []).append(c)
                arrays = [pa.array(list(pieces), pa.int32()), pa.array(list(pieces.values()), pa.list_(entry))]
                yield pa.RecordBatch.from_arrays(arrays, ["range", "run"])

    def merged(table: pa.Table) -> pa.Table:
        order = list(merge_runs([run.as_py() for run in table.column("run")], _order))
        columns = [table.column("range").take(pa.array([0] * len(order))), pa.array(range(len(order)), pa.int64())]
        return pa.table([*columns, *[pa.array([c[f.name] for c in order], f.type) for f in fields]], ["range", "position", *fields.names])

    files = spark.read.format("binaryFile").load(path).select("content")
    cut = files.mapInArrow(runs, f"range int, run array<struct<{CAPTURE.replace(' ', ':').replace(',:', ',')}>>")
    return cut.groupBy("range").applyInArrow(merged, f"range int, position bigint, {CAPTURE}")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every row of ``pages`` and return what the archives' merged index says of each."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html", F.lit(UNKNOWN_TIME).alias("captured_at"))
    path = new_run_dir(spark, "archives")
    write_archives(pages, path)
    return capture_index(spark, path, key_limits(pages)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "range", "position"
    )
