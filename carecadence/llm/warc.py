"""WARC archives and a globally ordered index of their captures.

Pages are written as WARC records by Spark's text writer. Reading an archive gives its
captures as one run, sorted by URL key and time. The runs are dealt out by key range and
merged with a loser tree, so captures of a URL end up side by side in order of time.
"""

from __future__ import annotations

import hashlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecadence.llm.common import col

#: Records per archive, which bounds what one task holds when it reads an archive back.
RECORDS_PER_ARCHIVE = 5000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Pages without a capture time are stamped a second apart from here, by id.
CRAWL_START = 1_700_000_000
INDEX = ("url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
         "record_type string, refers_to long, archive string, offset long")


def payload_digest(payload: Column) -> Column:
    """Base32 SHA-1, as WARC headers have it."""
    sha = F.sha1(payload)
    # Ten hex digits are eight base-32 ones; conv() counts 0-9A-V where base32 has A-Z2-7.
    parts = [F.lpad(F.conv(F.substring(sha, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _line(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def records(pages: DataFrame, page_id: str = "page_id", url: str = "url", payload: str = "html",
            captured_at: str | None = None, least_bytes: int = 0) -> DataFrame:
    """One WARC record per page, as text without the blank lines that end a record.

    Of pages with equal payloads of at least ``least_bytes`` bytes the one with the smallest
    id holds the payload and the others revisit it. Null payloads are empty, null URLs are
    left blank. A page without an id never refers to another one, nor others to it.
    """
    stamp = (col(captured_at) if captured_at else
             F.timestamp_seconds(F.lit(CRAWL_START) + F.coalesce(F.pmod(col(page_id), F.lit(10 ** 9)), F.lit(0))))
    made = pages.select(
        col(page_id).cast("long").alias("page_id"),
        F.regexp_replace(F.coalesce(col(url), F.lit("")), r"[\x00-\x20]+", "").alias("url"),
        F.coalesce(col(payload), F.lit("")).alias("payload"), stamp.alias("at"))
    made = made.withColumn("digest", payload_digest(F.col("payload")))
    firsts = (made.where((F.octet_length("payload") >= least_bytes) & F.col("page_id").isNotNull())
                  .groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
                  .where("n > 1").select("digest", "first"))
    made = made.join(firsts, "digest", "left").withColumn("revisit", F.coalesce(
        (F.col("page_id") != F.col("first")) & (F.octet_length("payload") >= least_bytes), F.lit(False)))
    revisit, size = F.col("revisit"), F.octet_length("payload").cast("string")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    _line("Content-Length", size), F.lit("\r\n"))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    return made.select("page_id", F.concat(
        F.lit("WARC/1.1\r\n"), _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        _line("WARC-Date", F.date_format(F.to_utc_timestamp(F.coalesce("at", F.timestamp_seconds(F.lit(0))),
                                                            F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(_line("WARC-Profile", F.lit(PROFILE)),
                                 _line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">")))))
        .otherwise(F.lit("")),
        _line("Content-Type", F.lit("application/http; msgtype=response")),
        _line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block).alias("value"))


def write_archives(made: DataFrame, folder: str, per_archive: int = RECORDS_PER_ARCHIVE) -> None:
    """Write records as gzipped WARC files. Spark commits them, so lost tasks leave nothing behind."""
    (made.select("value").write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
         .option("maxRecordsPerFile", per_archive).text(folder))


def url_key(url: str) -> str:
    """Sortable form of a URL: host parts from the last to the first, then path and query."""
    try:
        parts = urlsplit(url)
        host, port = (parts.hostname or "").split("."), parts.port
    except ValueError:
        return url.lower()
    rest = (parts.path or "/") + ("?" + parts.query if parts.query else "")
    return (",".join(reversed(host)) + (f":{port}" if port else "") + ")" + rest).lower()


def parse_archive(data: bytes, archive: str) -> Iterator[tuple]:
    """The captures of an archive in file order, as tuples in the order of ``INDEX``.

    Digests of responses are computed from what the archive holds, not taken from headers.
    """
    at = 0
    while at < len(data):
        top = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:top].decode().split("\r\n")[1:])
        start, size = top + 4, int(head["Content-Length"])
        http, _, payload = data[start:start + size].partition(b"\r\n\r\n")
        length = int(http.rpartition(b"Content-Length: ")[2])
        digest, revisit = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"] == "revisit"
        if not revisit:
            digest = b32encode(hashlib.sha1(payload).digest()).decode()
            length = len(payload)
        ids = [head.get(name, "").removeprefix("<urn:page:").removesuffix(">") for name in ("WARC-Record-ID", "WARC-Refers-To")]
        page, refers = (int(i) if i else None for i in ids)
        yield (url_key(head["WARC-Target-URI"]), head["WARC-Date"], page, length, digest, head["WARC-Type"], refers, archive, at)
        at = start + size + 4


def _order(capture: tuple) -> tuple:
    """URL key, time, then id; captures without an id come first."""
    return capture[0], capture[1], capture[2] is not None, capture[2] or 0


def _batches(rows: Iterable[tuple], size: int = 10_000) -> Iterator[pa.RecordBatch]:
    kinds = {"string": pa.string(), "long": pa.int64()}
    fields = [f.split() for f in INDEX.split(", ")]
    schema = pa.schema([(name, kinds[kind]) for name, kind in fields])
    some: list[tuple] = []
    for row in rows:
        some.append(row)
        if len(some) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema=schema)
            some = []
    if some:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema=schema)


def capture_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Captures of all archives in ``folder``; those of one archive form a run in sorted order."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, name in zip(*batch.columns, strict=True):
                yield from _batches(sorted(parse_archive(data.as_py(), name.as_py()), key=_order))

    whole = spark.read.text(folder, wholetext=True).select(F.col("value").cast("binary"), F.col("_metadata.file_name").alias("archive"))
    return whole.mapInArrow(read, INDEX)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each capture costs one comparison per level."""
    k = len(runs)
    # Places in the tree: 0 holds the winner, the others the losers of their matches.
    tree, at = [-1] * max(k, 1), [0] * k
    heads = [(0, _order(run[0])) if run else (1,) for run in runs]

    def play(run: int) -> None:
        place = (run + k) // 2
        while place:
            rival = tree[place]
            if rival < 0 or run >= 0 and heads[rival] < heads[run]:
                tree[place], run = run, rival
            if run < 0:
                return
            place //= 2
        tree[0] = run

    for run in range(k):
        play(run)
    while k and heads[tree[0]][0] == 0:
        run = tree[0]
        yield runs[run][at[run]]
        at[run] += 1
        heads[run] = (0, _order(runs[run][at[run]])) if at[run] < len(runs[run]) else (1,)
        play(run)


def capture_histories(runs: DataFrame) -> DataFrame:
    """All captures ordered by URL key, time and id, over partitions as well as within them.

    Ranges are cut by all three, so a URL captured very often is spread over many tasks. A
    task receives a slice of each run, in the run's order, and merges the slices.
    """
    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                slices.setdefault(row[7], []).append(row)
        for run in slices.values():
            run.sort(key=_order)  # one pass over a slice that is in order; a retried fetch may not be
        yield from _batches(merge_runs(list(slices.values())))

    return runs.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(merged, INDEX)


def archive_pages(pages: DataFrame, folder: str, **options) -> DataFrame:
    """Write ``pages`` as archives below ``folder``, read them back and return their capture histories."""
    spark = pages.sparkSession
    write_archives(records(pages, **options), f"{folder}/archives")
    capture_runs(spark, f"{folder}/archives").write.parquet(f"{folder}/runs")
    return capture_histories(spark.read.schema(INDEX).parquet(f"{folder}/runs"))
