"""Web archive files, and one capture index over all of them.

Every task writes the pages it holds to one archive: records of the WARC format,
each compressed as a gzip member of its own, so that a reader can start at any
record. Reading an archive back gives its index entries in the order of URL key
and time, a sorted run per file. The runs are written out and then merged: Spark
deals the key space to tasks by range, and each task merges the pieces of all
runs that fall into its range with a tree of losers.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator, Sequence
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import gather

#: Payloads below this many bytes are stored again each time.
LEAST_REVISIT_BYTES = 100
_FEED = 1 << 16
#: Bytes of records that are written together, and how many such pieces a file holds.
PIECE_BYTES, FILE_PIECES = 1 << 22, 32

INDEX = (
    "url_key string, captured_at string, page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, file string, offset long, length long"
)
_ORDER = ["url_key", "captured_at", "page_id"]


def url_key(url: str) -> str:
    """The URL with its host reversed, without scheme, leading ``www``, default port and
    fragment, in lower case: pages of a site sort together. An odd URL is its own key."""
    try:
        parts = urlsplit(url.lower())
        host = (parts.hostname or "").removeprefix("www.")
        port = f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:
        return url.lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path.rstrip('/') or '/'}{query}"


def _record(page: int | None, url: str, time: str, payload: bytes, digest: str, first: int | None) -> bytes:
    """One compressed record; with ``first`` it has no payload and refers to that page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    head = [
        "WARC/1.0",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
        f"WARC-Date: {time}",
        f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~|')}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if first is not None:
        head += [
            f"WARC-Refers-To: <urn:page:{first}>",
            "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest",
        ]
    raw = "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    member = _gzip(raw)
    # Spark ends each row with a zero byte. A gzip member ends with one unless its
    # content is very long; then an empty member follows, which always does.
    return member if member[-1] == 0 else member + _gzip(b"")


def _gzip(raw: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(raw) + packer.flush()


def write_archives(
    pages: DataFrame, folder: str, captured_at: str = "timestamp'1970-01-01'",
    piece_bytes: int = PIECE_BYTES, file_pieces: int = FILE_PIECES,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to ``folder``.

    ``captured_at`` is a SQL expression for the time of capture. Among payloads
    that are equal and have at least ``LEAST_REVISIT_BYTES`` bytes, the one with
    the smallest ``page_id`` is written in full and the others refer to it.
    Repeats of that page are written in full as well, as are rows without a
    ``page_id``. A NULL ``html`` is an empty payload, a NULL ``url`` an empty URL.
    A file ends after ``file_pieces`` pieces, each of which ends once it holds
    ``piece_bytes``; that keeps files small enough to be read as one value.
    """
    rows = pages.select(
        "page_id",
        F.coalesce("url", F.lit("")).alias("url"),
        F.date_format(F.expr(captured_at), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("time"),
        F.coalesce("html", F.lit("")).alias("html"),
    ).withColumn("digest", F.sha2("html", 256))
    long_enough = F.octet_length("html") >= LEAST_REVISIT_BYTES
    firsts = rows.where(long_enough).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    firsts = firsts.where("n > 1 and first is not null").drop("n")
    marked = rows.join(firsts, "digest", "left").withColumn("first", F.when(F.col("page_id") > F.col("first"), F.col("first")))

    def run(batches):
        held, size = [], 0

        def piece():
            return pa.RecordBatch.from_pydict({"raw": pa.array([b"".join(held)[:-1]], pa.binary())})

        for batch in batches:
            for row in batch.to_pylist():
                payload = row["html"].encode()
                held.append(_record(row["page_id"], row["url"], row["time"], payload, row["digest"], row["first"]))
                size += len(held[-1])
                if size >= piece_bytes:
                    yield piece()
                    held, size = [], 0
        if held:
            yield piece()

    raw = marked.mapInArrow(run, "raw binary").select(F.col("raw").cast("string"))
    raw.write.option("lineSep", "\0").option("maxRecordsPerFile", file_pieces).text(folder)


def _members(content: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Offset, compressed length and content of each gzip member that is not empty."""
    view, at = memoryview(content), 0
    while at < len(view):
        reader, parts, start = zlib.decompressobj(31), [], at
        while not reader.eof:
            parts.append(reader.decompress(view[at : at + _FEED]))
            at = min(at + _FEED, len(view))
        at -= len(reader.unused_data)
        if any(parts):
            yield start, at - start, b"".join(parts)


def _number(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def _entry(file: str, offset: int, length: int, record: bytes) -> tuple:
    """The index entry of a record, in the order of ``INDEX``."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha256:")
    size = int(http.rpartition(b"Content-Length: ")[2])
    if kind == "response":
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    url = fields["WARC-Target-URI"]
    return (
        url_key(url), fields["WARC-Date"], _number(fields["WARC-Record-ID"]), url, kind,
        _number(fields.get("WARC-Refers-To")), size, digest, file, offset, length,
    )


def _key(entry: Sequence) -> tuple:
    page = entry[2]
    return entry[0], entry[1], page is not None, page or 0


def index_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The index entries of the archives in ``folder``, sorted within each file."""
    names = [c.split()[0] for c in INDEX.split(", ")]

    def run(batches):
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                entries = sorted((_entry(file, *m) for m in _members(content.as_buffer())), key=_key)
                if entries:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, e)) for e in entries], schema)

    kinds = {"string": pa.string(), "long": pa.int64()}
    schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in INDEX.split(", ")])
    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(run, INDEX)


def merge_runs(keys: list[tuple], runs: list[tuple[int, int]]) -> list[int]:
    """The positions of ``keys`` in ascending order, given the ranges that are sorted.

    A tree of losers: each inner node keeps the run that lost there, so the next
    smallest key costs one comparison per level. Equal keys keep the order of the runs.
    """
    count = len(runs)
    at = [start for start, _ in runs]
    ends = [end for _, end in runs]

    def beats(a: int, b: int) -> bool:
        if a < 0 or b < 0:  # a place that no run has reached yet wins, to be filled first
            return a < b
        if at[a] == ends[a] or at[b] == ends[b]:
            return at[b] == ends[b] and (at[a] < ends[a] or a < b)
        return (keys[at[a]], a) < (keys[at[b]], b)

    losers = [-1] * count

    def climb(winner: int) -> int:
        node = (winner + count) // 2
        while node:
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
        return winner

    winner = -1
    for run in range(count):
        winner = climb(run)
    merged = []
    while count and at[winner] < ends[winner]:
        merged.append(at[winner])
        at[winner] += 1
        winner = climb(winner)
    return merged


def merged_index(runs: DataFrame) -> DataFrame:
    """All entries of sorted ``runs`` in the order of URL key, time and page.

    Partitions follow each other in that order, and so do the rows in each.
    """

    def run(batches):
        table = gather(batches)
        if table is not None:
            keys = list(map(_key, zip(*(table[c].to_pylist() for c in _ORDER))))
            cuts = [0, *(i for i in range(1, len(keys)) if keys[i] < keys[i - 1]), len(keys)]
            yield from table.take(merge_runs(keys, list(zip(cuts, cuts[1:])))).combine_chunks().to_batches()

    return runs.repartitionByRange(*_ORDER).mapInArrow(run, runs.schema)


def capture_index(spark: SparkSession, archives: str, runs: str) -> DataFrame:
    """Index the archives in one folder by way of sorted runs written to another."""
    index_runs(spark, archives).write.parquet(runs)
    return merged_index(spark.read.parquet(runs))
