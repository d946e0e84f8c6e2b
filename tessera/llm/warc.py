"""WARC archives with payload deduplication and a merged capture index.

Tasks write pages as gzip-compressed WARC records. Of equal payloads one is kept
as a response; the others are revisits that refer to it. Reading an archive back
gives a run of index lines sorted by URL key and time. Runs are cut at sampled
splitters, and each range merges its parts of all runs with a loser tree: together
they form one index of capture histories in global order.
"""

from __future__ import annotations

import gzip
import hashlib
import json
from bisect import bisect_left
from collections.abc import Iterator
from itertools import islice
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.files import read_file, write_file
from tessera.session import materialize, scratch_path
from tessera.sources.tables import read_table

#: Payloads below this size are stored each time.
LEAST_SHARED_BYTES = 100
#: Uncompressed bytes after which an archive is closed.
ARCHIVE_BYTES = 16_000_000
#: Index lines that one range holds, about; larger indexes than ``MAX_RANGES`` such ranges get longer ones.
RANGE_LINES, MAX_RANGES = 20_000, 4096
#: Index lines sampled for each range to choose the splitters.
SAMPLED_LINES = 20
#: Merged index lines sent on at once.
LINES_OUT = 5000
#: Time of captures whose table has none.
CRAWL_TIME = "2026-01-01T00:00:00Z"
ENTRY = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "archive", "record_offset", "record_bytes"]
ENTRY_DDL = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
             "archive string, record_offset long, record_bytes long")


def url_key(url: str | None) -> str:
    """Sortable form of a URL: host labels reversed, then path and query, in lower
    case and without white space. ``-`` stands for a missing or unreadable URL."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
        port = f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:
        return "-"
    path = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return "".join(f"{host}{port}){path}".lower().split()) if host else "-"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, time: str) -> bytes:
    """One record: a response with its payload, or a revisit with the headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
               f"WARC-Target-URI: {' '.join((url or '-').split())}", f"WARC-Date: {time}",
               f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}"]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)


def _page(urn: str | None) -> int | None:
    value = (urn or "None").rpartition(":")[2].rstrip(">")
    return None if value == "None" else int(value)


def read_archive(data: bytes, name: str, lengths: list[int]) -> Iterator[str]:
    """Index lines of an archive's records: URL key, time and a JSON entry. A
    payload that doesn't match its digest raises ``ValueError``."""
    offset = 0
    for length in lengths:
        head, _, block = gzip.decompress(data[offset:offset + length]).partition(b"\r\n\r\n")
        warc = _fields(head)
        block = block[:int(warc["Content-Length"])]
        http, _, payload = block.partition(b"\r\n\r\n")
        size, digest = int(_fields(http)["Content-Length"]), warc["WARC-Payload-Digest"].removeprefix("sha256:")
        if warc["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
            raise ValueError(f"{name}: damaged record at {offset}")
        entry = [_page(warc["WARC-Record-ID"]), size, digest, warc["WARC-Type"], _page(warc.get("WARC-Refers-To")), name, offset, length]
        yield f"{url_key(warc['WARC-Target-URI'])} {warc['WARC-Date']} {json.dumps(dict(zip(ENTRY, entry)))}"
        offset += length


def merge_runs(runs: list[list[str]]) -> Iterator[str]:
    """Merge sorted runs with a loser tree: each inner node keeps the loser of its
    match, so the next line costs one comparison for each level."""
    k = len(runs)
    heads = [iter(run) for run in runs]
    # An exhausted run loses against every line; run numbers settle ties.
    current = [(0, line, i) if (line := next(h, None)) is not None else (1, "", i) for i, h in enumerate(heads)]
    losers: list[int] = [-1] * k

    def climb(i: int) -> int:
        node = (i + k) // 2
        while node:
            if losers[node] < 0:  # the tree is being filled: wait here for the opponent
                losers[node] = i
                return -1
            if current[losers[node]] < current[i]:
                losers[node], i = i, losers[node]
            node //= 2
        return i

    winner = -1
    for i in range(k):
        winner = max(winner, climb(i))
    while k and not current[winner][0]:
        yield current[winner][1]
        line = next(heads[winner], None)
        current[winner] = (0, line, winner) if line is not None else (1, "", winner)
        winner = climb(winner)


def revisits(pages: DataFrame) -> DataFrame:
    """Rows (id, refers_to) for pages whose payload a page with a smaller id has."""
    body = F.coalesce("html", F.lit(""))
    large = materialize(pages.filter(F.col("page_id").isNotNull() & (F.octet_length(body) >= LEAST_SHARED_BYTES))
                        .select(F.col("page_id").alias("id"), F.sha2(body.cast("binary"), 256).alias("digest")), "payload-digests")
    shared = large.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return large.join(shared, "digest").filter(F.col("id") != F.col("refers_to")).select("id", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, time: str = CRAWL_TIME) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives under ``folder``; returns
    their names and record lengths. A null html has an empty payload; a page
    without an id is always a response. An empty table writes no archive."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, done, members, size = TaskContext.get().partitionId(), [], [], 0

        def close() -> None:
            nonlocal members, size
            name = f"pages-{part:06d}-{len(done):06d}.warc.gz"
            write_file(f"{folder}/{name}", b"".join(members))
            done.append({"name": name, "lengths": list(map(len, members))})
            members, size = [], 0

        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch.column(i) for i in range(4))):
                raw = record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py(), time)
                members.append(gzip.compress(raw, 6, mtime=0))
                size += len(raw)
                if size >= ARCHIVE_BYTES:
                    close()
        if members:
            close()
        yield pa.RecordBatch.from_pylist(done, pa.schema([("name", pa.string()), ("lengths", pa.list_(pa.int64()))]))

    rows = (pages.select(F.col("page_id").cast("long"), "url", "html")
            .join(revisits(pages), F.col("page_id") == F.col("id"), "left").select("page_id", "url", "html", "refers_to"))
    return materialize(rows.mapInArrow(write, "name string, lengths array<long>"), "archive-list")


def index_splitters(runs: DataFrame, range_lines: int = RANGE_LINES, max_ranges: int = MAX_RANGES) -> list[str]:
    """Lines that cut the index of all ``runs`` (lines) into ranges of about equal
    length. They come from a sample by hash, about ``SAMPLED_LINES`` for each range,
    whatever the number of runs, tasks or lines."""
    total = runs.agg(F.coalesce(F.sum(F.size("lines")), F.lit(0))).first()[0]
    ranges = min(max_ranges, max(1, total // range_lines))
    if ranges == 1:
        return []
    steps = 1 << 40
    drawn = F.pmod(F.xxhash64("line"), F.lit(steps)) < steps * SAMPLED_LINES * ranges // total
    sample = sorted(r[0] for r in runs.select(F.explode("lines").alias("line")).filter(drawn).collect())
    return [sample[i * len(sample) // ranges] for i in range(1, ranges)] if sample else []


def merged_index(archives: DataFrame, folder: str) -> DataFrame:
    """Read the archives back and merge their index runs: ``ENTRY`` columns with
    url_key, captured_at, and the place in the global order (index_part, index_row)."""
    spark = archives.sparkSession
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, lengths in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                lines = sorted(read_archive(read_file(f"{folder}/{name}"), name, lengths))
                yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([lines], pa.list_(pa.string()))], ["run", "lines"])

    found = materialize(archives.repartition(spread, "name").mapInArrow(runs, "run string, lines array<string>"), "index-runs")
    splitters = index_splitters(found)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = None, []
        for batch in batches:
            for at, lines in zip(batch.column(0).to_pylist(), batch.column(1)):
                if at != part and held:
                    yield from ordered(part, held)
                    held = []
                part = at
                held.append(lines.as_py())
        if held:
            yield from ordered(part, held)

    def ordered(part: int, parts: list[list[str]]) -> Iterator[pa.RecordBatch]:
        merged = enumerate(merge_runs(parts))
        while some := list(islice(merged, LINES_OUT)):
            rows = []
            for i, line in some:
                key, time, entry = line.split(" ", 2)
                rows.append(json.loads(entry) | {"url_key": key, "captured_at": time, "index_part": part, "index_row": i})
            yield pa.RecordBatch.from_pylist(rows, schema)

    text, number = pa.string(), pa.int64()
    kinds = [number, number, text, text, number, text, number, number, text, text, pa.int32(), number]
    schema = pa.schema(list(zip([*ENTRY, "url_key", "captured_at", "index_part", "index_row"], kinds)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, lines in zip(batch.column(0).to_pylist(), batch.column(1)):
                lines = lines.as_py()
                at = [0, *(bisect_left(lines, s) for s in splitters), len(lines)]
                yield pa.RecordBatch.from_pylist(
                    [{"part": i, "run": run, "lines": lines[a:b]} for i, (a, b) in enumerate(zip(at, at[1:])) if a < b],
                    pa.schema([("part", pa.int32()), ("run", text), ("lines", pa.list_(text))]))

    return (found.mapInArrow(cut, "part int, run string, lines array<string>").repartition(spread, "part").sortWithinPartitions("part", "run")
            .select("part", "lines")
            .mapInArrow(merge, ENTRY_DDL + ", url_key string, captured_at string, index_part int, index_row long"))


def archive_pages(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Archive every page and list the records as read back, in capture-history order."""
    folder = folder or scratch_path(spark, "archives")
    return merged_index(write_archives(read_table(spark, data_dir, "pages"), folder), folder)
