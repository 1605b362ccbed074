"""Web archives (WARC 1.1) and a globally ordered index of what they hold.

Captures are written as gzipped archive files, a payload once: of captures with
equal payloads one is a response, the others are revisits that refer to it.
Reading an archive gives a run of index entries, sorted by URL key and time.
The runs of all archives are cut at common boundaries, and each range of keys
merges its pieces of the runs with a loser tree, so the whole index is in order
and the captures of a URL follow each other, though no task sees more than one
range.  Boundaries take in time and record, so a URL with very many captures is
spread over several ranges.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnkit.llm.corpus import stage
from learnkit.llm.loser_tree import front_code, front_decode, merge_runs
from learnkit.session import work_dir

RECORDS_PER_FILE = 10_000
RANGE_CAPTURES = 50_000
SAMPLED_KEYS = 100_000
_END = "\r\n\r\n"
_CAPTURE = "record_id string, url string, captured string, record_type string, refers_to string, payload_bytes long, payload_digest string"
_ARROW_CAPTURE = [("record_id", pa.string()), ("url", pa.string()), ("captured", pa.string()), ("record_type", pa.string()),
                  ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
_ARROW_RUN = pa.schema([("range", pa.int32()), ("run", pa.string()), ("shared", pa.list_(pa.int32())), ("rest", pa.binary()),
                        ("lengths", pa.list_(pa.int32())), ("captures", pa.list_(pa.struct(_ARROW_CAPTURE)))])
_RUN = f"range int, run string, shared array<int>, rest binary, lengths array<int>, captures array<struct<{_CAPTURE.replace(' string', ':string').replace(' long', ':long')}>>"


def sha1_base32(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a string's UTF-8 bytes."""
    hexed = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(hexed, i, 10), 16, 32), 8, "0") for i in range(1, 41, 10)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_revisits(pages: DataFrame, record: str, payload: str, least_bytes: int = 0) -> DataFrame:
    """Add ``payload`` (null as empty), its size and digest, and ``refers_to`` where another record holds it.

    The record with the largest id of those with equal payloads of at least
    ``least_bytes`` is the one referred to.  Rows that repeat its id hold the
    payload too, and so do rows without an id if no equal payload has one.
    """
    text = F.coalesce(F.col(payload).cast("string"), F.lit(""))
    full = pages.select(F.col(record).alias("record"), "url", "captured", text.alias("payload"))
    full = full.withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": sha1_base32(F.col("payload"))})
    holders = full.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(F.max("record").alias("holder"))
    return full.join(holders, "payload_digest", "left").withColumn(
        "refers_to", F.when(~F.col("record").eqNullSafe(F.col("holder")), F.col("holder"))).drop("holder")


def write_archives(captures: DataFrame, path: str, per_file: int = RECORDS_PER_FILE) -> None:
    """Write the rows of ``with_revisits`` as gzipped archive files below ``path``."""

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(name + ": "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit("\r\n")), F.lit(""))

    named = lambda c: F.concat(F.lit("<urn:capture:"), c.cast("string"), F.lit(">"))
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("payload_bytes").cast("string"), F.lit(_END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"), F.lit("\r\n"),
        line("WARC-Record-ID", named(F.col("record"))), line("WARC-Target-URI", F.col("url")), line("WARC-Date", F.col("captured")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))), line("WARC-Refers-To", named(F.col("refers_to"))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n").otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("block").cast("string"), F.lit("\r\n\r\n"), F.col("block"),
    )
    # The line separator is the blank lines that end every record.
    captures.withColumn("block", block).select(record).write.options(
        lineSep=_END, compression="gzip", maxRecordsPerFile=per_file).text(path)


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of a gzipped archive."""
    data, at = zlib.decompress(content, 47) if content else b"", 0
    while (start := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", start)
        lines = data[start:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = dict(line.split(": ", 1) for line in lines)
        at = end + 4 + int(headers["Content-Length"])
        yield headers, data[end + 4:at]
        at += 4


def url_key(url: str | None) -> str:
    """The URL with its host reversed, without scheme, leading www, port 80 or 443, and fragment."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host, port = re.sub(r"^www\d*\.", "", parts.hostname or ""), parts.port
    except ValueError:
        return (url or "").lower()
    return ",".join(reversed(host.split("."))) + (f":{port}" if port not in (None, 80, 443) else "") + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def _capture(headers: dict[str, str], block: bytes) -> dict:
    """Index entry of a record; a response's payload is measured, not taken from its headers."""
    http, _, payload = block.partition(b"\r\n\r\n")
    size, digest = int(http.rpartition(b"Content-Length: ")[2].split(b"\r\n")[0]), headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if headers["WARC-Type"] == "response":
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    bare = lambda name: headers[name][len("<urn:capture:"):-1] if name in headers else None
    return {
        "record_id": bare("WARC-Record-ID"), "url": headers.get("WARC-Target-URI"), "captured": headers.get("WARC-Date"),
        "record_type": headers["WARC-Type"], "refers_to": bare("WARC-Refers-To"), "payload_bytes": size, "payload_digest": digest,
    }


def sort_key(capture: dict) -> bytes:
    parts = (url_key(capture["url"]), capture["captured"] or "", (capture["record_id"] or "").zfill(20))
    return "\0".join(parts).encode("utf-8", "replace")


def _run(number: int, name: str, keys: list[bytes], captures: list[dict]) -> dict:
    shared, rest, lengths = front_code(keys)
    return {"range": number, "run": name, "shared": shared, "rest": rest, "lengths": lengths, "captures": captures}


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """One sorted, front-coded run of index entries per archive file."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                entries = sorted(((sort_key(c), c) for c in (_capture(*r) for r in parse_archive(content.as_py()))), key=lambda e: e[0])
                yield pa.RecordBatch.from_pylist([_run(0, name, [k for k, _ in entries], [c for _, c in entries])], _ARROW_RUN)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    return files.mapInArrow(read, _RUN)


def merge_index(runs: DataFrame, per_range: int = RANGE_CAPTURES) -> DataFrame:
    """All captures in order of URL key, time and record: (``range``, ``position``) counts them up."""
    total = runs.select(F.coalesce(F.sum(F.size("captures")), F.lit(0))).first()[0]
    ranges = 1 + total // per_range
    every = max(1, total // min(SAMPLED_KEYS, 50 * ranges))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.to_pylist():
                keys = [k for k, _ in front_decode(run["shared"], run["rest"], run["lengths"])]
                yield pa.RecordBatch.from_arrays([pa.array(keys[every // 2::every], pa.binary())], names=["key"])

    heads = runs.select("shared", "rest", "lengths")
    keys = sorted(bytes(r[0]) for r in heads.mapInArrow(sample, "key binary").collect()) if ranges > 1 else []
    bounds = [keys[len(keys) * i // ranges] for i in range(1, ranges)] if keys else []

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.to_pylist():
                keys = [k for k, _ in front_decode(run["shared"], run["rest"], run["lengths"])]
                first = 0
                for number in range(len(bounds) + 1):
                    end = bisect_right(keys, bounds[number], first) if number < len(bounds) else len(keys)
                    if end > first:
                        yield pa.RecordBatch.from_pylist([_run(number, run["run"], keys[first:end], run["captures"][first:end])], _ARROW_RUN)
                    first = end

    def merge(pieces: pa.Table) -> pa.Table:
        parts = sorted(pieces.to_pylist(), key=lambda p: p["run"])
        sources = [((k, n, c) for (k, n), c in zip(front_decode(p["shared"], p["rest"], p["lengths"]), p["captures"])) for p in parts]
        rows = [
            {"range": parts[0]["range"], "position": i, "url_key": key.split(b"\0")[0].decode("utf-8", "replace"), **capture}
            for i, (key, _, capture) in enumerate(merge_runs(sources))
        ]
        return pa.Table.from_pylist(rows, pa.schema([("range", pa.int32()), ("position", pa.int64()), ("url_key", pa.string()), *_ARROW_CAPTURE]))

    return runs.mapInArrow(cut, _RUN).groupBy("range").applyInArrow(merge, f"range int, position long, url_key string, {_CAPTURE}")


def archive_and_index(
    pages: DataFrame, record: str = "page_id", payload: str = "html", path: str | None = None, least_bytes: int = 0,
) -> DataFrame:
    """Write pages as archives below ``path`` (by default in the shared checkpoint folder), read them back and index them.

    ``pages`` needs ``url`` and ``captured`` (a WARC date as text) besides the
    named columns; others play no part.  Null payloads are empty ones, null URLs
    come first, and every row, repeated ones too, has one capture in the result.
    """
    spark = pages.sparkSession
    path = path or work_dir(spark, "archives")
    write_archives(with_revisits(pages, record, payload, least_bytes), path)
    return merge_index(stage(read_runs(spark, path), "index_runs"))
