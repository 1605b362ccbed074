"""Removal of passages that occur more than once, by a distributed suffix sort.

A byte goes if some string of ``width`` bytes that covers it also starts
anywhere else.  Sorting every suffix of a corpus is out of reach, and needless:

* Anchors.  In any half ``width`` of text one place is marked by its content
  alone, so two equal strings are marked at the same place.  Only suffixes that
  start at an anchor are of interest, about one in a hundred.
* Distinguishing hashes.  Anchors followed by a string that occurs once in the
  corpus are dropped, and those whose whole surroundings occur twice are
  repeated for certain.  What is left are the edges of repeated passages.
* Suffix sort.  Every task sorts the suffixes at its edges and sends them
  front-coded to the range of the alphabet they fall in.  There, loser trees
  merge the runs without comparing known prefixes again; neighbours that share
  a long prefix form a group, and each member's longest repeated extent follows
  from comparing the strings around the anchor within the group.

Strings that start crowds of different surroundings (an opening line of a third
of all documents, say) are compared window by window through a shuffle instead,
so no group has to fit into one task.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnkit.llm.corpus import stage
from learnkit.llm.loser_tree import front_code, front_decode, merge_runs
from learnkit.llm.word_hashes import powers

WIDTH = 400
GRAM = 16
PLACE_BITS = 28
CROWD = 20_000
RANGE_SUFFIXES = 40_000
SAMPLED_SUFFIXES = 50_000
_RUN = "range int, shared array<int>, rest binary, lengths array<int>, before array<binary>, core array<long>, around array<long>"
_ARROW_RUN = pa.schema([
    ("range", pa.int32()), ("shared", pa.list_(pa.int32())), ("rest", pa.binary()), ("lengths", pa.list_(pa.int32())),
    ("before", pa.list_(pa.binary())), ("core", pa.list_(pa.int64())), ("around", pa.list_(pa.int64())),
])


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x9FB21C651E98DF25)
    return h ^ (h >> np.uint64(28))


class HashedText:
    """Hashes of any substring of a text, from running sums."""

    def __init__(self, text: bytes):
        self.size = len(text)
        up, self.down = powers(self.size + 1)
        self.sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum((np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)) * up[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self.down[start])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` values in a row."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, 1).ravel()
    return np.minimum(ahead[:n - width + 1], behind[width - 1:n])


def anchors(hashed: HashedText, width: int) -> np.ndarray:
    """One place, chosen by content, in the first half of every string of ``width`` bytes."""
    half, n = width // 2, hashed.size
    if n < width:
        return np.zeros(0, np.int64)
    start = np.arange(n - width + half)
    key = (hashed.of(start, start + GRAM) >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | start.astype(np.uint64)
    return np.unique(sliding_minimum(key, half) & np.uint64(2**PLACE_BITS - 1)).astype(np.int64)


def mark(docs: DataFrame, width: int) -> DataFrame:
    """Anchors of all texts: document, place, and hashes of the string after it and of all around it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = width // 2
        for batch in batches:
            parts = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                hashed = HashedText(text.as_py() or b"")
                at = anchors(hashed, width)
                if len(at):
                    first, last = np.maximum(at - half + 1, 0), np.minimum(at + width, hashed.size)
                    core = hashed.of(at, at + width - half + 1)
                    around = _mix(hashed.of(first, last) + (at - first).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
                    parts.append((np.full(len(at), key, np.int64), at, core.view(np.int64), around.view(np.int64)))
            columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "at", "core", "around"])

    return docs.mapInArrow(run, "key long, at long, core long, around long")


def extents(before: list[bytes], after: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """How far the repeated strings around each anchor reach back and ahead (0 and 0 if there is none).

    ``before`` and ``after`` are the bytes on both sides of each anchor.  Strings
    of ``width`` bytes are compared at every place they may take around it.
    """
    half, n = width // 2, len(before)
    grid = np.zeros((n, half - 1 + width), np.uint64)
    for row, b, a in zip(grid, before, after):
        row[half - 1 - len(b):half - 1] = np.frombuffer(b, np.uint8)
        row[half - 1:half - 1 + len(a)] = np.frombuffer(a, np.uint8)
    sums = np.zeros((n, grid.shape[1] + 1), np.uint64)
    np.cumsum((grid + np.uint64(1)) * powers(grid.shape[1])[0], 1, out=sums[:, 1:])
    back, ahead = np.zeros(n, np.int64), np.zeros(n, np.int64)
    has_before, has_after = np.array([len(b) for b in before]), np.array([len(a) for a in after])
    for shift in range(half):
        own = np.flatnonzero((has_before >= shift) & (has_after >= width - shift))
        start = half - 1 - shift
        value = sums[own, start + width] - sums[own, start]
        _, same, count = np.unique(value, return_inverse=True, return_counts=True)
        own = own[count[same] > 1]
        back[own] = shift
        ahead[own] = np.where(ahead[own] == 0, width - shift, ahead[own])
    return back, ahead


def _edge_runs(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The suffixes at wanted anchors, as one sorted, front-coded run per batch."""
    half = width // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, places in zip(batch.column(0), batch.column(1).to_pylist()):
                text = text.as_py()
                found += [(text[p["at"]:p["at"] + width], text[max(0, p["at"] - half + 1):p["at"]], p["core"], p["around"]) for p in places]
            if found:
                found.sort(key=lambda f: f[0])
                after, before, core, around = zip(*found)
                shared, rest, lengths = front_code(list(after))
                yield pa.RecordBatch.from_pylist([{
                    "range": 0, "shared": shared, "rest": rest, "lengths": lengths, "before": before, "core": core, "around": around}], _ARROW_RUN)

    places = wanted.groupBy("key").agg(F.collect_list(F.struct("at", "core", "around")).alias("places"))  # bounded by the text
    return docs.join(places, "key").select("text", "places").mapInArrow(run, _RUN)


def _sort_edges(runs: DataFrame, width: int) -> DataFrame:
    """Merge the runs by ranges of the alphabet and find each anchor's repeated extent."""
    core_size = width - width // 2 + 1
    total = runs.select(F.coalesce(F.sum(F.size("core")), F.lit(0))).first()[0]
    ranges = 1 + total // RANGE_SUFFIXES
    every = max(1, total // min(SAMPLED_SUFFIXES, 50 * ranges))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.to_pylist():
                heads = [s[:core_size] for s, _ in front_decode(run["shared"], run["rest"], run["lengths"])]
                yield pa.RecordBatch.from_arrays([pa.array(heads[every // 2::every], pa.binary())], names=["head"])

    heads = sorted(bytes(r[0]) for r in runs.select("shared", "rest", "lengths").mapInArrow(sample, "head binary").collect()) if ranges > 1 else []
    bounds = [heads[len(heads) * i // ranges] for i in range(1, ranges)] if heads else []

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.to_pylist():
                suffixes = [s for s, _ in front_decode(run["shared"], run["rest"], run["lengths"])]
                starts, first = [s[:core_size] for s in suffixes], 0
                for number in range(len(bounds) + 1):
                    end = bisect_right(starts, bounds[number], first) if number < len(bounds) else len(starts)
                    if end > first:
                        shared, rest, lengths = front_code(suffixes[first:end])
                        yield pa.RecordBatch.from_pylist([{
                            "range": number, "shared": shared, "rest": rest, "lengths": lengths,
                            **{c: run[c][first:end] for c in ("before", "core", "around")}}], _ARROW_RUN)
                    first = end

    def merge(pieces: pa.Table) -> pa.Table:
        parts = pieces.to_pylist()
        sources = [
            ((s, n, v) for (s, n), v in zip(front_decode(p["shared"], p["rest"], p["lengths"]), zip(p["before"], p["core"], p["around"])))
            for p in parts
        ]
        out, held = [], []

        def settle() -> None:
            if len(held) > 1:
                back, ahead = extents([v[0] for _, v in held], [s for s, _ in held], width)
                out.extend((v[1], v[2], b, a) for (_, v), b, a in zip(held, back.tolist(), ahead.tolist()) if a)
            held.clear()

        for suffix, shared, value in merge_runs(sources):
            if shared < core_size and len(held) > 4000:  # whole groups only
                settle()
            held.append((suffix, value))
        settle()
        columns = list(zip(*out)) or [()] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["core", "around", "back", "ahead"])

    return runs.mapInArrow(cut, _RUN).groupBy("range").applyInArrow(merge, "core long, around long, back long, ahead long")


def _crowded_edges(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The same extents for anchors of crowded groups: every string around them is counted in a shuffle."""
    half = width // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, places in zip(batch.column(0), batch.column(1).to_pylist()):
                hashed = HashedText(text.as_py())
                for p in places:
                    start = np.arange(max(0, p["at"] - half + 1), min(p["at"], hashed.size - width) + 1)
                    same = lambda v: pa.array(np.full(len(start), v, np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashed.of(start, start + width).view(np.int64)), pa.array(p["at"] - start), same(p["core"]), same(p["around"])],
                        names=["string", "shift", "core", "around"])

    places = wanted.groupBy("key").agg(F.collect_list(F.struct("at", "core", "around")).alias("places"))
    strings = docs.join(places, "key").select("text", "places").mapInArrow(run, "string long, shift long, core long, around long")
    strings = stage(strings, "crowded_strings")
    # One string may be near two anchors of its text; only strings at the same distance count as two.
    twice = strings.groupBy("string", "shift").agg(F.min("around").alias("x"), F.max("around").alias("y")).where("x != y").select("string", "shift")
    return strings.join(twice, ["string", "shift"]).groupBy("core", "around").agg(
        F.max("shift").alias("back"), (F.lit(width) - F.min("shift")).alias("ahead"))


def repeated_spans(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per ``key`` the ``spans`` (start, end; may overlap) that repeated strings cover.

    ``docs`` needs a long ``key`` that only equal texts share, and ``text`` in bytes.
    """
    half = width // 2
    marked = stage(mark(docs, width), "anchors")
    shared = marked.groupBy("core").agg(
        F.count("*").alias("n"), F.min("around").alias("x"), F.max("around").alias("y")).where("n > 1").select("core", (F.col("x") != F.col("y")).alias("varied"))
    repeated = stage(marked.join(shared, "core"), "repeated_anchors")
    kinds = repeated.groupBy("core", "around").agg(F.count("*").alias("n"), F.first("varied").alias("varied"), F.min(F.struct("key", "at")).alias("one"))
    kinds = stage(kinds, "anchor_kinds")
    varied = kinds.where("varied").select("core", "around", "one.key", "one.at")
    crowds = stage(varied.groupBy("core").count().where(F.col("count") > CROWD).select("core"), "anchor_crowds")
    found = _sort_edges(stage(_edge_runs(docs, varied.join(crowds, "core", "left_anti"), width), "suffix_runs"), width)
    if crowds.head(1):
        found = found.unionByName(_crowded_edges(docs, varied.join(crowds, "core", "left_semi"), width))
    # Surroundings that occur twice are repeated as a whole; `span` cuts them at the ends of the text.
    whole = kinds.where("n > 1").select("core", "around", F.lit(half - 1).cast("long").alias("back"), F.lit(width).cast("long").alias("ahead"))
    reach = whole.unionByName(found).groupBy("core", "around").agg(F.max("back").alias("back"), F.max("ahead").alias("ahead"))
    span = F.struct(F.greatest(F.col("at") - F.col("back"), F.lit(0)).alias("start"), (F.col("at") + F.col("ahead")).alias("end"))
    return repeated.join(reach, ["core", "around"]).groupBy("key").agg(F.collect_set(span).alias("spans"))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WIDTH, keep_text: bool = False) -> DataFrame:
    """Whole texts without their repeated passages: one row per document row.

    Gives ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed),
    ``kept_sha256`` and, if asked, the ``kept`` bytes.  Texts are taken as UTF-8,
    null ones as empty.  Texts shorter than ``width`` stay whole; of equal longer
    texts, repeated rows included, nothing stays.
    """
    read = docs.select(F.col(key).alias("name"), F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("text"))
    read = read.withColumn("key", F.xxhash64("name", "text"))
    spans = repeated_spans(read.select("key", "text"), width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value, spans in zip(batch.column(1), batch.column(2).to_pylist()):
                value, at, kept, removed, runs = value.as_py(), 0, [], 0, 0
                for start, end in sorted((s["start"], min(s["end"], len(value))) for s in spans or ()):
                    if start > at or not runs:
                        kept.append(value[at:start])
                        runs += 1
                        removed += end - start
                    else:
                        removed += max(0, end - at)
                    at = max(at, end)
                kept = b"".join([*kept, value[at:]])
                rows.append((len(value), removed, runs, hashlib.sha256(kept).hexdigest(), kept))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()][:4 + keep_text]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["name", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"][:5 + keep_text])

    kind = read.schema["name"].dataType.simpleString()
    schema = f"name {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * keep_text
    return read.join(spans, "key", "left").select("name", "text", "spans").mapInArrow(run, schema).withColumnRenamed("name", key)
