"""Exact Jaccard join of documents on word shingles, reported as components.

Two documents link when they share at least ``percent`` of their shingles.

* Documents with the same shingles are one node from the start.
* Shingles are ordered from rare to frequent by a sketch that counts every
  shingle of the corpus.  Linked documents must share one of the first few in
  that order (the prefix), and sizes, places in the prefix and the number of
  shingles that two prefixes share rule out most of the rest.
* Nodes with the same prefix and size are collapsed into one group.  Groups are
  compared, and only the members of groups that may link are expanded and
  verified on their whole sets.
* Groups that share a shingle are first compared with one of them only.  What
  that leaves in different components is then compared completely, so a crowd
  of near copies costs few pairs, yet no link between components is lost.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnkit.llm.corpus import likely_among, stage, text_chunks, tidy
from learnkit.llm.word_hashes import word_hashes
from learnkit.operators.components import connected

SKETCH_BITS, SKETCH_PARTS = 22, 64


def shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """Distinct shingles of every text as sorted 64-bit hashes."""
    hashes, starts = word_hashes(texts)
    sets = []
    for a, b in zip(starts[:-1], starts[1:]):
        own = hashes[a:b]
        if len(own) > width:
            size, mixed = len(own) - width + 1, own[:len(own) - width + 1].copy()
            for k in range(1, width):
                mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + own[k:k + size]
        elif len(own):
            mixed = np.zeros(1, np.uint64)
            for h in own:
                mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + h
            mixed += np.uint64(len(own) % width)
        else:
            mixed = own
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
        sets.append(np.unique(mixed ^ (mixed >> np.uint64(29))))
    return sets


def frequency_classes(docs: DataFrame, width: int) -> np.ndarray:
    """log2 of how often shingles of each sketch cell occur, over all texts."""
    cells = 2**SKETCH_BITS // SKETCH_PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2**SKETCH_BITS, np.uint32)
        for batch in batches:
            for _, chunk in text_chunks(batch.column(0).to_pylist()):
                found, n = np.unique(np.concatenate(shingle_sets(chunk, width)) >> np.uint64(64 - SKETCH_BITS), return_counts=True)
                total[found.astype(np.int64)] += n.astype(np.uint32)
        parts = [zlib.compress(p.astype("<u4").tobytes(), 1) for p in np.split(total, SKETCH_PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SKETCH_PARTS), pa.int32()), pa.array(parts, pa.binary())], names=["part", "counts"])

    def add(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in tables:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[part] = total.get(part, np.zeros(cells, np.int64)) + np.frombuffer(zlib.decompress(counts.as_py()), "<u4")
        for part, counts in total.items():
            level = np.floor(np.log2(np.maximum(counts, 1))).astype(np.uint8).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([level], pa.binary())], names=["part", "counts"])

    schema = "part int, counts binary"
    summed = docs.select("text").mapInArrow(tidy(count), schema).repartition("part").mapInArrow(add, schema)
    levels = {r[0]: np.frombuffer(bytes(r[1]), np.uint8) for r in summed.collect()}  # one byte per sketch cell in all
    return np.concatenate([levels.get(i, np.zeros(cells, np.uint8)) for i in range(SKETCH_PARTS)])


def describe(docs: DataFrame, levels: np.ndarray, width: int, percent: int) -> DataFrame:
    """Per document: set size, a hash of the set, and its prefix from rare to frequent."""
    sent = docs.sparkSession.sparkContext.broadcast(levels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = sent.value
        for batch in batches:
            sizes, nodes, prefixes = [], [], []
            for _, chunk in text_chunks(batch.column(1).to_pylist()):
                for found in shingle_sets(chunk, width):
                    n = len(found)
                    keep = n + (percent * n) // -100 + 1
                    order = np.lexsort((found, levels[(found >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]))[:keep] if n else []
                    sizes.append(n)
                    nodes.append(set_name(found))
                    prefixes.append(found[order].view(np.int64) if n else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(prefixes, pa.list_(pa.int64()))],
                names=["key", "n", "node", "prefix"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.select("key", "text").mapInArrow(tidy(run), f"key {kind}, n long, node long, prefix array<long>")


def set_name(found: np.ndarray) -> int:
    """A 64-bit hash of a whole shingle set."""
    if not len(found):
        return 0
    mixed = (found ^ (found >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return int((np.add.reduce(mixed, keepdims=True) ^ np.bitwise_xor.reduce(mixed * mixed)).view(np.int64)[0])


def _may_link(percent: int, a: str = "a", b: str = "b"):
    """Sizes and places of a shared shingle leave room for enough common ones."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    room = 1 + F.least(n - F.col(f"{a}.at") - 1, m - F.col(f"{b}.at") - 1)
    common = F.least(n, m, room)
    return (100 * common >= percent * (n + m - common)) & (F.col(f"{a}.group") != F.col(f"{b}.group"))


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles`` and ``component`` (the smallest key linked to) of every document row.

    Words are split at ASCII white space and compared with A-Z in lower case.  A
    text of fewer than ``width`` words is one shingle; null texts and those
    without words have none and link with nothing.  Rows with equal texts link
    whatever their keys; null keys are never the smallest.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    described = stage(describe(docs, frequency_classes(docs, width), width, percent), "shingle_prefixes")
    full = described.where("n > 0")
    rows = full.groupBy("node", "key").agg(F.first("n").alias("n"), F.first(F.xxhash64("prefix", "n")).alias("group"), F.count("*").alias("rows"))
    nodes = rows.groupBy("node").agg(  # `once`: a single row has the node's smallest key
        F.min("key").alias("key"), F.first("n").alias("n"), F.first("group").alias("group"),
        F.coalesce(F.min_by("rows", "key") == 1, F.lit(False)).alias("once"))
    nodes = stage(nodes, "shingle_nodes")
    groups = full.dropDuplicates(["node"]).select(F.xxhash64("prefix", "n").alias("group"), "n", F.posexplode("prefix").alias("at", "shingle"))
    # Groups that no other shares a shingle with drop out here.
    shared = groups.groupBy("shingle").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x != y").select("shingle")
    postings = stage(groups.join(shared, "shingle").distinct(), "shingle_postings")

    pivots = postings.groupBy("shingle").agg(F.min(F.struct("at", "n", "group")).alias("p")).select("shingle", "p.*")
    first = postings.alias("a").join(pivots.alias("b"), "shingle").where(_may_link(percent))
    pairs = first.select(F.col("a.group").alias("x"), F.col("b.group").alias("y")).distinct()
    heads = nodes.groupBy("group").agg(F.min("node").alias("head"), F.count("*").alias("members"))
    inside = nodes.join(heads.where("members > 1"), "group").where("node != head").select(F.col("node").alias("x"), F.col("head").alias("y"))
    candidates = _expand(pairs, nodes, heads).unionByName(inside).distinct()
    links = stage(_verify(_similar_prefixes(candidates, full, percent), nodes, docs, width, percent), "shingle_links")
    parts = stage(_component_of(nodes, links), "shingle_components")

    # Everything that may still link across components, completely.
    placed = postings.join(nodes.join(parts, "node").select("group", "node", "part"), "group")
    mixed = placed.groupBy("shingle").agg(F.min("part").alias("p"), F.max("part").alias("q"), F.min(F.struct("at", "n", "part")).alias("top")).where("p != q")
    placed = stage(placed.join(mixed.select("shingle", F.col("top.part").alias("top")), "shingle"), "shingle_open")
    once = (F.col("b.part") == F.col("b.top")) | (F.col("a.node") < F.col("b.node"))
    open_pairs = placed.where("part != top").alias("a").join(placed.alias("b"), "shingle").where(
        (F.col("a.part") != F.col("b.part")) & once & _may_link(percent)).select(F.col("a.node").alias("x"), F.col("b.node").alias("y"))
    grouped = nodes.join(heads.where("members > 1"), "group").join(parts, "node")
    within = grouped.alias("a").join(grouped.alias("b"), "group").where("a.part < b.part").select(F.col("a.node").alias("x"), F.col("b.node").alias("y"))
    open_pairs = _similar_prefixes(open_pairs.unionByName(within).distinct(), full, percent)
    rest = _verify(open_pairs, nodes, docs, width, percent)
    links = stage(rest.unionByName(links), "shingle_links")

    parts = _component_of(nodes, links).join(nodes.select("node", "key"), "node")
    smallest = parts.groupBy("part").agg(F.min("key").alias("component"))
    found = parts.join(smallest, "part").select("node", "component")
    alone = described.where("n = 0").select("key", F.col("n").alias("n_shingles"), F.col("key").alias("component"))
    return described.where("n > 0").select("key", "n", "node").join(found, "node").select(
        "key", F.col("n").alias("n_shingles"), "component").unionByName(alone).withColumnRenamed("key", key)


def _expand(pairs: DataFrame, nodes: DataFrame, heads: DataFrame) -> DataFrame:
    """Members of the first groups against the head of the second."""
    return pairs.join(nodes.select(F.col("group").alias("x"), "node"), "x").join(
        heads.select(F.col("group").alias("y"), "head"), "y").select(F.col("node").alias("x"), F.col("head").alias("y"))


def _component_of(nodes: DataFrame, links: DataFrame) -> DataFrame:
    found = connected(links, "x", "y")
    return nodes.select("node").join(found, "node", "left").select("node", F.coalesce("part", "node").alias("part"))


def _similar_prefixes(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs (x, y) whose prefixes have enough in common for a link.

    Of the two prefixes, take the one that ends first in the common order.  What
    the sets share up to there is in both prefixes, and the rest of its own set
    bounds what they share after it.  Documents that only have a passage in
    common go here, before whole sets are sent.
    """
    pairs = stage(pairs, "shingle_candidates")
    wanted = pairs.select(F.explode(F.array("x", "y")).alias("node")).distinct()
    short = likely_among(full.select("node", "n", "prefix"), "node", wanted).join(wanted, "node", "left_semi").dropDuplicates(["node"])
    both = pairs.join(short.select(F.col("node").alias("x"), F.col("n").alias("n"), F.col("prefix").alias("p")), "x").join(
        short.select(F.col("node").alias("y"), F.col("n").alias("m"), F.col("prefix").alias("q")), "y")
    rest = F.greatest(F.col("n") - F.size("p"), F.col("m") - F.size("q"))
    common = F.least("n", "m", F.size(F.array_intersect("p", "q")) + rest)
    return both.where(100 * common >= percent * (F.col("n") + F.col("m") - common)).select("x", "y")


def _verify(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (x, y) whose whole shingle sets are similar enough."""
    pairs = stage(pairs, "shingle_pairs")
    wanted = pairs.select(F.explode(F.array("x", "y")).alias("node")).distinct()
    keys = wanted.join(nodes, "node").select("node", "key", "once")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, chunk in text_chunks(batch.column(0).to_pylist()):
                found = shingle_sets(chunk, width)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([set_name(f) for f in found], pa.int64()), pa.array([f.view(np.int64) for f in found], pa.list_(pa.int64()))],
                    names=["node", "shingles"])

    def read_sets(keys: DataFrame) -> DataFrame:
        held = likely_among(docs, "key", keys).join(keys.select(F.col("key").alias("wanted")), F.col("key").eqNullSafe(F.col("wanted")), "left_semi")
        return held.select("text").mapInArrow(tidy(sets), "node long, shingles array<long>").join(keys, "node", "left_semi")

    held = read_sets(keys.where("once"))
    repeated = keys.where("not once")
    if repeated.head(1):  # only sets of repeated rows have to be sent to drop the extra ones
        held = held.unionByName(read_sets(repeated).dropDuplicates(["node"]))
    held = stage(held, "shingle_sets")
    both = pairs.join(held.select(F.col("node").alias("x"), F.col("shingles").alias("s")), "x").join(
        held.select(F.col("node").alias("y"), F.col("shingles").alias("t")), "y")
    common = F.size(F.array_intersect("s", "t"))
    return both.where(100 * common >= percent * (F.size("s") + F.size("t") - common)).select("x", "y")
