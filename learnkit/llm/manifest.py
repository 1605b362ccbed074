"""A Merkle manifest of a data set: one digest for all rows, and a proof for each.

Rows are the leaves of one tree per part of the data (a language, say), and the
roots of these trees are the leaves of another.  Every two neighbours form the
node above them; a last one left alone forms it by itself.

* Nodes.  Blocks of 2^``RISE`` neighbours are folded in a task each, which gives
  ``RISE`` levels of a tree per shuffle.
* Proofs by pointer jumping.  At first a node knows only its sibling.  Joining
  the nodes with those that their pointers lead to doubles the distance that
  pointers span and puts the siblings found on the way together, so a tree of a
  hundred billion leaves takes six joins.  Only nodes whose level later joins
  still meet are carried on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnkit.llm.corpus import stage
from learnkit.llm.places import numbered

RISE = 10
# A step of a proof: which side the sibling stands on, and its digest.
ALONE, LEFT, RIGHT = b"-", b"<", b">"
STEP = 33
_NODE = "part string, level int, place long, step binary, digest binary"


def encoded(*columns: str) -> Column:
    """All columns as one string that no other values give: nulls as ``-``, others as byte count, ``:`` and value."""
    parts = []
    for column in columns:
        value = F.col(column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.concat(*parts)


def above(run: list[bytes]) -> bytes:
    """The digest of the node above one or two neighbours, which are hashed as hexadecimal text."""
    return sha256("".join(d.hex() for d in run).encode()).digest()


def fold(leaf: bytes, proof: bytes) -> bytes:
    """The root that a leaf's digest leads to along its proof."""
    at = 0
    while at < len(proof):
        side, at = proof[at:at + 1], at + 1
        if side == ALONE:
            leaf = above([leaf])
            continue
        sibling, at = proof[at:at + STEP - 1], at + STEP - 1
        leaf = above([sibling, leaf] if side == LEFT else [leaf, sibling])
    return leaf


def siblings(proof: bytes) -> Iterator[bytes]:
    """The digests that a proof holds, from the leaf up."""
    at = 0
    while at < len(proof):
        if proof[at:at + 1] != ALONE:
            yield proof[at + 1:at + STEP]
        at += 1 if proof[at:at + 1] == ALONE else STEP


def _climber(base: int) -> Callable[[pa.Table], pa.Table]:
    """A function that folds a block of neighbours at level ``base`` up to ``RISE`` levels.

    Its nodes have a ``step``; the one node it ends with has a ``digest`` instead.
    """

    def climb(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        part, height, first = (block[c][0].as_py() for c in ("part", "height", "place"))
        row, rows = block["digest"].to_pylist(), []
        top = min(height, base + RISE)
        for level in range(base, top):
            for i in range(len(row)):
                step = ALONE if i ^ 1 == len(row) else (LEFT if i % 2 else RIGHT) + row[i ^ 1]
                rows.append((part, level, first + i, step, None))
            row, first = [above(row[i:i + 2]) for i in range(0, len(row), 2)], first // 2
        rows.append((part, top, first, None, row[0]))
        types = [pa.string(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["part", "level", "place", "step", "digest"])

    return climb


def grow(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes below the roots with their siblings, and the roots.

    ``leaves`` has ``part``, ``place`` (from 0 in each part) and ``digest``.
    Nodes have ``part``, ``level`` (0 for leaves), ``place`` and ``step``; roots
    have ``part``, ``height`` and ``digest``.
    """
    sizes = leaves.groupBy("part").agg((F.max("place") + 1).alias("leaves"))
    # The height of a tree of n leaves is the number of binary digits of n - 1.
    heights = stage(sizes.select("part", F.when(F.col("leaves") == 1, 0).otherwise(
        F.length(F.bin(F.col("leaves") - 1))).cast("int").alias("height")), "tree_heights")
    tallest = heights.agg(F.max("height")).first()[0] or 0
    nodes, done, tops, base = None, None, leaves.join(heights, "part"), 0
    while True:
        block = F.shiftright("place", RISE)
        found = stage(tops.groupBy("part", block.alias("block")).applyInArrow(_climber(base), _NODE), "tree_nodes")
        inner = found.where("step is not null").drop("digest")
        nodes = inner if nodes is None else nodes.unionByName(inner)
        base += RISE
        reached = found.where("step is null").join(heights, "part")
        roots = reached.where("level = height").select("part", "height", "digest")
        done = roots if done is None else done.unionByName(roots)
        if base >= tallest:
            return nodes, done
        tops = reached.where("level < height").select("part", "place", "digest", "height")


def proofs(nodes: DataFrame) -> DataFrame:
    """``part``, ``place`` and ``proof`` of every leaf that is not a root itself, by pointer jumping."""
    tallest = nodes.agg(F.max("level")).first()[0]
    known, span = nodes.withColumnRenamed("step", "proof"), 1
    while tallest is not None and span <= tallest:
        meets = F.col("level") % (2 * span)
        ahead = known.where(meets == span).select(
            "part", (F.col("level") - span).alias("level"), F.col("place").alias("above"), F.col("proof").alias("further"))
        lower = known.where(meets == 0).withColumn("above", F.shiftright("place", span))
        known = stage(lower.join(ahead, ["part", "level", "above"], "left").select(
            "part", "level", "place", F.concat("proof", F.coalesce("further", F.lit(b""))).alias("proof")), "proofs")
        span *= 2
    return known.where("level = 0").drop("level")


def manifest(rows: DataFrame, key: str, part: str, content: list[str], present: list[str] | None = None) -> DataFrame:
    """Digests and proofs of all rows, and whether what each row holds at present still leads to the root.

    The manifest is made of the columns ``content``.  ``present`` names the columns
    to verify against it, in the same order (by default the same ones).  Leaves
    stand by ``key`` in each ``part``, parts by name in bytes; nulls come first in
    both, and rows with equal keys stand by their digests.

    Gives ``key``, ``leaf``, ``subroot`` (of the row's part), ``root``, ``proof``,
    ``proof_sha256`` (of the siblings in it), ``folded_root`` (where the present
    content leads) and ``verified``.  An empty table gives no rows.
    """
    digest = lambda columns: F.unhex(F.sha2(encoded(*columns), 256))
    named = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))  # null first
    leaves = stage(rows.select(
        F.col(key).alias("key"), named.alias("part"), digest(content).alias("digest"), digest(present or content).alias("present")), "leaves")
    placed = stage(numbered(leaves, "part", ["key", "digest"]), "placed_leaves")

    nodes, subroots = grow(placed.select("part", "place", "digest"))
    parts = stage(numbered(subroots.select(F.lit("").alias("part"), F.col("part").alias("name"), "digest"), "part", ["name"]), "placed_parts")
    upper, root = grow(parts.select("part", "place", "digest"))
    top = root.first()
    ends = parts.join(proofs(upper).drop("part"), "place", "left").select(
        F.col("name").alias("part"), F.col("digest").alias("subroot"), F.coalesce("proof", F.lit(b"")).alias("last"))
    known = placed.join(proofs(nodes), ["part", "place"], "left").join(stage(ends, "part_proofs"), "part").select(
        "key", "digest", "present", "subroot", F.concat(F.coalesce("proof", F.lit(b"")), "last").alias("proof"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            present, paths = batch.column(2).to_pylist(), batch.column(4).to_pylist()
            folded = [fold(leaf, path).hex() for leaf, path in zip(present, paths)]
            hashed = [above(list(siblings(path))).hex() for path in paths]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(3), batch.column(4), pa.array(hashed, pa.string()), pa.array(folded, pa.string())],
                names=["key", "digest", "subroot", "proof", "proof_sha256", "folded_root"])

    kind = leaves.schema["key"].dataType.simpleString()
    checked = known.mapInArrow(check, f"key {kind}, digest binary, subroot binary, proof binary, proof_sha256 string, folded_root string")
    whole = F.lit(top["digest"].hex() if top else None).cast("string")
    return checked.select(
        F.col("key").alias(key), F.lower(F.hex("digest")).alias("leaf"), F.lower(F.hex("subroot")).alias("subroot"),
        whole.alias("root"), "proof", "proof_sha256", "folded_root", (F.col("folded_root") == whole).alias("verified"))
