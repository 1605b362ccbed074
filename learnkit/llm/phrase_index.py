"""Positional inverted index over a corpus, searched for phrases.

The corpus is indexed in blocks of whole documents.  A block stores, for every
indexed term, the sorted positions at which it stands in the block; documents
are laid end to end with a gap wider than any phrase, so a position names both
a document and a place in it.  A phrase is found by taking the positions of its
rarest term and keeping those whose offset-adjusted neighbours are in the lists
of all other terms; a slop above 0 lets each neighbour stand a little off.

Blocks are independent, so building and searching need no shuffle, and frequent
terms or passages only lengthen lists within each block.  Phrases are searched
in slices of a bounded size, each broadcast once, over the same stored index.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnkit.llm.corpus import stage

# Lower-cases A-Z; letters, digits and all bytes above 0x7F belong to words.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
    for b in range(256)
)
BLOCK_WORDS = 2_000_000
SLICE_BYTES = 8_000_000  # item text searched at a time

INDEX_SCHEMA = (
    "key array<long>, start array<long>, n_words array<long>, "
    "term array<binary>, count array<int>, positions binary"
)
HIT_TYPE = "array<struct<doc:int,item:string,first:long,last:long>>"
_ARROW_INDEX = pa.schema([
    ("key", pa.list_(pa.int64())), ("start", pa.list_(pa.int64())), ("n_words", pa.list_(pa.int64())),
    ("term", pa.list_(pa.binary())), ("count", pa.list_(pa.int32())), ("positions", pa.binary()),
])
_ARROW_HITS = pa.list_(pa.struct([
    ("doc", pa.int32()), ("item", pa.string()), ("first", pa.int64()), ("last", pa.int64()),
]))


def words(text: bytes | None) -> list[bytes]:
    """Folded words of a UTF-8 text; none for a null."""
    return text.translate(_FOLD).split() if text else []


def phrases_of(text: bytes | None, length: int) -> set[tuple[bytes, ...]]:
    """All runs of ``length`` words; a shorter text is one phrase, an empty one none."""
    found = words(text)
    if not found:
        return set()
    return {tuple(found[i:i + length]) for i in range(max(1, len(found) - length + 1))}


def build_index(docs: DataFrame, key: str, text: str, terms: set[bytes], gap: int) -> DataFrame:
    """Index ``terms`` over whole texts; one row per block of documents.

    ``key`` is a long that names a document.  Only the given terms get postings,
    so the index is no larger than its searches need.  ``gap`` must be at least
    the longest phrase plus the slop.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(sorted(terms))

    def pack(keys: list, starts: list, lengths: list, ids: list, places: list) -> pa.RecordBatch:
        term, place = np.concatenate(ids), np.concatenate(places)
        used, count = np.unique(term, return_counts=True)
        return pa.RecordBatch.from_pylist([{
            "key": keys, "start": starts, "n_words": lengths,
            "term": [vocabulary.value[i] for i in used], "count": count.tolist(),
            "positions": place[np.argsort(term, kind="stable")].astype("<u4").tobytes(),
        }], _ARROW_INDEX)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {t: i for i, t in enumerate(vocabulary.value)}
        end, held = gap, ([], [], [], [], [])
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = words(value.as_py())
                ids = np.fromiter((number.get(w, -1) for w in found), np.int32, len(found))
                place = np.flatnonzero(ids >= 0)
                for part, x in zip(held, (name, end, len(found), ids[place], place + end)):
                    part.append(x)
                end += len(found) + gap
                if end > BLOCK_WORDS:
                    yield pack(*held)
                    end, held = gap, ([], [], [], [], [])
        if held[0]:
            yield pack(*held)

    return docs.select(F.col(key).cast("long"), F.col(text).cast("string").cast("binary")).mapInArrow(run, INDEX_SCHEMA)


def match_positions(lists: Sequence[np.ndarray], slop: int = 0) -> np.ndarray:
    """Places where a phrase starts, from the sorted positions of each of its words."""
    by_length = sorted(range(len(lists)), key=lambda i: len(lists[i]))
    start = lists[by_length[0]].astype(np.int64) - by_length[0]
    for i in by_length[1:]:
        if not len(start):
            break
        other = lists[i]
        near = other[np.minimum(np.searchsorted(other, start + i - slop), len(other) - 1)].astype(np.int64)
        start = start[np.abs(near - start - i) <= slop]
    return start


def search(index: DataFrame, phrases: dict[tuple[bytes, ...], list[str]], slop: int = 0) -> DataFrame:
    """Add the occurrences of ``phrases`` to the ``hits`` of each block.

    ``phrases`` maps a phrase to the ids of the items that hold it.  A hit names
    the document's place in the block, the item, and its first and last word.
    """
    sent = index.sparkSession.sparkContext.broadcast(phrases)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for block in batch.select(["start", "n_words", "term", "count", "positions", "hits"]).to_pylist():
                ends = np.cumsum([0, *block["count"]])
                positions = np.frombuffer(block["positions"], "<u4")
                lists = {t: positions[a:b] for t, a, b in zip(block["term"], ends[:-1], ends[1:])}
                starts, out = np.array(block["start"]), block["hits"]
                for phrase, items in sent.value.items():
                    if any(w not in lists for w in phrase):
                        continue
                    for at in match_positions([lists[w] for w in phrase], slop).tolist():
                        doc = max(0, int(np.searchsorted(starts, at + slop, side="right")) - 1)
                        first = at - int(starts[doc])
                        out += [{
                            "doc": doc, "item": item, "first": max(0, first - slop),
                            "last": min(block["n_words"][doc], first + slop + len(phrase)) - 1,
                        } for item in items]
                found.append(out)
            yield batch.set_column(batch.schema.get_field_index("hits"), "hits", pa.array(found, _ARROW_HITS))

    return index.mapInArrow(run, index.schema)


def _per_document(index: DataFrame) -> DataFrame:
    """One row per indexed document: its words, words hit, and the items found."""
    schema = "key long, n_words long, n_hit long, items array<string>"
    types = pa.schema([("key", pa.int64()), ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                hit, items, seen = [0] * len(block["key"]), [set() for _ in block["key"]], [-1] * len(block["key"])
                for h in sorted(block["hits"], key=lambda h: (h["doc"], h["first"], h["last"])):
                    doc = h["doc"]
                    hit[doc] += max(0, h["last"] - max(h["first"] - 1, seen[doc]))
                    seen[doc] = max(seen[doc], h["last"])
                    items[doc].add(h["item"])
                yield pa.RecordBatch.from_arrays([
                    pa.array(x, t) for x, t in zip((block["key"], block["n_words"], hit, [sorted(i) for i in items]), types.types)
                ], schema=types)

    return index.select("key", "n_words", "hits").mapInArrow(run, schema)


def contamination(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_id: str = "item_id",
    item_text: str = "text", length: int = 10, slop: int = 0,
) -> DataFrame:
    """Find test items in a corpus: ``key``, ``n_words``, ``n_hit``, ``items`` for every document row.

    A window is ``length`` consecutive item words; an item with fewer words is
    one window.  ``n_hit`` counts the document's words inside any occurrence,
    ``items`` lists the ids of the items found, sorted as text.  Null and empty
    texts have no words and no hits, null or empty items match nothing, items
    without an id are left out, and repeated rows are each reported.  Other
    columns of either table play no part.
    """
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).cast("string").cast("binary").alias("text"))
    items = items.where("id IS NOT NULL AND text IS NOT NULL")
    volume = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    slices = 1 + volume // SLICE_BYTES
    split_terms = F.udf(lambda t: list(set(words(bytes(t)))), "array<binary>")
    terms = {bytes(r[0]) for r in items.select(F.explode(split_terms("text"))).distinct().toLocalIterator()}
    index = build_index(docs, key, text, terms, length + slop + 1)
    index = stage(index.withColumn("hits", F.array().cast(HIT_TYPE)), "phrase_index")
    for part in range(slices):
        phrases: dict[tuple[bytes, ...], list[str]] = {}
        for name, value in items.where(F.pmod(F.xxhash64("id"), F.lit(slices)) == part).distinct().toLocalIterator():
            for phrase in phrases_of(bytes(value), length):
                phrases.setdefault(phrase, []).append(name)
        index = search(index, phrases, slop)
    return _per_document(index)
