"""Packing of tokenised documents into training sequences of a fixed capacity.

How often each piece length occurs is all that packing depends on, so the plan
is made on that histogram, whose size does not grow with the corpus.  A
configuration is a set of lengths that fits one sequence.  The linear program
that covers the histogram with as few configurations as possible is solved by
multiplicative weights: lengths still in demand gain weight, and a knapsack
dynamic program finds the configuration of highest weight.  The solution is
rounded down to whole sequences, and what is left is packed by best fit.
Pieces of one length are interchangeable, so their numbers within the length
name their places.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnkit.llm.corpus import kept, stage, text_chunks, tidy

CAPACITY = 2048
ROUNDS = 1000
SHORT = 64
SALTS = 64
CACHED_WORDS = 250_000
# A space followed by more white space (or the end) may share a token with it.
_SPACE_RUN = re.compile(r" (?:\s|\Z)")
# The public pre-token pattern of byte-level BPE, and the bytes that stand for themselves in its vocabulary.
_PRETOKENS = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]


class WordIds(dict):
    """Ids (little-endian 32-bit) of words with their leading space, each encoded once and remembered."""

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self.encoding = encoding

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.encoding.encode_ordinary(" " + word)).tobytes()
        if len(word) < 60:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


def ranked_encoding(tokenizer_json: str) -> tiktoken.Encoding | None:
    """The same byte-level BPE with merges looked up by id, which is faster on single words.

    None if the tokenizer is of another kind, or its ids don't follow its merges.
    """
    made = json.loads(tokenizer_json)
    kind = made.get("pre_tokenizer") or {}
    if kind.get("type") != "ByteLevel" or kind.get("add_prefix_space") or made.get("normalizer"):
        return None
    vocabulary, pairs = made["model"]["vocab"], made["model"]["merges"]
    ids = [vocabulary["".join(p.split(" ") if isinstance(p, str) else p)] for p in pairs]
    if ids != sorted(ids):
        return None
    byte = {chr(b): b for b in _PRINTABLE} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
    special = {t["content"] for t in made.get("added_tokens", [])}
    ranks = {bytes(byte[c] for c in t): i for t, i in vocabulary.items() if t not in special}
    return tiktoken.Encoding("corpus", pat_str=_PRETOKENS, mergeable_ranks=ranks, special_tokens={})


def encode_ids(tokenizer, text: str) -> bytes:
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


class DocumentTokens:
    """Whole-text encoding by way of a word cache.

    A byte-level tokenizer starts a new pre-token at every lone space, so a
    text's ids are those of its words with their leading space.  Texts with
    runs of white space around a space or with special tokens, and tokenizers
    of other kinds, are encoded in one go.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        encoding = ranked_encoding(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = WordIds(encoding) if encoding else None

    def __call__(self, text: str) -> bytes:
        if self.words is None or _SPACE_RUN.search(text) or any(s in text for s in self.special):
            return encode_ids(self.tokenizer, text)
        first, *rest = text.split(" ")
        return encode_ids(self.tokenizer, first) + b"".join(map(self.words.__getitem__, rest))


def cut(n: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``n`` tokens: all full but perhaps the first."""
    head = n % capacity or capacity
    return [(0, head), *((s, capacity) for s in range(head, n, capacity))]


def token_pieces(
    docs: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text",
    capacity: int = CAPACITY, end_id: int = 0, keep_ids: bool = False,
) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and cut those longer than ``capacity``.

    Gives ``key``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked,
    the token ``ids``.  A null text is an empty one: one piece with the end id.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = kept("tokenizer", lambda: DocumentTokens(sent.value)), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            keys = batch.column(0).to_pylist()
            # Token ids leave in small batches, as they would fill a worker's memory otherwise.
            for first, texts in text_chunks(batch.column(1).to_pylist()):
                out, held = [], []
                for name, value in zip(keys[first:first + len(texts)], texts):
                    ids = encode(value) + end
                    for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                        out.append((name, piece, start, length, zlib.crc32(ids[start * 4:(start + length) * 4])))
                    if keep_ids:
                        held.append(ids)
                types = [batch.schema.types[0], pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                columns, names = [pa.array(c, t) for c, t in zip(zip(*out), types)], ["key", "piece", "start", "length", "ids_crc32"]
                if keep_ids:
                    ends = np.cumsum([0, *(length for _, _, _, length, _ in out)], dtype=np.int32)
                    columns.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(held), "<i4")))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(tidy(run, keeps="tokenizer"), schema)


def best_configuration(weight: np.ndarray, capacity: int) -> dict[int, int]:
    """How many pieces of each length (index of ``weight``) fill one sequence best, by knapsack."""
    value, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    useful = np.flatnonzero(weight > 0)
    if not len(useful):
        return {}
    # As no piece is shorter than the first, that many capacities depend on earlier ones only.
    gain, width = weight[useful], int(useful[0])
    for c in range(width, capacity + 1, width):
        to = np.arange(c, min(c + width, capacity + 1))
        rest = to[:, None] - useful[None, :np.searchsorted(useful, to[-1], side="right")]
        total = np.where(rest >= 0, gain[:rest.shape[1]] + value[np.maximum(rest, 0)], -1.0)
        i = total.argmax(1)
        value[to], last[to] = total[np.arange(len(to)), i], useful[i]
    chosen: dict[int, int] = {}
    c = capacity
    while last[c]:
        chosen[int(last[c])] = chosen.get(int(last[c]), 0) + 1
        c -= int(last[c])
    return chosen


def cover_histogram(demand: np.ndarray, capacity: int, rounds: int) -> list[tuple[dict[int, int], float]]:
    """Fractional covering of ``demand[length]`` by configurations, by multiplicative weights.

    Lengths under a SHORT-th of the capacity are left out: they fill gaps later.
    """
    weight, wanted = np.where(demand > 0, 1.0, 0.0) * np.arange(len(demand)), np.maximum(demand, 1)
    weight[:capacity // SHORT] = 0
    covered, plan, steps = np.zeros(len(demand)), {}, {}
    for _ in range(rounds):
        best = best_configuration(weight, capacity)
        if not best:
            break
        # One step covers what the configuration's scarcest length still lacks, or a small share of it.
        step = min(max(wanted[size] - covered[size], wanted[size] / 16) / n for size, n in best.items())
        name = tuple(sorted(best.items()))
        plan[name], steps[name] = plan.get(name, 0.0) + step, best
        for size, n in best.items():
            covered[size] += step * n
            weight[size] = size * np.exp(-4 * covered[size] / wanted[size]) if covered[size] < wanted[size] else 0.0
    return [(steps[name], x) for name, x in plan.items()]


def best_fit(left: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Best fit decreasing over a histogram: sequences filled alike are handled together."""
    open_: dict[int, list[tuple[dict[int, int], int]]] = {capacity: []}
    for size in map(int, np.flatnonzero(left)[::-1]):
        todo = int(left[size])
        while todo:
            room = min((r for r, held in open_.items() if r >= size and held), default=capacity)
            chosen, times = open_[room].pop() if open_[room] else ({}, todo)
            n = min(todo, room // size)
            used = min(times, todo // n)
            if used < times and chosen:
                open_[room].append((chosen, times - used))
            open_.setdefault(room - n * size, []).append((chosen | {size: n}, used))
            todo -= n * used
    return [p for held in open_.values() for p in held]


def plan_sequences(demand: np.ndarray, capacity: int = CAPACITY, rounds: int = ROUNDS) -> list[tuple[dict[int, int], int]]:
    """Whole sequences that hold every piece: configurations and how often each is used.

    Full sequences of the linear program's solution are taken, rounded down.  As
    they may use up pieces that long ones need as partners, smaller shares of
    the solution are tried as well; the fewest sequences win.
    """
    solution = [(c, x) for c, x in cover_histogram(demand, capacity, rounds) if sum(s * n for s, n in c.items()) == capacity]
    plans = []
    for share in (1.0, 0.75, 0.5, 0.25, 0.0):
        left, plan = demand.astype(np.int64).copy(), []
        for chosen, x in solution:
            times = min(int(x * share), *(int(left[size]) // n for size, n in chosen.items()))
            if times > 0:
                plan.append((chosen, times))
                for size, n in chosen.items():
                    left[size] -= n * times
        plans.append(plan + best_fit(left, capacity))
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``; sequences are gapless from 0.

    ``pieces`` needs ``key``, ``piece`` and a ``length`` from 1 to ``capacity``;
    other columns pass through.  Repeated rows are packed as often as they occur.
    """
    salt = F.pmod(F.xxhash64("key", "piece"), F.lit(SALTS)).cast("int")
    salted = pieces.withColumn("_salt", salt)
    counts = np.zeros((capacity + 1, SALTS), np.int64)
    seen = salted.groupBy("length", "_salt").count().toArrow()  # at most capacity x SALTS rows
    counts[seen["length"].to_numpy(), seen["_salt"].to_numpy()] = seen["count"].to_numpy()
    before = np.cumsum(counts, 1) - counts
    slots: dict[int, list[tuple[int, int, int, int]]] = {}
    next_rank, sequence = np.zeros(capacity + 1, np.int64), 0
    for chosen, times in plan_sequences(counts.sum(1), capacity):
        offset = 0
        for size, n in chosen.items():
            slots.setdefault(size, []).append((int(next_rank[size]), n, sequence, offset))
            next_rank[size] += n * times
            offset += n * size
        sequence += times
    sent = pieces.sparkSession.sparkContext.broadcast((before, {s: np.array(x).T for s, x in slots.items()}))

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, part: pd.Series, rank: pd.Series) -> pd.DataFrame:
        before, slots = sent.value
        size = size.to_numpy()
        rank = rank.to_numpy() - 1 + before[size, part.to_numpy()]
        where, offset = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
        for s in np.unique(size):
            own = np.flatnonzero(size == s)
            first, n, sequence, start = slots[int(s)]
            i = np.searchsorted(first, rank[own], side="right") - 1
            nth = rank[own] - first[i]
            where[own], offset[own] = sequence[i] + nth // n[i], start[i] + nth % n[i] * s
        return pd.DataFrame({"sequence_id": where, "offset": offset})

    # Only lengths and ranks go to Python; token ids stay where they are.
    order = [c for c in pieces.columns if c != "ids"]
    ranked = salted.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_salt").orderBy(*order)))
    return ranked.select(*pieces.columns, place("length", "_salt", "_rank").alias("_at")).select(*pieces.columns, "_at.sequence_id", "_at.offset")


def pack_documents(
    docs: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text",
    capacity: int = CAPACITY, keep_ids: bool = False,
) -> DataFrame:
    """Tokenise and pack a corpus: one row per piece with its place (see ``token_pieces`` and ``pack``)."""
    pieces = stage(token_pieces(docs, tokenizer_json, key, text, capacity, keep_ids=keep_ids), "token_pieces")
    return pack(pieces, capacity).withColumnRenamed("key", key)
