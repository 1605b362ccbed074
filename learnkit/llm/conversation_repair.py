"""Repair of conversations whose turns were lost, emptied, cut, repeated or given the wrong role.

A repaired conversation alternates between user and assistant, may start with a
system turn, and ends with the assistant.  Rows are kept, given another role or
deleted, and empty turns inserted, at the least cost.  After each row only the
role that came last matters, so costs are vectors of four states.  Forward costs
from the start and backward costs from the end meet in the middle of the
conversation, the cheapest state there splits it in two, and both halves are
solved alone: no table of all rows and states is ever kept.

Spark sorts the rows of each conversation and hands them on one by one.  A task
holds one character per row of the conversation it reads, as much as the audit
that it returns, and never its texts.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnkit.llm.corpus import BLANKS, stage

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3  # costs
FAULTS = ("blank", "duplicate", "truncated")
# States: nothing yet, or the role of the last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_KEEPS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
# Cost and edits that complete a conversation from each state.
_ENDS = {START: (0, ""), SYSTEM: (2 * INSERT, "II"), USER: (INSERT, "I"), ASSISTANT: (0, "")}
_ROLES = {USER: "user", ASSISTANT: "assistant"}


def _turn(state: int) -> int:
    """The state after the one user or assistant turn that may follow."""
    return ASSISTANT if state == USER else USER


@functools.cache
def moves(kind: str) -> list[tuple[int, int, int, str]]:
    """The best edits (state before, state after, cost, edits) for a row of a kind.

    A kind is the initial of the role, in upper case if the text is cut off, or
    ``-`` if the row has to go.  Edits are the row's own and any inserts before it.
    """
    found = {}
    for before in range(4):
        state, spent, inserts = before, 0, ""
        for _ in range(3):
            options = [(state, DELETE, "D")]
            if kind != "-":
                extra = TRUNCATED if kind.isupper() else 0
                options.append((_turn(state), REROLE + extra, "R"))
                if state in _KEEPS.get(kind.lower(), {}):
                    options.append((_KEEPS[kind.lower()][state], KEEP + extra, "K"))
            for after, cost, edit in options:
                value = (spent + cost, inserts + edit)
                found[before, after] = min(found.get((before, after), value), value)
            state, spent, inserts = _turn(state), spent + INSERT, inserts + "I"
    return [(a, b, *value) for (a, b), value in sorted(found.items())]


def forward(kinds: str, start: int) -> dict[int, tuple[int, int]]:
    """Least cost of every state after ``kinds``, and the rank of its least audit among the states'.

    Audits up to a row end with its edit and never begin one another, so their
    order stays whatever follows, and ranks suffice to compare longer ones.
    """
    vector = {start: (0, 0)}
    for kind in kinds:
        ahead: dict[int, tuple[int, int, str]] = {}
        for before, after, cost, edits in moves(kind):
            if before in vector:
                spent, rank = vector[before]
                value = (spent + cost, rank, edits)
                if after not in ahead or value < ahead[after]:
                    ahead[after] = value
        order = sorted(ahead, key=lambda state: ahead[state][1:])
        vector = {state: (ahead[state][0], rank) for rank, state in enumerate(order)}
    return vector


def backward(kinds: str, ends: dict[int, int]) -> dict[int, int]:
    """Least cost from every state before ``kinds`` to the given ends."""
    for kind in reversed(kinds):
        ahead: dict[int, int] = {}
        for before, after, cost, _ in moves(kind):
            if after in ends:
                ahead[before] = min(ahead.get(before, cost + ends[after]), cost + ends[after])
        ends = ahead
    return ends


def _edits(kinds: str, start: int, ends: dict[int, int]) -> Iterator[str]:
    """The edits of the cheapest way from ``start`` to one of ``ends``, least in ASCII among equals."""
    if len(kinds) == 1:
        ways = [(cost + ends[after], edits) for before, after, cost, edits in moves(kinds) if before == start and after in ends]
        yield min(ways)[1]
        return
    half = len(kinds) // 2
    after = backward(kinds[half:], ends)
    crossing = min((cost + after[state], rank, state) for state, (cost, rank) in forward(kinds[:half], start).items() if state in after)[2]
    yield from _edits(kinds[:half], start, {crossing: 0})
    yield from _edits(kinds[half:], crossing, ends)


def repair(kinds: str) -> tuple[int, str]:
    """Cost and audit (initials of the edits in order) of the cheapest repair of a conversation's rows."""
    ends = {state: cost for state, (cost, _) in _ENDS.items()}
    cost, _, last = min((cost + ends[state], rank, state) for state, (cost, rank) in forward(kinds, START).items())
    edits = "".join(_edits(kinds, START, {last: 0})) if kinds else ""
    return cost, edits + _ENDS[last][1]


def _sorted_by_conversation(df: DataFrame, *order: Column | str) -> DataFrame:
    return df.repartition("conv").sortWithinPartitions("conv", *order)


def _audits(rows: DataFrame) -> DataFrame:
    """Faults, cost and audit of every conversation."""
    bare = F.btrim("text", F.lit(BLANKS))
    seen = Window.partitionBy("conv", "name").orderBy(F.col("turn").asc_nulls_first())
    marked = rows.select(
        "conv", "turn", "role", "name", (bare == "").alias("blank"), (~F.substring(bare, -1, 1).isin(".", "!", "?")).alias("cut"),
    ).withColumn("copy", F.row_number().over(seen) > 1)
    fault = F.when(F.col("blank"), "blank").when(F.col("copy"), "duplicate").when(F.col("cut"), "truncated").otherwise("")
    ordered = _sorted_by_conversation(marked.withColumn("fault", fault), F.col("turn").asc_nulls_first(), "role", "name", "copy")
    ordered = ordered.select("conv", "turn", "role", "fault")
    key = ordered.limit(0).toArrow().schema.field("conv")
    schema = pa.schema([key, *[(name, pa.int64()) for name in ("gaps", *FAULTS, "illegal", "cost")], ("audit", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        solve = functools.lru_cache(10_000)(repair)  # most conversations are short, and many alike
        conv, rows = None, None
        for batch in batches:
            done = []
            for name, turn, role, fault in zip(*(column.to_pylist() for column in batch.columns)):
                if rows is None or name != conv:
                    if rows is not None:
                        done.append({"conv": conv, **rows.summary(solve)})
                    conv, rows = name, Skeleton()
                rows.add(turn, role, fault)
            yield pa.RecordBatch.from_pylist(done, schema)
        if rows is not None:
            yield pa.RecordBatch.from_pylist([{"conv": conv, **rows.summary(solve)}], schema)

    kind = rows.schema["conv"].dataType.simpleString()
    return ordered.mapInArrow(run, f"conv {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _digests(rows: DataFrame, found: DataFrame) -> DataFrame:
    """The digest of each conversation after the edits of its audit.

    Each audit is sorted before the rows it is for, which then pass through the
    hash one by one.
    """
    heads = found.select("conv", F.lit(None).cast("long").alias("turn"), F.col("audit").alias("role"), F.lit("").alias("text"), F.lit(0).cast("long").alias("name"), F.lit(True).alias("head"))
    ordered = _sorted_by_conversation(
        rows.withColumn("head", F.lit(False)).unionByName(heads), F.col("head").desc(), F.col("turn").asc_nulls_first(), "role", "name")
    ordered = ordered.select("conv", "head", "role", "text")
    schema = pa.schema([ordered.limit(0).toArrow().schema.field("conv"), ("repaired_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, repaired = None, None
        for batch in batches:
            done = []
            for name, head, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if head:
                    if repaired is not None:
                        done.append({"conv": conv, "repaired_sha256": repaired.close()})
                    conv, repaired = name, Repaired(role)
                else:
                    repaired.add(role, text)
            yield pa.RecordBatch.from_pylist(done, schema)
        if repaired is not None:
            yield pa.RecordBatch.from_pylist([{"conv": conv, "repaired_sha256": repaired.close()}], schema)

    kind = rows.schema["conv"].dataType.simpleString()
    return ordered.mapInArrow(run, f"conv {kind}, repaired_sha256 string")


def repair_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Faults of every conversation and its cheapest repair.

    Rows stand by ``turn``, nulls first, and those of one turn by role and in an
    order that their content alone decides.  Null roles and texts are one space,
    and rows without a conversation form one.  A row is blank (no character but ASCII
    white space), else a duplicate (its role and text came before), else truncated
    (no full stop, exclamation or question mark at its end), or sound.

    Gives the conversation, ``gaps`` (turn numbers missing between the first and
    the last), the numbers of ``blank``, ``duplicate`` and ``truncated`` rows,
    ``illegal`` (neighbours whose roles may not follow each other), ``cost`` and
    ``audit`` of the repair, and ``repaired_sha256`` of the repaired ``role:text``
    lines.  Of equally cheap repairs the one with the least audit in ASCII is taken.
    """
    spaced = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(" "))
    rows = rows.select(F.col(conversation).alias("conv"), F.col(turn).cast("long").alias("turn"), spaced(role).alias("role"), spaced(text).alias("text"))
    rows = rows.withColumn("name", F.xxhash64("role", "text"))
    found = stage(_audits(rows), "conversation_audits")
    digests = _digests(rows, found).withColumnRenamed("conv", "same")
    return found.join(digests, F.col("conv").eqNullSafe(F.col("same"))).drop("same").withColumnRenamed("conv", conversation)


class Skeleton:
    """What a repair needs to know of a conversation's rows: a character each."""

    def __init__(self) -> None:
        self.first = self.last = self.before = None
        self.turns = self.illegal = 0
        self.faults = dict.fromkeys((*FAULTS, ""), 0)
        self.kinds = bytearray()

    def add(self, turn: int | None, role: str, fault: str) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1
        initial = role[:1]
        self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        self.faults[fault] += 1
        kind = initial if initial in _KEEPS else "x"
        self.kinds += {"": kind, "truncated": kind.upper()}.get(fault, "-").encode()

    def summary(self, solve: Callable[[str], tuple[int, str]]) -> dict:
        cost, audit = (solve if len(self.kinds) < 100 else repair)(self.kinds.decode())
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return {"gaps": gaps, **{f: self.faults[f] for f in FAULTS}, "illegal": self.illegal, "cost": cost, "audit": audit}


class Repaired:
    """The digest of a conversation that is edited as its rows pass."""

    def __init__(self, audit: str):
        self.audit, self.at, self.state, self.hash, self.lines = audit, 0, START, sha256(), 0

    def _write(self, role: str, text: str) -> None:
        self.hash.update(f"{chr(10) * (self.lines > 0)}{role}:{text}".encode("utf-8", "replace"))
        self.lines += 1

    def _insert(self) -> None:
        while self.audit[self.at:self.at + 1] == "I":
            self.state = _turn(self.state)
            self._write(_ROLES[self.state], "")
            self.at += 1

    def add(self, role: str, text: str) -> None:
        self._insert()
        edit = self.audit[self.at]
        self.at += 1
        if edit == "R":
            self.state = _turn(self.state)
            self._write(_ROLES[self.state], text)
        elif edit == "K":
            self.state = _KEEPS[role[0]][self.state]
            self._write(role, text)

    def close(self) -> str:
        self._insert()
        return self.hash.hexdigest()
