"""Repair the turns of conversations with the cheapest edits.

A sound conversation has turns of a user and an assistant by turns, perhaps after
one of a system.  Every turn is kept, given another role or deleted, and missing
turns are inserted; blank and repeated turns must go, cut off ones cost extra.
A Viterbi search finds the cheapest edits, and among equally cheap ones those whose
letters come first in the alphabet.

Only the best way to each role order is worth following, at most four at a time.
Their steps form a tree.  As soon as all ways that are left share a step, it is
final: its edit is emitted and its text forgotten.  So a conversation needs memory
for the steps still open, usually a few turns, however long it is.  Only where a
choice at the start hangs on the end, as when the user has every turn, do all
steps stay open until then.  Ties are
settled by the whole of the open steps: the ways left are kept in alphabetical
order, from which the order of the next ones follows.

The turns of a conversation depend on each other and pass one task in order.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widewright.llm.batches import quoted
from widewright.session import stored_copy

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

SPACE = " \t\n\v\f\r"

# What the kept turns end in: nothing yet, a system, a user or an assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_NEXT = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_ASSISTANT, "u"): _USER, (_USER, "a"): _ASSISTANT}
_FOLLOWING = {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER, _USER: _ASSISTANT}
# Inserted turns that complete a conversation.
_ENDINGS = {_START: "", _SYSTEM: INSERT * 2, _USER: INSERT, _ASSISTANT: ""}
# Whatever follows, going on from the first state costs at most this much more than from the second.
_AT_MOST_MORE = {
    (_START, _SYSTEM): 0, (_START, _USER): 5, (_START, _ASSISTANT): 0,
    (_SYSTEM, _START): 10, (_SYSTEM, _USER): 5, (_SYSTEM, _ASSISTANT): 10,
    (_USER, _START): 7, (_USER, _SYSTEM): 5, (_USER, _ASSISTANT): 5,
    (_ASSISTANT, _START): 2, (_ASSISTANT, _SYSTEM): 0, (_ASSISTANT, _USER): 5,
}


class Turn(NamedTuple):
    number: int | None
    role: str
    text: str
    fault: str | None


class Edit(NamedTuple):
    """One edit: an inserted turn has no number and no role before, a deleted one no role after."""

    letter: str
    number: int | None
    role_before: str | None
    fault: str | None
    role: str | None
    text: str


@cache
def _steps(initial: str, fault: str | None) -> list[tuple[int, int, int, str]]:
    """The best way to take one turn, from every state to every other: ``from, to, cost, letters``."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for start in range(4):
        state, inserted = start, ""
        for _ in range(3):
            ways = [(state, COSTS[DELETE], DELETE)]
            if fault not in (BLANK, DUPLICATE):
                extra = TRUNCATED_COST if fault == TRUNCATED else 0
                kept = _NEXT.get((state, initial)) if initial else state
                if kept is not None:
                    ways.append((kept, extra, KEEP))
                ways.append((_FOLLOWING[state], COSTS[REROLE] + extra, REROLE))
            for to, cost, letter in ways:
                way = (cost + len(inserted) * COSTS[INSERT], inserted + letter)
                best[start, to] = min(best.get((start, to), way), way)
            state, inserted = _FOLLOWING[state], inserted + INSERT
    return [(start, to, cost, letters) for (start, to), (cost, letters) in best.items()]


class _Node:
    """A step of the tree: the letters that take one turn, and the steps that follow."""

    __slots__ = ("before", "after", "letters", "state")

    def __init__(self, before: _Node | None, letters: str, state: int) -> None:
        self.before, self.after, self.letters, self.state = before, set(), letters, state


class Repair:
    """Takes the turns of one conversation in order and gives its edits as soon as they are certain."""

    def __init__(self) -> None:
        self._final = _Node(None, "", _START)
        self._open: deque[Turn] = deque()
        # The ways left, in alphabetical order of their letters: cost and last step.
        self._ways: list[tuple[int, _Node]] = [(0, self._final)]

    def add(self, turn: Turn) -> Iterator[Edit]:
        costs = {node.state: (cost, place, node) for place, (cost, node) in enumerate(self._ways)}
        found: dict[int, tuple[int, int, str, _Node]] = {}
        for start, to, cost, letters in _steps(turn.role[:1], turn.fault):
            if start in costs:
                before, place, node = costs[start]
                way = (before + cost, place, letters, node)
                if to not in found or way[:3] < found[to][:3]:
                    found[to] = way
        kept = {
            state: way for state, way in found.items()
            if not any(other != state and way[0] > found[other][0] + _AT_MOST_MORE[other, state] for other in found)
        }
        ways = []
        for state, (cost, _, letters, before) in sorted(kept.items(), key=lambda item: item[1][1:3]):
            node = _Node(before, letters, state)
            before.after.add(node)
            ways.append((cost, node))
        self._open.append(turn)
        for _, node in self._ways:
            self._drop(node)
        self._ways = ways
        yield from self._settle()

    def _drop(self, node: _Node) -> None:
        """Forget a step that nothing follows, and those before it that led nowhere else."""
        while not node.after and node is not self._final:
            node.before.after.discard(node)
            node = node.before

    def _settle(self) -> Iterator[Edit]:
        while len(self._final.after) == 1:
            node = self._final.after.pop()
            yield from self._edits(self._final.state, node.letters, self._open.popleft())
            node.before = None
            self._final = node

    @staticmethod
    def _edits(state: int, letters: str, turn: Turn | None = None) -> Iterator[Edit]:
        for letter in letters:
            if letter in (INSERT, REROLE):
                state = _FOLLOWING[state]
            if letter == INSERT:
                yield Edit(INSERT, None, None, None, _ROLES[state], "")
            else:
                role = {KEEP: turn.role, REROLE: _ROLES.get(state), DELETE: None}[letter]
                yield Edit(letter, turn.number, turn.role, turn.fault, role, turn.text)

    def finish(self) -> Iterator[Edit]:
        """The edits still open, once no turn follows."""
        ends = [
            (cost + COSTS[INSERT] * len(_ENDINGS[node.state]), place, node) for place, (cost, node) in enumerate(self._ways)
        ]
        best = min(ends, key=lambda e: e[:2])[2]
        for _, _, node in ends:
            if node is not best:
                self._drop(node)
        yield from self._settle()
        yield from self._edits(best.state, _ENDINGS[best.state])


_EDITS = pa.schema([
    ("letter", pa.string()), ("turn", pa.int64()), ("role_before", pa.string()), ("fault", pa.string()),
    ("role", pa.string()), ("text", pa.string()),
])
_BATCH_BYTES = 4 << 20


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            yield from zip(*[c.to_pylist() for c in part.columns])


def _repair_sorted(batches: Iterator[pa.RecordBatch], key_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("key", key_type), *_EDITS])
    done: list[tuple] = []
    size = 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)

    def edits() -> Iterator[tuple]:
        repair, current, last = None, None, None
        for key, number, role, text, seen in _rows(batches):
            if repair is None or key != current:
                if repair:
                    yield from ((current, *e) for e in repair.finish())
                repair, current, last = Repair(), key, None
            words = text.rstrip(SPACE)
            # Copies with one turn number follow each other.
            fault = BLANK if not words else DUPLICATE if seen or (number, role, text) == last else None if words[-1] in ".!?" else TRUNCATED
            last = (number, role, text)
            yield from ((key, *e) for e in repair.add(Turn(number, role, text, fault)))
        if repair:
            yield from ((current, *e) for e in repair.finish())

    for row in edits():
        done.append(row)
        size += 100 + len(row[-1])
        if size > _BATCH_BYTES:
            yield batch()
            done.clear()
            size = 0
    if done:
        yield batch()


def repair_conversations(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """The edits that repair each conversation of ``turns`` (``key, turn, role, text``), in order within it.

    Returns ``key, letter, turn, role_before, fault, role, text``: the repaired
    conversation is the rows with a ``role``.  Letters are K (keep), R (another role),
    D (delete) and I (insert an empty turn).  A turn's fault is its first of blank,
    duplicate (its role and text came earlier) and truncated (its last character
    other than white space is none of ``.!?``).

    Turns are ordered by number, NULL first, then by role and text.  A NULL role
    or text is one space, so such a turn is given a role or deleted.  Rows with a
    NULL key are one conversation.  Other columns are left out.  A conversation's
    edits stay in one partition, in order, until the next shuffle.
    """
    rows = turns.select(
        F.col(quoted(key)).alias("key"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    )
    hashed = rows.withColumn("hash", F.md5(F.col("text").cast("binary")))
    # Where a text came first is found before the turns meet, so no task has to remember all texts of a conversation.
    repeated = hashed.groupBy("key", "role", "hash").agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("n"))
    repeated = stored_copy(repeated.where("n > 1").select(F.col("key").alias("k"), F.col("role").alias("r"), F.col("hash").alias("h"), "first"),
                           "repeated_turns")
    same = F.col("key").eqNullSafe(F.col("k")) & (F.col("role") == F.col("r")) & (F.col("hash") == F.col("h"))
    seen = F.coalesce(F.struct("turn") > F.col("first"), F.lit(False))
    marked = hashed.join(repeated, same, "left").select("key", "turn", "role", "text", seen.alias("seen"))
    ordered = marked.repartition("key").sortWithinPartitions("key", F.asc_nulls_first("turn"), "role", "text")
    kind = rows.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            yield from _repair_sorted(_chained(first, batches), first.schema.field("key").type)

    edits = ordered.mapInArrow(run, f"key {kind}, letter string, turn long, role_before string, fault string, role string, text string")
    return edits.withColumnRenamed("key", key)


def _chained(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


_FAULTS = (BLANK, DUPLICATE, TRUNCATED)
_LEGAL = frozenset(("su", "ua", "au"))


class _Summary:
    """Counts and digests of one conversation's edits, taken in order."""

    def __init__(self) -> None:
        self.lowest = self.number = None
        self.distinct = self.illegal = self.cost = 0
        self.faults = dict.fromkeys(_FAULTS, 0)
        self.letters: list[str] = []
        self.initial: str | None = None
        self.digest, self.parted = hashlib.sha256(), False

    def add(self, edit: Edit) -> None:
        self.letters.append(edit.letter)
        self.cost += COSTS[edit.letter] + (TRUNCATED_COST if edit.fault == TRUNCATED and edit.letter != DELETE else 0)
        if edit.letter != INSERT:
            if edit.number is not None and edit.number != self.number:
                self.lowest = edit.number if self.lowest is None else self.lowest
                self.number, self.distinct = edit.number, self.distinct + 1
            if edit.fault:
                self.faults[edit.fault] += 1
            self.illegal += self.initial is not None and self.initial + edit.role_before[:1] not in _LEGAL
            self.initial = edit.role_before[:1]
        if edit.role is not None:
            self.digest.update(f"{'\n' if self.parted else ''}{edit.role}:{edit.text}".encode())
            self.parted = True

    def row(self) -> Sequence[object]:
        gaps = 0 if self.lowest is None else self.number - self.lowest + 1 - self.distinct
        return (gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.letters), self.digest.hexdigest())


def repair_report(edits: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation of :func:`repair_conversations`, from its edits in one pass without a shuffle.

    Columns: ``key``; ``gaps``, the turn numbers missing; ``blank, duplicate,
    truncated``; ``illegal``, the neighbouring turns whose roles can't follow each
    other; ``cost``; ``audit``, the letters of the edits; and ``repaired_sha256``
    of the repaired turns, each as ``role:text``, parted by line breaks.
    """
    kind = edits.schema[key].dataType.simpleString()
    counts = ("gaps", *_FAULTS, "illegal", "cost")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, current, key_type = None, None, None
        done: list[tuple] = []

        def batch() -> pa.RecordBatch:
            types = [key_type, *[pa.int64()] * len(counts), pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names=["key", *counts, "audit", "repaired_sha256"])

        for part in batches:
            key_type = part.schema.field(0).type
            for row_key, *edit in _rows(iter((part,))):
                if summary is None or row_key != current:
                    if summary:
                        done.append((current, *summary.row()))
                    summary, current = _Summary(), row_key
                summary.add(Edit(*edit))
            if done:
                yield batch()
                done.clear()
        if summary:
            done.append((current, *summary.row()))
            yield batch()

    sent = edits.select(F.col(quoted(key)).alias("key"), *_EDITS.names)
    columns = ", ".join(f"{c} long" for c in counts)
    return sent.mapInArrow(run, f"key {kind}, {columns}, audit string, repaired_sha256 string").withColumnRenamed("key", key)
