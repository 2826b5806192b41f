"""Find faults in conversations and repair their structure at the least cost.

A repaired conversation is empty, or an optional system turn followed by user and assistant turns
in alternation. Each turn is kept, deleted or given another role, and empty turns may be inserted.
The edits form a directed acyclic graph over the turns read so far and the last role left. Each
node holds one integer: its high digits are the cost so far, and below them a fixed number of
digits spells the edits from the left, with zeros at the end. So the smallest integer is the
cheapest repair, and among equally cheap ones the first in ASCII order.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LETTERS = b"\0DIKR"  # delete, insert, keep, change role; a letter's place is its digit
DELETE, INSERT, KEEP, CHANGE_ROLE = range(1, 5)
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, CHANGE_ROLE: 2}
_BITS = 3  # of a digit
_STEPS = 3  # edits that one turn can add: an edit of its own, and two insertions after it

#: The last role left: none, system, user or assistant; and the role that may follow each.
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_NONE: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_NAMES = {_USER: b"user", _ASSISTANT: b"assistant"}
_LEGAL = {b"su", b"ua", b"au"}
_SPACE = b" \t\n\x0b\x0c\r"

_REPORT = {
    "conv_id": "bigint", "turns": "bigint", "gaps": "bigint", "blank": "bigint", "duplicate": "bigint", "truncated": "bigint",
    "illegal": "bigint", "cost": "bigint", "audit": "string", "repaired_sha256": "string",
}


class _Node:
    """The best way to a node: its integer, how many edits it spells, and a digest of the turns left."""

    __slots__ = ("weight", "edits", "digest")

    def __init__(self, weight: int, edits: int, digest):
        self.weight, self.edits, self.digest = weight, edits, digest


class Repair:
    """The cheapest repair of one conversation, whose turns are added in order."""

    def __init__(self):
        self.width = _STEPS  # digits for edits in each integer
        self.nodes = {_NONE: _Node(0, 0, None)}
        self._insert()

    def _edited(self, node: _Node, edit: int, cost: int) -> int:
        return node.weight + (cost << _BITS * self.width) + (edit << _BITS * (self.width - 1 - node.edits))

    def _choose(self, ways: dict[int, list[tuple[int, _Node, bytes | None]]]) -> dict[int, _Node]:
        """Per node the way with the smallest integer; its digest takes in the turn that the way leaves."""
        chosen = {}
        for role, options in ways.items():
            weight, before, line = min(options, key=lambda way: way[0])
            digest = before.digest
            if line is not None:
                digest = digest.copy() if digest else sha256()
                digest.update(b"\n" + line if before.digest else line)
            chosen[role] = _Node(weight, before.edits + 1, digest)
        return chosen

    def _insert(self) -> None:
        """Let up to two turns be inserted here."""
        new = self.nodes
        for _ in range(2):
            ways = {}
            for role, node in new.items():
                after = _NEXT[role]
                weight = self._edited(node, INSERT, COSTS[INSERT])
                if after not in self.nodes or weight < self.nodes[after].weight:
                    ways.setdefault(after, []).append((weight, node, _NAMES[after] + b":"))
            new = self._choose(ways)
            self.nodes = self.nodes | new

    def add(self, role: bytes, text: bytes, must_go: bool, truncated: bool) -> None:
        self.width += _STEPS
        for node in self.nodes.values():
            node.weight <<= _BITS * _STEPS
        ways = {}
        for last, node in self.nodes.items():
            ways.setdefault(last, []).append((self._edited(node, DELETE, COSTS[DELETE]), node, None))
            if must_go:
                continue
            after = _NEXT[last]
            ways.setdefault(after, []).append(
                (self._edited(node, CHANGE_ROLE, COSTS[CHANGE_ROLE] + truncated), node, _NAMES[after] + b":" + text)
            )
            if role[:1] == _NAMES[after][:1] or (last == _NONE and role[:1] == b"s"):
                left = after if role[:1] != b"s" else _SYSTEM
                ways.setdefault(left, []).append((self._edited(node, KEEP, COSTS[KEEP] + truncated), node, role + b":" + text))
        self.nodes = self._choose(ways)
        self._insert()

    def result(self) -> tuple[int, str, str]:
        """Cost, letters of the edits in order, and the SHA-256 of the ``role:text`` lines left."""
        best = min((self.nodes[r] for r in (_NONE, _ASSISTANT) if r in self.nodes), key=lambda node: node.weight)
        cost = best.weight >> _BITS * self.width
        digits = f"{best.weight - (cost << _BITS * self.width):0{self.width}o}"[: best.edits]
        return cost, digits.translate({ord(str(d)): letter for d, letter in enumerate(LETTERS)}), (best.digest or sha256()).hexdigest()


class Conversation:
    """Counts the faults of one conversation, whose turns are added in order, and repairs it."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.repair, self.seen = conv_id, Repair(), set()
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = self.distinct = 0
        self.first = self.last = self.initial = None

    def add(self, turn: int | None, role: bytes, text: bytes) -> None:
        self.turns += 1
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.distinct += turn != self.last
            self.last = turn
        self.illegal += self.initial is not None and self.initial + role[:1] not in _LEGAL
        self.initial = role[:1]
        key = xxhash.xxh3_128_digest(b"%d:%b%b" % (len(role), role, text))
        said = text.strip(_SPACE)
        blank, duplicate = not said, key in self.seen
        truncated = not blank and not duplicate and said[-1:] not in (b".", b"!", b"?")
        self.seen.add(key)
        self.blank += blank
        self.duplicate += duplicate and not blank
        self.truncated += truncated
        self.repair.add(role, text, blank or duplicate, truncated)

    def report(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return (self.conv_id, self.turns, gaps, self.blank, self.duplicate, self.truncated, self.illegal, *self.repair.result())


def _in_order(conversations: DataFrame) -> DataFrame:
    text = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    return conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *text)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Faults of every conversation and its cheapest repair, one row per ``conv_id``.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken in order of
    ``turn`` (nulls first), ties by role and text; a null role or text counts as one space. A
    role is told by its initial. The first fault of each turn counts:

    - ``blank``: nothing but ASCII white space;
    - ``duplicate``: an earlier turn has the same role and text;
    - ``truncated``: the last character that isn't white space is none of ``.!?``.

    ``illegal`` counts adjacent turns that don't follow each other in a repaired conversation, and
    ``gaps`` the missing turn numbers. Keeping a turn costs nothing, a new role or an inserted empty
    turn 2, a deletion 3, and a truncated turn that stays 1. Blank and duplicate turns must go.
    ``audit`` spells the edits in order (D, I, K, R), see :func:`repaired_turns`.

    Conversations are read as streams of sorted rows, so a worker never holds a whole one: only a
    digest and a few bits of each turn.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []

        def reports() -> pa.RecordBatch:
            columns = zip(*done) if done else [[]] * len(_REPORT)
            types = [pa.string() if kind == "string" else pa.int64() for kind in _REPORT.values()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], list(_REPORT))

        for batch in batches:
            texts = (batch.column(c).cast(pa.binary()).to_pylist() for c in ("role", "text"))
            for conv_id, turn, role, text in zip(batch.column("conv_id").to_pylist(), batch.column("turn").to_pylist(), *texts):
                if current is None or conv_id != current.conv_id:
                    if current is not None:
                        done.append(current.report())
                    current = Conversation(conv_id)
                current.add(turn, role, text)
            yield reports()
            done = []
        if current is not None:
            done = [current.report()]
            yield reports()

    rows = _in_order(conversations).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return rows.mapInArrow(repair, ", ".join(f"{name} {kind}" for name, kind in _REPORT.items()))


def repaired_turns(conversations: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns that each repair leaves, numbered from 0: ``conv_id``, ``turn``, ``role``, ``text``, ``edit``.

    ``repairs`` comes from :func:`repair_conversations` over the same ``conversations``.
    """
    in_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turns = _in_order(conversations).withColumn("nth", F.row_number().over(in_turn)).drop("turn")
    edits = repairs.where("audit != ''").select("conv_id", F.posexplode(F.split("audit", "")).alias("step", "edit"))
    in_steps = Window.partitionBy("conv_id").orderBy("step")
    edits = edits.withColumn("nth", F.when(F.col("edit") != "I", F.sum((F.col("edit") != "I").cast("int")).over(in_steps)))
    left = edits.where("edit != 'D'").join(turns, ["conv_id", "nth"], "left").withColumn("turn", F.row_number().over(in_steps) - 1)
    system = F.first((F.col("edit") == "K") & F.col("role").startswith("s")).over(in_steps).cast("int")
    expected = F.when((F.col("turn") - system) % 2 == 0, "user").otherwise("assistant")
    role = F.when(F.col("edit") == "K", F.col("role")).otherwise(expected)
    return left.select("conv_id", "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit")
