"""Repairs the structure of chat conversations at the least cost.

A sound conversation is an optional system turn and then pairs of a user's and an assistant's
turn.  Turns may be kept, given another role or deleted, and empty turns inserted.  The
cheapest edits are found by iterative-deepening A*: a depth-first search tries edits in the
order of their letters and gives up where the cost so far and the least cost still to come pass
a bound.  The bound rises until a path ends well, so the first such path is the answer.  States
that failed keep what they need at least, and aren't entered again with less.

Long conversations are searched a slice at a time.  For each role that may end a slice only the
cheapest edits so far are kept, which is enough, since what follows depends on that role alone.
Roles that cost ``AHEAD`` more than another are left out: fewer edits lead from one to the other.

The search sees roles, digests and faults but no texts.  A task holds some 100 bytes for each
turn of a conversation, however long the texts are.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Costs of a new role, a deletion, an insertion and a truncated turn that stays.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Where a conversation stands: nothing yet, or after a turn of the system, a user or an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLE = {USER: "user", ASSISTANT: "assistant"}
#: Turns searched at once.
SLICE = 16
#: What it costs at most to go on from another state: a system turn deleted and a turn inserted.
AHEAD = DELETE + INSERT
#: Letters in a batch of results, about.
TOGETHER = 1 << 20
BLANKS = " \t\n\x0b\x0c\r"
PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _next(state: int) -> int:
    """The role that must follow, apart from a system turn at the start."""
    return ASSISTANT if state == USER else USER


def _kept(state: int, role: str) -> int | None:
    """Where a kept turn leads; None where its role can't stand."""
    after = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(role)
    return after if after == _next(state) or (after == SYSTEM and state == START) else None


def search(turns: list[tuple[str, str]], starts: list[tuple[str, int, int]], ends: tuple, closing: bool, limit: float = math.inf) -> tuple[int, str] | None:
    """The least cost and its edits, the first in ASCII order of those that cost as little.

    ``turns`` are roles' initials and faults, ``starts`` earlier edits with their costs and states.
    Only at the end of a conversation (``closing``) may turns be inserted after the last one.
    None if it takes more than ``limit``.
    """
    least = [0] * (len(turns) + 1)
    for at in range(len(turns) - 1, -1, -1):
        role, fault = turns[at]
        known = DELETE if fault in ("blank", "duplicate") else TRUNCATED * (fault == "truncated") + REROLE * (role not in ("s", "u", "a"))
        least[at] = least[at + 1] + min(known, DELETE)
    needs = {}

    def need(at: int, state: int) -> float:
        return needs.get((at, state), least[at])

    def edits(at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """Letter, cost and new state of each edit, in the order of the letters."""
        if at < len(turns):
            yield "D", DELETE, at + 1, state
        if at < len(turns) or closing:
            yield "I", INSERT, at, _next(state)
        if at < len(turns) and turns[at][1] not in ("blank", "duplicate"):
            role, fault = turns[at]
            more = TRUNCATED * (fault == "truncated")
            kept = _kept(state, role)
            if kept is not None:
                yield "K", more, at + 1, kept
            yield "R", REROLE + more, at + 1, _next(state)

    def deeper(at: int, state: int, left: float) -> str | None:
        if at == len(turns) and state in ends:
            return ""
        lowest = math.inf
        for letter, cost, to, after in edits(at, state):
            if cost + need(to, after) <= left:
                rest = deeper(to, after, left - cost)
                if rest is not None:
                    return letter + rest
            lowest = min(lowest, cost + need(to, after))
        needs[at, state] = lowest
        return None

    starts = sorted(starts)
    while True:
        bound = min(cost + need(0, state) for _, cost, state in starts)
        if bound > limit or bound == math.inf:
            return None
        for before, cost, state in starts:
            if cost + need(0, state) <= bound:
                found = deeper(0, state, bound - cost)
                if found is not None:
                    return bound, before + found


class Conversation:
    """Takes a conversation turn by turn and finds its faults and the cheapest edits."""

    def __init__(self):
        self.turns, self.starts, self.seen = [], [("", 0, START)], set()
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.numbers = 0
        self.first = self.last = self.role = None

    def add(self, turn: int | None, role: str, fault: str | None, same: bytes) -> None:
        if turn is not None:
            self.numbers += turn != self.last
            self.first, self.last = turn if self.first is None else self.first, turn
        if fault != "blank" and same in self.seen:
            fault = "duplicate"
        self.seen.add(same)
        if fault:
            self.faults[fault] += 1
        self.illegal += self.role is not None and self.role + role not in ("su", "ua", "au")
        self.role = role
        if len(self.turns) == SLICE:
            every = (START, SYSTEM, USER, ASSISTANT)
            limit = search(self.turns, self.starts, every, False)[0] + AHEAD
            reached = [(end, search(self.turns, self.starts, (end,), False, limit)) for end in every]
            self.starts, self.turns = [(found[1], found[0], end) for end, found in reached if found], []
        self.turns.append((role, fault))

    def plan(self) -> tuple:
        """The values of the columns in ``PLAN``."""
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return gaps, *self.faults.values(), self.illegal, *search(self.turns, self.starts, (START, ASSISTANT), True)


def in_order(conversations: DataFrame) -> DataFrame:
    """The turns with their order: by ``turn`` (null first), then by role and a digest of the text.

    A null role or text is one space.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    turns = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    return turns.withColumn("same", F.unhex(F.sha2(F.concat_ws("\0", "role", "text").cast("binary"), 256)))


def _streamed(rows: DataFrame, order: list, run: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """``run`` over the rows of a task: whole conversations, each in order, none held as a whole.

    The number of tasks is given, since Spark would merge parts by their bytes, which say little about the work.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _mapped(rows.repartition(parts, "conv_id").sortWithinPartitions("conv_id", *order), run, schema)


def _mapped(rows: DataFrame, run: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    made = StructType.fromDDL(f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {schema}")

    def batched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = run(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        types = to_arrow_schema(made)
        while held := list(_about(found, TOGETHER)):
            yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*held, strict=True), types, strict=True)], schema=types)

    return rows.mapInArrow(batched, made)


def _about(rows: Iterator[tuple], letters: int) -> Iterator[tuple]:
    """The next rows, until their last columns hold so many letters."""
    for row in rows:
        yield row
        letters -= 50 + len(row[-1])
        if letters < 0:
            return


def _fault(text: Column) -> Column:
    """What a turn's text shows by itself."""
    return (F.when(~text.rlike(rf"[^{BLANKS}]"), F.lit("blank"))
            .when(~text.rlike(rf"[.!?][{BLANKS}]*\z"), F.lit("truncated")))


def repair_plans(conversations: DataFrame) -> DataFrame:
    """The faults of each conversation and the cheapest edits that mend it.

    Per ``conv_id`` of the input (``conv_id``, ``turn``, ``role``, ``text``; others are ignored):
    ``gaps`` in the turn numbers; the turns that are ``blank``, ``duplicate`` (role and text came
    earlier) or ``truncated`` (no end of a sentence), each counted by its first fault; ``illegal``
    neighbours; ``cost`` and ``audit``, a letter for each edit: Keep, Rerole, Delete, Insert.  Blank and
    duplicate turns are always deleted.  Rows with a null ``conv_id`` are one conversation, and
    repeated rows are duplicates.  See :func:`in_order` for null turns, roles and texts.
    """
    turns = in_order(conversations).select("conv_id", "turn", F.substring("role", 1, 1).alias("first"), _fault(F.col("text")).alias("fault"), "same", "role")

    def plans(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, itemgetter(0)):
            conversation = Conversation()
            for _, turn, first, fault, same, _ in own:
                conversation.add(turn, first, fault, same)
            yield conv_id, *conversation.plan()

    return _streamed(turns, ["turn", "role", "same"], plans, PLAN)


def _edited(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Roles and texts after the edits."""
    state = START
    for edit in audit:
        role, text = next(turns) if edit != "I" else ("", "")
        if edit == "K":
            state = _kept(state, role[:1])
            yield role, text
        elif edit != "D":
            state = _next(state)
            yield ROLE[state], text


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the edits in ``plans``: ``conv_id``, ``number`` from 0, ``role`` and ``text``."""
    turns = in_order(conversations).withColumn("audit", F.lit(None).cast("string"))
    plan = plans.select("conv_id", "audit")

    def mend(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, itemgetter(0)):
            audit = next(own)[-1]
            for number, turn in enumerate(_edited(audit, (row[2:4] for row in own))):
                yield conv_id, number, *turn

    both = turns.unionByName(plan, allowMissingColumns=True)
    return _streamed(both, [F.col("audit").isNull(), "turn", "role", "same"], mend, "number long, role string, text string")


def fingerprints(turns: DataFrame) -> DataFrame:
    """``sha256`` of each conversation's ``role:text`` lines.

    Takes what :func:`repaired_turns` returns, whose tasks hold whole conversations in order.
    """
    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256()
            for _, number, role, text in own:
                digest.update(("\n" * (number > 0) + f"{role}:{text}").encode("utf-8", "surrogatepass"))
            yield conv_id, digest.hexdigest()

    return _mapped(turns, digests, "sha256 string")
