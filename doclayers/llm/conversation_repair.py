"""Repairs the turn structure of conversations at the least cost.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn. Each turn may be kept (K, free), given another role (R, 3) or
deleted (D, 4), and empty user or assistant turns may be inserted anywhere (I, 3).
Blank and repeated turns have to go; a truncated turn that stays costs 3 more.

The cheapest edits are found by depth-first branch and bound with an explicit
stack. A prefix of edits is dropped when its cost and the least that the remaining
turns must cost exceed the best repair known, or when an earlier prefix reached the
same turn and state with a smaller (cost, edits). Nothing else is dropped, so the
repair that is left when the stack is empty is the best one; ties go to the edits
that come first in ASCII order.

Long conversations are searched in stretches of ``STRETCH`` turns. Each stretch
hands on the best prefix for every state it can end in; what these have in common
is settled and put aside.
"""

from __future__ import annotations

import hashlib
import os
import pickle
from collections.abc import Iterator
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
STRETCH = 64
#: From any state, one insertion and one deletion at most make up for having reached another state.
STATE_COST = INSERT_COST + DELETE_COST
#: Text of one conversation that is held in memory; the rest waits in a file of the task.
HELD_BYTES = 16 << 20

#: States of a conversation: nothing yet, after the system turn, after a user turn, after a pair.
START, SYSTEM, USER, PAIR = range(4)
NEXT = {
    (START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (PAIR, "u"): USER, (USER, "a"): PAIR,
}
#: The role that a rewritten or inserted turn takes in each state, and the state after it.
MADE = {START: ("user", USER), SYSTEM: ("user", USER), PAIR: ("user", USER), USER: ("assistant", PAIR)}
LEGAL = {"su", "ua", "au"}

_SPACE = " \t\n\x0b\x0c\r"

Prefix = tuple[int, str]


def search(marks: list[tuple[str, bool, bool]], entries: dict[int, Prefix], last: bool) -> dict[int, Prefix]:
    """The least ``(cost, edits)`` for each state after the turns ``marks``.

    A mark is ``(role initial, must go, truncated)``. ``entries`` are the prefixes
    to continue, by state. After the ``last`` turns only finished conversations
    count, and the best of them is returned as the state ``PAIR``.
    """
    n = len(marks)
    least = [0] * (n + 1)
    for i in range(n - 1, -1, -1):
        initial, gone, cut = marks[i]
        kept = (0 if initial in ("s", "u", "a") else REROLE_COST) + (TRUNCATED_COST if cut else 0)
        least[i] = least[i + 1] + (DELETE_COST if gone else min(kept, DELETE_COST))
    slack = 0 if last else STATE_COST
    best: dict[int, Prefix] = {}
    limit = float("inf")
    reached: dict[tuple[int, int], Prefix] = {}
    stack = [(cost, edits, 0, state) for state, (cost, edits) in sorted(entries.items(), key=lambda e: e[1], reverse=True)]
    while stack:
        cost, edits, i, state = stack.pop()
        if cost + least[i] > limit:
            continue
        known = reached.get((i, state))
        if known is not None and known <= (cost, edits):
            continue
        reached[i, state] = (cost, edits)
        if i == n and not (last and state in (SYSTEM, USER)):
            end = PAIR if last else state
            if end not in best or (cost, edits) < best[end]:
                best[end] = (cost, edits)
                limit = min(limit, cost + slack)
        role, after = MADE[state]
        steps = [(cost + INSERT_COST, edits + INSERT, i, after)]
        if i < n:
            initial, gone, cut = marks[i]
            extra = TRUNCATED_COST if cut else 0
            steps.append((cost + DELETE_COST, edits + DELETE, i + 1, state))
            if not gone:
                steps.append((cost + REROLE_COST + extra, edits + REROLE, i + 1, after))
                if (state, initial) in NEXT:
                    steps.append((cost + extra, edits + KEEP, i + 1, NEXT[state, initial]))
        stack.extend(sorted(steps, key=lambda s: (s[0] + least[s[2]], -s[2], s[1]), reverse=True))
    return {state: found for state, found in best.items() if found[0] <= limit}


def cheapest_edits(marks: list[tuple[str, bool, bool]]) -> Prefix:
    """Cost and edits of the best repair of a conversation of any length."""
    settled, fronts = [], {START: (0, "")}
    for at in range(0, max(len(marks), 1), STRETCH):
        fronts = search(marks[at : at + STRETCH], fronts, at + STRETCH >= len(marks))
        shared = os.path.commonprefix([edits for _, edits in fronts.values()])
        settled.append(shared)
        fronts = {state: (cost, edits[len(shared) :]) for state, (cost, edits) in fronts.items()}
    (cost, rest), = fronts.values()
    return cost, "".join(settled) + rest


class _Conversation:
    """The turns of one conversation, taken in order; texts beyond ``HELD_BYTES`` wait in a file."""

    def __init__(self, key):
        self.key = key
        self.roles, self.flaws, self.digests = [], bytearray(), []
        self.turns, self.first, self.last, self.illegal = 0, None, None, 0
        self.texts = SpooledTemporaryFile(HELD_BYTES)

    def add(self, turn, role: str, text: str) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        if self.roles and self.roles[-1] + role[:1] not in LEGAL:
            self.illegal += 1
        self.roles.append(role[:1])
        solid = text.rstrip(_SPACE)
        self.flaws.append(1 if not solid else 2 if solid[-1] not in ".!?" else 0)
        self.digests.append(hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=8).digest())
        pickle.dump((role, text), self.texts, 5)

    def repair(self) -> dict:
        """Faults, cost and edits. A message counts as repeated by a 64-bit digest."""
        flaws = np.frombuffer(bytes(self.flaws), np.uint8)
        digests = np.frombuffer(b"".join(self.digests), np.uint64)
        repeated = np.ones(len(digests), bool)
        repeated[np.unique(digests, return_index=True)[1]] = False
        blank, repeated = flaws == 1, repeated & (flaws != 1)
        cut = (flaws == 2) & ~repeated
        cost, edits = cheapest_edits(list(zip(self.roles, (blank | repeated).tolist(), cut.tolist())))
        return {
            "gaps": self.last - self.first + 1 - self.turns if self.turns else 0,
            "blank": int(blank.sum()), "duplicate": int(repeated.sum()), "truncated": int(cut.sum()),
            "illegal": self.illegal, "cost": cost, "audit": edits,
        }

    def repaired(self, edits: str) -> Iterator[tuple[str, str, str]]:
        """``(edit, role, text)`` of every turn that the edits leave or add."""
        self.texts.seek(0)
        state = START
        for edit in edits:
            role, text = ("", "") if edit == INSERT else pickle.load(self.texts)
            if edit == DELETE:
                continue
            if edit == KEEP:
                state = NEXT[state, role[:1]]
            else:
                role, state = MADE[state]
            yield edit, role, text


def _conversations(batches) -> Iterator[_Conversation]:
    """Conversations from rows sorted by id and turn."""
    now = None
    for batch in batches:
        for key, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if now is None or now.key != key:
                if now is not None:
                    yield now
                    now.texts.close()
                now = _Conversation(key)
            now.add(turn, role, text)
    if now is not None:
        yield now
        now.texts.close()


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Record batches of about ``limit`` characters of text."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + sum(len(v) for v in row if isinstance(v, str))
        if size > limit:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _sorted_turns(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """Each conversation in one task, in order; NULL roles and texts read as one space."""
    space = F.lit(" ")
    rows = turns.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), space).alias("role"), F.coalesce(F.col(text), space).alias("text"),
    )
    # With a given number of partitions Spark doesn't merge small ones, which are quick to read and slow to repair.
    n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n, "conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")


def _run(turns: DataFrame, make, fields: list[tuple[str, T.DataType, pa.DataType]]) -> DataFrame:
    id_type = turns.schema["conv_id"].dataType
    names = [name for name, _, _ in fields]

    def run(batches):
        first = next(batches, None)
        if first is None:
            return

        def again():
            yield first
            yield from batches

        schema = pa.schema([("conv_id", first.schema.field(0).type), *((name, kind) for name, _, kind in fields)])
        yield from _in_batches((row for c in _conversations(again()) for row in make(c)), schema)

    return turns.mapInArrow(run, T.StructType([T.StructField("conv_id", id_type), *(T.StructField(n, t) for n, (_, t, _) in zip(names, fields))]))


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def repair_report(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cost and edits of its repair, and a digest of the result.

    ``gaps`` counts turn numbers that are missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault;
    ``illegal`` counts neighbours whose roles don't follow each other; ``audit`` has
    a letter per edit; ``repaired_sha256`` is over the lines ``role:text``.

    Turns are read in order of ``turn``, NULLs first, equal ones by role and text.
    NULL roles and texts count as one space, so such texts are blank. Repeated rows
    are repeated turns. Rows without ``conv_id`` are one conversation. No rows give
    no rows; other columns are ignored. Texts may be of any length. The digest and
    the edits of a conversation run over all its turns in order, so one task reads
    them, as a stream: it keeps some 100 bytes for each turn, not the texts.
    """

    def make(c: _Conversation):
        found = c.repair()
        digest, between = hashlib.sha256(), ""
        for _, said_by, said in c.repaired(found["audit"]):
            digest.update(f"{between}{said_by}:{said}".encode())
            between = "\n"
        yield (c.key, *(found[k] for k in COUNTS), found["audit"], digest.hexdigest())

    fields = [(k, T.LongType(), pa.int64()) for k in COUNTS] + [(k, T.StringType(), pa.string()) for k in ("audit", "repaired_sha256")]
    return _run(_sorted_turns(turns, conv_id, turn, role, text), make, fields)


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired turns ``(conv_id, turn, role, text, edit)``, numbered from 0 in each conversation.

    ``edit`` tells kept (K), rewritten (R) and inserted (I) turns apart. Order, NULLs
    and repeated rows are treated as in :func:`repair_report`. A conversation of which
    nothing can be saved has no rows.
    """

    def make(c: _Conversation):
        for i, (edit, said_by, said) in enumerate(c.repaired(c.repair()["audit"])):
            yield c.key, i, said_by, said, edit

    strings = [(k, T.StringType(), pa.string()) for k in ("role", "text", "edit")]
    return _run(_sorted_turns(turns, conv_id, turn, role, text), make, [("turn", T.LongType(), pa.int64()), *strings])
