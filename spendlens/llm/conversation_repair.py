"""Repair of broken conversations with the fewest and cheapest edits.

A sound conversation is an optional system message followed by pairs of a user
and an assistant message.  Messages may be kept, given another role or deleted,
and empty ones inserted; each edit has a cost, and blank or repeated messages
must go.  The result is the cheapest sequence of edits that gives a sound
conversation; among equally cheap ones, the first in the order of their letters.

The repair grammar is in Chomsky normal form.  A symbol stands for all messages
that lead from one point of a sound conversation to another, and a rule joins
two such symbols that meet at a point.  A cell of the parse chart holds, for each
symbol over a span of messages, the least (cost, edits); cells of single messages
are closed under insertion first.  Since every rule may join at any point, a
derivation can be cut between any two messages: a longer span needs one split
only, and spans are combined bottom-up in doubling lengths instead of all spans
at all splits.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.tables import WHITE_SPACE

# Points of a conversation: before any message, after the system's, the user's and the assistant's.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
FOLLOWING = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
ROLES = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
SENTENCE_ENDS = (".", "!", "?")

# Least (cost, edits) for each symbol, a pair of points.
Cell = dict[tuple[int, int], tuple[int, str]]
REPAIRED = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
    "repaired array<struct<role:string,text:string>>"
)


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans together."""
    out: Cell = {}
    for (a, b), (cost, edits) in left.items():
        for c in range(4):
            more = right.get((b, c))
            if more is not None:
                new = (cost + more[0], edits + more[1])
                if (a, c) not in out or new < out[a, c]:
                    out[a, c] = new
    return out


def best_of(*cells: Cell) -> Cell:
    out: Cell = {}
    for cell in cells:
        for symbol, found in cell.items():
            out[symbol] = min(found, out.get(symbol, found))
    return out


NOTHING: Cell = {(p, p): (0, "") for p in range(4)}
_ONE_INSERTED: Cell = {(p, q): (INSERT_COST, INSERT) for (p, role), q in FOLLOWING.items() if role in ROLES}
# Two insertions lead from any point as far as more of them could.
INSERTED = best_of(NOTHING, _ONE_INSERTED, joined(_ONE_INSERTED, _ONE_INSERTED))


def message_cell(initial: str, fault: str | None) -> Cell:
    """The cell of one message, with any insertions around it."""
    options: list[Cell] = [{(p, p): (DELETE_COST, DELETE) for p in range(4)}]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault == "truncated" else 0
        options += [{(p, q): (extra, KEEP)} for (p, role), q in FOLLOWING.items() if role == initial]
        options += [{(p, q): (extra + REROLE_COST, REROLE)} for (p, role), q in FOLLOWING.items() if role in ROLES]
    return joined(joined(INSERTED, best_of(*options)), INSERTED)


def cheapest_edits(cells: list[Cell]) -> tuple[int, str]:
    """(cost, edits) that turn messages with these cells into a sound conversation."""
    if not cells:
        return 0, ""
    while len(cells) > 1:
        pairs = [joined(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[len(pairs) * 2 :]
    return min(cells[0][START, end] for end in (START, AFTER_ASSISTANT) if (START, end) in cells[0])


def edited(messages: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The messages (role, text) after a sequence of edits."""
    out, at, rest = [], START, iter(messages)
    for edit in edits:
        role, text = next(rest) if edit != INSERT else ("", "")
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = ROLES["a" if at == AFTER_USER else "u"]
        at = FOLLOWING[at, role[0]]
        out.append((role, text))
    return out


class Repair:
    """One conversation whose messages arrive in order."""

    cells: dict[tuple[str, str | None], Cell] = {}

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.messages: list[tuple[str, str]] = []
        self.faults: list[str | None] = []
        self.turns: set[int] = set()
        self.seen: set[tuple[str, str]] = set()

    def add(self, turn: int | None, role: str, text: str) -> None:
        said = text.rstrip(WHITE_SPACE)
        if not said:
            fault = "blank"
        elif (role, text) in self.seen:
            fault = "duplicate"
        else:
            fault = None if said.endswith(SENTENCE_ENDS) else "truncated"
        self.seen.add((role, text))
        self.messages.append((role, text))
        self.faults.append(fault)
        if turn is not None:
            self.turns.add(turn)

    def result(self) -> tuple:
        initials = [role[:1] for role, _ in self.messages]
        chart = []
        for key in zip(initials, self.faults):
            if key not in self.cells:
                self.cells[key] = message_cell(*key)
            chart.append(self.cells[key])
        cost, edits = cheapest_edits(chart)
        illegal = sum((a, b) not in (("s", "u"), ("u", "a"), ("a", "u")) for a, b in zip(initials, initials[1:]))
        gaps = max(self.turns) - min(self.turns) + 1 - len(self.turns) if self.turns else 0
        repaired = [{"role": role, "text": text} for role, text in edited(self.messages, edits)]
        return (self.conv_id, gaps, *map(self.faults.count, ("blank", "duplicate", "truncated")), illegal, cost, edits, repaired)


def repair_conversations(messages: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``messages`` (``conv_id``, ``turn``, ``role``, ``text``).

    Messages are taken by turn, null turns first, and by role and text within a
    turn.  Returns one row per conv_id, null included: ``gaps`` (turns missing
    between the first and the last), the number of ``blank``, ``duplicate`` and
    ``truncated`` messages (a message counts for the first of these faults) and
    of ``illegal`` neighbours, then ``cost`` and ``audit`` of the repair, one
    letter for each edit (Keep, Rerole, Delete, Insert), and the ``repaired``
    messages.  Null roles and texts count as a space.  A conversation travels as
    a whole, since its repair is one value; Spark sorts the messages and they
    are taken in as they stream by.
    """
    filled = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = messages.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), *filled)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        integers = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")
        message = pa.struct([("role", pa.string()), ("text", pa.string())])
        schema = pa.schema([*((name, pa.int64()) for name in integers), ("audit", pa.string()), ("repaired", pa.list_(message))])
        current: Repair | None = None
        for batch in batches:
            done = []
            for conv, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or conv != current.conv_id:
                    if current is not None:
                        done.append(current.result())
                    current = Repair(conv)
                current.add(turn, role, text)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(current.result(), schema)], schema=schema)

    return rows.mapInArrow(run, REPAIRED)


def with_every_conversation(repaired: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """``repaired`` with a row for each of ``conv_ids`` that has no messages left: no faults, no edits, nothing repaired."""
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    known = conv_ids.select(F.col("conv_id").cast("bigint").alias("wanted")).distinct()
    out = known.join(repaired, F.col("wanted").eqNullSafe(F.col("conv_id")), "left").fillna(0, numbers).fillna("", ["audit"])
    nothing = F.array().cast("array<struct<role:string,text:string>>")
    return out.select(F.col("wanted").alias("conv_id"), *numbers, "audit", F.coalesce("repaired", nothing).alias("repaired"))


def repair_digests(repaired: DataFrame) -> DataFrame:
    """The repaired messages as one SHA-256 digest of their ``role:text`` lines."""
    lines = F.transform("repaired", lambda m: F.concat(m["role"], F.lit(":"), m["text"]))
    return repaired.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")
