"""Chat transcripts rebuilt from event logs and rendered for training.

A log holds events by conversation and sequence number.  They are folded in
order: a ``message`` opens a turn, a ``delta`` adds streamed text to the open
turn, an ``edit`` replaces the text of the latest turn of its role, and a
``regenerate`` takes back the latest turn so that what follows replaces it.

Every turn is then rendered as ``<s>role``, a line break, the text and ``</s>``.
Control strings inside roles and texts get a backslash after their first
character (one more if they have some already), so the rendering can be read
back without loss and no text can open or close a turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.batches import map_batches
from spendlens.llm.tables import read_table

OPEN, CLOSE = "<s>", "</s>"
CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\]|</?SYS>>)")
ESCAPED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\]|</?SYS>>)")
TURN = re.compile(r"<s>(.*?)\n(.*?)</s>", re.DOTALL)
RENDERED = "conv_id bigint, rendered string, loss_spans array<struct<start:int,end:int>>"


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def fold_events(turns: list[list[str]], kind: str | None, role: str, text: str) -> None:
    """Apply one event to the turns (role, text) so far; an unknown kind counts as a message."""
    if kind == "delta" and turns and turns[-1][0] == role:
        turns[-1][1] += text
    elif kind == "edit":
        for turn in reversed(turns):
            if turn[0] == role:
                turn[1] = text
                return
        turns.append([role, text])
    elif kind == "regenerate":
        for at in range(len(turns) - 1, -1, -1):
            if turns[at][0] == role:
                del turns[at:]
                return
    else:
        turns.append([role, text])


def render(turns: list[list[str]], learned_role: str = "assistant") -> tuple[str, list[dict]]:
    """The rendered conversation and the spans (code points, end exclusive) a loss counts."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        # A line break ends the role, so those inside a role are written out.
        head = OPEN + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
        body = escape(text)
        if role == learned_role:
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += head, body, CLOSE
        at += len(head) + len(body) + len(CLOSE)
    return "".join(parts), spans


def read_back(rendered: str) -> list[tuple[str, str]]:
    """The turns (role, text) of a rendered conversation."""
    role = lambda s: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(s))
    return [(role(m[1]), unescape(m[2])) for m in TURN.finditer(rendered)]


def render_conversations(events: DataFrame) -> DataFrame:
    """Fold and render the events (``conv_id``, ``seq``, ``kind``, ``role``, ``text``) of every conversation.

    Returns one row per conv_id, null included: ``rendered`` and ``loss_spans``.
    Null roles and texts count as empty.  Events without a sequence number come
    last; those with the same one are ordered by kind, role and text.  A
    conversation travels as a whole, since its rendering is one value; the
    events are sorted by Spark and folded as they stream by.
    """
    order = [F.asc("conv_id"), *(F.asc_nulls_last(c) for c in ("seq", "kind", "role", "text"))]
    columns = [F.col("conv_id").cast("bigint").alias("conv_id"), F.col("seq").cast("bigint").alias("seq"), "kind", "role", "text"]
    rows = events.select(*columns).repartition("conv_id").sortWithinPartitions(*order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind_of_row = pa.schema(
            [("conv_id", pa.int64()), ("rendered", pa.string()), ("loss_spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]
        )
        at, turns, begun = None, [], False
        for batch in batches:
            done = []
            for conv, kind, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "kind", "role", "text"))):
                if begun and conv != at:
                    done.append((at, *render(turns)))
                    turns = []
                at, begun = conv, True
                fold_events(turns, kind, role or "", text or "")
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done) if done else ([], [], []), kind_of_row)], schema=kind_of_row)
        if begun:
            last = zip((at, *render(turns)))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(last, kind_of_row)], schema=kind_of_row)

    return rows.mapInArrow(run, RENDERED)


def rendering_digests(rendered: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what reading the renderings back gives."""

    def run(batch: pa.RecordBatch) -> list:
        out = []
        for conv, text, spans in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "rendered", "loss_spans"))):
            turns = read_back(text)
            learned = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
            told = "".join(f"{role}\n{said}\n" for role, said in turns)
            digest = lambda s: hashlib.sha256(s.encode("utf-8", "surrogatepass")).hexdigest()
            out.append((conv, len(turns), digest(told), len(learned), digest(learned), len(text)))
        return list(zip(*out)) if out else [[]] * 6

    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return map_batches(rendered, run, schema)


def message_events(messages: DataFrame) -> DataFrame:
    """Plain messages (``conv_id``, ``turn``, ``role``, ``text``) as events."""
    return messages.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text")
