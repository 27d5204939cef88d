"""Stretches of words that repeat with a period, and texts with the repetitions taken out.

A run is a stretch of words equal to themselves one period further on, which no
neighbouring word extends.  Two words a period apart are compared at the points
of a grid whose step grows with the period, so that every long enough run is met;
the grids of all periods together have about n log n points.  From such a pair
the run is measured exactly by extending the equality both ways.

Extensions are read off a run-length grammar made by recompression: blocks of
equal symbols and then pairs of neighbours are replaced in turn until one symbol
is left.  Equal stretches are replaced alike except at their edges, so a
comparison climbs the levels while the symbols agree and comes down to the first
difference, in steps that grow with the logarithm of the length.  All texts of
a batch share one grammar and all comparisons advance together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.batches import byte_words, map_batches

MIN_LENGTH = 24
MIN_PERIODS = 3
# Words in one grammar (a longer text has one of its own) and grid points compared at once.
WORDS_AT_ONCE = 200_000
PAIRS_AT_ONCE = 1_000_000
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


@dataclass
class Level:
    """Symbols of one level of the grammar and how they join into those of the next."""

    symbols: np.ndarray
    # The symbol of the next level that holds each one, and the first one that each of them holds.
    parent: np.ndarray
    first: np.ndarray
    in_blocks: bool


def _numbered(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Small numbers that are equal for equal pairs."""
    return np.unique(left.astype(np.int64) * (int(right.max(initial=0)) + 1) + right, return_inverse=True)[1].astype(np.int32)


def recompress(symbols: np.ndarray) -> list[Level]:
    """Levels of the grammar of a sequence, from its own symbols up to a single one."""
    levels, turn = [], 0
    while len(symbols) > 1:
        turn += 1
        if turn % 2:
            begins = np.append(True, symbols[1:] != symbols[:-1])
        else:
            # Symbols fall into two classes by chance; one of the first joins a following one of the second.
            side = (symbols.astype(np.uint64) + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40) & np.uint64(1)
            begins = np.append(True, (side[:-1] == 1) | (side[1:] == 0))
        first = np.flatnonzero(begins).astype(np.int32)
        if len(first) == len(symbols):
            continue
        sizes = np.diff(np.append(first, len(symbols)))
        second = sizes if turn % 2 else np.where(sizes > 1, symbols[np.minimum(first + 1, len(symbols) - 1)] + 1, 0)
        levels.append(Level(symbols, np.cumsum(begins, dtype=np.int32) - 1, np.append(first, len(symbols)).astype(np.int32), bool(turn % 2)))
        symbols = _numbered(symbols[first], second)
    return levels


def equal_length(levels: list[Level], i: np.ndarray, j: np.ndarray, way: int) -> np.ndarray:
    """How many words from ``i`` and ``j`` on are equal, going forward (``way`` 1) or backward (-1).

    Some word must differ before the sequence ends in that direction.
    """
    a, b, query = i.copy(), j.copy(), np.arange(len(i))
    stopped = []

    def edge(level: Level, at: np.ndarray) -> np.ndarray:
        """The symbol at which the parent of each symbol is entered."""
        parent = level.parent[at]
        return level.first[parent] if way > 0 else level.first[parent + 1] - 1

    def left_in_block(level: Level, at: np.ndarray) -> np.ndarray:
        parent = level.parent[at]
        return level.first[parent + 1] - at if way > 0 else at - level.first[parent] + 1

    for level in levels:
        same = level.symbols[a] == level.symbols[b]
        inside = (edge(level, a) != a) | (edge(level, b) != b)
        step = np.zeros(len(a), np.int32)
        if level.in_blocks:
            here, there = left_in_block(level, a), left_in_block(level, b)
            step = np.where(same & inside, np.minimum(here, there), 0)
            # Where only one block ends, the next symbols differ.
            rises = same & (~inside | (here == there))
        else:
            # Equal symbols end their pairs together, unless the pairs were entered at different sides.
            step = (same & inside).astype(np.int32)
            rises = same
        a, b = a + way * step, b + way * step
        stopped.append((query[~rises], a[~rises], b[~rises]))
        a, b, query = level.parent[a[rises]], level.parent[b[rises]], query[rises]
    a, b, query = (np.empty(0, np.int32),) * 3 if not len(query) else (a, b, query)
    for level, (more, x, y) in zip(reversed(levels), reversed(stopped)):
        if len(query):
            # Down to the symbols that the differing ones begin with, and past what they still share.
            a, b = (level.first[s] if way > 0 else level.first[s + 1] - 1 for s in (a, b))
            same = level.symbols[a] == level.symbols[b]
            step = np.minimum(left_in_block(level, a), left_in_block(level, b)) if level.in_blocks else 1
            step = np.where(same, step, 0)
            a, b = a + way * step, b + way * step
        a, b, query = np.concatenate([a, x]), np.concatenate([b, y]), np.concatenate([query, more])
    length = np.empty(len(i), np.int64)
    length[query] = np.abs(a - i[query])
    return length


def grid_pairs(begins: np.ndarray, sizes: np.ndarray, min_length: int, min_periods: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to compare, for texts that begin at ``begins`` with ``sizes`` words, in bounded portions."""
    most = np.where(sizes >= min_length, sizes // min_periods, 0)
    owner = np.repeat(np.arange(len(sizes)), most)
    period = np.arange(len(owner)) - np.repeat(np.cumsum(most) - most, most) + 1
    # A run of length L keeps the equality over L - period words in a row; no such stretch misses the grid.
    step = np.maximum(min_length - period, (min_periods - 1) * period)
    points = (sizes[owner] - period - 1) // step + 1
    total = np.cumsum(points)
    at = 0
    while at < len(points):
        done = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, done + PAIRS_AT_ONCE, "right")))
        count = points[at:to]
        number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        yield np.repeat(begins[owner[at:to]], count) + number * np.repeat(step[at:to], count), np.repeat(period[at:to], count)
        at = to


def find_runs(texts: list[list[bytes]], min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """All runs of some texts: rows of start and end (in the texts laid side by side with one word between) and period."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(sizes + 1) - sizes
    numbers: dict[bytes, int] = {}
    # A number of its own stands before, between and after the texts, so that nothing is equal across them.
    symbols = np.arange(sizes.sum() + len(texts) + 1, dtype=np.int32)
    own = len(symbols)
    for text, begin in zip(texts, begins.tolist()):
        symbols[begin : begin + len(text)] = [own + numbers.setdefault(word, len(numbers)) for word in text]
    levels, found = None, [np.empty((0, 3), np.int64)]
    for place, period in grid_pairs(begins, sizes, min_length, min_periods):
        equal = symbols[place] == symbols[place + period]
        place, period = place[equal].astype(np.int32), period[equal].astype(np.int32)
        if not len(place):
            continue
        levels = levels or recompress(symbols)
        end = place + period + equal_length(levels, place, place + period, 1)
        start = place - equal_length(levels, place - 1, place + period - 1, -1)
        long = end - start >= np.maximum(min_length, min_periods * period)
        found.append(np.unique(np.stack([start[long], end[long], period[long]], axis=1), axis=0))
    runs = np.concatenate(found)
    runs = runs[np.lexsort(runs.T[::-1])]
    # A stretch also repeats with the multiples of its period; the smallest one counts.
    return runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]]


def _strongest(runs: list[dict]) -> dict | None:
    return max(runs, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]), default=None)


def without_repetitions(docs: DataFrame, min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS) -> DataFrame:
    """The runs of every row of ``docs`` (``doc_id``, ``text``) and its text with one period of each left.

    Returns ``doc_id``, ``runs`` by start and period (``start`` and ``length`` in
    words), ``strongest`` (the run with most periods; among equal ones the first,
    then the one with the shortest period) and ``collapsed``, the remaining words
    joined by spaces.  Null and empty texts have no words and no runs.
    """

    def run(batch: pa.RecordBatch) -> list:
        ids, texts = batch.column("doc_id").to_pylist(), batch.column("text")
        out: list[tuple] = []
        held: list[list[bytes]] = []

        def close() -> None:
            if not held:
                return
            runs = find_runs(held, min_length, min_periods)
            sizes = [len(words) + 1 for words in held]
            begins = np.cumsum([1, *sizes])
            # Every word is dropped that some run covers after its first period.
            change = np.zeros(begins[-1] + 1, np.int32)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 1], -1)
            kept = np.cumsum(change) == 0
            cuts = np.searchsorted(runs[:, 0], begins)
            for k, words in enumerate(held):
                own = runs[cuts[k] : cuts[k + 1]]
                listed = [{"start": s - int(begins[k]), "length": e - s, "period": p} for s, e, p in own.tolist()]
                left = compress(words, kept[begins[k] : begins[k + 1]].tolist()) if listed else words
                listed.sort(key=lambda r: (r["start"], r["period"]))
                out.append((ids[len(out)], listed, _strongest(listed), b" ".join(left).decode("utf-8", "surrogatepass")))
            held.clear()

        waiting = 0
        for text in texts:
            words = byte_words(text.as_py())
            if waiting + len(words) > WORDS_AT_ONCE:
                close()
                waiting = 0
            held.append(words)
            waiting += len(words)
        close()
        return list(zip(*out)) if out else [[]] * 4

    source = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return map_batches(source, run, f"doc_id bigint, runs {RUNS}, strongest struct<start:bigint,length:bigint,period:bigint>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """Counts, the strongest run and SHA-256 digests of what :func:`without_repetitions` returns."""
    line = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    best = F.col("strongest")
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        *[best[c].alias(c) for c in ("start", "length", "period")],
        F.expr("strongest.length * 1000 div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
