"""Removal of word passages that occur more than once in a corpus.

A window is ``WINDOW`` consecutive words of one document.  Each window belongs
to the bucket of its minimiser, the smallest hash of its word k-grams.
Neighbouring windows mostly share their minimiser, so they travel together as
one packed string of words.  Equal windows always meet in one bucket, where
sorting the windows counts them exactly.  Minimisers are counted first, and only
strings whose minimiser occurs more than once travel at all.

Packed strings arrive sorted: copies of one string are told apart by comparing
neighbours and need no memory.  A bucket with more than ``MOST_HELD`` different
strings is not counted by one task; its windows are counted one by one with an
ordinary aggregate that spreads over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.batches import byte_words, map_batches
from spendlens.llm.tables import read_table
from spendlens.session import ensure_checkpoint_dir

WINDOW = 35
GRAM = 4
MOST_HELD = 20_000
PACKED = "bucket bigint, packed binary, twice boolean, doc_id bigint, text_hash bigint, start int"
FOUND = "doc_id bigint, text_hash bigint, start int, end int, packed binary, copies int"


def gram_hashes(words: list[bytes], gram: int) -> np.ndarray:
    """A well-mixed 64-bit hash of every run of ``gram`` words."""
    one = np.fromiter(map(crc32, words), np.uint64, len(words))
    mixed = np.zeros(len(words) - gram + 1, np.uint64)
    for i in range(gram):
        mixed = (mixed ^ one[i : i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed.view(np.int64)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def window_runs(words: list[bytes], window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows with one minimiser: the minimiser, first window, end, and whether it stands in the run twice."""
    if len(words) < window:
        return (np.empty(0, np.int64),) * 4
    hashes = gram_hashes(words, gram)
    lowest = sliding_minimum(hashes, window - gram + 1)
    begins = np.concatenate([[0], np.flatnonzero(lowest[1:] != lowest[:-1]) + 1])
    ends = np.append(begins[1:], len(lowest))
    # Two equal windows of one run would need their minimiser at two places.
    places = np.concatenate([[0], np.cumsum(np.isin(hashes, lowest))])
    twice = places[ends + window - gram] - places[begins] > 1
    for i in np.flatnonzero(twice).tolist():
        twice[i] = (hashes[begins[i] : ends[i] + window - gram] == lowest[begins[i]]).sum() > 1
    return lowest[begins], begins, ends, twice


def repeated_spans(strings: list[tuple[bytes, int]], window: int) -> list[list[tuple[int, int]]]:
    """For each packed string (words, copies), the word spans whose windows occur more than once among all."""
    windows = []
    for k, (packed, copies) in enumerate(strings):
        ends = [i for i, c in enumerate(packed) if c == 32] + [len(packed)]
        starts = [0] + [e + 1 for e in ends[:-1]]
        windows += [(packed[starts[i] : ends[i + window - 1]], k, i, copies) for i in range(len(starts) - window + 1)]
    windows.sort()
    spans: list[list[tuple[int, int]]] = [[] for _ in strings]
    for i, (text, k, at, copies) in enumerate(windows):
        if copies > 1 or (i and windows[i - 1][0] == text) or (i + 1 < len(windows) and windows[i + 1][0] == text):
            spans[k].append((at, at + window))
    return [merged(s) for s in spans]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans with overlapping and touching ones joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


class BucketCounter:
    """Counts the windows of one bucket after another, from packed strings that arrive sorted."""

    def __init__(self, window: int, most_held: int):
        self.window, self.most_held = window, most_held
        self.bucket, self.held, self.over, self.twice = None, [], False, False
        self.rows: list[tuple] = []

    def add(self, bucket: int, packed: bytes, twice: bool, doc: int | None, text_hash: int, start: int) -> None:
        if bucket != self.bucket:
            self.close()
            self.bucket = bucket
        self.twice |= twice
        last = self.held[-1] if self.held else None
        if last and last[0] == packed:
            length = packed.count(b" ") + 1
            if last[1] == 1:
                last[1] = 2
                self.rows.append((*last[2:4], last[4], last[4] + length, None, None))
            self.rows.append((doc, text_hash, start, start + length, None, None))
            return
        if len(self.held) >= self.most_held:
            self.pass_on()
        self.held.append([packed, 1, doc, text_hash, start])

    def pass_on(self) -> None:
        self.rows += [(doc, text_hash, start, None, packed, copies) for packed, copies, doc, text_hash, start in self.held]
        self.held, self.over = [], True

    def close(self) -> None:
        if self.over:
            self.pass_on()
        elif len(self.held) > 1 or self.twice:
            spans = repeated_spans([(packed, copies) for packed, copies, *_ in self.held], self.window)
            for (_, copies, doc, text_hash, start), own in zip(self.held, spans):
                if copies == 1:
                    self.rows += [(doc, text_hash, start + a, start + b, None, None) for a, b in own]
        self.held, self.over, self.twice = [], False, False

    def take(self) -> list[tuple]:
        rows, self.rows = self.rows, []
        return rows


def repeated_passages(docs: DataFrame, window: int = WINDOW, gram: int = GRAM, most_held: int = MOST_HELD) -> DataFrame:
    """Word spans of ``docs`` (``doc_id``, ``text``) covered by windows that occur more than once.

    Returns ``doc_id``, ``text_hash`` (XXH64 of the text) and ``spans``, an array
    of (start, end) in words, which may overlap; documents without any are left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def mark(batch: pa.RecordBatch) -> list:
        found, keys, n = [], [], []
        for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
            found.append(window_runs(byte_words(text), window, gram))
            keys.append(key)
            n.append(len(found[-1][0]))
        if not found:
            return [[]] * 4
        buckets, starts, _, twice = map(np.concatenate, zip(*found))
        return [pa.array(buckets, pa.int64()), pa.array(np.repeat(np.array(keys, np.int64), n)), pa.array(starts, pa.int32()), pa.array(twice + 1, pa.int32())]

    def pack(batch: pa.RecordBatch) -> list:
        rows = []
        for doc, text, text_hash, shared in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "text_hash", "shared"))):
            words = byte_words(text)
            runs = window_runs(words, window, gram)
            chosen = np.isin(runs[1], shared)
            for bucket, start, end, twice in zip(*(column[chosen].tolist() for column in runs)):
                rows.append((bucket, b" ".join(words[start : end + window - 1]), bool(twice), doc, text_hash, start))
        return list(zip(*rows)) if rows else [[]] * 6

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("doc_id", pa.int64()), ("text_hash", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("packed", pa.binary()), ("copies", pa.int32())]
        )
        counter = BucketCounter(window, most_held)

        def found() -> pa.RecordBatch:
            rows = counter.take()
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 6, schema)], schema=schema)

        for batch in batches:
            buckets, twice = batch.column("bucket").to_numpy(), batch.column("twice").to_numpy(zero_copy_only=False)
            # A string alone in its bucket has no equal; those at the ends of a batch may have company in the next.
            same = buckets[1:] == buckets[:-1]
            company = np.concatenate([[True], same]) | np.concatenate([same, [True]]) | twice
            rows = batch.filter(pa.array(company))
            for row in zip(*(column.to_pylist() for column in rows.columns)):
                counter.add(*row)
            yield found()
        counter.close()
        yield found()

    source = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    source = source.withColumn("key", F.coalesce("doc_id", "text_hash"))
    # A repeated window has its minimiser in two places, so most runs need not travel as text.  A run is a few numbers here.
    runs = map_batches(source.select("key", "text"), mark, "bucket bigint, key bigint, start int, n int")
    often = runs.withColumn("all", F.sum("n").over(Window.partitionBy("bucket"))).where("all > 1")
    # Texts with the same key also share these places, which only sends a few runs more.
    shared = often.groupBy("key").agg(F.collect_list("start").alias("shared"))
    texts = source.join(shared, "key").select("doc_id", "text", "text_hash", "shared")
    strings = map_batches(texts, pack, PACKED).repartition("bucket").sortWithinPartitions("bucket", "packed")
    found = strings.mapInArrow(count, FOUND).checkpoint()
    # Buckets that were too large for one task: every window by itself.
    words = F.split(F.col("packed").cast("string"), " ")
    single = found.where("packed is not null").select("doc_id", "text_hash", "start", "copies", words.alias("words"))
    single = single.select("*", F.posexplode(F.sequence(F.lit(1), F.size("words") - (window - 1))).alias("at", "first"))
    single = single.select("doc_id", "text_hash", (F.col("start") + F.col("at")).alias("start"), "copies", F.concat_ws(" ", F.slice("words", F.col("first"), window)).alias("words"))
    often = single.groupBy("words").agg(F.sum("copies").alias("n")).where("n > 1").select("words")
    single = single.join(often, "words").select("doc_id", "text_hash", "start", (F.col("start") + window).alias("end"))
    spans = found.where("packed is null").select("doc_id", "text_hash", "start", "end").unionByName(single)
    return spans.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def without_repeats(docs: DataFrame, window: int = WINDOW, gram: int = GRAM, most_held: int = MOST_HELD) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) without the words in repeated windows.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining
    words joined by spaces.  Null texts have no words; texts shorter than a
    window lose nothing; all copies of a passage go, wherever they stand.
    """
    spans = repeated_passages(docs, window, gram, most_held)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash")).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("d.text_hash") == F.col("s.text_hash"))
    joined = rows.join(spans.alias("s"), same, "left").select("d.doc_id", "d.text", "s.spans")

    def cut(batch: pa.RecordBatch) -> list:
        out = []
        for doc, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
            words, kept, at = byte_words(text), [], 0
            for start, end in merged([(s["start"], s["end"]) for s in spans or ()]):
                kept += words[at:start]
                at = end
            kept += words[at:]
            out.append((doc, len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass")))
        return list(zip(*out)) if out else [[]] * 4

    return map_batches(joined, cut, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every row of ``documents`` without repeated passages of 35 words, as a digest."""
    left = without_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
