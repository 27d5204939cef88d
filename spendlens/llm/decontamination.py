"""Benchmark passages in documents, found by winnowing.

A window is ``SPAN`` consecutive words of a benchmark item; a shorter item is
one window as a whole.  Of every window, on both sides, only the smallest hash
of its word k-grams is kept as a fingerprint.  Two equal windows have the same
smallest hash, so joining the fingerprints finds every shared window.  Around
each hit the windows are then compared word for word.

Only SQL expressions and joins are used.  Documents are handled by content, so
copies of a document are compared once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.tables import read_table, unused_name

SPAN = 13
GRAM = 6
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The same words before A-Z are lower-cased.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A benchmark of up to this many windows goes to every executor; a larger one is joined by shuffles.
BROADCAST_WINDOWS = 200_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, also where ``body`` uses it for every array element."""
    return F.transform(F.array(value), body)[0]


def normal_words(text: Column) -> Column:
    """Words of a text with A-Z lower-cased; other letters stay as they are."""
    plain = F.length(text) == F.octet_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.filter(F.split(lowered, SEPARATORS), lambda w: w != "")


def _starts(words: Column, length: int) -> Column:
    """0-based starts of all runs of ``length`` words."""
    last = F.size(words) - length
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _run(values: Column, start: Column, length: int) -> list[Column]:
    """The ``length`` elements from ``start`` on, read in place: a slice would copy the array each time."""
    return [F.get(values, start + i) for i in range(length)]


def gram_hashes(words: Column, length: int) -> Column:
    """Hash of every run of ``length`` words, by start."""
    return F.transform(_starts(words, length), lambda i: F.xxhash64(*_run(words, i, length)))


def winnowed(hashes: Column, window: int) -> Column:
    """The smallest hash of every ``window`` consecutive ones, each value once."""
    if window == 1:
        return F.array_distinct(hashes)
    return F.array_distinct(F.transform(_starts(hashes, window), lambda i: F.least(*_run(hashes, i, window))))


def text_prints(words: Column, length: int, size: int) -> Column:
    """Fingerprints of all runs of ``length`` words, from hashes of ``size`` words."""
    return let(words, lambda w: let(gram_hashes(w, size), lambda hashes: winnowed(hashes, length - size + 1)))


def benchmark_windows(benchmark: DataFrame, span: int = SPAN) -> DataFrame:
    """``item_id`` (text), ``length`` and ``window`` (its words, joined by spaces) of every item with words."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), normal_words(F.col("text")).alias("words")).where("size(words) > 0")
    length = F.least(F.size("words"), F.lit(span))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    return (
        items.select("item_id", "words", length.alias("length"), F.explode(starts).alias("start"))
        .select("item_id", "length", F.concat_ws(" ", F.slice("words", F.col("start"), F.col("length"))).alias("window"))
        .distinct()
    )


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, span: int = SPAN, gram: int = GRAM) -> DataFrame:
    """Add the words of every document that lie in an occurrence of a benchmark window.

    ``docs`` needs ``text``, ``benchmark`` needs ``item_id`` and ``text``; null
    texts have no words.  All rows and columns of ``docs`` stay.  Added are
    ``overlap_words`` (number of words of the text), ``overlap_hits`` (those
    that are hit) and ``overlap_items`` (sorted ids, as text, of the items with
    occurring windows; items without an id are left out of it).
    """
    windows = benchmark_windows(benchmark, span)
    lengths = {r.length: r.n for r in windows.groupBy("length").agg(F.count("*").alias("n")).collect()}
    small = sum(lengths.values()) <= BROADCAST_WINDOWS

    def sized(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    texts = docs.select(F.col("text").cast("string").alias("text")).where("text is not null").withColumn("digest", F.sha2("text", 256))
    hits = None
    for length in lengths:
        size = min(gram, length) if length == span else length
        prints = windows.where(F.col("length") == length)
        prints = prints.select(F.explode(text_prints(F.split("window", " "), length, size)).alias("print")).distinct()
        found = texts.select("digest", F.explode(text_prints(normal_words(F.col("text")), length, size)).alias("print"))
        found = found.join(sized(prints), "print", "left_semi").select("digest", F.lit(length).alias("length"), F.lit(size).alias("size"), "print")
        hits = found if hits is None else hits.unionByName(found)
    docs = docs.drop("overlap_words", "overlap_hits", "overlap_items")
    key = unused_name(docs, "overlap_key")
    keyed = docs.withColumn(key, F.sha2("text", 256)).withColumn(
        "overlap_words", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    )
    if hits is None:
        return keyed.withColumns({"overlap_hits": F.lit(0).cast("bigint"), "overlap_items": F.array().cast("array<string>")}).drop(key)
    prints = hits.groupBy("digest", "length", "size").agg(F.collect_set("print").alias("prints"))
    # Texts with hits, each once; then all windows around the hits.
    suspects = texts.join(prints.select("digest").distinct(), "digest", "left_semi").dropDuplicates(["digest"])
    suspects = suspects.select("digest", normal_words(F.col("text")).alias("words")).join(prints, "digest")
    places = None
    for length in lengths:
        size = min(gram, length) if length == span else length
        grams = gram_hashes(F.col("words"), size)
        at = F.filter(F.transform(grams, lambda g, i: F.when(F.array_contains("prints", g), i + 1)), lambda i: i.isNotNull())
        last = F.size("words") - length + 1
        near = F.transform(at, lambda i: F.sequence(F.greatest(i - (length - size), F.lit(1)), F.greatest(F.least(i, last), F.lit(1))))
        some = (
            suspects.where((F.col("length") == length) & (last > 0))
            .select("digest", "words", F.explode(F.array_distinct(F.flatten(near))).alias("start"))
            .select("digest", "start", (F.col("start") + length).alias("end"), F.concat_ws(" ", F.slice("words", F.col("start"), length)).alias("window"))
        )
        places = some if places is None else places.unionByName(some)
    matched = places.join(sized(windows.select("window", "item_id")), "window")

    def cover(state: Column, run: Column) -> Column:
        new = F.greatest(run["end"] - F.greatest(run["start"], state["upto"]), F.lit(0))
        return F.struct(F.greatest(state["upto"], run["end"]).alias("upto"), (state["n"] + new).alias("n"))

    runs = F.array_sort(F.collect_set(F.struct("start", "end")))
    result = matched.groupBy("digest").agg(runs.alias("runs"), F.array_sort(F.collect_set("item_id")).alias("overlap_items"))
    covered = F.aggregate("runs", F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n")), cover, lambda s: s["n"].cast("bigint"))
    result = result.select(F.col("digest").alias(key), covered.alias("overlap_hits"), "overlap_items")
    return (
        keyed.join(result, key, "left")
        .withColumn("overlap_hits", F.coalesce("overlap_hits", F.lit(0)))
        .withColumn("overlap_items", F.coalesce("overlap_items", F.array().cast("array<string>")))
        .drop(key)
    )


def is_contaminated() -> Column:
    """Whether at least a twentieth of a document's words come from benchmark windows."""
    return (F.col("overlap_hits") > 0) & (20 * F.col("overlap_hits") >= F.col("overlap_words"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark overlap of every row of ``documents``, judged against ``benchmark``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = benchmark_overlap(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        F.col("overlap_words").alias("n_words"),
        F.col("overlap_hits").alias("n_hit"),
        F.size("overlap_items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "overlap_items"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
