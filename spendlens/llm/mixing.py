"""Mixing sources to target weights by min-cost flow.

A document may belong to several sources.  Documents are summed up by
membership pattern (the set of their sources), so the flow problem has one node
per pattern and per source, whatever the number of documents.  Sources that no
chain of shared documents connects are problems of their own.  Words flow from
patterns to the quotas of their sources; the second and third use of the same
words cost more and more, so nothing is repeated while unused words are left.

The flow of a pattern then becomes a choice of documents: whole rounds over all
of them, and one partial round over the first documents in a seeded random
order.  The document at which the partial round ends gives only the words that
are still missing, so the pattern's flow is met exactly.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.tables import read_table, unused_name
from spendlens.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
BINS = 4096


def weighted_targets(sizes: dict[str | None, int], weights: tuple = SOURCE_WEIGHTS, most: float = MAX_COPIES) -> dict[str | None, float]:
    """Share the sum of ``sizes`` by weight, no source above ``most`` times its size.

    Sources take the weights in turn, ordered by code point with null last.
    What a source cannot take is shared again among the others.
    """
    ordered = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(ordered)}
    targets: dict[str | None, float] = {}
    left, free = float(sum(sizes.values())), set(ordered)
    while free:
        unit = left / sum(weight[s] for s in free)
        full = [s for s in ordered if s in free and unit * weight[s] > most * sizes[s]]
        if not full:
            targets |= {s: unit * weight[s] for s in free}
            break
        for s in full:
            targets[s] = float(most * sizes[s])
            left -= targets[s]
            free.remove(s)
    return targets


def connected_patterns(patterns: dict[tuple, int]) -> list[dict[tuple, int]]:
    """The patterns in groups that share no source with each other."""
    group_of: dict[str | None, dict[tuple, int]] = {}
    for name, words in patterns.items():
        joined = {name: words}
        for group in {id(group_of[s]): group_of[s] for s in name if s in group_of}.values():
            # The smaller group moves, so that many patterns are joined quickly.
            small, joined = sorted((joined, group), key=len)
            joined |= small
            group_of |= {s: joined for member in small for s in member}
        group_of |= dict.fromkeys(name, joined)
    return list({id(group): group for group in group_of.values()}.values())


def route_words(patterns: dict[tuple, int], quotas: dict[str | None, int], max_copies: int = MAX_COPIES) -> dict[tuple, int]:
    """Words that each pattern gives, at the least total cost of repetition.

    The n-th use of a pattern's words costs n squared for each word, so repeats spread evenly.
    """
    flow: dict[tuple, int] = {}
    for group in connected_patterns(patterns):
        flow |= cheapest_flow(group, quotas, max_copies)
    return flow


def cheapest_flow(patterns: dict[tuple, int], quotas: dict[str | None, int], max_copies: int) -> dict[tuple, int]:
    """The min-cost flow from patterns to the quotas of their sources, by successive cheapest paths."""
    names = list(patterns)
    sources = {s: len(names) + 1 + i for i, s in enumerate(dict.fromkeys(s for name in names for s in name))}
    end = len(names) + len(sources) + 1
    arcs: list[list] = []  # target, capacity, cost; the reverse arc is at index ^ 1
    leaving: list[list[int]] = [[] for _ in range(end + 1)]

    def connect(a: int, b: int, capacity: int, cost: int) -> None:
        leaving[a].append(len(arcs))
        arcs.append([b, capacity, cost])
        leaving[b].append(len(arcs))
        arcs.append([a, 0, -cost])

    for i, name in enumerate(names, 1):
        for copy in range(1, max_copies + 1):
            connect(0, i, patterns[name], copy * copy)
        for s in name:
            connect(i, sources[s], max_copies * patterns[name], 0)
    for s, node in sources.items():
        connect(node, end, quotas[s], 0)

    while True:
        cost, through, waiting = {0: 0}, {}, deque([0])
        while waiting:
            at = waiting.popleft()
            for k in leaving[at]:
                to, capacity, step = arcs[k]
                if capacity > 0 and cost[at] + step < cost.get(to, float("inf")):
                    cost[to], through[to] = cost[at] + step, k
                    waiting.append(to)
        if end not in cost:
            break
        path, at = [], end
        while at:
            path.append(through[at])
            at = arcs[through[at] ^ 1][0]
        words = min(arcs[k][1] for k in path)
        for k in path:
            arcs[k][1] -= words
            arcs[k ^ 1][1] += words
    return {name: sum(arcs[k ^ 1][1] for k in leaving[i] if arcs[k][0] > len(names)) for i, name in enumerate(names, 1)}


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def mix_sources(
    docs: DataFrame,
    sources: Column,
    size: Column,
    targets: Callable[[dict[str | None, int]], dict[str | None, float]] = weighted_targets,
    max_copies: int = MAX_COPIES,
    seed: int = 17,
) -> DataFrame:
    """Add what a mix takes from every row of ``docs``.

    ``sources`` is an array of source names (null is a source of its own) and
    ``size`` a word count.  ``targets`` turns the size of each source into its
    target.  ``docs`` needs ``doc_id``; all other columns stay.  Added are
    ``mix_size``, ``mix_taken`` (words taken, repeats counted,
    at most ``max_copies`` times the size), ``mix_pattern`` (the document's
    sources as JSON).  Rows of an empty table give an empty result; rows without
    words take nothing.  Equal rows are treated alike, so reruns agree.

    One row for each source and combination of sources is held in memory.
    Columns that have the name of an added one are replaced.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    order, plan_name = unused_name(docs, "mix_order"), unused_name(docs, "mix_plan")
    rows = docs.withColumns(
        {
            "mix_pattern": F.to_json(F.array_sort(F.array_distinct(sources))),
            "mix_size": size,
            order: F.xxhash64(F.lit(seed), F.col("doc_id")),
        }
    ).drop("mix_taken")
    bare = rows.select("doc_id", "mix_pattern", "mix_size", F.col(order).alias("mix_order")).checkpoint()
    binned = bare.withColumn("bin", F.pmod(F.shiftright("mix_order", 20), F.lit(BINS)))
    sums = bare.groupBy("mix_pattern").agg(F.sum("mix_size").alias("words")).checkpoint()
    found = sums.collect()
    patterns = {tuple(json.loads(r.mix_pattern)): r.words for r in found}
    sizes: dict[str | None, int] = {}
    for name, words in patterns.items():
        for s in name:
            sizes[s] = sizes.get(s, 0) + words
    quotas = {s: round(t) for s, t in targets(sizes).items()}
    flow = route_words(patterns, quotas, max_copies)
    names = {tuple(json.loads(r.mix_pattern)): r.mix_pattern for r in found}
    rounds = spark.createDataFrame(
        [(names[p], w // max(patterns[p], 1), w % max(patterns[p], 1)) for p, w in flow.items()],
        "mix_pattern string, rounds bigint, rest bigint",
    )
    # The partial round of a pattern ends in one of its bins: find the bin, then the document.
    bins = binned.groupBy("mix_pattern", "bin").agg(F.sum("mix_size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("mix_pattern").orderBy("bin"))
    last_bin = (
        bins.withColumn("upto", upto)
        .join(F.broadcast(rounds), "mix_pattern")
        .where("upto >= rest and upto - words < rest")
        .select("mix_pattern", "bin", (F.col("rest") - F.col("upto") + F.col("words")).alias("missing"))
    )
    by_order = Window.partitionBy("mix_pattern").orderBy("mix_order", "doc_id", "mix_size")
    last = (
        binned.join(F.broadcast(last_bin), ["mix_pattern", "bin"])
        .groupBy("mix_pattern", "bin", "missing", "mix_order", "doc_id", "mix_size")
        .agg(F.count("*").alias("alike"))
        .withColumn("words", F.col("mix_size") * F.col("alike"))
        .withColumn("upto", F.sum("words").over(by_order))
        .where("upto >= missing and upto - words < missing")
        .select(
            "mix_pattern",
            F.struct("bin", "mix_order", F.coalesce("doc_id", F.lit(-1)).alias("id"), "mix_size").alias("end"),
            F.floor((F.col("missing") - F.col("upto") + F.col("words")) / F.col("alike")).alias("part"),
        )
    )
    plan = rounds.join(last, "mix_pattern", "left").select("mix_pattern", F.struct("rounds", "end", "part").alias(plan_name)).checkpoint()
    place = F.struct(
        F.pmod(F.shiftright(order, 20), F.lit(BINS)).alias("bin"), F.col(order).alias("mix_order"), F.coalesce("doc_id", F.lit(-1)).alias("id"), "mix_size"
    )
    end = F.col(plan_name)["end"]
    extra = F.when(end.isNull(), 0).when(place < end, F.col("mix_size")).when(place == end, F.col(plan_name)["part"]).otherwise(0)
    return (
        rows.join(F.broadcast(plan), "mix_pattern", "left")
        .withColumn("mix_taken", (F.col("mix_size") * F.col(plan_name)["rounds"] + extra).cast("bigint"))
        .drop(order, plan_name)
    )


def weighted_mix(docs: DataFrame, size: Column) -> DataFrame:
    """Add what a mix weighted 5, 2, 1 by source takes from every row of ``docs`` (``doc_id``, ``source``).

    All columns stay.  Added are ``mix_size``, ``mix_source_size`` and
    ``mix_target`` (of the row's source) and ``mix_taken``, all in words.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.drop("mix_source_size", "mix_target")
    name = unused_name(docs, "mix_source")
    totals = {r.source: r.words for r in docs.groupBy("source").agg(F.sum(size).alias("words")).collect()}
    targets = weighted_targets(totals)
    schema = f"{name} string, mix_source_size bigint, mix_target double"
    sources = docs.sparkSession.createDataFrame([(s, totals[s], targets[s]) for s in totals], schema)
    mixed = mix_sources(docs, F.array("source"), size, lambda _: targets).drop("mix_pattern")
    return mixed.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col(name)), "left").drop(name)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix weighted 5, 2, 1 by source takes from every row of ``documents``."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    return weighted_mix(docs, F.col("size")).select(
        "doc_id",
        "size",
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        F.col("mix_taken").alias("taken"),
        "source",
    )
