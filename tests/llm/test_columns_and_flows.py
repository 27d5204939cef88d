"""Operators keep columns of any name and run twice; flows between shared sources; passages in crowded buckets."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from spendlens.llm import decontamination, mixing, pages, passages, secret_ledger, simhash

# Names that the operators use for columns of their own while they work, and of those they add.
NAMES = (
    "part end rounds mix_order mix_plan mix_source mix_taken mix_target overlap_key overlap_hits secret_blob secret_spans row_key "
    "page_host low_nodes page_salt key runs"
).split()


def test_all_columns_stay_and_operators_run_twice(spark):
    rows = [(i, "some words to read", "s", "https://a.example", "<p>x</p>", *NAMES) for i in range(3)]
    docs = spark.createDataFrame(rows, f"doc_id bigint, text string, source string, url string, html string, {', '.join(n + ' string' for n in NAMES)}")
    items = spark.createDataFrame([("i", "words to read")], "item_id string, text string")
    added = {
        lambda d: mixing.weighted_mix(d, mixing.word_count(F.col("text"))): ["mix_taken", "mix_target"],
        lambda d: decontamination.benchmark_overlap(d, items): ["overlap_hits"],
        lambda d: secret_ledger.scan_secrets(d, secret_ledger.new_ledger(spark)): ["secret_spans"],
        simhash.without_near_duplicates: [],
        lambda d: pages.main_text(d).withColumn("html", F.lit("<p>x</p>")): [],
    }
    for operator, replaced in added.items():
        found = operator(operator(docs)).collect()
        assert found
        for row in found:
            assert all(row[n] == n for n in NAMES if n not in replaced)


def least_cost(patterns, quotas, copies):
    """The most words that can flow and the least cost of that, by trying all flows."""
    arcs = [(name, s) for name in patterns for s in name]
    best = (0, 0)
    for amounts in product(*(range(min(quotas[s], copies * patterns[name]) + 1) for name, s in arcs)):
        given, taken = dict.fromkeys(patterns, 0), dict.fromkeys(quotas, 0)
        for (name, s), n in zip(arcs, amounts):
            given[name] += n
            taken[s] += n
        if all(given[p] <= copies * patterns[p] for p in patterns) and all(taken[s] <= quotas[s] for s in quotas):
            best = max(best, (sum(amounts), -repetition(patterns, given)))
    return best


def repetition(patterns, given):
    return sum((i // patterns[p] + 1) ** 2 for p in patterns for i in range(given[p]))


@pytest.mark.parametrize(
    ("patterns", "quotas"),
    [
        ({("a",): 2, ("b",): 1, ("a", "b"): 2}, {"a": 4, "b": 3}),
        ({("a",): 1, ("a", "b"): 1, ("b", None): 2}, {"a": 3, "b": 2, None: 3}),
        ({("a",): 3, ("b",): 2}, {"a": 5, "b": 1}),
        ({("a", "b"): 1, ("c",): 2}, {"a": 2, "b": 2, "c": 7}),
    ],
)
def test_flows_of_shared_sources_are_the_cheapest(patterns, quotas):
    given = mixing.route_words(patterns, quotas, 3)
    assert (sum(given.values()), -repetition(patterns, given)) == least_cost(patterns, quotas, 3)


def test_windows_of_crowded_buckets_are_counted_alike(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    usual = {(r.doc_id, r.n_removed, r.kept) for r in passages.without_repeats(docs).collect()}
    assert {(r.doc_id, r.n_removed, r.kept) for r in passages.without_repeats(docs, most_held=1).collect()} == usual
