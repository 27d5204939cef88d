"""Periodic runs against a plain comparison of all words a period apart, and on odd rows."""

import random

import pytest

from spendlens.llm import periodic_runs


def plain_runs(words, min_length, min_periods):
    found = {}
    for period in range(1, len(words) // min_periods + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i + period - start >= max(min_length, min_periods * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((a, b, period) for (a, b), period in found.items())


def repetitive_text(rng):
    words, letters = [], "abcdefgh"[: rng.choice([1, 2, 3, 8])]
    while rng.random() < 0.9 and len(words) < 600:
        if words and rng.random() < 0.4:
            again = words[-rng.randint(1, 30) :]
            words += again * rng.randint(1, 6) + again[: rng.randint(0, len(again))]
        else:
            words += [rng.choice(letters).encode() for _ in range(rng.randint(0, 20))]
    return words


@pytest.mark.parametrize("at_once", [5, 1_000_000])
@pytest.mark.parametrize("limits", [(24, 3), (6, 2), (1, 2)])
def test_runs_equal_a_plain_search(monkeypatch, at_once, limits):
    monkeypatch.setattr(periodic_runs, "PAIRS_AT_ONCE", at_once)
    rng = random.Random(at_once)
    for _ in range(60):
        texts, expected, begin = [repetitive_text(rng) for _ in range(rng.randint(1, 5))], [], 1
        for words in texts:
            expected += [[a + begin, b + begin, p] for a, b, p in plain_runs(words, *limits)]
            begin += len(words) + 1
        assert periodic_runs.find_runs(texts, *limits).tolist() == sorted(expected)


def test_collapsed_texts_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "WORDS_AT_ONCE", 50)
    texts = [None, "", " \t ", "one", "x " * 40, "lead " + "a b c " * 9 + "a tail", "no repetition here at all"]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(3, "one", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs int").coalesce(1)
    got = sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.without_repetitions(docs).collect())
    assert got == [
        (0, [], ""),
        (1, [], ""),
        (2, [], ""),
        (3, [], "one"),
        (3, [], "one"),
        (4, [(0, 40, 1)], "x"),
        (5, [(1, 28, 3)], "lead a b c tail"),
        (6, [], "no repetition here at all"),
    ]
    digest = periodic_runs.run_digests(periodic_runs.without_repetitions(docs))
    assert {(r.doc_id, r.start, r.length, r.period, r.exponent_milli) for r in digest.where("n_runs > 0").collect()} == {(4, 0, 40, 1, 40000), (5, 1, 28, 3, 9333)}
    assert periodic_runs.without_repetitions(docs.limit(0)).collect() == []
