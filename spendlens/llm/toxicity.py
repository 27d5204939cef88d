"""Toxic documents, scored with a weighted lexicon.

Texts are folded first: lower case, letters of other scripts that look like
Latin ones, and digits or signs that stand for letters.  An Aho-Corasick
automaton then finds all lexicon entries in one pass.  An entry is the beginning
of a word and carries the log-odds of toxic against clean documents.  Words that
begin like an entry but stand in clean documents only are exception phrases and
count nothing.  The weights found, in total and for the length of the text, give
the score through a logistic curve.

Lexicon, exceptions and curve are learned from labelled documents, at most
``SAMPLE_ROWS`` of them; this bounds the learning, not the scoring.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.batches import map_batches
from spendlens.llm.folds import held_out
from spendlens.llm.tables import read_table

SAMPLE_ROWS = 20_000
ENTRY_LETTERS = range(3, 15)
LEAST_EVIDENCE = 14.0
MOST_ENTRIES = 20_000

# Letters of other scripts and signs that are read as Latin letters.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
    "​": "", "‌": "", "‍": "", "­": "",
}
FOLD = str.maketrans(LOOKALIKES | {chr(0xFF41 + i): chr(97 + i) for i in range(26)})


def fold(text: str | None) -> str:
    """Lower-case text with look-alike letters and digit substitutions undone."""
    return (text or "").lower().translate(FOLD)


@dataclass
class ToxicityModel:
    """Entry weights, exception words and the curve (constant, total weight, weight for the length)."""

    entries: dict[str, float] = field(default_factory=dict)
    exceptions: tuple[str, ...] = ()
    curve: tuple[float, float, float] = (-4.0, 1.0, 1.0)

    def matcher(self):
        """A function from text to (log of total weight, log of weight per hundred words)."""
        automaton = ahocorasick.Automaton()
        for word in self.exceptions:
            automaton.add_word(word, (len(word), 0.0, True))
        for entry, weight in self.entries.items():
            automaton.add_word(entry, (len(entry), weight, False))
        if not len(automaton):
            return lambda text: (0.0, 0.0)
        automaton.make_automaton()

        def measure(text: str | None) -> tuple[float, float]:
            folded, found = fold(text), {}
            for end, (length, weight, whole) in automaton.iter(folded):
                start = end - length + 1
                if (start and folded[start - 1].isalpha()) or (whole and folded[end + 1 : end + 2].isalpha()):
                    continue
                found[start] = weight  # the longest match at a place comes last
            total = sum(found.values())
            return log(1 + total), log(1 + 100 * total / max(1, folded.count(" ") + 1))

        return measure

    def chance(self, total: np.ndarray, rate: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.curve[0] + self.curve[1] * total + self.curve[2] * rate, -50, 50)))


def _evidence(toxic: int, all_docs: int, base: float) -> float:
    """Log-likelihood gained by giving the documents with an entry a toxic share of their own."""
    share = toxic / all_docs
    return all_docs * (share * log(share / base) + ((1 - share) * log((1 - share) / (1 - base)) if share < 1 else 0))


def choose_entries(counts: list[tuple[str, int, int]], base: float) -> tuple[dict[str, float], tuple[str, ...]]:
    """Entries and exceptions from (word beginning, toxic documents, all documents).

    A beginning that ends in a space is a whole word.  Of nested beginnings the
    one with the strongest evidence stays.
    """
    scored = [(_evidence(k, n, base), len(a), a, k, n) for a, k, n in counts if not a.endswith(" ") and 2 * k > n]
    entries: dict[str, float] = {}
    inner: set[str] = set()
    for gain, _, a, k, n in sorted(scored, reverse=True):
        if gain < LEAST_EVIDENCE:
            break
        if a in inner or any(a[:i] in entries for i in range(1, len(a))):
            continue
        entries[a] = log((k + 0.5) / (n - k + 0.5)) - log(base / (1 - base))
        inner.update(a[:i] for i in range(1, len(a)))
    clean = (a[:-1] for a, k, n in counts if a.endswith(" ") and k == 0 and n >= 3)
    return entries, tuple(sorted(w for w in clean if any(w[:i] in entries for i in range(1, len(w) + 1))))


def fit_curve(total: np.ndarray, rate: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression with a small ridge, by Newton's method."""
    x, w = np.column_stack([np.ones(len(total)), total, rate]), np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), x.T @ (toxic - p) - 0.1 * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(w.tolist())


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from up to ``sample_rows`` rows of ``labels`` (``doc_id``, ``toxic`` 0 or 1) with their texts.

    The sample is the same for the same labels.  Without rows of both classes
    the model has no entries and calls nothing toxic.
    """
    rows = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    rows = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(rows), "doc_id").select("text", "toxic").checkpoint()
    totals = sample.agg(F.sum("toxic"), F.count("*")).first()
    if not totals[0] or totals[0] == totals[1]:
        return ToxicityModel()
    base = totals[0] / totals[1]
    word = re.compile(r"[^\W\d_]+")

    def beginnings(batch: pa.RecordBatch) -> list:
        n, toxic = Counter(), Counter()
        for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = set(word.findall(fold(text)))
            found = {w[:i] for w in words for i in ENTRY_LETTERS if i <= len(w)} | {w + " " for w in words}
            n.update(found)
            if label:
                toxic.update(found)
        return [list(n), [toxic[a] for a in n], list(n.values())]

    counted = map_batches(sample, beginnings, "entry string, toxic bigint, n bigint").groupBy("entry")
    counted = counted.agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    strong = counted.where("entry not like '% ' and toxic >= 4 and 2 * toxic > n").orderBy(F.desc("toxic"), "entry").limit(MOST_ENTRIES)
    likely = [tuple(r) for r in strong.collect()]
    entries, _ = choose_entries(likely, base)
    if not entries:
        return ToxicityModel()
    starts = F.broadcast(docs.sparkSession.createDataFrame([(a,) for a in entries], "start string"))
    clean = counted.where("entry like '% ' and toxic = 0 and n >= 3")
    clean = clean.join(starts, F.col("entry").startswith(F.col("start"))).select("entry", "toxic", "n").orderBy(F.desc("n"), "entry").limit(MOST_ENTRIES)
    _, exceptions = choose_entries([*likely, *(tuple(r) for r in clean.collect())], base)
    model = ToxicityModel(entries, exceptions)

    def measured(batch: pa.RecordBatch) -> list:
        measure = model.matcher()
        found = [measure(t) for t in batch.column("text").to_pylist()]
        return [[x for x, _ in found], [y for _, y in found], batch.column("toxic")]

    points = map_batches(sample, measured, "total double, rate double, toxic int").toPandas()
    model.curve = fit_curve(points.total.to_numpy(), points.rate.to_numpy(), points.toxic.to_numpy())
    return model


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of a text column; null and empty texts get the score of a text without entries."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        measure = model.matcher()
        for texts in batches:
            found = np.array([measure(t) for t in texts], dtype=float).reshape(-1, 2)
            yield pd.Series(model.chance(found[:, 0], found[:, 1]))

    return score(text)


def corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """The model learned from the labelled ``documents`` that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every row of ``documents``; a score of 0.5 or more counts as toxic."""
    model = corpus_toxicity_model(spark, data_dir)
    scored = read_table(spark, data_dir, "documents").select("doc_id", toxicity_score(F.col("text"), model).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
