"""Language identification by unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.
A word can be cut into pieces in many ways; the forward algorithm sums the
probabilities of all of them, so no single segmentation has to be chosen.  The
language under which a text is likeliest wins.

The piece probabilities come from the word counts of all labelled documents:
each word gives every piece the share it has, by the forward and backward sums,
in all segmentations of the word.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.batches import map_batches
from spendlens.llm.folds import held_out
from spendlens.llm.tables import read_table

VOCABULARY_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
LETTERS = r"\p{L}+"
SMOOTHING = 0.1
UNKNOWN = 1e-9
# Longer runs of letters are cut, so that a "word" of a whole text costs linear time.
WORD_LETTERS = 40
CACHED_WORDS = 500_000
TEXTS_AT_ONCE = 1_000


def read_vocabulary(path: str | None = None) -> list[str]:
    """Pieces of letters in a sentencepiece model, by default the one in the folder TOKENIZER_DIR names."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if regex.fullmatch(f"{WORD_START}?{LETTERS}", p) or p == WORD_START)


def word_counts(text: str | None) -> Counter:
    """Lower-case words of a text."""
    return Counter(regex.findall(LETTERS, text.lower())) if text else Counter()


def parts(word: str) -> list[str]:
    """A word with the mark of its start, in pieces of bounded length."""
    word = WORD_START + word
    return [word[i : i + WORD_LETTERS] for i in range(0, len(word), WORD_LETTERS)]


class Segmentations:
    """Sums over all ways to cut words into the pieces of a vocabulary, for many words at once.

    The places between the letters of a word are nodes and the pieces are arcs
    between them.  A letter at which no piece ends is an arc of its own, with the
    last weight.  Nodes at the same distance from the start of their word are
    summed together.
    """

    def __init__(self, pieces: list[str]):
        self.lengths = np.array([*map(len, pieces), 1])
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for at, piece in enumerate(pieces):
            self.automaton.add_word(piece, at)
        if pieces:
            self.automaton.make_automaton()

    def _arcs(self, words: list[str]) -> None:
        text, sizes = "\n".join(words), np.fromiter(map(len, words), np.int64, len(words))
        self.first = np.cumsum(sizes + 1) - sizes - 1
        self.last = self.first + sizes
        found = chain.from_iterable(self.automaton.iter(text)) if len(self.automaton) else ()
        ends, pieces = np.fromiter(found, np.int64).reshape(-1, 2).T
        reached = np.zeros(len(text) + 1, bool)
        reached[ends + 1] = reached[self.first] = True
        single = np.flatnonzero(~reached)
        self.end = np.concatenate([ends + 1, single])
        self.piece = np.concatenate([pieces, np.full(len(single), len(self.lengths) - 1)])
        self.start = self.end - self.lengths[self.piece]
        self.depth = np.arange(len(text) + 1) - np.repeat(self.first, sizes + 1)

    def _spread(self, roots: np.ndarray, source: np.ndarray, target: np.ndarray, rank: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sum of the weights of all paths from the roots to every node, in the order of ``rank``."""
        sums = np.zeros((len(self.depth), weights.shape[1]))
        sums[roots] = 1
        order = np.lexsort((target, rank))
        source, target, rank, weight = source[order], target[order], rank[order], weights[self.piece[order]]
        edges = [0, *(np.flatnonzero(np.diff(rank)) + 1).tolist(), len(rank)]
        for low, high in zip(edges, edges[1:]):
            if low < high:
                own = target[low:high]
                heads = np.flatnonzero(np.diff(own, prepend=-1))
                sums[own[heads]] = np.add.reduceat(sums[source[low:high]] * weight[low:high], heads, axis=0)
        return sums

    def chances(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """Probability of every word under each column of ``weights`` (a row for each piece, one more for other letters)."""
        self._arcs(words)
        return self._spread(self.first, self.start, self.end, self.depth[self.end], weights)[self.last]

    def expected(self, words: list[str], counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often each piece occurs in ``counts`` copies of the words, averaged over all segmentations."""
        self._arcs(words)
        ahead = self._spread(self.first, self.start, self.end, self.depth[self.end], weights)[:, 0]
        behind = self._spread(self.last, self.end, self.start, -self.depth[self.start], weights)[:, 0]
        share = np.repeat(counts / ahead[self.last], self.last - self.first + 1)
        through = ahead[self.start] * weights[self.piece, 0] * behind[self.end] * share[self.end]
        return np.bincount(self.piece, through, len(self.lengths))[:-1]


class LanguageModel:
    """Piece probabilities of several languages, a column for each."""

    def __init__(self, languages: list[str], pieces: list[str], chances: np.ndarray):
        self.languages, self.pieces, self.chances = languages, pieces, chances

    def scorer(self) -> Callable[[list[str]], np.ndarray]:
        """A function from words to their log-probabilities in each language, over all segmentations."""
        cuts = Segmentations(self.pieces)
        weights = np.vstack([self.chances, np.full(len(self.languages), UNKNOWN)])

        def score(words: list[str]) -> np.ndarray:
            cut = [parts(word) for word in words]
            logs = np.log(np.maximum(cuts.chances([*chain.from_iterable(cut)], weights), 1e-300))
            starts = np.cumsum([0, *map(len, cut[:-1])])
            return np.add.reduceat(logs, starts, axis=0)

        return score


def fit_languages(docs: DataFrame, vocabulary: list[str]) -> LanguageModel:
    """Learn piece probabilities from ``text`` and ``lang`` of all rows with a language.

    Words are counted over the whole table.  What reaches the driver is one
    number for each piece of the vocabulary and language.
    """
    known = docs.where("lang is not null and text is not null").select("lang", "text")

    def count(batch: pa.RecordBatch) -> list:
        counts: dict[str, Counter] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            counts.setdefault(lang, Counter()).update(word_counts(text))
        rows = [(lang, w, n) for lang, c in counts.items() for w, n in c.items()]
        return list(zip(*rows)) if rows else [[]] * 3

    words = map_batches(known, count, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    even = np.array([[1 / max(1, len(vocabulary))]] * len(vocabulary) + [[UNKNOWN]])

    def expect(batch: pa.RecordBatch) -> list:
        cuts, rows = Segmentations(vocabulary), []
        table = pa.Table.from_batches([batch])
        for lang in table.column("lang").unique().to_pylist():
            own = table.filter(pc.equal(table.column("lang"), lang))
            cut = [parts(word) for word in own.column("word").to_pylist()]
            counts = np.repeat(own.column("n").to_numpy(), [*map(len, cut)])
            sums = cuts.expected([*chain.from_iterable(cut)], counts, even)
            rows += [(lang, vocabulary[i], float(sums[i])) for i in np.flatnonzero(sums)]
        return list(zip(*rows)) if rows else [[]] * 3

    expected = map_batches(words, expect, "lang string, piece string, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
    found = {(r.lang, r.piece): r.n for r in expected.collect()}
    languages = sorted({lang for lang, _ in found})
    sums = np.array([[found.get((lang, piece), 0.0) for lang in languages] for piece in vocabulary]).reshape(len(vocabulary), -1) + SMOOTHING
    return LanguageModel(languages, vocabulary, sums / sums.sum(axis=0))


def identified_language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for a text column; ``und`` and 0 if the text has no letter."""

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        score = model.scorer()
        # Scores of the words met so far, and each word's row among them.
        places: dict[str, int] = {}
        known = np.zeros((0, len(model.languages)))
        for texts in batches:
            out = []
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                counted = [word_counts(text) for text in texts.iloc[at : at + TEXTS_AT_ONCE]]
                if len(places) >= CACHED_WORDS:
                    places, known = {}, known[:0]
                new = list({word for words in counted for word in words if word not in places})
                if new and model.languages:
                    places.update(zip(new, range(len(known), len(known) + len(new))))
                    known = np.concatenate([known, score(new)])
                for words in counted:
                    if not words or not model.languages:
                        out.append(("und", 0.0))
                        continue
                    rows = np.fromiter(map(places.__getitem__, words), np.int64, len(words))
                    total = np.fromiter(words.values(), float, len(words)) @ known[rows]
                    best = int(total.argmax())
                    out.append((model.languages[best], 1 / float(np.exp(np.maximum(total - total[best], -700)).sum())))
            yield pd.DataFrame(out, columns=["lang", "score"])

    return identify(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every row of ``documents``, learned from those that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))), read_vocabulary())
    found = docs.select("doc_id", identified_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")
