"""Links of made-up vectors with planted near pairs, compared with all pairs."""

import numpy as np
import pytest

from spendlens.llm.embeddings import linked_vectors


def planted(shared: float, n: int = 3000, pairs: int = 1000, length: int = 64) -> np.ndarray:
    """Unit vectors around a mean of squared length ``shared``, the last ones at a cosine of 0.93 to 0.96 to the first ones."""
    rng = np.random.default_rng(3)

    def unit(x):
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    base = unit(shared**0.5 * unit(rng.normal(size=(1, length))) + (1 - shared) ** 0.5 * unit(rng.normal(size=(n, length))))
    own, side = base[:pairs], rng.normal(size=(pairs, length))
    side = unit(side - (side * own).sum(axis=1, keepdims=True) * own)
    cosine = rng.uniform(0.931, 0.96, size=(pairs, 1))
    return np.concatenate([base, cosine * own + (1 - cosine**2) ** 0.5 * side])


@pytest.mark.parametrize("shared", [0.0, 0.7])
def test_planted_pairs_are_linked(spark, shared):
    vectors = planted(shared)
    close = vectors @ vectors.T >= 0.93
    np.fill_diagonal(close, False)
    assert close.sum() >= 2000
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id int, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in linked_vectors(rows, 0.93).collect()}
    assert [found[i] for i in range(len(vectors))] == close.sum(axis=1).tolist()
    # As in a label whose codes take more than one entry.
    found = {r.vec_id: r.n_links for r in linked_vectors(rows, 0.93, entry_rows=200).collect()}
    assert all(found[i] <= n for i, n in enumerate(close.sum(axis=1)))
    assert sum(found.values()) >= 0.995 * close.sum()


def test_vectors_of_every_length_are_linked(spark):
    long, short = planted(0.0, 300, 20), planted(0.0, 100, 20, length=32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate([*long, *short, short[50]])]
    found = linked_vectors(spark.createDataFrame(rows, "vec_id int, embedding array<double>, label int"), 0.93, entry_rows=110)
    links = {r.vec_id: (r.n_links, r.component_id) for r in found.collect()}
    first = len(long)
    assert len(links) == len(rows)
    assert links[first + 50] == links[len(rows) - 1] == (1, first + 50)
    assert sum(links[first + 100 + i] == (1, first + i) for i in range(20)) >= 19
    assert sum(links[300 + i] == (1, i) for i in range(20)) >= 19
