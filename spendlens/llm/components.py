"""Connected components of a link table, computed with joins and aggregates.

Alternates the large-star and small-star steps: every step hangs the
neighbours of a node on the smallest of them, until each component is a star
around its smallest node.  The table stays distributed; each round is cut off
with a reliable checkpoint, so a lost executor costs one round at most.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that occurs in ``links`` (columns ``a``, ``b``, bigint).

    Returns ``node`` and ``component``, the smallest node of its component.
    Self-links and repeated links are allowed; a node linked only to itself is
    not returned.
    """
    ensure_checkpoint_dir(links.sparkSession)
    pairs = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct().checkpoint()
    seen = _digest(pairs)
    while seen[0]:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = small.unionByName(low.withColumnRenamed("m", "v")).distinct().checkpoint()
        now = _digest(pairs)
        if now == seen:
            break
        seen = now
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def _digest(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first())


def spanning_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as ``a[i] - b[i]``, at most one per node: (smallest node, node).

    Keeps a dense block of mutual neighbours from sending every pair onwards.
    """
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[: len(a)], at[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    linked = label != np.arange(len(nodes))
    return nodes[label[linked]], nodes[linked]
