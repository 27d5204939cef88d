"""Near-duplicate documents by SimHash, compared exactly in tiles.

A fingerprint has 64 bits; each is the majority of that bit over the XXH64
hashes of the document's word shingles.  Fingerprints that differ in at most
``max_bits`` bits are linked.  All of them are compared, but in tiles: a tile
holds the fingerprints whose four 16-bit quarters have the same population
counts.  Flipping one bit changes one of these counts by one, so two tiles
whose counts differ by more than ``max_bits`` in total cannot hold a link and
are never paired.  The other tile pairs are compared with exclusive-or and bit
counts, in blocks of bounded size.

Equal fingerprints are compared once, whatever the number of copies.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.batches import byte_words, map_batches
from spendlens.llm.components import connected_components, spanning_stars
from spendlens.llm.tables import read_table, unused_name
from spendlens.session import ensure_checkpoint_dir

HASH_SEED = 42
BLOCK_ROWS = 4096
QUARTERS = (0, 16, 32, 48)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text (A-Z lower-cased), as a signed 64-bit number; 0 without words."""
    words = byte_words(text, lower=True)
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1].tolist()
    stops = ends[size - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), 65536):
        hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in zip(starts[at : at + 65536], stops[at : at + 65536])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def tile_steps(max_bits: int) -> list[int]:
    """Differences between the codes of tiles that can hold a link, each pair of tiles once."""
    reach = range(-max_bits, max_bits + 1)
    codes = (sum(d << (8 * i) for i, d in enumerate(ds)) for ds in product(reach, repeat=len(QUARTERS)) if sum(map(abs, ds)) <= max_bits)
    return sorted(c for c in codes if c >= 0)


def _compare(max_bits: int):
    """Links between two blocks of fingerprints, as stars."""

    def run(batch: pa.RecordBatch) -> list:
        out_a, out_b = [], []
        lefts, rights = batch.column("left_prints"), batch.column("right_prints")
        for i in range(batch.num_rows):
            left = np.asarray(lefts[i].values).view(np.uint64)
            right = np.asarray(rights[i].values).view(np.uint64)
            found = []
            rows = max(1, 1_000_000 // len(right))
            for at in range(0, len(left), rows):
                x, y = np.nonzero(np.bitwise_count(left[at : at + rows, None] ^ right[None, :]) <= max_bits)
                if len(x):
                    found.append(spanning_stars(left[x + at].view(np.int64), right[y].view(np.int64)))
            for a, b in found:
                out_a.append(a)
                out_b.append(b)
        empty = np.zeros(0, np.int64)
        return [pa.array(np.concatenate([empty, *out_a])), pa.array(np.concatenate([empty, *out_b]))]

    return run


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values within ``max_bits`` bits."""
    code = F.lit(0)
    for i, shift in enumerate(QUARTERS):
        quarter = F.shiftrightunsigned("fingerprint", shift).bitwiseAND(F.lit(0xFFFF))
        code = code + F.shiftleft(F.bit_count(quarter) + max_bits, 8 * i)
    tiled = prints.select("fingerprint").distinct().withColumn("tile", code.cast("bigint"))
    # At most 17 counts for each quarter, so this table has 83,521 rows at most.
    slots = tiled.groupBy("tile").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("slots"))
    blocks = (
        tiled.join(F.broadcast(slots), "tile")
        .groupBy("tile", F.pmod(F.xxhash64("fingerprint"), F.col("slots")).alias("slot"))
        .agg(F.collect_list("fingerprint").alias("prints"))
        .checkpoint()
    )
    left = blocks.select(F.col("tile").alias("left_tile"), F.col("slot").alias("left_slot"))
    right = blocks.select(F.col("tile").alias("right_tile"), F.col("slot").alias("right_slot"))
    steps = F.array(*[F.lit(s).cast("bigint") for s in tile_steps(max_bits)])
    pairs = (
        left.withColumn("step", F.explode(steps))
        .withColumn("right_tile", F.col("left_tile") + F.col("step"))
        .join(right, "right_tile")
        .where("step > 0 or left_slot <= right_slot")
    )
    compared = pairs.join(
        blocks.select(F.col("tile").alias("left_tile"), F.col("slot").alias("left_slot"), F.col("prints").alias("left_prints")),
        ["left_tile", "left_slot"],
    ).join(
        blocks.select(F.col("tile").alias("right_tile"), F.col("slot").alias("right_slot"), F.col("prints").alias("right_prints")),
        ["right_tile", "right_slot"],
    )
    return map_batches(compared.select("left_prints", "right_prints"), _compare(max_bits), "a bigint, b bigint")


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored.
    Returns one row per row of ``docs``: ``doc_id``, ``text_hash`` (XXH64 of the
    text), ``fingerprint`` (bigint), ``group`` (a number of the group) and
    ``component_id``, its smallest doc_id.  A null or blank text has
    fingerprint 0 and is linked like any other.  Repeated rows stay; rows with a
    null doc_id keep it, and a group of nothing else has a null component_id.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def run(batch: pa.RecordBatch) -> list:
        return [batch.column("doc_id"), batch.column("text_hash"), [fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()]]

    source = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    source = source.withColumn("text_hash", F.xxhash64("text"))
    prints = map_batches(source, run, "doc_id bigint, text_hash bigint, fingerprint bigint").checkpoint()
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(fingerprint_links(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    members = first.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = members.join(smallest, "component").select("fingerprint", F.col("component").alias("group"), "component_id")
    return prints.join(found, "fingerprint").select("doc_id", "text_hash", "fingerprint", "group", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, that of the smallest doc_id; all columns stay.

    Rows with a null doc_id come last in their group.  Of repeated rows one stays.
    """
    groups = simhash_groups(docs, shingle_words, max_bits)
    first = groups.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first"))

    def key(doc_id: Column, text_hash: Column) -> Column:
        return F.concat_ws(":", doc_id.cast("bigint").cast("string"), text_hash.cast("string"))

    name = unused_name(docs, "row_key")
    kept = first.select(key(F.col("first.doc_id"), F.col("first.text_hash")).alias(name))
    rows = docs.withColumn(name, key(F.col("doc_id"), F.xxhash64(F.col("text").cast("string"))))
    return rows.join(kept, name, "left_semi").dropDuplicates([name]).drop(name)


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near duplicates for every row of ``documents``: three-word shingles, two differing bits."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
