"""Near-duplicate vectors, found by learned binary codes and confirmed by cosine.

Iterative quantisation learns a rotation of the principal components under which the
signs of the coordinates are balanced and lose little; the signs are the code.
The codes are indexed in hash tables, each over its own selection of bits.
Vectors that share a table entry and whose codes differ in few bits are compared
by the cosine of the original vectors, so no link below the limit is ever
reported.

How many bits may differ, and how many tables that takes, depends on the data:
vectors around a common mean differ in more bits at the same cosine.  So pairs
exactly at the limit are made from a sample.  The most bits in which any of them
differ are allowed, and tables are added until all but a thousandth of these
pairs share one; where many tables do not suffice, the keys get shorter.  Keys
are as long as the size of a label asks for: one entry holds all codes of a
label of up to ``ENTRY_ROWS`` vectors.

A pair counts only in the first table it shares.  Table entries with many
vectors are split into blocks, and every pair of blocks is a group of its own.
What leaves a group is a count for each vector and links that keep its members
connected, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.batches import map_batches
from spendlens.llm.components import connected_components, spanning_stars
from spendlens.llm.tables import read_table
from spendlens.session import ensure_checkpoint_dir

SAMPLE_VECTORS = 10_000
CODE_BITS = 64
ENTRY_ROWS = 16_384
# Pairs whose original vectors are compared at once.
PAIRS_AT_ONCE = 100_000
MOST_TABLES = 32
MOST_MISSED = 0.001
BLOCK_ROWS = 2_048
GROUP = ["length", "label", "tab", "entry", "low", "high"]


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learn_rotation(vectors: np.ndarray, bits: int = CODE_BITS, rounds: int = 40, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection whose signs are the binary code of a unit vector."""
    unit = unit_rows(vectors)
    mean = unit.mean(axis=0)
    centred = unit - mean
    _, _, axes = np.linalg.svd(centred.T @ centred)
    axes = axes[: min(bits, vectors.shape[1])].T
    reduced = centred @ axes
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1],) * 2))
    for _ in range(rounds):
        signs = np.where(reduced @ turn >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(reduced.T @ signs)
        turn = left @ right
    return mean, axes @ turn


def sign_codes(vectors: np.ndarray, mean: np.ndarray, projection: np.ndarray) -> np.ndarray:
    bits = (unit_rows(vectors) - mean) @ projection >= 0
    padded = np.zeros((len(bits), 64), bool)
    padded[:, : bits.shape[1]] = bits
    return np.packbits(padded, axis=1, bitorder="little").view("<u8").reshape(-1)


def differences_at(least: float, vectors: np.ndarray, mean: np.ndarray, projection: np.ndarray, seed: int = 11) -> list[np.ndarray]:
    """Code bits in which vectors differ from partners made at a cosine of ``least``: in random directions, and towards the vector before."""
    unit = unit_rows(vectors)
    codes, found = sign_codes(unit, mean, projection), []
    for towards in (np.random.default_rng(seed).normal(size=unit.shape), np.roll(unit, 1, axis=0)):
        across = towards - (towards * unit).sum(axis=1, keepdims=True) * unit
        some = np.linalg.norm(across, axis=1) > 1e-6
        partners = least * unit[some] + (1 - least**2) ** 0.5 * unit_rows(across[some])
        found.append(codes[some] ^ sign_codes(partners, mean, projection))
    return found


def table_masks(bits: int, key_bits: int, differences: list[np.ndarray], seed: int = 7) -> np.ndarray:
    """The code bits that each table looks at, ``key_bits`` or fewer, so that pairs with these ``differences`` share a table."""
    rng = np.random.default_rng(seed)
    if not key_bits:
        return np.zeros(1, np.uint64)
    for n in range(min(key_bits, bits), 0, -1):
        masks, apart = [], [np.ones(len(d), bool) for d in differences]
        while len(masks) < MOST_TABLES:
            masks.append(np.uint64(sum(1 << int(b) for b in rng.permutation(bits)[:n])))
            apart = [a & (d & masks[-1] != 0) for a, d in zip(apart, differences)]
            if all(a.sum() <= MOST_MISSED * len(a) for a in apart):
                return np.array(masks, np.uint64)
    return np.zeros(1, np.uint64)


def block_links(vectors: np.ndarray, codes: np.ndarray, copies: np.ndarray, side: np.ndarray, earlier: np.ndarray, least: float, most_bits: int):
    """Links within a group: for each vector the copies it is linked to, and the linked pairs.

    ``side`` splits the group in two blocks, of which only pairs across count;
    it is constant for a single block.  ``earlier`` has the masks of the tables before.
    """
    unit = unit_rows(vectors)
    first = side == side.min()
    if first.all():
        a, b = np.nonzero(np.triu(np.bitwise_count(codes[:, None] ^ codes[None, :]) <= most_bits, 1))
    else:
        left, right = np.flatnonzero(first), np.flatnonzero(~first)
        a, b = np.nonzero(np.bitwise_count(codes[left, None] ^ codes[None, right]) <= most_bits)
        a, b = left[a], right[b]
    parts = [slice(i, i + PAIRS_AT_ONCE) for i in range(0, len(a), PAIRS_AT_ONCE)]
    close = np.concatenate([np.zeros(0, bool), *(np.einsum("ij,ij->i", unit[a[p]], unit[b[p]]) >= least for p in parts)])
    a, b = a[close], b[close]
    if len(earlier) and len(a):
        new = ((codes[a] ^ codes[b])[:, None] & earlier[None, :] != 0).all(axis=1)
        a, b = a[new], b[new]
    counts = np.bincount(a, copies[b], len(vectors)) + np.bincount(b, copies[a], len(vectors))
    return counts.astype(np.int64), a, b


def linked_vectors(vectors: DataFrame, least: float = 0.93, sample_vectors: int = SAMPLE_VECTORS, entry_rows: int = ENTRY_ROWS) -> DataFrame:
    """Links and components of ``vectors`` (``vec_id``, ``embedding``, ``label``) with a cosine of ``least`` or more.

    Only vectors of equal length with equal, non-null labels are compared.
    Returns one row per row: ``vec_id``, ``n_links`` (other rows linked directly)
    and ``component_id`` (smallest vec_id reachable).  Vectors that are null, zero,
    or that hold null or non-finite components link with nothing.

    A rotation is learned for each length, from up to ``sample_vectors``
    vectors, and all are indexed.  About a thousandth of the links at the limit
    may be missed in labels with more than ``entry_rows`` different vectors,
    hardly any in others.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    sound = F.col("label").isNotNull() & (F.size("embedding") > 0) & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = F.coalesce(sound & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label")
    rows = rows.withColumn("node", F.when(sound, F.xxhash64("label", "embedding")))
    distinct = (
        rows.where("node is not null")
        .groupBy("node")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding"))
        .withColumn("length", F.size("embedding"))
        .checkpoint()
    )
    # Keys split a large label into entries of an eighth to a quarter of entry_rows.
    large = distinct.groupBy("length", "label").agg(F.count("*").alias("n")).where(F.col("n") > entry_rows)
    large = large.select("length", "label", (F.ceil(F.log2(F.col("n") / entry_rows)) + 2).cast("int").alias("key_bits")).checkpoint()
    sized = distinct.drop("first_id").join(F.broadcast(large), ["length", "label"], "left").fillna(0, ["key_bits"])
    levels: dict[int, set[int]] = {}
    for r in sized.select("length", "key_bits").distinct().collect():
        levels.setdefault(r.length, set()).add(r.key_bits)
    indexes = {}
    for length, key_bits in levels.items():
        some = sized.where(F.col("length") == length).orderBy(F.xxhash64("node"), "node").limit(sample_vectors)
        sample = np.array([r.embedding for r in some.orderBy("label", "node").select("embedding").collect()])
        mean, projection = learn_rotation(sample)
        differences = differences_at(least, sample, mean, projection)
        most_bits = max((int(np.bitwise_count(d).max()) for d in differences if len(d)), default=projection.shape[1])
        indexes[length] = mean, projection, {n: table_masks(projection.shape[1], n, differences) for n in key_bits}, most_bits

    def encode(batch: pa.RecordBatch) -> list:
        lengths, key_bits = (batch.column(c).to_numpy() for c in ("length", "key_bits"))
        vectors = batch.column("embedding").to_pylist()
        codes, entries = np.zeros(len(vectors), np.uint64), [[]] * len(vectors)
        for length, n in {*zip(lengths.tolist(), key_bits.tolist())}:
            at = np.flatnonzero((lengths == length) & (key_bits == n))
            mean, projection, masks, _ = indexes[length]
            codes[at] = sign_codes(np.array([vectors[i] for i in at]), mean, projection)
            for i, own in zip(at, (codes[at, None] & masks[n]).view(np.int64).tolist()):
                entries[i] = own
        return [*(batch.column(c) for c in columns), pa.array(codes.view(np.int64)), entries]

    columns = ["length", "label", "node", "copies", "embedding", "key_bits"]
    label = dict(distinct.dtypes)["label"]
    schema = f"length int, label {label}, node bigint, copies bigint, embedding array<double>, key_bits int, code bigint, entries array<bigint>"
    coded = map_batches(sized.select(columns), encode, schema)
    indexed = coded.select("*", F.posexplode("entries").alias("tab", "entry")).drop("entries")
    sizes = indexed.groupBy("length", "label", "tab", "entry").agg(F.count("*").alias("n")).where("n > 1")
    indexed = indexed.join(sizes, ["length", "label", "tab", "entry"]).withColumn("blocks", F.ceil(F.col("n") / BLOCK_ROWS).cast("int"))
    indexed = indexed.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    paired = indexed.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        *GROUP[:4], F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "copies", "key_bits", "code", "embedding"
    )
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def group(table: pa.Table) -> list[pa.Array]:
            code, node, copies, block = (table.column(c).to_numpy() for c in ("code", "node", "copies", "block"))
            matrix = np.asarray(table.column("embedding").combine_chunks().flatten()).reshape(len(node), -1)
            length, key_bits, tab = (table.column(c)[0].as_py() for c in ("length", "key_bits", "tab"))
            earlier = indexes[length][2][key_bits][:tab] if tab else np.zeros(0, np.uint64)
            counts, a, b = block_links(matrix, code.view(np.uint64), copies, block, earlier, least, indexes[length][3])
            a, b = spanning_stars(node[a], node[b])
            has = counts > 0
            return [np.concatenate([node[has], a]), np.concatenate([node[has], b]), np.concatenate([counts[has], np.zeros(len(a), np.int64)])]

        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if rest is not None:
                table = pa.concat_tables([rest, table]).combine_chunks()
            if not table.num_rows:
                continue
            keys = [table.column(c).to_numpy(zero_copy_only=False) for c in GROUP]
            cuts = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
            edges = [0, *cuts.tolist()]
            done = [group(table.slice(s, e - s)) for s, e in zip(edges, edges[1:]) if e - s > 1]
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*done)], schema=schema)
            rest = table.slice(edges[-1])
        if rest is not None and rest.num_rows > 1:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in group(rest)], schema=schema)

    found = paired.repartition(*GROUP).sortWithinPartitions(*GROUP).mapInArrow(compare, "a bigint, b bigint, n bigint").checkpoint()
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    parts = connected_components(found.where("a <> b").select("a", "b"))
    members = distinct.select("node", "first_id", "copies").join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    nodes = members.join(smallest, "component").join(links, "node", "left")
    nodes = nodes.select("node", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "component_id")
    return rows.join(nodes, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, component and whether it is kept for every row of ``embeddings``, at a cosine of 0.93."""
    return linked_vectors(read_table(spark, data_dir, "embeddings"), 0.93).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
