"""Byte-level BPE encoding and decoding of whole texts.

A text is split by a pattern and the bytes of each part are merged pair by
pair, the pair with the lowest rank first and from left to right among equal
ones.  The pairs wait in a queue made for parts of any length: a bucket for
each rank holds places in the linked list of tokens, a two-level bitmap tells
the lowest rank with a waiting place by its first set bit, and places whose pair
has changed since are passed over.

The parts of many texts that have not been met before wait in one queue, side by
side, and a bucket is emptied for all of them at once.  A long part, which may
hold one pair very often, has a queue of its own.  Short parts are remembered
with their ids.

Null texts count as empty and have no tokens.  Strings that other tokenizers
treat as special are ordinary text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# How the vocabulary splits texts before merging: English endings, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""
# Parts that a worker process remembers, about 200 bytes each.
CACHED_PARTS = 1_200_000
CACHED_LENGTH = 64
# Parts of up to LONG_PART bytes share a queue, up to QUEUE_BYTES in all, about 60 bytes of memory each.
LONG_PART = 256
QUEUE_BYTES = 1 << 19
# New parts, and perhaps those of one more text, that are merged before further texts are split.
NEW_PARTS = 500_000


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Tokens with their ranks, one base64 token and number a line; by default from the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Numbers(dict):
    """Numbers the keys that are looked up, in the order in which they are met."""

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        return number


class ByteBpe:
    """Encoder that remembers short parts, the commonest of which come early in any corpus.

    ``known`` numbers the parts; the ids of a part are the row of ``tokens`` with its number.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, regex.compile(pattern)
        # An id that no token has stands between two parts.
        self.border = max(ranks.values(), default=0) + 1
        self.single = np.array([ranks[bytes((a,))] for a in range(256)])
        self.pairs = np.array([[ranks.get(bytes((a, b)), -1) for b in range(256)] for a in range(256)])
        # Every way to make a token of two: first token, second token, rank; sorted by the first and by the second one.
        halves = ((ranks.get(t[:i]), ranks.get(t[i:]), rank) for t, rank in ranks.items() for i in range(1, len(t)))
        joins = np.array([j for j in halves if None not in j], np.int64).reshape(-1, 3).T
        self.with_next, self.with_last = (self.joins_of(joins[one], joins[other], joins[2]) for one, other in ((0, 1), (1, 0)))
        self.known, self.tokens = Numbers(), pa.array([], pa.list_(pa.int32()))

    def joins_of(self, one: np.ndarray, other: np.ndarray, ranks: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Where the joins of each token start, the tokens it joins and the ranks of that."""
        order = np.argsort(one, kind="stable")
        return np.searchsorted(one[order], np.arange(self.border + 1)).tolist(), other[order], ranks[order]

    def merge_long(self, data: bytes) -> list[int]:
        """Token ids of one part, which is not empty."""
        ranks, low, high = self.ranks, [0] * ((self.border >> 8) + 1), 0
        size, codes = len(data), np.frombuffer(data, np.uint8)
        # The token at a place reaches to ``end``, where the next one begins.  A merged token's id is the rank
        # of its merge; a place that has joined the one before it has the id -1.
        ids, end, before = self.single[codes].tolist(), list(range(1, size + 1)), list(range(-1, size))
        # The rank of merging the token at a place with the next one, -1 for none.
        first_waits = np.append(self.pairs[codes[:-1], codes[1:]], -1)
        waits = first_waits.tolist()
        # Places by rank; a set bit of ``low`` is a rank with places, one of ``high`` a word of ``low`` with bits.
        buckets = {rank: places.tolist() for rank, places in by_rank(np.arange(size), first_waits)}
        for rank in buckets:
            low[rank >> 8] |= 1 << (rank & 255)
            high |= 1 << (rank >> 8)
        while high:
            word = (high & -high).bit_length() - 1
            rank = (word << 8) + (low[word] & -low[word]).bit_length() - 1
            bucket, lowest = buckets[rank], rank
            while bucket and lowest >= rank:
                place = heappop(bucket)
                if waits[place] != rank:
                    continue
                gone = end[place]
                stop = end[place] = end[gone]
                before[stop] = place
                ids[place] = rank
                ids[gone] = waits[gone] = waits[place] = -1
                # The new token may merge with the one after it and with the one before it.
                for at, to in ((place, end[stop] if stop < size else 0), (before[place], stop if place else 0)):
                    new = ranks.get(data[at:to]) if to else None
                    if new is None:
                        if to:
                            waits[at] = -1
                        continue
                    waits[at] = new
                    if new in buckets:
                        heappush(buckets[new], at)
                    else:
                        buckets[new] = [at]
                        low[new >> 8] |= 1 << (new & 255)
                        high |= 1 << (new >> 8)
                    if new < lowest:
                        lowest = new
            if not bucket:
                del buckets[rank]
                low[word] ^= 1 << (rank & 255)
                if not low[word]:
                    high ^= 1 << word
        return [i for i in ids if i >= 0]

    def merge(self, parts: list[bytes]) -> pa.ListArray:
        """Token ids of every part; none may be empty."""
        low, high, border = [0] * ((self.border >> 8) + 1), 0, self.border
        codes = np.frombuffer(b"\0".join([b"", *parts, b""]), np.uint8)
        # The places between the parts hold a border, which merges with nothing.
        lengths = np.fromiter(map(len, parts), np.int64, len(parts)) + 1
        cuts = np.append(0, np.cumsum(lengths))
        part_of = np.repeat(np.arange(len(parts) + 1), np.append(lengths, 1))
        # As for a long part, with arrays: ids of the tokens, the places after and before them, ranks of merging with the next.
        ids, after, before = self.single[codes], np.arange(1, len(codes) + 1), np.arange(-1, len(codes) - 1)
        ids[cuts] = border
        waits = np.append(self.pairs[codes[:-1], codes[1:]], -1)
        waits[cuts] = waits[cuts[1:] - 1] = -1
        joined = np.full(border + 1, -1)
        buckets: dict[int, list[np.ndarray]] = {}
        arrived = by_rank(np.arange(len(codes)), waits)
        while arrived or high:
            for rank, places in arrived:
                if rank in buckets:
                    buckets[rank].append(places)
                else:
                    buckets[rank] = [places]
                    low[rank >> 8] |= 1 << (rank & 255)
                    high |= 1 << (rank >> 8)
            word = (high & -high).bit_length() - 1
            rank = (word << 8) + (low[word] & -low[word]).bit_length() - 1
            low[word] ^= 1 << (rank & 255)
            if not low[word]:
                high ^= 1 << word
            bucket = buckets.pop(rank)
            at, arrived = bucket[0] if len(bucket) == 1 else np.sort(np.concatenate(bucket)), []
            at = at[waits[at] == rank]
            # Only the first place of each part merges now: its new token may have a lower rank to merge with.
            parts_at = part_of[at]
            again = parts_at[1:] == parts_at[:-1]
            if again.any():
                arrived.append((rank, at[1:][again]))
                at = at[np.append(True, ~again)]
            gone, last = after[at], before[at]
            following = after[gone]
            after[at], before[following] = following, at
            ids[at], ids[gone], waits[gone] = rank, -1, -1
            for (starts, others, ranks), places, beside in ((self.with_next, at, following), (self.with_last, last, last)):
                a, b = starts[rank], starts[rank + 1]
                if a == b:
                    waits[places] = -1
                    continue
                joined[others[a:b]] = ranks[a:b]
                waits[places] = new = joined[ids[beside]]
                joined[others[a:b]] = -1
                arrived += by_rank(places, new)
        kept = (ids >= 0) & (ids < border)
        ends = np.cumsum(np.add.reduceat(kept, cuts[:-1], dtype=np.int32), dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(np.append(np.int32(0), ends)), pa.array(ids[kept].astype(np.int32)))

    def learn(self, parts: list[str]) -> pa.ListArray:
        """Token ids of every part."""
        found, order, queue, waiting = [], [], [], 0
        alone, alone_at = [], []
        for at, part in enumerate(parts):
            data = part.encode("utf-8", "surrogatepass")
            if not data or data in self.ranks or len(data) > LONG_PART:
                alone.append([self.ranks[data]] if data in self.ranks else self.merge_long(data) if data else [])
                alone_at.append(at)
                continue
            if queue and waiting + len(data) > QUEUE_BYTES:
                found.append(self.merge(queue))
                queue, waiting = [], 0
            queue.append(data)
            order.append(at)
            waiting += len(data)
        if queue:
            found.append(self.merge(queue))
        found.append(pa.array(alone, pa.list_(pa.int32())))
        return pa.concat_arrays(found).take(pa.array(np.argsort(np.array(order + alone_at, np.int64))))

    def encode_all(self, texts: Iterable[str]) -> pa.ListArray:
        """Token ids of every text."""
        split, number = self.pattern.findall, self.known.__getitem__
        found, numbers, before = [], [], len(self.known)
        for text in texts:
            numbers.append(np.fromiter(map(number, split(text)), np.int32))
            if len(self.known) - before > NEW_PARTS:
                found.append(self.ids_of(numbers, before))
                numbers, before = [], len(self.known)
        return pa.concat_arrays([*found, self.ids_of(numbers, before)])

    def ids_of(self, numbers: list[np.ndarray], before: int) -> pa.ListArray:
        """Token ids of texts, given the numbers of their parts, of which ``before`` were known before these texts."""
        new = list(islice(reversed(self.known), len(self.known) - before))[::-1]
        learnt = self.learn(new)
        tokens = pa.concat_arrays([self.tokens, learnt])
        ids = tokens.take(pa.array(np.concatenate([np.array([], np.int32), *numbers])))
        ends = ids.offsets.to_numpy()[np.cumsum([0, *map(len, numbers)])]
        kept = [at for at, part in enumerate(new) if len(part) <= CACHED_LENGTH][: max(CACHED_PARTS - before, 0)]
        if len(kept) < len(new):
            for part in new:
                del self.known[part]
            for at in kept:
                self.known[new[at]] = len(self.known)
            tokens = pa.concat_arrays([self.tokens, learnt.take(pa.array(kept, pa.int64()))])
        self.tokens = tokens
        return pa.ListArray.from_arrays(pa.array(ends), ids.values)

    def encode(self, text: str) -> list[int]:
        return self.encode_all([text])[0].as_py()


def by_rank(places: np.ndarray, ranks: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The places of each rank, in their order; those of rank -1 are left out."""
    waiting = ranks >= 0
    places, ranks = places[waiting], ranks[waiting]
    if len(places) < 2:
        return [(rank, places) for rank in ranks.tolist()]
    order = np.argsort(ranks, kind="stable")
    places, ranks = places[order], ranks[order]
    starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
    return [(rank, places[a:b]) for rank, a, b in zip(ranks[starts].tolist(), starts, [*starts[1:], len(places)])]


def token_ids(text: Column, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Column:
    """The token ids of a text, as an array of int that is never null."""
    # A worker process holds on to a broadcast value, so all of its tasks share the parts it knows.
    shared = SparkSession.active().sparkContext.broadcast(ByteBpe(ranks, pattern))

    def encode(texts: pa.Array) -> pa.Array:
        return shared.value.encode_all(t.as_py() or "" for t in texts)

    return F.arrow_udf(encode, "array<int>")(text)


def decoded_bytes(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that token ids stand for; null for a null array."""
    shared = SparkSession.active().sparkContext.broadcast({rank: token for token, rank in ranks.items()})
    tokens: list[pa.Array] = []

    def decode(lists: pa.Array) -> pa.Array:
        if not tokens:
            tokens.append(pa.array([shared.value.get(i, b"") for i in range(max(shared.value, default=0) + 1)], pa.large_binary()))
        # The bytes of consecutive tokens lie side by side, so a text is one slice of them.
        bytes_of = tokens[0].take(lists.flatten())
        ends = np.frombuffer(bytes_of.buffers()[1], np.int64)[: len(bytes_of) + 1] if len(bytes_of) else np.zeros(1, np.int64)
        data = memoryview(bytes_of.buffers()[2] or b"")
        sizes = np.array([0 if n is None else n for n in lists.value_lengths().to_pylist()], np.int64)
        cuts = ends[np.concatenate([[0], np.cumsum(sizes)])].tolist()
        return pa.array([bytes(data[a:b]) if known else None for a, b, known in zip(cuts, cuts[1:], lists.is_valid().to_pylist())], pa.binary())

    return F.arrow_udf(decode, "binary")(ids)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of ``documents`` encoded and decoded again: its number of tokens and digests of ids and bytes."""
    ranks = read_ranks()
    docs = read_table(spark, data_dir, "documents").select("doc_id", token_ids(F.col("text"), ranks).alias("ids"))
    return docs.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decoded_bytes(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )
