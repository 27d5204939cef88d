"""Byte-level BPE against the tiktoken library, with exact round trips."""

import random

import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from spendlens.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks()


def test_ids_equal_tiktoken_and_decode_back(spark, ranks, data_root):
    peer = tiktoken.Encoding("peer", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    texts = ["", "<|endoftext|>", "ab" * 20_000, " " * 300, "\n \t x", "".join(map(chr, range(1, 3000)))]
    texts += ["".join(rng.choice("ab e1.'sé\n中\U0001f600") for _ in range(rng.randint(0, 300))) for _ in range(300)]
    texts += [r.text for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").select("text").limit(300).collect() if r.text is not None]
    docs = spark.createDataFrame(list(enumerate(texts)), "n int, text string").repartition(4)
    coded = docs.withColumn("ids", byte_bpe.token_ids(F.col("text"), ranks))
    for row in coded.withColumn("back", byte_bpe.decoded_bytes(F.col("ids"), ranks)).collect():
        assert row.ids == peer.encode_ordinary(row.text)
        assert bytes(row.back).decode() == row.text


def test_a_full_cache_changes_nothing(monkeypatch, ranks):
    text = "words that are not all remembered, remembered or not"
    expected = byte_bpe.ByteBpe(ranks).encode(text)
    monkeypatch.setattr(byte_bpe, "CACHED_PARTS", 2)
    coder = byte_bpe.ByteBpe(ranks)
    assert coder.encode(text) == coder.encode(text) == expected and len(coder.known) == 2


def test_null_texts_and_empty_tables(spark, ranks):
    docs = spark.createDataFrame([(None,), ("",)], "text string")
    ids = byte_bpe.token_ids(F.col("text"), ranks)
    assert [r[0] for r in docs.select(ids).collect()] == [[], []]
    assert docs.limit(0).select(byte_bpe.decoded_bytes(ids, ranks)).collect() == []
    assert spark.range(1).select(byte_bpe.decoded_bytes(F.lit(None).cast("array<int>"), ranks)).first()[0] is None


def test_parts_that_share_a_queue_do_not_mix(monkeypatch, ranks):
    peer = tiktoken.Encoding("peer", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    chosen = random.Random(5)
    signs = [" ", "  ", "\n", "a", "b", "th", "ing", "'s", "7", "\u00bd", "\u00e9", "\u0301", "\u4e2d", "\U0001f600", "--"]
    texts = ["".join(chosen.choices(signs, k=chosen.randint(0, 40))) for _ in range(500)] + ["ab" * 40_000 + " ba" * 9]
    for queue_bytes in (1, 20, byte_bpe.QUEUE_BYTES):
        monkeypatch.setattr(byte_bpe, "QUEUE_BYTES", queue_bytes)
        encoder = byte_bpe.ByteBpe(ranks)
        assert [encoder.encode(t) for t in texts] == [peer.encode_ordinary(t) for t in texts]


def test_new_parts_of_many_texts_are_merged_together_and_once(monkeypatch, ranks):
    peer = tiktoken.Encoding("peer", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    chosen = random.Random(7)
    texts = [" ".join("".join(chosen.choices("abehinrstñ", k=9)) for _ in range(20)) for _ in range(300)]
    queues = []
    merge = byte_bpe.ByteBpe.merge
    monkeypatch.setattr(byte_bpe.ByteBpe, "merge", lambda self, parts: queues.append(len(parts)) or merge(self, parts))
    encoder = byte_bpe.ByteBpe(ranks)
    expected = [peer.encode_ordinary(t) for t in texts]
    assert encoder.encode_all(texts).to_pylist() == encoder.encode_all(texts[::-1]).to_pylist()[::-1] == expected
    assert len(queues) == 1 and queues[0] > 5000


def test_merges_follow_ranks_in_any_order():
    chosen = random.Random(11)
    tokens = {bytes((a,)) for a in range(256)}
    tokens |= {"".join(chosen.choices("abc", k=chosen.randint(2, 6))).encode() for _ in range(150)}
    ranks = dict(zip(chosen.sample(sorted(tokens), len(tokens)), range(len(tokens))))
    peer = tiktoken.Encoding("peer", pat_str=r"\S+|\s+", mergeable_ranks=ranks, special_tokens={})
    texts = [" ".join("".join(chosen.choices("abc", k=chosen.randint(1, 40))) for _ in range(30)) for _ in range(50)]
    texts += ["".join(chosen.choices("abc", k=byte_bpe.LONG_PART + 50)) for _ in range(20)]
    assert byte_bpe.ByteBpe(ranks, r"\S+|\s+").encode_all(texts).to_pylist() == [peer.encode_ordinary(t) for t in texts]


def test_the_split_pattern_cuts_as_published():
    published = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
    chosen = random.Random(13)
    signs = [*" '\n\tstdmrelv7_-.", "½", "é", "́", "中", "　", "\x1c", "\x85", "Ⅷ", "\U0001f600"]
    for _ in range(3000):
        text = "".join(chosen.choices(signs, k=chosen.randint(0, 30)))
        assert regex.findall(byte_bpe.SPLIT_PATTERN, text) == published.findall(text)


def test_texts_with_many_new_parts_are_encoded_in_groups(monkeypatch, ranks):
    chosen = random.Random(17)
    texts = [" ".join("".join(chosen.choices("aehinrst", k=chosen.randint(1, 9))) for _ in range(30)) for _ in range(100)]
    expected = byte_bpe.ByteBpe(ranks).encode_all(texts).to_pylist()
    monkeypatch.setattr(byte_bpe, "NEW_PARTS", 70)
    monkeypatch.setattr(byte_bpe, "CACHED_PARTS", 200)
    encoder = byte_bpe.ByteBpe(ranks)
    assert encoder.encode_all(texts).to_pylist() == expected and len(encoder.known) == 200
