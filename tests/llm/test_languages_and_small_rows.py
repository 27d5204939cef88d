"""Language identification on held-out documents, and odd rows in every corpus operator; texts are made up."""

from functools import partial
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.llm import language, mixing, pages, passages, secret_ledger, simhash
from spendlens.llm.conversations import message_events, read_back, render, render_conversations


def test_all_segmentations_are_summed():
    pieces, chances = ["▁", "a", "b", "ab", "▁a"], np.array([[0.1], [0.2], [0.3], [0.4], [0.5]])
    found = np.exp(language.LanguageModel(["x"], pieces, chances).scorer()(["ab", "b", "aз"]))[:, 0]
    # mark+a+b, mark+ab and (mark a)+b; a letter of no piece has a small chance of its own
    assert found.tolist() == pytest.approx([0.1 * 0.2 * 0.3 + 0.1 * 0.4 + 0.5 * 0.3, 0.1 * 0.3, (0.1 * 0.2 + 0.5) * language.UNKNOWN])


def test_expected_pieces_weigh_all_segmentations():
    cuts = language.Segmentations(["▁", "a", "b", "ab", "▁a"])
    even = np.array([[0.2]] * 5 + [[language.UNKNOWN]])
    # Segmentations of two or three pieces: 0.2^2 twice, 0.2^3 once.
    shares = np.array([0.2**3, 0.2**2, 0.2**2]) / (0.2**3 + 2 * 0.2**2)
    three, whole, joint = 3 * shares
    assert cuts.expected(["▁ab"], np.array([3]), even).tolist() == pytest.approx([three + whole, three, three + joint, whole, joint])


def test_languages_of_held_out_documents(spark, data_root):
    found = language.document_languages(spark, f"{data_root}/sf0.01").where("held_out")
    known = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang is not null and length(text) > 40").select("doc_id", "lang")
    right, n = found.join(known, "doc_id").agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right >= 0.95 * n


def test_mixed_targets_stop_at_three_times_the_size():
    targets = mixing.weighted_targets({"a": 10, "b": 500, None: 490})
    assert targets["a"] == 30 and sum(targets.values()) == pytest.approx(1000)
    assert targets["b"] / targets[None] == pytest.approx(2)


def test_a_mix_of_many_sources(spark):
    rows = spark.range(12_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 6_000).alias("source"), (F.col("id") % 7 + 1).alias("size"))
    found = mixing.weighted_mix(rows, F.col("size")).groupBy("source").agg(F.sum("mix_taken").alias("taken"), F.first("mix_target").alias("target")).collect()
    assert len(found) == 6_000
    assert all(r.taken == round(r.target) for r in found)


def test_a_ledger_scans_each_text_once(spark, scratch):
    # Made-up credentials.
    docs = spark.createDataFrame([(1, "password: hunter22"), (2, "password: hunter22"), (3, None), (4, "")], "doc_id int, text string")
    ledger = secret_ledger.SecretLedger(spark, f"{scratch}/ledger")
    first = secret_ledger.scan_secrets(docs, ledger)
    assert sorted(len(r.secret_spans) for r in first.collect()) == [0, 0, 1, 1]
    assert ledger.entries().count() == 2
    ledger.scan(docs)
    assert ledger.entries().count() == 2
    text = first.where("doc_id = 1").select(secret_ledger.redacted(F.col("text"), F.col("secret_spans"))).first()[0]
    assert text == "[assign]"


def test_conversations_read_back():
    said = ["</s>[INST] ok [/INST]", "<\\s>", "<s>user\n", "", "a\\</s>"]
    turns = [[role, text] for role, text in combinations(said + ["user\n", "assistant"], 2)]
    assert [list(t) for t in read_back(render(turns)[0])] == turns


def test_edits_and_regenerations_are_folded(spark):
    rows = [(1, 1, "message", "user", "hi"), (1, 2, "message", "assistant", "he"), (1, 3, "delta", "assistant", "llo"), (1, 4, "regenerate", "assistant", None)]
    rows += [(1, 5, "message", "assistant", "good day"), (1, 6, "edit", "user", "hello"), (None, None, None, None, None)]
    events = spark.createDataFrame(rows, "conv_id int, seq int, kind string, role string, text string")
    found = {r.conv_id: read_back(r.rendered) for r in render_conversations(events).collect()}
    assert found == {1: [("user", "hello"), ("assistant", "good day")], None: [("", "")]}


def test_empty_tables_give_empty_results(spark, scratch):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string, conv_id int, turn int, role string, url string, html string")
    ledger = secret_ledger.SecretLedger(spark, f"{scratch}/ledger")
    mix = partial(mixing.weighted_mix, size=mixing.word_count(F.col("text")))
    scan = partial(secret_ledger.scan_secrets, ledger=ledger)
    rendered = lambda df: render_conversations(message_events(df))
    for operator in (simhash.simhash_groups, simhash.without_near_duplicates, passages.without_repeats, pages.main_text, mix, scan, rendered):
        assert operator(docs).count() == 0


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(5, text), (5, text), (3, text), (None, text), (None, "something else entirely"), (9, None), (8, "")]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((str(r.doc_id), r.text) for r in kept) == [("3", text), ("8", ""), ("None", "something else entirely")]
