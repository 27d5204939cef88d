"""Jobs over whole tables, compared with short single-process versions of their rules."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations

import numpy as np
import pytest
import xxhash

from spendlens.llm import decontamination, embeddings, mixing, passages, secret_ledger, simhash, toxicity

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()]


def smallest_reachable(ids, links):
    """Smallest id of the group of each position."""
    top = [*range(len(ids))]

    def find(i):
        while top[i] != i:
            top[i] = top[top[i]]
            i = top[i]
        return i

    for a, b in links:
        top[find(a)] = find(b)
    groups = defaultdict(list)
    for i in range(len(ids)):
        groups[find(i)].append(ids[i])
    return [min((x for x in groups[find(i)] if x is not None), default=None) for i in range(len(ids))]


def multiset(rows):
    return Counter(tuple(r) for r in rows)


def test_simhash_groups(spark, data_dir, docs):
    prints = []
    for _, text in docs:
        words = WORD.findall(text.translate(ASCII_LOWER))
        n = min(3, len(words))
        shingles = [" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    links = [(a, b) for a, b in combinations(range(len(docs)), 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    groups = smallest_reachable([d for d, _ in docs], links)
    expected = [(d, f"{p:016x}", g) for (d, _), p, g in zip(docs, prints, groups)]
    assert multiset(simhash.simhash_near_duplicates(spark, data_dir).collect()) == multiset(expected)


def test_embedding_links(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    usable = [i for i, r in enumerate(rows) if r.label is not None and r.embedding and None not in r.embedding]
    usable = [i for i in usable if np.isfinite(rows[i].embedding).all() and any(rows[i].embedding)]
    unit = {i: np.array(rows[i].embedding, float) / np.linalg.norm(np.array(rows[i].embedding, float)) for i in usable}
    links = [(a, b) for a, b in combinations(usable, 2) if rows[a].label == rows[b].label and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.93]
    n_links = Counter(x for pair in links for x in pair)
    groups = smallest_reachable([r.vec_id for r in rows], links)
    expected = {(r.vec_id, n_links[i], groups[i], r.vec_id == groups[i]) for i, r in enumerate(rows)}
    found = embeddings.embedding_near_duplicates(spark, data_dir).select("vec_id", "n_links", "component_id", "kept").collect()
    assert len(found) == len(rows)
    assert len(expected & {tuple(r) for r in found}) >= 0.97 * len(expected)
    assert sum(r.n_links for r in found) <= 2 * len(links)


def test_repeated_passages(spark, data_dir, docs):
    words = [WORD.findall(t) for _, t in docs]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    expected = []
    for (doc, _), w in zip(docs, words):
        gone = set()
        for i in range(len(w) - 34):
            if seen[tuple(w[i : i + 35])] > 1:
                gone.update(range(i, i + 35))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        expected.append((doc, len(w), len(gone), sha256(kept.encode()).hexdigest()))
    assert any(e[2] for e in expected)
    assert multiset(passages.documents_without_repeats(spark, data_dir).collect()) == multiset(expected)


def test_benchmark_overlap(spark, data_dir, docs):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))

    windows = defaultdict(set)
    for r in spark.read.parquet(f"{data_dir}/benchmark.parquet").collect():
        w = words(r.text)
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            windows[tuple(w[i : i + n])].add(r.item_id)
    lengths = {len(w) for w in windows}
    expected = []
    for doc, text in docs:
        w, hit, items = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if found := windows.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        named = sorted(str(i) for i in items if i is not None)
        digest = sha256(",".join(named).encode()).hexdigest()
        expected.append((doc, len(w), len(hit), len(named), digest, bool(hit) and 20 * len(hit) >= len(w)))
    assert any(e[5] for e in expected)
    assert multiset(decontamination.document_contamination(spark, data_dir).collect()) == multiset(expected)


def test_document_secrets(spark, data_dir, docs):
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [("assign", assign, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    expected = []
    for doc, text in docs:
        spans = [
            (m.start(), rank, f"{kind}:{m.start()}:{m.end()}")
            for rank, (kind, pattern, group, least) in enumerate(rules)
            for m in re.finditer(pattern, text)
            if len(m[group]) >= least
        ]
        counts = Counter(rank for _, rank, _ in spans)
        joined = ",".join(s for *_, s in sorted(spans))
        expected.append((doc, counts[0], counts[1], counts[2], sha256(joined.encode()).hexdigest(), joined))
    assert multiset(secret_ledger.document_secrets(spark, data_dir).collect()) == multiset(expected)


def test_source_mix(spark, data_dir, docs):
    rows = mixing.source_mix(spark, data_dir).collect()
    assert multiset((r.doc_id, r["size"]) for r in rows) == multiset((d, len(WORD.findall(t))) for d, t in docs)
    assert all(0 <= r.taken <= 3 * r["size"] for r in rows)
    by_source = defaultdict(list)
    for r in rows:
        by_source[r.source].append(r)
    for own in by_source.values():
        assert own[0].source_size == sum(r["size"] for r in own)
        # Rows that are alike take the same, so a few words may be missing.
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(2, 0.001 * own[0].target)
    assert sum(r[0].target for r in by_source.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert multiset(mixing.source_mix(spark, data_dir).collect()) == multiset(rows)


def test_toxicity_of_held_out_documents(spark, data_root):
    scored = toxicity.document_toxicity(spark, f"{data_root}/sf0.1").where("held_out")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where("toxic is not null")
    found = Counter((r.toxic, r.predicted) for r in scored.join(labels, "doc_id").collect())
    assert found[1, 1] >= 0.9 * (found[1, 0] + found[1, 1])
    assert found[0, 1] <= 0.01 * (found[0, 0] + found[0, 1])
