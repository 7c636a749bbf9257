"""Fingerprints and groups against a plain computation over all pairs."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tessitura.llm import simhash


def plain_fingerprint(text):
    words = [w for w in (text or "").encode().lower().split()]
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Smallest index reachable over links of at most two differing bits."""
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, x in enumerate(prints):
            for j, y in enumerate(prints):
                if (x ^ y).bit_count() <= 2 and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def near_texts(seed=5):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choices(words, k=rng.choice([1, 2, 5, 80, 300]))) for _ in range(25)]
    out = list(base)
    for text in base[:15]:
        for _ in range(4):
            w = text.split()
            w[rng.randrange(len(w))] = rng.choice(words)
            out.append(" ".join(w))
    return [*out, None, "", " \t\n", "One", "ONE", "Ünï  cöde", out[3], out[3]]


def test_fingerprints_and_groups_equal_all_pairs(documents):
    texts = near_texts()
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents(texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [rows[i].fp % (1 << 64) for i in range(len(texts))] == prints
    assert [rows[i].component_id for i in range(len(texts))] == plain_components(prints)


def test_crowded_buckets_and_every_plan_find_all_links(spark, monkeypatch):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    prints = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3, 5]))) for _ in range(120)}
    prints = sorted(prints | {rng.getrandbits(64) for _ in range(60)})
    table = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints], "fp long")
    want = plain_components(prints)
    signed = [int(np.uint64(p).astype(np.int64)) for p in prints]
    sets = {frozenset(s for s, r in zip(signed, want) if r == root) for root in want}
    halves = [(list(range(32)), 1), (list(range(32, 64)), 0)]
    for bucket, plan in ((200, None), (3, None), (200, halves), (3, halves)):
        monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket)
        if plan:
            monkeypatch.setattr(simhash, "plan_probes", lambda *a: plan)
        roots = dict(simhash.connected_components(simhash.find_links(table)).collect())
        got = {}
        for s in signed:
            got.setdefault(roots.get(s, s), set()).add(s)
        assert set(map(frozenset, got.values())) == sets


def test_odd_distances_in_crowded_buckets(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 1)
    rng = random.Random(3)
    start = [rng.getrandbits(62) for _ in range(12)]
    prints = sorted({s ^ sum(1 << b for b in rng.sample(range(62), k)) for s in start for k in (0, 1, 2, 3, 4)})
    table = spark.createDataFrame([(p,) for p in prints], "fp long")
    for bits in (1, 3):
        near = {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= bits}
        for links in (simhash.neighbour_links(table, bits), simhash.find_links(table, bits)):
            found = {(min(r), max(r)) for r in links.collect()}
            assert found <= near
            roots = dict(simhash.connected_components(links).collect())
            assert all(roots.get(a, a) == roots.get(b, b) for a, b in near)


def test_one_document_of_each_group_stays(documents):
    texts = near_texts(seed=8)
    rows = [(i, t, "en", "web") for i, t in enumerate(texts)]
    extra = [rows[5], rows[5], (None, texts[0], None, None), (None, "only here " * 9, None, None), (None, "only here " * 9, None, None)]
    kept = simhash.without_copies(documents(rows + extra).withColumn("key", F.lit("mine")))
    assert kept.columns[-1] == "key"
    found = [r.doc_id for r in kept.collect()]
    groups = plain_components([plain_fingerprint(t) for t in texts])
    assert sorted(i for i in found if i is not None) == sorted(set(groups)) and found.count(None) == 1
    assert simhash.without_copies(documents([])).count() == 0


def test_thresholds_keep_the_pigeonhole_sum():
    rng = np.random.default_rng(1)
    bits = rng.integers(0, 2, (500, 64)).astype(float)
    for rows in (1_000, 10**10):
        plan = simhash.plan_probes(rows, bits.T @ bits * rows / 500)
        parts = len(plan)
        assert sum(t + 1 for _, t in plan) == 3
        assert len({b for part, _ in plan for b in part}) == sum(len(part) for part, _ in plan)
        assert parts == (3 if rows == 1_000 else parts)


def test_long_text_read_in_pieces_has_the_same_fingerprint(monkeypatch):
    text = " ".join(f"w{i % 97}" for i in range(5000))
    monkeypatch.setattr(simhash, "word_lists", lambda t: __import__("tessitura.llm.text", fromlist=["x"])
                        .word_lists(t, piece=100))
    assert simhash.fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_empty_table_and_clashing_columns(documents):
    assert simhash.near_duplicates(documents([])).count() == 0
    odd = documents(["a b c d", "a b c d"]).withColumn("fp", F.lit("x")).withColumn("component_id", F.lit(1))
    odd = odd.withColumn("doc_id", F.when(F.col("doc_id") > 0, F.col("doc_id")))
    assert sorted((r.doc_id is None, r.component_id) for r in simhash.near_duplicates(odd).collect()) == [(False, 1), (True, 1)]
