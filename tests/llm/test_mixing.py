"""Targets and copies against the rules they must keep."""

import random

import pytest
from pyspark.sql import functions as F

from tessitura.llm import mixing


def plain_targets(sizes, weights, most=3):
    """Share the total by weight, capping one source at a time."""
    total, capped = sum(sizes), set()
    while True:
        rest = total - sum(most * sizes[i] for i in capped)
        weight = sum(w for i, w in enumerate(weights) if i not in capped)
        shares = [most * s if i in capped else rest * weights[i] / weight for i, s in enumerate(sizes)]
        over = {i for i, s in enumerate(shares) if s > most * sizes[i] * (1 + 1e-12)}
        if not over:
            return shares
        capped |= over


def test_targets_and_totals(spark, documents):
    rng = random.Random(3)
    rows = [(i, " ".join(["word"] * rng.choice([0, 3, 40, 200])), "en", rng.choice(["a", "B", "é", "z", None] + ["hot"] * 5))
            for i in range(1500)]
    rows += [(9000, "tiny source", "en", "small")] + [(9001, "repeated row", "en", "a")] * 4
    docs = documents(rows).select("doc_id", "source", mixing.count_words("text").alias("size"))
    weights = mixing.repeating_weights(docs)
    order = ["B", "a", "hot", "small", "z", "é", None]
    assert {r.source: r.weight for r in weights.collect()} == {s: i % 3 + 1.0 for i, s in enumerate(order)}
    taken = mixing.copies(docs, weights).collect()
    assert taken and sorted(map(tuple, taken), key=str) == sorted(map(tuple, mixing.copies(docs, weights).collect()), key=str)
    assert sum(r.rows for r in taken) == len(rows) and all(0 <= r.copies <= 3 for r in taken)
    sizes = [sum(len(t.split()) for _, t, _, s in rows if s == source) for source in order]
    for source, target in zip(order, plain_targets(sizes, [1, 2, 3, 1, 2, 3, 1])):
        own = [r for r in taken if r.source == source]
        assert own[0].target == pytest.approx(target)
        assert sum(r.size * r.rows * r.copies for r in own) == pytest.approx(target, abs=200, rel=0.01)


def test_many_blocks_keep_both_totals(documents, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 20)
    docs = documents([(i, "w " * (i * 7919 % 50), "en", "ab"[i % 2]) for i in range(1200)])
    docs = docs.select("doc_id", "source", mixing.count_words("text").alias("size"))
    taken = mixing.copies(docs, mixing.repeating_weights(docs)).collect()
    for source in "ab":
        own = [r for r in taken if r.source == source]
        rate = own[0].target / own[0].source_size
        assert len(own) == 600
        assert sum(r.size * r.copies for r in own) == pytest.approx(own[0].target, rel=0.01)
        assert sum(r.copies for r in own) == pytest.approx(600 * rate, rel=0.02)


def test_mixed_documents_keep_their_columns_and_repeat(documents):
    rows = [(i, "w " * 10, None, "a" if i < 90 else "b") for i in range(100)] + [(None, None, None, None), (3, "", None, "c")]
    docs = documents(rows).withColumn("copies", F.lit("mine")).withColumn("size", F.lit("x"))
    out = mixing.mixed(docs)
    assert out.columns == docs.columns
    counts = {r.source: r["count"] for r in out.groupBy("source").count().collect()}
    assert counts["b"] == 30 and 65 <= counts["a"] <= 75  # b is capped at three times its size
    assert mixing.mixed(documents([])).count() == 0
    assert mixing.mixed(documents([None, ""])).count() == 0
