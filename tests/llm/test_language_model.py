"""Exact word scores, the count filter, and the model on text it hasn't seen."""

import math
import random
import time
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessitura.llm import language_model as lm
from tessitura.llm.tables import saved
from tessitura.llm.text import word_lists


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def made_up(count, seed=2):
    """Sentences in which each word strongly suggests the next one."""
    rng = random.Random(seed)
    texts = []
    for _ in range(count):
        word, text = rng.randrange(50), []
        for _ in range(rng.randrange(60)):
            text.append(f"W{word}" if rng.random() < 0.95 else f"rare{rng.randrange(10**6)}")
            word = (word * 7 + 1) % 50 if rng.random() < 0.8 else rng.randrange(50)
        texts.append(" ".join(text))
    return texts


@pytest.mark.parametrize("room", [1 << 20, 40])
def test_scores(documents, monkeypatch, room):
    """With room for few frequent words the others are joined; the exact part must not change."""
    monkeypatch.setattr(lm, "FREQUENT_WORDS", room)
    texts = [*made_up(300), None, "", " \n", "never seen before"]
    docs = documents(texts).withColumn("n", F.lit("x")).withColumn("hash", F.lit("x"))
    training = docs.where("doc_id % 10 <> 0")
    count = Counter(w for i, t in enumerate(texts) if i % 10 for w in tokens(t))
    total = sum(count.values())
    rows = {r.doc_id: r for r in lm.score_texts(docs, training).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        own = tokens(text)
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in own)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(w in count for w in own), total)
        assert rows[i].base_score == pytest.approx(base, rel=1e-9) and rows[i].score < 0
    if room > 40:
        assert sum(rows[i].score - rows[i].base_score for i in range(0, 300, 10)) > 100


@pytest.mark.parametrize("entries", [1 << 20, 500])
@pytest.mark.parametrize("room", [1 << 20, 40, 0])
def test_every_pair_counts_however_small_the_filter(documents, monkeypatch, room, entries):
    monkeypatch.setattr(lm, "FREQUENT_WORDS", room)
    monkeypatch.setattr(lm, "BITS_PER_ENTRY", lm.SEGMENTS * lm.SEGMENT_BITS // entries)
    texts = made_up(200)
    words, pairs = Counter(), Counter()
    for text in texts:
        words.update(tokens(text))
        pairs.update(zip([b"", *tokens(text)], tokens(text)))
    total, size = sum(words.values()), sum(words.values()) + 0.1 * (len(words) + 1)
    followers = Counter(c for c, _ in pairs)
    for row in lm.score_texts(documents(texts), documents(texts)).collect():
        own = tokens(texts[row.doc_id])
        want = sum(math.log10((pairs[c, w] - lm.DISCOUNT + (lm.SMOOTHING + lm.DISCOUNT * followers[c]) * (words[w] + 0.1) / size)
                              / (words[c] + lm.SMOOTHING)) for c, w in zip([b"", *own], own))
        # Counts from the filter are rounded down by at most 30 percent.
        assert row.score == pytest.approx(want, abs=0.16 * len(own))


@pytest.mark.parametrize("room,entries", [(1 << 20, 1 << 20), (20, 300)])
def test_next_words_have_a_chance_of_one_together(documents, monkeypatch, room, entries):
    """The chances are worked out from plain counts and add up; the model gives the same. One unknown word stands for all others."""
    monkeypatch.setattr(lm, "FREQUENT_WORDS", room)
    monkeypatch.setattr(lm, "BITS_PER_ENTRY", lm.SEGMENTS * lm.SEGMENT_BITS // entries)
    texts = made_up(150)
    known = sorted({w for t in texts for w in tokens(t)} - {b""})
    ends = Counter(w for t in texts for w in tokens(t))
    contexts = [w for w, _ in ends.most_common(4) if w] + [known[-1]]
    asked = [f"{c.decode()} {w.decode()}" for c in contexts for w in [*known, b"neverseen"]]
    model = {r.doc_id: r.score for r in lm.score_texts(documents(asked), documents(texts)).collect()}
    words, pairs = Counter(), Counter()
    for text in texts:
        words.update(tokens(text))
        pairs.update(zip([b"", *tokens(text)], tokens(text)))

    def read(n):  # a count as the filter gives it back
        return int(lm.least_count(lm.level_of(np.array([n])))[0]) if n else 0
    size = sum(words.values()) + 0.1 * (len(words) + 1)
    lowest = lm.lowest_level(documents(texts).sparkSession.createDataFrame([(n,) for n in pairs.values()], "n long"), entries, per_level=True)
    held = {p: read(n) if lm.level_of(np.array([n]))[0] >= lowest else n for p, n in pairs.items()}

    def chance(c, w):
        spare = words[c] - sum(n - lm.DISCOUNT for (b, _), n in held.items() if b == c)
        return (max(held.get((c, w), 0) - lm.DISCOUNT, 0) + (lm.SMOOTHING + spare) * (words[w] + 0.1) / size) / (words[c] + lm.SMOOTHING)
    for c in contexts:
        assert sum(chance(c, w) for w in [*words, b"neverseen"]) == pytest.approx(1)
    wrong = 0
    for i, text in enumerate(asked):
        own = tokens(text)
        want = sum(math.log10(chance(b, w)) for b, w in zip([b"", *own], own))
        wrong += abs(model[i] - want) > 1e-6
    assert wrong <= 0.02 * len(asked)  # where the filter holds a pair by mistake


@pytest.mark.parametrize("room,entries", [(1 << 20, 1 << 20), (20, 300)])
def test_scores_do_not_depend_on_the_number_of_parts(documents, monkeypatch, room, entries):
    monkeypatch.setattr(lm, "FREQUENT_WORDS", room)
    monkeypatch.setattr(lm, "BITS_PER_ENTRY", lm.SEGMENTS * lm.SEGMENT_BITS // entries)
    docs = documents([*made_up(200), None, ""])
    found = []
    for size in (1 << 23, 5000):
        monkeypatch.setattr(lm, "PART_BYTES", size)
        found.append({r.doc_id: r for r in lm.score_texts(docs, docs.where("doc_id % 3 > 0")).collect()})
    assert len(found[0]) == len(found[1]) == 202
    for i, row in found[0].items():
        assert tuple(found[1][i])[:4] == tuple(row)[:4] and tuple(found[1][i])[4:] == pytest.approx(tuple(row)[4:], rel=1e-6)


@pytest.mark.parametrize("entries", [1 << 20, 300])
def test_texts_cut_into_blocks_keep_their_scores(documents, monkeypatch, entries):
    """Also with ids that are null or come twice, and texts that are null, empty or longer than a block."""
    monkeypatch.setattr(lm, "FREQUENT_WORDS", 20)
    monkeypatch.setattr(lm, "BITS_PER_ENTRY", lm.SEGMENTS * lm.SEGMENT_BITS // entries)
    texts = made_up(100)
    docs = documents([*texts, " ".join(texts), None, ""]).withColumn("doc_id", F.when(F.col("doc_id") != 3, F.floor(F.col("doc_id") / 2)))

    def scores():
        return sorted(lm.score_texts(docs, docs).collect(), key=lambda r: (r.doc_id is None, r.doc_id, r.n_tokens, r.base_score))
    whole = scores()
    monkeypatch.setattr(lm, "BLOCK_TOKENS", 70)
    monkeypatch.setattr(lm, "ASKED_PAIRS", 50)
    cut = scores()
    assert len(whole) == len(cut) == 103 and sum(r.doc_id is None for r in cut) == 1
    for a, b in zip(whole, cut):
        assert tuple(a)[:4] == tuple(b)[:4] and tuple(a)[4:] == pytest.approx(tuple(b)[4:], rel=1e-6)


def test_a_repeated_pair_is_read_once_and_long_texts_come_in_blocks(monkeypatch):
    asked = []
    monkeypatch.setattr(lm, "read_levels", lambda bits, hashes: asked.append(hashes) or np.zeros(len(hashes), int))
    monkeypatch.setattr(lm, "BLOCK_TOKENS", 1000)
    monkeypatch.setattr(word_lists, "__defaults__", (True, b"", 500))
    none = np.zeros(0)
    model = lm.Model(none, 1, none.astype(np.uint64), none, none, 1.0)
    found = [sums for sums, _ in model.score(pd.Series(["a b " * 2000, None]))]
    assert all(len(np.unique(hashes)) == len(hashes) <= 4 for hashes in asked)
    assert sum(sums["n_tokens"].sum() for sums in found) == 4002
    assert max(sums["words"].map(len).max() for sums in found) <= 1300


def test_counting_leaves_no_shuffle_files(spark, documents):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString(" ")
        return {f for f in files.split() if "shuffle_" in f}
    before = shuffled()
    saved(lm.count_pairs(documents(made_up(50)), 1), "pair-counts", tidy=True)
    for _ in range(50):  # they go in the background
        if left := shuffled() - before:
            time.sleep(0.2)
    assert not left


def test_filter_returns_every_level_and_few_false_ones(spark):
    rng = np.random.default_rng(4)
    hashes = rng.integers(0, 2**63, 40_000).astype(np.uint64)
    counts = rng.geometric(0.1, 20_000) + 1
    pairs = spark.createDataFrame(pd.DataFrame({"hash": hashes[:20_000].view(np.int64), "n": counts}))
    bits = lm.build_filter(pairs, 3)
    assert (lm.read_levels(bits, hashes[:20_000]) >= lm.level_of(counts) - 2).all()
    assert (lm.read_levels(bits, hashes[:20_000]) == lm.level_of(counts) - 2).mean() > 0.99
    assert (lm.read_levels(bits, hashes[20_000:]) > 0).mean() < 0.01


def test_lowest_level_keeps_to_the_room(spark):
    counts = spark.createDataFrame([(c,) for c in [1] * 50 + [2] * 20 + [4] * 5 + [100]], "n long")
    assert lm.lowest_level(counts, 76, per_level=False) == 1
    assert lm.lowest_level(counts, 75, per_level=False) == 3
    used = {low: sum(max(0, lm.level_of(c) - low + 1) * k for c, k in ((1, 50), (2, 20), (4, 5), (100, 1))) for low in (1, 3, 5)}
    for low in (1, 3, 5):
        assert lm.lowest_level(counts, int(used[low]), per_level=True) == low
    assert lm.lowest_level(counts, 0, per_level=True) == 99


def test_empty_tables_and_long_texts(documents, monkeypatch):
    assert lm.score_texts(documents([]), documents([])).count() == 0
    row = lm.score_texts(documents(["a b"]), documents([])).first()
    assert (row.n_known, row.train_tokens) == (0, 0) and row.score == pytest.approx(row.base_score)
    monkeypatch.setattr(lm, "BLOCK_TOKENS", 7)
    texts = pd.Series(made_up(20))
    parts = list(lm.token_blocks(texts))
    monkeypatch.undo()
    for got, want in zip(map(np.concatenate, zip(*parts)), next(lm.token_blocks(texts))):
        assert (got == want).all()
