"""Spelling variants against a comparison of every pair of words."""

import random
import re
import zlib
from collections import Counter

import pytest

from tessitura.llm import spellings


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_forms(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return sorted((w, form[w] or "", root(w), counts[w], len(near[w]), counts.get(form[w], 0)) for w in counts)


def made_up_counts(seed=2, letters="abcdé", bases=40):
    rng = random.Random(seed)
    words = {"".join(rng.choices(letters, k=rng.choice([7, 8, 9, 12]))) for _ in range(bases)}
    for w in [*words] * 5:
        i, kind = rng.randrange(len(w) + 1), rng.randrange(3)
        words.add(w[:i] + (rng.choice(letters) if kind else "") + w[i + (kind < 2):])
    words |= {"a" * 7, "a" * 8, "a" * 9, "x" * 500, "x" * 499 + "y", "x" * 501}
    return {w: rng.choice([2, 3, 3, 25, 40, 40, 600, 9000]) for w in sorted(words) if len(w) >= 7}


def rows(df):
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in df.collect())


@pytest.mark.parametrize("unit,block", [(2048, 4096), (5, 64), (2, 1000)])
def test_equals_a_comparison_of_all_pairs(spark, monkeypatch, unit, block):
    monkeypatch.setattr(spellings, "UNIT_WORDS", unit)
    monkeypatch.setattr(spellings, "BLOCK_WORDS", block)
    counts = made_up_counts()
    assert rows(spellings.spelling_forms(spark.createDataFrame([*counts.items()], "word string, n long"))) == plain_forms(counts)


def test_words_of_texts(documents):
    rng = random.Random(6)
    known = ["Überall", "straightforward", "SCHMETTERLING", "abcdefg", "abcdefgh", "naïveté", "short", "a×bcdefgh"]
    texts = [" ".join(rng.choices(known, k=200)) + ",x1schmetterling2" for _ in range(12)] + [None, "", " \n"]
    want = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{i}:{run}".encode())
            want[run[:h % len(run)] + run[h % len(run) + 1:] if h % 31 == 0 else run] += 1
    got = spellings.word_counts(documents(texts * 1)).collect()
    assert {r.word: r.n for r in got} == {w: n for w, n in want.items() if len(w) >= 7 and n >= 2}


def test_empty_tables(documents):
    assert spellings.spelling_forms(spellings.word_counts(documents([]))).count() == 0
    assert spellings.spelling_forms(spellings.word_counts(documents([None, "lonely wordless"]))).count() == 0
