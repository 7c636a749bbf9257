"""Key words of books and rules between terms, against plain counting and reference SQL."""

import math
from collections import Counter, defaultdict

import pytest

from tessitura.plans import words
from comparison import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_key_words_equal_plain_counting(spark, scale):
    counts, holding = defaultdict(Counter), Counter()
    for r in words.word_tokens(spark, data_dir(scale)).filter("word <> ''").select("book_id", "word").collect():
        counts[r.book_id][r.word] += 1
    for book in counts.values():
        holding.update(book.keys())
    want = []
    for book, found in counts.items():
        scores = {w: n * math.log(len(counts) / holding[w]) for w, n in found.items() if holding[w] < len(counts)}
        best = sorted(scores, key=lambda w: (-round(math.log(scores[w]), 9), w))[:10]
        want += [(book, i + 1, w, found[w]) for i, w in enumerate(best)]
    got = words.book_key_words(spark, data_dir(scale)).collect()
    assert sorted((r.book_id, r["rank"], r.word, r["count"]) for r in got) == sorted(want)
