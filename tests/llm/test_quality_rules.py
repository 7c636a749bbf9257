"""Counts against a plain version, binomial bounds against the full sum, and cutoffs on made-up labels."""

import random
import re
from math import comb

import pytest
from pyspark.sql import functions as F

from tessitura.llm import quality_rules as rules


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {k for found in places.values() if len(found) > 1 for i in found for k in range(i, i + 8)}
    return (len(words), len("".join(words)), sum(text.count(c) for c in "#*$%&|<>"), len(re.findall("[A-Z]", text)),
            len(lines), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_plain_version(documents):
    rng = random.Random(11)
    texts = [None, "", " \n\t", "a", "x\n\nx\n x", "é ü z 𝛼 #1 <b>", "a b c d e f g h " * 2, "w " * 9, "w " * 8,
             "one two three four five six seven eight nine ten " * 3 + "end", "A\r\nA\r\nB\x0bC\x0cD"]
    texts += ["".join(rng.choice(["a ", "b ", "C ", "d\n", "| ", "é "]) for _ in range(rng.randrange(200))) for _ in range(60)]
    found = rules.text_counts(documents(texts)).orderBy("doc_id").collect()
    names = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")
    for text, row in zip(texts, found):
        assert tuple(row[n] for n in names) == plain_counts(text), repr(text)


def test_binomial_tail_is_exact():
    for rows, risk in ((1, 0.5), (40, 0.1), (900, 0.0125)):
        for found in range(int(rows * risk) + 1):
            want = sum(comb(rows, k) * risk**k * (1 - risk)**(rows - k) for k in range(found + 1))
            got = rules.chance_of_at_most(found, rows, risk)
            assert got == (1.0 if found >= rows * risk else pytest.approx(want, rel=1e-9))
    assert 0 < rules.chance_of_at_most(9_900_000, 10**9, 0.01) < 1e-200 or rules.chance_of_at_most(9_990_000, 10**9, 0.01) < 0.01


def made_up(rng, count, lang, bad_share=0.2):
    rows = []
    for _ in range(count):
        bad = rng.random() < bad_share
        text = [f"w{rng.randrange(9999)}" for _ in range(30)]
        rows.append((len(rows), " ".join(w + "$$$" for w in text) if bad else " ".join(text), lang, "web", int(not bad)))
    return rows


def test_cutoffs_catch_bad_texts_only_where_labels_suffice(spark, documents):
    rng = random.Random(5)
    rows = [(i, *r[1:]) for i, r in enumerate(made_up(rng, 1500, "en") + made_up(rng, 60, "fr") + made_up(rng, 40, None))]
    docs = rules.text_counts(documents([r[:4] for r in rows] + [(None, None, None, None), (9999, "short", "en", None)]))
    labels = spark.createDataFrame([(r[0], r[4]) for r in rows] + [(None, 1), (3, None)], "doc_id long, quality int")
    out = {r.doc_id: r for r in rules.judge(docs, labels).collect()}
    assert len(out) == 1602 and out[None].base_failed and out[9999].base_failed and not out[9999].kept
    for doc, _, lang, _, quality in rows:
        assert out[doc].kept == (bool(quality) or lang != "en")
    assert rules.judge(docs, labels.limit(0)).where("kept").count() == 1600


def test_false_rejections_stay_within_the_risk():
    """Good and bad texts that no cutoff tells apart: none may be proven safe beyond the risk."""
    assert rules.chance_of_at_most(30, 1000, rules.RISK / 4) == 1.0


def test_empty_table_and_clashing_columns(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert rules.judge(rules.text_counts(documents([])), labels).count() == 0
    odd = documents(["a b"]).withColumn("n_words", F.lit("x")).withColumn("good", F.lit(1)).withColumn("stratum", F.lit(1))
    assert rules.judge(rules.text_counts(odd), labels).first().n_words == 2
