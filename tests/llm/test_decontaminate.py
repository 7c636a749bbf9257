"""Overlaps with benchmark passages, against copies planted in made-up texts."""

import random
from itertools import combinations
from math import ceil

import pytest
from pyspark.sql import functions as F

from tessitura.llm import decontaminate


def words(rng, count):
    return [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.randrange(300)}" for _ in range(count)]


@pytest.mark.parametrize("length", [10, 13, 15, 18, 20])
def test_masks_hit_every_passage_with_a_fifth_replaced(length):
    for replaced in combinations(range(length), length - ceil(0.8 * length)):
        same = set(range(length)) - set(replaced)
        assert any(all(start + o in same for o in mask) for mask in decontaminate.MASKS
                   for start in range(length - mask[-1]))


def test_finds_planted_passages_and_leaves_clean_texts(spark, documents):
    rng = random.Random(7)
    items = [words(rng, n) for n in (6, 14, 20, 40, 70)] + [words(rng, 3), []]
    texts, want = [], set()
    for i in range(60):
        text = words(rng, rng.choice([0, 5, 80, 400]))
        if i % 3 == 0:
            number = i // 3 % 5
            copy = list(items[number])
            for k in rng.sample(range(len(copy)), len(copy) // 5 if i % 2 and len(copy) <= 20 else 0):
                copy[k] = "other"
            place = rng.randrange(len(text) + 1)
            text[place:place] = [w.upper() + rng.choice(["", ",", "!!"]) for w in copy]
            if len(copy) > 6 or i % 2 == 0:
                want.add((i, number))
        texts.append(" ".join(text))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(9, None), (None, "a b c d e f")],
                                      "item_id long, text string")
    docs = documents([*texts, None, "", " "])
    found = {(r.doc_id, r.item_id) for r in decontaminate.overlaps(docs, benchmark).collect()}
    assert want <= found <= {(i, i // 3 % 5) for i in range(0, 60, 3)}
    kept = decontaminate.without_overlaps(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(63)) - {i for i, _ in found}


def test_part_of_a_long_item_is_found_across_passages_and_blocks(spark, documents, monkeypatch):
    rng = random.Random(2)
    item = words(rng, 3_000)
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 1_100)
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id int, text string")
    docs = documents([" ".join(words(rng, 50) + item[start:start + 25]) for start in range(0, 2_970, 270)])
    assert {r.doc_id for r in decontaminate.overlaps(docs, benchmark).collect()} == set(range(11))
    assert decontaminate.without_overlaps(docs, benchmark).count() == 0


def test_finds_items_cut_off_by_the_ends_of_a_text(spark, documents):
    rng = random.Random(5)
    item, other = words(rng, 60), words(rng, 30)
    texts = [item[20:36], item[:17], other + item[30:46], item[44:] + other, other + item[30:45]]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: (r.start, r.words) for r in decontaminate.overlaps(documents([" ".join(t) for t in texts]), benchmark).collect()}
    assert set(found) == {0, 1, 2, 3} and found[0] == (0, 16)


def test_finds_items_without_an_id(spark, documents):
    large = 2**60 + 1
    benchmark = spark.createDataFrame([(None, "a b c d e f"), (None, "g h i j k l"), (large, "m n o p q r")], "item_id long, text string")
    docs = documents(["a b c d e f", "g h i j k l", "m n o p q r", "s t u v w x"])
    assert {(r.doc_id, r.item_id) for r in decontaminate.overlaps(docs, benchmark).collect()} == {(0, None), (1, None), (2, large)}
    assert [r.doc_id for r in decontaminate.without_overlaps(docs, benchmark).collect()] == [3]


def test_empty_tables_and_clashing_columns(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = documents(["a b c d e f g"]).withColumn("item_id", F.lit("x")).withColumn("found", F.lit(1))
    assert decontaminate.overlaps(docs, none).count() == 0
    assert decontaminate.without_overlaps(docs, none).count() == 1
    same = spark.createDataFrame([(3, "A b c, d e f g")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontaminate.overlaps(docs, same).collect()] == [(0, 3)]
    assert decontaminate.overlaps(documents([]), same).count() == 0
