"""Frequent items against brute-force counts, including one key holding a third of the rows."""

from pyspark.sql import functions as F

from tessitura.operators.heavy_hitters import frequent_items
from tessitura.plans import words


def _check(df, col, share, error):
    exact = {r[0]: r[1] for r in df.groupBy(col).count().collect() if r[0] is not None}
    n = sum(exact.values())
    got = {r[0]: r[1] for r in frequent_items(df, col, share, error).collect()}
    for item, count in exact.items():
        if count >= share * n:
            assert item in got
        if count < (share - error) * n:
            assert item not in got
    for item, est in got.items():
        assert exact[item] <= est <= exact[item] + error * n


def test_skewed_items(spark):
    # A made-up stream: one hot key with a third of all rows, a few warm keys, a long tail.
    rows = [("hot",)] * 3000 + [(f"warm{i}",) for i in range(20) for _ in range(60)] + \
           [(f"tail{i}",) for i in range(4800)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "item string").repartition(7)
    _check(df, "item", 0.01, 0.002)


def test_book_words(spark, small):
    tokens = words.read_table(spark, small, "book_lines").select(
        F.explode(words.tokens_of("value")).alias("word"))
    _check(tokens, "word", words.TOP_WORD_SHARE, words.TOP_WORD_ERROR)


def test_approx_distinct_words_close(spark, small):
    r = words.approx_distinct_words(spark, small).first()
    exact = words.count_words(spark, small).count()
    assert abs(r.distinct_words - exact) <= 0.05 * exact
