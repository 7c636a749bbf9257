"""Properties: hash buckets are stable, weighted recall is accuracy, vectors have 43 slots."""

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tessitura.functions.hashing import hash_bucket
from tessitura.operators.metrics import confusion, group_metrics
from tessitura.plans import features


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(min_size=1, max_size=6), min_size=1, max_size=40, unique=True))
def test_hash_buckets_don_t_depend_on_partitions_or_other_rows(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k string").withColumn("bucket", hash_bucket("k", 42))
    buckets = {r.k: r.bucket for r in df.collect()}
    assert set(buckets) == set(keys) and all(0 <= b < 100 for b in buckets.values())
    part = spark.createDataFrame([(k,) for k in keys[::2]], "k string").repartition(3)
    assert all(buckets[r.k] == r.b for r in part.select("k", hash_bucket("k", 42).alias("b")).collect())


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("abc"), st.sampled_from("abcd")), min_size=1, max_size=30))
def test_weighted_recall_equals_accuracy(spark, pairs):
    df = spark.createDataFrame(pairs, "label string, predicted_label string")
    m = group_metrics(confusion(df)).first()
    assert abs(m.weighted_recall - m.accuracy) < 1e-12
    assert 0.0 <= m.weighted_precision <= 1.0
    assert m.rows == len(pairs)


def test_vectors_have_43_slots_and_split_counts_add_up(spark, small):
    vectors = features.labelled_vectors(spark, small)
    assert vectors.filter(F.size("features") != 43).count() == 0
    per_split = features.split_genre_counts(spark, small).groupBy("genre").agg(F.sum("count").alias("n"))
    per_genre = vectors.groupBy(F.col("label").alias("genre")).count()
    joined = per_split.join(per_genre, "genre", "full_outer").filter(F.col("n") != F.col("count"))
    assert joined.count() == 0


def _python_tokens(line: str) -> list[str]:
    if line == "":
        return [""]
    trimmed = line.rstrip(" ")
    return [] if trimmed == "" else trimmed.split(" ")


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab ,.\t\r \u00a0é中")), max_size=12),
                min_size=1, max_size=25))
def test_tokens_match_the_rules(spark, lines):
    from tessitura.functions.tokens import word_tokens
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    got = {r.i: r.t for r in df.select("i", word_tokens("value").alias("t")).collect()}
    assert all(got[i] == _python_tokens(v) for i, v in enumerate(lines))


def _strip(cell):
    return None if cell is None else "".join(ch for ch in cell if ch not in '\\"[]')


def _python_first_terms(cell, n):
    s = _strip(cell)
    if s is None:
        return None
    parts = s.split(", ")
    if n == 0:
        return ""
    return ", ".join(parts[:n]) if n > 0 else ", ".join(parts[n:])


def _python_double(item):
    text = item.strip()
    if text.lower() == "nan":
        return "nan"
    try:
        return float(text)
    except ValueError:
        return None


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab1.5 ,[]"\\\'x-')), max_size=16)),
                min_size=1, max_size=20),
       st.integers(min_value=-3, max_value=4))
def test_list_cells_match_the_rules(spark, cells, n):
    import math
    from tessitura.functions.lists import first_terms, parse_list, term_list
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, v string")
    rows = {r.i: r for r in df.select("i", first_terms("v", n).alias("f"), term_list("v").alias("t"),
                                      parse_list("v").alias("d")).collect()}
    for i, cell in enumerate(cells):
        r = rows[i]
        assert r.f == _python_first_terms(cell, n)
        s = _strip(cell)
        assert r.t == (None if s is None else s.split(", "))
        if s is not None:
            want = [_python_double(x) for x in s.split(", ")]
            got = ["nan" if isinstance(x, float) and math.isnan(x) else x for x in r.d]
            assert got == want


def _python_line_status(value):
    import re
    decimal = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
    s = value.strip(" \t\n\r\f\v")
    if s == "" or s.startswith("#"):
        return "skipped"
    pieces = [p for p in s.split(" ") if p != ""]
    if not re.fullmatch(decimal, pieces[0]):
        return "invalid"
    indexes = []
    for p in pieces[1:]:
        if not re.fullmatch(rf"[0-9]+:{decimal}", p):
            return "invalid"
        indexes.append(int(p.split(":")[0]))
    ok = all(i > 0 for i in indexes) and all(b > a for a, b in zip(indexes, indexes[1:]))
    ok = ok and all(i < 2 ** 31 for i in indexes)
    return "valid" if ok else "invalid"


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=20), min_size=1, max_size=30), st.sampled_from([42, 1234]))
def test_hash_bucket_matches_md5(spark, keys, seed):
    import hashlib
    from tessitura.functions.hashing import hash_bucket
    df = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "i int, k string")
    got = {r.i: r.b for r in df.select("i", hash_bucket("k", seed).alias("b")).collect()}
    for i, k in enumerate(keys):
        digest = hashlib.md5(f"{seed}:{k}".encode()).hexdigest()
        assert got[i] == int(digest[:8], 16) % 100
