"""Genre and term reports against their reference SQL, plus golden taxonomy cases."""

import pytest
from pyspark.sql import functions as F

from tessitura.functions.taxonomy import categorize, lookup_terms, match_keywords
from tessitura.plans import genres
from comparison import assert_same, data_dir

SQL_CASES = [
    (genres.genre_counts, genres.VALID_GENRE_COUNTS_SQL),
    (genres.label_coverage, genres.LABEL_COVERAGE_SQL),
    (genres.top_genres, genres.TOP_TEN_GENRES_SQL),
    (genres.genre_by_year, genres.GENRE_YEAR_COUNTS_SQL),
    (genres.artist_genre_counts, genres.ARTIST_GENRE_COUNTS_SQL),
    (genres.valid_tracks, genres.VALID_TRACK_COLUMNS_SQL),
    (genres.genre_run_summary, genres.RUN_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
def test_matches_reference_sql(spark, small, query, sql):
    assert_same(query(spark, small), small, sql)


@pytest.mark.parametrize("query,sql", SQL_CASES[:3], ids=[q.__name__ for q, _ in SQL_CASES[:3]])
def test_odd_tables(spark, query, sql):
    odd = data_dir("odd")
    assert_same(query(spark, odd), odd, sql)


GOLDEN = [
    ("blues-rock", "Blues"), ("christian metal", "Christian"), ("gospel", "Christian"),
    ("country rock", "Country"), ("deep house", "Electronic"), ("trance", "Electronic"),
    ("electropop", "Electronic"), ("pop punk", "Punk"), ("rap metal", "Metal"), ("pop rock", "Rock"),
    ("hip hop", "Hip-Hop/Rap"), ("trap", "Hip-Hop/Rap"), ("soul jazz", "R&B/Soul"),
    ("smooth jazz", "Jazz"), ("power pop", "Pop"), ("dub", "Reggae"), ("dubstep", "Electronic"),
    ("Hard Bop", "Jazz"), ("rocksteady", "Rock"), ("new wave", "Rock"), ("folk", None),
    ("dub reggae", None), ("", None), (None, None), (" ccm", None), ("ccm", "Christian"),
]


def test_taxonomy_golden_cases(spark):
    df = spark.createDataFrame(GOLDEN, "term string, expected string")
    got = df.select("expected", categorize("term").alias("genre")).collect()
    assert [(r.expected, r.genre) for r in got] == [(e, e) for _, e in GOLDEN]


def test_shadowed_dictionary_entry(spark):
    row = spark.createDataFrame([("power pop",)], "term string").select(
        match_keywords("term").alias("kw"), lookup_terms("term").alias("dict")).first()
    assert (row.kw, row.dict) == ("Pop", "Rock")


def test_counts_add_up(spark, small):
    cov = genres.label_coverage(spark, small).first()
    total = genres.genre_counts(spark, small).agg(F.sum("count")).first()[0]
    assert total == cov.n_after <= cov.n_before
