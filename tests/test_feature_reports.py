"""Feature reports against reference SQL, and golden cases of the series maths."""

import pytest
from pyspark.sql import functions as F

from tessitura.functions.lists import first_terms, parse_list, term_list, first_term
from tessitura.functions.series import channel_drift, channel_means, mean_diff
from tessitura.plans import curation, features
from comparison import assert_same, data_dir

SQL_CASES = [
    (features.typed_track_arrays, features.TYPED_TRACK_ARRAYS_SQL),
    (features.series_lengths, features.SERIES_LENGTHS_SQL),
    (features.mean_differences, features.MEAN_DIFFERENCES_SQL),
    (features.timbre_drift, features.TIMBRE_DRIFT_SQL),
    (features.pitch_means, features.PITCH_MEANS_SQL),
    (features.song_features, features.SONG_FEATURES_SQL),
    (features.labelled_vectors, features.DEFINED_FEATURE_ROWS_SQL),
    (features.feature_drop_report, features.FEATURE_DROP_COUNTS_SQL),
    (features.genre_feature_profiles, features.GENRE_SLOT_MEANS_SQL),
    (features.track_split, features.TRACK_BUCKETS_SQL),
    (features.split_genre_counts, features.SPLIT_GENRE_COUNTS_SQL),
    (features.genre_label_index, features.GENRE_INDEX_SQL),
    (features.label_index_roundtrip, features.LABEL_ROUNDTRIP_SQL),
    (features.one_hot_genres, features.ONE_HOT_SQL),
    (curation.ingest_tracks, curation.CURATED_TRACKS_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
def test_matches_reference_sql(spark, small, query, sql):
    assert_same(query(spark, small), small, sql)


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
def test_odd_tables(spark, query, sql):
    odd = data_dir("odd")
    assert_same(query(spark, odd), odd, sql)


def _one(spark, value, expr):
    return spark.createDataFrame([(value,)], "v string").select(expr.alias("r")).first().r


def test_parse_list_golden(spark):
    p = parse_list("v")
    assert _one(spark, "[[1, 2], [3, 4]]", p) == [1.0, 2.0, 3.0, 4.0]
    assert _one(spark, "[]", p) == [None]
    assert _one(spark, "[1,2]", p) == [None]
    assert _one(spark, "[1, x, 2e1]", p) == [1.0, None, 20.0]
    assert _one(spark, None, p) is None


def test_first_terms_golden(spark):
    cell = '["a", "b", "c"]'
    assert [_one(spark, cell, first_terms("v", n)) for n in (2, 9, 0, -1)] == ["a, b", "a, b, c", "", "c"]
    assert _one(spark, '["rock, paper", "x"]', first_term("v")) == "rock"
    assert _one(spark, "[]", first_term("v")) == ""
    assert _one(spark, "[]", term_list("v")) == [""]


def _series(spark, values, expr):
    df = spark.createDataFrame([(values,)], "a array<double>")
    return df.select(expr.alias("r")).first().r


def test_series_golden(spark):
    assert _series(spark, [1.0, 2.0, 4.0, 10.0], mean_diff("a")) == 3.0
    assert _series(spark, [5.0, 1.0], mean_diff("a")) == -4.0
    assert _series(spark, [5.0], mean_diff("a")) is None
    def seq(n):
        return [float(i) for i in range(n)]
    assert _series(spark, seq(24), channel_means("a")) == [float(v) for v in range(6, 18)]
    assert _series(spark, seq(26), channel_means("a")) == [18.0, 19.5] + [float(v) for v in range(8, 18)]
    assert _series(spark, seq(24), channel_drift("a")) == [-6.0] * 12
    assert _series(spark, seq(26), channel_drift("a")) == [-12.0, -12.0] + [-6.0] * 10
    assert _series(spark, seq(12), channel_drift("a")) == [0.0] * 12
    assert _series(spark, seq(11), channel_drift("a")) == [None] * 12
    assert _series(spark, seq(11), channel_means("a")) == [None] * 12
    with_null = seq(24)
    with_null[13] = None
    assert _series(spark, with_null, channel_means("a"))[1] is None


def test_long_arrays_filter_on_features(spark):
    """A filter on a derived feature of long parsed arrays must stay cheap (60 rows x 1,200 items)."""
    import time
    cells = ["[" + ", ".join(f"{(r * 7 + i) % 97 / 8}" for i in range(1200)) + "]" for r in range(60)]
    df = spark.createDataFrame([(c,) for c in cells], "v string").select(parse_list("v").alias("a"))
    means = df.select(channel_means("a").alias("m"))
    start = time.time()
    n = means.filter(F.col("m")[0] > 0).count()
    assert n == 60 and time.time() - start < 30


def test_ragged_frames_on_embeddings(spark, small):
    """64 values per row are five whole frames of 12 plus a ragged frame of 4."""
    import duckdb
    import os
    from tessitura.plans.features import _drift_sql, _means_sql
    path = os.path.join(small, "embeddings.parquet")
    df = spark.read.parquet(path).select("vec_id", F.col("embedding").cast("array<double>").alias("a"))
    got = df.select("vec_id", channel_means("a").alias("m"), channel_drift("a").alias("d"))
    sql = (f"SELECT vec_id, {_means_sql('a')} AS m, {_drift_sql('a')} AS d "
           f"FROM (SELECT vec_id, embedding::DOUBLE[] AS a FROM read_parquet('{path}')) e")
    want = {r[0]: (r[1], r[2]) for r in duckdb.connect().execute(sql).fetchall()}
    rows = got.collect()
    assert len(rows) == len(want)
    for r in rows:
        m, d = want[r.vec_id]
        assert all(abs(x - y) <= 1e-9 * max(1.0, abs(y)) for x, y in zip(r.m, m))
        assert all(abs(x - y) <= 1e-9 * max(1.0, abs(y)) for x, y in zip(r.d, d))


def test_correlations_equal_numpy(spark, small):
    import numpy as np
    rows = np.array([r.features for r in features.labelled_vectors(spark, small).select("features").collect()])
    found = features.feature_correlations(spark, small).collect()
    assert len(found) == 43 * 42 // 2
    for r in found:
        a, b = rows[:, r.slot_a], rows[:, r.slot_b]
        if len(set(a)) < 2 or len(set(b)) < 2:
            assert r.correlation is None
        else:
            assert abs(r.correlation - np.corrcoef(a, b)[0, 1]) < 1e-9


def _tables(spark, rows):
    """A folder with a tracks table made up for the test; columns that aren't given are null."""
    import tempfile
    from pyspark.sql import functions as F
    from tessitura.sources.tables import TRACKS
    given = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "n int, artist_id string, title string, artist_terms string")
    known = {"track_id": F.concat(F.lit("TR"), "n"), "loaded_at": F.lit("2026-01-01").cast("timestamp_ntz"), "artist_id": F.col("artist_id"),
             "title": F.col("title"), "artist_terms": F.col("artist_terms"), "year": F.lit(2000), "tempo": F.lit(90.0), "time_signature": F.lit(4)}
    folder = tempfile.mkdtemp(prefix="tables-")
    given.select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TRACKS.fields]).write.parquet(f"{folder}/tracks.parquet")
    return folder


def test_duplicate_songs_ignore_case_and_spaces(spark):
    tables = _tables(spark, [("a", "One  Song", None), ("a", " one song ", None), ("b", "one song", None), ("a", "", None), ("a", "  ", None),
                             ("a", None, None), ("a", None, None), ("a", "Other", None)])
    rows = features.duplicate_songs(spark, tables).collect()
    assert [(r.artist_id, r.song, r.tracks, r.train_tracks + r.test_tracks) for r in rows] == [("a", "one song", 2, 2)]
