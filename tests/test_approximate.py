"""Approximate reports against brute force, and the unlabelled-genre suggestions."""

import math

from pyspark.sql import functions as F

from tessitura.plans import genre_models, genres
from tessitura.plans.common import labelled_tracks, valid_tracks_with_genre, current_tracks
from tessitura.operators.tracks import with_genre


def test_tempo_quartiles_rank_error(spark, small):
    tempos = {}
    for r in labelled_tracks(spark, small).select("genre", "tempo").collect():
        tempos.setdefault(r.genre, []).append(r.tempo)
    got = {r.genre: r for r in genres.approx_tempo_quantiles(spark, small).collect()}
    assert set(got) == set(tempos)
    for genre, values in tempos.items():
        values.sort()
        n = len(values)
        assert got[genre].tracks == n
        for p, q in ((0.25, got[genre].q25), (0.5, got[genre].q50), (0.75, got[genre].q75)):
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            target = math.ceil(p * n)
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)


def test_distinct_first_terms_within_five_percent(spark, small):
    rows = with_genre(current_tracks(spark, small, "artist_terms"))
    exact = {r.genre: (r.tracks, r.terms) for r in rows.groupBy("genre").agg(
        F.count(F.lit(1)).alias("tracks"), F.count_distinct("term").alias("terms")).collect()}
    got = {r.genre: r for r in genres.approx_distinct_first_terms(spark, small).collect()}
    assert set(got) == set(exact)
    for genre, (tracks, n_terms) in exact.items():
        assert got[genre].tracks == tracks
        assert abs(got[genre].distinct_terms - n_terms) <= 0.05 * n_terms


def test_unlabelled_suggestions(spark, small):
    suggestions = genre_models.predict_unlabelled_genres(spark, small)
    trained = genre_models.fit_random_forest_genres(spark, small)
    train_genres = {r.label for r in trained.filter("split = 'train'").select("label").distinct().collect()}
    rows = suggestions.collect()
    unlabelled = {r.track_id for r in valid_tracks_with_genre(spark, small).filter("genre IS NULL").collect()}
    assert rows and {r.track_id for r in rows} <= unlabelled
    assert {r.predicted_genre for r in rows} <= train_genres
