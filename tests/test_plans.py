"""Physical-plan checks: pruning, pushdown, no Python in hot paths, map-side aggregation."""

import re

from tessitura.plans import features, genres, predictions, words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scanned(df) -> set[str]:
    """The columns that the plan's scans read."""
    return {name for columns in re.findall(r"FileScan parquet \[(.*?)\]", _plan(df)) for name in re.findall(r"(\w+)#", columns)}


def test_scans_read_only_needed_columns(spark, small):
    from tessitura.plans.curation import failed_tracks
    from tessitura.sources.tables import read_table
    assert _scanned(genres.genre_counts(spark, small)) == {
        "track_id", "loaded_at", "artist_terms", "year", "tempo", "time_signature"}
    assert _scanned(failed_tracks(read_table(spark, small, "tracks"))) == {
        "track_id", "loaded_at", "year", "tempo", "time_signature"}


def test_featurisation_has_no_python_and_one_shuffle(spark, small):
    plan = _plan(features.song_features(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange") == 1   # only the newest-delivery pick


def test_counts_combine_before_the_shuffle(spark, small):
    plan = _plan(words.word_count_lines(spark, small))
    assert "partial_count" in plan


def test_filter_reaches_the_scan(spark, small):
    plan = _plan(predictions.prediction_preview(spark, small))
    assert "PushedFilters: [IsNotNull(split), EqualTo(split,test)]" in plan
    assert "WindowGroupLimit" in plan
