"""Prediction, word and curation reports against their reference SQL."""

import pytest

from tessitura.plans import curation, predictions, words
from tessitura.plans.genres import VALID_GENRE_COUNTS_SQL
from tessitura.streaming import predictions as stream_predictions
from tessitura.streaming import tracks as stream_tracks
from tessitura.streaming import words as stream_words
from comparison import assert_same, data_dir

SQL_CASES = [
    (predictions.confusion_counts, predictions.CONFUSION_CELLS_SQL),
    (predictions.prediction_accuracy, predictions.GROUP_ACCURACY_SQL),
    (predictions.weighted_precision, predictions.GROUP_WEIGHTED_PRECISION_SQL),
    (predictions.weighted_recall, predictions.GROUP_WEIGHTED_RECALL_SQL),
    (predictions.error_rate, predictions.GROUP_ERROR_SQL),
    (predictions.model_report, predictions.METRIC_LONG_TABLE_SQL),
    (predictions.per_genre_precision_recall, predictions.PER_GENRE_PRECISION_RECALL_SQL),
    (predictions.prediction_preview, predictions.FIRST_TEST_PREDICTIONS_SQL),
    (predictions.genre_model_drift, predictions.GENRE_DRIFT_SQL),
    (stream_tracks.stream_ingest_tracks, curation.CURATED_TRACKS_SQL),
    (predictions.model_agreement, predictions.MODEL_AGREEMENT_SQL),
    (predictions.confused_genre_pairs, predictions.CONFUSED_GENRE_PAIRS_SQL),
    (words.word_tokens, words.LINE_TOKENS_SQL),
    (words.count_words, words.WORD_COUNTS_SQL),
    (words.word_count_lines, words.WORD_COUNT_LINES_SQL),
    (words.top_words, words.TOP_TEN_WORDS_SQL),
    (words.book_token_totals, words.BOOK_TOKEN_TOTALS_SQL),
    (words.uncatalogued_books, words.UNCATALOGUED_BOOKS_SQL),
    (words.upsert_book_word_counts, words.BOOK_WORD_COUNTS_SQL),
    (curation.quarantine_tracks, curation.FAILED_RULES_SQL),
    (curation.track_redeliveries, curation.REDELIVERED_TRACKS_SQL),
    (curation.upsert_tracks, curation.NEWEST_DELIVERY_SQL),
    (stream_tracks.stream_upsert_tracks, curation.NEWEST_DELIVERY_SQL),
    (stream_tracks.stream_genre_counts, VALID_GENRE_COUNTS_SQL),
    (stream_tracks.stream_daily_analysis_counts, curation.DAILY_ANALYSIS_COUNTS_SQL),
    (stream_words.stream_word_count, words.WORD_COUNTS_SQL),
    (stream_predictions.stream_prediction_metrics, predictions.METRIC_LONG_TABLE_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
def test_matches_reference_sql(spark, small, query, sql):
    assert_same(query(spark, small), small, sql)


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
def test_odd_tables(spark, query, sql):
    odd = data_dir("odd")
    assert_same(query(spark, odd), odd, sql)
