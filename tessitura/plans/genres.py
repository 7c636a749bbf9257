"""Genre reports over valid, labelled current tracks.

A track is valid when year, tempo and time_signature are all above zero on
its current row; its genre comes from the first artist term (see
``tessitura.functions.taxonomy``). These reports profile the class balance the
genre classifiers will see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessitura.functions.hashing import text_hash
from tessitura.operators.counts import by_frequency, count_by, top_k
from tessitura.operators.tracks import ANALYSED_COLUMNS
from tessitura.plans.common import (CURRENT_TRACKS_SQL, LABELLED_SQL, VALID_SQL, VALID_WITH_GENRE_SQL,
                                    current_tracks, labelled_tracks, valid_tracks_with_genre)
from tessitura.operators.tracks import keep_positive
from tessitura.session import job_folder, materialize
from tessitura.sources.sinks import write_json

# Relative rank error of the tempo quartiles (1 / accuracy of percentile_approx).
QUANTILE_ACCURACY = 10_000
# The distinct-count sketch keeps 2 to this power registers, for a relative error of about half a percent.
SKETCH_BITS = 14


def valid_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classification job's input: the 18 analysed columns of valid current tracks."""
    return keep_positive(current_tracks(spark, tables_dir, *ANALYSED_COLUMNS)) \
        .select("track_id", *ANALYSED_COLUMNS)


def genre_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid labelled tracks per genre, largest first (ties by genre)."""
    return by_frequency(count_by(labelled_tracks(spark, tables_dir), "genre"), "genre")


def label_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid tracks before and after dropping those without a genre, in one pass."""
    return valid_tracks_with_genre(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("n_before"), F.count("genre").alias("n_after"))


def top_genres(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` genres with the most valid labelled tracks, ranked."""
    return top_k(count_by(labelled_tracks(spark, tables_dir), "genre"), "genre", k)


def genre_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid labelled tracks per release year and genre."""
    return count_by(labelled_tracks(spark, tables_dir), "year", "genre")


def artist_genre_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks per artist and genre.

    One compilation artist can hold a large share of all tracks; the count is
    partial-aggregated in every task, so that artist's rows are combined
    before the shuffle and its group stays one small row per genre.
    """
    return count_by(labelled_tracks(spark, tables_dir, "artist_id"), "artist_id", "genre")


def run_summary(valid: DataFrame) -> DataFrame:
    """Rows songs_before, songs_after and one ``genre:<name>`` row per genre."""
    per_genre = materialize(count_by(valid, "genre"))
    totals = per_genre.agg(F.sum("count").alias("songs_before"),
                           F.sum(F.when(F.col("genre").isNotNull(), F.col("count"))).alias("songs_after"))
    songs = totals.select(F.explode(F.array(
        F.struct(F.lit("songs_before").alias("name"), F.coalesce("songs_before", F.lit(0)).cast("bigint").alias("count")),
        F.struct(F.lit("songs_after").alias("name"), F.coalesce("songs_after", F.lit(0)).cast("bigint").alias("count")),
    )).alias("r")).select("r.*")
    genres = (per_genre.filter(F.col("genre").isNotNull())
              .select(F.concat(F.lit("genre:"), "genre").alias("name"), "count"))
    return songs.unionByName(genres)


def genre_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-used summary of the genre job, written as JSON (genre counts and song counts)."""
    summary = run_summary(valid_tracks_with_genre(spark, tables_dir))
    out = job_folder(spark, "genre_run_summary", tables_dir)
    write_json(summary.filter(F.col("name").startswith("genre:")).orderBy(F.desc("count"), "name"),
               f"{out}/genre_counts")
    write_json(summary.filter(~F.col("name").startswith("genre:")), f"{out}/song_counts")
    return summary


def approx_tempo_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tempo quartiles per genre from a mergeable quantile sketch, with exact track counts."""
    q = F.percentile_approx("tempo", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (labelled_tracks(spark, tables_dir).groupBy("genre")
            .agg(F.count(F.lit(1)).alias("tracks"), q.alias("q"))
            .select("genre", "tracks", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75")))


def approx_distinct_first_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lower-cased first terms per genre (null genre included) from HyperLogLog sketches."""
    from tessitura.operators.tracks import with_genre
    tracks = with_genre(current_tracks(spark, tables_dir, "artist_terms"))
    return tracks.groupBy("genre").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(text_hash("term"), SKETCH_BITS)), F.lit(0)).cast("double").alias("distinct_terms"))


# Reference SQL (DuckDB) for the exact reports above.

VALID_GENRE_COUNTS_SQL = f"""
SELECT genre, count(*)::BIGINT AS count FROM ({LABELLED_SQL}) l
GROUP BY genre ORDER BY count DESC, genre
"""
LABEL_COVERAGE_SQL = f"""
SELECT count(*)::BIGINT AS n_before, count(genre)::BIGINT AS n_after FROM ({VALID_WITH_GENRE_SQL}) v
"""
TOP_TEN_GENRES_SQL = f"""
SELECT (row_number() OVER (ORDER BY count DESC, genre))::INT AS rank, genre, count
FROM ({VALID_GENRE_COUNTS_SQL}) g ORDER BY rank LIMIT 10
"""
GENRE_YEAR_COUNTS_SQL = f"""
SELECT year, genre, count(*)::BIGINT AS count FROM ({LABELLED_SQL}) l GROUP BY year, genre
"""
ARTIST_GENRE_COUNTS_SQL = f"""
SELECT artist_id, genre, count(*)::BIGINT AS count FROM ({LABELLED_SQL}) l GROUP BY artist_id, genre
"""
VALID_TRACK_COLUMNS_SQL = f"""
SELECT track_id, artist_terms, duration, end_of_fade_in, key, loudness, mode, start_of_fade_out,
       tempo, time_signature, year, sections_start, segments_start, tatums_start, bars_start,
       beats_start, segments_loudness_max, segments_timbre, segments_pitches
FROM ({CURRENT_TRACKS_SQL}) c WHERE coalesce({VALID_SQL}, false)
"""
RUN_SUMMARY_SQL = f"""
SELECT 'songs_before' AS name, count(*)::BIGINT AS count FROM ({VALID_WITH_GENRE_SQL}) v
UNION ALL SELECT 'songs_after', count(genre)::BIGINT FROM ({VALID_WITH_GENRE_SQL}) v
UNION ALL SELECT 'genre:' || genre, count(*)::BIGINT FROM ({LABELLED_SQL}) l GROUP BY genre
"""
