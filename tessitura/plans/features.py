"""Feature reports: parsed arrays, series reductions, the 43-slot training table.

The training table (``labelled_vectors``) is written once per run and read
back, so the parse-heavy feature projection is evaluated a single time even
when later steps filter or split on feature values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Correlation, Summarizer

from tessitura.functions.hashing import hash_bucket
from tessitura.functions.series import channel_drift, channel_means, mean_diff, series_length
from tessitura.operators.counts import count_by
from tessitura.operators.features import (N_FEATURES, SCALAR_SLOTS, all_defined, has_null,
                                          parse_track_lists, song_features as build_features)
from tessitura.plans.common import CURRENT_TRACKS_SQL, LABELLED_SQL, current_tracks, labelled_tracks
from tessitura.sources.tables import table_path
from tessitura.session import job_folder
from tessitura.sources.sinks import derived_snapshot, fingerprint, write_snapshot
from tessitura.sources.tables import LIST_COLUMNS

SPLIT_SEED = 42
TRAIN_BUCKETS = 70


def typed_track_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight list-as-text columns of every current track as arrays of doubles."""
    return parse_track_lists(current_tracks(spark, tables_dir, *LIST_COLUMNS)) \
        .select("track_id", *LIST_COLUMNS)


def series_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of segments, sections, bars, beats and tatums per current track."""
    cols = ("segments_start", "sections_start", "bars_start", "beats_start", "tatums_start")
    names = ("n_segments", "n_sections", "n_bars", "n_beats", "n_tatums")
    parsed = parse_track_lists(current_tracks(spark, tables_dir, *cols))
    return parsed.select("track_id", *[series_length(c).alias(n) for c, n in zip(cols, names)])


def mean_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed mean successive difference of six series per current track."""
    cols = ("sections_start", "segments_start", "tatums_start", "bars_start", "beats_start",
            "segments_loudness_max")
    names = ("sections", "segments", "tatums", "bars", "beats", "loudness_max")
    parsed = parse_track_lists(current_tracks(spark, tables_dir, *cols))
    return parsed.select("track_id", *[mean_diff(c).alias(n) for c, n in zip(cols, names)])


def timbre_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve per-channel timbre drift values per current track."""
    parsed = parse_track_lists(current_tracks(spark, tables_dir, "segments_timbre"))
    return parsed.select("track_id", channel_drift("segments_timbre").alias("drift"))


def pitch_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve per-channel pitch means per current track."""
    parsed = parse_track_lists(current_tracks(spark, tables_dir, "segments_pitches"))
    return parsed.select("track_id", channel_means("segments_pitches").alias("means"))


def song_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """43 features of every valid labelled current track (slots may be null or NaN)."""
    return build_features(labelled_tracks(spark, tables_dir, *SCALAR_SLOTS, *LIST_COLUMNS))


def flag_features(feats: DataFrame) -> DataFrame:
    """Add ``has_null`` and ``defined`` flags for the feature array."""
    return feats.select(*[c for c in feats.columns if c != "features"], "features",
                        has_null("features").alias("has_null"),
                        all_defined("features").alias("defined"))


def write_training_table(spark: SparkSession, tables_dir: str) -> str:
    """The featurised tracks table with its flags; returns its version folder.

    The table is keyed by the tracks input's fingerprint: it is built once per
    input version and reused by every report over the same input.
    """
    source = table_path(tables_dir, "tracks")
    folder = f"{job_folder(spark, 'training_table', tables_dir, fingerprint(spark, source))}/features"
    return derived_snapshot(spark, folder, lambda: flag_features(song_features(spark, tables_dir)))


def _training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(write_training_table(spark, tables_dir))


def drop_report(rows: DataFrame) -> DataFrame:
    """Counts of labelled rows, rows with a null slot, with a non-finite slot, and kept rows."""
    return rows.agg(
        F.count(F.lit(1)).alias("n_labelled"),
        F.count(F.when(F.col("has_null"), 1)).alias("n_null"),
        F.count(F.when(~F.col("has_null") & ~F.col("defined"), 1)).alias("n_nonfinite"),
        F.count(F.when(F.col("defined"), 1)).alias("n_kept"))


def labelled_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training table: genre label and 43 defined features per track, written as a table."""
    rows = _training_rows(spark, tables_dir)
    kept = rows.filter("defined").select("track_id", F.col("genre").alias("label"), "features")
    path = write_snapshot(kept, f"{job_folder(spark, 'labelled_vectors', tables_dir)}/vectors")
    return spark.read.parquet(path)


def feature_drop_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many labelled tracks are kept, or dropped for a null or non-finite feature."""
    return drop_report(_training_rows(spark, tables_dir))


def genre_feature_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each slot per genre over the training table."""
    slots = labelled_vectors(spark, tables_dir).select("label", F.posexplode("features").alias("slot", "v"))
    return (slots.groupBy(F.col("label").alias("genre"), F.col("slot").cast("int").alias("slot"))
            .agg(F.count(F.lit(1)).alias("tracks"), F.avg("v").alias("mean")))


def split_of(key: str = "track_id", seed: int = SPLIT_SEED, train_buckets: int = TRAIN_BUCKETS):
    """(bucket, 'train'/'test') columns of the stable hash split."""
    bucket = hash_bucket(key, seed)
    return bucket, F.when(bucket < train_buckets, F.lit("train")).otherwise(F.lit("test"))


def track_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train or test for every current track, by a stable hash of its id (70/30)."""
    bucket, split = split_of()
    return current_tracks(spark, tables_dir).select("track_id", bucket.alias("bucket"), split.alias("split"))


def split_genre_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-table tracks per split and genre, to check both splits cover every genre."""
    _, split = split_of()
    rows = labelled_vectors(spark, tables_dir).select(split.alias("split"), F.col("label").alias("genre"))
    return count_by(rows, "split", "genre")


def song_title(title: str = "title"):
    """A title in lower case with single spaces and none outside, to compare titles by."""
    return F.trim(F.regexp_replace(F.lower(title), " +", " "))


def duplicate_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs with several track ids (same artist and title, whatever the case and spaces), and how many are in each split."""
    _, split = split_of()
    tracks = current_tracks(spark, tables_dir, "artist_id", "title").select("artist_id", song_title().alias("song"), split.alias("split"))
    return (tracks.filter(F.col("song") != "").groupBy("artist_id", "song")
            .agg(F.count("*").alias("tracks"), F.count_if(F.col("split") == "train").alias("train_tracks"),
                 F.count_if(F.col("split") == "test").alias("test_tracks")).filter(F.col("tracks") > 1))


def feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of feature slots over the training table; null for a constant slot."""
    rows = _training_rows(spark, tables_dir).filter("defined").select(array_to_vector("features").alias("v"))
    pairs = [(a, b) for a in range(N_FEATURES) for b in range(a + 1, N_FEATURES)]
    spread = rows.select(Summarizer.metrics("count", "min", "max").summary(F.col("v")).alias("s")).first().s
    varies = [spread["count"] > 1 and low < high for low, high in zip(spread["min"], spread["max"])] or [False] * N_FEATURES
    matrix = Correlation.corr(rows, "v").first()[0].toArray() if any(varies) else None
    return spark.createDataFrame([(a, b, float(matrix[a, b]) if varies[a] and varies[b] else None) for a, b in pairs],
                                 "slot_a int, slot_b int, correlation double")


def label_index(counts: DataFrame, label: str = "genre") -> DataFrame:
    """Index 0 for the most frequent label, then by count descending, ties by label.

    The input is one row per label (a dozen genres), so the ranking window
    runs over a tiny table.
    """
    w = Window.orderBy(F.desc("count"), F.asc(label))
    return counts.select(label, (F.row_number().over(w) - 1).cast("int").alias("index"), "count")


def genre_label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class index of every genre, most frequent first (ties by name)."""
    return label_index(count_by(labelled_tracks(spark, tables_dir), "genre"))


def labels_in_order(index: DataFrame, label: str = "genre") -> list[str]:
    """Label names in index order (one per genre, so a dozen values)."""
    return [r[label] for r in index.orderBy("index").collect()]


def genre_labels(spark: SparkSession, tables_dir: str) -> list[str]:
    """Genre names in class-index order."""
    return labels_in_order(genre_label_index(spark, tables_dir))


def label_indexer(labels: list[str], input_col: str, output_col: str) -> StringIndexerModel:
    """A fitted label indexer for a fixed label order."""
    return StringIndexerModel.from_labels(labels, inputCol=input_col, outputCol=output_col,
                                          handleInvalid="error")


def label_index_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each labelled track's genre to its index and decode it back."""
    labels = genre_labels(spark, tables_dir)
    rows = labelled_tracks(spark, tables_dir).select("track_id", "genre")
    encoded = label_indexer(labels, "genre", "_index").transform(rows)
    decoded = IndexToString(inputCol="_index", outputCol="decoded", labels=labels).transform(encoded)
    return decoded.select("track_id", "genre", F.col("_index").cast("int").alias("label_index"), "decoded")


def one_hot_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator vector per labelled track, the last genre index left out."""
    labels = genre_labels(spark, tables_dir)
    rows = labelled_tracks(spark, tables_dir).select("track_id", "genre")
    encoded = label_indexer(labels, "genre", "_index").transform(rows)
    hot = OneHotEncoder(inputCol="_index", outputCol="_vec", dropLast=True).fit(encoded).transform(encoded)
    return hot.select("track_id", "genre", F.col("_index").cast("int").alias("label_index"),
                      vector_to_array("_vec").alias("one_hot"))



# Reference SQL (DuckDB) for the reports above. Series maths is restated from the definitions:
# mean difference from the end items, drift as first minus last item of each channel, channel
# means as explicit sums; lists index from 1 in DuckDB.


def _parse_sql(c: str) -> str:
    return (f"list_transform(string_split(translate({c}, '\\\"[]', ''), ', '), "
            f"lambda x: TRY_CAST(x AS DOUBLE))")


def _mean_diff_sql(x: str) -> str:
    return f"(CASE WHEN len({x}) >= 2 THEN ({x}[len({x})] - {x}[1]) / (len({x}) - 1) END)"


_TWELVE_NULLS = "list_transform(range(12), lambda j: NULL::DOUBLE)"


def _drift_sql(x: str) -> str:
    return (f"(CASE WHEN len({x}) >= 12 THEN list_transform(range(12), lambda j: "
            f"({x}[j + 1] - {x}[j + 1 + 12 * ((len({x}) - 1 - j) // 12)]) / (len({x}) // 12)) "
            f"ELSE {_TWELVE_NULLS} END)")


def _means_sql(x: str) -> str:
    channel = f"list_filter({x}, lambda v, i: (i - 1) % 12 = j)"
    return (f"(CASE WHEN len({x}) >= 12 THEN list_transform(range(12), lambda j: "
            f"CASE WHEN list_bool_or(list_transform({channel}, lambda v: v IS NULL)) THEN NULL "
            f"ELSE list_sum({channel}) / (len({x}) // 12) END) ELSE {_TWELVE_NULLS} END)")


_PARSED = ", ".join(f"{_parse_sql(c)} AS {c}" for c in LIST_COLUMNS)
_OTHER = "* EXCLUDE (" + ", ".join(LIST_COLUMNS) + ")"
PARSED_CURRENT_SQL = f"SELECT {_OTHER}, {_PARSED} FROM ({CURRENT_TRACKS_SQL}) c"
PARSED_LABELLED_SQL = f"SELECT {_OTHER}, {_PARSED} FROM ({LABELLED_SQL}) c"

TYPED_TRACK_ARRAYS_SQL = f"SELECT track_id, {', '.join(LIST_COLUMNS)} FROM ({PARSED_CURRENT_SQL}) p"
SERIES_LENGTHS_SQL = f"""
SELECT track_id, len(segments_start)::INT AS n_segments, len(sections_start)::INT AS n_sections,
       len(bars_start)::INT AS n_bars, len(beats_start)::INT AS n_beats, len(tatums_start)::INT AS n_tatums
FROM ({PARSED_CURRENT_SQL}) p
"""
MEAN_DIFFERENCES_SQL = f"""
SELECT track_id, {_mean_diff_sql('sections_start')} AS sections, {_mean_diff_sql('segments_start')} AS segments,
       {_mean_diff_sql('tatums_start')} AS tatums, {_mean_diff_sql('bars_start')} AS bars,
       {_mean_diff_sql('beats_start')} AS beats, {_mean_diff_sql('segments_loudness_max')} AS loudness_max
FROM ({PARSED_CURRENT_SQL}) p
"""
TIMBRE_DRIFT_SQL = f"SELECT track_id, {_drift_sql('segments_timbre')} AS drift FROM ({PARSED_CURRENT_SQL}) p"
PITCH_MEANS_SQL = f"SELECT track_id, {_means_sql('segments_pitches')} AS means FROM ({PARSED_CURRENT_SQL}) p"

_FEATURES = (
    "list_concat([" + ", ".join(f"{c}::DOUBLE" for c in SCALAR_SLOTS) + ", "
    + ", ".join(_mean_diff_sql(c) for c in ("sections_start", "segments_start", "tatums_start",
                                              "bars_start", "beats_start", "segments_loudness_max")) + ", "
    + ", ".join(f"len({c})::DOUBLE" for c in ("segments_start", "sections_start", "bars_start", "beats_start"))
    + f"], {_drift_sql('segments_timbre')}, {_means_sql('segments_pitches')})"
)
SONG_FEATURES_SQL = f"SELECT track_id, genre, {_FEATURES} AS features FROM ({PARSED_LABELLED_SQL}) p"
_DEFINED = "list_bool_and(list_transform(features, lambda v: v IS NOT NULL AND isfinite(v)))"
_HAS_NULL = "list_bool_or(list_transform(features, lambda v: v IS NULL))"
DEFINED_FEATURE_ROWS_SQL = f"""
SELECT track_id, genre AS label, features FROM ({SONG_FEATURES_SQL}) f WHERE {_DEFINED}
"""
FEATURE_DROP_COUNTS_SQL = f"""
SELECT count(*)::BIGINT AS n_labelled, count(*) FILTER (WHERE {_HAS_NULL})::BIGINT AS n_null,
       count(*) FILTER (WHERE NOT {_HAS_NULL} AND NOT {_DEFINED})::BIGINT AS n_nonfinite,
       count(*) FILTER (WHERE {_DEFINED})::BIGINT AS n_kept
FROM ({SONG_FEATURES_SQL}) f
"""
GENRE_SLOT_MEANS_SQL = f"""
SELECT genre, slot, count(*)::BIGINT AS tracks, avg(v) AS mean
FROM (SELECT label AS genre, (unnest(range(len(features))))::INT AS slot, unnest(features) AS v
      FROM ({DEFINED_FEATURE_ROWS_SQL}) d) x GROUP BY genre, slot
"""
_BUCKET_42 = "(('0x' || substr(md5('42:' || track_id), 1, 8))::BIGINT % 100)::INT"
TRACK_BUCKETS_SQL = f"""
SELECT track_id, {_BUCKET_42} AS bucket, CASE WHEN {_BUCKET_42} < 70 THEN 'train' ELSE 'test' END AS split
FROM ({CURRENT_TRACKS_SQL}) c
"""
SPLIT_GENRE_COUNTS_SQL = f"""
SELECT CASE WHEN {_BUCKET_42} < 70 THEN 'train' ELSE 'test' END AS split, label AS genre, count(*)::BIGINT AS count
FROM ({DEFINED_FEATURE_ROWS_SQL}) d GROUP BY ALL
"""
GENRE_INDEX_SQL = f"""
SELECT genre, (row_number() OVER (ORDER BY count(*) DESC, genre) - 1)::INT AS index, count(*)::BIGINT AS count
FROM ({LABELLED_SQL}) l GROUP BY genre
"""
LABEL_ROUNDTRIP_SQL = f"""
SELECT l.track_id, l.genre, i.index AS label_index, i.genre AS decoded
FROM ({LABELLED_SQL}) l JOIN ({GENRE_INDEX_SQL}) i USING (genre)
"""
ONE_HOT_SQL = f"""
SELECT l.track_id, l.genre, i.index AS label_index,
       list_transform(range((SELECT count(*) FROM ({GENRE_INDEX_SQL}) k) - 1),
                      lambda p: CASE WHEN p = i.index THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS one_hot
FROM ({LABELLED_SQL}) l JOIN ({GENRE_INDEX_SQL}) i USING (genre)
"""
