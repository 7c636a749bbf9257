"""Streaming jobs over track deliveries.

Deliveries arrive as Parquet files. ``ingest_stream`` keeps no state: it merges each
batch into stored tables. In the other jobs, one streaming aggregation keys the state by ``track_id`` and keeps the newest delivery (``max_by`` on
``loaded_at``) and, where needed, the set of ``loaded_at`` values seen. The
newest-delivery rule makes the result independent of file order and batch
sizes, and no watermark is applied, so deliveries arriving months late still
count. Reports (genre counts, first-term counts, daily counts) are
aggregations over the per-track table.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessitura.functions.lists import first_term
from tessitura.functions.taxonomy import categorize
from tessitura.operators.counts import count_by
from tessitura.operators.features import N_FEATURES, SCALAR_SLOTS, all_defined, feature_array, parse_track_lists
from tessitura.operators.models import scoring_stages
from tessitura.operators.tracks import failed_rules, is_valid
from tessitura.plans.common import current_of
from tessitura.plans.curation import CURATED_COLUMNS
from tessitura.session import job_folder
from tessitura.sources.sinks import append_batches, read_batches
from tessitura.sources.tables import LIST_COLUMNS, TRACKS, read_stream_files, table_path
from tessitura.streaming.engine import current_table, run_keyed_stream

UPSERT_SCHEMA = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("deliveries", T.LongType()),
    T.StructField("artist_terms", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("tempo", T.DoubleType()),
    T.StructField("time_signature", T.IntegerType()),
])


def _stream(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    return read_stream_files(spark, source, TRACKS, max_files)


def upsert_stream(spark: SparkSession, source: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    """Keep the newest delivery per track and its distinct delivery count current."""
    values = ("loaded_at", "artist_terms", "year", "tempo", "time_signature")
    updates = (_stream(spark, source, max_files).groupBy("track_id")
               .agg(F.max_by(F.struct(*values), "loaded_at").alias("r"),
                    F.collect_set("loaded_at").alias("seen"))
               .select("track_id", "r.loaded_at", F.size("seen").cast("bigint").alias("deliveries"),
                       *[F.col(f"r.{c}").alias(c) for c in values[1:]]))
    run_keyed_stream(updates, state_dir)
    return current_table(spark, state_dir, UPSERT_SCHEMA, ["track_id"])


CURATED_TYPES = {**{f.name: f for f in TRACKS.fields}, "first_term": T.StructField("first_term", T.StringType()),
                 **{c: T.StructField(c, T.ArrayType(T.DoubleType())) for c in LIST_COLUMNS}}
INGEST_LOG = T.StructType([*[CURATED_TYPES[c] for c in CURATED_COLUMNS],
                           T.StructField("reasons", T.ArrayType(T.StringType())), T.StructField("batch", T.StringType())])


def ingest_stream(spark: SparkSession, source: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    """Keep the curated table and its quarantine current; returns the curated table.

    Each batch is curated on its own and merged into both tables (see ``ingested_tables``). The stream keeps no
    state besides its progress, however many tracks there are and however late a delivery comes.
    """
    log_dir = f"{state_dir}/deliveries"

    def merge(batch: DataFrame, batch_id: int) -> None:
        newest = current_of(batch, "artist_id", "artist_terms", *SCALAR_SLOTS, *LIST_COLUMNS)
        rows = parse_track_lists(newest).select(
            *[first_term("artist_terms").alias(c) if c == "first_term" else c for c in CURATED_COLUMNS],
            failed_rules().alias("reasons"), F.lit(f"b{batch_id:012d}").alias("batch"))
        append_batches(rows, log_dir, "batch")

    query = (_stream(spark, source, max_files).writeStream.foreachBatch(merge)
             .option("checkpointLocation", f"{state_dir}/ingest").trigger(availableNow=True).start())
    query.awaitTermination()
    return ingested_tables(spark, state_dir)[0]


def ingested_tables(spark: SparkSession, state_dir: str) -> tuple[DataFrame, DataFrame]:
    """(curated, quarantine) as of the last merged batch.

    A track's newest delivery of all batches decides which of the two it belongs to, so a newer one can move
    it either way. Only ids, times and reasons are compared; the wide columns are taken from the winning rows.
    """
    rows = read_batches(spark, f"{state_dir}/deliveries", INGEST_LOG, "batch")
    newest = rows.groupBy("track_id").agg(F.max(F.struct("loaded_at", "batch")).alias("n"), F.max_by("reasons", "loaded_at").alias("reasons"))
    newest = newest.select("track_id", "n.*", "reasons")
    valid = newest.filter(F.size("reasons") == 0).drop("reasons")
    curated = rows.join(valid, ["track_id", "loaded_at", "batch"], "left_semi").select(*CURATED_COLUMNS)
    return curated, newest.filter(F.size("reasons") > 0).select("track_id", "loaded_at", "reasons")


GROUP_SCHEMA = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("value", T.StringType()),
])


def _newest_value_stream(spark, source, state_dir, value, max_files):
    updates = (_stream(spark, source, max_files).withColumn("value", value).groupBy("track_id")
               .agg(F.max_by(F.struct("loaded_at", "value"), "loaded_at").alias("r"))
               .select("track_id", "r.loaded_at", "r.value"))
    run_keyed_stream(updates, state_dir)
    return current_table(spark, state_dir, GROUP_SCHEMA, ["track_id"])


def genre_count_stream(spark: SparkSession, source: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    """Genre counts of valid labelled tracks, each track counted by its newest delivery."""
    genre = F.when(is_valid(), categorize(F.lower(first_term("artist_terms"))))
    tracks = _newest_value_stream(spark, source, state_dir, genre, max_files)
    return count_by(tracks.filter(F.col("value").isNotNull()).select(F.col("value").alias("genre")), "genre")


def popular_term_stream(spark: SparkSession, source: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    """Tracks per raw first term of their newest delivery (null terms form one group)."""
    tracks = _newest_value_stream(spark, source, state_dir, first_term("artist_terms"), max_files)
    return count_by(tracks.select(F.col("value").alias("first_term")), "first_term")


DAILY_SCHEMA = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("seen", T.ArrayType(T.StructType([T.StructField("loaded_at", T.TimestampNTZType()),
                                                    T.StructField("day", T.DateType())]))),
])


def daily_analysis_stream(spark: SparkSession, source: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    """Per analysis day: tracks whose newest delivery was analysed then, and distinct deliveries."""
    rows = _stream(spark, source, max_files).withColumn("day", F.to_date("analyzed_at"))
    updates = (rows.groupBy("track_id")
               .agg(F.max_by(F.col("day"), "loaded_at").alias("day"),
                    F.collect_set(F.struct("loaded_at", "day")).alias("seen")))
    run_keyed_stream(updates, state_dir)
    tracks = current_table(spark, state_dir, DAILY_SCHEMA, ["track_id"])
    per_day = count_by(tracks, "day", name="tracks")
    deliveries = count_by(tracks.select(F.explode("seen").alias("s")).select("s.day").withColumnRenamed("day", "day"),
                          "day", name="deliveries")
    return (per_day.join(deliveries, "day", "full_outer")
            .select("day", F.coalesce("tracks", F.lit(0)).cast("bigint").alias("tracks"),
                    F.coalesce("deliveries", F.lit(0)).cast("bigint").alias("deliveries")))


SCORE_SCHEMA = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("qualifies", T.BooleanType()),
    T.StructField("label", T.StringType()),
    T.StructField("predicted_label", T.StringType()),
])


def score_stream(spark: SparkSession, source: str, state_dir: str, model, max_files: int | None = None) -> DataFrame:
    """Score every delivery with a fitted genre pipeline; keep each track's newest prediction.

    Scoring is stateless and runs on each delivery as it arrives; only the
    small (loaded_at, label, prediction) struct is kept per track. A newer
    delivery that is no longer valid, labelled and fully defined marks the
    track as not qualifying, which removes it from the result.
    """
    rows = parse_track_lists(_stream(spark, source, max_files))
    genre = F.when(is_valid(), categorize(F.lower(first_term("artist_terms"))))
    feats = rows.select("track_id", "loaded_at", genre.alias("label"), feature_array().alias("f"))
    qualifies = F.coalesce(F.col("label").isNotNull() & all_defined("f"), F.lit(False))
    safe = F.when(qualifies, F.col("f")).otherwise(F.array_repeat(F.lit(0.0), N_FEATURES))
    ready = feats.select("track_id", "loaded_at", "label", qualifies.alias("qualifies"),
                         array_to_vector(safe).alias("vector"))
    scored = scoring_stages(model).transform(ready).select(
        "track_id", "loaded_at", "qualifies", "label",
        F.when(F.col("qualifies"), F.col("predicted_text")).alias("predicted_label"))
    updates = (scored.groupBy("track_id")
               .agg(F.max_by(F.struct("loaded_at", "qualifies", "label", "predicted_label"), "loaded_at").alias("r"))
               .select("track_id", "r.*"))
    run_keyed_stream(updates, state_dir)
    latest = current_table(spark, state_dir, SCORE_SCHEMA, ["track_id"])
    return latest.filter("qualifies").select("track_id", "loaded_at", "label", "predicted_label")


# Registered reports over the tracks table ------------------------------------------------

def _source(tables_dir: str) -> str:
    return table_path(tables_dir, "tracks")


def stream_upsert_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest delivery per track, kept current over the tracks table read as a stream."""
    src = _source(tables_dir)
    return upsert_stream(spark, src, job_folder(spark, "stream_upsert_tracks", src))


def stream_ingest_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated track table, kept current over the tracks table read as a stream."""
    src = _source(tables_dir)
    return ingest_stream(spark, src, job_folder(spark, "stream_ingest_tracks", src))


def stream_genre_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre counts kept current over the tracks table read as a stream."""
    src = _source(tables_dir)
    return genre_count_stream(spark, src, job_folder(spark, "stream_genre_counts", src))


def stream_popular_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-term counts kept current over the tracks table read as a stream."""
    src = _source(tables_dir)
    return popular_term_stream(spark, src, job_folder(spark, "stream_popular_terms", src))


def stream_daily_analysis_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks and deliveries per analysis day, kept current over the tracks table read as a stream."""
    src = _source(tables_dir)
    return daily_analysis_stream(spark, src, job_folder(spark, "stream_daily_analysis_counts", src))


def stream_score_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest genre prediction per track, scored with the fitted tree as deliveries stream in."""
    from tessitura.plans.genre_models import trained_model_path
    src = _source(tables_dir)
    model = trained_model_path(spark, tables_dir, "fit_decision_tree_genres")
    # A new model scores all deliveries anew, so its predictions aren't mixed with those of the last one.
    return score_stream(spark, src, job_folder(spark, "stream_score_tracks", src, model), PipelineModel.load(model))

