"""Curate raw track deliveries: the current valid table, its quarantine, upserts and redeliveries.

``ingest_tracks`` and ``quarantine_tracks`` split the current rows into a
typed curated table and a list of rule failures; together they hold every
current track once. ``upsert_tracks`` merges deliveries day by day into a
table keyed by track_id. The merge (newest ``loaded_at`` wins, deliveries =
distinct ``loaded_at`` values) is associative and commutative, so applying
days one at a time or many in one job gives the same table. Each day is one
batch of an append-only log. A run starts again with the last day in the log,
because more deliveries may have arrived on it, and the newest attempt at a
day replaces the earlier ones.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessitura.functions.hashing import row_digest
from tessitura.functions.lists import first_term
from tessitura.operators.features import SCALAR_SLOTS, parse_track_lists
from tessitura.operators.tracks import VALIDITY_COLUMNS, failed_rules, is_valid
from tessitura.plans.common import CURRENT_TRACKS_SQL, FIRST_TERM_SQL, VALID_SQL, current_of
from tessitura.plans.features import PARSED_CURRENT_SQL
from tessitura.session import job_folder
from tessitura.sources.sinks import append_batches, batch_keys, read_batches, replace_output
from tessitura.sources.tables import LIST_COLUMNS, read_table

CURATED_COLUMNS = ("track_id", "artist_id", "first_term", *SCALAR_SLOTS, *LIST_COLUMNS, "loaded_at")


def curate(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(curated valid rows, quarantined rows with reasons) from raw deliveries."""
    current = current_of(raw, "artist_id", "artist_terms", *SCALAR_SLOTS, *LIST_COLUMNS)
    curated = parse_track_lists(current.filter(is_valid())) \
        .withColumn("first_term", first_term("artist_terms")).select(*CURATED_COLUMNS)
    return curated, failed_tracks(raw)


def failed_tracks(raw: DataFrame) -> DataFrame:
    """Current tracks that fail validity, with the failed rules."""
    return current_of(raw, *VALIDITY_COLUMNS).filter(~is_valid()).select(
        "track_id", "loaded_at", failed_rules().alias("reasons"))


def ingest_tracks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the curated table and its quarantine in place of the earlier ones; returns the curated table."""
    out = out_dir or job_folder(spark, "ingest_tracks", tables_dir)
    curated, quarantine = curate(read_table(spark, tables_dir, "tracks"))
    path = replace_output(curated, f"{out}/curated")
    replace_output(quarantine, f"{out}/quarantine")
    return spark.read.parquet(path)


def quarantine_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current tracks failing validity with the failed rules, written in place of the earlier quarantine table."""
    quarantine = failed_tracks(read_table(spark, tables_dir, "tracks"))
    path = replace_output(quarantine, f"{job_folder(spark, 'quarantine_tracks', tables_dir)}/quarantine")
    return spark.read.parquet(path)


def track_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks with more than one row: rows, deliveries, copies, first/last arrival, changed.

    ``changed`` compares the least and greatest digest of the content (every column
    but loaded_at) of the track's rows, so equal rows (nulls equal) give false.
    """
    return redeliveries(read_table(spark, tables_dir, "tracks"))


def redeliveries(raw: DataFrame) -> DataFrame:
    """The report of ``track_redeliveries`` for any deliveries. Only digests of their wide content are shuffled."""
    content = row_digest(raw, *[c for c in raw.columns if c not in ("track_id", "loaded_at")])
    per = raw.select("track_id", "loaded_at", content.alias("_content")).groupBy("track_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("loaded_at").alias("deliveries"),
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"),
        F.min("_content").alias("_lo"), F.max("_content").alias("_hi"))
    return per.filter(F.col("rows") > 1).select(
        "track_id", "rows", "deliveries", (F.col("rows") - F.col("deliveries")).alias("copies"),
        "first_loaded_at", "last_loaded_at", (F.col("_lo") != F.col("_hi")).alias("changed"))


UPSERT_VALUES = ("artist_terms", "year", "tempo", "time_signature")
UPSERT_LOG = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("deliveries", T.LongType()),
    T.StructField("artist_terms", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("tempo", T.DoubleType()),
    T.StructField("time_signature", T.IntegerType()),
    T.StructField("batch", T.StringType()),
])


def _day_batch(ts: str = "loaded_at"):
    return F.concat(F.lit("d"), F.date_format(ts, "yyyyMMdd"))


def _midnight(batch: str, days: int = 0):
    """Start of a batch's day, or of a later one, as a time without zone."""
    return F.lit(str(datetime.strptime(batch, "d%Y%m%d") + timedelta(days))).cast("timestamp_ntz")


def merge_deliveries(raw: DataFrame, log_dir: str, through_day: str | None = None) -> DataFrame:
    """Apply the days of deliveries since the last run (up to ``through_day``) and return the table.

    Earlier days that no run has applied yet are applied too. Of the applied days only the last one is read
    again, so a day's files must have landed before a run that applies a later day.

    Each day is reduced to one row per track (newest delivery of that day and
    its distinct ``loaded_at`` count), then logged under its day key. Copies
    share ``loaded_at`` and so fall into the same day, which makes the sum of
    per-day counts the track's distinct delivery count.
    """
    spark = raw.sparkSession
    days = raw.select("track_id", "loaded_at", *UPSERT_VALUES)
    logged = batch_keys(spark, log_dir, UPSERT_LOG, "batch")
    # Plain comparisons on loaded_at let Parquet skip the files and row groups of other days.
    if logged:
        loaded = F.col("loaded_at")
        wanted = (loaded >= _midnight(logged[-1])) | (loaded < _midnight(logged[0]))
        for day, later in zip(logged, logged[1:]):
            if datetime.strptime(later, "d%Y%m%d") - datetime.strptime(day, "d%Y%m%d") > timedelta(1):
                wanted |= (loaded >= _midnight(day, days=1)) & (loaded < _midnight(later))
        days = days.filter(wanted)
    if through_day:
        days = days.filter(F.col("loaded_at") < _midnight(through_day, days=1))
    if days.isEmpty():
        return upserted_table(spark, log_dir)
    reduced = days.withColumn("batch", _day_batch()).groupBy("batch", "track_id").agg(
        F.max_by(F.struct("loaded_at", *UPSERT_VALUES), "loaded_at").alias("r"),
        F.count_distinct("loaded_at").alias("deliveries"))
    batch = reduced.select("track_id", "r.loaded_at", "deliveries",
                           *[F.col(f"r.{c}").alias(c) for c in UPSERT_VALUES], "batch")
    # A day's rows go to one task for each part of its tracks, so a day isn't scattered over many files.
    append_batches(batch.repartition("batch", F.pmod(F.xxhash64("track_id"), F.lit(8))), log_dir, "batch")
    return upserted_table(spark, log_dir)


def upserted_table(spark: SparkSession, log_dir: str) -> DataFrame:
    """The merged table: newest delivery per track and its total distinct deliveries."""
    rows = read_batches(spark, log_dir, UPSERT_LOG, "batch")
    merged = rows.groupBy("track_id").agg(
        F.max_by(F.struct("loaded_at", *UPSERT_VALUES), "loaded_at").alias("r"),
        F.sum("deliveries").alias("deliveries"))
    return merged.select("track_id", "r.loaded_at", F.col("deliveries").cast("bigint"),
                         *[F.col(f"r.{c}").alias(c) for c in UPSERT_VALUES])


def upsert_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all deliveries of ``tracks`` since the last run into the keyed table and return it."""
    return merge_deliveries(read_table(spark, tables_dir, "tracks"),
                            f"{job_folder(spark, 'upsert_tracks', tables_dir)}/log")


# Reference SQL (DuckDB) for the exact reports above.

FAILED_RULES_SQL = f"""
SELECT track_id, loaded_at,
       list_filter([CASE WHEN NOT coalesce(year > 0, false) THEN 'year' END,
                    CASE WHEN NOT coalesce(tempo > 0, false) THEN 'tempo' END,
                    CASE WHEN NOT coalesce(time_signature > 0, false) THEN 'time_signature' END],
                   lambda x: x IS NOT NULL) AS reasons
FROM ({CURRENT_TRACKS_SQL}) c WHERE NOT coalesce({VALID_SQL}, false)
"""
REDELIVERED_TRACKS_SQL = """
SELECT track_id, count(*)::BIGINT AS rows, count(DISTINCT loaded_at)::BIGINT AS deliveries,
       (count(*) - count(DISTINCT loaded_at))::BIGINT AS copies,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(DISTINCT (artist_id, artist_name, title, release, artist_terms, artist_terms_freq,
                       artist_familiarity, song_hotness, duration, end_of_fade_in, key, loudness, mode,
                       start_of_fade_out, tempo, time_signature, year, sections_start, segments_start,
                       tatums_start, bars_start, beats_start, segments_loudness_max, segments_timbre,
                       segments_pitches, analyzed_at)) > 1 AS changed
FROM tracks GROUP BY track_id HAVING count(*) > 1
"""
NEWEST_DELIVERY_SQL = f"""
SELECT c.track_id, c.loaded_at, d.deliveries, c.artist_terms, c.year, c.tempo, c.time_signature
FROM ({CURRENT_TRACKS_SQL}) c
JOIN (SELECT track_id, count(DISTINCT loaded_at)::BIGINT AS deliveries FROM tracks GROUP BY track_id) d
USING (track_id)
"""
DAILY_ANALYSIS_COUNTS_SQL = f"""
WITH cur AS (SELECT CAST(analyzed_at AS DATE) AS day, count(*)::BIGINT AS tracks
             FROM ({CURRENT_TRACKS_SQL}) c GROUP BY ALL),
dl AS (SELECT day, count(*)::BIGINT AS deliveries
       FROM (SELECT DISTINCT track_id, loaded_at, CAST(analyzed_at AS DATE) AS day FROM tracks) x GROUP BY ALL)
SELECT day, coalesce(tracks, 0)::BIGINT AS tracks, coalesce(deliveries, 0)::BIGINT AS deliveries
FROM cur FULL OUTER JOIN dl USING (day)
"""

CURATED_TRACKS_SQL = f"""
SELECT {", ".join(c if c != "first_term" else f"{FIRST_TERM_SQL} AS first_term" for c in CURATED_COLUMNS)}
FROM ({PARSED_CURRENT_SQL}) p WHERE coalesce({VALID_SQL}, false)
"""
