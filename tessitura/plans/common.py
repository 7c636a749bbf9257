"""Shared building blocks of the track reports: current rows, validity, genres.

Each helper has a DataFrame form (``*_of``), used by jobs that take any
input path or glob, and a table form reading ``tracks`` from a folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessitura.operators.tracks import current_deliveries, drop_unlabelled, keep_positive, with_genre
from tessitura.sources.files import read_tsv_typed
from tessitura.sources.tables import TRACKS, read_table


def read_tracks(spark: SparkSession, path: str | list[str], fmt: str = "parquet",
                columns: Sequence[str] = tuple(TRACKS.names)) -> DataFrame:
    """Track rows from files, folders or globs, with the declared types.

    ``fmt`` is ``parquet`` or ``tsv`` (tab-separated with a header, cast by
    column name). Columns that aren't declared are read as text.
    """
    paths = [path] if isinstance(path, str) else list(path)
    declared = {f.name: f for f in TRACKS.fields}
    schema = T.StructType([declared.get(c, T.StructField(c, T.StringType())) for c in columns])
    return read_tsv_typed(spark, paths, schema) if fmt == "tsv" else spark.read.schema(schema).parquet(*paths)


def songs_of(raw: DataFrame, key: str | None, order: str | None, *columns: str) -> DataFrame:
    """One row per song with ``track_id`` and the given columns.

    ``key`` identifies a song, and of its rows the one with the greatest
    ``order`` counts. Without ``order`` every row is a song. Without ``key`` the
    id is a hash of the row, so that equal rows land in the same split.
    """
    if key is None:
        return raw.select(F.hex(F.xxhash64(*sorted(raw.columns))).alias("track_id"), *columns)
    rows = raw.select(*dict.fromkeys([key, *([order] if order else []), *columns]))
    return (current_deliveries(rows, key, order) if order else rows).withColumnRenamed(key, "track_id")


def current_of(raw: DataFrame, *columns: str) -> DataFrame:
    """Newest delivery of each track in ``raw``, with the given columns."""
    cols = ["track_id", "loaded_at", *[c for c in dict.fromkeys(columns) if c not in ("track_id", "loaded_at")]]
    return current_deliveries(raw.select(*cols))


def valid_with_genre_of(raw: DataFrame, *columns: str) -> DataFrame:
    """Valid current tracks of ``raw`` with their first term and genre."""
    cols = ["artist_terms", "year", "tempo", "time_signature", *columns]
    return with_genre(keep_positive(current_of(raw, *cols)))


def labelled_of(raw: DataFrame, *columns: str) -> DataFrame:
    """Valid current tracks of ``raw`` that have a genre."""
    return drop_unlabelled(valid_with_genre_of(raw, *columns))


def current_tracks(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Current row (latest delivery) of every track, with the given columns; only these are scanned and shuffled."""
    return current_of(read_table(spark, tables_dir, "tracks"), *columns)


def valid_tracks_with_genre(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Valid current tracks with ``term`` and ``genre`` (genre may be null)."""
    cols = ["artist_terms", "year", "tempo", "time_signature", *columns]
    return with_genre(keep_positive(current_tracks(spark, tables_dir, *cols)))


def labelled_tracks(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Valid current tracks whose first term maps to a genre."""
    return drop_unlabelled(valid_tracks_with_genre(spark, tables_dir, *columns))


# Reference SQL (DuckDB dialect) over the input tables registered under their own names.
# The fragments restate the current-row, first-term and genre rules independently of the
# Spark expressions, so the reports can be checked against a second engine.

def sql_text(value: str) -> str:
    """A quoted SQL string literal."""
    return "'" + value.replace("'", "''") + "'"


def _genre_case(term: str) -> str:
    from tessitura.functions.taxonomy import GENRE_KEYWORDS, TERM_GENRES
    keywords = " ".join(f"WHEN contains(lower({term}), {sql_text(k)}) THEN {sql_text(g)}"
                        for k, g in GENRE_KEYWORDS)
    dictionary = " ".join(f"WHEN {sql_text(k)} THEN {sql_text(g)}" for k, g in TERM_GENRES.items())
    return f"CASE {keywords} ELSE (CASE lower({term}) {dictionary} END) END"


def keyword_case_sql(term: str) -> str:
    """SQL CASE giving the keyword-rule genre of a lower-cased term."""
    from tessitura.functions.taxonomy import GENRE_KEYWORDS
    return "CASE " + " ".join(f"WHEN contains({term}, {sql_text(k)}) THEN {sql_text(g)}"
                              for k, g in GENRE_KEYWORDS) + " END"


def dictionary_case_sql(term: str) -> str:
    """SQL CASE giving the dictionary genre of a lower-cased term."""
    from tessitura.functions.taxonomy import TERM_GENRES
    return f"CASE {term} " + " ".join(f"WHEN {sql_text(k)} THEN {sql_text(g)}"
                                      for k, g in TERM_GENRES.items()) + " END"


CURRENT_TRACKS_SQL = """
SELECT * FROM tracks
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY loaded_at DESC) = 1
"""
STRIPPED_TERMS_SQL = "translate(artist_terms, '\\\"[]', '')"
FIRST_TERM_SQL = f"split_part({STRIPPED_TERMS_SQL}, ', ', 1)"
VALID_SQL = "(year > 0 AND tempo > 0 AND time_signature > 0)"
GENRE_SQL = _genre_case(f"({FIRST_TERM_SQL})")

# Valid current tracks with their lower-cased first term and genre (null when unlabelled).
VALID_WITH_GENRE_SQL = f"""
SELECT *, lower({FIRST_TERM_SQL}) AS term, {GENRE_SQL} AS genre
FROM ({CURRENT_TRACKS_SQL}) c WHERE coalesce({VALID_SQL}, false)
"""
LABELLED_SQL = f"SELECT * FROM ({VALID_WITH_GENRE_SQL}) v WHERE genre IS NOT NULL"
