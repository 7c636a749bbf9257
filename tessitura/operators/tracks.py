"""Track deliveries: pick the current row of each track and check validity.

A track can be delivered several times; the current row is the one with the
latest ``loaded_at`` (rows equal in ``track_id`` and ``loaded_at`` are
copies). The pick is one aggregation on ``track_id`` with ``max_by``, so copies
collapse map-side before the shuffle. The picked columns travel and are sorted
with it, so only the needed ones are selected first.

Validity is judged on the current row, after the pick: a newer invalid
delivery hides an older valid one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessitura.functions.lists import first_term
from tessitura.functions.taxonomy import MUSIC_GENRES, Taxonomy, categorize

VALIDITY_COLUMNS = ("year", "tempo", "time_signature")

# The analysed columns of a song, in the order the genre job selects them.
ANALYSED_COLUMNS = (
    "artist_terms", "duration", "end_of_fade_in", "key", "loudness", "mode",
    "start_of_fade_out", "tempo", "time_signature", "year", "sections_start",
    "segments_start", "tatums_start", "bars_start", "beats_start",
    "segments_loudness_max", "segments_timbre", "segments_pitches",
)


def current_deliveries(df: DataFrame, key: str = "track_id", order: str = "loaded_at") -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` value.

    Select only the needed columns before calling: the whole row travels
    through the shuffle.
    """
    others = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(order)).alias("_row"))
    return picked.select(key, *[F.col("_row")[c].alias(c) for c in others])


def is_valid(cols=VALIDITY_COLUMNS) -> Column:
    """All validity columns above zero; a null fails."""
    cond = None
    for c in cols:
        term = F.coalesce(F.col(c) > 0, F.lit(False))
        cond = term if cond is None else cond & term
    return cond


def keep_positive(df: DataFrame, cols=VALIDITY_COLUMNS) -> DataFrame:
    """Keep rows whose validity columns are all above zero."""
    return df.filter(is_valid(cols))


def failed_rules(cols=VALIDITY_COLUMNS) -> Column:
    """Names of the validity columns that are not above zero, in rule order."""
    checks = F.array(*[F.when(~F.coalesce(F.col(c) > 0, F.lit(False)), F.lit(c)) for c in cols])
    return F.filter(checks, lambda x: x.isNotNull())


def with_genre(df: DataFrame, terms: str = "artist_terms", taxonomy: Taxonomy = MUSIC_GENRES,
               term_col: str = "term", genre_col: str = "genre") -> DataFrame:
    """Add the lower-cased first term and its genre (null when unlabelled)."""
    return (df.withColumn(term_col, F.lower(first_term(terms)))
              .withColumn(genre_col, categorize(term_col, taxonomy)))


def drop_unlabelled(df: DataFrame, label: str = "genre") -> DataFrame:
    """Remove rows whose label is null."""
    return df.filter(F.col(label).isNotNull())
