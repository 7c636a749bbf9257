"""Turn a song row into the 43-value feature array the genre classifiers use.

Slot order:

* 0-8   duration, end_of_fade_in, key, loudness, mode, start_of_fade_out,
        tempo, time_signature, year
* 9-14  mean successive difference of sections, segments, tatums, bars,
        beats and segment loudness maxima
* 15-18 number of segments, sections, bars and beats
* 19-30 timbre drift per channel
* 31-42 pitch mean per channel

Everything is one projection of built-in expressions over the parsed arrays;
no Python runs per row. A slot is null when its input is missing or too short,
and NaN or infinite when the arithmetic gives it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessitura.functions.lists import parse_double_lists
from tessitura.functions.series import channel_drift, channel_means, concat_arrays, mean_diff, series_length
from tessitura.sources.tables import LIST_COLUMNS

SCALAR_SLOTS = ("duration", "end_of_fade_in", "key", "loudness", "mode",
                "start_of_fade_out", "tempo", "time_signature", "year")
DIFF_SLOTS = ("sections_start", "segments_start", "tatums_start", "bars_start",
              "beats_start", "segments_loudness_max")
LENGTH_SLOTS = ("segments_start", "sections_start", "bars_start", "beats_start")
CHANNELS = 12
N_FEATURES = len(SCALAR_SLOTS) + len(DIFF_SLOTS) + len(LENGTH_SLOTS) + 2 * CHANNELS


def parse_track_lists(df: DataFrame, columns=LIST_COLUMNS) -> DataFrame:
    """Parse the list-as-text columns to ``array<double>`` in one projection."""
    return parse_double_lists(df, [c for c in columns if c in df.columns])


def feature_array(width: int = CHANNELS) -> Column:
    """The 43 feature values of a row whose list columns are already parsed."""
    scalars = F.array(*[F.col(c).cast("double") for c in SCALAR_SLOTS],
                      *[mean_diff(c) for c in DIFF_SLOTS],
                      *[series_length(c).cast("double") for c in LENGTH_SLOTS])
    return concat_arrays(scalars, channel_drift("segments_timbre", width),
                         channel_means("segments_pitches", width))


def song_features(df: DataFrame, keep=("track_id", "genre")) -> DataFrame:
    """Rows of ``keep`` columns plus ``features``; list columns may be raw text or parsed."""
    parsed = parse_track_lists(df) if dict(df.dtypes).get("segments_pitches") == "string" else df
    return parsed.select(*keep, feature_array().alias("features"))


def all_defined(features: Column | str) -> Column:
    """Every slot non-null and finite."""
    a = F.col(features) if isinstance(features, str) else features
    return F.forall(a, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))


def has_null(features: Column | str) -> Column:
    """Some slot is null."""
    a = F.col(features) if isinstance(features, str) else features
    return F.exists(a, lambda x: x.isNull())
