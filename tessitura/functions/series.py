"""Reduce variable-length numeric arrays to fixed-size features.

All functions work on ``array<double>`` columns inside one row and compile to
Catalyst expressions. Short or null arrays give null rather than an error.

A per-segment matrix (segments x channels) is held flat and row-major, so the
channel of position ``i`` is ``i % width``. A ragged last frame keeps its
values, but the divisor counts only whole frames, ``floor(n / width)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def series_length(arr: Column | str) -> Column:
    """Number of items; null for a null array."""
    a = _col(arr)
    return F.when(a.isNotNull(), F.size(a))


def mean_diff(arr: Column | str) -> Column:
    """Signed mean successive difference, sum(x[i+1] - x[i]) / (n - 1).

    The sum telescopes to ``(x[n-1] - x[0]) / (n - 1)``, so only the two end
    items are read. Fewer than two items give null.
    """
    a = _col(arr)
    n = F.size(a)
    return F.when(n >= 2, (F.element_at(a, -1) - F.get(a, 0)) / (n - 1))


def divide_array(arr: Column, divisor: Column) -> Column:
    """Divide every item by a per-row divisor; division by zero gives null."""
    return F.transform(arr, lambda x: F.try_divide(x, divisor))


def _frames(a: Column, width: int) -> Column:
    return F.floor(F.size(a) / F.lit(width)).cast("int")


def _null_channels(width: int) -> Column:
    return F.array_repeat(F.lit(None).cast("double"), width)


def channel_means(arr: Column | str, width: int = 12) -> Column:
    """Per channel ``j``: the sum of items at positions ``i % width == j`` over whole frames.

    Fewer than ``width`` items (or a null array) give ``width`` nulls; a null
    item makes its channel null.
    """
    a = _col(arr)
    frames = _frames(a, width)
    sums = F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)),
        lambda j: F.aggregate(F.filter(a, lambda x, i: i % width == j),
                              F.lit(0.0), lambda acc, x: acc + x))
    return F.when(F.size(a) >= width, divide_array(sums, frames)).otherwise(_null_channels(width))


def channel_drift(arr: Column | str, width: int = 12) -> Column:
    """Per channel ``j``: (first item - last item of the channel) / whole frames.

    The sign is first minus last, and the divisor is the number of frames, not
    frames - 1. This is the telescoped sum of ``x[i] - x[i + width]``.
    """
    a = _col(arr)
    n = F.size(a)
    frames = _frames(a, width)
    drift = F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)),
        lambda j: F.get(a, j) - F.get(a, j + F.floor((n - 1 - j) / width).cast("int") * width))
    return F.when(n >= width, divide_array(drift, frames)).otherwise(_null_channels(width))


def concat_arrays(*arrays: Column) -> Column:
    """Append feature blocks in order."""
    return F.concat(*arrays)
