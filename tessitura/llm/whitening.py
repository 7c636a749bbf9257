"""Whiten embeddings: rotate them onto their principal components and scale each to unit variance.

The cross-products behind the covariance are exact whole numbers. Values are first put on a grid. Per block
of rows, each dimension is shifted to start at zero and cut into bit planes, and every plane is packed
into 64-bit words, one bit per row. The cross-product of two dimensions is then the sum over their planes
of the number of rows that have both bits set, times the two bits' weights. Only the last step, the
eigenvectors of the centred matrix, uses floating point.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessitura.llm.tables import read, saved

GRID = 64  # steps to a unit
OFFSET = 1_000_000  # added to every value on the grid
COMPONENTS = 16
BLOCK_ROWS = 4096  # rows packed together; bounds the memory of a task
LIMIT = 2.0 ** 50  # values on the grid beyond this count as this large
EXACT = 1 << 62


@dataclass
class Whitening:
    """A fitted transform: ``n`` vectors with sums ``sums``; unit ``axes`` in columns, their ``variances`` falling."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: list[float]


def on_grid(vector: str) -> Column:
    """The vector's values as whole numbers; null if the vector is null or has a null or non-finite entry."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(
        F.least(F.greatest(c.cast("double") * GRID, F.lit(-LIMIT)), F.lit(LIMIT))) + OFFSET))


def cross_products(block: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Exact sums of each column of a block of whole numbers and of each product of two columns."""
    low = [int(v) for v in block.min(axis=0)]
    shifted = (block - block.min(axis=0)).astype(np.uint64)  # wraps around to the right value however wide the range
    rows, dims = shifted.shape
    bits = [int(v).bit_length() for v in shifted.max(axis=0)]
    owner = np.repeat(np.arange(dims), bits)
    place = np.concatenate([np.arange(b) for b in bits]).astype(np.uint64)
    ones = ((shifted[:, owner] >> place) & np.uint64(1)).astype(np.uint8).T
    words = np.zeros((len(owner), -(-rows // 64) * 8), np.uint8)
    words[:, :-(-rows // 8)] = np.packbits(ones, axis=1)
    planes = words.view(np.uint64)
    # Whole numbers of any size where the weighted counts could leave 64 bits.
    kind = np.int64 if 2 * max(bits, default=0) + rows.bit_length() < 62 else object
    weight = np.array([1 << int(p) for p in place], dtype=kind)
    total = np.zeros((dims, dims), dtype=object)
    for d in range(dims):
        for k in np.flatnonzero(owner == d):
            both = np.bitwise_count(planes & planes[k]).sum(axis=1, dtype=np.int64).astype(kind) * weight * weight[k]
            per_dim = np.zeros(dims, dtype=kind)
            np.add.at(per_dim, owner, both)
            total[d] += per_dim.astype(object)
    sums = [int(v) for v in (ones.sum(axis=1, dtype=np.int64).astype(object) * weight.astype(object))]
    shifted_sums = [0] * dims
    for d, s in zip(owner, sums):
        shifted_sums[d] += s
    s, m = np.array(shifted_sums, dtype=object), np.array(low, dtype=object)
    full = total + np.outer(s, m) + np.outer(m, s) + rows * np.outer(m, m)
    return [int(v) for v in s + rows * m], full


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.int64)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The transform of a table of distinct whole-number vectors ``x``; None if it is empty.

    Only one number for each pair of dimensions comes to the driver. Components without variance are left
    out, so there may be fewer than ``components``.
    """
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, sums, products = 0, 0, 0
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                block = _matrix(batch["x"].iloc[start:start + BLOCK_ROWS])
                s, p = cross_products(block)
                rows, sums, products = rows + len(block), sums + np.array(s, dtype=object), products + p
        if rows:
            dims = len(sums)
            cells = [(-1, -1, rows), *[(-1, d, sums[d]) for d in range(dims)],
                     *[(a, b, products[a, b]) for a in range(dims) for b in range(a, dims)]]
            yield pd.DataFrame([(a, b, Decimal(int(v))) for a, b, v in cells], columns=["a", "b", "v"])

    cells = {(r.a, r.b): int(r.v) for r in vectors.select("x").mapInPandas(add, "a int, b int, v decimal(38,0)")
             .groupBy("a", "b").agg(F.sum("v").alias("v")).collect()}
    if not cells:
        return None
    n, dims = cells[-1, -1], 1 + max(b for _, b in cells)
    sums = [cells[-1, d] for d in range(dims)]
    # Centred before the division, so nothing cancels out in floating point.
    centred = np.array([[n * cells[min(a, b), max(a, b)] - sums[a] * sums[b] for b in range(dims)] for a in range(dims)], dtype=object)
    covariance = np.array([[v / (n * n) for v in row] for row in centred], dtype=float)
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1], axes[:, ::-1]
    used = int((variances[:components] > 1e-12 * max(variances[0], 0)).sum()) if variances[0] > 0 else 0
    trace = float(np.trace(covariance))
    return Whitening(n, sums, axes[:, :used], variances[:used], [float(v / trace) for v in variances[:used]])


def _whitened(fitted: Whitening, x: np.ndarray) -> tuple[np.ndarray, list[int | None]]:
    """Whitened rows, and the exact sum over dimensions of (n * x - sum) squared, None beyond a long."""
    far = np.abs(x).max(initial=0).item() * fitted.n + max(map(abs, fitted.sums))
    kind = np.int64 if far < EXACT else object
    off = x.astype(kind) * fitted.n - np.array(fitted.sums, dtype=kind)
    large = int(np.abs(off).max(initial=0))
    squares = (off if large * large * max(off.shape[1], 1) < EXACT else off.astype(object)) ** 2
    total = [v if v < 1 << 63 else None for v in map(int, squares.sum(axis=1))]
    return off.astype(float) / fitted.n @ fitted.axes / np.sqrt(fitted.variances), total


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """Largest entry by which the covariance of the whitened ``vectors`` differs from the identity."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = len(fitted.variances)
        total = np.zeros((size, size))
        for batch in batches:
            z = _whitened(fitted, _matrix(batch["x"]))[0]
            total += z.T @ z
        yield pd.DataFrame({"cell": range(size * size), "v": total.ravel()})

    cells = vectors.select("x").mapInPandas(add, "cell int, v double").groupBy("cell").agg(F.sum("v").alias("v"))
    size = len(fitted.variances)
    return float(cells.select(F.max(F.abs(F.col("v") / fitted.n - F.when(F.col("cell") % (size + 1) == 0, 1.0).otherwise(0.0)))).first()[0])


def whiten(rows: DataFrame, vector: str, keys: list[str], components: int = COMPONENTS) -> DataFrame:
    """The ``keys`` of every row with one row for each component, numbered from 1 by falling variance.

    ``vector`` is an array of numbers; its rows must be equally long. Rows whose vector is null, or holds
    null or non-finite entries, are left out. Each distinct vector counts once towards the transform,
    however often it occurs. Returns, besides the keys, ``component``, the number ``n`` of distinct vectors,
    ``deviation`` (sum over dimensions of (n*x - sum of x) squared; null where that exceeds a long),
    ``whitened``, the ``explained`` share of the variance, and ``identity_error``, which measures the result
    over the distinct vectors. Components without variance have no rows; so has a table with fewer than two
    distinct vectors.
    """
    x = rows.select(*keys, on_grid(vector).alias("x")).where("x is not null")
    distinct = saved(x.select("x").distinct(), "distinct-vectors")
    fitted = fit(distinct, components)
    names = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None or not len(fitted.variances):
        empty = [F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in names.split(", ")]
        return x.select(*keys, *empty).where("false")
    error = identity_error(distinct, fitted)

    @F.pandas_udf("deviation long, whitened array<double>")
    def transformed(values: pd.Series) -> pd.DataFrame:
        z, far = _whitened(fitted, _matrix(values)) if len(values) else ([], [])
        return pd.DataFrame({"deviation": pd.array(far, "Int64"), "whitened": list(z)})

    out = x.withColumn("_z", transformed("x")).select(*keys, F.col("_z.deviation").alias("deviation"),
                                                      F.posexplode("_z.whitened").alias("_at", "whitened"))
    return out.select(*keys, (F.col("_at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
                      F.get(F.array(*map(F.lit, fitted.explained)), F.col("_at")).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading components of every embedding, whitened over all distinct ones."""
    return whiten(read(spark, tables_dir, "embeddings"), "embedding", ["vec_id"])
