"""Search among points: the nearest others of every point, and links between points that nearly coincide.

Both searches deal the points into cells, so that each point meets those of few cells only. Crowded cells are
cut into parts and every pair of parts is compared in a task of its own, which bounds the memory of a task.
Points come as an ``id`` and an array of doubles ``v``; all arrays are equally long and hold no null.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessitura.session import saved

CELL_POINTS = 2000
PART_POINTS = 2000
MAX_CELLS = 4096  # cell centres held by every task
SAMPLE_POINTS = 50_000  # points that the cell centres are fitted on
PROBE_QUERIES = 200  # points whose true neighbours decide how many cells to search
PROBE_SHARE = 0.97  # share of these neighbours that the searched cells must hold


def scaled(rows: DataFrame, values: str, name: str = "v") -> DataFrame:
    """Add ``name``: the array ``values`` with each slot centred and divided by its population deviation.

    A slot that never varies becomes 0.
    """
    first = rows.select(F.size(values).alias("n")).first()
    slots = range(first.n if first else 0)
    found = rows.agg(F.count("*"), *[f(F.col(values)[i]).alias(f"{n}{i}") for i in slots
                                     for n, f in (("mean", F.avg), ("dev", F.stddev_pop), ("low", F.min), ("high", F.max))]).first()
    means = F.array(*[F.lit(found[f"mean{i}"]) for i in slots])
    spreads = F.array(*[F.lit(found[f"dev{i}"] if found[f"low{i}"] < found[f"high{i}"] else None).cast("double") for i in slots])
    return rows.withColumn(name, F.transform(values, lambda x, i: F.coalesce((x - F.get(means, i)) / F.get(spreads, i), F.lit(0.0)))
                           if slots else F.col(values))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(float)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``a`` from every row of ``b``."""
    return np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0)


def compared(stored: DataFrame, asking: DataFrame, compare, schema: str) -> DataFrame:
    """Call ``compare`` with the stored and the asking points of each ``cell``, in parts of bounded size.

    Both tables have ``cell``, ``id`` and ``v``. Of a crowded cell, every part of one side meets every part of the other.
    """
    parts = (stored.groupBy("cell").agg(F.ceil(F.count("*") / PART_POINTS).alias("stored_parts"))
             .join(asking.groupBy("cell").agg(F.ceil(F.count("*") / PART_POINTS).alias("asking_parts")), "cell"))

    def dealt(side: DataFrame, asks: bool, own: str, other: str) -> DataFrame:
        here, there = f"{own}_parts", f"{other}_parts"
        rows = side.join(parts, "cell").withColumn(own, F.pmod(F.xxhash64("id"), here))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(there) - 1))).select(
            "cell", "stored", "asking", F.lit(asks).alias("asks"), "id", "v")

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        return compare(rows[~rows["asks"]], rows[rows["asks"]])

    both = dealt(stored, False, "stored", "asking").unionAll(dealt(asking, True, "asking", "stored"))
    return both.groupBy("cell", "stored", "asking").applyInPandas(run, schema)


def _closest(stored: pd.DataFrame, asking: pd.DataFrame, count: int) -> pd.DataFrame:
    """The ``count`` stored points closest to each asking one, itself left out, with exact distances."""
    out = []
    if len(stored) and len(asking):
        a, b, names = _matrix(asking["v"]), _matrix(stored["v"]), stored["id"].to_numpy()
        square = _squares(a, b)
        square[asking["id"].to_numpy()[:, None] == names] = np.inf
        for row, point, own in zip(square, a, asking["id"]):
            best = np.argsort(row, kind="stable")[:count]
            best = best[np.isfinite(row[best])]
            out += zip([own] * len(best), names[best], np.sqrt(((b[best] - point) ** 2).sum(axis=1)))
    return pd.DataFrame(out, columns=["id", "other", "distance"])


def nearest(points: DataFrame, count: int = 10) -> DataFrame:
    """For each point its ``count`` nearest others: ``id``, ``rank`` from 1, ``other``, ``distance``. Ids must be unique.

    The cells are those of k-means centres, about 2,000 points each. How many cells around a point are searched
    follows from the true neighbours of 200 points, found by comparing these with all points. Distances are
    exact; a neighbour is missed if its cell isn't searched. With a single cell the result is exact.
    """
    points = saved(points.select("id", "v"), "points")
    total = points.count()
    cells = min(MAX_CELLS, max(1, math.ceil(total / CELL_POINTS)))
    if cells == 1:
        placed = points.withColumn("cell", F.lit(0))
        found = compared(placed, placed, lambda s, a: _closest(s, a, count), "id string, other string, distance double")
    else:
        sample = points.orderBy(F.xxhash64("id")).limit(SAMPLE_POINTS).select(array_to_vector("v").alias("features"))
        centres = np.array(KMeans(k=cells, seed=1, maxIter=10).fit(sample).clusterCenters())
        own = F.pandas_udf(lambda v: pd.Series(_squares(_matrix(v), centres).argmin(axis=1)), "int")
        placed = saved(points.withColumn("cell", own("v")), "placed-points")
        sizes = np.zeros(len(centres), int)
        for r in placed.groupBy("cell").count().collect():  # one row for each cell
            sizes[r.cell] = r["count"]
        probes = _cells_to_search(placed, centres, count)

        def around(v: pd.Series) -> pd.Series:
            order = _squares(_matrix(v), centres).argsort(axis=1)
            enough = (sizes[order].cumsum(axis=1) <= count).sum(axis=1) + 1
            return pd.Series([o[:max(probes, e)] for o, e in zip(order, enough)])

        asking = placed.select(F.explode(F.pandas_udf(around, "array<int>")("v")).alias("cell"), "id", "v")
        found = compared(placed, asking, lambda s, a: _closest(s, a, count), "id string, other string, distance double")
    best = F.slice(F.sort_array(F.collect_list(F.struct("distance", "other"))), 1, count)  # a few cells' best of one point
    return found.groupBy("id").agg(best.alias("best")).select("id", F.posexplode("best").alias("rank", "b")).select(
        "id", (F.col("rank") + 1).alias("rank"), "b.other", "b.distance")


def _cells_to_search(placed: DataFrame, centres: np.ndarray, count: int) -> int:
    """The number of cells around a point that hold nearly all its true neighbours, judged by a few points."""
    queries = placed.orderBy(F.xxhash64(F.lit("probe"), "id")).limit(PROBE_QUERIES).toPandas()
    wanted, names = _matrix(queries["v"]), queries["id"].to_numpy()

    def best(batches):
        for batch in batches:
            square = _squares(wanted, _matrix(batch["v"]))
            square[names[:, None] == batch["id"].to_numpy()] = np.inf
            for q, row in enumerate(square):
                top = np.argsort(row)[:count]
                yield pd.DataFrame({"query": q, "square": row[top], "cell": batch["cell"].to_numpy()[top]})

    top = placed.mapInPandas(best, "query int, square double, cell int").groupBy("query").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("square", "cell"))), 1, count).alias("best"))
    order = _squares(wanted, centres).argsort(axis=1).argsort(axis=1)
    places = [order[r.query, b.cell] for r in top.collect() for b in r.best if b.square < math.inf]
    return int(np.quantile(places, PROBE_SHARE, method="higher")) + 1


def _joined(stored: pd.DataFrame, asking: pd.DataFrame, limit: float) -> pd.DataFrame:
    """Links that connect the same points as all pairs within ``limit`` do, at most one for each point."""
    if not len(stored) or not len(asking):
        return pd.DataFrame(columns=["a", "b"])
    near = _squares(_matrix(asking["v"]), _matrix(stored["v"])) <= limit * limit
    left, right = np.where(near.any(axis=1), near.argmax(axis=1), -1), np.arange(len(stored))
    while True:  # the smallest stored point that each point reaches
        reach = np.where(near, right, len(stored)).min(axis=1)
        lower = np.minimum(right, np.where(near, reach[:, None], len(stored)).min(axis=0))
        if (lower == right).all():
            break
        right = lower[lower]
    names, left = stored["id"].to_numpy(), left >= 0
    return pd.DataFrame({"a": np.concatenate([asking["id"].to_numpy()[left], names]),
                         "b": np.concatenate([names[reach[left]], names[right]])})


def close_links(points: DataFrame, limit: float) -> DataFrame:
    """Links ``a``, ``b`` that connect the same points as all pairs at most ``limit`` apart do.

    The cells are boxes along the directions in which the points spread most. Two close points are close in
    every direction, so a point looks into the few boxes that its surroundings touch. Equal points count once.
    """
    points = saved(points.select("id", "v"), "points")
    distinct = saved(points.groupBy("v").agg(F.min("id").alias("id")), "distinct-points")
    total = distinct.count()
    equal = points.join(distinct.withColumnRenamed("id", "b"), "v").select(F.col("id").alias("a"), "b").where("a <> b")
    if total < 2:
        return equal
    spread = np.nan_to_num(Correlation.corr(distinct.select(array_to_vector("v").alias("f")), "f").first()[0].toArray())
    count = min(8, len(spread), max(1, math.ceil(math.log(max(total / 500, 1), 4))))
    axes, box, reach = np.linalg.eigh(spread)[1][:, -count:], 4 * limit, limit * (1 + 1e-6)

    def touched(v: pd.Series) -> pd.Series:
        places = _matrix(v) @ axes
        low, high = np.floor((places - reach) / box).astype(int), np.floor((places + reach) / box).astype(int)
        return pd.Series([[",".join(map(str, c)) for c in np.stack(np.meshgrid(*[range(x, y + 1) for x, y in zip(a, b)]), -1).reshape(-1, count)]
                          for a, b in zip(low, high)])

    own = F.pandas_udf(lambda v: pd.Series([",".join(map(str, c)) for c in np.floor(_matrix(v) @ axes / box).astype(int)]), "string")
    asking = distinct.select(F.explode(F.pandas_udf(touched, "array<string>")("v")).alias("cell"), "id", "v")
    links = compared(distinct.select(own("v").alias("cell"), "id", "v"), asking, lambda s, a: _joined(s, a, limit), "a string, b string")
    return links.where("a <> b").distinct().unionAll(equal)
