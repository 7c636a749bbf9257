"""Mix sources to target weights by balanced sampling with the cube method.

Every source gets a target number of words, and so each of its documents the same expected number of
copies. The whole part of that number is taken for sure. Whether a document gets one more copy is
decided so that the source's totals of words and of documents stay what they are in expectation: the
fractional probabilities move along directions that change neither total until nearly all are 0 or 1.
"""

from __future__ import annotations

import math
import random

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessitura.llm.tables import ranked, read, saved

MAX_COPIES = 3
# Documents whose probabilities are settled together; at most two of them stay undecided for the next round.
BLOCK_ROWS = 10_000
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: str):
    """Number of words of a text column, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target``: the share by ``weight`` of all ``source_size``, at most ``max_copies`` times its own.

    What a source can't take is shared among the others by weight, until none is above its limit.
    """
    level, capped = None, -1
    while True:
        over = F.lit(False) if level is None else F.col("weight") * level > max_copies * F.col("source_size")
        total, room, weight, count = sizes.agg(
            F.sum("source_size"), F.sum(F.when(over, max_copies * F.col("source_size")).otherwise(0)),
            F.sum(F.when(~over, F.col("weight")).otherwise(0.0)), F.count_if(over)).first()
        if count == capped or not weight:
            limit = F.col("source_size") * F.lit(float(max_copies))
            return sizes.withColumn("target", F.least(limit, F.col("weight") * F.lit(float(level or 0))))
        level, capped = (total - room) / weight, count


def settle(chances: list[float], sizes: list[float], land: bool, rng: random.Random) -> list[float]:
    """Move probabilities to 0 or 1, keeping their sum and the expected total of ``sizes``.

    With three open probabilities there is always a direction that keeps both totals. It is followed one
    way or the other, at random so that no expectation changes, until one of the three is decided. The
    last two stay open, unless ``land`` is set. Then they are drawn, keeping the sum alone, and the few
    decisions that best close the gap this leaves in the total of sizes are turned round.
    """
    wanted, active = list(chances), []
    chances = list(chances)

    def move(units: list[int], direction: list[float]) -> None:
        forth = min((1 - chances[i]) / d if d > 0 else chances[i] / -d for i, d in zip(units, direction) if d)
        back = min(chances[i] / d if d > 0 else (1 - chances[i]) / -d for i, d in zip(units, direction) if d)
        step = forth if rng.random() * (forth + back) < back else -back
        for i, d in zip(units, direction):
            chances[i] += step * d
            if min(chances[i], 1 - chances[i]) < 1e-9:
                chances[i] = float(round(chances[i]))
                active.remove(i)

    for i, chance in enumerate(chances):
        if 0 < chance < 1:
            active.append(i)
        if len(active) == 3:
            a, b, c = (sizes[k] for k in active)
            move(list(active), [c - b, a - c, b - a] if not a == b == c else [1.0, -1.0, 0.0])
    if land and len(active) == 2:
        move(list(active), [1.0, -1.0])
    if land and active:
        chances[active[0]] = float(rng.random() < chances[active[0]])
    gap = sum(s * (w - c) for s, w, c in zip(sizes, wanted, chances)) if land else 0.0
    drawn = [i for i, w in enumerate(wanted) if 0 < w < 1]
    while gap:
        turn = min((i for i in drawn if chances[i] == (gap < 0)), key=lambda i: abs(abs(gap) - sizes[i]), default=None)
        if turn is None or abs(abs(gap) - sizes[turn]) >= abs(gap):
            break
        gap += sizes[turn] if gap < 0 else -sizes[turn]
        chances[turn] = 1 - chances[turn]
    return chances


def copies(docs: DataFrame, weights: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """How many copies of each document the mix takes.

    ``docs`` has ``doc_id``, ``source`` and ``size``, ``weights`` has one ``weight`` for each source, null
    included. Returns one row for each distinct document with its number of ``rows``, the source's
    ``source_size`` and ``target``, and the ``copies`` taken of each row. Equal rows get equal copies.
    """
    units = saved(docs.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")), "mixing-units")
    sizes = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count("*").alias("units"))
    weights = weights.select(F.col("source").alias("_source"), "weight")
    goals = targets(saved(sizes.join(weights, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), "mixing-sources"),
                    max_copies)
    most = goals.agg(F.max("units")).first()[0] or 0
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    blocks = F.ceil(F.col("units") / BLOCK_ROWS)
    goals = goals.select(F.col("source").alias("_source"), "source_size", "target", F.floor(rate).alias("sure"),
                         (rate - F.floor(rate)).alias("chance"), blocks.alias("blocks"))
    still = units.join(goals, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    schema = still.schema

    def settle_block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        # The largest documents are decided first, so that what stays open weighs little.
        rows = rows.sort_values(["size", "rows", "doc_id"], ascending=False)
        rng = random.Random("/".join(map(str, key)))
        weight = (rows["size"] * rows["rows"]).astype(float)
        rows["chance"] = settle(rows["chance"].tolist(), weight.tolist(), bool(rows["blocks"].iloc[0] == 1), rng)
        rows["blocks"] = math.ceil(2 * rows["blocks"].iloc[0] / BLOCK_ROWS)
        return rows

    settled, left = None, math.ceil(most / BLOCK_ROWS)
    while left:
        block = F.pmod(F.xxhash64("doc_id", "size"), F.col("blocks"))
        done = saved(still.groupBy("source", block.alias("block")).applyInPandas(settle_block, schema), "mixing-settled")
        decided = F.col("chance").isin(0.0, 1.0)
        settled = done.where(decided) if settled is None else settled.unionAll(done.where(decided))
        still, left = done.where(~decided), 0 if left == 1 else math.ceil(2 * left / BLOCK_ROWS)
    settled = still if settled is None else settled
    return settled.select("doc_id", "source", "size", "rows", "source_size", "target",
                          (F.col("sure") + F.col("chance")).cast("int").alias("copies"))


def repeating_weights(docs: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, 2, 3, ... for the sources in code-point order, null last."""
    order = [F.col("source").isNull(), F.col("source")]
    return ranked(docs.select("source").distinct(), order, "place").select("source", (F.col("place") % 3 + 1.0).alias("weight"))


def mixed(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, repeated as often as it takes them, with the columns of ``docs``."""
    sized = docs.withColumn("_size", count_words("text"))
    taken = copies(sized.select("doc_id", "source", F.col("_size").alias("size")), repeating_weights(docs)).where("copies > 0")
    taken = taken.select(F.col("doc_id").alias("_doc"), F.col("source").alias("_source"), F.col("size").alias("_words"), "copies")
    same = (F.col("doc_id").eqNullSafe(F.col("_doc")) & F.col("source").eqNullSafe(F.col("_source"))
            & (F.col("_size") == F.col("_words")))
    return (sized.join(taken.withColumnRenamed("copies", "_copies"), same)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into the mix, and what its source was to reach."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "source", count_words("text").alias("size"))
    taken = copies(docs, repeating_weights(docs))
    return taken.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows")))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
