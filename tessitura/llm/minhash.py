"""Near-duplicate texts by the similarity of their shingle sets, found with circulant MinHash.

All coordinates of a signature come from two permutations. The first scatters the shingles over a ring of
positions. The second orders the ring; coordinate k is the smallest value that a text's shingles meet after it is
turned by k places. Values of neighbouring coordinates lie next to each other, so one look at the ring serves all.

Coordinates are hashed in bands. Texts that share a band are candidates, and the exact similarity of their
whole sets decides. Equal sets count once. Each band value's texts are first compared with two of them only. Where
that leaves some unconnected, tasks compare all texts of the band value and return only links that connect them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessitura.llm.tables import read, saved
from tessitura.llm.text import word_lists
from tessitura.operators.components import connected_components

SHINGLE_WORDS = 5
PERCENT = 85
BAND_ROWS = 9
MISSED = 1e-6  # chance that texts as similar as PERCENT share no band
RING_BITS = 20
SEED = 12
ROWS_AT_ONCE = 1024
PART_SETS = 300  # sets compared with each other at once
COLUMNS_AT_ONCE = 4096


def band_count(percent: int) -> int:
    """The number of bands of which two texts this similar share one at least, but for a chance of ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND_ROWS))


@cache
def _odd(count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@cache
def _ring(coordinates: int) -> np.ndarray:
    """Row p: what a shingle at position p contributes to each coordinate. A view of one permutation, not a copy."""
    order = np.random.default_rng(SEED).permutation(1 << RING_BITS).astype(np.int32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([order, order[:coordinates]]), coordinates)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_set(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the text's distinct shingles; a shorter text is one shingle, one without words none."""
    factors, found, tail = _odd(shingle_words, SEED), [], np.zeros(0, np.uint64)
    for words in word_lists(text):
        hashes = np.concatenate([tail, np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))])
        count = len(hashes) - shingle_words + 1
        if count > 0:
            found.append(np.unique(_mixed(sum(hashes[i:i + count] * factors[i] for i in range(shingle_words)))))
        tail = hashes[max(count, 0):]
    if not found and len(tail):
        found = [_mixed((tail * factors[:len(tail)]).sum(keepdims=True) + np.uint64(len(tail)))]
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """The circulant MinHash signature of a set that isn't empty."""
    ring = _ring(coordinates)
    places = np.unique((shingles * _odd(1, SEED + 1)) >> np.uint64(64 - RING_BITS)).astype(np.int64)
    return np.min([ring[places[i:i + ROWS_AT_ONCE]].min(axis=0) for i in range(0, len(places), ROWS_AT_ONCE)], axis=0)


def _set_id(shingles: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64))


def signed_texts(docs: DataFrame, shingle_words: int, bands: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, the ``node`` that stands for all equal sets, and its ``bands``; both null for an empty set."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, shingle_words) for t in batch["text"]]
            filled = [s for s in sets if len(s)]
            signatures = np.array([signature(s, bands * BAND_ROWS) for s in filled], np.uint64).reshape(-1, bands, BAND_ROWS)
            keys = iter(_mixed((signatures * _odd(BAND_ROWS, SEED + 2)).sum(axis=2) + _odd(bands, SEED + 3)).view(np.int64))
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "n_shingles": [len(s) for s in sets],
                                "node": pd.array([_set_id(s) if len(s) else None for s in sets], "Int64"),
                                "bands": [next(keys) if len(s) else None for s in sets]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        sign, "doc_id long, n_shingles long, node long, bands array<long>")


def _sets(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """``node`` and ``shingles`` of the ``wanted`` sets, each taken from the document ``id``."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, shingle_words) for t in batch["text"]]
            right = [_set_id(s) == node for s, node in zip(sets, batch["node"])]  # an id can have several texts
            yield pd.DataFrame({"node": batch["node"][right], "shingles": [s.view(np.int64) for s, r in zip(sets, right) if r]})

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(wanted, "id")
    return texts.select("node", "text").mapInPandas(build, "node long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole sets are similar enough."""
    a, b = (sets.select(F.col("node").alias(n), F.col("shingles").alias(f"of_{n}")) for n in "ab")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(a, "a").join(b, "b").where(
        100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")


def find_links(docs: DataFrame, nodes: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the same ``nodes`` as all pairs at least ``percent`` similar do."""
    keys = nodes.select("node", "id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n"), F.min_by("node", "id").alias("one"),
                                     F.min_by("node", F.xxhash64("node")).alias("other")).where("n > 1").drop("n")
    buckets = saved(keys.join(shared, "key"), "shared-bands")
    sets = saved(_sets(docs, buckets.select("id", "node").distinct(), shingle_words), "shingle-sets")
    stars = buckets.select(F.col("node").alias("a"), F.explode(F.array("one", "other")).alias("b")).where("a <> b")
    first = saved(_confirmed(stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), sets, percent), "links")

    roots = connected_components(first)
    rooted = buckets.select("key", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    split = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("key")
    apart = saved(rooted.join(split, "key", "left_semi"), "unconnected")
    return first.unionAll(links_within(apart.select("key", "node").join(sets, "node"), percent))


def _links_of_group(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the sets of one group as all its similar pairs do, one at most for each set."""
    member = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    known, column = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(column, kind="stable")
    member, column = member[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, len(known), COLUMNS_AT_ONCE):
        first, last = np.searchsorted(column, [start, start + COLUMNS_AT_ONCE])
        held = np.zeros((len(sets), COLUMNS_AT_ONCE), np.float32)
        held[member[first:last], column[first:last] - start] = 1
        common += held @ held.T
    common = common.astype(np.int64)
    sizes = common.diagonal()
    near = 100 * common >= percent * (sizes[:, None] + sizes - common)
    lowest = np.arange(len(sets))
    while True:  # the first set that each one reaches
        lower = np.where(near, lowest, len(sets)).min(axis=1)
        if (lower == lowest).all():
            return [(int(a), int(b)) for a, b in zip(nodes, nodes[lowest]) if a != b]
        lowest = lower[lower]


def links_within(rows: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between the sets that share a ``key``. ``rows`` has ``key``, ``node`` and ``shingles``.

    The pairs exist only inside a task, which compares a few hundred sets of a key at once. A larger group is
    cut into parts, and each pair of parts is a task's work of its own.
    """
    parts = rows.groupBy("key").agg(F.ceil(F.count("*") / PART_SETS).alias("parts"))
    part = F.pmod(F.xxhash64("node"), "parts")
    dealt = rows.join(parts, "key").withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    dealt = dealt.select("node", "shingles", F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("unit"))
    blocks = max(1, rows.count() // PART_SETS)

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        found = [link for _, unit in block.groupby("unit") if len(unit) > 1
                 for link in _links_of_group(unit["node"].to_numpy(), list(unit["shingles"]), percent)]
        return pd.DataFrame(found, columns=["a", "b"])

    return dealt.groupBy(F.pmod("unit", F.lit(blocks))).applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents whose sets of shingles are at least ``percent`` similar, directly or through others.

    Reads ``doc_id`` and ``text`` only. Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id``, the smallest doc_id of the group, and ``kept``, true for that document alone. A text
    with fewer words than a shingle is one shingle. Null and blank texts have none and are linked with nothing;
    nor are rows without ``doc_id``. Both are kept. Repeated rows of a kept document are all kept. An
    empty table gives an empty result.
    """
    signed = saved(signed_texts(docs, shingle_words, band_count(percent)), "signatures")
    nodes = saved(signed.where("node is not null and doc_id is not null").groupBy("node", "n_shingles", "bands")
                  .agg(F.min("doc_id").alias("id")), "distinct-sets")
    roots = connected_components(find_links(docs, nodes, shingle_words, percent))
    rooted = saved(nodes.select("node", "id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "rooted")
    lowest = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    groups = rooted.join(lowest, "root").select("node", "component_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return signed.select("doc_id", "n_shingles", "node").join(groups, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicates(read(spark, tables_dir, "documents"))
