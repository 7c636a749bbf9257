"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Fingerprints within ``max_bits`` of each other are found by the general pigeonhole principle: the 64
bits are dealt into parts, and part i gets its own threshold t_i, the thresholds adding up to
``max_bits`` - parts + 1. Two fingerprints within ``max_bits`` then agree up to t_i bits in at least
one part i (a threshold of -1 leaves a part out). Which parts and thresholds are cheapest follows
from the bit statistics of all fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessitura.llm.tables import read, saved
from tessitura.llm.text import word_lists
from tessitura.operators.components import connected_components

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Buckets with more fingerprints than this aren't compared pair by pair but through shared neighbours.
BUCKET_ROWS = 200


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit number; a text without words gives 0.

    Bit b is set if it is set in over half of the hashes of the text's shingles, repeats included.
    A text shorter than a shingle counts as one shingle.
    """
    ones, count, tail = np.zeros(BITS, np.int64), 0, []
    for words in word_lists(text):
        words = tail + words
        shingles = zip(*(words[i:] for i in range(shingle_words)))
        hashes = b"".join([xxhash.xxh64_digest(b" ".join(s), HASH_SEED) for s in shingles])
        ones += _ones(hashes)
        count += len(hashes) // 8
        tail = words[-(shingle_words - 1):] if shingle_words > 1 else []
    if not count and tail:
        ones, count = _ones(xxhash.xxh64_digest(b" ".join(tail), HASH_SEED)), 1
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def _ones(hashes: bytes) -> np.ndarray:
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    return bits.sum(axis=0, dtype=np.int64)


def fingerprints(text: str, shingle_words: int = SHINGLE_WORDS):
    """Column of the fingerprints of a text column."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")
    return hashed(text)


def bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many of them have bits i and j both set, for all i and j."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, rows = np.zeros((BITS, BITS), np.int64), 0
        for batch in batches:
            bits = np.unpackbits(batch["fp"].to_numpy().astype(">i8").view(np.uint8).reshape(-1, 8), axis=1)
            total += (bits.T.astype(np.float32) @ bits.astype(np.float32)).astype(np.int64)
            rows += len(batch)
        yield pd.DataFrame({"cell": range(-1, BITS * BITS), "n": [rows, *total.ravel()]})

    sums = dict(prints.mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n")).collect())
    return sums.get(-1, 0), np.array([sums.get(c, 0) for c in range(BITS * BITS)], float).reshape(BITS, BITS)


def correlated_parts(rows: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into parts of nearly equal size, bits that go together into the same part."""
    share = both.diagonal() / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    alike = np.abs((both / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread))
    free, out = list(range(BITS)), []
    for k in range(parts):
        part = [max(free, key=lambda b: alike[b, free].sum())]
        free.remove(part[0])
        while len(part) < (BITS + k) // parts:
            part.append(max(free, key=lambda b: alike[b, part].sum()))
            free.remove(part[-1])
        out.append(part)
    return out


def plan_probes(rows: int, both: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[list[int], int]]:
    """Parts and their thresholds with the fewest expected probes and candidates.

    The candidates of a part are estimated from how often two fingerprints differ in each of its
    bits. Dynamic programming over the parts finds the cheapest thresholds for each number of parts.
    """
    share = both.diagonal() / max(rows, 1)
    differ = 2 * share * (1 - share)
    best: tuple[float, list] = (np.inf, [])
    for parts in range(1, max_bits + 3):
        dealt = correlated_parts(rows, both, parts)
        sums = {0: (0.0, [])}  # sum of (threshold + 1) so far -> cheapest cost and thresholds
        for part in dealt:
            chance = np.array([1.0])  # of differing in 0, 1, ... of the part's bits
            for b in part:
                chance = np.convolve(chance, [1 - differ[b], differ[b]])
            longer: dict[int, tuple[float, list]] = {}
            for used, (cost, chosen) in sums.items():
                for t in range(-1, max_bits - used + 1):
                    probes = sum(comb(len(part), i) for i in range(t + 1))
                    price = cost + rows * probes + rows * rows / 2 * chance[:t + 1].sum()
                    if price < longer.get(used + t + 1, (np.inf,))[0]:
                        longer[used + t + 1] = (price, [*chosen, t])
            sums = longer
        if sums[max_bits + 1][0] < best[0]:
            best = sums[max_bits + 1][0], list(zip(dealt, sums[max_bits + 1][1]))
    return [(part, t) for part, t in best[1] if t >= 0]


def _signed(bits: tuple[int, ...] | list[int]) -> int:
    """The 64-bit number with these bits set, bit 0 being the highest."""
    value = sum(1 << (BITS - 1 - b) for b in bits)
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def find_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that join the same fingerprints as all pairs within ``max_bits`` do.

    ``prints`` has distinct fingerprints in ``fp``. Each one is stored under its value of every part
    and looked up under all values within the part's threshold; candidates are verified on all bits.
    A crowded bucket would need a comparison of every pair in it. The fingerprints that look there are
    instead linked through the values next to them (see ``neighbour_links``), however many they are.
    """
    plan = plan_probes(*bit_counts(prints), max_bits)

    def keyed(masks: list[tuple[int, int, int]], name: str) -> DataFrame:
        keys = F.transform(F.array(*[F.struct(F.lit(i).alias("part"), F.lit(part).alias("mask"), F.lit(flip).alias("flip"))
                                     for i, part, flip in masks]),
                           lambda m: F.struct(m.part.alias("part"), F.col("fp").bitwiseAND(m.mask)
                                              .bitwiseXOR(m.flip).alias("key")))
        return prints.select(F.col("fp").alias(name), F.explode(keys).alias("at")).select("at.*", name)

    stored = keyed([(i, _signed(part), 0) for i, (part, _) in enumerate(plan)], "a")
    probes = keyed([(i, _signed(part), _signed(flip)) for i, (part, t) in enumerate(plan)
                    for k in range(t + 1) for flip in combinations(part, k)], "b")
    crowded = saved(stored.groupBy("part", "key").agg(F.count("*").alias("n"))
                    .where(F.col("n") > BUCKET_ROWS).drop("n"), "crowded-buckets")
    pairs = (stored.join(crowded, ["part", "key"], "left_anti").join(probes, ["part", "key"])
             .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)))
    rest = probes.join(crowded, ["part", "key"], "left_semi").select(F.col("b").alias("fp")).distinct()
    return pairs.select("a", "b").unionAll(neighbour_links(rest, max_bits))


def neighbour_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links within ``max_bits`` found through shared neighbours, one row per fingerprint and neighbour.

    Two fingerprints differ in at most ``max_bits`` bits exactly if some value lies within half of them,
    rounded down, of one and within half of them, rounded up, of the other. Each fingerprint names all values
    within the larger distance, and those that name the same value are linked to the smallest one within
    the lesser distance, if there is any.
    """
    flips = [_signed(f) for k in range((max_bits + 1) // 2 + 1) for f in combinations(range(BITS), k)]
    closest = F.array_min(F.filter("fps", lambda f: F.bit_count(f.bitwiseXOR(F.col("near"))) <= max_bits // 2))
    named = prints.select("fp", F.explode(F.transform(F.array(*map(F.lit, flips)),
                                                      lambda m: F.col("fp").bitwiseXOR(m))).alias("near"))
    # At most as many distinct fingerprints as there are flips can name one value.
    return (named.groupBy("near").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
            .select(closest.alias("a"), F.explode("fps").alias("b")).where("a <> b"))


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Reads ``doc_id`` and ``text`` only. Returns one row per input row with ``doc_id``, ``fp`` and
    ``component_id``, the smallest doc_id of the group, and ``first``, which tells whether the row is the
    group's first document. Null, empty and blank texts have fingerprint 0 and are linked like any other.
    Rows without doc_id are grouped too, but come first only in a group without any doc_id. Repeated rows
    are all first or none. An empty table gives an empty result.
    """
    hashed = saved(docs.select("doc_id", _row_key().alias("key"), fingerprints("text", shingle_words).alias("fp")), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), F.col("doc_id").alias("id"), F.col("key").alias("key"))
    prints = saved(hashed.groupBy("fp").agg(F.min(order).alias("lowest")), "distinct-fingerprints")
    roots = connected_components(find_links(prints.select("fp"), max_bits))
    rooted = prints.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    lowest = rooted.groupBy("root").agg(F.min("lowest").alias("chosen"))
    return hashed.join(rooted.join(lowest, "root").select("fp", "chosen"), "fp").select(
        "doc_id", "fp", F.col("chosen.id").alias("component_id"), "key", (order == F.col("chosen")).alias("first"))


def without_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The first document of each near-duplicate group, all columns kept; see ``near_duplicates``."""
    first = near_duplicates(docs, shingle_words, max_bits).where("first").select(F.col("key").alias("_key")).distinct()
    # Both steps need the rows of a key in one task. A merge join on the key alone leaves them there for the
    # second step, so the texts move only once.
    kept = docs.withColumn("_key", _row_key()).join(first.hint("merge"), "_key", "left_semi")
    return kept.dropDuplicates(["_key", "doc_id"]).select(*docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, and the near-duplicate group it belongs to."""
    return near_duplicates(read(spark, tables_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
