"""Benchmark passages in training texts, found by spaced seeds and verified word by word.

A spaced seed compares the words at some positions of a short window and ignores the others, so a
copy with a few words replaced still has windows that match exactly. The three masks below hit every
passage of 10 to 20 words of which at most a fifth is replaced, wherever the replacements are.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessitura.llm.tables import read
from tessitura.llm.text import word_lists

# Positions that a mask compares, counted from the start of its window.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 1, 3, 6, 7))
MIN_WORDS = 5
PUNCTUATION = string.punctuation.encode()
# An overlap is a window of this many words (or a whole shorter item) with at least this share equal.
WINDOW_WORDS = 20
SIMILARITY = 0.8
# Longer items are cut into passages of this many words, each overlapping the next one by a window.
PASSAGE_WORDS = 1_000
# Words of benchmark passages that are sent to the workers together; a larger benchmark takes more rounds.
BLOCK_WORDS = 1_000_000

FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F],
                   np.uint64)
FOUND = "array<struct<item_id:long, passage:int, start:int, words:int, similarity:double>>"


def plain_words(text: str | None) -> Iterator[list[bytes]]:
    """Words in lower case without ASCII punctuation, so that markup between them doesn't hide a copy."""
    return word_lists((text or "").lower(), drop=PUNCTUATION)


def seed_hashes(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """Hash of the masked words for every window that lies within the word numbers ``words``."""
    count = max(0, len(words) - mask[-1])
    total = np.zeros(count, np.uint64)
    for offset, factor in zip(mask, FACTORS):
        total += words[offset:offset + count].astype(np.uint64) * factor
    return total ^ (total >> np.uint64(29))


class Passages:
    """Benchmark passages indexed by their seeds. Word number 0 stands for any word they don't have."""

    def __init__(self, rows: list[tuple[int | None, int, list[bytes]]]):
        self.ids = [(item, number) for item, number, _ in rows]
        self.numbers: dict[bytes, int] = {}
        coded = [[self.numbers.setdefault(w, len(self.numbers) + 1) for w in words] for _, _, words in rows]
        self.passages = [np.array(c, np.int32) for c in coded]
        self.seeds = []
        for mask in MASKS:
            hashes = [seed_hashes(p, mask) for p in self.passages]
            every = np.concatenate([np.zeros(0, np.uint64), *hashes])
            owner = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
            place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(h)) for h in hashes)])
            order = np.argsort(every, kind="stable")
            seen = np.zeros(1 << 20, bool)
            seen[every >> np.uint64(44)] = True
            self.seeds.append((mask, every[order], owner[order], place[order], seen))

    def search(self, text: str | None) -> list[tuple[int, int, int, int, float]]:
        """Overlaps of a text: item, passage, first word in the text, words covered, best share of equal words."""
        number = self.numbers.get
        words = np.array(list(chain.from_iterable([number(w, 0) for w in part] for part in plain_words(text))), np.int32)
        aligned = set()  # passage, and where its first word would stand in the text
        for mask, hashes, owner, place, seen in self.seeds:
            found = seed_hashes(words, mask)
            at = np.flatnonzero(seen[found >> np.uint64(44)])
            low, high = (np.searchsorted(hashes, found[at], side) for side in ("left", "right"))
            for start, a, b in zip(at[high > low], low[high > low], high[high > low]):
                aligned.update(zip(owner[a:b].tolist(), (start - place[a:b]).tolist()))
        best: dict[int, tuple] = {}
        for passage, shift in sorted(aligned):
            overlap = self.verify(words, self.passages[passage], shift)
            if overlap and (passage not in best or overlap[1:] > best[passage][1:]):
                best[passage] = overlap
        return [(*self.ids[p], *overlap) for p, overlap in best.items()]

    @staticmethod
    def verify(words: np.ndarray, passage: np.ndarray, shift: int) -> tuple[int, int, float] | None:
        first, end = max(0, -shift), min(len(passage), len(words) - shift)
        window = min(WINDOW_WORDS, len(passage))
        same = np.zeros(len(passage), bool)  # what lies beyond the text's ends isn't equal
        same[first:end] = words[first + shift:end + shift] == passage[first:end]
        equal = np.concatenate([[0], np.cumsum(same)])
        shares = (equal[window:] - equal[:-window]) / window
        good = np.flatnonzero(shares >= SIMILARITY)
        if not len(good):
            return None
        start, stop = max(first, good[0]), min(end, good[-1] + window)
        return int(start + shift), int(stop - start), float(shares.max())


def cut_passages(benchmark: DataFrame) -> DataFrame:
    """``item_id``, ``passage``, ``text`` and ``words`` of all passages of at least five words."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = defaultdict(list)
            for item, text in zip(batch["item_id"], batch["text"]):
                words = [w.decode("utf-8", "surrogatepass") for part in plain_words(text) for w in part]
                for number, start in enumerate(range(0, max(1, len(words) - WINDOW_WORDS), PASSAGE_WORDS)):
                    part = words[start:start + PASSAGE_WORDS + WINDOW_WORDS]
                    for name, value in zip(("item_id", "passage", "text", "words"), (item, number, " ".join(part), len(part))):
                        out[name].append(value)
            yield pd.DataFrame(out)

    # As strings, since pandas would round large numbers beside a null.
    return (benchmark.select(F.col("item_id").cast("long").cast("string"), "text").where("text is not null")
            .mapInPandas(cut, "item_id string, passage int, text string, words int")
            .withColumn("item_id", F.col("item_id").cast("long")).where(F.col("words") >= MIN_WORDS).distinct())


def overlap_columns(benchmark: DataFrame, text: str) -> list:
    """Columns that list the overlaps of a text column with the benchmark, one for each block of passages."""
    passages = cut_passages(benchmark)
    blocks = math.ceil((passages.agg(F.sum("words")).first()[0] or 0) / BLOCK_WORDS)
    columns = []
    for block in range(blocks):
        rows = passages.where(F.pmod(F.xxhash64("item_id", "passage"), F.lit(blocks)) == block).collect()
        columns.append(overlap_column(benchmark.sparkSession, Passages(
            [(r.item_id, r.passage, r.text.encode("utf-8", "surrogatepass").split()) for r in sorted(rows, key=lambda r: (r.item_id is None, r.item_id or 0, r.passage, r.text))]), text))
    return columns


def overlap_column(spark: SparkSession, passages: Passages, text: str):
    """Column that lists the overlaps of a text column with some passages, which are sent to every executor."""
    index = spark.sparkContext.broadcast(passages)

    @F.pandas_udf(FOUND)
    def search(texts: pd.Series) -> pd.Series:
        names = ("item_id", "passage", "start", "words", "similarity")
        return pd.Series([[dict(zip(names, f)) for f in index.value.search(t)] for t in texts], dtype=object)
    return search(text)


def overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark passage that it holds, with at most a fifth of the words replaced.

    Reads ``doc_id`` and ``text``, and ``item_id`` and ``text`` of the benchmark. Words are compared
    without regard to case and punctuation. ``start`` is the overlap's first word in the document, counted
    from 0 over the words that are more than punctuation, and ``words`` its length. Null and empty texts overlap nothing, benchmark items of fewer than five
    words are left out, those without an ``item_id`` are reported with a null one, and repeated rows of a document are reported once each.
    """
    columns = overlap_columns(benchmark, "text")
    found = F.concat(*columns) if columns else F.lit(None).cast(FOUND)
    return docs.select("doc_id", F.explode(found).alias("found")).select("doc_id", "found.*")


def without_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns kept, that hold no benchmark passage."""
    for column in overlap_columns(benchmark, "text"):
        docs = docs.where(F.size(column) == 0)
    return docs


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark passages."""
    return overlaps(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
