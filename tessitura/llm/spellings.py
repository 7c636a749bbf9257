"""Group spelling variants: rare words one edit away from a much more frequent one.

Two words within one edit share their first or their last half. So every word goes to a unit for each half,
and units are gathered into blocks. In a block, the words are the bits of 64-bit words, and there is one such
bitset for each position and letter: the words with that letter there. Reading a word letter by letter
narrows down four sets at once: words without an error so far, and words with one replaced, missing or extra
letter, for which the position is shifted by one. All words of a block that have the same length are read together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessitura.llm.tables import read, saved

MIN_LENGTH = 7
MIN_COUNT = 2
TIMES = 10  # a word's form is at least this many times as frequent
NOISE = 31  # one word in so many loses a letter
BLOCK_WORDS = 4096
UNIT_WORDS = 2048  # larger units are split, and their parts compared with each other
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_slips(word: Column, doc: Column) -> Column:
    """``word`` with one letter left out if a checksum of document and word says so: the same slips on every run."""
    chance = F.crc32(F.concat(doc.cast("string"), F.lit(":"), word).cast("binary"))
    at = (chance % F.char_length(word)).cast("int")
    return F.when(chance % NOISE == 0, F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.char_length(word)))).otherwise(word)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and its number ``n`` of occurrences, for words of seven letters or more that occur twice or more.

    A word is a run of the letters A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased. Null texts have none.
    """
    runs = F.regexp_extract_all("text", F.lit(f"([A-Za-zÀ-ÿ]{{{MIN_LENGTH},}})"), F.lit(1))
    words = docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))
    slipped = words.select(F.coalesce(with_slips(F.col("word"), F.col("doc_id")), "word").alias("word"))
    return (slipped.where(F.char_length("word") >= MIN_LENGTH).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= MIN_COUNT))


def half_units(words: DataFrame) -> DataFrame:
    """Every word once for each unit in which it can meet words within one edit of it.

    A unit holds words of ``short`` or ``short`` + 1 letters that share their first or last ``short`` // 2
    letters. Of two words within one edit, the part before the edit or the part after it is that long.
    """
    size = F.char_length("word")
    halves = F.explode(F.array(*[F.struct(F.lit(last).alias("last"), (size - less).alias("short")) for last in (False, True) for less in (0, 1)]))
    half = F.when(F.col("half.last"), F.right("word", F.expr("half.short div 2"))).otherwise(F.left("word", F.expr("half.short div 2")))
    return words.select("word", "n", halves.alias("half")).where(F.col("half.short") >= MIN_LENGTH).select(
        "word", "n", "half.short", "half.last", F.xxhash64("half.last", "half.short", half).alias("unit"))


def blocks(words: DataFrame) -> DataFrame:
    """The units dealt into blocks of bounded size. ``asks`` and ``answers`` tell which side of a comparison a row is on.

    A large unit is cut into parts, and each pair of parts becomes a unit of its own.
    """
    rows = half_units(words)
    sizes = rows.groupBy("unit").agg(F.count("*").alias("size")).where("size > 1")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    parts = F.ceil(F.col("size") / UNIT_WORDS)
    split = rows.join(sizes, "unit").withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("word"), "parts"))
    whole = split.where("parts = 1").select("word", "n", "short", "last", "unit", F.lit(True).alias("asks"), F.lit(True).alias("answers"))
    cut = split.where("parts > 1").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    both = F.explode(F.array(F.struct(F.lit(True).alias("asks"), F.xxhash64("unit", "part", "other").alias("unit")),
                             F.struct(F.lit(False).alias("asks"), F.xxhash64("unit", "other", "part").alias("unit"))))
    pairs = cut.select("word", "n", "short", "last", both.alias("side")).select(
        "word", "n", "short", "last", "side.unit", "side.asks", (~F.col("side.asks")).alias("answers"))
    return whole.unionAll(pairs).withColumn("block", F.pmod("unit", F.lit(max(1, total // BLOCK_WORDS))))


def _bitsets(codes: np.ndarray, kinds: int) -> np.ndarray:
    """For each code below ``kinds``, the rows that have it as bits of 64-bit words; then an empty set. Negative codes are in none."""
    held = np.zeros((kinds + 1, -(-len(codes) // 64) * 64), bool)
    rows = np.flatnonzero(codes >= 0)
    held[codes[rows], rows] = True
    return np.packbits(held, axis=1, bitorder="little").view(np.uint64)


def near_in_block(block: pd.DataFrame) -> pd.DataFrame:
    """For each asking word, how many answering words are one edit away in its unit, and the most frequent of them."""
    block = block.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)  # the first bit set is the best word
    words, short = block["word"].to_list(), block["short"].to_numpy()
    answers, sizes = block["answers"].to_numpy(), np.array([len(w) for w in words])
    known_units, units = np.unique(block["unit"], return_inverse=True)
    # Words that share both halves are compared in the unit of the first half only.
    known_fronts, fronts = np.unique([w[:m // 2] if last else "" for w, m, last in zip(words, short, block["last"])], return_inverse=True)
    last = block["last"].to_numpy()
    in_unit = _bitsets(np.where(answers, units, -1), len(known_units))
    same_front = _bitsets(np.where(answers & last, fronts, -1), len(known_fronts))
    is_short = _bitsets(np.where(answers & (sizes == short), 0, -1), 1)[0]
    is_long = _bitsets(np.where(answers & (sizes == short + 1), 0, -1), 1)[0]
    letters = {}

    def holding(at: int) -> tuple[np.ndarray, np.ndarray]:
        """Letters that the words have at a position, in order, and the bitset of each; one more, empty, for other letters."""
        if at not in letters:
            codes = np.array([ord(w[at]) if 0 <= at < len(w) else -1 for w in words])
            known = np.unique(codes[codes >= 0])
            letters[at] = known, _bitsets(np.where(answers & (codes >= 0), np.searchsorted(known, codes), -1), len(known))
        return letters[at]

    def having(at: int, wanted: np.ndarray) -> np.ndarray:
        known, sets = holding(at)
        if not len(known):
            return np.zeros((len(wanted), len(is_short)), np.uint64)
        place = np.searchsorted(known, wanted).clip(max=len(known) - 1)
        return sets[np.where(known[place] == wanted, place, len(known))]

    found = []
    asking = block["asks"].to_numpy()
    for size in np.unique(sizes[asking]):
        rows = np.flatnonzero(asking & (sizes == size))
        read_ = np.array([[ord(c) for c in words[r]] for r in rows])
        equal = in_unit[units[rows]].copy()
        equal[last[rows]] &= ~same_front[fronts[rows[last[rows]]]]
        replaced, shorter, longer = np.zeros_like(equal), np.zeros_like(equal), equal
        for i in range(size):
            here = having(i, read_[:, i])
            replaced = (replaced & here) | (equal & ~here)
            shorter = (shorter & having(i - 1, read_[:, i])) | equal
            equal = equal & here
            longer = (longer & having(i + 1, read_[:, i])) | equal
        is_small = (short[rows] == size)[:, None]
        near = np.where(is_small, (replaced & is_short) | (longer & is_long), shorter & is_short)
        count = np.bitwise_count(near).sum(axis=1, dtype=np.int64)
        hit = np.flatnonzero(count)
        at = (near[hit] != 0).argmax(axis=1)
        low = near[hit, at]
        best = at * 64 + np.bitwise_count((low & (~low + np.uint64(1))) - np.uint64(1))
        found += [(words[rows[h]], c, int(block["n"].iat[b]), words[b]) for h, c, b in zip(hit, count[hit].tolist(), best.tolist())]
    return pd.DataFrame(found, columns=["word", "n_near", "near_n", "near"])


def spelling_forms(words: DataFrame) -> DataFrame:
    """Each ``word`` with the more frequent spelling it is a variant of.

    ``words`` has distinct words of seven letters or more and their counts ``n``. Two words are near if
    they differ by exactly one inserted, deleted or replaced letter; ``n_near`` counts these. ``form``
    is the most frequent near word, of equally frequent ones the first in code-point order, if it is at least ten
    times as frequent as the word, else null; ``form_n`` is its count. ``root`` is where the forms end,
    followed from the word. An empty table gives an empty result.
    """
    words = saved(words.select("word", "n"), "words")
    near = (blocks(words).groupBy("block").applyInPandas(lambda b: near_in_block(b), "word string, n_near long, near_n long, near string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    is_form = -F.col("best.less") >= TIMES * F.col("n")
    forms = saved(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "forms")
    # Each turn doubles the number of steps followed. Counts grow tenfold with every step, so few turns are needed.
    ends = saved(forms.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = saved(ends.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        ends = followed.drop("moved")
        if followed.where("moved").isEmpty():
            break
    return forms.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of all documents with their usual spelling. Some letters are left out on purpose, so that there are slips to find."""
    return spelling_forms(word_counts(read(spark, tables_dir, "documents")))
