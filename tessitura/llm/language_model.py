"""Score texts with a word-pair language model whose counts live in a log-frequency Bloom filter.

The counts of word pairs are rounded to half powers of two. A pair with a count of level q is put into the
filter q times, together with the numbers 1 to q, and its level is read back by asking for 1, 2, ... until
the filter says no. The filter has a fixed largest size and goes to every worker, with the most frequent pairs
that fit. Pairs that aren't in it are looked up by a join, so every pair counts in a corpus of any size.

Single words have exact counts. The frequent ones go along with the filter, the others are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessitura.llm.tables import read, saved
from tessitura.llm.text import word_lists

ADDED = 0.1  # to every word's count
SMOOTHING = 30.0  # seen pairs' worth of weight that the single word's probability has in any context
DISCOUNT = 0.75  # taken from every seen pair's count, for the pairs not seen yet
FREQUENT_WORDS = 1 << 20
SEGMENTS, SEGMENT_BITS = 256, 1 << 20  # 32 MB in all
PROBES = 6
BITS_PER_ENTRY = 12  # about one wrong answer in 250
BLOCK_TOKENS = 200_000
COUNTED_TOKENS = 1_000_000  # counted together before they are sent on
ASKED_PAIRS = 1_000_000  # dealt out together
PART_BYTES = 8 << 20  # of text for each part of the pair counts
COMMON_SHARE = 2000  # a word is common if it is at least one in so many

# The end of a text counts as a word, and is also what the first word follows.
END = np.uint64(xxhash.xxh64_intdigest(b""))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def pair_hashes(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mixed(before * np.uint64(0x9E3779B97F4A7C15) + words)


def level_of(counts):
    """Level of a count of at least 1: 1 for 1, 3 for 2, 5 for 4, ... Works on numbers and on columns."""
    if isinstance(counts, Column):
        return (1 + F.floor(2 * F.log2(counts) + 1e-9)).cast("int")
    return 1 + np.floor(2 * np.log2(counts) + 1e-9).astype(int)


def token_blocks(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text number, word hash and hash of the word before for all tokens, in blocks of a few hundred thousand."""
    owners, words, before, size = [], [], [], 0
    for number, text in enumerate(texts):
        last = END
        for part in chain(word_lists(text), [[b""]]):
            hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, part)), ">u8").astype(np.uint64)
            if len(hashes):
                owners.append(np.full(len(hashes), number))
                words.append(hashes)
                before.append(np.concatenate([[last], hashes[:-1]]))
                last, size = hashes[-1], size + len(hashes)
            if size >= BLOCK_TOKENS:
                yield np.concatenate(owners), np.concatenate(words), np.concatenate(before)
                owners, words, before, size = [], [], [], 0
    if size:
        yield np.concatenate(owners), np.concatenate(words), np.concatenate(before)


def least_count(levels):
    """Smallest count of a level, and 0 for level 0. Works on arrays and on columns."""
    if isinstance(levels, Column):
        return F.ceil(F.pow(F.lit(2.0), (levels - 1) / 2) - 1e-9)
    return np.where(levels > 0, np.ceil(2 ** ((levels - 1) / 2) - 1e-9), 0)


def pair_rows(part: np.ndarray, before: np.ndarray, pairs: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    """One row for each part: its first words, how many pairs each begins, and these pairs with their summed counts."""
    order = np.argsort(pairs)
    starts = np.flatnonzero(np.diff(pairs[order], prepend=~pairs[order[:1]]))
    counts, kept = np.add.reduceat(counts[order], starts), order[starts]
    order = np.argsort(before[kept])
    order = order[np.argsort(part[kept][order], kind="stable")]  # much faster than a lexsort of both
    part, before, pairs, counts = part[kept][order], before[kept][order], pairs[kept][order], counts[order]
    first = np.flatnonzero((np.diff(before, prepend=~before[:1]) != 0) | (np.diff(part, prepend=part[:1]) != 0))
    numbers, cuts = np.unique(part, return_index=True)
    words, followers = np.searchsorted(first, cuts[1:]), np.diff(first, append=len(part))
    columns = {"befores": (before[first].view(np.int64), words), "followers": (followers.astype(np.int32), words),
               "pairs": (pairs.view(np.int64), cuts[1:]), "counts": (counts, cuts[1:])}
    return pd.DataFrame({"part": numbers.astype(np.int64)} | {
        name: pd.Series(np.split(values, at), dtype=object) for name, (values, at) in columns.items()})


def common_words(texts: DataFrame, parts: int) -> np.ndarray:
    """Words that begin many pairs, found in a few megabytes of the texts. They only decide how the pairs are dealt out."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, words, _ in token_blocks(batch["text"]):
                found, n = np.unique(words, return_counts=True)
                often = n * COMMON_SHARE >= len(words)
                yield pd.DataFrame({"hash": found[often].view(np.int64)})

    few = texts.select("text").sample(1 / parts, seed=1)
    return np.sort(np.array([r[0] for r in few.mapInPandas(count, "hash long").distinct().collect()], np.int64).view(np.uint64))


def count_pairs(texts: DataFrame, parts: int) -> DataFrame:
    """Counts of all word pairs, in so many parts with one row each; see ``pair_rows``.

    The pairs that a word begins are in one part, but those of very common words are dealt to all parts.
    A word also begins as many pairs as it has occurrences, so this counts the single words too.
    """
    common = common_words(texts, parts) if parts > 1 else np.zeros(0, np.uint64)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, tokens = [], 0
        for block in chain((b for batch in batches for b in token_blocks(batch["text"])), [None]):
            if block:
                held.append(block[1:])
                tokens += len(block[1])
            if held and (block is None or tokens >= COUNTED_TOKENS):
                words, before = map(np.concatenate, zip(*held))
                part = mixed(before + np.where(np.isin(before, common), words, np.uint64(0))) % np.uint64(parts)
                yield pair_rows(part, before, pair_hashes(before, words), np.ones(len(words), np.int64))
                held, tokens = [], 0

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        before, followers, pairs, counts = (np.concatenate(rows[c].to_list()) for c in ("befores", "followers", "pairs", "counts"))
        before = np.repeat(before.view(np.uint64), followers)
        return pair_rows(np.full(len(pairs), rows["part"].iloc[0]), before, pairs.view(np.uint64), counts)

    kind = "part long, befores array<long>, followers array<int>, pairs array<long>, counts array<long>"
    return texts.select("text").mapInPandas(count, kind).groupBy("part").applyInPandas(add_up, kind)


def count_words(table: DataFrame, lowest: int) -> DataFrame:
    """``hash`` and count ``n`` of all words, and what the discounted counts of the pairs that a word begins leave of it: ``spare``.

    The filter rounds counts down, so what it takes from a word's pairs is counted as it will be read.
    """
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for before, followers, counts in zip(batch["befores"], batch["followers"], batch["counts"]):
                starts, levels = np.cumsum(followers) - followers, level_of(counts)
                taken = np.where(levels >= lowest, least_count(levels), counts) - DISCOUNT
                yield pd.DataFrame({"hash": before, "n": np.add.reduceat(counts, starts), "spare": np.add.reduceat(counts - taken, starts)})

    return (table.select("befores", "followers", "counts").mapInPandas(add_up, "hash long, n long, spare double")
            .groupBy("hash").agg(F.sum("n").alias("n"), F.sum("spare").alias("spare")))


def frequent_pairs(table: DataFrame, lowest: int) -> DataFrame:
    """``hash`` and count ``n`` of the pairs that go into the filter."""
    def select(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pairs, counts in zip(batch["pairs"], batch["counts"]):
                wanted = level_of(counts) >= lowest
                yield pd.DataFrame({"hash": pairs[wanted], "n": counts[wanted]})

    return table.select("pairs", "counts").mapInPandas(select, "hash long, n long")


def dealt(hashes: np.ndarray, parts: int, **columns: np.ndarray) -> pd.DataFrame:
    """One row for each part, with the ``keys`` of its pairs and what belongs to them. A part and a key stand for a pair."""
    part = ((hashes >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    numbers, cuts = np.unique(part[order], return_index=True)
    columns["keys"] = hashes.astype(np.uint32).view(np.int32)
    return pd.DataFrame({"part": numbers} | {name: pd.Series(np.split(x[order], cuts[1:])[:len(numbers)], dtype=object) for name, x in columns.items()})


def rare_pairs(table: DataFrame, lowest: int, parts: int) -> DataFrame:
    """The pairs that the filter has no room for, dealt to parts."""
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pairs, counts in zip(batch["pairs"], batch["counts"]):
                wanted = level_of(counts) < lowest
                yield dealt(pairs[wanted].view(np.uint64), parts, counts=counts[wanted])

    return table.select("pairs", "counts").mapInPandas(deal, "part long, keys array<int>, counts array<long>")


def lowest_level(counts: DataFrame, room: int, per_level: bool) -> int:
    """Lowest level from which on all counts fit into ``room`` entries, one per item or one per level of it."""
    lowest, items, used = 99, 0, 0
    for level, n in counts.groupBy(level_of(F.col("n")).alias("level")).count().orderBy(F.desc("level")).collect():
        used += n + (items * (lowest - level) if per_level else 0)
        if used > room:
            break
        lowest, items = level, items + n
    return lowest


def probe_steps(hashes: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """First bit within its segment that stands for a pair at a level, and the distance to the next ones."""
    start = mixed(hashes + np.uint64(level * 0x2127599BF4325C37 % (1 << 64)))
    return start, (start >> np.uint64(40)) | np.uint64(1)


def build_filter(pairs: DataFrame, lowest: int) -> np.ndarray:
    """The filter's segments, each filled by one task with its share of the pairs."""
    def fill(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(SEGMENT_BITS, bool)
        hashes, levels = rows["hash"].to_numpy().view(np.uint64), rows["level"].to_numpy()
        for level in range(1, levels.max() + 1):
            start, step = probe_steps(hashes[levels >= level], level)
            for i in range(PROBES):
                bits[(start + np.uint64(i) * step) % np.uint64(SEGMENT_BITS)] = True
        return pd.DataFrame({"segment": [key[0]], "bits": [np.packbits(bits).tobytes()]})

    levelled = pairs.select("hash", (level_of(F.col("n")) - (lowest - 1)).alias("level")).where("level > 0")
    segments = levelled.groupBy(F.pmod("hash", F.lit(SEGMENTS)).alias("segment")).applyInPandas(fill, "segment long, bits binary")
    out = np.zeros((SEGMENTS, SEGMENT_BITS // 8), np.uint8)
    for segment, bits in saved(segments, "count-filter", tidy=True).toLocalIterator():
        out[segment] = np.frombuffer(bits, np.uint8)
    return out


def read_levels(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Level of each pair in the filter; 0 for a pair that isn't in it."""
    levels, asked, level = np.zeros(len(hashes), int), np.arange(len(hashes)), 0
    flat, last_bit = bits.reshape(-1), np.uint64(SEGMENT_BITS - 1)
    segments = (hashes % np.uint64(SEGMENTS)).astype(np.int64) * (SEGMENT_BITS // 8)
    while len(asked):
        level += 1
        place, step = probe_steps(hashes[asked], level)
        for _ in range(PROBES):  # most pairs are ruled out by the first bits
            at = (place & last_bit).astype(np.int64)
            found = (flat[segments[asked] + (at >> 3)] << (at & 7).astype(np.uint8)) & 128 > 0
            asked, step, place = asked[found], step[found], place[found] + step[found]
        levels[asked] = level
    return levels


@dataclass
class Model:
    """What the workers get: the count filter, and what is known of the frequent words."""
    bits: np.ndarray
    lowest: int  # level of the rarest pairs in the filter
    words: np.ndarray
    counts: np.ndarray
    spare: np.ndarray  # what the discounted counts of the pairs that a word begins leave of its count
    total: float  # what a word's count, with what is added to it, is divided by

    def word_counts(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact counts of frequent words and what their pairs leave of them, 0 for all others."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes))
        distinct, token = np.unique(hashes, return_inverse=True)
        place = np.minimum(np.searchsorted(self.words, distinct), len(self.words) - 1)
        known = self.words[place] == distinct
        return np.where(known, self.counts[place], 0)[token], np.where(known, self.spare[place], 0.0)[token]

    def pair_levels(self, hashes: np.ndarray) -> np.ndarray:
        """Level of each token's pair in the filter. Frequent pairs take the most questions, so each distinct pair is read once."""
        distinct, token = np.unique(hashes, return_inverse=True)
        return read_levels(self.bits, distinct)[token]

    def prior(self, count, spare):
        """What a word has in a context beside the pair's own count. Works on arrays and on columns.

        ``spare`` is what the context's pairs leave, so that the chances of all next words add up to 1.
        """
        return (SMOOTHING + spare) * (count + ADDED) / self.total

    def score(self, texts: pd.Series) -> Iterator[tuple[pd.DataFrame, tuple[np.ndarray, np.ndarray, np.ndarray]]]:
        """Sums over each text's tokens as far as the model knows them, and what has to be looked up for the others.

        Comes in blocks of tokens, so a text can come several times; ``text`` is its number. The second result has the
        text, pair and prior of the tokens whose pair isn't in the filter. The lists in the first belong to tokens of
        which the word or the one before is rare: its hash, and a count of 0. Where the count is known the pair's hash
        stands for the word's, so that no frequent word gathers in one task of the join.
        """
        for owner, words, before in token_blocks(texts):
            (count, left), hashes = self.word_counts(words), pair_hashes(before, words)
            context, spare = np.concatenate([[0], count[:-1]]), np.concatenate([[0.0], left[:-1]])
            first = np.flatnonzero(np.concatenate([[True], before[1:] != words[:-1]]))  # words that don't follow the last one
            context[first], spare[first] = self.word_counts(before[first])
            known, both = count > 0, (count > 0) & (context > 0)
            levels = self.pair_levels(hashes)
            pairs = least_count(np.where(levels > 0, levels + self.lowest - 1, 0))
            asked = np.flatnonzero(both)
            prior = self.prior(count[asked], spare[asked])
            # A pair never counts as more than either of its words does.
            seen = np.minimum(pairs, np.minimum(count, context))[asked]
            settled = (seen > 0) | (self.lowest <= 1)  # a filter with room for all pairs lacks only those never seen
            chances = np.where(settled, np.log10(np.where(seen > 0, seen - DISCOUNT, 0) + prior), 0) - np.log10(context[asked] + SMOOTHING)
            numbers = np.arange(owner[0], owner[-1] + 1)
            place = owner - owner[0]
            out = {"text": numbers, "n_tokens": np.bincount(place), "n_known": np.bincount(place, known).astype(int),
                   "logs": np.bincount(place, np.where(known, np.log10(count + ADDED), 0)),
                   "chances": np.bincount(place[asked], chances, len(numbers))}
            at = np.flatnonzero(~both)
            rare = (hashes[at].view(np.int64), pairs[at].astype(int), np.where(known, hashes, words)[at].view(np.int64), count[at],
                    np.where(context > 0, hashes, before)[at].view(np.int64), context[at], spare[at])
            ends = np.searchsorted(owner[at], numbers[1:])
            out |= {name: pd.Series(np.split(column, ends), dtype=object) for name, column in zip(RARE, rare)}
            at = asked[~settled]
            yield pd.DataFrame(out), (owner[at], hashes[at], prior[~settled])


RARE = {"pairs": "long", "seen": "long", "words": "long", "counts": "long", "befores": "long", "contexts": "long", "spares": "double"}
SUMS = {"row": "long", "n_tokens": "long", "n_known": "long", "logs": "double", "chances": "double"}
ADDED_UP = ", ".join(f"{k} {v}" for k, v in SUMS.items())
FOUND = ", ".join(["doc_id string", ADDED_UP, *(f"{k} array<{v}>" for k, v in RARE.items())])
ASKED = "part long, rows array<long>, keys array<int>, priors array<float>"


def filled(frame: pd.DataFrame, kind: str) -> pd.DataFrame:
    """The columns of a schema; sums that the frame lacks are 0, and lists empty (many null lists in a row are slow to pass on)."""
    lacking = [x.split() for x in kind.split(", ") if x.split()[0] not in frame]
    return frame.assign(**{name: 0 if name in SUMS else pd.Series([()] * len(frame), frame.index, dtype=object) if of.startswith("array") else None for name, of in lacking})


def summed(rows: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
    found, place = np.unique(rows, return_inverse=True)
    return pd.DataFrame({"row": found} | {k: np.bincount(place, v, len(found)).astype(float if SUMS[k] == "double" else int) for k, v in columns.items()})


def look_up(asked: DataFrame, pairs: DataFrame, kind: str) -> DataFrame:
    """Sums for each ``row``, with what the pairs add that were asked for. A row can come several times.

    ``kind`` has the columns that ``asked`` has beside those of ``ASKED``.
    """
    def answer(asked: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        settled = asked["keys"].map(len) == 0
        out = [asked[settled].drop(columns=["part", "rows", "keys", "priors"])]
        if not settled.all():
            rows, keys, priors = (np.concatenate(asked.loc[~settled, c].to_list()) for c in ("rows", "keys", "priors"))
            n = np.zeros(len(keys))
            if len(pairs) and pairs["keys"].map(len).any():
                known, counts = (np.concatenate(pairs[c].to_list()) for c in ("keys", "counts"))
                order = np.argsort(known)
                place = order[np.minimum(np.searchsorted(known, keys, sorter=order), len(known) - 1)]
                n = np.where(known[place] == keys, counts[place] - DISCOUNT, 0)
            out.append(filled(summed(rows, chances=np.log10(n + priors)), kind))
        return pd.concat([x for x in out if len(x)]) if any(map(len, out)) else out[0]

    return asked.groupBy("part").cogroup(pairs.groupBy("part")).applyInPandas(answer, kind)


def rare_tokens(found: DataFrame, words: DataFrame, model: Model, parts: int) -> DataFrame:
    """What the tokens with a rare word add to each ``row``, and the pairs that have to be looked up for them."""
    count, context = (F.coalesce(F.when(F.col(known) > 0, F.col(known)), F.col(n), F.lit(0)) for known, n in (("counts", "n"), ("contexts", "m")))
    spare = F.when(F.col("contexts") > 0, F.col("spares")).otherwise(F.coalesce("spare", F.lit(0.0)))
    tokens = (found.select("row", F.inline(F.arrays_zip(*RARE)))
              .join(words.select(F.col("hash").alias("words"), "n"), "words", "left")
              .join(words.select(F.col("hash").alias("befores"), F.col("n").alias("m"), "spare"), "befores", "left")
              .select("row", "pairs", "seen", count.alias("count"), context.alias("context"), model.prior(count, spare).alias("prior"),
                      (F.col("counts") == 0).alias("unsure")))
    lowest, kind = model.lowest, f"{ASKED}, {ADDED_UP}"

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            row, pairs, seen, count, context, prior, unsure = (batch[c].to_numpy() for c in batch)
            most = np.minimum(count, context)
            seen = np.minimum(seen, most)
            settled = (seen > 0) | (most == 0) | (lowest <= 1)
            chances = np.where(settled, np.log10(np.where(seen > 0, seen - DISCOUNT, 0) + prior), 0) - np.log10(context + SMOOTHING)
            sums = summed(row, n_known=unsure & (count > 0), logs=np.where(unsure, np.log10(count + ADDED), 0), chances=chances)
            yield filled(sums.assign(part=sums["row"] % parts), kind)
            yield filled(dealt(pairs[~settled].view(np.uint64), parts, rows=row[~settled], priors=prior[~settled].astype(np.float32)), kind)

    return tokens.mapInPandas(ask, kind)


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score the texts of ``docs`` with a model of the texts of ``training``.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` from single
    words alone, and ``score`` of the model, both as log10 probabilities. Words are compared without regard to
    A-Z case. Each text ends with one more token, so null and empty texts have one. Repeated rows are each
    scored; without any training text all words are equally unlikely.
    """
    parts = 1 + docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] // PART_BYTES
    table = saved(count_pairs(training, parts), "pair-counts", tidy=True)
    lowest = lowest_level(table.select(F.explode("counts").alias("n")), SEGMENTS * SEGMENT_BITS // BITS_PER_ENTRY, per_level=True)
    words = saved(count_words(table, lowest), "word-counts", tidy=True)
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total = tokens + ADDED * (distinct + 1)
    frequent = level_of(F.col("n")) >= lowest_level(words, FREQUENT_WORDS, per_level=False)
    known = words.where(frequent).toArrow()  # at most FREQUENT_WORDS rows
    hashes = known["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    model = Model(build_filter(frequent_pairs(table, lowest), lowest), lowest, hashes[order], known["n"].to_numpy()[order],
                  known["spare"].to_numpy()[order], total)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    kind = f"{ASKED}, {FOUND}"

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def deal() -> pd.DataFrame:
            rows, pairs, priors = map(np.concatenate, zip(*held))
            return filled(dealt(pairs, parts, rows=rows, priors=priors.astype(np.float32)), kind)

        held, size = [], 0
        for batch in batches:
            ids, rows = batch["doc_id"].to_numpy(), batch["row"].to_numpy()
            for found, (owner, pairs, priors) in sent.value.score(batch["text"]):
                text = found.pop("text")
                yield filled(found.assign(doc_id=ids[text], row=rows[text], part=rows[text] % parts), kind)
                held.append((rows[owner], pairs, priors))
                size += len(pairs)
                if size >= ASKED_PAIRS:
                    yield deal()
                    held, size = [], 0
        if size:
            yield deal()

    pairs = rare_pairs(table, lowest, parts)
    asked = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.monotonically_increasing_id().alias("row"), "text").mapInPandas(score, kind)
    found = saved(look_up(asked, pairs, FOUND), "scores", tidy=True)
    rare = look_up(rare_tokens(found, words.where(~frequent), model, parts), pairs, ADDED_UP)
    columns = ["doc_id", *SUMS]
    full = found.select(columns).unionByName(rare, allowMissingColumns=True).groupBy("row").agg(
        F.max("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), *(F.sum(c).alias(c) for c in SUMS if c != "row"))
    return full.select(
        "doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * float(np.log10(total))).alias("base_score"), F.col("chances").alias("score"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model that a tenth of the ids had no part in."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    docs = read(spark, tables_dir, "documents")
    return score_texts(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
