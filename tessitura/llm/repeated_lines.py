"""Remove passages that repeat across documents, keeping the earliest occurrence.

A text is cut into short lines of about nine words, whatever line breaks it has. The words themselves say
where: a line ends at the word whose hash is the smallest of those around it. So a passage is cut alike
wherever it stands, also inside a longer line. Lines are compared by a 128-bit digest of their words; spacing
and case don't matter. Neighbouring repeated lines make a run, which is then extended word by word at both ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessitura.llm.tables import read, saved

MIN_WORDS = 50
AROUND = 4  # words on each side that decide where a line ends
LONGEST = 64  # words of a line at most
# A run grows by less than a line at each end. Shorter ones can hardly become a passage, and most are chance.
MIN_RUN = 15
BESIDE = 400  # characters beside a run in which it can grow
WORD = re.compile(r"\S+")
LINE = "doc_id long, line int, start long, stop long, words int, high long, low long"


def line_ends(hashes: np.ndarray, around: int = AROUND, longest: int = LONGEST) -> np.ndarray:
    """Positions after the last word of each line. Only the ``around`` words on each side decide about a position."""
    count = len(hashes)
    lowest = np.ones(count, bool)
    for k in range(1, around + 1):
        lowest[k:] &= hashes[k:] < hashes[:-k]
        lowest[:-k] &= hashes[:-k] <= hashes[k:]
    ends = np.union1d(np.flatnonzero(lowest) + 1, [count])
    gaps = np.diff(ends, prepend=0)
    extra = [np.arange(e - g + longest, e, longest) for e, g in zip(ends[gaps > longest], gaps[gaps > longest])]
    return np.union1d(ends, np.concatenate(extra)).astype(int) if extra else ends.astype(int)


def digest_lines(docs: DataFrame) -> DataFrame:
    """One row for each line: its number, where it starts and stops in the text, and its digest."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].array, batch["text"]):
                spans = [m.span() for m in WORD.finditer(text or "")]
                if not spans:
                    continue
                words = [text[a:b].lower().encode("utf-8", "surrogatepass") for a, b in spans]
                start = 0
                for line, end in enumerate(line_ends(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))):
                    digest = xxhash.xxh3_128_digest(b" ".join(words[start:end]))
                    rows.append((doc, line, spans[start][0], spans[end - 1][1], end - start,
                                 int.from_bytes(digest[:8], signed=True), int.from_bytes(digest[8:], signed=True)))
                    start = end
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in LINE.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInPandas(split, LINE)


def repeated_runs(lines: DataFrame) -> DataFrame:
    """Runs of neighbouring lines that occurred before, with where their first and last line are kept."""
    place = F.struct("doc_id", "line", "start", "stop")
    first = (lines.groupBy("high", "low").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    repeated = lines.join(first, ["high", "low"]).where(place > F.col("first")).dropDuplicates(["doc_id", "line"])
    in_order = Window.partitionBy("doc_id").orderBy("line")  # the lines of one text
    runs = repeated.withColumn("run", F.col("line") - F.row_number().over(in_order))
    return (runs.groupBy("doc_id", "run")
            .agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.sum("words").alias("words"),
                 F.min_by("first", "line").alias("head"), F.max_by("first", "line").alias("tail"),
                 F.min("first.doc_id").alias("kept_doc_id"))
            .where(F.col("words") >= MIN_RUN).drop("run"))


@F.pandas_udf(T.StructType([T.StructField("words", T.IntegerType()), T.StructField("chars", T.IntegerType())]))
def _equal_words(own: pd.Series, kept: pd.Series, backwards: pd.Series) -> pd.DataFrame:
    """How many words next to a run equal those next to the kept one, and the characters up to the last of them."""
    def grown(a: str | None, b: str | None, back: bool) -> tuple[int, int]:
        mine, other = ([m.span() for m in WORD.finditer(t or "")][::-1 if back else 1] for t in (a, b))
        count = 0
        for (s, e), (u, v) in zip(mine, other):
            if a[s:e].lower() != b[u:v].lower():
                break
            count += 1
        return count, 0 if not count else len(a) - mine[count - 1][0] if back else mine[count - 1][1]
    return pd.DataFrame([grown(*r) for r in zip(own, kept, backwards)], columns=["words", "chars"], dtype="int32")


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages to remove: ``doc_id``, ``start`` and ``stop`` in characters of the text, ``words``, ``kept_doc_id``.

    A passage has ``min_words`` words or more that stand in a document with a smaller ``doc_id``, or earlier
    in the same one; ``kept_doc_id`` is the smallest that holds a line of it. Passages of one document
    don't overlap, apart from up to a line's words. Rows without ``doc_id`` or ``text`` have no passages; repeated
    rows of a document count as one document.
    """
    runs = saved(repeated_runs(saved(digest_lines(docs), "lines")), "repeated-runs")
    # What stands beside the runs is read from the texts, once for each place.
    places = F.explode(F.array(*[F.struct(F.col(doc).alias("id"), F.col(at).cast("int").alias("at"), F.lit(back).alias("back"))
                                 for doc, at, back in (("doc_id", "start", True), ("doc_id", "stop", False),
                                                       ("head.doc_id", "head.start", True), ("tail.doc_id", "tail.stop", False))]))
    asked = runs.select(places.alias("p")).select("p.*").distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    before = F.substring("text", F.greatest(F.col("at") - BESIDE, F.lit(0)) + 1, F.least("at", F.lit(BESIDE)))
    beside = saved(asked.join(texts, "id").select("id", "at", "back", F.when(F.col("back"), before).otherwise(
        F.substring("text", F.col("at") + 1, F.lit(BESIDE))).alias("beside")).dropDuplicates(["id", "at", "back"]), "beside-runs")

    def grown(rows: DataFrame, own: str, kept: str, at: str, back: bool) -> DataFrame:
        side = beside.where(F.col("back") == back)
        mine = side.select(F.col("id").alias("doc_id"), F.col("at").cast("long").alias(at), F.col("beside").alias("_own"))
        other = side.select(F.col("id").alias("_id"), F.col("at").alias("_at"), F.col("beside").alias("_kept"))
        joined = rows.join(mine, ["doc_id", at]).join(other, (F.col(f"{kept}.doc_id") == F.col("_id")) & (F.col(f"{kept}.{at}") == F.col("_at")))
        return joined.withColumn(own, _equal_words("_own", "_kept", F.lit(back))).drop("_own", "_kept", "_id", "_at")

    both = grown(grown(runs, "more_before", "head", "start", True), "more_after", "tail", "stop", False)
    return both.select("doc_id", (F.col("start") - F.col("more_before.chars")).alias("start"), (F.col("stop") + F.col("more_after.chars")).alias("stop"),
                       (F.col("words") + F.col("more_before.words") + F.col("more_after.words")).alias("words"),
                       "kept_doc_id").where(F.col("words") >= min_words)


def without_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents, all columns kept, with the repeated passages cut out of ``text``.

    Null and empty texts, and rows without ``doc_id``, stay as they are. Repeated rows are cut alike.
    """
    cuts = (repeated_passages(docs, min_words).groupBy(F.col("doc_id").alias("_doc"))
            .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("_cuts")))  # the passages of one text
    # What is left of a text lies between the end of one passage and the start of the next.
    ends = F.concat(F.array(F.lit(0)), F.transform("_cuts", lambda c: c["stop"]))
    starts = F.concat(F.transform("_cuts", lambda c: c["start"]), F.array(F.length("text")))
    left = F.array_join(F.zip_with(ends, starts, lambda a, b: F.substring("text", a.cast("int") + 1, F.greatest(b - a, F.lit(0)).cast("int"))), "")
    joined = docs.join(cuts, F.col("doc_id") == F.col("_doc"), "left")
    return joined.withColumn("text", F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(left)).select(*docs.columns)


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of the documents that an earlier document holds already."""
    return repeated_passages(read(spark, tables_dir, "documents"))
