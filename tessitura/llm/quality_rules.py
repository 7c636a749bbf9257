"""Quality rules whose cutoffs come with a guarantee on how many good documents they reject.

Each rule rejects a document whose share of something bad (symbols, capitals, repeated words, ...) is above
a cutoff. Cutoffs are chosen per language on labelled documents: starting from the loosest, one after
the other is tested with the exact binomial distribution, and testing stops at the first for which
"rejects too many good documents" can't be ruled out. Such a fixed sequence needs no correction for
its length; the error level is divided by the number of sequences, one for each language and rule.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessitura.llm.tables import read, saved

SPACES = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}
CUTOFFS = (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.12, 0.1, 0.08, 0.06, 0.05, 0.04, 0.03, 0.02, 0.01)
# Together, the rules of a language reject at most this share of its good documents ...
RISK = 0.05
# ... or the chance that any language exceeds it is at most this.
ERROR = 0.05


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add what the rules count in a text column; a null text has no words, characters or lines.

    ``n_words`` and ``word_chars``, their code points; ``n_symbols``; ``n_capitals``; ``n_lines`` with a word,
    and ``n_dup_lines`` of them that equal an earlier one; ``n_repeat_words``, the words that lie in a window
    of eight words found twice or more in the text.
    """
    text = F.coalesce(text, F.lit(""))

    def without(chars: str) -> Column:
        return F.length(F.translate(text, chars, ""))

    docs = docs.withColumns({
        "_words": F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)),
        "_lines": F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0),
        "word_chars": without(SPACES), "n_symbols": F.length(text) - without(SYMBOLS),
        "n_capitals": F.length(text) - without(CAPITALS)})
    # Each array is used twice in the next step, which keeps Spark from computing it again for every element.
    docs = docs.withColumns({
        "n_words": F.size("_words"), "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "_windows": F.when(F.size("_words") > WINDOW, F.transform(
            F.sequence(F.lit(1), F.size("_words") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("_words", i, WINDOW))))})
    # Only texts with a repeated window are looked at further: equal windows stand side by side once sorted.
    docs = docs.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))

    def same(i: Column) -> Column:
        return F.coalesce(F.get("_sorted", i)["hash"], F.lit(0))

    docs = docs.withColumn("_starts", F.sort_array(F.transform(
        F.filter("_sorted", lambda w, i: (w["hash"] == same(i - 1)) | (w["hash"] == same(i + 1))), lambda w: w["at"])))
    covered = F.aggregate(F.transform("_starts", lambda at, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get("_starts", i + 1) - at, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b)
    docs = docs.withColumn("n_repeat_words", F.when(F.size("_starts") > 0, covered).otherwise(0))
    names = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")
    return docs.withColumns({n: F.col(n).cast("long") for n in names}).drop("_words", "_lines", "_windows", "_sorted", "_starts")


def chance_of_at_most(found: int, rows: int, risk: float) -> float:
    """Exact binomial probability of ``found`` or fewer hits in ``rows`` trials that each hit with ``risk``."""
    if found >= rows * risk:
        return 1.0  # never significant
    term = math.exp(math.lgamma(rows + 1) - math.lgamma(found + 1) - math.lgamma(rows - found + 1)
                    + found * math.log(risk) + (rows - found) * math.log1p(-risk))
    total = 0.0
    while found >= 0 and term > total * 1e-16:
        total += term
        term *= found * (1 - risk) / ((rows - found + 1) * risk)
        found -= 1
    return total


def bad_share(rule: str) -> Column:
    """The share that a rule looks at; 0 for a text without words."""
    part, whole = RULES[rule]
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def choose_cutoffs(labelled: DataFrame, risk: float = RISK, error: float = ERROR) -> dict[str, dict[str, float]]:
    """Cutoff of each rule for each stratum in which one could be proven safe.

    ``labelled`` has ``stratum``, ``good`` and the ``text_counts``. Of the proven cutoffs, the one that
    rejects the most bad documents less good ones is taken, the loosest of several.
    """
    strata = labelled.select("stratum").distinct().count()
    if not strata:
        return {}
    level, share = error / (strata * len(RULES)), risk / len(RULES)
    enough = math.log(level) / math.log1p(-share)  # good documents needed if none is rejected
    shares = F.array(*[F.struct(F.lit(rule).alias("rule"), bad_share(rule).alias("share")) for rule in RULES])
    rejected = [F.count_if(F.col("good") & (F.col("share") > c)) for c in CUTOFFS]
    caught = [F.count_if(~F.col("good") & (F.col("share") > c)) for c in CUTOFFS]
    counts = (labelled.select("stratum", "good", F.inline(shares)).groupBy("stratum", "rule")
              .agg(F.count_if("good").alias("rows"), F.array(*rejected).alias("rejected"), F.array(*caught).alias("caught"))
              .where(F.col("rows") >= enough))
    chosen: dict[str, dict[str, float]] = defaultdict(dict)
    for row in counts.collect():  # one for each rule and each stratum with hundreds of labels
        best = 0
        for cutoff, good, bad in zip(CUTOFFS, row.rejected, row.caught):
            if chance_of_at_most(good, row.rows, share) > level:
                break
            if bad - good > best:
                best, chosen[row.stratum][row.rule] = bad - good, cutoff
    return chosen


def judge(counted: DataFrame, labels: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents with their ``text_counts`` and ``lang``.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad; other labels don't count, and an id
    with both is good if most are. ``base_failed`` marks texts of fewer than 20 words or with over 30
    percent of repeated words. Where labels are too few to prove a cutoff safe, only these are dropped.
    """
    good = (labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
            .agg((F.avg("quality") > 0.5).alias("good")))
    stratum = F.coalesce("lang", F.lit(""))
    labelled = counted.withColumn("stratum", stratum).drop("good").join(good, "doc_id")
    too_much = F.lit(False)
    for language, cutoffs in choose_cutoffs(labelled, risk, error).items():
        for rule, cutoff in cutoffs.items():
            too_much |= (stratum == language) & (bad_share(rule) > cutoff)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & ~too_much)


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the quality rules count in every document, and whether they keep it."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    counted = saved(text_counts(docs).drop("text"), "text-counts")
    return judge(counted, read(spark, tables_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_capitals", "n_lines")
