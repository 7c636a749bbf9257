"""Word counts over book lines.

Lines are split into tokens with ``tessitura.functions.tokens.word_tokens``.
Counting is a hash aggregation with partial counts in every task, so a very
large book or a very common word is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessitura.functions.hashing import text_hash
from tessitura.functions.tokens import word_tokens as tokens_of
from tessitura.operators.counts import count_by, top_k
from tessitura.operators.heavy_hitters import frequent_items
from tessitura.session import job_folder, materialize, saved
from tessitura.sources.files import read_lines
from tessitura.sources.sinks import append_batches, new_stamp, path_exists, read_batches, write_pairs
from tessitura.sources.tables import read_table
from pyspark.sql import types as T

# Share of all tokens a heavy-hitter word must reach, and the allowed count error, relative to N.
TOP_WORD_SHARE = 0.001
TOP_WORD_ERROR = 0.0001
# The distinct-count sketch keeps 2 to this power registers, for a relative error of about half a percent.
SKETCH_BITS = 14


def explode_words(lines: DataFrame, value: str = "value", keep=()) -> DataFrame:
    """One row per token with its 0-based position in the line."""
    return lines.select(*keep, F.posexplode(tokens_of(value)).alias("position", "word")) \
        .withColumn("position", F.col("position").cast("int"))


def word_counts(lines: DataFrame, value: str = "value") -> DataFrame:
    """Occurrences of every token of the lines."""
    return count_by(lines.select(F.explode(tokens_of(value)).alias("word")), "word")


def word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every book line with its book, line and position."""
    lines = read_table(spark, tables_dir, "book_lines")
    return explode_words(lines, keep=("book_id", "line_no"))


def count_words(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Count every word of every book line and write ``(word,count)`` lines to a new folder."""
    counts = materialize(word_counts(read_table(spark, tables_dir, "book_lines")))
    write_pairs(counts, dest or f"{job_folder(spark, 'count_words', tables_dir)}/run={new_stamp()}")
    return counts


def key_words(counts: DataFrame, count: int = 10) -> DataFrame:
    """The words that set each book apart: ``book_id``, ``rank`` from 1, ``word``, ``count`` and ``score``.

    ``counts`` has one row for each book and word. The score is the count times the logarithm of all books
    over those that hold the word, so a word of every book never counts. Equal scores go by word.
    """
    books = counts.select("book_id").distinct().count()
    holding = counts.groupBy("word").agg(F.count("*").alias("holding")).filter(F.col("holding") < books)
    scored = counts.join(holding, "word").withColumn("score", F.col("count") * F.log(F.lit(float(books)) / F.col("holding")))
    # Equal scores can differ in their last bits, as 2 ln 4 and 4 ln 2 do.
    best = Window.partitionBy("book_id").orderBy(F.desc(F.round(F.log("score"), 10)), "word")
    return (scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)
            .select("book_id", "rank", "word", "count", "score"))


def book_key_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that set each book apart from the others, with the book's title."""
    words = read_table(spark, tables_dir, "book_lines").select("book_id", F.explode(tokens_of("value")).alias("word"))
    counts = saved(count_by(words.filter("word <> ''"), "book_id", "word"), "book-words")
    titles = read_table(spark, tables_dir, "books").select("book_id", "title")
    return key_words(counts).join(titles, "book_id", "left").select("book_id", "rank", "title", "word", "count", "score")


def count_words_in_files(spark: SparkSession, src: str, dest: str) -> DataFrame:
    """The file job: read text lines from ``src``, write ``(word,count)`` lines to new folder ``dest``."""
    if not dest:
        raise ValueError("an output folder is required")
    if path_exists(spark, dest):
        raise FileExistsError(f"the output folder {dest} exists already")
    counts = materialize(word_counts(read_lines(spark, src)))
    write_pairs(counts, dest)
    return counts


def word_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``(word,count)`` text line of every distinct word."""
    counts = word_counts(read_table(spark, tables_dir, "book_lines"))
    return counts.select(F.format_string("(%s,%d)", "word", "count").alias("line"))


def top_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent tokens, ranked (ties in code-point order)."""
    return top_k(word_counts(read_table(spark, tables_dir, "book_lines")), "word", k)


def book_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, tokens, empty tokens and distinct words per book, in one scan.

    Tokens are counted per (book, word) first, so a very large book spreads
    over many tasks; a line with no tokens still counts as a line through
    its single null row from ``posexplode_outer``.
    """
    lines = read_table(spark, tables_dir, "book_lines")
    tokens = lines.select("book_id", F.posexplode_outer(tokens_of("value")).alias("position", "word"))
    per_word = tokens.groupBy("book_id", "word").agg(
        F.count("word").alias("n"),
        F.count(F.when(F.col("position").isNull() | (F.col("position") == 0), 1)).alias("starts"))
    return per_word.groupBy("book_id").agg(
        F.sum("starts").cast("bigint").alias("lines"),
        F.sum("n").cast("bigint").alias("tokens"),
        F.sum(F.when(F.col("word") == "", F.col("n")).otherwise(0)).cast("bigint").alias("empty_tokens"),
        F.count("word").cast("bigint").alias("distinct_words"))


def uncatalogued_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books with lines but no catalogue row, and catalogued books with no lines."""
    lines = count_by(read_table(spark, tables_dir, "book_lines"), "book_id", name="lines")
    books = read_table(spark, tables_dir, "books").select("book_id", F.lit(True).alias("listed"))
    both = lines.join(books, "book_id", "full_outer")
    return (both.filter(F.col("lines").isNull() | F.col("listed").isNull())
            .select("book_id",
                    F.when(F.col("listed").isNull(), F.lit("no_catalogue_row"))
                     .otherwise(F.lit("no_lines")).alias("issue"),
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct tokens (HyperLogLog) and the exact token total, in one pass."""
    tokens = read_table(spark, tables_dir, "book_lines").select(F.explode(tokens_of("value")).alias("word"))
    return tokens.agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(text_hash("word"), SKETCH_BITS)), F.lit(0)).cast("double").alias("distinct_words"),
                      F.count(F.lit(1)).alias("tokens"))


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter words with a bounded count error."""
    tokens = read_table(spark, tables_dir, "book_lines").select(F.explode(tokens_of("value")).alias("word"))
    return frequent_items(tokens, "word", TOP_WORD_SHARE, TOP_WORD_ERROR)


# Book arrivals -------------------------------------------------------------

BOOK_COUNT_LOG = T.StructType([
    T.StructField("book_id", T.LongType()),
    T.StructField("arrival", T.StringType()),
    T.StructField("word", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("batch", T.StringType()),
])


def book_arrivals(books: DataFrame, lines: DataFrame) -> DataFrame:
    """One arrival per book: its ``added_at``, or '' while it has no catalogue row.

    The arrivals of one book sort in order: a catalogue row comes after none,
    and a later ``added_at`` means that the book was loaded again.
    """
    listed = books.select("book_id", F.date_format("added_at", "yyyyMMddHHmmssSSSSSS").alias("arrival"))
    unlisted = lines.select("book_id").distinct().join(books, "book_id", "left_anti").select("book_id", F.lit("").alias("arrival"))
    return listed.unionByName(unlisted)


def merge_book_counts(lines: DataFrame, arrivals: DataFrame, log_dir: str) -> DataFrame:
    """Merge arriving books into the per-book word-count table kept in ``log_dir``.

    Only arrivals that aren't in the log yet are counted, so a rerun after a
    stop resumes without double counting. The table keeps, per book, the rows
    of its latest arrival, so a reloaded book replaces its counts. If it has
    no tokens any more, a row without a word stands for that in the log; a new
    book without lines stays pending until it has some.
    """
    spark = lines.sparkSession
    logged = read_batches(spark, log_dir, BOOK_COUNT_LOG, "batch").select("book_id", "arrival").distinct()
    known = logged.select("book_id", F.lit(True).alias("known")).distinct()
    pending = materialize(arrivals.join(logged, ["book_id", "arrival"], "left_anti").join(known, "book_id", "left"))
    if not pending.isEmpty():
        # Count per (book, word) before joining: a very large book then brings at most its
        # vocabulary to the join instead of all of its lines.
        new = lines.join(pending.select("book_id"), "book_id", "left_semi")
        counts = count_by(new.select("book_id", F.explode(tokens_of("value")).alias("word")), "book_id", "word")
        merged = pending.join(counts, "book_id", "left").filter(F.col("word").isNotNull() | F.col("known"))
        append_batches(merged.select("book_id", "arrival", "word", "count", F.lit(new_stamp()).alias("batch")), log_dir, "batch")
    return current_book_counts(spark, log_dir)


def current_book_counts(spark: SparkSession, log_dir: str) -> DataFrame:
    """Per book, the word counts of its latest arrival."""
    rows = read_batches(spark, log_dir, BOOK_COUNT_LOG, "batch")
    # Few arrivals are left once they are distinct. Grouped at once, all words would be sorted by book; the
    # repartition keeps the two steps apart.
    arrivals = rows.select("book_id", "arrival").distinct().repartition("book_id")
    latest = arrivals.groupBy("book_id").agg(F.max("arrival").alias("arrival"))
    return (rows.join(latest, ["book_id", "arrival"], "left_semi").filter(F.col("word").isNotNull())
            .select("book_id", "word", "count"))


def upsert_book_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every not-yet-merged book arrival into the per-book word counts and return them."""
    lines = read_table(spark, tables_dir, "book_lines")
    books = read_table(spark, tables_dir, "books")
    return merge_book_counts(lines, book_arrivals(books, lines),
                             f"{job_folder(spark, 'book_word_counts', tables_dir)}/log")


# Reference SQL (DuckDB) for the exact reports above.
_TOKENS_SQL = ("CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] "
               "ELSE string_split(rtrim(value, ' '), ' ') END")
LINE_TOKENS_SQL = f"""
SELECT book_id, line_no, (unnest(range(len(t))))::INT AS position, unnest(t) AS word
FROM (SELECT book_id, line_no, {_TOKENS_SQL} AS t FROM book_lines) l
"""
WORD_COUNTS_SQL = f"""
SELECT word, count(*)::BIGINT AS count FROM (SELECT unnest({_TOKENS_SQL}) AS word FROM book_lines) t GROUP BY word
"""
WORD_COUNT_LINES_SQL = f"SELECT '(' || word || ',' || count || ')' AS line FROM ({WORD_COUNTS_SQL}) c"
TOP_TEN_WORDS_SQL = f"""
SELECT (row_number() OVER (ORDER BY count DESC, word))::INT AS rank, word, count
FROM ({WORD_COUNTS_SQL}) c ORDER BY rank LIMIT 10
"""
BOOK_TOKEN_TOTALS_SQL = f"""
WITH l AS (SELECT book_id, {_TOKENS_SQL} AS t FROM book_lines),
per AS (SELECT book_id, count(*)::BIGINT AS lines, sum(len(t))::BIGINT AS tokens,
               sum(len(list_filter(t, lambda x: x = '')))::BIGINT AS empty_tokens FROM l GROUP BY book_id),
w AS (SELECT book_id, count(DISTINCT word)::BIGINT AS distinct_words
      FROM (SELECT book_id, unnest(t) AS word FROM l) x GROUP BY book_id)
SELECT book_id, lines, tokens, empty_tokens, coalesce(distinct_words, 0)::BIGINT AS distinct_words
FROM per LEFT JOIN w USING (book_id)
"""
UNCATALOGUED_BOOKS_SQL = """
WITH l AS (SELECT book_id, count(*)::BIGINT AS lines FROM book_lines GROUP BY book_id)
SELECT coalesce(l.book_id, b.book_id) AS book_id,
       CASE WHEN b.book_id IS NULL THEN 'no_catalogue_row' ELSE 'no_lines' END AS issue,
       coalesce(l.lines, 0)::BIGINT AS lines
FROM l FULL OUTER JOIN books b ON l.book_id = b.book_id
WHERE l.book_id IS NULL OR b.book_id IS NULL
"""
BOOK_WORD_COUNTS_SQL = f"""
SELECT book_id, word, count(*)::BIGINT AS count
FROM (SELECT book_id, unnest({_TOKENS_SQL}) AS word FROM book_lines) t GROUP BY book_id, word
"""
