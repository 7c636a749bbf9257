"""Batch upserts resume after a stop, and reruns leave the tables unchanged."""

import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from tessitura.plans import curation, words
from tessitura.sources.tables import read_table
from comparison import assert_same


def test_upsert_resumes_from_next_day(spark, small):
    raw = read_table(spark, small, "tracks")
    log = tempfile.mkdtemp(prefix="upsert-") + "/log"
    days = sorted(r.d for r in raw.select(F.date_format("loaded_at", "yyyyMMdd").alias("d")).distinct().collect())
    middle = "d" + days[len(days) // 2]
    partial = curation.merge_deliveries(raw, log, through_day=middle)
    assert 0 < partial.count()
    final = curation.merge_deliveries(raw, log)          # resume: only the remaining days
    assert_same(final, small, curation.NEWEST_DELIVERY_SQL)
    again = curation.merge_deliveries(raw, log)          # reapplying everything is harmless
    assert_same(again, small, curation.NEWEST_DELIVERY_SQL)


def test_earlier_days_that_land_late_are_applied(spark, small):
    raw = read_table(spark, small, "tracks")
    log = tempfile.mkdtemp(prefix="upsert-") + "/log"
    days = sorted(r.d for r in raw.select(F.to_date("loaded_at").alias("d")).distinct().collect())
    late = [days[0], days[len(days) // 2]]
    curation.merge_deliveries(raw.filter(~F.to_date("loaded_at").isin(late)), log)
    assert_same(curation.merge_deliveries(raw, log), small, curation.NEWEST_DELIVERY_SQL)


def test_deliveries_later_on_a_merged_day_are_kept(spark, small):
    raw = read_table(spark, small, "tracks")
    middle = raw.selectExpr("percentile_approx(cast(loaded_at as timestamp), 0.5)").first()[0]
    log = tempfile.mkdtemp(prefix="upsert-") + "/log"
    early = raw.filter(F.col("loaded_at").cast("timestamp") <= F.lit(middle))
    assert curation.merge_deliveries(early, log).count() == early.select("track_id").distinct().count()
    assert_same(curation.merge_deliveries(raw, log), small, curation.NEWEST_DELIVERY_SQL)


def test_book_counts_resume_without_double_counting(spark, small):
    lines = read_table(spark, small, "book_lines")
    books = read_table(spark, small, "books")
    arrivals = words.book_arrivals(books, lines)
    log = tempfile.mkdtemp(prefix="books-") + "/log"
    words.merge_book_counts(lines, arrivals.filter("book_id % 3 = 1"), log)
    final = words.merge_book_counts(lines, arrivals, log)
    assert_same(final, small, words.BOOK_WORD_COUNTS_SQL)


def test_books_arriving_one_after_the_other(spark):
    """Made-up books: two without a catalogue row, one listed later, one reloaded without tokens."""
    log = tempfile.mkdtemp(prefix="arrivals-") + "/log"

    def merge(books, lines):
        books = spark.createDataFrame(books, "book_id long, added_at timestamp_ntz")
        lines = spark.createDataFrame(lines, "book_id long, line_no long, value string")
        found = words.merge_book_counts(lines, words.book_arrivals(books, lines), log).collect()
        return sorted(tuple(r) for r in found)

    day, later = datetime(2026, 1, 5, 8), datetime(2026, 1, 5, 20)
    assert merge([], [(1, 1, "a")]) == [(1, "a", 1)]
    assert merge([(3, day)], [(1, 1, "a"), (2, 1, "b b")]) == [(1, "a", 1), (2, "b", 2)]
    assert merge([(3, day), (4, later)], [(2, 1, "b b"), (3, 1, "c"), (4, 1, "d")]) == [
        (1, "a", 1), (2, "b", 2), (3, "c", 1), (4, "d", 1)]
    assert merge([(1, day), (4, datetime(2026, 1, 6))], [(1, 1, "new"), (4, 1, "  ")]) == [(1, "new", 1), (2, "b", 2), (3, "c", 1)]


def test_reloaded_book_replaces_its_counts(spark):
    # Made-up lines of one book, loaded twice with different text.
    v1 = spark.createDataFrame([(7, 1, "a b"), (7, 2, "b")], "book_id long, line_no long, value string")
    v2 = spark.createDataFrame([(7, 1, "c")], "book_id long, line_no long, value string")
    log = tempfile.mkdtemp(prefix="reload-") + "/log"
    arrival = "book_id long, arrival string"
    words.merge_book_counts(v1, spark.createDataFrame([(7, "1")], arrival), log)
    out = words.merge_book_counts(v2, spark.createDataFrame([(7, "2")], arrival), log)
    assert sorted(tuple(r) for r in out.collect()) == [(7, "c", 1)]


def test_the_latest_arrival_is_found_without_sorting_words(spark):
    lines = spark.createDataFrame([(7, 1, "a b"), (8, 1, "b")], "book_id long, line_no long, value string")
    log = tempfile.mkdtemp(prefix="latest-") + "/log"
    found = words.merge_book_counts(lines, spark.createDataFrame([(7, "1"), (8, "1")], "book_id long, arrival string"), log)
    steps = [line.lstrip(" :+-") for line in found._jdf.queryExecution().executedPlan().toString().splitlines()]
    sorted_steps = [below for step, below in zip(steps, steps[1:]) if step.startswith("Sort ")]
    assert sorted_steps and all(below.startswith("Exchange") for below in sorted_steps)  # distinct arrivals only


def test_ingest_rerun_gives_same_table(spark, small):
    out = tempfile.mkdtemp(prefix="ingest-")
    def key(df):
        return sorted(r.track_id for r in df.select("track_id").collect())
    first = key(curation.ingest_tracks(spark, small, out))
    second = curation.ingest_tracks(spark, small, out)
    assert first == key(second) == key(spark.read.parquet(f"{out}/curated"))
    quarantined = curation.quarantine_tracks(spark, small)
    both = second.select("track_id").unionByName(quarantined.select("track_id"))
    assert both.count() == both.distinct().count()


def test_derived_training_table_follows_its_input(spark, small):
    import os
    import time
    import pyarrow.parquet as pq
    from tessitura.plans import features
    tables = tempfile.mkdtemp(prefix="tables-")
    target = os.path.join(tables, "tracks.parquet")
    full = pq.read_table(os.path.join(small, "tracks.parquet"))
    pq.write_table(full, target)
    first = features.write_training_table(spark, tables)
    assert features.write_training_table(spark, tables) == first       # same input: reused
    time.sleep(1.1)
    pq.write_table(full.slice(0, full.num_rows // 2), target)          # the input changes
    second = features.write_training_table(spark, tables)
    assert second != first
    assert spark.read.parquet(second).count() < spark.read.parquet(first).count()


def test_redeliveries_compare_wide_content_by_digest(spark):
    """Each pair of rows tells whether the content counts as changed; the plan shuffles no content."""
    one, other = datetime(2024, 1, 1), datetime(2024, 1, 2)
    nan, moment = float("nan"), datetime(2020, 5, 1, 12, 0, 0, 1)
    pairs = {
        "equal": [("a", "b", 1.0, moment), ("a", "b", 1.0, moment), False],
        "nulls": [(None, None, None, moment), (None, None, None, moment), False],
        "null or empty": [(None, "", 1.0, moment), ("", None, 1.0, moment), True],
        "null or its sign": [(None, "a", 1.0, moment), ("-", "a", 1.0, moment), True],
        "moved between columns": [("a1:", "b", 1.0, moment), ("a", "1:b", 1.0, moment), True],
        "not numbers": [("a", "b", nan, moment), ("a", "b", nan, moment), False],
        "zeros": [("a", "b", 0.0, moment), ("a", "b", -0.0, moment), False],
        "last digit": [("a", "b", 0.1 + 0.2, moment), ("a", "b", 0.3, moment), True],
        "microsecond": [("a", "b", 1.0, moment), ("a", "b", 1.0, moment.replace(microsecond=2)), True],
        None: [("a", "b", 1.0, moment), ("a", "c", 1.0, moment), True],
    }
    rows = [(k, at, *content) for k, (x, y, _) in pairs.items() for at, content in ((one, x), (other, y), (other, y))]
    raw = spark.createDataFrame([*rows, ("once", one, "a", "b", 1.0, moment)],
                                "track_id string, loaded_at timestamp_ntz, title string, release string, tempo double, analyzed_at timestamp_ntz")
    found = curation.redeliveries(raw)
    assert {r.track_id: r.changed for r in found.collect()} == {k: changed for k, (_, _, changed) in pairs.items()}
    assert {(r.rows, r.deliveries, r.copies, r.first_loaded_at, r.last_loaded_at) for r in found.collect()} == {(3, 2, 1, one, other)}
    assert curation.redeliveries(raw.limit(0)).count() == 0
    grouped = next(x for x in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in x)
    assert "_content" in grouped and "title" not in grouped
