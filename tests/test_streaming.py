"""Streaming jobs over a landing folder that fills in two steps, with a restart in between.

The landing files are cut from the test tables; the final state must equal
the batch result over the whole table, however the files were batched.
"""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tessitura.plans import curation, words
from tessitura.streaming import tracks as st, words as sw
from comparison import assert_same


def _land(table_path, order, folder, start, stop, parts):
    table = pq.read_table(table_path)
    table = table.take(pc.sort_indices(table, sort_keys=[(order, "ascending")]))
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    for i in range(start, stop):
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), os.path.join(folder, f"part-{i:03d}.parquet"))


def test_quarantine_follows_newer_deliveries_across_a_restart(spark, small):
    landing, state = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="state-")
    source = os.path.join(small, "tracks.parquet")
    _land(source, "loaded_at", landing, 3, 6, 6)       # the later deliveries come first
    st.ingest_stream(spark, landing, state, max_files=1)
    _land(source, "loaded_at", landing, 0, 3, 6)
    curated = st.ingest_stream(spark, landing, state, max_files=2)
    assert_same(curated, small, curation.CURATED_TRACKS_SQL)
    assert_same(st.ingested_tables(spark, state)[1], small, curation.FAILED_RULES_SQL)


def test_stream_scores_match_batch_model(spark, small):
    from tessitura.plans.genre_models import fit_decision_tree_genres, trained_model
    batch = {r.track_id: r.predicted_label for r in fit_decision_tree_genres(spark, small).collect()}
    model = trained_model(spark, small, "fit_decision_tree_genres")
    landing = tempfile.mkdtemp(prefix="landing-")
    _land(os.path.join(small, "tracks.parquet"), "loaded_at", landing, 0, 4, 4)
    scored = st.score_stream(spark, landing, tempfile.mkdtemp(prefix="state-"), model, max_files=1)
    got = {r.track_id: r.predicted_label for r in scored.collect()}
    assert got == batch


def test_compaction_keeps_the_table(spark, small):
    from tessitura.streaming import engine
    landing = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="state-")
    source = os.path.join(small, "book_lines.parquet")
    _land(source, "line_no", landing, 0, 4, 8)
    sw.word_count_stream(spark, landing, state, max_files=1)
    assert engine.compact(spark, state, sw.COUNT_SCHEMA, ["word"])
    _land(source, "line_no", landing, 4, 8, 8)
    result = sw.word_count_stream(spark, landing, state, max_files=1)
    assert os.path.isdir(os.path.join(state, "compacted"))
    assert_same(result, small, words.WORD_COUNTS_SQL)
    assert engine.compact(spark, state, sw.COUNT_SCHEMA, ["word"])
    assert_same(engine.current_table(spark, state, sw.COUNT_SCHEMA, ["word"]), small, words.WORD_COUNTS_SQL)


def test_scoring_stream_restarts(spark, small):
    from tessitura.plans.genre_models import fit_decision_tree_genres, trained_model
    batch = {r.track_id: r.predicted_label for r in fit_decision_tree_genres(spark, small).collect()}
    model = trained_model(spark, small, "fit_decision_tree_genres")
    landing = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="state-")
    source = os.path.join(small, "tracks.parquet")
    _land(source, "loaded_at", landing, 0, 2, 4)
    st.score_stream(spark, landing, state, model, max_files=1)
    _land(source, "loaded_at", landing, 2, 4, 4)
    scored = st.score_stream(spark, landing, state, model, max_files=1)
    assert {r.track_id: r.predicted_label for r in scored.collect()} == batch
