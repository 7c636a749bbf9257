"""Forest tuning, calibrated genres and tree rules over the tracks of the test tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessitura.plans import genre_studies as studies
from tessitura.plans.features import labelled_vectors, track_split
from tessitura.plans.genre_models import fit_decision_tree_genres, predict_unlabelled_genres, trained_model
from comparison import data_dir


def test_rules_lead_to_the_predictions_of_the_tree(spark, small):
    rules = studies.genre_tree_rules(spark, small).collect()
    predicted = {r.track_id: r for r in fit_decision_tree_genres(spark, small).collect()}
    counts = {r.leaf: [0, 0, 0, 0] for r in rules}
    for track in labelled_vectors(spark, small).collect():
        met = [r for r in rules if all((track.features[c.slot] > c.limit) == c.above for c in r.conditions)]
        own = predicted[track.track_id]
        assert len(met) == 1 and met[0].genre == own.predicted_label
        at = 0 if own.split == "train" else 2
        counts[met[0].leaf][at] += 1
        counts[met[0].leaf][at + 1] += track.label == met[0].genre
    assert counts == {r.leaf: [r.train_tracks, r.train_right, r.test_tracks, r.test_right] for r in rules}


def test_rules_as_text(spark):
    rules = spark.createDataFrame([(0, [(6, True, 99.5), (42, False, 0.25)], "Jazz", 3, 2, 1, 0), (1, [], "Pop", 1, 1, 0, 0)],
                                  "leaf int, conditions array<struct<slot:int,above:boolean,limit:double>>, genre string, "
                                  "train_tracks long, train_right long, test_tracks long, test_right long")
    assert [r.value for r in studies.rule_text(rules).collect()] == [
        "if tempo > 99.5 and pitch mean 11 <= 0.25 then Jazz (right for 2 of 3 train and 0 of 1 test tracks)",
        "always Pop (right for 1 of 1 train and 0 of 0 test tracks)"]


def test_tuned_forest_is_the_best_candidate(spark):
    tables = data_dir("sf0.1")
    rows = {(r.max_depth, r.num_trees): r for r in studies.tune_genre_forest(spark, tables).collect()}
    assert sorted(rows) == [(5, 20), (5, 50), (10, 20), (10, 50)]
    best = max(rows.values(), key=lambda r: (r.cv_accuracy, -r.max_depth, -r.num_trees))
    assert [r for r in rows.values() if r.chosen] == [r for r in rows.values() if r.test_accuracy is not None] == [best]
    tests = labelled_vectors(spark, tables).join(track_split(spark, tables).filter("split = 'test'"), "track_id")
    assert best.test_accuracy > tests.groupBy("label").count().agg(F.max("count") / F.sum("count")).first()[0]
    assert trained_model(spark, tables, "tune_genre_forest").stages[1].getNumTrees == best.num_trees


def test_probabilities_are_close_to_the_share_of_right_genres(spark):
    tables = data_dir("sf0.1")
    rows = studies.calibrated_genres(spark, tables).orderBy("probability", "track_id").collect()
    assert all(0 <= r.probability <= 1 for r in rows)
    targets = {r.track_id for r in rows if r.label is None}
    assert targets == {r.track_id for r in predict_unlabelled_genres(spark, tables).collect()}
    tested = [r for r in rows if r.label]
    halves = [(np.mean([r.probability for r in h]), np.mean([r.label == r.predicted_genre for r in h]))
              for h in (tested[:len(tested) // 2], tested[len(tested) // 2:])]
    assert halves[1][1] >= halves[0][1]
    for claimed, right in halves:
        assert claimed == pytest.approx(right, abs=0.2)  # some 140 tracks in each half
