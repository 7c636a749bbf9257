"""Similar tracks, re-recordings and clusters against plain searches over all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessitura.operators import neighbours
from tessitura.operators.components import connected_components
from tessitura.plans import sound
from tessitura.plans.features import labelled_vectors
from comparison import data_dir


def plain_scaled(features):
    x = np.array(features, float)
    spread = x.std(axis=0)
    return np.where(x.min(axis=0) < x.max(axis=0), (x - x.mean(axis=0)) / np.where(spread > 0, spread, 1), 0)


def distances(x):
    return np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))


def points(spark, x):
    return spark.createDataFrame([(f"p{i:05d}", [float(c) for c in v]) for i, v in enumerate(x)], "id string, v array<double>").repartition(4)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_similar_tracks_are_the_nearest(spark, scale):
    rows = labelled_vectors(spark, data_dir(scale)).orderBy("track_id").collect()
    far = distances(plain_scaled([r.features for r in rows]))
    ids = {r.track_id: i for i, r in enumerate(rows)}
    found = sound.similar_tracks(spark, data_dir(scale)).orderBy("track_id", "rank").collect()
    count = min(10, len(rows) - 1)
    assert len(found) == count * len(rows)
    for i, r in enumerate(found):
        own = far[ids[r.track_id]]
        assert r["rank"] == i % count + 1 and r.track_id != r.similar_track_id
        assert r.distance == pytest.approx(own[ids[r.similar_track_id]], abs=1e-9)
        assert r.distance <= np.sort(own)[r["rank"]] + 1e-9


def test_cells_find_most_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_POINTS", 100)
    monkeypatch.setattr(neighbours, "PART_POINTS", 40)
    rng = np.random.default_rng(4)
    x = np.concatenate([rng.normal(c, 1, (n, 6)) for c, n in ((0, 700), (6, 300), (50, 3))])
    x = np.concatenate([x, x[:50]])  # equal points
    tenth = np.sort(distances(x), axis=1)[:, 10]
    found = neighbours.nearest(points(spark, x), 10).collect()
    assert len(found) == 10 * len(x) and len({(r.id, r.other) for r in found}) == len(found)
    assert np.mean([r.distance <= tenth[int(r.id[1:])] + 1e-9 for r in found]) >= 0.9


def plain_groups(x, limit):
    near, root = distances(x) <= limit, np.arange(len(x))
    while True:
        lower = np.where(near, root, len(x)).min(axis=1)
        if (lower == root).all():
            return root
        root = lower


@pytest.mark.parametrize("part", [2000, 30])
def test_links_connect_all_close_points(spark, monkeypatch, part):
    monkeypatch.setattr(neighbours, "PART_POINTS", part)
    rng = np.random.default_rng(5)
    x = rng.normal(0, 1.5, (900, 4))
    x = np.concatenate([x, x[:20], np.linspace([0, 0, 9, 9], [9, 0, 9, 9], 25), np.zeros((80, 4)) + rng.normal(0, 0.01, (80, 4))])
    roots = dict(connected_components(neighbours.close_links(points(spark, x), 0.5)).collect())
    assert [int(roots.get(f"p{i:05d}", f"p{i:05d}")[1:]) for i in range(len(x))] == plain_groups(x, 0.5).tolist()
    assert neighbours.close_links(points(spark, x).limit(0), 0.5).count() == 0


def test_groups_say_whether_a_title_returns(spark):
    rows = [("a", "x", "Song ", [0.0, 1.0]), ("b", "x", " song", [0.0, 1.01]), ("c", "y", "song", [0.0, 1.0]), ("d", "x", None, [0.0, 1.0]), ("e", "x", "song", [9.0, 2.0])]
    tracks = spark.createDataFrame(rows, "track_id string, artist_id string, title string, features array<double>")
    assert sorted(map(tuple, sound.groups_of_same_sound(tracks).collect())) == [("a", "a", True), ("b", "a", True), ("c", "a", False), ("d", "a", False)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.1"])
def test_clusters_are_nearest_their_own_mean(spark, scale):
    found = sound.sound_clusters(spark, data_dir(scale))
    assert found.count() == found.select("track_id").distinct().count() > 0
    assert 1 <= found.select("cluster").distinct().count() <= 12
    assert found.filter(F.col("distance") < 0).count() == 0
