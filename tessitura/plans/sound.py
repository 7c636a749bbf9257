"""Reports on how tracks sound: similar tracks, re-recordings and clusters, by distance between scaled features."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessitura.operators.components import connected_components
from tessitura.operators.counts import count_by
from tessitura.operators.features import SCALAR_SLOTS, all_defined, song_features
from tessitura.operators.neighbours import close_links, nearest, scaled
from tessitura.operators.tracks import current_deliveries
from tessitura.plans.common import valid_tracks_with_genre
from tessitura.plans.features import song_title, write_training_table
from tessitura.session import job_folder, saved
from tessitura.sources.sinks import replace_output
from tessitura.sources.tables import LIST_COLUMNS, read_table

SIMILAR_TRACKS = 10
SAME_SOUND = 0.5
CLUSTERS = 12
YEAR_SLOT = SCALAR_SLOTS.index("year")


def similar_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten tracks that sound most like each track of the training table, nearest first, written as a table."""
    tracks = spark.read.parquet(write_training_table(spark, tables_dir)).filter("defined")
    points = scaled(tracks, "features").select(F.col("track_id").alias("id"), "v")
    found = nearest(points, SIMILAR_TRACKS).select(F.col("id").alias("track_id"), "rank", F.col("other").alias("similar_track_id"), "distance")
    return spark.read.parquet(replace_output(found, f"{job_folder(spark, 'similar_tracks', tables_dir)}/recommendations"))


def groups_of_same_sound(tracks: DataFrame, limit: float = SAME_SOUND) -> DataFrame:
    """Groups of two or more tracks linked by features at most ``limit`` apart.

    ``tracks`` has ``track_id``, ``artist_id``, ``title`` and ``features`` without null. ``same_title`` tells
    whether another track of the group has the same artist and title, whatever the case and spaces.
    """
    tracks = saved(scaled(tracks, "features").select("track_id", "artist_id", song_title().alias("song"), "v"), "scaled-tracks")
    roots = connected_components(close_links(tracks.select(F.col("track_id").alias("id"), "v"), limit))
    linked = roots.unionAll(roots.select("root", "root").distinct()).toDF("track_id", "group_id")
    members = tracks.drop("v").join(linked, "track_id")
    alike = (members.filter(F.col("song") != "").groupBy("group_id", "artist_id", "song").count()
             .filter("count > 1").withColumn("same_title", F.lit(True)).drop("count"))
    return members.join(alike, ["group_id", "artist_id", "song"], "left").select(
        "track_id", "group_id", F.coalesce("same_title", F.lit(False)).alias("same_title"))


def similar_song_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks of both catalogues whose features, the year left out, nearly coincide: likely re-recordings and reissues."""
    columns = ["track_id", "artist_id", "title", "loaded_at", *SCALAR_SLOTS, *LIST_COLUMNS]
    both = [read_table(spark, tables_dir, name).select(*columns, F.struct("loaded_at", F.lit(name == "tracks").alias("main")).alias("newest"))
            for name in ("tracks", "reissues")]
    current = current_deliveries(both[0].unionByName(both[1]), order="newest")
    features = F.concat(F.slice("features", 1, YEAR_SLOT), F.slice("features", YEAR_SLOT + 2, 99))
    tracks = saved(song_features(current, keep=("track_id", "artist_id", "title")).withColumn("features", features), "track-features")
    return groups_of_same_sound(tracks.filter(all_defined("features")))


def sound_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster valid tracks by their 43 features, labelled or not, and write how many of each genre every cluster has.

    ``distance`` is that between the track and the mean of its cluster's tracks.
    """
    valid = valid_tracks_with_genre(spark, tables_dir, *SCALAR_SLOTS, *LIST_COLUMNS)
    tracks = saved(song_features(valid), "track-features").filter(all_defined("features"))
    tracks = saved(scaled(tracks, "features").select("track_id", "genre", "v", array_to_vector("v").alias("vector")), "scaled-tracks")
    count = tracks.select("v").distinct().limit(CLUSTERS).count()
    if count > 1:
        # K-means ends in a local optimum, so the best of a few starts is taken.
        fits = [KMeans(featuresCol="vector", predictionCol="cluster", k=count, seed=seed, maxIter=100, tol=1e-9).fit(tracks) for seed in range(3)]
        placed = saved(min(fits, key=lambda f: f.summary.trainingCost).transform(tracks).drop("vector"), "clustered-tracks")
    else:
        placed = tracks.withColumn("cluster", F.lit(0)).drop("vector")
    slots = placed.select("cluster", F.posexplode("v").alias("slot", "x")).groupBy("cluster", "slot").agg(F.avg("x").alias("x"))
    means = slots.groupBy("cluster").agg(F.transform(F.sort_array(F.collect_list(F.struct("slot", "x"))), lambda s: s.x).alias("mean"))
    squares = F.zip_with("v", "mean", lambda x, m: (x - m) * (x - m))
    found = placed.join(means, "cluster").select(
        "track_id", "genre", "cluster", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda a, x: a + x)).alias("distance"))
    replace_output(count_by(placed, "cluster", "genre"), f"{job_folder(spark, 'sound_clusters', tables_dir)}/cluster_genres")
    return found
