"""Writers that never delete earlier output.

* ``write_snapshot`` writes a whole table as a new version folder below the
  table folder and records the version name in ``_versions``. Readers take
  the newest version, so a rerun replaces the table without removing the old
  files, and a half-written version is never seen (it is recorded only after
  its write commits).
* ``append_batches`` adds rows tagged with a batch key to an append-only log.
  Each write lands in its own ``attempt=`` folder; ``read_batches`` keeps the
  newest committed attempt per batch key, so applying a batch twice, or
  replaying it after a failure, is harmless.
* ``replace_output`` writes an output folder that other tools read as it is.
  The files of the earlier run move to a hidden subfolder, which Spark's readers skip.
* ``write_json`` / ``write_pairs`` produce the text reports. ``write_json``
  replaces the folder's earlier report, ``write_pairs`` refuses an existing folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSIONS = "_versions"


def new_stamp() -> str:
    """A name part that sorts by creation time and is unique per call."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Identity of an input's current content: size and last modification of its files.

    Derived tables are keyed by it, so they are rebuilt exactly when the
    input changes.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(hpath, True)
    size, latest, count = 0, 0, 0
    while files.hasNext():
        status = files.next()
        size += status.getLen()
        latest = max(latest, status.getModificationTime())
        count += 1
    return f"{count}:{size}:{latest}"


def derived_snapshot(spark: SparkSession, table_dir: str, build, fmt: str = "parquet") -> str:
    """Folder of the newest version of a derived table, writing it with ``build()`` if none exists."""
    path = latest_snapshot(spark, table_dir)
    return path if path is not None else write_snapshot(build(), table_dir, fmt)


def write_snapshot(df: DataFrame, table_dir: str, fmt: str = "parquet",
                   single_file: bool = False, partition_by=()) -> str:
    """Write ``df`` as the newest version of a table; returns the version folder.

    ``single_file`` is for small reports only; ``partition_by`` splits the
    output into folders while every task keeps writing its own rows.
    """
    spark = df.sparkSession
    version = f"v={new_stamp()}"
    out = f"{table_dir.rstrip('/')}/{version}"
    writer = (df.coalesce(1) if single_file else df).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(out)
    record_version(spark, table_dir, version)
    return out


def replace_output(df: DataFrame, folder: str, fmt: str = "parquet", single_file: bool = False, partition_by=()) -> str:
    """Write ``df`` as the whole content of ``folder``, so that any reader of the folder sees this run alone.

    The new files are written completely before the earlier ones, Spark part files and partition folders, move
    to ``_replaced-*`` below ``folder``. Nothing is deleted. A run that stopped halfway is made good by the next one.
    """
    spark, folder, stamp = df.sparkSession, folder.rstrip("/"), new_stamp()
    written = f"{folder}/_written-{stamp}"
    writer = (df.coalesce(1) if single_file else df).write.mode("errorifexists")
    (writer.partitionBy(*partition_by) if partition_by else writer).format(fmt).save(written)
    _move_output(spark, folder, f"{folder}/_replaced-{stamp}")
    _move_output(spark, written, folder)
    return folder


def _move_output(spark: SparkSession, source: str, target: str) -> None:
    """Move the part files and partition folders directly below one folder to another."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(path(source))]
    for name in names:
        if name.startswith("part-") or ("=" in name and not name.startswith(("_", "."))):
            fs.mkdirs(path(target))
            if not fs.rename(path(f"{source}/{name}"), path(f"{target}/{name}")):
                raise OSError(f"cannot move {source}/{name} to {target}")


def record_version(spark: SparkSession, table_dir: str, version: str) -> None:
    """Append a committed version name to the table's version log."""
    (spark.createDataFrame([(version,)], "value string").coalesce(1)
          .write.mode("append").text(f"{table_dir.rstrip('/')}/{VERSIONS}"))


def latest_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the newest committed version, or None when there is none."""
    log = f"{table_dir.rstrip('/')}/{VERSIONS}"
    if not path_exists(spark, log):
        return None
    version = spark.read.text(log).agg(F.max("value")).first()[0]
    return f"{table_dir.rstrip('/')}/{version}" if version else None


def read_snapshot(spark: SparkSession, table_dir: str, fmt: str = "parquet",
                  schema: T.StructType | None = None) -> DataFrame | None:
    """The newest version of a table, or None when none was written."""
    path = latest_snapshot(spark, table_dir)
    if path is None:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def committed_attempts(spark: SparkSession, log_dir: str) -> list[str]:
    """Attempt folders of a log whose write job committed (they hold a ``_SUCCESS`` marker).

    A failed write can leave files behind (depending on the output committer);
    only committed attempts are read. One name per write, so the list is small.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{log_dir.rstrip('/')}/attempt=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern) or []
    return sorted(status.getPath().getParent().getName().split("=", 1)[1] for status in found)


def _committed_rows(spark: SparkSession, log_dir: str, schema: T.StructType, after: str = "") -> DataFrame | None:
    attempts = committed_attempts(spark, log_dir) if path_exists(spark, log_dir) else []
    folders = [f"{log_dir.rstrip('/')}/attempt={a}" for a in attempts if a > after]
    if not folders:
        return None
    full = T.StructType([*schema.fields, T.StructField("attempt", T.StringType())])
    return spark.read.schema(full).option("basePath", log_dir).parquet(*folders)


def append_batches(df: DataFrame, log_dir: str, batch_col: str) -> str:
    """Append rows partitioned by their batch key, in a new attempt folder."""
    out = f"{log_dir.rstrip('/')}/attempt=a{new_stamp()}"
    df.write.mode("errorifexists").partitionBy(batch_col).parquet(out)
    return out


def read_batches(spark: SparkSession, log_dir: str, schema: T.StructType,
                 batch_col: str, after: str = "") -> DataFrame:
    """All logged rows, from the newest committed attempt at each batch key.

    ``schema`` lists the data columns plus ``batch_col`` (a string); an empty
    or missing log gives an empty table of that schema. Attempts up to
    ``after`` are not read.
    """
    rows = _committed_rows(spark, log_dir, schema, after)
    if rows is None:
        return spark.createDataFrame([], schema)
    # The repartition keeps the two steps apart: grouped at once, all rows would be sorted by batch.
    attempts = rows.select(batch_col, "attempt").distinct().repartition(batch_col)
    chosen = attempts.groupBy(batch_col).agg(F.max("attempt").alias("attempt"))
    # One row per batch, sent to the log's rows: a shuffle by batch would put all rows of a batch into one task.
    return rows.join(F.broadcast(chosen), [batch_col, "attempt"], "left_semi").select(*schema.fieldNames())


def batch_keys(spark: SparkSession, log_dir: str, schema: T.StructType, batch_col: str) -> list[str]:
    """All batch keys in a log, in order."""
    rows = _committed_rows(spark, log_dir, schema)
    return sorted(r[0] for r in rows.select(batch_col).dropna().distinct().collect()) if rows is not None else []


def write_json(df: DataFrame, folder: str, single_file: bool = True) -> str:
    """Write JSON lines as the whole content of ``folder``; small reports go to one file."""
    return replace_output(df, folder, fmt="json", single_file=single_file)


def write_pairs(counts: DataFrame, dest: str, word: str = "word", count: str = "count", single_file: bool = False) -> None:
    """Write one ``(word,count)`` text line per row to a new folder; an existing folder is refused.

    ``single_file`` is for small results only.
    """
    lines = counts.select(F.format_string("(%s,%d)", F.col(word), F.col(count)).alias("value"))
    lines = lines.coalesce(1) if single_file else lines
    lines.write.mode("errorifexists").text(dest)
