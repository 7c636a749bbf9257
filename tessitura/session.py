"""Session construction and the shared working folder.

Jobs that persist state (curated tables, streaming checkpoints, fitted models)
write below one root folder. On a cluster that root must be shared storage, so
it is taken from the session's ``spark.checkpoint.dir`` setting. Only a local
session may fall back to a fresh private folder when the setting is absent.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tessitura", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """Return the shared folder for job state, as named by ``spark.checkpoint.dir``.

    The value set on the session wins, then the context's checkpoint folder. A
    local session without either gets a new private folder; a cluster session
    without either is an error, because executor-local folders do not survive
    the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
        root = tempfile.mkdtemp(prefix="tessitura-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used instead of ``cache()`` for results that are read several times: a
    checkpoint survives the loss of an executor and is never confused with a
    later read of the same input path.
    """
    storage_root(df.sparkSession)
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def saved(df, name: str):
    """``df`` computed once into a new folder below the storage root, and read back from there.

    Later steps don't recompute it and the loss of an executor doesn't lose it.
    """
    path = f"{storage_root(df.sparkSession)}/tessitura/steps/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Layout version of job state (logs, checkpoints, snapshots). Change it when a job's state
# layout changes, so new code starts from fresh folders instead of resuming incompatible state.
STATE_FORMAT = "state-4"
# Session setting that separates the state of different environments (for example staging and
# production, or independent benchmark runs) below one storage root.
STATE_NAMESPACE = "spark.tessitura.stateNamespace"


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs, below the storage root.

    The inputs (paths or parameters) and the state layout version are hashed,
    so reruns over the same input find their earlier state and runs over
    other inputs never share it.
    """
    namespace = spark.conf.get(STATE_NAMESPACE, "")
    digest = hashlib.sha1("\x1f".join((STATE_FORMAT, namespace, *inputs)).encode()).hexdigest()[:12]
    return f"{storage_root(spark)}/tessitura/{job}/{digest}"
