"""Spark session settings and the shared storage folder.

Jobs that write tables, cut lineage or keep streaming state need a folder every
executor can reach. On a cluster that folder is the one the session names in
``spark.checkpoint.dir``; jobs read it from the session. Only a local session
without that setting (tests, a laptop run) gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state that outgrows executor memory goes to local disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "postventa", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume (UTC, adaptive execution)."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, creating a local one if a local
    session has none. A non-local session without the setting is an error."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="postventa-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared folder, so that later steps
    neither repeat it nor depend on the executors that made it."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a Parquet table of its own in the shared folder and read back.

    Like ``checkpointed``, but compressed and with sizes the optimizer can use."""
    folder = f"{shared_dir(df.sparkSession)}/stage-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def output_location(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Where a job writes table ``name``: ``location`` if given, else a folder of that
    name under the configured shared folder, where later sessions find it again."""
    if location:
        return location.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{shared.rstrip('/')}/tables/{name}"
