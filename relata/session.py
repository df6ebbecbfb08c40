"""Session settings and the shared work folder.

Jobs that write snapshots, checkpoints or streaming state need a folder that
every executor can reach. On a cluster that folder is the one named by
``spark.checkpoint.dir``; this module reads it from the session and only
creates a folder of its own when the session runs in local mode and the
setting is unset.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for. AQE coalesces small shuffle partitions
# and splits skewed join partitions at run time; the broadcast threshold is
# kept at Spark's default so only sides Spark has measured are broadcast.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpoints are deleted once no DataFrame refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
LOCAL_SHUFFLE_PARTITIONS = 8
ROWS_PER_TASK = 2_000_000


def build_session(master: str = "local[*]", app_name: str = "relata",
                  shuffle_partitions: int | None = None, driver_memory: str = "8g",
                  extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs expect.

    In local mode the driver JVM runs every task, so its heap is the only
    memory setting that matters, and few shuffle partitions are enough. On a
    cluster their number stays as configured there unless it is given.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions or master.startswith("local"):
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions or LOCAL_SHUFFLE_PARTITIONS)
    conf["spark.driver.memory"] = driver_memory
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``. When it is unset and the session runs in
    local mode, a fresh folder is created and registered; on a cluster an
    unset folder is an error, since a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc._jsc.sc().getCheckpointDir().get()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="relata-")
    sc.setCheckpointDir(folder)
    return sc._jsc.sc().getCheckpointDir().get()


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique path below the shared folder for one job's output."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/relata-work/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """``df`` checkpointed to the shared checkpoint folder (eager).

    Used to compute a result once when several later steps read it, and to
    cut long lineage; a lost executor then recomputes from the checkpoint.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def spread(df):
    """``df`` dealt evenly to at least one partition per core.

    For steps that make many rows out of few: Spark sizes partitions by what goes into a step.
    """
    spark = df.sparkSession
    return df.repartition(max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism))


def dealt(df, made: int, *keys: str):
    """``df`` dealt by ``keys`` to at least one partition per core, so that none makes many more than ROWS_PER_TASK rows.

    ``made`` is the number of rows that the next step makes out of all of ``df``.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, made // ROWS_PER_TASK + 1), *keys)
