"""Session defaults and the shared work folder.

Jobs that write intermediate or final tables put them under the folder the
cluster names in ``spark.checkpoint.dir`` (else under the warehouse folder).  That folder must be shared by all
executors (HDFS, S3, ABFS ...); a machine-local folder would lose data when an
executor is lost.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

#: Settings every job relies on.  UTC keeps timestamp rendering independent of
#: the machine; business time (UTC-3) is handled explicitly by the functions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Small tables with many day folders are still written by several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Stored table statistics (see the analyse jobs) feed join reordering.
    "spark.sql.cbo.enabled": "true",
    "spark.sql.cbo.joinReorder.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "retailake", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def workspace(spark: SparkSession) -> str:
    """Shared folder for tables written by jobs: the session's checkpoint dir."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        # The warehouse folder is where managed tables live, so a cluster
        # configures it on shared storage too.
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_retailake_work"
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point checkpoints at the workspace where the session names no folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(workspace(spark))


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the workspace for one run of one job."""
    return f"{workspace(spark)}/{label}-{uuid.uuid4().hex[:12]}"


#: Shuffles that jobs with large sorted aggregates run with: many small partitions, of which Spark joins
#: neighbours up to the advisory size.  A task holds its rows unpacked, many times their size in the shuffle.
SMALL_TASKS_CONF = {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
                    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}


@contextmanager
def settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Run the jobs started inside with ``conf``; the session's own settings return afterwards."""
    before = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def small_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Run the jobs started inside with little data per task."""
    return settings(spark, SMALL_TASKS_CONF)
