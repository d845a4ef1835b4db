"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import uuid

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution (runtime
# broadcast of small sides after measuring them, partition coalescing and skew
# splitting) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "adpulse", shared: str | None = None
) -> SparkSession:
    """A session with the settings above; for tests and single-machine runs.
    ``shared`` names the folder for intermediate tables (``spark.checkpoint.dir``)
    where the Spark configuration doesn't name one."""
    builder = SparkSession.builder.master(master).appName(app)
    if shared and "spark.checkpoint.dir" not in dict(SparkConf().getAll()):
        builder = builder.config("spark.checkpoint.dir", shared)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``, else the context's
    checkpoint folder. Without either there is no place that all executors share."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/adpulse/{name}-{uuid.uuid4().hex}"
