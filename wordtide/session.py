"""Session settings and shared-storage locations.

Library functions take a ``SparkSession`` from the caller; nothing here is
required. ``build_session`` is a convenience for command-line runs and tests.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC times, adaptive execution with skew handling.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Remove checkpointed lineage cuts once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    builder = SparkSession.builder.master(master).appName("wordtide")
    for k, v in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Stream checkpoints, staged rows and lineage cuts live under it, so they
    survive the loss of any executor. Raises if the session has none.
    """
    d = spark.sparkContext.getCheckpointDir() or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return d.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
