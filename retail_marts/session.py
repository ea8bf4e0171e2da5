"""SparkSession builder with settings tuned for these jobs. The jobs also run on any other session."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A refresh or snapshot runs dozens of queries; the default of 100 entries would cause repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let identical stages share one generated class, regardless of their position in the query plan.
    "spark.sql.codegen.useIdInClassName": "false",
    # Avoid overhead that costs more than a small report itself: Python call site capture, plan
    # descriptions for the Spark UI, and per-session class loaders.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
}

SINGLE_MACHINE_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 1),
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    # Listing a few thousand local folders on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # On a local disk, the default manager spawns several processes for each checkpoint file it renames.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("retail_marts").config(map=DEFAULT_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=SINGLE_MACHINE_SETTINGS if master.startswith("local") else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()
