"""Session settings for running the reports on a cluster.

``cluster_conf`` sizes shuffles and scans from the input volume so each task
handles about ``target_partition_bytes``, and turns on the adaptive features
the plans rely on: runtime broadcast of small derived join sides, skewed
partition splitting, coalescing of small shuffle partitions and rebalanced
writes.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MB = 1 << 20


def cluster_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 * MB) -> dict[str, str]:
    """Settings for a job reading about ``input_bytes`` on ``total_cores`` cores."""
    partitions = max(total_cores * 2, math.ceil(input_bytes / target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * MB),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(256 * MB),
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * MB),
        "spark.sql.autoBroadcastJoinThreshold": str(32 * MB),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes // 2),
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.filterPushdown": "true",
    }


def apply_conf(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """Sets runtime SQL settings on an existing session."""
    for key, value in conf.items():
        spark.conf.set(key, value)
    return spark
