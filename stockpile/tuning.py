"""Session settings sized to the data, for running the jobs on a cluster.

The jobs leave physical choices to Catalyst and AQE; these settings give
them room to work at scale. Shuffle partitions are sized so that each
post-shuffle partition holds about ``target_partition_bytes`` before AQE
coalesces small ones; scans split files at the same size; skewed join
partitions are split; small sides up to ``broadcast_bytes`` are broadcast
once their runtime size is known; and streaming state lives in RocksDB so
it can exceed executor memory.
"""

from __future__ import annotations

import math

DEFAULT_PARTITION_BYTES = 256 * 1024 * 1024
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def cluster_conf(
    input_bytes: int,
    total_cores: int,
    target_partition_bytes: int = DEFAULT_PARTITION_BYTES,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> dict[str, str]:
    """Spark settings for jobs reading about ``input_bytes`` on ``total_cores`` executor cores.

    The shuffle partition count is the input size over the target size,
    and at least one per core; AQE then merges the partitions that
    aggregation has made small.
    """
    waves = math.ceil(input_bytes / target_partition_bytes)
    partitions = max(total_cores, waves)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
