"""Task sizing for memory-intensive steps, such as exact distinct counts.

Spark sizes tasks by compressed bytes, but a narrow row takes about 20 times as much space in a hash table or sort.
The number of shuffle partitions is also capped at a fixed value, so each partition grows with the input.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from smelthouse.session import changed_settings

TARGET_TASK_BYTES = 8 * 1024**2
INPUT_BYTES_PER_PARTITION = 3 * 1024**2
MAX_PARTITIONS = 32_768


def limit_task_size(*inputs: DataFrame) -> AbstractContextManager[None]:
    """Temporarily configure the session so that task count, rather than task size, scales with ``inputs``.

    Session settings that already give smaller tasks are preserved. Results must be written inside the block.
    """
    spark = inputs[0].sparkSession
    conf = spark._jsparkSession.sessionState().conf()
    advisory_bytes = conf.getConf(conf.ADVISORY_PARTITION_SIZE_IN_BYTES())
    required_partitions = min(
        sum(map(_estimate_source_bytes, inputs)) // INPUT_BYTES_PER_PARTITION,
        MAX_PARTITIONS,
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": min(
            TARGET_TASK_BYTES, conf.filesMaxPartitionBytes()
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": min(
            TARGET_TASK_BYTES, advisory_bytes
        ),
        "spark.sql.shuffle.partitions": max(
            required_partitions, conf.defaultNumShufflePartitions()
        ),
    }
    return changed_settings(
        spark, {name: str(value) for name, value in settings.items()}
    )


def _estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the sources of ``rows``, ignoring sources of unknown size."""
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < default_size)
