"""Size checks for choosing a join strategy or storage layout. The checks do not trigger Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smelthouse.storage.scratch import pin


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``: file sizes for scans, worst case for joins and filters."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within :func:`get_broadcast_threshold`."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def materialize_unless_small(df: DataFrame) -> DataFrame:
    """Materialize a derived lookup table unless it is already known to be small enough to broadcast.

    The optimizer estimates an aggregate to be as large as its input. An accurate size often enables a
    broadcast join, which avoids shuffling the other side.
    """
    return df if fits_broadcast(df) else pin(df)


def materialize_if_shuffled(df: DataFrame) -> DataFrame:
    """Materialize ``df`` if re-evaluating it would repeat a shuffle."""
    return (
        pin(df)
        if "Exchange" in df._jdf.queryExecution().executedPlan().toString()
        else df
    )


def is_file_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a file scan with no transformations."""
    return df._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation" and bool(
        df.inputFiles()
    )
