"""Shuffle file cleanup that limits a multi-shuffle job's disk usage to that of its largest step."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from smelthouse.session import changed_settings


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete shuffle files as each write in this context finishes, rather than at garbage collection."""
    return changed_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
