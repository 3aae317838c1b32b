"""A container for the three medallion layers, used as input to checks, reports and models."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import SparkSession

from smelthouse.plans.gold import DerivedStarSchema, StarSchema
from smelthouse.plans.silver import build_silver_layer
from smelthouse.sources.tables import Tables, read_raw_tables

# Fixed run timestamp for the built-in queries, so the same extracts always produce the same rows.
DEFAULT_RUN_TIME = datetime(2025, 1, 1)


@dataclass(frozen=True)
class Layers:
    """The bronze, silver and gold layers as of one run time, either stored or computed on demand."""

    bronze: Tables
    silver: Tables
    star: StarSchema
    run_time: datetime

    @classmethod
    def derive(cls, bronze: Tables, run_time: datetime) -> Layers:
        """Lazily derive the silver and gold layers from the bronze tables."""
        silver = build_silver_layer(bronze, run_time)
        return cls(bronze, silver, DerivedStarSchema(silver), run_time)

    @property
    def today(self) -> date:
        return self.run_time.date()


def read_layers(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> Layers:
    """Derive all layers from the typed extracts in ``data_dir``."""
    return Layers.derive(read_raw_tables(spark, data_dir), run_time)
