"""A common interface to the six source tables, regardless of where they are read from."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from smelthouse import schemas
from smelthouse.concurrency import map_jobs
from smelthouse.storage.locations import Location


class Tables(Mapping[str, DataFrame]):
    """Bronze or silver tables keyed by feed name. Each is loaded lazily on first access."""

    def __init__(self, load_table: Callable[[str], DataFrame]) -> None:
        self._open = cache(load_table)

    @classmethod
    def opened_together(
        cls, spark: SparkSession, load_table: Callable[[str], DataFrame]
    ) -> Tables:
        """Load all six tables eagerly and concurrently. Use when loading a table triggers a Spark job."""
        tables = dict(
            zip(schemas.FEEDS, map_jobs(spark, load_table, schemas.FEEDS), strict=True)
        )
        return cls(lambda feed: tables[feed])

    def __getitem__(self, feed: str) -> DataFrame:
        return self._open(feed)

    def __iter__(self) -> Iterator[str]:
        return iter(schemas.FEEDS)

    def __len__(self) -> int:
        return len(schemas.FEEDS)

    @property
    def customers(self) -> DataFrame:
        return self[schemas.CUSTOMERS]

    @property
    def products(self) -> DataFrame:
        return self[schemas.PRODUCTS]

    @property
    def sales(self) -> DataFrame:
        return self[schemas.SALES]

    @property
    def demographics(self) -> DataFrame:
        return self[schemas.DEMOGRAPHICS]

    @property
    def locations(self) -> DataFrame:
        return self[schemas.LOCATIONS]

    @property
    def categories(self) -> DataFrame:
        return self[schemas.CATEGORIES]


def read_raw_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read the typed ``<feed>.parquet`` extracts in ``data_dir`` using their bronze schemas."""
    base_dir = Location(spark, data_dir)
    return Tables(
        lambda feed: spark.read.schema(schemas.BRONZE_SCHEMAS[feed]).parquet(
            (base_dir / f"{feed}.parquet").path
        )
    )
