"""The star schema: a customer dimension, a product dimension and the sales fact table.

Joins preserve unmatched rows, and duplicate natural keys in a source cause fan-out. These keys are
reported by the fan-out checks and are not deduplicated here.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smelthouse.concurrency import map_jobs
from smelthouse.functions.text import match_key, prefer
from smelthouse.operators.joins import Lookup, enrich, enrich_sparingly
from smelthouse.operators.numbering import add_row_numbers
from smelthouse.operators.versions import get_current_versions
from smelthouse.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES, GOLD_SCHEMAS
from smelthouse.sources.tables import Tables
from smelthouse.storage.sizes import (
    materialize_if_shuffled,
    fits_broadcast,
    materialize_unless_small,
)

FACT_COLUMNS = tuple(GOLD_SCHEMAS[FACT_SALES].names)
ENRICHED_FACT_COLUMNS = (
    *FACT_COLUMNS,
    "product_number",
    "category",
    "customer_id",
    "country",
    "gender",
)

_UNLIMITED = 2**30

# Maps silver column names to their analyst-facing names.
BUSINESS_NAMES = {
    "cst_id": "customer_id",
    "cst_key": "customer_number",
    "cst_firstname": "first_name",
    "cst_lastname": "last_name",
    "cst_marital_status": "marital_status",
    "cst_create_date": "create_date",
    "prd_id": "product_id",
    "cat_id": "category_id",
    "prd_key": "product_number",
    "prd_nm": "product_name",
    "prd_cost": "product_cost",
    "prd_line": "product_line",
    "prd_start_dt": "start_date",
    "sls_ord_num": "order_number",
    "sls_order_dt": "order_date",
    "sls_ship_dt": "shipping_date",
    "sls_due_dt": "due_date",
    "sls_sales": "sales_amount",
    "sls_quantity": "quantity",
    "sls_price": "price",
    "bdate": "birthdate",
    "cntry": "country",
    "cat": "category",
    "subcat": "subcategory",
}


def integrate_customers(silver: Tables) -> DataFrame:
    """Join CRM customers to their ERP records and resolve ``gender``, keeping the silver column names."""
    crm_key = match_key("cst_key")
    erp_key = match_key("cid")
    lookups = [
        Lookup(silver.demographics, crm_key, erp_key, ["bdate", "gen"]),
        Lookup(silver.locations, crm_key, erp_key, ["cntry"]),
    ]
    # A shuffle join reads the customers twice because it first samples them for hot keys.
    needs_shuffle = not all(fits_broadcast(lookup.entries) for lookup in lookups)
    joined = enrich(
        (
            materialize_if_shuffled(silver.customers)
            if needs_shuffle
            else silver.customers
        ),
        *lookups,
    )
    return joined.withColumn("gender", prefer(F.col("cst_gndr"), F.col("gen")))


def integrate_products(silver: Tables) -> DataFrame:
    """Join the current version of each product to its category, keeping the silver column names."""
    lookup = Lookup(
        silver.categories,
        match_key("cat_id"),
        match_key("id"),
        ["cat", "subcat", "maintenance"],
    )
    return enrich(get_current_versions(silver.products, "prd_end_dt"), lookup)


@dataclass(frozen=True)
class Dimension:
    """Defines how a dimension is built and joined to order lines.

    Attributes:
        table: Gold table name. The table's first column is the surrogate key.
        integrate: Joins the dimension's silver source tables.
        key_order: Returns the sort order for assigning surrogate keys. The remaining attributes break ties.
        natural_key: The attribute that order lines reference.
        line_key: The corresponding foreign key column in the silver order lines.
        comparable: Builds the normalised join key from either of those columns.
    """

    table: str
    integrate: Callable[[Tables], DataFrame]
    key_order: Callable[[], Sequence[Column | str]]
    natural_key: str
    line_key: str
    comparable: Callable[[str], Column]

    @property
    def key(self) -> str:
        return GOLD_SCHEMAS[self.table].names[0]

    @property
    def attributes(self) -> list[str]:
        return GOLD_SCHEMAS[self.table].names[1:]

    def rows(self, silver: Tables) -> DataFrame:
        """Return the dimension without its surrogate key."""
        return (
            self.integrate(silver)
            .withColumnsRenamed(BUSINESS_NAMES)
            .select(*self.attributes)
        )

    def build(self, silver: Tables) -> DataFrame:
        """Build the dimension with consecutive surrogate keys that are independent of input order."""
        return add_row_numbers(
            self.rows(silver), self.key, [*self.key_order(), *self.attributes]
        )

    def lookup(self, dimension_df: DataFrame, columns: Sequence[str]) -> Lookup:
        """Build a lookup that enriches silver order lines with the requested ``columns`` found in ``dimension_df``."""
        lookup_cols = [name for name in columns if name in dimension_df.columns]
        return Lookup(
            dimension_df,
            self.comparable(self.line_key),
            self.comparable(self.natural_key),
            lookup_cols,
        )


CUSTOMER_DIMENSION = Dimension(
    table=DIM_CUSTOMERS,
    integrate=integrate_customers,
    key_order=lambda: ["customer_id", "country", "gender", "birthdate"],
    natural_key="customer_id",
    line_key="sls_cust_id",
    comparable=F.col,
)
PRODUCT_DIMENSION = Dimension(
    table=DIM_PRODUCTS,
    integrate=integrate_products,
    key_order=lambda: ["start_date", match_key("product_number")],
    natural_key="product_number",
    line_key="sls_prd_key",
    comparable=match_key,
)
DIMENSIONS = (CUSTOMER_DIMENSION, PRODUCT_DIMENSION)


def build_fact(
    order_lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    columns: Sequence[str] = FACT_COLUMNS,
) -> DataFrame:
    """Join silver order lines to the dimensions to look up surrogate keys or other gold ``columns``.

    Each line is joined to the current version of its product, regardless of order date. No lines are dropped.
    """
    lookups = [
        PRODUCT_DIMENSION.lookup(products, columns),
        CUSTOMER_DIMENSION.lookup(customers, columns),
    ]
    return build_fact_from_lookups(order_lines, lookups, columns, enrich_sparingly)


def build_fact_from_lookups(
    order_lines: DataFrame,
    lookups: Sequence[Lookup],
    columns: Sequence[str] = FACT_COLUMNS,
    join_fn: Callable[..., DataFrame] = enrich,
) -> DataFrame:
    """Like :func:`build_fact`, but with caller-supplied dimension lookups."""
    # This coalesce merges no partitions; it only adds a whole-stage codegen boundary. When fused with two joins, date
    # cleaning can take twenty seconds to JIT-compile, during which the stage runs at a quarter of its normal speed.
    joined = join_fn(order_lines.coalesce(_UNLIMITED), *lookups)
    return joined.withColumnsRenamed(BUSINESS_NAMES).select(*columns)


class StarSchema(ABC):
    """Read interface to the star schema, used by reports."""

    @abstractmethod
    def dimension(self, dimension: Dimension, *columns: str) -> DataFrame:
        """Return the given columns of a dimension as a DataFrame suitable for repeated reads."""

    @abstractmethod
    def sales(self, *columns: str) -> DataFrame:
        """Return one row per fact row, with the given columns from the fact table and its two dimensions."""

    @property
    def customers(self) -> DataFrame:
        return self.dimension(CUSTOMER_DIMENSION, *GOLD_SCHEMAS[DIM_CUSTOMERS].names)

    @property
    def products(self) -> DataFrame:
        return self.dimension(PRODUCT_DIMENSION, *GOLD_SCHEMAS[DIM_PRODUCTS].names)

    @property
    def fact(self) -> DataFrame:
        return self.sales(*FACT_COLUMNS)


class DerivedStarSchema(StarSchema):
    """A star schema computed on demand from silver tables.

    Attributes are fetched in the same joins that build the fact table, and a dimension is sorted and numbered
    only if its surrogate key is requested.
    """

    def __init__(self, silver: Tables) -> None:
        self._silver = silver
        self._numbered: dict[str, DataFrame] = {}

    def dimension(self, dimension: Dimension, *columns: str) -> DataFrame:
        if dimension.table not in self._numbered:
            if dimension.key not in columns:
                return materialize_unless_small(
                    dimension.rows(self._silver).select(*columns)
                )
            self._numbered[dimension.table] = dimension.build(self._silver)
        return self._numbered[dimension.table].select(*columns)

    def sales(self, *columns: str) -> DataFrame:
        def project_dimension(dimension: Dimension) -> DataFrame:
            required = {dimension.natural_key, *columns}
            return self.dimension(
                dimension,
                *[
                    name
                    for name in GOLD_SCHEMAS[dimension.table].names
                    if name in required
                ],
            )

        order_lines = self._silver.sales
        customers, products = map_jobs(
            order_lines.sparkSession, project_dimension, DIMENSIONS
        )
        return build_fact(order_lines, customers, products, columns)


class StoredStarSchema(StarSchema):
    """A star schema backed by the three stored gold tables."""

    def __init__(self, tables: Mapping[str, DataFrame]) -> None:
        self._tables = tables

    def dimension(self, dimension: Dimension, *columns: str) -> DataFrame:
        return self._tables[dimension.table].select(*columns)

    def sales(self, *columns: str) -> DataFrame:
        lookups = [
            Lookup.by(
                dimension.key, self.dimension(dimension, dimension.key, *lookup_cols)
            )
            for dimension in DIMENSIONS
            if (
                lookup_cols := [
                    name for name in dimension.attributes if name in columns
                ]
            )
        ]
        return enrich_sparingly(self._tables[FACT_SALES], *lookups).select(*columns)
