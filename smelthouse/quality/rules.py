"""Business validation rules shared by batch checks, the stream monitor and reports."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smelthouse.functions.dates import day_literal, within
from smelthouse.functions.faults import (
    broken_measures,
    int_date_violation,
    out_of_order,
)
from smelthouse.functions.text import is_padded, match_key
from smelthouse.operators.joins import Lookup, find_orphans
from smelthouse.plans.silver import SALES_DATES, SALES_MEASURES
from smelthouse.sources.tables import Tables

# Inclusive bounds for valid dates.
MIN_SALE_DATE = date(2000, 1, 1)
MAX_SALE_DATE = date(2050, 1, 1)
MIN_BIRTHDATE = date(1925, 1, 1)


def is_plausible_sale_date(date_col: str) -> Column:
    return within(F.col(date_col), MIN_SALE_DATE, MAX_SALE_DATE)


def order_date_violation() -> Column:
    """Return the reason a raw order date is invalid, or null if there is no violation."""
    return int_date_violation(F.col("sls_order_dt"), MIN_SALE_DATE, MAX_SALE_DATE)


def has_misordered_dates() -> Column:
    """Check whether the order date of a raw or cleaned line is after its ship date or due date."""
    return out_of_order(*map(F.col, SALES_DATES))


def has_invalid_measures() -> Column:
    """Check whether the amount, quantity and price of a raw or cleaned order line are inconsistent."""
    return broken_measures(*map(F.col, SALES_MEASURES))


def order_line_violation_conditions() -> dict[str, Column]:
    """Return the violation condition for each row-level check on raw order lines."""
    return {
        "check_padded_text": is_padded(F.col("sls_ord_num")),
        "check_order_dates": order_date_violation().isNotNull(),
        "check_sales_date_order": has_misordered_dates(),
        "check_sales_measures": has_invalid_measures(),
    }


def orphan_conditions() -> dict[str, Column]:
    """Return the condition for each orphan check. Requires the flags from :func:`build_sales_parent_lookups`."""
    return {
        "check_sales_customers": F.isnotnull("sls_cust_id") & F.isnull("customer"),
        "check_sales_products": F.isnotnull("sls_prd_key") & F.isnull("product"),
    }


def birthdate_violation(today: date) -> Column:
    """Return ``too_old`` or ``future`` for an out-of-range ERP birthdate, otherwise null."""
    birthdate = F.col("bdate")
    return F.when(birthdate < day_literal(MIN_BIRTHDATE), "too_old").when(
        birthdate > day_literal(today), "future"
    )


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key that references a cleaned parent table."""

    parent: DataFrame
    key: Column
    parent_key: Column

    def orphans(self, df: DataFrame) -> DataFrame:
        """Return rows with a non-null key that has no match in the parent table."""
        return find_orphans(df, self.parent, self.key, self.parent_key)

    def presence(self, flag: str) -> Lookup:
        """Build a lookup that sets ``flag`` on rows whose key exists in the parent table."""
        return Lookup.presence(self.parent, self.key, self.parent_key, flag)


def sales_customer_fk(silver: Tables) -> ForeignKey:
    return ForeignKey(silver.customers, F.col("sls_cust_id"), F.col("cst_id"))


def sales_product_fk(silver: Tables) -> ForeignKey:
    """Return the sales-to-product foreign key, which matches both current and historical product versions."""
    return ForeignKey(silver.products, match_key("sls_prd_key"), match_key("prd_key"))


def build_sales_parent_lookups(silver: Tables) -> list[Lookup]:
    """Build lookups that set the ``customer`` and ``product`` flags on order lines whose parent row exists."""
    return [
        sales_customer_fk(silver).presence("customer"),
        sales_product_fk(silver).presence("product"),
    ]


def erp_customer_fk(silver: Tables, cleaned_id: Column) -> ForeignKey:
    return ForeignKey(silver.customers, match_key(cleaned_id), match_key("cst_key"))
