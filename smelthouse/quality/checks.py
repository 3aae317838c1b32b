"""Data quality checks for the raw tables and the joins that build the dimensions. Each returns the failing rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smelthouse.frames import count_by, union_all, union_with_label
from smelthouse.functions.dates import int_to_date
from smelthouse.functions.faults import negative_or_null, out_of_order
from smelthouse.functions.money import total
from smelthouse.functions.text import match_key
from smelthouse.operators import checks
from smelthouse.operators.joins import Lookup, inner_join_lookup
from smelthouse.plans.gold import integrate_customers, integrate_products
from smelthouse.plans.layers import Layers
from smelthouse.plans.silver import (
    SALES_DATES,
    SALES_MEASURES,
    country_name,
    demographics_id,
    erp_gender,
    location_id,
)
from smelthouse.quality import rules
from smelthouse.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from smelthouse.storage.sizes import materialize_unless_small

PRIMARY_KEYS = {
    CUSTOMERS: "cst_id",
    PRODUCTS: "prd_id",
    DEMOGRAPHICS: "cid",
    LOCATIONS: "cid",
    CATEGORIES: "id",
}
UNPADDED_COLUMNS = {
    CUSTOMERS: ("cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"),
    PRODUCTS: ("prd_nm",),
    SALES: ("sls_ord_num",),
    DEMOGRAPHICS: ("cid",),
    LOCATIONS: ("cid",),
}
CODE_COLUMNS = {
    CUSTOMERS: ("cst_marital_status", "cst_gndr"),
    PRODUCTS: ("prd_line",),
    CATEGORIES: ("maintenance",),
}


def keys(layers: Layers) -> DataFrame:
    """Find null and duplicate primary keys in the five master tables."""
    violations = {
        table: checks.find_primary_key_violations(layers.bronze[table], key)
        for table, key in PRIMARY_KEYS.items()
    }
    return union_with_label("table_name", violations)


def padded_text(layers: Layers) -> DataFrame:
    """Find names, codes and keys with leading or trailing spaces."""
    violations = {
        table: checks.find_padded_values(layers.bronze[table], cols)
        for table, cols in UNPADDED_COLUMNS.items()
    }
    return union_with_label("table_name", violations)


def padded_categories(layers: Layers) -> DataFrame:
    """Find category rows with untrimmed values. Silver copies this table as is, so analysts see the padding."""
    categories = layers.bronze.categories
    return checks.find_padded_rows(categories, categories.columns)


def product_costs(layers: Layers) -> DataFrame:
    """Find product versions with a null or negative cost."""
    violations = layers.bronze.products.filter(negative_or_null(F.col("prd_cost")))
    return violations.select("prd_id", "prd_key", "prd_cost")


def product_dates(layers: Layers) -> DataFrame:
    """Find product versions whose source end date precedes their start date."""
    violations = layers.bronze.products.filter(
        out_of_order(F.col("prd_start_dt"), F.col("prd_end_dt"))
    )
    return violations.select(
        "prd_id", "prd_key", "prd_nm", "prd_start_dt", "prd_end_dt", "prd_cost"
    )


def order_dates(layers: Layers) -> DataFrame:
    """Find order lines with an invalid order date, with the reason. The missing-date sentinel 0 is shown as null."""
    flagged = layers.bronze.sales.select(
        "sls_ord_num", *SALES_DATES, rules.order_date_violation().alias("reason")
    )
    return flagged.dropna(subset="reason").withColumn(
        "sls_order_dt", F.nullif("sls_order_dt", F.lit(0))
    )


def sales_date_order(layers: Layers) -> DataFrame:
    """Find order lines whose raw order date is greater than the shipping or due date. Output dates are parsed."""
    violations = layers.bronze.sales.filter(rules.has_misordered_dates())
    return violations.select(
        "sls_ord_num", *[int_to_date(F.col(name)).alias(name) for name in SALES_DATES]
    )


def sales_measures(layers: Layers) -> DataFrame:
    """Count order lines per invalid combination of amount, quantity and price, sorted by those columns."""
    violations = layers.bronze.sales.filter(rules.has_invalid_measures())
    return count_by(violations, *SALES_MEASURES).orderBy(*SALES_MEASURES)


def birthdates(layers: Layers) -> DataFrame:
    """Find implausibly old or future birthdates, with their row counts."""
    flagged = layers.bronze.demographics.withColumn(
        "reason", rules.birthdate_violation(layers.today)
    )
    return count_by(flagged.filter(F.isnotnull("reason")), "bdate", "reason")


def code_domains(layers: Layers) -> DataFrame:
    """List the distinct raw values in the code columns."""
    return union_all(
        checks.spellings(layers.bronze[table], cols)
        for table, cols in CODE_COLUMNS.items()
    )


def code_mappings(layers: Layers) -> DataFrame:
    """List each raw ERP gender and country value with the cleaned value it maps to."""
    genders = checks.audit_code_mapping(layers.bronze.demographics, "gen", erp_gender)
    return genders.unionByName(
        checks.audit_code_mapping(layers.bronze.locations, "cntry", country_name)
    )


def sales_customers(layers: Layers) -> DataFrame:
    """Find order lines that reference a customer missing from the silver layer."""
    return rules.sales_customer_fk(layers.silver).orphans(
        layers.bronze.sales.select("sls_ord_num", "sls_cust_id")
    )


def sales_products(layers: Layers) -> DataFrame:
    """Find order lines that reference a product missing from the silver layer."""
    return rules.sales_product_fk(layers.silver).orphans(
        layers.bronze.sales.select("sls_ord_num", "sls_prd_key")
    )


def erp_customers(layers: Layers) -> DataFrame:
    """Return the raw and cleaned ids of ERP rows with no matching CRM customer."""
    customer_fk = rules.erp_customer_fk(layers.silver, F.col("cid"))
    orphans = {
        table: customer_fk.orphans(
            layers.bronze[table].select(
                F.col("cid").alias("raw_cid"), cleaned_id.alias("cid")
            )
        )
        for table, cleaned_id in _cleaned_erp_ids().items()
    }
    return union_with_label("table_name", orphans)


def references_null_aware(layers: Layers) -> DataFrame:
    """Count orphans per foreign key, along with ``n_certain``, the count that SQL's ``NOT IN`` would report.

    A single null parent key makes ``NOT IN`` return no rows, so a hand-written check can pass incorrectly.
    """
    bronze = layers.bronze
    silver = layers.silver
    erp_ids = _cleaned_erp_ids()
    fk_checks = {
        "sales_customers": (bronze.sales, rules.sales_customer_fk(silver)),
        "sales_products": (bronze.sales, rules.sales_product_fk(silver)),
        "demographics": (
            bronze.demographics,
            rules.erp_customer_fk(silver, erp_ids[DEMOGRAPHICS]),
        ),
        "locations": (
            bronze.locations,
            rules.erp_customer_fk(silver, erp_ids[LOCATIONS]),
        ),
    }
    return union_with_label(
        "check_name", {name: _count_orphans(*args) for name, args in fk_checks.items()}
    )


def customer_fanout(layers: Layers) -> DataFrame:
    """Find customers that fan out in the ERP joins, using counts per key to avoid building the Cartesian product."""
    silver, erp_key = layers.silver, match_key("cid")
    counts = checks.count_keys_by_source(
        {
            "n_demographics": (silver.demographics, erp_key),
            "n_locations": (silver.locations, erp_key),
        }
    )
    n_rows = F.greatest("n_demographics", F.lit(1)) * F.greatest(
        "n_locations", F.lit(1)
    )
    duplicate_keys = materialize_unless_small(
        counts.withColumn("n_rows", n_rows).filter(F.col("n_rows") > 1)
    )
    customers = silver.customers.select("cst_id", match_key("cst_key").alias("key"))
    return inner_join_lookup(customers, Lookup.by("key", duplicate_keys)).drop("key")


def product_fanout(layers: Layers) -> DataFrame:
    """Find duplicate product numbers in the product dimension, which fan out the join to sales."""
    return checks.find_duplicate_keys(integrate_products(layers.silver), "prd_key")


def gender_sources(layers: Layers) -> DataFrame:
    """Count each combination of CRM gender, ERP gender and the resolved gender used in the dimension."""
    customers = integrate_customers(layers.silver).withColumnsRenamed(
        {"cst_gndr": "crm_gender", "gen": "erp_gender"}
    )
    return count_by(customers, "crm_gender", "erp_gender", "gender").orderBy(
        "crm_gender", "erp_gender"
    )


def _cleaned_erp_ids() -> dict[str, Column]:
    return {
        DEMOGRAPHICS: demographics_id(F.col("cid")),
        LOCATIONS: location_id(F.col("cid")),
    }


def _count_orphans(child_df: DataFrame, foreign_key: rules.ForeignKey) -> DataFrame:
    counts = checks.count_keys_by_source(
        {
            "children": (child_df, foreign_key.key),
            "parents": (foreign_key.parent, foreign_key.parent_key),
        }
    )
    is_null_key = F.isnull("key")
    n_orphans = total(F.when(~is_null_key & (F.col("parents") == 0), F.col("children")))
    n_null_parents = total(F.when(is_null_key, F.col("parents")))
    n_not_in = (
        F.when(total("parents") == 0, total("children"))
        .when(n_null_parents > 0, 0)
        .otherwise(n_orphans)
    )
    return counts.agg(
        n_orphans.alias("n_orphans"),
        total(F.when(is_null_key, F.col("children"))).alias("null_children"),
        n_null_parents.alias("null_parents"),
        n_not_in.alias("n_certain"),
    )
