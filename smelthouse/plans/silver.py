"""The silver layer. Each table is a cleaned version of the bronze table with the same name.

Cleaning repairs values that can be derived and leaves the rest for the quality checks to report. Negative costs,
implausible dates, unusual quantities, orphans and duplicate ERP ids are kept. Only the customer table drops rows.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smelthouse import schemas
from smelthouse.functions.dates import int_to_date, null_if_future, time_literal
from smelthouse.functions.money import repair_amount, repair_price
from smelthouse.functions.text import (
    UNKNOWN,
    decode,
    match_key,
    remove_text,
    strip_prefix,
)
from smelthouse.operators.versions import derive_end_dates, get_latest_per_key
from smelthouse.sources.tables import Tables

# Mappings from source system codes to warehouse labels.
MARITAL_STATUSES = {"M": "Married", "S": "Single"}
CRM_GENDERS = {"F": "Female", "M": "Male"}
ERP_GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRIES = {
    "": UNKNOWN,
    "DE": "Germany",
    "US": "United States",
    "USA": "United States",
}

# Prefix on customer numbers in the ERP demographics table.
ERP_ID_PREFIX = "NAS"

# A raw product key is a category code of this length, one separator, and the product number.
CATEGORY_CODE_LENGTH = 5

SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
SALES_MEASURES = ("sls_sales", "sls_quantity", "sls_price")


def build_silver_layer(
    bronze: Tables, run_time: datetime, strict_dates: bool = False
) -> Tables:
    """Build all six silver tables with the same load timestamp."""
    cleaners = {
        schemas.CUSTOMERS: clean_customers,
        schemas.PRODUCTS: clean_products,
        schemas.SALES: partial(clean_sales, strict_dates=strict_dates),
        schemas.DEMOGRAPHICS: partial(clean_demographics, today=run_time.date()),
        schemas.LOCATIONS: clean_locations,
        schemas.CATEGORIES: lambda categories: categories,
    }
    return Tables(
        lambda table: with_load_time(cleaners[table](bronze[table]), run_time)
    )


def with_load_time(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add a load timestamp, using ``run_time`` instead of the wall clock so that reruns write identical rows."""
    return df.withColumn(schemas.LOAD_TIME_COLUMN, time_literal(run_time))


def newest_customer_records(raw: DataFrame) -> DataFrame:
    """Return the latest raw record for each customer id. Records with a null id are dropped."""
    return get_latest_per_key(raw, ["cst_id"], "cst_create_date")


def standardise_customers(customers: DataFrame) -> DataFrame:
    """Trim customer names and map marital status and gender codes to labels."""
    return customers.withColumns(
        {
            "cst_firstname": F.trim("cst_firstname"),
            "cst_lastname": F.trim("cst_lastname"),
            "cst_marital_status": decode("cst_marital_status", MARITAL_STATUSES),
            "cst_gndr": decode("cst_gndr", CRM_GENDERS),
        }
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Deduplicate customers to the latest record per id and standardise them."""
    return standardise_customers(newest_customer_records(raw))


def split_product_key(raw_key: Column) -> tuple[Column, Column]:
    """Split a raw product key into its category id (in ERP format) and product number."""
    category_id = F.replace(
        F.substring(raw_key, 1, CATEGORY_CODE_LENGTH), F.lit("-"), F.lit("_")
    )
    return category_id, F.substr(raw_key, F.lit(CATEGORY_CODE_LENGTH + 2))


def with_derived_end_date(raw: DataFrame) -> DataFrame:
    """Add ``derived_end``, the day before the next version of the same raw product key starts."""
    tiebreakers = ["prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"]
    return derive_end_dates(
        raw, match_key("prd_key"), "prd_start_dt", tiebreakers, "derived_end"
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Clean all product versions, splitting their keys and replacing the unreliable source end dates."""
    category_id, product_number = split_product_key(F.col("prd_key"))
    return with_derived_end_date(raw).select(
        "prd_id",
        category_id.alias("cat_id"),
        product_number.alias("prd_key"),
        "prd_nm",
        F.coalesce("prd_cost", F.lit(0)).alias("prd_cost"),
        decode("prd_line", PRODUCT_LINES).alias("prd_line"),
        F.col("prd_start_dt").cast("date"),
        F.col("derived_end").alias("prd_end_dt"),
    )


def repair_sales_measures() -> dict[str, Column]:
    """Return expressions that repair a raw order line's amount and price, keyed by column name."""
    measures = [F.col(name) for name in SALES_MEASURES]
    return {"sls_sales": repair_amount(*measures), "sls_price": repair_price(*measures)}


def clean_sales(raw: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Parse order line dates and repair measures. Requires no shuffle and supports streaming DataFrames."""
    parsed_dates = {
        name: int_to_date(F.col(name), strict_dates) for name in SALES_DATES
    }
    return raw.withColumns(parsed_dates | repair_sales_measures())


def demographics_id(raw_id: Column) -> Column:
    """Extract the customer number from an ERP demographics id."""
    return strip_prefix(raw_id, ERP_ID_PREFIX)


def location_id(raw_id: Column) -> Column:
    """Extract the customer number from an ERP location id."""
    return remove_text(raw_id, "-")


def erp_gender(code: Column) -> Column:
    """Map an ERP gender code, either a letter or a full word, to its label."""
    return decode(code, ERP_GENDERS)


def country_name(code: Column) -> Column:
    """Map known country codes to names. Unmapped values are assumed to be names already."""
    return decode(code, COUNTRIES, keep_unmapped=True)


def clean_demographics(raw: DataFrame, today: date) -> DataFrame:
    """Convert ERP ids to CRM customer numbers, standardise genders and null out birthdates after ``today``."""
    return raw.withColumns(
        {
            "cid": demographics_id(F.col("cid")),
            "bdate": null_if_future(F.col("bdate"), today),
            "gen": erp_gender(F.col("gen")),
        }
    )


def clean_locations(raw: DataFrame) -> DataFrame:
    """Convert ERP location ids to CRM customer numbers and country codes to names."""
    return raw.withColumns(
        {"cid": location_id(F.col("cid")), "cntry": country_name(F.col("cntry"))}
    )
