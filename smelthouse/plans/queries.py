"""Queries that derive the silver and gold tables from a directory of typed extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smelthouse.plans.layers import read_layers


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each CRM customer, with names trimmed and codes mapped to labels."""
    return read_layers(spark, data_dir).silver.customers


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product versions with split keys, each ending the day before the next version starts."""
    return read_layers(spark, data_dir).silver.products


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order lines with parsed dates and repaired amounts and prices."""
    return read_layers(spark, data_dir).silver.sales


def silver_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERP birthdates and genders, keyed by CRM customer number."""
    return read_layers(spark, data_dir).silver.demographics


def silver_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERP locations with country codes mapped to names, keyed by CRM customer number."""
    return read_layers(spark, data_dir).silver.locations


def silver_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ERP categories as received, with a load timestamp."""
    return read_layers(spark, data_dir).silver.categories


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with combined CRM and ERP attributes and surrogate keys 1..N."""
    return read_layers(spark, data_dir).star.customers


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current products with their categories and surrogate keys 1..N."""
    return read_layers(spark, data_dir).star.products


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned order lines that reference both dimensions by surrogate key."""
    return read_layers(spark, data_dir).star.fact
