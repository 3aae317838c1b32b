"""Smelthouse: a sales data warehouse on Spark, from CRM and ERP extracts to a published star schema."""
