"""Cleansing rules as ``Column -> Column`` functions, using only built-in Spark expressions."""
