"""Row-level data quality checks. Each predicate is true for a violation, and false or null for a passing row."""

from __future__ import annotations

import operator
from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from smelthouse.functions.dates import has_eight_digits, int_to_date


def any_violation(*conditions: Column) -> Column:
    """Return true if any condition is true, even when others are null."""
    return reduce(operator.or_, conditions)


def negative_or_null(value: Column) -> Column:
    return value.isNull() | (value < 0)


def out_of_order(first: Column, *later_values: Column) -> Column:
    """Check whether ``first`` is greater than any of ``later_values``. Equal values pass."""
    return any_violation(*[first > value for value in later_values])


def broken_measures(amount: Column, quantity: Column, price: Column) -> Column:
    """Flag an order line unless all three measures are positive and amount = quantity x price. Never null."""
    is_valid = (
        (quantity > 0) & (price > 0) & (amount == quantity.cast("bigint") * price)
    )
    return ~is_valid.eqNullSafe(True)


def int_date_violation(number: Column, min_date: date, max_date: date) -> Column:
    """Return the first violation code for a ``yyyyMMdd`` integer, or null if the value is valid or null."""
    lower_bound, upper_bound = (
        int(day.strftime("%Y%m%d")) for day in (min_date, max_date)
    )
    return (
        F.when(number <= 0, "not_positive")
        .when(~has_eight_digits(number), "wrong_length")
        .when(~number.between(lower_bound, upper_bound), "out_of_range")
        .when(number.isNotNull() & int_to_date(number).isNull(), "not_a_date")
    )
