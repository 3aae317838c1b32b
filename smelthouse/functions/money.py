"""Repair rules that restore ``amount = quantity x price`` on an order line.

Both rules take the raw values and must not be chained. Arithmetic uses 64-bit integers, and a result
that overflows the 32-bit money columns fails the job whether or not the session runs in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def repair_amount(amount: Column, quantity: Column, price: Column) -> Column:
    """Return quantity times absolute price. If that is null, fall back to the source amount when positive."""
    expected_amount = quantity * F.abs(price.cast("bigint"))
    return F.coalesce(_checked_int_cast(expected_amount), F.when(amount > 0, amount))


def repair_price(amount: Column, quantity: Column, price: Column) -> Column:
    """Return the source price if positive, otherwise amount divided by quantity, truncated toward zero."""
    derived_price = F.call_function(
        "div", amount.cast("bigint"), F.nullif(quantity, F.lit(0))
    )
    return F.when(price > 0, price).otherwise(_checked_int_cast(derived_price))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def _checked_int_cast(value: Column) -> Column:
    overflow_error = F.raise_error(
        F.lit("a repaired amount or price does not fit 32 bits")
    )
    return F.when(~value.between(_INT_MIN, _INT_MAX), overflow_error).otherwise(
        value.cast("int")
    )
