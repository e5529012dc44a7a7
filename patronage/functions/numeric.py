"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_div(num: Column, den: Column) -> Column:
    """``num / den``, 0 when ``den`` is 0."""
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def finite_or(x: Column, default: float = 0.0) -> Column:
    """Replace null, NaN and ±inf by ``default``."""
    bad = x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return F.when(bad, F.lit(default)).otherwise(x)


MONEY_DIGITS = 4


def money_sum(x) -> Column:
    """Sum of money amounts rounded to 4 decimals.

    Prices carry two decimals, so the exact total is a whole number of cents; rounding removes
    the float noise of summation order, so equal spends compare equal in ranks and quantiles.
    """
    return F.round(F.sum(x), MONEY_DIGITS)
