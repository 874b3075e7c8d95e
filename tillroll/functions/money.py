"""Amounts are doubles in lira, so they are compared at whole cents to avoid floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount to whole cents for ranking. NaN and infinities are unchanged."""
    return F.round(amount, 2)


def to_money_decimal(amount: Column) -> Column:
    """Cast an amount to decimal(27,2), rounding half away from zero. Return null if not finite."""
    return amount.try_cast("decimal(27,2)")
