"""Sums of numbers that clients choose: a total beyond its type is null and never ends a job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_units(quantity: Column) -> Column:
    """Aggregate: exact sum of whole numbers, 0 when none is readable."""
    return F.coalesce(F.try_sum(quantity.cast("decimal(20,0)")), F.lit(0))


def units(quantity: Column) -> Column:
    """Aggregate: ``exact_units`` as bigint, null when it does not fit."""
    return exact_units(quantity).try_cast("bigint")


def money(amount: Column) -> Column:
    """Aggregate: sum of amounts in cents, null when none is readable or the sum does not fit."""
    return F.try_sum(amount).try_cast("decimal(28,2)")
