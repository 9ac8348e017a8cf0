"""Helpers for monetary amounts, which are always decimals so that sums do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

MONEY_TYPE = "decimal(38,12)"


def zero_if_null(amount: Column | str) -> Column:
    return coalesce(amount, lit(0)).cast(MONEY_TYPE)


def total(amount: Column | str) -> Column:
    """Return the exact sum of a group, treating null amounts as 0."""
    return zero_if_null(F.sum(amount))
