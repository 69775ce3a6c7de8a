"""Exact decimal arithmetic on monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(17,4)"
TOTAL_TYPE = "decimal(27,4)"


def coalesce_zero(amount: str | Column) -> Column:
    """Cast an amount to ``TOTAL_TYPE``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def total(amount: str | Column) -> Column:
    """Sum a group's amounts, returning 0 if there are none."""
    return coalesce_zero(F.sum(amount))


def sum_if(condition: str, amount: str) -> Column:
    """Sum a group's amounts where the SQL ``condition`` is true, returning 0 if no rows match."""
    return total(F.expr(f"if({condition}, {amount}, NULL)"))


def instalment_amount(amount: str, count: str) -> Column:
    """Divide a decimal amount into ``count`` instalments, rounding half away from zero to cents.

    Returns null if ``count`` is null or less than 1.
    """
    return F.expr(
        f"CAST(if({count} >= 1, round({amount} / {count}, 2), NULL) AS decimal(17,2))"
    )
