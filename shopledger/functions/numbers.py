"""Numeric parsing, rounding and aggregation helpers shared by reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\A-?[0-9]++\z"
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def parse_strict_integer(text: Column) -> Column:
    """Parse digits with an optional minus as a bigint. A plain cast would also accept ``" +7"``."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def round_half_away(amount: Column | str) -> Column:
    """Round a decimal to a bigint, with ties away from zero. Used for the cost of goods."""
    return F.round(amount).cast("bigint")


def round_half_up(amount: Column) -> Column:
    """Round a double to a bigint, with ties toward positive infinity. Overflow yields null.

    ``floor(amount + 0.5)`` would incorrectly round the largest double below 0.5 to 1.
    """
    floored = F.floor(amount)
    in_range = (amount >= -(2.0**63)) & (amount < 2.0**63)
    return F.when(in_range, floored + (amount - floored >= 0.5).cast("bigint"))


def parse_advertising_cost(text: Column) -> Column:
    """Parse a cost, rounded to whole units. Null or empty input is 0; non-numeric input is null."""
    return F.when(text.isNull() | (text == ""), 0).when(
        text.rlike(_DECIMAL), round_half_up(text.try_cast("double"))
    )


def money_sum(amount: str) -> Column:
    """Sum a monetary expression, returning 0.00 for an empty or all-null group."""
    return F.expr(f"CAST(coalesce(sum({amount}), 0) AS DECIMAL(28, 2))")


def safe_ratio(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator`` as a double, or null unless the denominator is above 0."""
    return F.expr(
        f"IF(({denominator}) > 0, CAST({numerator} AS DOUBLE) / CAST({denominator} AS DOUBLE), NULL)"
    )
