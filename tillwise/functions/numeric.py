"""Exact money arithmetic and half-up rounding.

Money arrives as doubles. Summing doubles gives a result that depends on the
order of addition, which Spark does not fix across partitions, so sums are
taken as decimals (exact and order-independent) and rounded half up before
the final cast back to double. Ratios are rounded from their exact quotient
with integer division, so ties such as 0.125 always round up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

#: Decimal type used for sums of money, rates and discounts.
MONEY = DecimalType(38, 10)


def money(col: Column | str) -> Column:
    """A double (or number) as an exact decimal for summing; null from 10^28 on, which no amount of money reaches."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(MONEY)


def money_sum(col: Column | str) -> Column:
    """Exact, order-independent sum; null when every value is null."""
    return F.sum(money(col))


def round_half_up(col: Column, places: int) -> Column:
    """Round a decimal half away from zero and return a double."""
    return F.round(col.try_cast(MONEY), places).cast("double")


def sum_r(col: Column | str, places: int = 2) -> Column:
    """Sum rounded half up to ``places`` decimals, as a double."""
    return round_half_up(money_sum(col), places)


def ratio_half_up(num: Column, den: Column, places: int = 2, scale: int = 1) -> Column:
    """``num * scale / den`` rounded half away from zero to ``places`` decimals.

    Computed with exact decimal integer division, so the result never
    depends on floating-point error. Null when ``den`` is 0 or null.
    """
    n = num.try_cast(MONEY)
    d = den.try_cast(MONEY)
    factor = 10**places * scale
    a = F.abs(n) * F.lit(2 * factor) + F.abs(d)
    b = F.abs(d) * F.lit(2)
    quotient = F.when(d != 0, _integral_divide(a, b))
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return (
        F.when(d == 0, F.lit(None).cast("double"))
        .when(n == 0, F.lit(0.0))
        .otherwise((quotient * sign).cast("double") / F.lit(float(10**places)))
    )


def mean_r(col: Column | str, places: int = 2) -> Column:
    """Mean of the non-null values rounded half up, as a double (aggregate)."""
    c = F.col(col) if isinstance(col, str) else col
    return ratio_half_up(money_sum(c), F.count(c), places)


def _integral_divide(a: Column, b: Column) -> Column:
    """Exact integer quotient of two non-negative decimals (SQL ``div``)."""
    return F.call_function("div", a, b)
