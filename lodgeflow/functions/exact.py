"""Exact decimal arithmetic, calendar keys and text helpers.

Means and percentages are rounded to two places, halves away from zero, from
the exact value.  Spark's ``avg`` on decimals first rounds to six places, and a
double loses exactness, so both are computed here in integer arithmetic on
unscaled values: for a non-negative ratio n / d the hundredths are
``(200 * n + d) div (2 * d)``.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 2,
                  dtype: T.DecimalType = T.DecimalType(10, 2)) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` places.

    Both inputs are integral columns; the result is NULL when the denominator
    is NULL or not positive.
    """
    factor = 10 ** scale
    num = numerator.cast("long")
    den = denominator.cast("long")
    magnitude = F.abs(num) * (2 * factor) + den
    # A null divisor keeps the division from failing where there is no result.
    whole = F.call_function("div", magnitude, F.when(den > 0, den * 2))
    signed = F.when(num < 0, -whole).otherwise(whole)
    return (signed * F.lit(Decimal(1).scaleb(-scale))).cast(dtype)


def rounded_mean_2dp(values: Column, dtype: T.DecimalType = T.DecimalType(10, 2)) -> Column:
    """Aggregate: mean of non-NULL values, rounded to 2 places from the exact value.

    ``values`` holds integers or decimals with at most two places; NULL when
    every value is NULL.
    """
    unscaled = (values * F.lit(100)).cast("long")
    return rounded_ratio(F.sum(unscaled), F.count(values) * F.lit(100), 2, dtype)


def date_key(d: Column) -> Column:
    """The date as the integer yyyymmdd."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_start(d: Column) -> Column:
    """First day of the date's month, as a DATE."""
    return F.trunc(d, "month")


def null_safe_differs(left: list[Column], right: list[Column]) -> Column:
    """True when any pair of columns differs, treating NULL as equal to NULL."""
    return reduce(lambda a, b: a | b,
                  [~l.eqNullSafe(r) for l, r in zip(left, right)])


# A word starts at the beginning of the text or after any character that is
# neither a letter nor a digit.
_WORD_START = r"(?<=[^\p{L}\p{N}])"


def title_case(text: Column) -> Column:
    """Upper-case each letter that starts a word, lower-case every other letter.

    Spark's ``initcap`` starts words only after spaces ("Wi-fi"); this follows
    the wider rule, so "WI-FI" becomes "Wi-Fi".
    """
    pieces = F.split(text, _WORD_START)
    cased = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))))
    return F.when(text.isNotNull(), F.array_join(cased, ""))
