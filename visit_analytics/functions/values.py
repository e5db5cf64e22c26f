"""Typed readings of the raw visit columns, all JVM-side expressions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A rating is a plain decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A visit time: a date, optionally followed by a space or T, the time, and a fraction.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

AMOUNT_TYPE = T.DecimalType(12, 2)
# Ratings are summed as whole numbers and fractions, so that neither size nor decimals cost the other digits.
WHOLE = T.DecimalType(38, 0)
FRACTION = T.DecimalType(38, 26)
# A rating's exact decimal form, by size: 26 decimals below 10^12, ten below 10^28, none below 10^38.
RATING_TYPES = [FRACTION, T.DecimalType(38, 10), WHOLE]
# Nearly all ratings are written like this; they are summed as longs, in ten-thousandths.
COMMON_RATING_PATTERN = r"^[0-9]{1,3}(\.[0-9]{1,4})?$"
COMMON_RATING = T.DecimalType(7, 4)
EXACT_TYPE = T.DecimalType(38, 6)
MONEY_TOTAL = T.DecimalType(22, 2)
CENT = Decimal("0.01")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL or empty after trimming spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


def rating(c: Column | str) -> Column:
    """The rating text, trimmed, read as a number; anything else is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(T.DoubleType()))


def amount(c: Column | str = "sales_amount") -> Column:
    """The float amount rounded half up to cents, as decimal(12,2)."""
    return _col(c).try_cast(AMOUNT_TYPE)


def money_sum(c: Column | str = "sales_amount") -> Column:
    """Aggregate: the exact total of the amounts rounded to cents, NULL if there are none.

    Amounts below 10^10 are summed as cents in fast fixed-width arithmetic, larger
    ones as wide decimals. What no decimal(22,2) can hold is skipped.
    """
    usual = amount(c)
    small = F.sum((usual * 100).cast(T.LongType())).cast(T.DecimalType(20, 0)) * F.lit(CENT)
    large = F.sum(F.when(usual.isNull(), _col(c).try_cast(MONEY_TOTAL)))
    return F.coalesce(small + large, small, large).try_cast(MONEY_TOTAL)


def money_total(c: Column | str) -> Column:
    """Aggregate: the total of totals made by ``money_sum``."""
    return F.sum(c).try_cast(MONEY_TOTAL)


def _is_rating(c: Column | str) -> tuple[Column, Column, Column]:
    """The trimmed text, whether it is a common rating, and whether it is another readable one."""
    t = F.trim(_col(c))
    common = t.rlike(COMMON_RATING_PATTERN)
    return t, common, ~common & t.rlike(NUMBER_PATTERN) & t.try_cast(WHOLE).isNotNull()


def rated_count(c: Column | str) -> Column:
    """Aggregate: the number of rows with a rating (below 10^38)."""
    _, common, other = _is_rating(c)
    return F.count(F.when(common | other, 1))


def _rating_sums(c: Column | str) -> list[Column]:
    """Aggregates: common ratings in ten-thousandths, whole parts and fractions of the others, number of the others."""
    t, is_common, is_other = _is_rating(c)
    common = F.sum(F.when(is_common, (t.try_cast(COMMON_RATING) * 10000).cast(T.LongType())))
    exact = [t.try_cast(kind) for kind in RATING_TYPES]
    # The whole part of a negative number is the next lower one, as floor gives it.
    whole = F.try_sum(F.when(is_other, F.coalesce(*(F.floor(x).cast(WHOLE) for x in exact))))
    rest = F.sum(F.when(is_other, F.coalesce(*((x - F.floor(x)).cast(FRACTION) for x in exact))))
    return [common, whole, rest, F.count(F.when(is_other, 1))]


def _carried_over(common: Column, whole: Column, rest: Column, others: Column) -> Column:
    common = F.coalesce(common, F.lit(0)).cast(T.DecimalType(19, 0))
    rest = F.coalesce(rest, F.lit(0)) + common % 10000 * F.lit(Decimal("0.0001"))
    whole = F.when(others == 0, F.lit(0).cast(WHOLE)).otherwise(whole)
    carried = whole + F.call_function("div", common, F.lit(10000)) + F.floor(rest)
    return F.struct(carried.cast(WHOLE).alias("whole"), (rest - F.floor(rest)).cast(FRACTION).alias("fraction"))


def rating_total(c: Column | str) -> Column:
    """Aggregate: the exact sum of the ratings as (whole, fraction), the latter from 0 to below 1; 0 without any.

    Common ratings are summed in fast fixed-width arithmetic, in ten-thousandths.
    """
    return _carried_over(*_rating_sums(c))


def rating_parts(c: Column | str) -> Column:
    """Aggregate: the sums behind ``rating_total`` as they are, which costs many small groups far less."""
    return F.struct(*(x.alias(name) for x, name in zip(_rating_sums(c), ("common", "whole", "rest", "others"))))


def total_of_parts(c: Column | str) -> Column:
    """Aggregate: the ``rating_total`` of all ratings in groups summed by ``rating_parts``."""
    p = _col(c)
    # A sum too large for its type is NULL, and so is what it is part of.
    lost = F.count(F.when((p["others"] > 0) & p["whole"].isNull(), 1))
    whole = F.when(lost == 0, F.try_sum(p["whole"]))
    return _carried_over(F.sum(p["common"]), whole, F.sum(p["rest"]).cast(FRACTION), F.sum(p["others"]))


def parts_as_double(parts: Column) -> Column:
    """The sum of the ratings in ``rating_parts`` as a double."""
    others = F.when(parts["others"] == 0, 0.0).otherwise(parts["whole"].cast(T.DoubleType()) + parts["rest"].cast(T.DoubleType()))
    return F.coalesce(parts["common"], F.lit(0)) / 10000 + others


def as_double(total: Column) -> Column:
    """A ``rating_total`` as a double."""
    return total["whole"].cast(T.DoubleType()) + total["fraction"].cast(T.DoubleType())


def mean_of_total(total: Column, count: Column) -> Column:
    """total / count rounded half up to two decimals, as a double; NULL when the count is 0.

    The size of the total is split into a whole number and a fraction. Only whole
    hundredths of the fraction can change the rounded result, so everything is
    divided as whole numbers and no digit is lost.
    """
    n = count.cast(T.DecimalType(14, 0))
    whole, part = total["whole"], total["fraction"]
    below = whole < 0
    size = F.when(below & (part > 0), -whole - 1).when(below, -whole).otherwise(whole)
    rest = F.when(below & (part > 0), 1 - part).otherwise(part)
    left = (size % n).cast(T.DecimalType(14, 0)) * 200 + F.floor(rest * 200).cast(T.DecimalType(3, 0)) + n
    hundredths = F.call_function("div", size, n).cast(T.DecimalType(18, 0)) * 100 + F.call_function("div", left, n * 2)
    exact = (hundredths.cast(T.DecimalType(22, 0)) * F.lit(CENT)).cast(T.DoubleType())
    # From 10^17 on a double has no decimals to round.
    mean = F.when(size < 10**17, exact).otherwise(size.cast(T.DoubleType()) / n.cast(T.DoubleType()))
    return F.when(count > 0, F.when(below, -mean).otherwise(mean))


def rating_mean(c: Column | str) -> Column:
    """Aggregate: the exact mean rating rounded half up to two decimals; NULL without ratings."""
    return mean_of_total(rating_total(c), rated_count(c))


def visit_time(c: Column | str = "visit_date") -> Column:
    """The visit time as TIMESTAMP_NTZ, cut to whole seconds, no zone shift.

    Accepts ``yyyy-MM-dd HH:mm:ss``, a ``T`` separator, fractional seconds, or a
    bare date meaning midnight. Any other text, or an impossible date, is NULL.
    """
    c = _col(c)
    whole_seconds = F.replace(F.substring(c, 1, 19), F.lit("T"), F.lit(" "))
    return F.when(c.rlike(TIME_PATTERN), whole_seconds.try_cast(T.TimestampNTZType()))


def visit_ts(c: Column | str = "visit_date") -> Column:
    """The visit time as a session timestamp showing the same wall-clock time."""
    return visit_time(c).cast(T.TimestampType())


def day_of(c: Column | str = "visit_day") -> Column:
    """The day partition value as a date when it is a valid yyyy-MM-dd, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DAY_PATTERN), c.try_cast(T.DateType()))


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))


def half_up(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half away from zero to a whole number.

    Uses Spark's exact integral division on decimals, so a mean over a huge
    group is never rounded twice. NULL when the denominator is zero or NULL.
    """
    n = numerator.cast(EXACT_TYPE)
    d = denominator.cast(EXACT_TYPE)
    q = F.call_function("div", F.abs(n) * 2 + d, d * 2)
    return F.when(d != 0, F.when(n < 0, -q).otherwise(q))


def round2_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half up to two decimals, as a double.

    The hundredths are counted exactly and converted to a double only once,
    so the result is the double nearest the exactly rounded value.
    """
    hundredths = half_up(numerator.cast(EXACT_TYPE) * 100, denominator)
    return (hundredths.cast(T.DecimalType(38, 0)) * F.lit(CENT)).cast(T.DoubleType())


def first_favourite(c: Column | str = "fav_cuisines") -> Column:
    """The first element of the favourites array; NULL for NULL or empty arrays."""
    return F.get(_col(c), 0)
