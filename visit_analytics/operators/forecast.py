"""Visits and sales that each restaurant can expect in the coming four weeks.

Most restaurants have a few visits a month, so their last four weeks are mostly
chance. The forecast is the daily rate over the whole history, in which a day
counts half as much as one a year later. Amounts vary more than visits; a
restaurant's mean amount is therefore drawn towards that of all restaurants, the
more so the fewer visits it has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visit_analytics.functions import day_of

HORIZON_DAYS = 28
HALF_LIFE_DAYS = 365
# Visits of average amount that every restaurant's mean amount starts from.
PRIOR_VISITS = 20


def _dated(visits: DataFrame) -> DataFrame:
    sales = F.coalesce(F.col("sales_amount").cast("double"), F.lit(0.0))
    return visits.select("place_id", day_of().alias("day"), sales.alias("sales")).where("place_id is not null and day is not null")


def forecast_place_sales(visits: DataFrame, day: dt.date) -> DataFrame:
    """Per place visited before ``day``: visits and sales expected in the 28 days from it on."""
    history = _dated(visits).where(F.col("day") < F.lit(day))
    fade = 0.5 ** (1 / HALF_LIFE_DAYS)
    weight = F.pow(F.lit(fade), F.date_diff(F.lit(day), "day"))
    sums = [F.sum(weight).alias("visits"), F.sum(weight * F.col("sales")).alias("sales")]
    everything = history.agg(*sums, F.date_diff(F.lit(day), F.min("day")).alias("days"))
    mean_amount = everything.select(F.try_divide("sales", "visits")).scalar()
    # The weights of all days from the first on add up to this.
    all_days = everything.select(F.lit(fade) * (1 - F.pow(F.lit(fade), F.col("days"))) / (1 - fade)).scalar()
    expected = F.col("visits") / all_days * HORIZON_DAYS
    amount = (F.col("sales") + mean_amount * PRIOR_VISITS) / (F.col("visits") + PRIOR_VISITS)
    return history.groupBy("place_id").agg(*sums).select(
        "place_id", expected.alias("expected_visits"), (expected * amount).alias("expected_sales")
    )


def forecast_errors(visits: DataFrame, day: dt.date) -> DataFrame:
    """One row that measures the forecast for ``day`` once its four weeks are over.

    ``visits_error`` and ``sales_error`` are summed absolute differences to what
    happened; ``visits_baseline`` and ``sales_baseline`` are those of expecting
    the last four weeks again.
    """
    ahead = F.date_diff("day", F.lit(day))
    coming, last = ahead.between(0, HORIZON_DAYS - 1), ahead.between(-HORIZON_DAYS, -1)
    zero = F.lit(0.0)
    actual = _dated(visits).where(coming | last).groupBy("place_id").agg(
        F.count(F.when(coming, 1)).alias("visits"), F.count(F.when(last, 1)).alias("last_visits"),
        F.sum(F.when(coming, F.col("sales")).otherwise(zero)).alias("sales"),
        F.sum(F.when(last, F.col("sales")).otherwise(zero)).alias("last_sales"),
    )
    both = forecast_place_sales(visits, day).join(actual, "place_id", "left").na.fill(0)
    error = lambda a, b: F.sum(F.abs(F.col(a) - F.col(b)))
    return both.agg(
        error("expected_visits", "visits").alias("visits_error"), error("last_visits", "visits").alias("visits_baseline"),
        error("expected_sales", "sales").alias("sales_error"), error("last_sales", "sales").alias("sales_baseline"),
    )
