"""How many diners come back, by the month of their first visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visit_analytics.functions import day_of, money_sum, money_total
from visit_analytics.functions import reference_sql as R


def month_number(day: F.Column) -> F.Column:
    """Calendar months since year 0, so that months can be subtracted."""
    return F.year(day) * 12 + F.month(day) - 1


def month_name(number: F.Column) -> F.Column:
    """A ``month_number`` as yyyy-MM."""
    return F.format_string("%04d-%02d", F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"))


def diner_retention(visits: DataFrame) -> DataFrame:
    """Per cohort and months since: the cohort's diners who came, their visits and sales.

    A diner's cohort is the month of their earliest visit. Visits without a
    diner or a readable day are ignored. The fact is summed per diner and month
    before anything else, so no later step grows with a busy diner's visits.
    """
    day = day_of()
    months = (
        visits.where(F.col("user_id").isNotNull() & day.isNotNull())
        .groupBy("user_id", month_number(day).alias("month"))
        .agg(F.count(F.lit(1)).alias("visits"), money_sum().alias("sales"))
    )
    first = months.withColumn("first", F.min("month").over(Window.partitionBy("user_id")))
    sums = first.groupBy("first", (F.col("month") - F.col("first")).alias("months_after")).agg(
        F.count(F.lit(1)).alias("diners"), F.sum("visits").alias("visits"), money_total("sales").alias("total_sales")
    )
    # All of a cohort's diners came in its own month.
    everyone = F.max("diners").over(Window.partitionBy("first"))
    return sums.select(
        month_name(F.col("first")).alias("cohort"), "months_after", "diners", (F.col("diners") / everyone).alias("share"),
        "visits", "total_sales",
    )


# Reference SQL (DuckDB), used by the test suite.
DINER_RETENTION_SQL = f"""
WITH v AS (
  SELECT user_id, date_trunc('month', {R.day_of()}) AS m, {R.money()} AS sales FROM visit_facts
  WHERE user_id IS NOT NULL AND {R.day_of()} IS NOT NULL),
c AS (SELECT user_id, min(m) AS first FROM v GROUP BY user_id),
size AS (SELECT first, count(*) AS everyone FROM c GROUP BY first)
SELECT strftime(first, '%Y-%m') AS cohort, CAST(date_diff('month', first, m) AS INTEGER) AS months_after,
  count(DISTINCT user_id) AS diners, count(DISTINCT user_id) / any_value(everyone) AS share,
  count(*) AS visits, CAST(sum(sales) AS DECIMAL(22,2)) AS total_sales
FROM v JOIN c USING (user_id) JOIN size USING (first) GROUP BY first, m"""
