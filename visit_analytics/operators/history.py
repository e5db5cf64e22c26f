"""Every version of each diner's profile that the feeds delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visit_analytics.operators.merge import latest_per_key
from visit_analytics.schema import DINER_COLUMNS


def diner_profile_history(feed_lines: DataFrame) -> DataFrame:
    """One row per version of a diner's profile, with the files between which it held.

    A file's last line of a diner is the profile it delivers. It opens a new
    version unless it equals the profile of the diner's file before, NULLs being
    equal; so a return to earlier values is a new version, and a file without the
    diner ends nothing. ``valid_to`` is NULL for the profile that holds now.
    """
    per_file = latest_per_key(
        feed_lines.withColumn("file_key", F.struct("user_id", "feed_file")), "file_key", "line_no", [*DINER_COLUMNS, "feed_file"]
    )
    # One row per diner and file: as many as there are files, however many lines a diner has.
    files = Window.partitionBy("user_id").orderBy("feed_file")
    profile = F.struct(*DINER_COLUMNS[1:])
    opens = F.lag("feed_file").over(files).isNull() | ~F.lag(profile).over(files).eqNullSafe(profile)
    versions = per_file.withColumn("opens", opens).where("opens")
    return versions.select(
        "user_id", F.row_number().over(files).alias("version"), *DINER_COLUMNS[1:],
        F.col("feed_file").alias("valid_from"), F.lead("feed_file").over(files).alias("valid_to"),
    )


# Reference SQL (DuckDB), used by the test suite.
_PROFILE = "row(" + ", ".join(DINER_COLUMNS[1:]) + ")"
DINER_PROFILE_HISTORY_SQL = f"""
WITH f AS (
  SELECT * FROM diner_feed
  QUALIFY row_number() OVER (PARTITION BY user_id, feed_file ORDER BY line_no DESC) = 1),
c AS (
  SELECT *, CAST({_PROFILE} AS VARCHAR) IS DISTINCT FROM
      lag(CAST({_PROFILE} AS VARCHAR)) OVER (PARTITION BY user_id ORDER BY feed_file) AS opens
  FROM f)
SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS version, {", ".join(DINER_COLUMNS[1:])},
  feed_file AS valid_from, lead(feed_file) OVER w AS valid_to
FROM c WHERE opens WINDOW w AS (PARTITION BY user_id ORDER BY feed_file)"""
