"""Restaurant-visit analytics on Spark.

The package keeps a restaurant star schema (two type-1 dimensions and a visit
fact partitioned by day), loads nested JSON feeds into it exactly once, and
answers sales, visit-gap, rating and recommendation questions with lazy
DataFrame operators.

Sub-packages:

* ``functions`` - column expressions that type the raw text columns.
* ``sources``   - feed readers, the stored tables and the warehouse layout.
* ``operators`` - DataFrame-in, DataFrame-out analytics.
* ``plans``     - end-to-end jobs over a directory of tables.
* ``streaming`` - Structured Streaming versions of the loads and rollups.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "schema"]
