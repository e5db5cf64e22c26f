"""Open the stored star schema from a directory of Parquet tables.

A directory holds ``restaurant_profiles.parquet``, ``diner_profiles.parquet``
and ``visit_facts.parquet`` (each a file or a directory of files, the fact
optionally partitioned by ``visit_day``). Tables are read with their fixed
schemas, so no inference job runs and partition values stay text.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visit_analytics.schema import DINER_FEED, RESTAURANT_FEED, TABLE_SCHEMAS

TABLE_NAMES = ("restaurant_profiles", "diner_profiles", "visit_facts")


@dataclass(frozen=True)
class StarSchema:
    """The three stored tables as lazy DataFrames."""

    restaurants: DataFrame
    diners: DataFrame
    visits: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "restaurant_profiles": self.restaurants,
            "diner_profiles": self.diners,
            "visit_facts": self.visits,
        }


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table by name with its fixed schema and column order."""
    schema = TABLE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(root, name))
    return df.select(*schema.fieldNames())


def open_star_schema(spark: SparkSession, root: str) -> StarSchema:
    return StarSchema(
        restaurants=read_table(spark, root, "restaurant_profiles"),
        diners=read_table(spark, root, "diner_profiles"),
        visits=read_table(spark, root, "visit_facts"),
    )


def open_catalog_schema(spark: SparkSession, database: str | None = None) -> StarSchema:
    """The three tables of that name in a catalog database (default: the session's current one)."""

    def table(name: str) -> DataFrame:
        fields = TABLE_SCHEMAS[name].fieldNames()
        return spark.table(f"`{database}`.{name}" if database else name).select(*fields)

    return StarSchema(*(table(name) for name in TABLE_NAMES))


def read_feed_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed feed lines (``restaurant_feed`` or ``diner_feed``) as a table."""
    fields = (RESTAURANT_FEED if name == "restaurant_feed" else DINER_FEED).fieldNames()
    df = spark.read.parquet(table_path(root, name))
    return df.select(*fields[:-1], "feed_file", "line_no")


def register_views(star: StarSchema) -> None:
    """Register the three tables as temporary views under their table names."""
    for name, df in star.as_dict().items():
        df.createOrReplaceTempView(name)


def sql_over_views(
    spark: SparkSession, star: StarSchema, text: str, args: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run caller SQL over the three views, binding ``:name`` parameters safely."""
    register_views(star)
    return spark.sql(text, args=dict(args or {}))


def star_schema_tables(star: StarSchema) -> DataFrame:
    """Row count of each stored table, duplicates and NULL keys included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in star.as_dict().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB), used by the test suite.
STAR_SCHEMA_TABLES_SQL = """
SELECT 'restaurant_profiles' AS table_name, count(*) AS rows FROM restaurant_profiles
UNION ALL SELECT 'diner_profiles', count(*) FROM diner_profiles
UNION ALL SELECT 'visit_facts', count(*) FROM visit_facts"""
