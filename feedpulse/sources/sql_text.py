"""Run SQL text written for a database schema against DataFrames.

Report queries are kept as text with a ``{db}`` placeholder for the schema
that holds the tables (``SELECT ... FROM {db}.feed_actions``) and named
parameter markers (``:first_day``) for values.  Spark SQL runs them as they
are: the tables are registered as global temporary views, whose schema name
replaces the placeholder, and values travel as bound parameters, never by
string pasting.  The plan is an ordinary Catalyst plan over the same scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_template(spark: SparkSession, template: str, tables: dict[str, DataFrame],
                 args: dict | None = None) -> DataFrame:
    """Register ``tables`` under their names and run ``template``."""
    schema = spark.conf.get("spark.sql.globalTempDatabase", "global_temp")
    for name, df in tables.items():
        df.createOrReplaceGlobalTempView(name)
    return spark.sql(template.replace("{db}", schema), args=args or {})
