"""SQL over named views, for jobs kept as SQL text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, tables: Mapping[str, DataFrame], query: str) -> DataFrame:
    """Register each DataFrame as a temporary view under its name and run ``query``.

    The SQL text goes through the same optimizer as DataFrame code, so
    filters and column pruning still reach the scans.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
