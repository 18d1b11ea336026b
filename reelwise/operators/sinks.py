"""Appending to catalog tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_table(df: DataFrame, table: str, fmt: str = "parquet") -> None:
    """Append rows to a catalog table, creating it on first use."""
    df.write.mode("append").format(fmt).saveAsTable(table)
