"""Typed Parquet tables of the ratings and party domains.

Every read declares its schema, so a wrongly typed file fails fast instead of
being silently re-inferred, and Spark prunes columns and pushes filters into
the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelwise import schemas
from reelwise.session import join_path


def table_path(tables_dir: str, name: str) -> str:
    return join_path(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class RatingTables:
    """The fact table and its two dimensions."""

    ratings: DataFrame
    movies: DataFrame
    users: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "RatingTables":
        return cls(ratings=read_table(spark, tables_dir, "movie_ratings"),
                   movies=read_table(spark, tables_dir, "movie_catalog"),
                   users=read_table(spark, tables_dir, "rater_profiles"))
