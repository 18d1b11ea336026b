"""A table's own columns, kept apart from those that operators add under names of their own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """The column of exactly this name, dots and all."""
    return F.col(f"`{name.replace('`', '``')}`")


def packed(documents: DataFrame) -> DataFrame:
    """``text``, and all other columns as fields of the one column ``document``."""
    others = [named(name) for name in documents.columns if name != "text"]
    return documents.select(F.struct(*others).alias("document"), "text")


def unpacked(rows: DataFrame, columns: list[str], *added: str) -> DataFrame:
    """The ``columns`` of the table that was packed, in their order, then the ``added`` ones."""
    return rows.select(*[F.col("text") if name == "text"
                         else F.col("document").getField(name).alias(name) for name in columns],
                       *added)
