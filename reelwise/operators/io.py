"""Writing results: materialised tables and ordered text reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame



def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet under ``path`` and return it read back.

    Used to cut lineage and to compute a result once when it is both written
    and returned; the read-back plan is a plain scan of the written files.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report(df: DataFrame, order: list[Column | str], line: Column, path: str) -> None:
    """Overwrite one ordered text report: a single file, one line per row.

    For bounded results only (top-k lists, per-segment summaries): all rows
    go to one task so the file keeps the given order.
    """
    (df.select(*[o for o in order if isinstance(o, str)], line.alias("value"))
       .repartition(1)
       .sortWithinPartitions(*order)
       .select("value")
       .write.mode("overwrite").text(path))
