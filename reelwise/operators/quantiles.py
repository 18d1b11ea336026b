"""Exact quantiles of values that take few distinct values per group.

Each group's values are first counted per distinct value (a partial
aggregate, so a group holding most rows is reduced in every task); a window
then walks that small histogram in value order. The q-quantile is the value
at sorted position ceil(q * n).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                    quantiles: Mapping[str, float], count_name: str = "n",
                    extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """Per group of ``keys``: each named quantile of non-null ``value`` and the count.

    ``extra_aggs`` are evaluated over the group's histogram rows (one per
    distinct value), for example ``F.max(value)``.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(
        F.count(F.lit(1)).alias("_c"))
    ordered = Window.partitionBy(*keys).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    walked = hist.select(*keys, value, F.sum("_c").over(ordered).alias("_cum"),
                         F.sum("_c").over(Window.partitionBy(*keys)).alias("_n"))
    picks = [F.min(F.when(F.col("_cum") >= F.ceil(F.col("_n") * q), F.col(value))).alias(name)
             for name, q in quantiles.items()]
    return walked.groupBy(*keys).agg(*picks, F.first("_n").cast("bigint").alias(count_name),
                                     *extra_aggs)
