"""Top-k, per-group top-n and ranked lists.

* ``top_k`` is ``orderBy(...).limit(k)``, which Spark plans as
  TakeOrderedAndProject: each task keeps its own k best rows and only those
  reach the final merge, so no global sort of the input happens.
* ``top_n_per_group`` filters ``row_number() <= n`` over a partitioned window;
  Spark inserts a WindowGroupLimit before the shuffle, so each task forwards at
  most n rows per group even when one group holds most of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.operators.io import materialize


def sort_descending(df: DataFrame, metric: str, key: str) -> DataFrame:
    """Whole result ordered by ``metric`` descending, ties by ``key`` ascending.

    A distributed sort (range partitioning on the sort keys); use ``top_k``
    when only the first rows are needed.
    """
    return df.orderBy(F.desc(metric), F.asc(key))


def top_k(df: DataFrame, order: Sequence[Column], k: int,
          position: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k in a ``position`` column.

    ``order`` must be a total order (end it with a unique key) for the result
    to be repeatable. Numbering runs after the limit, over at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    numbered = best.withColumn(position, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(position, *[c for c in df.columns])


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group of ``keys`` by ``order``."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) <= n)


def ranked_list(df: DataFrame, keys: Sequence[str], item: str, rank: str,
                sep: str) -> DataFrame:
    """Fold each group's items into one string in ``rank`` order.

    Meant for short lists (after ``top_n_per_group``): the group's items are
    gathered as an array before joining.
    """
    items = F.array_sort(F.collect_list(F.struct(F.col(rank).alias("r"), F.col(item).alias("v"))))
    return df.groupBy(*keys).agg(F.array_join(F.transform(items, lambda x: x["v"]), sep)
                                 .alias("ranked"))


def numbered(df: DataFrame, key: str, path: str, number: str = "number") -> DataFrame:
    """All rows numbered 1, 2, 3 ... by ``key``, which no two rows share.

    Rows are sorted across tasks and written to ``path``; each task's rows follow on those of the
    tasks before it, so only one count per task is ever brought together.
    """
    sorted_rows = df.orderBy(key).select("*", F.monotonically_increasing_id().alias("_row"))
    # the upper bits of that id are the task, the lower 33 the row's place in it
    placed = materialize(sorted_rows, path).select(
        "*", F.shiftright("_row", 33).alias("_task"),
        F.col("_row").bitwiseAND((1 << 33) - 1).alias("_place"))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = placed.groupBy("_task").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_task", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    return placed.join(tasks, "_task").select(
        *df.columns, (F.col("_before") + F.col("_place") + 1).alias(number))
