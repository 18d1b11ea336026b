"""Per-movie totals kept as monthly parts that add up.

A part holds what one UTC month adds to each movie: counts, a sum and a sketch of its raters. Totals
up to any month are the sum of the parts, so a new month never reads the ratings of another one.
Every load of a month writes a folder of its own and readers take the latest, so a load that is run
again, or fails half-way, neither doubles nor breaks what readers see.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwise.functions.time import utc_month
from reelwise.session import join_path, new_work_dir
from reelwise.sources.tables import read_table

#: Size of the sketches of raters (log2 of their registers); the standard error is 0.8%.
SKETCH_SIZE = 14

#: Latest months that are loaded one by one, as they would arrive; all earlier ones are history.
SINGLE_LOADS = 6

PART_COLUMNS = ("movie_id BIGINT, views BIGINT, n_ratings BIGINT, rating_sum BIGINT, raters BINARY, "
                "month DATE, load BIGINT")


def movie_parts(ratings: DataFrame, *keys: str) -> DataFrame:
    """What the given ratings add to each movie's totals, per value of the ``keys``."""
    return ratings.groupBy(*keys, "movie_id").agg(
        F.count(F.lit(1)).alias("views"), F.count("rating").alias("n_ratings"),
        F.coalesce(F.sum("rating"), F.lit(0)).cast("bigint").alias("rating_sum"),
        F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("raters"))


def load_month(ratings: DataFrame, parts_dir: str, month: dt.date) -> None:
    """Store the part of one month, whose ratings alone are given, in place of an earlier one."""
    folder = join_path(parts_dir, f"month={month.isoformat()}", f"load={time.time_ns()}")
    movie_parts(ratings).write.parquet(folder)


def load_history(ratings: DataFrame, parts_dir: str) -> None:
    """Store the parts of many months in one job; ``ratings`` name their ``month``.

    Each part is what :func:`load_month` makes of its month's ratings.
    """
    (movie_parts(ratings, "month").withColumn("load", F.lit(time.time_ns()))
     .write.mode("append").partitionBy("month", "load").parquet(parts_dir))


def stored_parts(spark: SparkSession, parts_dir: str) -> DataFrame:
    """The latest part of every month that was loaded."""
    parts = spark.read.schema(PART_COLUMNS).parquet(parts_dir)
    latest = parts.groupBy("month").agg(F.max("load").alias("load"))
    return parts.join(F.broadcast(latest), ["month", "load"]).drop("load")


def movie_stats_by_month(parts: DataFrame) -> DataFrame:
    """Per movie and month with ratings: its views, and all totals up to and including the month.

    ``raters`` estimates the distinct members, within a few percent.
    """
    so_far = (Window.partitionBy("movie_id").orderBy("month")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = parts.select(
        "movie_id", "month", "views", F.sum("views").over(so_far).alias("total_views"),
        F.sum("n_ratings").over(so_far).alias("n_ratings"),
        F.sum("rating_sum").over(so_far).alias("rating_sum"),
        F.hll_sketch_estimate(F.hll_union_agg("raters").over(so_far)).alias("raters"))
    return totals.select("movie_id", "month", "views", "total_views", "n_ratings", F.try_divide(
        F.col("rating_sum").cast("double"), F.col("n_ratings")).alias("avg_rating"), "raters")


def run_movie_stats_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the latest months one by one, the last of them again, and the history before them."""
    work = new_work_dir(spark, "movie_stats_by_month")
    # ratings arrive as one table: they are dealt by month once, so that a load reads one month only
    staged = join_path(work, "ratings")
    (read_table(spark, tables_dir, "movie_ratings").withColumn("month", utc_month("rated_at"))
     .write.partitionBy("month").parquet(staged))
    ratings = spark.read.parquet(staged)
    months = [row.month for row in ratings.select("month").distinct().orderBy(F.desc("month"))
              .collect()]
    parts_dir = join_path(work, "parts")
    recent, earlier = months[:SINGLE_LOADS], months[SINGLE_LOADS:]
    if not months:
        return movie_stats_by_month(spark.createDataFrame([], PART_COLUMNS).drop("load"))
    for month in recent + recent[:1]:
        load_month(ratings.where(F.col("month") == F.lit(month)), parts_dir, month)
    if earlier:
        load_history(ratings.where(F.col("month") <= F.lit(earlier[0])), parts_dir)
    return movie_stats_by_month(stored_parts(spark, parts_dir))


#: The same with an exact number of raters.
MOVIE_STATS_BY_MONTH_SQL = """
WITH r AS (SELECT *, CAST(date_trunc('month', timezone('UTC', rated_at)) AS DATE) AS month,
                  row_number() OVER (PARTITION BY movie_id, user_id ORDER BY rated_at) = 1 AS new
           FROM movie_ratings),
m AS (SELECT movie_id, month, count(*) AS views, count(rating) AS n, sum(rating) AS s,
             count(*) FILTER (new) AS raters FROM r GROUP BY ALL)
SELECT movie_id, month, views, CAST(sum(views) OVER w AS BIGINT) AS total_views,
       CAST(sum(n) OVER w AS BIGINT) AS n_ratings,
       CAST(sum(s) OVER w AS DOUBLE) / nullif(sum(n) OVER w, 0) AS avg_rating,
       CAST(sum(raters) OVER w AS BIGINT) AS raters
FROM m WINDOW w AS (PARTITION BY movie_id ORDER BY month)
"""
