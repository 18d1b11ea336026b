"""Sittings: a member's ratings that follow each other without a long pause.

Ratings are first summed per member and slot of the clock as wide as the pause: those in one slot
always belong together, so a member with very many ratings is reduced by many tasks before anything is
sorted. Sittings merge in the same way as slots do. A stream therefore stores the sittings of each
micro-batch, and readers merge them; a rating counts however late it comes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelwise.sources.tables import read_table
from reelwise.streaming.landing import read_batches, require_own_table, start, write_batch
from reelwise.streaming.ratings import rating_stream

#: Longest pause within a sitting.
GAP_MINUTES = 30

#: Rows that one task groups or sorts, on average. Nearly every rating may be a group of its own.
TASK_ROWS = 1_000_000

SITTING_COLUMNS = ("user_id BIGINT, started_at TIMESTAMP, ended_at TIMESTAMP, views BIGINT, "
                   "n_ratings BIGINT, rating_sum BIGINT")


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to more tasks the more ``rows`` there are, so none needs more memory."""
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / TASK_ROWS))
    return df.repartition(tasks, *keys)


def sittings(ratings: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Each member's sittings with their rows, non-null ratings and the sum of these."""
    micros, gap = F.unix_micros("rated_at"), gap_minutes * 60_000_000
    rows = ratings.count()
    slotted = ratings.select("user_id", "rated_at", "rating",
                             (micros - F.pmod(micros, F.lit(gap))).alias("slot"))
    slots = spread(slotted, rows, "user_id", "slot").groupBy("user_id", "slot").agg(
        F.min("rated_at").alias("started_at"), F.max("rated_at").alias("ended_at"),
        F.count(F.lit(1)).alias("views"), F.count("rating").alias("n_ratings"),
        F.coalesce(F.sum("rating"), F.lit(0)).cast("bigint").alias("rating_sum"))
    return merge_sittings(spread(slots.drop("slot"), rows, "user_id"), gap_minutes)


def merge_sittings(parts: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Join a member's parts of sittings that are at most the gap apart, overlapping ones too."""
    by_member = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    earlier = by_member.rowsBetween(Window.unboundedPreceding, -1)
    pause = F.unix_micros("started_at") - F.unix_micros(F.max("ended_at").over(earlier))
    starts = F.coalesce((pause > gap_minutes * 60_000_000).cast("int"), F.lit(1))
    numbered = parts.withColumn("starts", starts).withColumn("sitting", F.sum("starts").over(
        by_member.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("user_id", "sitting").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        *[F.sum(name).alias(name) for name in ("views", "n_ratings", "rating_sum")]
    ).drop("sitting")


def with_mean_rating(found: DataFrame) -> DataFrame:
    return found.withColumn("avg_rating", F.try_divide(
        F.col("rating_sum").cast("double"), F.col("n_ratings"))).drop("rating_sum")


def keep_sittings(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                  max_files_per_trigger: int | None = None,
                  interval: str | None = None) -> StreamingQuery:
    """Store the sittings of each micro-batch of landing ratings; a replayed batch replaces itself."""
    require_own_table(spark, table_dir, checkpoint_dir)

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(sittings(batch), table_dir, batch_id)

    return start(rating_stream(spark, landing_dir, max_files_per_trigger).writeStream
                 .foreachBatch(store).option("checkpointLocation", checkpoint_dir), interval)


def current_sittings(spark: SparkSession, table_dir: str) -> DataFrame:
    """All sittings of the ratings that the stream has stored so far."""
    parts = read_batches(spark, table_dir, SITTING_COLUMNS)
    return with_mean_rating(merge_sittings(spread(parts, parts.count(), "user_id")))


def run_sittings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sittings of all members, from the whole table at once."""
    return with_mean_rating(sittings(read_table(spark, tables_dir, "movie_ratings")))


SITTINGS_SQL = """
WITH g AS (SELECT *, coalesce(rated_at - lag(rated_at) OVER w > INTERVAL 30 MINUTE, true) AS starts
           FROM movie_ratings WINDOW w AS (PARTITION BY user_id ORDER BY rated_at)),
s AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY rated_at
                                               RANGE UNBOUNDED PRECEDING) AS sitting FROM g)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS views,
       count(rating) AS n_ratings, avg(rating) AS avg_rating
FROM s GROUP BY user_id, sitting
"""
