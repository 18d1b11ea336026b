"""Rating streams: running counts and de-duplication as rating files land.

Rating rows arrive as Parquet files in a landing folder, in any order and
batch split. The aggregates keep one state row per movie or per day, in the
checkpointed state store, with no watermark: every row counts however late it
is, and the state stays bounded by the number of movies or calendar days.
De-duplication keeps every distinct row seen so far (RocksDB state store,
partitioned by the row's hash), which is what "however late it comes" needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelwise import schemas
from reelwise.functions.time import utc_date
from reelwise.streaming.landing import MAX_FILE_AGE, limit_batches, start, write_snapshots


def rating_stream(spark: SparkSession, landing_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Ratings landing as Parquet files, read with the declared schema."""
    reader = (spark.readStream.schema(schemas.MOVIE_RATINGS).option("recursiveFileLookup", "true")
              .option("maxFileAge", MAX_FILE_AGE))
    return limit_batches(reader, max_files_per_trigger).parquet(landing_dir)


def movie_views(ratings: DataFrame) -> DataFrame:
    """Running views (all rows) and rating count per movie."""
    return ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("views"),
                                           F.count("rating").alias("n_ratings"))


def daily_ratings(ratings: DataFrame) -> DataFrame:
    """Running rows, ratings, sum and mean per UTC day of rating time."""
    daily = ratings.groupBy(utc_date("rated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("views"), F.count("rating").alias("n_ratings"),
        F.sum("rating").cast("bigint").alias("rating_sum"))
    return daily.withColumn("avg_rating", F.try_divide(F.col("rating_sum").cast("double"),
                                                       F.col("n_ratings")))


def distinct_ratings(ratings: DataFrame) -> DataFrame:
    """Each distinct rating row once, in arrival order; re-deliveries dropped."""
    return ratings.dropDuplicates(["user_id", "movie_id", "rating", "rated_at"])


def keep_aggregate_current(aggregate: DataFrame, table_dir: str, checkpoint_dir: str,
                           interval: str | None = None) -> StreamingQuery:
    """Run a streaming aggregate over everything landed so far and replace the
    result after each micro-batch (complete output of bounded state). Read it
    with ``latest_snapshot``."""
    return start(aggregate.writeStream.outputMode("complete")
                 .foreachBatch(write_snapshots(table_dir))
                 .option("checkpointLocation", checkpoint_dir), interval)


def append_distinct(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                    max_files_per_trigger: int | None = None,
                    interval: str | None = None) -> StreamingQuery:
    """Append each new distinct rating row once to a Parquet table (exactly
    once through the file sink's log; a restart re-emits nothing)."""
    return start(distinct_ratings(rating_stream(spark, landing_dir, max_files_per_trigger))
                 .writeStream.outputMode("append").format("parquet")
                 .option("path", table_dir).option("checkpointLocation", checkpoint_dir),
                 interval)


def keep_movie_views(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None,
                     interval: str | None = None) -> StreamingQuery:
    return keep_aggregate_current(
        movie_views(rating_stream(spark, landing_dir, max_files_per_trigger)),
        table_dir, checkpoint_dir, interval)


def keep_daily_ratings(spark: SparkSession, landing_dir: str, table_dir: str,
                       checkpoint_dir: str, max_files_per_trigger: int | None = None,
                       interval: str | None = None) -> StreamingQuery:
    return keep_aggregate_current(
        daily_ratings(rating_stream(spark, landing_dir, max_files_per_trigger)),
        table_dir, checkpoint_dir, interval)


# ------------------------------------------------- expected results in SQL (DuckDB)
# Final content of each result table once every rating row has landed.

MOVIE_VIEWS_SQL = """
SELECT movie_id, count(*) AS views, count(rating) AS n_ratings FROM movie_ratings GROUP BY movie_id
"""

DAILY_RATINGS_SQL = """
SELECT CAST(timezone('UTC', rated_at) AS DATE) AS day, count(*) AS views,
       count(rating) AS n_ratings, CAST(sum(rating) AS BIGINT) AS rating_sum,
       avg(rating) AS avg_rating
FROM movie_ratings GROUP BY 1
"""

DISTINCT_RATINGS_SQL = "SELECT DISTINCT user_id, movie_id, rating, rated_at FROM movie_ratings"
