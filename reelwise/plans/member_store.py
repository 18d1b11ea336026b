"""Segment reports over tables stored by member, so that no run moves members' rows again.

What each member gave each movie, and each member's segment, are stored as catalog tables with the
same buckets of members. Reports sum and join them bucket by bucket; only sums per segment are
shuffled. A member has at most one row per movie, so no bucket grows with one member's activity.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions import text
from reelwise.operators.ranking import top_n_per_group
from reelwise.plans.segments import MEMBER_SEGMENTS_SQL, member_segments
from reelwise.session import join_path, new_work_dir
from reelwise.sources.tables import RatingTables


def store_by_member(df: DataFrame, table: str, location: str, buckets: int) -> None:
    """Write a catalog table in buckets of ``user_id``, one file per bucket."""
    (df.repartition(buckets, "user_id").write.bucketBy(buckets, "user_id").sortBy("user_id")
     .option("path", location).saveAsTable(table))


def member_movie_sums(ratings: DataFrame) -> DataFrame:
    """Per member and movie, the number and the sum of the non-null ratings."""
    return ratings.where(F.col("rating").isNotNull()).groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").cast("bigint").alias("s"))


def segment_reports(sums: DataFrame, segments: DataFrame, movies: DataFrame,
                    n: int = 5) -> DataFrame:
    """Per segment, the ``n`` best whole genre strings and the ``n`` best single genres by mean.

    ``sums`` and ``segments`` are read from tables that :func:`store_by_member` wrote.
    """
    genres = movies.where(F.col("genres").isNotNull()).select("movie_id", F.explode(F.concat(
        F.array(F.struct(F.lit("genre set").alias("report"), F.col("genres").alias("genre"))),
        F.transform(text.split_genres("genres"), lambda name: F.struct(
            F.lit("genre").alias("report"), name.alias("genre"))))).alias("of"))
    keys = ["report", "genre"]
    # the catalog is a fixed set of movies, so it is always small enough to send to every task
    per_member = (sums.join(F.broadcast(genres), "movie_id").select("user_id", "of.*", "n", "s")
                  .groupBy("user_id", *keys).agg(F.sum("n").alias("n"), F.sum("s").alias("s")))
    groups = ["report", "occupation", "age_band"]
    means = (per_member.join(segments, "user_id").groupBy(*groups, "genre")
             .agg((F.sum("s").cast("double") / F.sum("n")).alias("avg_rating"),
                  F.sum("n").alias("n_ratings")))
    return top_n_per_group(means, groups, [F.desc("avg_rating"), F.asc("genre")], n).select(
        *groups, "rank", "genre", "avg_rating", "n_ratings")


def run_segment_reports_bucketed(spark: SparkSession, tables_dir: str,
                                 buckets: int | None = None) -> DataFrame:
    """Store ratings and segments by member, then report from the stored tables alone."""
    tables = RatingTables.load(spark, tables_dir)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    work, run = new_work_dir(spark, "member_store"), uuid.uuid4().hex[:8]
    for name, df in (("sums", member_movie_sums(tables.ratings)),
                     ("segments", member_segments(tables.users))):
        store_by_member(df, f"member_{name}_{run}", join_path(work, name), buckets)
    return segment_reports(spark.table(f"member_sums_{run}"), spark.table(f"member_segments_{run}"),
                           tables.movies)


SEGMENT_REPORTS_SQL = f"""
WITH s AS ({MEMBER_SEGMENTS_SQL}),
g AS (SELECT movie_id, 'genre set' AS report, genres AS genre FROM movie_catalog
      WHERE genres IS NOT NULL
      UNION ALL
      SELECT DISTINCT movie_id, 'genre', trim(unnest(string_split(genres, '|')), ' ')
      FROM movie_catalog),
m AS (SELECT report, occupation, age_band, genre, avg(rating) AS avg_rating, count(*) AS n_ratings
      FROM movie_ratings JOIN g USING (movie_id) JOIN s USING (user_id)
      WHERE rating IS NOT NULL AND (report = 'genre set' OR genre <> '') GROUP BY ALL)
SELECT report, occupation, age_band, CAST(row_number() OVER w AS INTEGER) AS rank, genre, avg_rating,
       n_ratings
FROM m WINDOW w AS (PARTITION BY report, occupation, age_band ORDER BY avg_rating DESC, genre)
QUALIFY rank <= 5
"""
