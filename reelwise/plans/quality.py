"""Data-quality checks on the rating tables, run before reporting.

Each check reduces the fact table by key first (per movie, per user, per
identical row) and compares those reduced keys with the dimensions, so the
anti-joins work on one row per id instead of one per rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise import schemas
from reelwise.operators.io import materialize
from reelwise.session import join_path, new_work_dir
from reelwise.sources.tables import RatingTables, read_table


def _issue(name: str, rows_col) -> list:
    return [F.lit(name).alias("issue"), rows_col.cast("bigint").alias("rows")]


def rating_quality_summary(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Rows per issue, always all six: total, repeat, null_rating,
    rating_out_of_range, unknown_movie and unknown_user."""
    rating = F.col("rating")
    per_row = ratings.groupBy("user_id", "movie_id", "rating", "rated_at").agg(
        F.count(F.lit(1)).alias("copies"))
    counts = per_row.agg(
        F.sum("copies").alias("total"),
        F.sum(F.col("copies") - 1).alias("repeat"),
        F.sum(F.when(rating.isNull(), F.col("copies"))).alias("null_rating"),
        F.sum(F.when(rating.isNotNull() & ~rating.between(1, 5), F.col("copies")))
        .alias("rating_out_of_range"))
    per_movie = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rows"))
    unknown_movie = per_movie.join(movies.select("movie_id"), "movie_id", "left_anti") \
        .agg(*_issue("unknown_movie", F.coalesce(F.sum("rows"), F.lit(0))))
    per_user = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    unknown_user = per_user.join(users.select("user_id"), "user_id", "left_anti") \
        .agg(*_issue("unknown_user", F.coalesce(F.sum("rows"), F.lit(0))))
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("issue"), F.coalesce(F.col(name), F.lit(0)).cast("bigint")
                 .alias("rows"))
        for name in ("total", "repeat", "null_rating", "rating_out_of_range")])).alias("x")) \
        .select("x.issue", "x.rows")
    return stacked.unionByName(unknown_movie).unionByName(unknown_user)


def orphan_rating_refs(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Rating rows per movie id missing from the catalog and per user id missing
    from the profiles."""
    per_movie = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rows"))
    movie_refs = per_movie.join(movies.select("movie_id"), "movie_id", "left_anti").select(
        F.lit("movie").alias("reference"), F.col("movie_id").alias("id"), "rows")
    per_user = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    user_refs = per_user.join(users.select("user_id"), "user_id", "left_anti").select(
        F.lit("user").alias("reference"), F.col("user_id").alias("id"), "rows")
    return movie_refs.unionByName(user_refs)


def profile_code_issues(users: DataFrame) -> DataFrame:
    """Profiles whose age or occupation code has no label: issue is 'age',
    'occupation' or 'both'."""
    age_bad = F.col("age").isNull() | ~F.col("age").isin(*schemas.AGE_CODES)
    occ_bad = F.col("occupation").isNull() | ~F.col("occupation").between(0, 20)
    issue = (F.when(age_bad & occ_bad, "both").when(age_bad, "age")
             .when(occ_bad, "occupation"))
    return users.select("user_id", "age", "occupation", issue.alias("issue")) \
        .where(F.col("issue").isNotNull())


# ---------------------------------------------------------------- jobs

def run_rating_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RatingTables.load(spark, tables_dir)
    return rating_quality_summary(t.ratings, t.movies, t.users)


def run_orphan_rating_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RatingTables.load(spark, tables_dir)
    return orphan_rating_refs(t.ratings, t.movies, t.users)


def run_profile_code_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write profiles with code issues to a quarantine table and return it."""
    issues = profile_code_issues(read_table(spark, tables_dir, "rater_profiles"))
    return materialize(issues, join_path(new_work_dir(spark, "profile_quarantine"), "table"))


# ------------------------------------------------- expected results in SQL (DuckDB)

RATING_QUALITY_SUMMARY_SQL = """
WITH d AS (SELECT user_id, movie_id, rating, rated_at, count(*) AS copies FROM movie_ratings
           GROUP BY ALL)
SELECT 'total' AS issue, count(*) AS rows FROM movie_ratings
UNION ALL SELECT 'repeat', CAST(coalesce(sum(copies - 1), 0) AS BIGINT) FROM d
UNION ALL SELECT 'null_rating', count(*) FROM movie_ratings WHERE rating IS NULL
UNION ALL SELECT 'rating_out_of_range', count(*) FROM movie_ratings
          WHERE rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5
UNION ALL SELECT 'unknown_movie', count(*) FROM movie_ratings
          WHERE movie_id NOT IN (SELECT movie_id FROM movie_catalog)
UNION ALL SELECT 'unknown_user', count(*) FROM movie_ratings
          WHERE user_id NOT IN (SELECT user_id FROM rater_profiles)
"""

ORPHAN_RATING_REFS_SQL = """
SELECT 'movie' AS reference, movie_id AS id, count(*) AS rows FROM movie_ratings
WHERE movie_id NOT IN (SELECT movie_id FROM movie_catalog) GROUP BY movie_id
UNION ALL
SELECT 'user', user_id, count(*) FROM movie_ratings
WHERE user_id NOT IN (SELECT user_id FROM rater_profiles) GROUP BY user_id
"""

PROFILE_CODE_ISSUES_SQL = """
WITH f AS (SELECT user_id, age, occupation,
                  (age IS NULL OR age NOT IN (1, 18, 25, 35, 45, 50, 56)) AS a,
                  (occupation IS NULL OR occupation NOT BETWEEN 0 AND 20) AS o
           FROM rater_profiles)
SELECT user_id, age, occupation,
       CASE WHEN a AND o THEN 'both' WHEN a THEN 'age' ELSE 'occupation' END AS issue
FROM f WHERE a OR o
"""
