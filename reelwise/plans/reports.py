"""Item rankings: most viewed, best and worst rated, least viewed.

A *view* is one rating row. Counting happens on the fact table first and the
catalog is joined afterwards, so the join sees one row per movie instead of
one per rating; the catalog is a bounded dimension that Spark broadcasts when
its measured size is under the broadcast threshold. Top-k uses
``orderBy().limit()`` (TakeOrderedAndProject), which never sorts the full
input.

Each report has a DataFrame function (tables in, result out) and a ``run_*``
job that reads a tables folder, writes the text report under the session's
checkpoint folder and returns the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions import text
from reelwise.operators.io import materialize, write_report
from reelwise.operators.ranking import top_k
from reelwise.session import join_path, new_work_dir
from reelwise.sources.tables import RatingTables


def movie_counts(ratings: DataFrame) -> DataFrame:
    """Per movie: views (every row), n_ratings (non-null ratings) and their sum.

    One aggregation with a partial (map-side) stage, so a movie drawing a large
    share of all rows is pre-counted in every task before the shuffle.
    """
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.count("rating").alias("n_ratings"),
        F.sum("rating").cast("bigint").alias("rating_sum"))


def with_mean(stats: DataFrame) -> DataFrame:
    """Add ``avg_rating = rating_sum / n_ratings`` (null when there are none)."""
    return stats.withColumn("avg_rating", F.try_divide(F.col("rating_sum").cast("double"),
                                                       F.col("n_ratings")))


def _titles(movies: DataFrame) -> DataFrame:
    return movies.select("movie_id", "title")


def most_viewed(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Ten most-viewed catalog movies: position, movie_id, title, views.

    Every row is a view (repeats and null or invalid ratings included); movies
    absent from the catalog are dropped before the limit.
    """
    views = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("views"))
    known = views.join(_titles(movies), "movie_id", "inner")
    best = top_k(known, [F.desc("views"), F.asc("movie_id")], k)
    return best.select("position", "movie_id", "title", "views")


def most_viewed_all(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Most-viewed movie ids, catalog or not; a view is a row with a rating.

    Unknown ids keep a null title. The limit runs before the title lookup, so
    the left join touches only k rows.
    """
    views = ratings.groupBy("movie_id").agg(F.count("rating").alias("views"))
    best = top_k(views, [F.desc("views"), F.asc("movie_id")], k)
    return (best.join(_titles(movies), "movie_id", "left")
                .select("position", "movie_id", "title", "views"))


def _rating_stats(ratings: DataFrame, minimum: int) -> DataFrame:
    stats = ratings.where(F.col("rating").isNotNull()).groupBy("movie_id").agg(
        F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("n_ratings"))
    return stats.where(F.col("n_ratings") >= minimum)


def top_rated(ratings: DataFrame, movies: DataFrame, k: int = 20, minimum: int = 40,
              keep_unknown: bool = False, lowest: bool = False) -> DataFrame:
    """Best (or, with ``lowest``, worst) mean ratings among movies with at least
    ``minimum`` non-null ratings.

    Ratings are used as stored, out-of-range values and repeats included.
    ``keep_unknown`` keeps ids missing from the catalog with a null title.
    """
    stats = _rating_stats(ratings, minimum)
    mean_order = F.asc("avg_rating") if lowest else F.desc("avg_rating")
    order = [mean_order, F.asc("movie_id")]
    if keep_unknown:
        best = top_k(stats, order, k).join(_titles(movies), "movie_id", "left")
    else:
        best = top_k(stats.join(_titles(movies), "movie_id", "inner"), order, k)
    return best.select("position", "movie_id", "title", "avg_rating", "n_ratings")


def top_rated_shrunk(ratings: DataFrame, movies: DataFrame, k: int = 20,
                     prior_count: int = 40) -> DataFrame:
    """Best catalog movies by a mean shrunk toward the overall mean.

    ``shrunk_rating = (rating_sum + prior_count * overall_mean) / (n_ratings
    + prior_count)``: small samples move toward the overall mean instead of
    being cut off by a hard minimum. The overall mean is a scalar subquery
    over the per-movie sums.
    """
    stats = movie_counts(ratings.where(F.col("rating").isNotNull())).drop("views")
    overall = stats.agg(F.sum("rating_sum") / F.sum("n_ratings")).scalar()
    scored = stats.join(_titles(movies), "movie_id", "inner").select(
        "movie_id", "title", "n_ratings",
        (F.col("rating_sum") / F.col("n_ratings")).alias("avg_rating"),
        ((F.col("rating_sum") + F.lit(prior_count) * overall)
         / (F.col("n_ratings") + F.lit(prior_count))).alias("shrunk_rating"))
    best = top_k(scored, [F.desc("shrunk_rating"), F.asc("movie_id")], k)
    return best.select("position", "movie_id", "title", "n_ratings", "avg_rating",
                       "shrunk_rating")


def least_viewed(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Ten catalog movies with the fewest views among those rated at least once."""
    views = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("views"))
    known = views.join(_titles(movies), "movie_id", "inner")
    best = top_k(known, [F.asc("views"), F.asc("movie_id")], k)
    return best.select("position", "movie_id", "title", "views")


def movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Views, rating count, sum and mean for every rated movie id, with its title."""
    stats = with_mean(movie_counts(ratings))
    return (stats.join(_titles(movies), "movie_id", "left")
                 .select("movie_id", "title", "views", "n_ratings", "rating_sum", "avg_rating"))


def distinct_rated_movies(ratings: DataFrame) -> DataFrame:
    """Each movie id with at least one rating row."""
    return ratings.select("movie_id").distinct()


def ratings_preview(ratings: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rating rows by user, movie, time and rating (nulls first)."""
    order = [F.asc("user_id"), F.asc("movie_id"), F.asc("rated_at"), F.asc_nulls_first("rating")]
    return top_k(ratings, order, n).select("position", "user_id", "movie_id", "rating", "rated_at")


def movie_rating_histogram(ratings: DataFrame) -> DataFrame:
    """Number of rows per movie and star value (non-null ratings, as stored)."""
    return (ratings.where(F.col("rating").isNotNull())
                   .groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("rows")))


def unrated_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Catalog movies that no rating row refers to."""
    rated = ratings.select("movie_id").distinct()
    return _titles(movies).join(rated, "movie_id", "left_anti")


# ---------------------------------------------------------------- jobs

def _report_job(spark: SparkSession, name: str, result: DataFrame, line) -> DataFrame:
    work = new_work_dir(spark, name)
    kept = materialize(result, join_path(work, "result"))
    write_report(kept, ["position"], line, join_path(work, "report"))
    return kept


def run_most_viewed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most-viewed report: result rows, plus ``views##movie_id:::title`` lines."""
    t = RatingTables.load(spark, tables_dir)
    return _report_job(spark, "most_viewed", most_viewed(t.ratings, t.movies),
                       text.views_line("views", "movie_id", "title"))


def run_most_viewed_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RatingTables.load(spark, tables_dir)
    return _report_job(spark, "most_viewed_all", most_viewed_all(t.ratings, t.movies),
                       text.views_line("views", "movie_id", "title"))


def run_top_rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-rated report: result rows, plus ``avg##movie_id:::title`` lines."""
    t = RatingTables.load(spark, tables_dir)
    return _report_job(spark, "top_rated", top_rated(t.ratings, t.movies),
                       text.mean_line("avg_rating", "movie_id", "title"))


def run_top_rated_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RatingTables.load(spark, tables_dir)
    return _report_job(spark, "top_rated_all",
                       top_rated(t.ratings, t.movies, keep_unknown=True),
                       text.mean_line("avg_rating", "movie_id", "title"))


def run_top_rated_shrunk(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RatingTables.load(spark, tables_dir)
    return top_rated_shrunk(t.ratings, t.movies)


def run_least_viewed(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RatingTables.load(spark, tables_dir)
    return least_viewed(t.ratings, t.movies)


def run_lowest_rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RatingTables.load(spark, tables_dir)
    return top_rated(t.ratings, t.movies, lowest=True)


def run_movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RatingTables.load(spark, tables_dir)
    return movie_rating_stats(t.ratings, t.movies)


def run_distinct_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_rated_movies(RatingTables.load(spark, tables_dir).ratings)


def run_ratings_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings_preview(RatingTables.load(spark, tables_dir).ratings)


def run_movie_rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_rating_histogram(RatingTables.load(spark, tables_dir).ratings)


def run_unrated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RatingTables.load(spark, tables_dir)
    return unrated_movies(t.ratings, t.movies)


# ------------------------------------------------- expected results in SQL (DuckDB)

MOST_VIEWED_SQL = """
WITH v AS (SELECT movie_id, count(*) AS views FROM movie_ratings GROUP BY movie_id),
k AS (SELECT v.movie_id, c.title, v.views FROM v JOIN movie_catalog c USING (movie_id)
      ORDER BY views DESC, movie_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY views DESC, movie_id) AS INTEGER) AS position,
       movie_id, title, views FROM k
"""

MOST_VIEWED_ALL_SQL = """
WITH v AS (SELECT movie_id, count(rating) AS views FROM movie_ratings GROUP BY movie_id
           ORDER BY views DESC, movie_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY views DESC, movie_id) AS INTEGER) AS position,
       v.movie_id, c.title, v.views
FROM v LEFT JOIN movie_catalog c USING (movie_id)
"""

TOP_RATED_SQL = """
WITH s AS (SELECT movie_id, avg(rating) AS avg_rating, count(rating) AS n_ratings
           FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movie_id HAVING count(rating) >= 40),
k AS (SELECT s.movie_id, c.title, s.avg_rating, s.n_ratings FROM s JOIN movie_catalog c USING (movie_id)
      ORDER BY avg_rating DESC, movie_id LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, movie_id) AS INTEGER) AS position,
       movie_id, title, avg_rating, n_ratings FROM k
"""

TOP_RATED_ALL_SQL = """
WITH s AS (SELECT movie_id, avg(rating) AS avg_rating, count(rating) AS n_ratings
           FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movie_id HAVING count(rating) >= 40
           ORDER BY avg_rating DESC, movie_id LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, movie_id) AS INTEGER) AS position,
       s.movie_id, c.title, s.avg_rating, s.n_ratings
FROM s LEFT JOIN movie_catalog c USING (movie_id)
"""

TOP_RATED_SHRUNK_SQL = """
WITH s AS (SELECT movie_id, count(*) AS n, CAST(sum(rating) AS BIGINT) AS total
           FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movie_id),
o AS (SELECT CAST(sum(total) AS DOUBLE) / sum(n) AS m FROM s),
c AS (SELECT s.movie_id, c.title, s.n AS n_ratings, s.total / s.n AS avg_rating,
             (s.total + 40 * o.m) / (s.n + 40) AS shrunk_rating
      FROM s JOIN movie_catalog c USING (movie_id), o
      ORDER BY shrunk_rating DESC, movie_id LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY shrunk_rating DESC, movie_id) AS INTEGER) AS position,
       movie_id, title, n_ratings, avg_rating, shrunk_rating FROM c
"""

LEAST_VIEWED_SQL = """
WITH v AS (SELECT movie_id, count(*) AS views FROM movie_ratings GROUP BY movie_id),
k AS (SELECT v.movie_id, c.title, v.views FROM v JOIN movie_catalog c USING (movie_id)
      ORDER BY views, movie_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY views, movie_id) AS INTEGER) AS position,
       movie_id, title, views FROM k
"""

LOWEST_RATED_SQL = """
WITH s AS (SELECT movie_id, avg(rating) AS avg_rating, count(rating) AS n_ratings
           FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movie_id HAVING count(rating) >= 40),
k AS (SELECT s.movie_id, c.title, s.avg_rating, s.n_ratings FROM s JOIN movie_catalog c USING (movie_id)
      ORDER BY avg_rating, movie_id LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY avg_rating, movie_id) AS INTEGER) AS position,
       movie_id, title, avg_rating, n_ratings FROM k
"""

MOVIE_RATING_STATS_SQL = """
SELECT r.movie_id, c.title, count(*) AS views, count(r.rating) AS n_ratings,
       CAST(sum(r.rating) AS BIGINT) AS rating_sum, avg(r.rating) AS avg_rating
FROM movie_ratings r LEFT JOIN movie_catalog c USING (movie_id)
GROUP BY r.movie_id, c.title
"""

DISTINCT_RATED_MOVIES_SQL = "SELECT DISTINCT movie_id FROM movie_ratings"

RATINGS_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY user_id, movie_id, rated_at, rating NULLS FIRST) AS INTEGER)
       AS position, user_id, movie_id, rating, rated_at
FROM (SELECT * FROM movie_ratings ORDER BY user_id, movie_id, rated_at, rating NULLS FIRST LIMIT 20)
"""

MOVIE_RATING_HISTOGRAM_SQL = """
SELECT movie_id, rating, count(*) AS rows FROM movie_ratings
WHERE rating IS NOT NULL GROUP BY movie_id, rating
"""

UNRATED_MOVIES_SQL = """
SELECT movie_id, title FROM movie_catalog
WHERE movie_id NOT IN (SELECT movie_id FROM movie_ratings)
"""
