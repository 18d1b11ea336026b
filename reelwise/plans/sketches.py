"""Approximate and sketch-based movie statistics.

* Distinct raters per movie use HyperLogLog sketches (``hll_sketch_agg``):
  each task builds a fixed-size sketch per movie and only sketches are
  shuffled and merged, so a movie rated by most members costs one sketch, not
  its member list. Small counts are exact because the sketch keeps exact
  lists until they grow.
* Quantiles come from the per-movie histogram of star values. Ratings take
  few distinct values, so the histogram is tiny, exact and mergeable; the
  window that walks it sees one row per (movie, value).
* Heavy hitters are movies whose partially aggregated view count reaches a
  share of all rows; the total is a scalar subquery over the per-movie counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.operators.quantiles import exact_quantiles
from reelwise.sources.tables import read_table

# log2 of the number of HLL buckets: relative standard error about 0.8%.
HLL_LG_K = 14


def approx_distinct_raters(ratings: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated number of distinct members per movie (every row counts)."""
    return ratings.groupBy("movie_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("raters"))


def rating_quantiles(ratings: DataFrame, quantiles: dict[str, float]) -> DataFrame:
    """Per movie with ratings: for each named quantile q, the rating at sorted
    position ceil(q * n), and n itself."""
    return exact_quantiles(ratings, ["movie_id"], "rating", quantiles, count_name="n_ratings")


def approx_rating_quantiles(ratings: DataFrame) -> DataFrame:
    """Median and 90th percentile rating per movie."""
    return rating_quantiles(ratings, {"p50": 0.5, "p90": 0.9}).select(
        "movie_id", "p50", "p90", "n_ratings")


def heavy_hitter_movies(ratings: DataFrame, share: float = 0.01) -> DataFrame:
    """Movies with at least ``share`` of all rating rows: movie_id, est_views, share."""
    views = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("est_views"))
    total = views.agg(F.sum("est_views")).scalar()
    return views.where(F.col("est_views") >= F.lit(share) * total).select(
        "movie_id", "est_views", (F.col("est_views") / total).alias("share"))


def run_approx_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_raters(read_table(spark, tables_dir, "movie_ratings"))


def run_approx_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_rating_quantiles(read_table(spark, tables_dir, "movie_ratings"))


def run_approx_heavy_hitter_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_hitter_movies(read_table(spark, tables_dir, "movie_ratings"))


APPROX_RATING_QUANTILES_SQL = """
WITH o AS (SELECT movie_id, rating, row_number() OVER (PARTITION BY movie_id ORDER BY rating) AS pos,
                  count(*) OVER (PARTITION BY movie_id) AS n
           FROM movie_ratings WHERE rating IS NOT NULL)
SELECT movie_id, max(CASE WHEN pos = ceil(0.5 * n) THEN rating END) AS p50,
       max(CASE WHEN pos = ceil(0.9 * n) THEN rating END) AS p90, max(n) AS n_ratings
FROM o GROUP BY movie_id
"""

APPROX_HEAVY_HITTER_MOVIES_SQL = """
WITH v AS (SELECT movie_id, count(*) AS est_views FROM movie_ratings GROUP BY movie_id),
t AS (SELECT sum(est_views) AS n FROM v)
SELECT movie_id, est_views, est_views / n AS share FROM v, t WHERE est_views >= 0.01 * n
"""
