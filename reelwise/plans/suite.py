"""The report suite: most viewed, top rated and segment genre lists in one run.

The ratings are read once, into a small table of counts per audience segment and movie from which
all three reports are made. Each report is written as its own ordered text file and every written
line is returned.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwise.functions import text
from reelwise.operators.io import materialize, write_report
from reelwise.operators.ranking import top_k
from reelwise.plans.segments import best_genre_sets, member_segments
from reelwise.session import join_path, local_path, new_work_dir
from reelwise.sources.tables import RatingTables


def segment_movie_counts(t: RatingTables) -> DataFrame:
    """Views, ratings and their sum per occupation, age band and movie id.

    Ratings of members without a profile count in a segment of nulls.
    """
    return t.ratings.join(member_segments(t.users), "user_id", "left").groupBy(
        "occupation", "age_band", "movie_id").agg(
        F.count(F.lit(1)).alias("views"), F.count("rating").alias("n_ratings"),
        F.sum("rating").alias("rating_sum"))


def _totals(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        F.sum("views").alias("views"), F.sum("n_ratings").alias("n_ratings"),
        F.try_divide(F.sum("rating_sum").cast("double"), F.sum("n_ratings")).alias("avg_rating"))


def report_lines(counts: DataFrame, movies: DataFrame, k_viewed: int = 10, k_rated: int = 20,
                 minimum: int = 40, n_genres: int = 5) -> DataFrame:
    """report, line_no and line of the three reports; ``counts`` comes from
    ``segment_movie_counts``."""
    stats = _totals(counts, "movie_id").join(movies.select("movie_id", "title"), "movie_id")
    viewed = top_k(stats, [F.desc("views"), F.asc("movie_id")], k_viewed).select(
        F.lit("most_viewed").alias("report"), F.col("position").alias("line_no"),
        text.views_line("views", "movie_id", "title").alias("line"))
    rated = top_k(stats.where(F.col("n_ratings") >= minimum),
                  [F.desc("avg_rating"), F.asc("movie_id")], k_rated).select(
        F.lit("top_rated").alias("report"), F.col("position").alias("line_no"),
        text.mean_line("avg_rating", "movie_id", "title").alias("line"))
    rated_sets = counts.where("occupation IS NOT NULL AND n_ratings > 0").join(
        movies.where(F.col("genres").isNotNull()).select("movie_id", "genres"), "movie_id")
    segments = best_genre_sets(_totals(rated_sets, "occupation", "age_band", "genres"), n_genres)
    seg_lines = segments.select(
        F.lit("segment_genres").alias("report"),
        F.row_number().over(Window.orderBy("occupation", "age_band")).alias("line_no"),
        text.segment_line("occupation", "age_band", "ranked_genres").alias("line"))
    return viewed.unionByName(rated).unionByName(seg_lines)


def _inside(path: str, folder: str) -> bool:
    """Whether a folder is, or lies in, another one, however the two paths are written."""
    path, folder = (os.path.realpath(local_path(x)) if "://" not in x or x.startswith("file:")
                    else x.rstrip("/") for x in (path, folder))
    return path == folder or path.startswith(folder.rstrip("/") + "/")


def write_report_suite(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the three reports under ``out_dir`` (one folder each, overwritten)
    and return every written line. ``out_dir`` may not lie inside the inputs."""
    if _inside(out_dir, tables_dir) or _inside(tables_dir, out_dir):
        raise ValueError("the report folder must not overlap the input tables")
    tables = RatingTables.load(spark, tables_dir)
    counts = materialize(segment_movie_counts(tables), join_path(out_dir, "_counts"))
    lines = materialize(report_lines(counts, tables.movies), join_path(out_dir, "_lines"))
    for report in ("most_viewed", "top_rated", "segment_genres"):
        write_report(lines.where(F.col("report") == report), ["line_no"], F.col("line"),
                     join_path(out_dir, report))
    return lines


def run_report_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_report_suite(spark, tables_dir, new_work_dir(spark, "report_suite"))


REPORT_SUITE_SQL = """
WITH s AS (SELECT r.movie_id, c.title, count(*) AS views, count(r.rating) AS n, avg(r.rating) AS a
           FROM movie_ratings r JOIN movie_catalog c USING (movie_id) GROUP BY r.movie_id, c.title),
v AS (SELECT 'most_viewed' AS report,
             CAST(row_number() OVER (ORDER BY views DESC, movie_id) AS INTEGER) AS line_no,
             CAST(views AS VARCHAR) || '##' || CAST(movie_id AS VARCHAR) || ':::' ||
             coalesce(title, '') AS line
      FROM s ORDER BY views DESC, movie_id LIMIT 10),
t AS (SELECT 'top_rated' AS report,
             CAST(row_number() OVER (ORDER BY a DESC, movie_id) AS INTEGER) AS line_no,
             CAST(CAST(a AS DECIMAL(18, 6)) AS VARCHAR) || '##' || CAST(movie_id AS VARCHAR) ||
             ':::' || coalesce(title, '') AS line
      FROM s WHERE n >= 40 ORDER BY a DESC, movie_id LIMIT 20),
seg AS (SELECT user_id,
  CASE occupation WHEN 0 THEN '"other" or not specified'
  WHEN 1 THEN 'academic/educator' WHEN 2 THEN 'artist' WHEN 3 THEN 'clerical/admin'
  WHEN 4 THEN 'college/grad student' WHEN 5 THEN 'customer service'
  WHEN 6 THEN 'doctor/health care' WHEN 7 THEN 'executive/managerial' WHEN 8 THEN 'farmer'
  WHEN 9 THEN 'homemaker' WHEN 10 THEN 'K-12 student' WHEN 11 THEN 'lawyer'
  WHEN 12 THEN 'programmer' WHEN 13 THEN 'retired' WHEN 14 THEN 'sales/marketing'
  WHEN 15 THEN 'scientist' WHEN 16 THEN 'self-employed' WHEN 17 THEN 'technician/engineer'
  WHEN 18 THEN 'tradesman/craftsman' WHEN 19 THEN 'unemployed' WHEN 20 THEN 'writer'
  ELSE 'NA' END AS occupation,
  CASE WHEN age = 1 THEN 'Under 18' WHEN age IN (18, 25) THEN '18-35'
  WHEN age IN (35, 45) THEN '36-50' WHEN age IN (50, 56) THEN '50+' ELSE 'NA' END AS age_band
  FROM rater_profiles),
m AS (SELECT g.occupation, g.age_band, c.genres, avg(r.rating) AS a
      FROM movie_ratings r JOIN seg g USING (user_id) JOIN movie_catalog c USING (movie_id)
      WHERE r.rating IS NOT NULL AND c.genres IS NOT NULL GROUP BY 1, 2, 3),
k AS (SELECT *, row_number() OVER (PARTITION BY occupation, age_band ORDER BY a DESC, genres) AS rk
      FROM m),
l AS (SELECT occupation, age_band, string_agg(genres, '$$' ORDER BY rk) AS ranked FROM k
      WHERE rk <= 5 GROUP BY 1, 2),
sl AS (SELECT 'segment_genres' AS report,
              CAST(row_number() OVER (ORDER BY occupation, age_band) AS INTEGER) AS line_no,
              occupation || ':::' || age_band || '##' || ranked AS line FROM l)
SELECT * FROM v UNION ALL SELECT * FROM t UNION ALL SELECT * FROM sl
"""
