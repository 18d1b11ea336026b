"""Reports straight from landed '::' files, kept as SQL text.

The files' valid lines become the named tables ``ratings``, ``members`` and ``movies``. The SQL
below runs over them, so a report can be changed without touching code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise import schemas
from reelwise.functions.labels import sql_case
from reelwise.operators.io import materialize, write_report
from reelwise.plans.dat_load import (PARSE_MOVIE_LINES_SQL, PARSE_RATING_LINES_SQL,
                                     PARSE_USER_LINES_SQL, drop_lines)
from reelwise.plans.reports import MOST_VIEWED_ALL_SQL, TOP_RATED_ALL_SQL
from reelwise.plans.segments import SEGMENT_GENRE_MEANS_SQL
from reelwise.session import join_path, new_work_dir
from reelwise.sources import dat
from reelwise.sources.tables import read_table
from reelwise.sources.views import sql_over_views

_OCCUPATION = sql_case("occupation_code", {0: schemas.OCCUPATION_ZERO_SQL,
                                           **schemas.OCCUPATION_LABELS},
                       schemas.OCCUPATION_FALLBACK_SQL)
_AGE_BAND = sql_case("age_code", schemas.AGE_BANDS, schemas.AGE_FALLBACK_SQL)

#: Report name -> SQL over ratings, members and movies; ``position`` is the order of its entries.
REPORTS = {
    "most_viewed": """
        SELECT CAST(row_number() OVER (ORDER BY views DESC, movie_id) AS INT) AS position,
               movie_id, title, views AS n_ratings
        FROM (SELECT movie_id, count(rating) AS views FROM ratings GROUP BY movie_id
              ORDER BY views DESC, movie_id LIMIT 10)
        LEFT JOIN movies USING (movie_id)""",
    "top_rated": """
        SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, movie_id) AS INT) AS position,
               movie_id, title, avg_rating, n_ratings
        FROM (SELECT movie_id, avg(rating) AS avg_rating, count(rating) AS n_ratings
              FROM ratings GROUP BY movie_id HAVING count(rating) >= 40
              ORDER BY avg_rating DESC, movie_id LIMIT 20)
        LEFT JOIN movies USING (movie_id)""",
    # summed per member first, so a member with very many ratings is one row per genre string
    "segment_genres": f"""
        WITH sums AS (
          SELECT user_id, genres, sum(rating) AS stars, count(rating) AS n
          FROM ratings LEFT JOIN movies USING (movie_id) GROUP BY user_id, genres),
        means AS (
          SELECT occupation AS occupation_code, age AS age_code, genres,
                 try_divide(CAST(sum(stars) AS DOUBLE), sum(n)) AS avg_rating,
                 coalesce(sum(n), 0) AS n_ratings
          FROM members LEFT JOIN sums USING (user_id) GROUP BY occupation, age, genres)
        SELECT CAST(row_number() OVER (
                 ORDER BY occupation_code NULLS LAST, age_code NULLS LAST,
                          avg_rating DESC NULLS LAST, genres NULLS LAST) AS INT) AS position,
               occupation_code, age_code, {_OCCUPATION} AS occupation, {_AGE_BAND} AS age_band,
               genres, avg_rating, n_ratings
        FROM means""",
}

REPORT_COLUMNS = ("report STRING, position INT, movie_id BIGINT, title STRING, "
                  "occupation_code INT, age_code INT, occupation STRING, age_band STRING, "
                  "genres STRING, avg_rating DOUBLE, n_ratings BIGINT")


def last_lines(parsed: DataFrame, key: str) -> DataFrame:
    """Of the lines that hold the same ``key``, the last by file name, then line number."""
    row = F.struct(*[name for name in parsed.columns if name not in (key, "file_name", "line_no")])
    return (parsed.groupBy(key).agg(F.max_by(row, F.struct("file_name", "line_no")).alias("row"))
            .select(key, "row.*"))


def drop_tables(judged: DataFrame) -> dict[str, DataFrame]:
    """The named tables that the reports read; all rating lines count."""
    return {"ratings": dat.parse_rating_lines(judged),
            "members": last_lines(dat.parse_user_lines(judged), "user_id"),
            "movies": last_lines(dat.parse_movie_lines(judged), "movie_id")}


def reports_from_drops(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write every report to its own folder under ``out_dir`` as ordered JSON lines (overwriting)
    and return all entries. ``lines`` are the raw lines of the landed files."""
    judged = materialize(dat.judged_lines(dat.decode_dat_lines(drop_lines(lines))),
                         join_path(out_dir, "_lines"))
    tables = drop_tables(judged)
    entries = spark.createDataFrame([], REPORT_COLUMNS)
    for name, query in REPORTS.items():
        entries = entries.unionByName(sql_over_views(spark, tables, query).withColumn(
            "report", F.lit(name)), allowMissingColumns=True)
    entries = materialize(entries, join_path(out_dir, "_entries"))
    for name in REPORTS:
        write_report(entries.where(F.col("report") == name), ["position"],
                     F.to_json(F.struct(*entries.columns)), join_path(out_dir, name))
    return entries


def run_reports_from_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports_from_drops(spark, read_table(spark, tables_dir, "dat_lines"),
                              new_work_dir(spark, "reports_from_drops"))


# ------------------------------------------------- expected results in SQL (DuckDB)

REPORTS_FROM_DROPS_SQL = f"""
WITH movie_ratings AS ({PARSE_RATING_LINES_SQL}),
rater_profiles AS (SELECT * FROM ({PARSE_USER_LINES_SQL})
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY file_name DESC, line_no DESC) = 1),
movie_catalog AS (SELECT * FROM ({PARSE_MOVIE_LINES_SQL})
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY file_name DESC, line_no DESC) = 1),
v AS ({MOST_VIEWED_ALL_SQL}), t AS ({TOP_RATED_ALL_SQL}), g AS ({SEGMENT_GENRE_MEANS_SQL})
SELECT 'most_viewed' AS report, position, movie_id, title, NULL AS occupation_code,
       NULL AS age_code, NULL AS occupation, NULL AS age_band, NULL AS genres, NULL AS avg_rating,
       views AS n_ratings FROM v
UNION ALL
SELECT 'top_rated', position, movie_id, title, NULL, NULL, NULL, NULL, NULL, avg_rating, n_ratings
FROM t
UNION ALL
SELECT 'segment_genres', row_number() OVER (
         ORDER BY occupation_code NULLS LAST, age_code NULLS LAST, avg_rating DESC NULLS LAST,
                  genres NULLS LAST),
       NULL, NULL, occupation_code, age_code, occupation, age_band, genres, avg_rating, n_ratings
FROM g
"""
