"""A mart of ratings with member labels and movie details, loaded month by month.

The mart is a catalog table partitioned by the UTC month of the rating. A load replaces its
month's partition, so loading a month again adds no second copy.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions import text
from reelwise.functions.time import utc_month
from reelwise.operators.io import materialize
from reelwise.plans.segments import MEMBER_SEGMENTS_SQL, member_segments
from reelwise.session import join_path, new_work_dir
from reelwise.sources.tables import RatingTables

MART_COLUMNS = ("user_id BIGINT, movie_id BIGINT, rating INT, rated_at TIMESTAMP, gender STRING, "
                "occupation STRING, age_band STRING, title STRING, release_year INT, "
                "genres ARRAY<STRING>")


def member_labels(users: DataFrame) -> DataFrame:
    """What the mart says about each member."""
    return member_segments(users).join(users.select("user_id", "gender"), "user_id")


def movie_details(movies: DataFrame) -> DataFrame:
    """What the mart says about each movie."""
    return movies.select("movie_id", "title", text.release_year("title").alias("release_year"),
                         text.split_genres("genres").alias("genres"))


def mart_rows(ratings: DataFrame, members: DataFrame, details: DataFrame) -> DataFrame:
    """One row per rating with its member's labels and its movie's details, null where unknown.

    Both joins keep every rating. The genres of an unknown movie are an empty list. Members come
    first, so that ratings are still narrow when they are shuffled for them.
    """
    return (ratings.join(members, "user_id", "left").join(details, "movie_id", "left")
            .withColumn("genres", F.coalesce("genres", F.array().cast("array<string>"))))


def create_mart(spark: SparkSession, table: str, location: str) -> None:
    """Create the mart under a catalog name unless it exists."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({MART_COLUMNS}, month DATE) USING parquet "
              f"PARTITIONED BY (month) LOCATION '{location}'")


def load_month(spark: SparkSession, table: str, month: dt.date, rows: DataFrame) -> None:
    """Put the mart rows of one month in place of what the table holds for it."""
    columns = ", ".join(name for name in spark.table(table).columns if name != "month")
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (month = DATE '{month.isoformat()}') "
              f"SELECT {columns} FROM {{rows}}", rows=rows)


def staged_months(spark: SparkSession, staged: str) -> list[dt.date]:
    """The months that a folder partitioned by month holds, by its subfolders: no row is read."""
    folders = spark._jvm.org.apache.hadoop.fs.Path(staged, "month=*")
    found = folders.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folders)
    return sorted(dt.date.fromisoformat(status.getPath().getName().removeprefix("month="))
                  for status in found)


def run_rating_mart_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every month that has ratings, the last one twice; returns the mart."""
    work = new_work_dir(spark, "rating_mart")
    tables = RatingTables.load(spark, tables_dir)
    # the ratings are written once by month, so that each load reads its own month only
    staged = join_path(work, "ratings")
    (tables.ratings.withColumn("month", utc_month("rated_at")).repartition("month", F.expr(
        "pmod(xxhash64(user_id, movie_id), 16)")).write.partitionBy("month").parquet(staged))
    ratings = spark.read.parquet(staged)
    table = f"rating_mart_{uuid.uuid4().hex[:8]}"
    create_mart(spark, table, join_path(work, "table"))
    months = staged_months(spark, staged)
    # every month is joined with the same members and movies, so these are worked out once
    members = materialize(member_labels(tables.users), join_path(work, "members"))
    details = materialize(movie_details(tables.movies), join_path(work, "movies"))
    for month in months + months[-1:]:
        load_month(spark, table, month, mart_rows(ratings.where(F.col("month") == F.lit(month)),
                                                  members, details))
    return spark.table(table).drop("month")


RATING_MART_SQL = f"""
WITH s AS ({MEMBER_SEGMENTS_SQL}),
g AS (SELECT movie_id, [trim(x, ' ') FOR x IN string_split(genres, '|')] AS names
      FROM movie_catalog)
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, u.gender, s.occupation, s.age_band, c.title,
       CAST(nullif(regexp_extract(rtrim(c.title, ' '), '\\(([0-9]{{4}})\\)$', 1), '') AS INTEGER)
         AS release_year,
       coalesce(list_filter(g.names, lambda x, i: x <> '' AND list_position(g.names, x) = i), [])
         AS genres
FROM movie_ratings r LEFT JOIN rater_profiles u USING (user_id) LEFT JOIN s USING (user_id)
LEFT JOIN movie_catalog c USING (movie_id) LEFT JOIN g USING (movie_id)
"""
