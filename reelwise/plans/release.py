"""A '::' text data set for publication, in which numbers stand for the members."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelwise import schemas
from reelwise.operators.io import materialize
from reelwise.operators.ranking import numbered
from reelwise.session import join_path, new_work_dir
from reelwise.sources.delimited import CORRUPT_RECORD, scan_delimited
from reelwise.sources.tables import RatingTables

#: Ratings that a member must have given to be in the release.
MINIMUM_RATINGS = 20

#: Fields of each file, in order, as a recipient reads them.
LAYOUTS = {
    "ratings": T.StructType([T.StructField("number", T.LongType()),
                             T.StructField("movie_id", T.LongType()),
                             T.StructField("rating", T.IntegerType()),
                             T.StructField("seconds", T.LongType())]),
    "users": T.StructType([T.StructField("number", T.LongType()),
                           *schemas.RATER_PROFILES.fields[1:]]),
    "movies": schemas.MOVIE_CATALOG,
}


def release_line(*columns: str) -> Column:
    """The values joined by '::'; what would break a line or a field becomes a blank."""
    return F.concat_ws("::", *[
        F.coalesce(F.regexp_replace(F.col(name).cast("string"), "\r|\n|::", " "), F.lit(""))
        for name in columns]).alias("value")


def release_members(ratings: DataFrame, profiles: DataFrame, path: str,
                    minimum: int = MINIMUM_RATINGS) -> DataFrame:
    """Described members with enough ratings, numbered by user_id; written to ``path``."""
    active = ratings.groupBy("user_id").count().where(F.col("count") >= minimum)
    described = profiles.where(F.coalesce(*[F.col(name).cast("string") for name in
                                            profiles.columns if name != "user_id"]).isNotNull())
    return numbered(described.join(active, "user_id", "left_semi"), "user_id", path)


def publish(tables: RatingTables, folder: str, minimum: int = MINIMUM_RATINGS) -> None:
    """Write the files 'ratings', 'users' and 'movies' of the release, each to its own folder.

    The table that links numbers to user_ids is kept apart, in the folder 'members'.
    """
    ratings = tables.ratings.where(F.col("rating").between(1, 5))
    ordered = release_members(ratings, tables.users, join_path(folder, "ordered"), minimum)
    members = materialize(ordered, join_path(folder, "members"))
    rated = ratings.join(members.select("user_id", "number"), "user_id").withColumn(
        "seconds", F.unix_seconds("rated_at"))
    for name, rows in (("ratings", rated), ("users", members), ("movies", tables.movies)):
        rows.select(release_line(*LAYOUTS[name].names)).write.mode("overwrite").text(
            join_path(folder, name))


def release_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the release's files."""
    files = [spark.read.option("lineSep", "\n").text(join_path(folder, name)).select(
        F.lit(name).alias("file"), F.col("value").alias("line")) for name in LAYOUTS]
    return files[0].unionByName(files[1]).unionByName(files[2])


def release_contents(spark: SparkSession, folder: str) -> DataFrame:
    """What a recipient finds in each file: rows, rows that do not fit its layout, distinct first
    fields and their range."""
    found = []
    for name, layout in LAYOUTS.items():
        rows = scan_delimited(spark, join_path(folder, name), layout, keep_malformed=True)
        first = layout.names[0]
        found.append(rows.select(F.col(first).alias("id"), CORRUPT_RECORD).agg(
            F.lit(name).alias("file"), F.count(F.lit(1)).alias("n_rows"),
            F.count(CORRUPT_RECORD).alias("n_malformed"), F.countDistinct("id").alias("n_ids"),
            F.min("id").alias("first_id"), F.max("id").alias("last_id")))
    return found[0].unionByName(found[1]).unionByName(found[2])


# ---------------------------------------------------------------- jobs

def _published(spark: SparkSession, tables_dir: str) -> str:
    folder = new_work_dir(spark, "release")
    publish(RatingTables.load(spark, tables_dir), folder)
    return folder


def run_dataset_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the data set and return its lines."""
    return release_lines(spark, _published(spark, tables_dir))


def run_release_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the data set, then read it as its recipients do."""
    return release_contents(spark, _published(spark, tables_dir))


_RELEASE = """
WITH r AS (SELECT * FROM movie_ratings WHERE rating BETWEEN 1 AND 5),
m AS (SELECT *, row_number() OVER (ORDER BY user_id) AS number FROM rater_profiles
      WHERE coalesce(gender, CAST(age AS VARCHAR), CAST(occupation AS VARCHAR), zip_code) IS NOT NULL
        AND user_id IN (SELECT user_id FROM r GROUP BY user_id HAVING count(*) >= 20))
"""


def _clean(column: str) -> str:
    return (f"coalesce(regexp_replace({column}, chr(13) || '|' || chr(10) || '|::', ' ', 'g'), '')")


DATASET_RELEASE_SQL = _RELEASE + f"""
SELECT 'ratings' AS file, concat(number, '::', movie_id, '::', rating, '::',
                                 CAST(floor(epoch_us(rated_at) / 1000000) AS BIGINT)) AS line
FROM r JOIN m USING (user_id)
UNION ALL
SELECT 'users', concat(number, '::', {_clean('gender')}, '::', age, '::', occupation, '::',
                       {_clean('zip_code')}) FROM m
UNION ALL
SELECT 'movies', concat(movie_id, '::', {_clean('title')}, '::', {_clean('genres')})
FROM movie_catalog
"""

RELEASE_CONTENTS_SQL = _RELEASE + """
SELECT 'ratings' AS file, count(*) AS n_rows, 0 AS n_malformed, count(DISTINCT number) AS n_ids,
       min(number) AS first_id, max(number) AS last_id FROM r JOIN m USING (user_id)
UNION ALL SELECT 'users', count(*), 0, count(*), min(number), max(number) FROM m
UNION ALL SELECT 'movies', count(*), 0, count(DISTINCT movie_id), min(movie_id), max(movie_id)
FROM movie_catalog
"""
