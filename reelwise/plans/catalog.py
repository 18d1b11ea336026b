"""Catalog-centred reports: single genres, release years and catalog hygiene.

Rating rows are always reduced to one row per movie (views, count and sum of
ratings) before they meet the catalog, so the genre explode and the joins
work on catalog-sized inputs however many ratings there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise import schemas
from reelwise.functions import text
from reelwise.operators.ranking import top_n_per_group
from reelwise.plans.reports import movie_counts
from reelwise.sources.tables import RatingTables, read_table


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per catalog movie and single genre (trimmed, case kept)."""
    return movies.select("movie_id", F.explode(text.split_genres("genres")).alias("genre"))


def genre_popularity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Views, rating count and mean per single genre; a rating counts once per
    genre of its movie."""
    per_movie = movie_counts(ratings).join(movie_genres(movies), "movie_id", "inner")
    return per_movie.groupBy("genre").agg(
        F.sum("views").cast("bigint").alias("views"),
        F.sum("n_ratings").cast("bigint").alias("n_ratings"),
        F.try_divide(F.sum("rating_sum").cast("double"), F.sum("n_ratings")).alias("avg_rating"))


def top_rated_by_genre(ratings: DataFrame, movies: DataFrame, n: int = 5,
                       minimum: int = 40) -> DataFrame:
    """Per single genre, the ``n`` best-rated catalog movies with at least
    ``minimum`` non-null ratings."""
    stats = (ratings.where(F.col("rating").isNotNull()).groupBy("movie_id")
             .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("n_ratings"))
             .where(F.col("n_ratings") >= minimum))
    per_genre = stats.join(movie_genres(movies), "movie_id", "inner")
    best = top_n_per_group(per_genre, ["genre"], [F.desc("avg_rating"), F.asc("movie_id")], n)
    return best.select("genre", "rank", "movie_id", "avg_rating", "n_ratings")


def release_year_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalog movies, views and mean rating per release year from the title."""
    dated = movies.select("movie_id", text.release_year("title").alias("year")) \
        .where(F.col("year").isNotNull())
    per_movie = dated.join(movie_counts(ratings), "movie_id", "left")
    return per_movie.groupBy("year").agg(
        F.count(F.lit(1)).alias("movies"),
        F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("views"),
        F.try_divide(F.sum("rating_sum").cast("double"), F.sum("n_ratings")).alias("avg_rating"))


def catalog_genre_coverage(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per release decade (from the title's year) and single genre: catalog
    movies and their rating rows (views), to compare what the catalog offers
    with what the audience watches over time. Movies without a year are left out."""
    dated = movies.select("movie_id", (F.floor(text.release_year("title") / 10) * 10)
                          .cast("int").alias("decade"), F.explode(text.split_genres("genres"))
                          .alias("genre")).where(F.col("decade").isNotNull())
    views = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("views"))
    return dated.join(views, "movie_id", "left").groupBy("decade", "genre").agg(
        F.count(F.lit(1)).alias("movies"),
        F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("views"))


def repeated_titles(movies: DataFrame) -> DataFrame:
    """Titles (trimmed at both ends) held by more than one catalog movie."""
    titled = movies.select("movie_id", F.trim("title").alias("title")).where(
        F.col("title").isNotNull())
    return (titled.groupBy("title").agg(F.count(F.lit(1)).alias("movies"),
                                        F.min("movie_id").alias("first_movie_id"),
                                        F.max("movie_id").alias("last_movie_id"))
                  .where(F.col("movies") > 1))


def unknown_genre_elements(movies: DataFrame) -> DataFrame:
    """Genre elements, split at '|' without trimming, that are not one of the
    eighteen known genres, with the number of movies holding each."""
    elements = movies.where(F.col("genres").isNotNull()).select(
        "movie_id", F.explode(text.raw_genre_elements("genres")).alias("element"))
    unknown = elements.where(~F.col("element").isin(*schemas.KNOWN_GENRES))
    return unknown.groupBy("element").agg(F.count(F.lit(1)).alias("movies"))


# ---------------------------------------------------------------- jobs

def run_movie_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_genres(read_table(spark, tables_dir, "movie_catalog"))


def run_genre_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RatingTables.load(spark, tables_dir)
    return genre_popularity(t.ratings, t.movies)


def run_top_rated_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RatingTables.load(spark, tables_dir)
    return top_rated_by_genre(t.ratings, t.movies)


def run_release_year_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RatingTables.load(spark, tables_dir)
    return release_year_stats(t.movies, t.ratings)


def run_catalog_genre_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RatingTables.load(spark, tables_dir)
    return catalog_genre_coverage(t.movies, t.ratings)


def run_repeated_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_titles(read_table(spark, tables_dir, "movie_catalog"))


def run_unknown_genre_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unknown_genre_elements(read_table(spark, tables_dir, "movie_catalog"))


# ------------------------------------------------- expected results in SQL (DuckDB)

_GENRES = """SELECT DISTINCT movie_id, trim(e) AS genre
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS e FROM movie_catalog)
  WHERE trim(e) <> ''"""

MOVIE_GENRES_SQL = _GENRES

GENRE_POPULARITY_SQL = f"""
WITH g AS ({_GENRES})
SELECT g.genre, count(*) AS views, count(r.rating) AS n_ratings, avg(r.rating) AS avg_rating
FROM movie_ratings r JOIN g USING (movie_id) GROUP BY g.genre
"""

TOP_RATED_BY_GENRE_SQL = f"""
WITH g AS ({_GENRES}),
s AS (SELECT movie_id, avg(rating) AS avg_rating, count(rating) AS n_ratings FROM movie_ratings
      WHERE rating IS NOT NULL GROUP BY movie_id HAVING count(rating) >= 40),
k AS (SELECT g.genre, s.*, row_number() OVER (PARTITION BY g.genre
                                                ORDER BY s.avg_rating DESC, s.movie_id) AS rk
      FROM s JOIN g USING (movie_id))
SELECT genre, CAST(rk AS INTEGER) AS rank, movie_id, avg_rating, n_ratings FROM k WHERE rk <= 5
"""

RELEASE_YEAR_STATS_SQL = """
WITH y AS (SELECT movie_id,
                  CAST(regexp_extract(rtrim(title, ' '), '\\(([0-9]{4})\\)$', 1) AS VARCHAR) AS ys
           FROM movie_catalog WHERE title IS NOT NULL),
d AS (SELECT movie_id, CAST(ys AS INTEGER) AS year FROM y WHERE ys <> ''),
s AS (SELECT movie_id, count(*) AS views, count(rating) AS n, sum(rating) AS total
      FROM movie_ratings GROUP BY movie_id)
SELECT d.year, count(*) AS movies, CAST(coalesce(sum(s.views), 0) AS BIGINT) AS views,
       CAST(sum(s.total) AS DOUBLE) / nullif(sum(s.n), 0) AS avg_rating
FROM d LEFT JOIN s USING (movie_id) GROUP BY d.year
"""

REPEATED_TITLES_SQL = """
SELECT trim(title, ' ') AS title, count(*) AS movies, min(movie_id) AS first_movie_id,
       max(movie_id) AS last_movie_id
FROM movie_catalog WHERE title IS NOT NULL GROUP BY trim(title, ' ') HAVING count(*) > 1
"""

UNKNOWN_GENRE_ELEMENTS_SQL = """
WITH e AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS element
           FROM movie_catalog WHERE genres IS NOT NULL)
SELECT element, count(*) AS movies FROM e
WHERE element NOT IN ('Action', 'Adventure', 'Animation', 'Children''s', 'Comedy', 'Crime',
  'Documentary', 'Drama', 'Fantasy', 'Film-Noir', 'Horror', 'Musical', 'Mystery', 'Romance',
  'Sci-Fi', 'Thriller', 'War', 'Western')
GROUP BY element
"""

CATALOG_GENRE_COVERAGE_SQL = f"""
WITH g AS ({_GENRES}),
y AS (SELECT movie_id,
             regexp_extract(rtrim(title, ' '), '\\(([0-9]{{4}})\\)$', 1) AS ys
      FROM movie_catalog WHERE title IS NOT NULL),
d AS (SELECT movie_id, CAST(floor(CAST(ys AS INTEGER) / 10) * 10 AS INTEGER) AS decade
      FROM y WHERE ys <> ''),
v AS (SELECT movie_id, count(*) AS views FROM movie_ratings GROUP BY movie_id)
SELECT d.decade, g.genre, count(*) AS movies, CAST(coalesce(sum(v.views), 0) AS BIGINT) AS views
FROM d JOIN g USING (movie_id) LEFT JOIN v USING (movie_id) GROUP BY d.decade, g.genre
"""
