"""The movie catalog as a whole: complete rankings, merged double entries, fair scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwise.functions import text
from reelwise.operators.io import materialize
from reelwise.plans.reports import movie_counts, with_mean
from reelwise.session import checkpoint_root, join_path, new_work_dir
from reelwise.sources.tables import RatingTables

#: Weight of the squared offsets against the squared errors.
OFFSET_PENALTY = 10.0

#: Distance that any movie's offset may have from its exact value.
ERROR_ALLOWED = 1e-5


def catalog_ranking(ratings: DataFrame, movies: DataFrame, minimum: int = 40) -> DataFrame:
    """Every rated catalog movie with its place by views and by mean rating, and the
    share of all views that it and the movies before it draw.

    The windows span the catalog, whose size is bounded, never the ratings.
    """
    stats = with_mean(movie_counts(ratings)).join(movies.select("movie_id", "title"), "movie_id")
    by_views = Window.orderBy(F.desc("views"), F.asc("movie_id"))
    running = F.sum("views").over(by_views.rowsBetween(Window.unboundedPreceding, 0))
    enough = F.col("n_ratings") >= minimum
    by_mean = Window.partitionBy(enough).orderBy(F.desc("avg_rating"), F.asc("movie_id"))
    return stats.select(
        "movie_id", "title", "views",
        F.row_number().over(by_views).cast("bigint").alias("views_position"),
        (running / F.sum("views").over(Window.partitionBy())).alias("running_share"),
        "n_ratings", "avg_rating",
        F.when(enough, F.row_number().over(by_mean)).cast("bigint").alias("rating_position"))


def replaced_movies(movies: DataFrame) -> DataFrame:
    """movie_id and kept_id of catalog entries that repeat the title of a lesser id."""
    titled = movies.where(F.col("title").isNotNull()).select(
        "movie_id", F.trim("title").alias("title"))
    kept = titled.groupBy("title").agg(F.min("movie_id").alias("kept_id"))
    return titled.join(kept, "title").where("movie_id != kept_id").select("movie_id", "kept_id")


def merged_catalog(movies: DataFrame, replaced: DataFrame) -> DataFrame:
    """One row per kept movie: its title, and the genres (an array) of all its entries."""
    entries = movies.join(replaced, "movie_id", "left").select(
        F.coalesce("kept_id", "movie_id").alias("kept_id"), "movie_id", "title",
        F.coalesce(text.split_genres("genres"), F.array().cast("array<string>")).alias("genres"))
    return entries.groupBy("kept_id").agg(
        F.min_by("title", "movie_id").alias("title"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("genres")))).alias("genres")
    ).withColumnRenamed("kept_id", "movie_id")


def merged_ratings(ratings: DataFrame, replaced: DataFrame) -> DataFrame:
    """All ratings, those of a replaced movie under the id that stands for it."""
    return ratings.join(replaced, "movie_id", "left").select(
        "user_id", F.coalesce("kept_id", "movie_id").alias("movie_id"),
        F.col("movie_id").alias("rated_movie_id"), "rating", "rated_at")


def adjusted_movie_scores(ratings: DataFrame) -> DataFrame:
    """Movie scores with the generosity of their raters taken out.

    Each member and movie has an offset from the overall mean; together they
    minimise the squared errors plus OFFSET_PENALTY times the squared offsets.
    Taking the members' offsets out leaves one linear equation per movie, solved by conjugate
    gradients. Its matrix has positive row sums and no positive entry off the diagonal, so no
    offset is further from its exact value than the largest ratio of residual to row sum.
    """
    checkpoint_root(ratings.sparkSession)
    cells = (ratings.where(F.col("rating").between(1, 5)).groupBy("user_id", "movie_id")
             .agg(F.sum("rating").alias("stars"), F.count(F.lit(1)).alias("n")).checkpoint())
    mean = cells.agg(F.sum("stars") / F.sum("n")).first()[0]
    means = cells.groupBy("movie_id").agg((F.sum("stars") / F.sum("n")).alias("avg_rating"),
                                          F.sum("n").alias("n_ratings"))
    rest = F.col("stars") - F.col("n") * F.lit(mean)
    member_weight = F.sum("n") + OFFSET_PENALTY
    members = cells.groupBy("user_id").agg((F.sum(rest) / member_weight).alias("member_offset"),
                                           (OFFSET_PENALTY / member_weight).alias("held"))
    state = cells.join(members, "user_id").groupBy("movie_id").agg(
        (F.sum("n") + OFFSET_PENALTY).alias("weight"),
        (F.sum(F.col("n") * F.col("held")) + OFFSET_PENALTY).alias("row_sum"),
        F.sum(rest - F.col("n") * F.col("member_offset")).alias("residual")).select(
        "*", F.lit(0.0).alias("offset"), (F.col("residual") / F.col("weight")).alias("direction")
    ).checkpoint()

    def progress(state):
        return state.agg(F.max(F.abs("residual") / F.col("row_sum")),
                         F.sum(F.col("residual") ** 2 / F.col("weight"))).first()

    error, size = progress(state)
    while error and error > ERROR_ALLOWED:
        shared = cells.join(state.select("movie_id", "direction"), "movie_id").groupBy(
            "user_id").agg((F.sum(F.col("n") * F.col("direction")) / member_weight).alias("shared"))
        shared = cells.join(shared, "user_id").groupBy("movie_id").agg(
            F.sum(F.col("n") * F.col("shared")).alias("shared"))
        state = state.join(shared, "movie_id").withColumn(
            "image", F.col("weight") * F.col("direction") - F.col("shared")).drop(
            "shared").checkpoint()
        step = size / state.agg(F.sum(F.col("direction") * F.col("image"))).first()[0]
        state = state.withColumns({"offset": F.col("offset") + step * F.col("direction"),
                                   "residual": F.col("residual") - step * F.col("image")})
        before = size
        error, size = progress(state)
        state = state.withColumn("direction", F.col("residual") / F.col("weight")
                                 + size / before * F.col("direction")).drop("image")
    return means.join(state, "movie_id").select(
        "movie_id", (F.col("offset") + F.lit(mean)).alias("score"), "avg_rating", "n_ratings")


# ---------------------------------------------------------------- jobs

def run_catalog_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole ranking in views order and return it."""
    t = RatingTables.load(spark, tables_dir)
    return materialize(catalog_ranking(t.ratings, t.movies).orderBy("views_position"),
                       new_work_dir(spark, "catalog-ranking"))


def run_merge_duplicate_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the replaced ids, the merged catalog and the merged ratings; return the ratings."""
    t = RatingTables.load(spark, tables_dir)
    folder = new_work_dir(spark, "merged-movies")
    replaced = materialize(replaced_movies(t.movies), join_path(folder, "replaced_movies"))
    materialize(merged_catalog(t.movies, replaced), join_path(folder, "movie_catalog"))
    return materialize(merged_ratings(t.ratings, replaced), join_path(folder, "movie_ratings"))


def run_adjusted_movie_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return adjusted_movie_scores(RatingTables.load(spark, tables_dir).ratings)


CATALOG_RANKING_SQL = """
WITH s AS (SELECT r.movie_id, c.title, count(*) AS views, count(r.rating) AS n_ratings,
                  avg(r.rating) AS avg_rating
           FROM movie_ratings r JOIN movie_catalog c USING (movie_id) GROUP BY ALL)
SELECT movie_id, title, views, row_number() OVER (ORDER BY views DESC, movie_id) AS views_position,
       sum(views) OVER (ORDER BY views DESC, movie_id) / sum(views) OVER () AS running_share,
       n_ratings, avg_rating,
       CASE WHEN n_ratings >= 40 THEN row_number() OVER (
           PARTITION BY n_ratings >= 40 ORDER BY avg_rating DESC, movie_id) END AS rating_position
FROM s
"""

MERGE_DUPLICATE_MOVIES_SQL = """
WITH k AS (SELECT movie_id, CASE WHEN title IS NULL THEN movie_id ELSE
                  min(movie_id) OVER (PARTITION BY trim(title, ' ')) END AS kept_id
           FROM movie_catalog)
SELECT user_id, coalesce(kept_id, r.movie_id) AS movie_id, r.movie_id AS rated_movie_id, rating,
       rated_at
FROM movie_ratings r LEFT JOIN k ON k.movie_id = r.movie_id
"""
