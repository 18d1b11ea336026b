"""How sure a movie's place among the best rated is, given the ratings behind it.

A movie's ratings are drawn anew many times. Since only the counts of each star value matter, a draw
is one multinomial sample of the movie's histogram, seeded by its id: results do not depend on the
order or the partitioning of the ratings. Each task passes on only the best movies of every draw.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwise.sources.tables import RatingTables

#: Draws per movie: a share is off by 0.8 percentage points at most as a standard error.
DRAWS = 4000


def drawn_means(movie_id: int, stars: np.ndarray, counts: np.ndarray, draws: int) -> np.ndarray:
    """The mean of as many ratings as the movie has, drawn with replacement, for every draw."""
    total = int(counts.sum())
    random = np.random.default_rng([abs(movie_id), int(movie_id < 0)])
    return random.multinomial(total, counts / total, draws) @ stars / total


def best_of_each_draw(histograms: DataFrame, k: int, draws: int) -> DataFrame:
    """draw, movie_id and mean of the ``k`` best movies of every draw within each task."""
    def best(batches):
        ids, means = np.zeros((0, draws), np.int64), np.zeros((0, draws))
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = list(batch.iloc[at:at + 500].itertuples(index=False))
                new = np.array([drawn_means(
                    row.movie_id, np.array([x["rating"] for x in row.stars], float),
                    np.array([x["n"] for x in row.stars]), draws) for row in rows])
                # most movies never reach the best ones of any draw
                hopeful = (new >= (means[-1] if len(means) == k else -np.inf)).any(axis=1)
                new_ids = np.array([row.movie_id for row in rows])[hopeful]
                ids = np.vstack((ids, np.repeat(new_ids[:, None], draws, axis=1)))
                means = np.vstack((means, new[hopeful]))
                order = np.lexsort((ids, -means), axis=0)[:k]
                ids, means = (np.take_along_axis(x, order, axis=0) for x in (ids, means))
        yield pd.DataFrame({"draw": np.tile(np.arange(draws), len(ids)), "movie_id": ids.ravel(),
                            "mean": means.ravel()})

    return histograms.mapInPandas(best, "draw BIGINT, movie_id BIGINT, mean DOUBLE")


def top_rated_confidence(ratings: DataFrame, movies: DataFrame, k: int = 20, minimum: int = 40,
                         draws: int = DRAWS) -> DataFrame:
    """Catalog movies with at least ``minimum`` ratings and the share of draws that put them first.

    ``top_share`` is the share in which the movie is among the ``k`` with the best mean, ties by the
    smaller movie_id.
    """
    stars = (ratings.where(F.col("rating").isNotNull()).groupBy("movie_id", "rating")
             .agg(F.count(F.lit(1)).alias("n")))
    # a movie has as many star values as occur in the table
    histograms = stars.groupBy("movie_id").agg(
        F.sum("n").alias("n_ratings"), F.sum(F.col("rating") * F.col("n")).alias("rating_sum"),
        F.sort_array(F.collect_list(F.struct("rating", "n"))).alias("stars"))
    candidates = (histograms.where(F.col("n_ratings") >= minimum)
                  .join(movies.select("movie_id", "title"), "movie_id"))
    per_draw = Window.partitionBy("draw").orderBy(F.desc("mean"), "movie_id")
    first = (best_of_each_draw(candidates.select("movie_id", "stars"), k, draws)
             .withColumn("place", F.row_number().over(per_draw)).where(F.col("place") <= k)
             .groupBy("movie_id").agg((F.count(F.lit(1)) / F.lit(draws)).alias("top_share")))
    return candidates.join(first, "movie_id", "left").select(
        "movie_id", "title", "n_ratings",
        (F.col("rating_sum").cast("double") / F.col("n_ratings")).alias("avg_rating"),
        F.coalesce("top_share", F.lit(0.0)).alias("top_share"))


def run_top_rated_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = RatingTables.load(spark, tables_dir)
    return top_rated_confidence(tables.ratings, tables.movies)
