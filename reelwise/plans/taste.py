"""Groups of members with like taste, found by k-means over the genres that they rate.

Starting points come from a sample of bounded size, on which many starts are tried; the groups
themselves are then settled over all members, whose profiles never leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from reelwise.functions.text import split_genres
from reelwise.operators.io import materialize
from reelwise.session import join_path, new_work_dir
from reelwise.sources.tables import RatingTables

GROUPS = 8

#: Ratings that a member must have given to have a profile.
MINIMUM_RATINGS = 20

#: Members, those with the least hashes of their ids, on whom starting points are tried.
SAMPLE_MEMBERS = 5_000
STARTS = 30

#: The groups are settled when a step lowers the sum of squared distances by no more than this share.
LEAST_GAIN = 1e-5


def genre_profiles(ratings: DataFrame, movies: DataFrame, minimum: int = MINIMUM_RATINGS):
    """Per member the number of ratings used and ``profile``, each genre's share of them; and the
    genres in the profile's order. The list of genres is as long as the catalog's vocabulary."""
    catalog = movies.select("movie_id", split_genres("genres").alias("genres")).where(
        F.size("genres") > 0)
    genres = sorted(row[0] for row in catalog.select(F.explode("genres")).distinct().collect())
    rows = ratings.where(F.col("rating").isNotNull()).join(catalog, "movie_id")
    counts = [F.count_if(F.array_contains("genres", genre)) for genre in genres]
    profiles = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.array(*counts).cast("array<double>").alias("counts")).where(
        F.col("n_ratings") >= minimum)
    return profiles.select("user_id", "n_ratings", F.transform(
        "counts", lambda n: n / F.col("n_ratings")).alias("profile")), genres


def profile_rows(batch: pa.RecordBatch, genres: int) -> np.ndarray:
    """The profiles of a batch, one a row."""
    return batch.column("profile").flatten().to_numpy().reshape(batch.num_rows, genres)


def squared_distances(profiles: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """From each profile to each centre."""
    return np.stack([((profiles - centre) ** 2).sum(axis=1) for centre in centres], axis=1)


def starting_centres(profiles: np.ndarray, groups: int, starts: int = STARTS) -> np.ndarray:
    """The best centres of several starts, each from profiles far apart; fewer than ``groups`` only
    if there are fewer different profiles."""
    random = np.random.default_rng(7)
    best, least = profiles[:0], np.inf
    for _ in range(starts if len(profiles) else 0):
        centres = profiles[[random.integers(len(profiles))]]
        away = squared_distances(profiles, centres)[:, 0]
        while len(centres) < groups and away.max() > 0:
            chosen = random.choice(len(profiles), p=away / away.sum())
            centres = np.vstack((centres, profiles[chosen]))
            away = np.minimum(away, squared_distances(profiles, centres[-1:])[:, 0])
        total, before = np.inf, np.inf
        while total == np.inf or total < before * (1 - LEAST_GAIN):
            away, before = squared_distances(profiles, centres), total
            nearest, total = away.argmin(axis=1), away.min(axis=1).sum()
            centres = np.stack([profiles[nearest == i].mean(axis=0) if (nearest == i).any() else c
                                for i, c in enumerate(centres)])
        if total < least:
            best, least = centres, total
    return best


def group_totals(profiles: DataFrame, centres: np.ndarray) -> list:
    """Per group its number, size, sum of profiles, sum of squared distances to its centre, and the
    member furthest from it; at most one row per group reaches the driver."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = profile_rows(batch, centres.shape[1])
            away = squared_distances(rows, centres)
            nearest, away = away.argmin(axis=1), away.min(axis=1)
            found = []
            for i in np.unique(nearest).tolist():
                mine = np.flatnonzero(nearest == i)
                far = mine[away[mine].argmax()]
                found.append({"taste_group": i, "size": len(mine), "sums": rows[mine].sum(axis=0),
                              "squares": away[mine].sum(), "furthest": away[far],
                              "profile": rows[far]})
            if found:
                yield pa.RecordBatch.from_pylist(found)

    parts = profiles.select("profile").mapInArrow(
        work, "taste_group long, size long, sums array<double>, squares double, furthest double, "
              "profile array<double>")
    sums = F.array(*[F.sum(F.col("sums")[i]) for i in range(centres.shape[1])])
    return parts.groupBy("taste_group").agg(
        F.sum("size").alias("size"), sums.alias("sums"), F.sum("squares").alias("squares"),
        F.max(F.struct("furthest", "profile")).alias("far")).orderBy("taste_group").collect()


def settled_centres(profiles: DataFrame, centres: np.ndarray, groups: int) -> np.ndarray:
    """Move the centres to their groups' means until the groups hardly change.

    While there are fewer groups than wanted, the member furthest from its centre starts one.
    """
    before = np.inf
    while len(centres):
        found = group_totals(profiles, centres)
        total, far = sum(row.squares for row in found), max(row.far for row in found)
        complete = len(found) == groups or far.furthest == 0
        if complete and total >= before * (1 - LEAST_GAIN):
            break
        # sums differ in their last digits with the order of the rows
        centres = np.round([np.array(row.sums) / row.size for row in found], 12)
        before = total
        if not complete:
            centres, before = np.vstack((centres, far.profile)), np.inf
    return centres


def taste_groups(profiles: DataFrame, genres: list[str], folder: str, groups: int = GROUPS,
                 sample: int = SAMPLE_MEMBERS) -> DataFrame:
    """Each member's group and distance from the group's mean profile.

    ``folder`` receives the profiles, the members' groups and, in 'groups', each group's size and
    mean profile by genre. The sum of squared distances is close to the least possible one.
    """
    profiles = materialize(profiles, join_path(folder, "profiles"))
    drawn = profiles.orderBy(F.xxhash64("user_id"), "user_id").limit(sample).select("profile")
    drawn = [row.profile for row in drawn.collect()]
    first = np.array(drawn).reshape(len(drawn), len(genres))
    centres = settled_centres(profiles, starting_centres(first, groups), groups)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = profile_rows(batch, len(genres))
            found = squared_distances(rows, centres).argmin(axis=1) + 1 if len(rows) else []
            yield batch.append_column("taste_group", pa.array(found, pa.int32()))

    schema = StructType([*profiles.schema, StructField("taste_group", IntegerType())])
    members = materialize(profiles.mapInArrow(nearest, schema), join_path(folder, "members"))
    means = F.array(*[F.avg(F.col("profile")[i]) for i in range(len(genres))])
    sizes = materialize(members.groupBy("taste_group").agg(
        F.count(F.lit(1)).alias("size"), means.cast("array<double>").alias("mean_profile")),
        join_path(folder, "means"))
    names = F.array(*[F.lit(genre) for genre in genres]).cast("array<string>")
    sizes.select("taste_group", "size", F.map_from_arrays(names, "mean_profile").alias(
        "mean_profile")).write.parquet(join_path(folder, "groups"))
    squares = F.zip_with("profile", "mean_profile", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    return members.join(F.broadcast(sizes), "taste_group").select(
        "user_id", "taste_group", "n_ratings", distance.alias("distance"))


def run_member_taste_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = RatingTables.load(spark, tables_dir)
    profiles, genres = genre_profiles(tables.ratings, tables.movies)
    return taste_groups(profiles, genres, new_work_dir(spark, "taste-groups"))
