"""Monthly totals, sittings, bursts and confidence on made-up ratings with known answers."""

import datetime as dt
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelwise import schemas
from reelwise.plans import bursts, confidence, monthly_totals, sittings
from tests.oracle import duckdb_result, rows_of, spark_rows

START = dt.datetime(2021, 3, 1)


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_monthly_parts_add_up_to_a_full_count(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    found = spark_rows(monthly_totals.run_movie_stats_by_month(spark, tables_dir))
    expected = duckdb_result(tables_dir, monthly_totals.MOVIE_STATS_BY_MONTH_SQL)
    assert list(found.columns) == list(expected.columns)
    assert rows_of(found.drop(columns="raters")) == rows_of(expected.drop(columns="raters"))
    pairs = zip(rows_of(found), rows_of(expected))
    assert all(abs(a[-1] - b[-1]) <= max(1, 0.05 * b[-1]) for a, b in pairs)


def test_a_month_loaded_again_counts_once_and_large_audiences_stay_close(spark, scratch_dir):
    ratings = spark.range(60_000).select(
        F.col("id").alias("user_id"), F.lit(1).cast("long").alias("movie_id"),
        F.lit(4).alias("rating"))
    april, may = dt.date(2021, 4, 1), dt.date(2021, 5, 1)
    monthly_totals.load_month(ratings.where("user_id >= 20000"), scratch_dir, may)
    monthly_totals.load_month(ratings.where("user_id < 10"), scratch_dir, april)
    monthly_totals.load_month(ratings.where("user_id < 30000"), scratch_dir, april)
    first, second = monthly_totals.movie_stats_by_month(
        monthly_totals.stored_parts(spark, scratch_dir)).orderBy("month").collect()
    assert (first.views, second.views, second.total_views) == (30_000, 40_000, 70_000)
    assert abs(first.raters - 30_000) < 1500 and abs(second.raters - 60_000) < 3000


def test_sittings_of_more_ratings_are_found_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(sittings, "TASK_ROWS", 100, raising=False)
    # made-up ratings: one an hour, by fifty members in turn, each a sitting of its own
    ratings = spark.range(2_000).selectExpr(
        "id % 50 AS user_id", "id AS movie_id", "3 AS rating",
        "timestamp_seconds(id * 3600) AS rated_at")
    found = sittings.sittings(ratings)
    assert found.rdd.getNumPartitions() == 20
    assert found.count() == 2_000


def test_sittings_join_when_a_late_rating_fills_the_pause(spark):
    def rating(minutes, micros=0, user=1, stars=3):
        return (user, 7, stars, START + dt.timedelta(minutes=minutes, microseconds=micros))

    early = [rating(0), rating(30), rating(60, 1, stars=None), rating(0, user=2)]
    late = [rating(45), rating(500), rating(500)]
    parts = [sittings.sittings(spark.createDataFrame(rows, schemas.MOVIE_RATINGS))
             for rows in (early, late)]
    assert sorted(row.views for row in parts[0].collect()) == [1, 1, 2]
    joined = sittings.with_mean_rating(sittings.merge_sittings(parts[0].union(parts[1])))
    at_once = sittings.with_mean_rating(sittings.sittings(
        spark.createDataFrame(early + late, schemas.MOVIE_RATINGS)))
    assert rows_of(spark_rows(joined)) == rows_of(spark_rows(at_once))
    assert sorted((row.user_id, row.views, row.n_ratings) for row in joined.collect()) == [
        (1, 2, 2), (1, 4, 3), (2, 1, 1)]


def test_planted_burst_is_found_and_steady_movies_have_weak_ones(spark):
    random = Random(3)
    rows = [(n, movie, 3, START + dt.timedelta(days=random.randrange(200)))
            for movie in range(8) for n in range(400)]
    rows += [(n, 2, 5, START + dt.timedelta(days=60 + n % 4)) for n in range(120)]
    found = {row.movie_id: row for row in bursts.movie_rating_bursts(
        spark.createDataFrame(rows, schemas.MOVIE_RATINGS)).collect()}
    planted = found.pop(2)
    assert (planted.first_day, planted.last_day) == (dt.date(2021, 4, 30), dt.date(2021, 5, 3))
    assert planted.views >= 120 and planted.avg_rating > 4.5
    assert planted.strength > 10 * max(row.strength for row in found.values())


def test_top_share_is_near_an_ordinary_resampling_and_ignores_row_order(spark):
    random = np.random.default_rng(5)
    stars = {movie: random.integers(1, 6, 50 + movie) for movie in range(30)}
    rows = [(n, movie, int(x), START) for movie, given in stars.items() for n, x in enumerate(given)]
    movies = spark.createDataFrame([(movie, f"m{movie}", None) for movie in stars],
                                   schemas.MOVIE_CATALOG)
    ratings = spark.createDataFrame(rows + [(1, 99, 5, START)] * 60, schemas.MOVIE_RATINGS)

    def shares(df, k=10):
        return {row.movie_id: row.top_share
                for row in confidence.top_rated_confidence(df, movies, k=k).collect()}

    found = shares(ratings)
    assert found == shares(ratings.orderBy(F.rand(1)).repartition(7))
    means = np.array([random.choice(given, (3000, len(given))).mean(axis=1)
                      for given in stars.values()])
    place = np.argsort(np.argsort(-means, axis=0, kind="stable"), axis=0)
    expected = (place < 10).mean(axis=1)
    assert set(found) == set(stars)
    assert max(abs(found[movie] - expected[movie]) for movie in stars) < 0.05
    assert set(shares(ratings, k=30).values()) == {1.0}
