"""Sketch-based statistics against exact brute-force answers."""

import math
import os

import pandas as pd
import pytest

from reelwise.plans import sketches
from tests.oracle import assert_same


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_distinct_raters_within_error(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    exact = pd.read_parquet(os.path.join(tables_dir, "movie_ratings.parquet")) \
        .groupby("movie_id").user_id.nunique()
    got = {r.movie_id: r.raters for r in
           sketches.run_approx_distinct_raters(spark, tables_dir).collect()}
    assert set(got) == set(exact.index)
    for movie, n in exact.items():
        if n <= 10:
            assert got[movie] == n
        else:
            assert abs(got[movie] - n) <= 0.05 * n


def test_distinct_raters_large_group(spark):
    # one movie with 200,000 distinct members and heavy repetition
    rows = spark.range(0, 600_000).selectExpr("id % 200000 AS user_id", "7L AS movie_id")
    got = sketches.approx_distinct_raters(rows).collect()[0].raters
    assert abs(got - 200_000) <= 0.05 * 200_000


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_quantiles_and_heavy_hitters_match_sql(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_same(sketches.run_approx_rating_quantiles(spark, tables_dir), tables_dir,
                sketches.APPROX_RATING_QUANTILES_SQL)
    assert_same(sketches.run_approx_heavy_hitter_movies(spark, tables_dir), tables_dir,
                sketches.APPROX_HEAVY_HITTER_MOVIES_SQL)


def test_quantile_positions_on_small_lists(spark):
    # made-up ratings: positions ceil(q n) on sorted values, odd values included
    data = [(1, r) for r in [5, 1, 3, 3, 10]] + [(2, r) for r in [4]] + [(3, None)]
    df = spark.createDataFrame(data, "movie_id long, rating int")
    got = {r.movie_id: (r.p50, r.p90, r.n_ratings)
           for r in sketches.approx_rating_quantiles(df).collect()}
    assert got == {1: (3, 10, 5), 2: (4, 4, 1)}
    assert math.ceil(0.9 * 5) == 5
