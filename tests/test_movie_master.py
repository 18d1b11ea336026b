import numpy as np

from reelwise import schemas
from reelwise.plans import movie_master


def test_adjusted_scores_match_the_exact_solution(spark):
    # made-up ratings: member 3 is strict, one pair is rated twice, one rating is out of range
    rows = [(1, 1, 5), (1, 2, 4), (1, 2, 3), (2, 1, 4), (2, 3, 5), (3, 2, 1), (3, 3, 2), (3, 1, 9)]
    ratings = spark.createDataFrame([(u, m, r, None) for u, m, r in rows], schemas.MOVIE_RATINGS)
    valid = [row for row in rows if row[2] <= 5]
    design = np.zeros((len(valid), 6))
    for i, (user, movie, _) in enumerate(valid):
        design[i, user - 1] = design[i, 2 + movie] = 1
    stars = np.array([r for *_, r in valid], float)
    exact = np.linalg.solve(design.T @ design + 10 * np.eye(6), design.T @ (stars - stars.mean()))
    scores = {r.movie_id: r.score for r in movie_master.adjusted_movie_scores(ratings).collect()}
    assert np.allclose([scores[i] for i in (1, 2, 3)], stars.mean() + exact[3:], rtol=1e-3)


def test_adjusted_scores_stay_exact_for_members_with_many_ratings(spark):
    # made-up ratings: 20 members rate about half of 15 movies, each 200 times
    draw = np.random.default_rng(7)
    users, movies = np.nonzero(draw.random((20, 15)) < 0.5)
    stars = np.clip(draw.integers(1, 6, len(users)) + movies % 3 - 1, 1, 5)
    rows = [(u, m, r, None) for u, m, r in zip(*(x.tolist() for x in (users, movies, stars)))]
    ratings = spark.createDataFrame(rows, schemas.MOVIE_RATINGS).crossJoin(
        spark.range(200)).drop("id")
    design = np.hstack([np.eye(20)[users], np.eye(15)[movies]])
    exact = np.linalg.solve(200 * design.T @ design + 10 * np.eye(35),
                            200 * design.T @ (stars - stars.mean()))
    scores = {r.movie_id: r.score for r in movie_master.adjusted_movie_scores(ratings).collect()}
    assert np.allclose([scores[i] for i in range(15)], stars.mean() + exact[20:], rtol=1e-3)


def test_merging_twice_changes_nothing(spark):
    # made-up catalog: ids 1 and 3 are one movie, null titles are not
    movies = spark.createDataFrame(
        [(1, "Ash (1999)", "Drama"), (3, " Ash (1999) ", "War|Drama"), (4, None, None),
         (5, None, "War")], "movie_id BIGINT, title STRING, genres STRING")
    replaced = movie_master.replaced_movies(movies)
    assert [tuple(r) for r in replaced.collect()] == [(3, 1)]
    merged = {r.movie_id: (r.title, r.genres)
              for r in movie_master.merged_catalog(movies, replaced).collect()}
    assert merged == {1: ("Ash (1999)", ["Drama", "War"]), 4: (None, []), 5: (None, ["War"])}
    ratings = spark.createDataFrame([(9, 3, None, None), (9, 7, 2, None)], schemas.MOVIE_RATINGS)
    once = movie_master.merged_ratings(ratings, replaced).select("user_id", "movie_id", "rating",
                                                                 "rated_at")
    twice = movie_master.merged_ratings(once, replaced)
    assert sorted(r.movie_id for r in twice.collect()) == [1, 7]
