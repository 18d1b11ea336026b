import pytest

from reelwise.plans import reports
from tests.oracle import assert_same

CASES = [
    (reports.run_most_viewed, reports.MOST_VIEWED_SQL),
    (reports.run_most_viewed_all, reports.MOST_VIEWED_ALL_SQL),
    (reports.run_top_rated, reports.TOP_RATED_SQL),
    (reports.run_top_rated_all, reports.TOP_RATED_ALL_SQL),
    (reports.run_least_viewed, reports.LEAST_VIEWED_SQL),
    (reports.run_lowest_rated, reports.LOWEST_RATED_SQL),
    (reports.run_movie_rating_stats, reports.MOVIE_RATING_STATS_SQL),
    (reports.run_distinct_rated_movies, reports.DISTINCT_RATED_MOVIES_SQL),
    (reports.run_ratings_preview, reports.RATINGS_PREVIEW_SQL),
    (reports.run_movie_rating_histogram, reports.MOVIE_RATING_HISTOGRAM_SQL),
    (reports.run_unrated_movies, reports.UNRATED_MOVIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, tables, job, sql):
    tables_dir = request.getfixturevalue(tables)
    assert_same(job(spark, tables_dir), tables_dir, sql)
