"""Every job that DuckDB SQL can state exactly is compared with that SQL,
on the regular tables and on the copy with nulls, repeats and repeated keys."""

import pytest

from reelwise.plans import (catalog,
                             segments,
                            sittings)
from reelwise.sources.tables import RatingTables
from tests.oracle import assert_same


def test_report_orders(spark, sf001):
    from reelwise.operators.ranking import sort_descending
    from reelwise.plans import reports
    from reelwise.sources.tables import RatingTables
    t = RatingTables.load(spark, sf001)
    means = [(r.occupation_code, r.age_code, r.avg_rating) for r in segments.sorted_segment_means(
        segments.segment_genre_means(t.users, t.ratings, t.movies)).collect()]
    key = [((o is None, o), (a is None, a), (m is None, -(m or 0))) for o, a, m in means]
    assert key == sorted(key)
    stats = [(r.views, r.movie_id) for r in
             sort_descending(reports.movie_counts(t.ratings), "views", "movie_id").collect()]
    assert stats == sorted(stats, key=lambda x: (-x[0], x[1]))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_segment_rating_drift(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_same(segments.run_segment_rating_drift(spark, tables_dir), tables_dir,
                segments.SEGMENT_RATING_DRIFT_SQL)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_segment_cohort_retention(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_same(segments.run_segment_cohort_retention(spark, tables_dir), tables_dir,
                segments.SEGMENT_COHORT_RETENTION_SQL)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_catalog_genre_coverage(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_same(catalog.run_catalog_genre_coverage(spark, tables_dir), tables_dir,
                catalog.CATALOG_GENRE_COVERAGE_SQL)
