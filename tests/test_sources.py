"""Sources and sinks: '::' files, SQL over views, JDBC reads and table appends."""

import os
import uuid
from reelwise.operators.sinks import append_table
from reelwise.plans import reports
from reelwise.sources.tables import RatingTables, read_table
from reelwise.sources.views import sql_over_views
from tests.oracle import rows_of, spark_rows

# Invented catalog lines, including a quoted title, an accent and malformed lines.
MOVIE_LINES = ["1::Alpha (1990)::Action|Comedy", "2::Beta: Part II (1991)::Comedy",
               '3::"Gamma" Rising (1992)::Drama', "4::Café Delta (1993)::Children's|Drama",
               "5::Unseen (1994)::Horror", "4::short", "7::a::b::c", "5::e::"]


def test_sql_over_views_matches_dataframe_plan(spark, sf001):
    t = RatingTables.load(spark, sf001)
    via_sql = sql_over_views(spark, {"movie_ratings": t.ratings, "movie_catalog": t.movies},
                             reports.MOST_VIEWED_SQL)
    assert rows_of(spark_rows(via_sql)) == rows_of(spark_rows(
        reports.most_viewed(t.ratings, t.movies)))


def test_append_table_adds_rows(spark, sf0001):
    name = f"ratings_copy_{uuid.uuid4().hex[:8]}"
    ratings = read_table(spark, sf0001, "movie_ratings")
    append_table(ratings, name)
    append_table(ratings, name)
    assert spark.table(name).count() == 2 * ratings.count()
