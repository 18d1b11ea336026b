"""The published data set and the refresh of master data, on rows made up for the test."""

import datetime as dt

from reelwise import schemas
from reelwise.plans import master_refresh, release
from reelwise.sources.tables import RatingTables

TIME = dt.datetime(1969, 12, 31, 23, 59, 59, 500_000)


def test_release_holds_described_members_with_enough_ratings(spark, scratch_dir):
    ratings = [(user, 7, stars, TIME) for user in (3, 40, 50, 60) for stars in (1, 5)]
    ratings += [(70, 7, 5, TIME), (70, 7, None, TIME), (70, 7, 6, TIME), (80, 7, 1, TIME)]
    users = [(60, "a::b\r\n", None, 4, ":::"), (50, None, None, None, None), (3, "F", 1, 0, ""),
             (70, "M", 1, 1, "1"), (80, "M", 1, 1, "1")]
    movies = [(1, "One: ::Two", None), (2, None, "Drama|War")]
    tables = RatingTables(spark.createDataFrame(ratings, schemas.MOVIE_RATINGS),
                          spark.createDataFrame(movies, schemas.MOVIE_CATALOG),
                          spark.createDataFrame(users, schemas.RATER_PROFILES))
    release.publish(tables, scratch_dir, minimum=2)
    assert sorted(tuple(row) for row in release.release_lines(spark, scratch_dir).collect()) == [
        ("movies", "1::One:  Two::"), ("movies", "2::::Drama|War"),
        ("ratings", "1::7::1::-1"), ("ratings", "1::7::5::-1"),
        ("ratings", "2::7::1::-1"), ("ratings", "2::7::5::-1"),
        ("users", "1::F::1::0::"), ("users", "2::a b  ::::4:: :")]
    (spark.createDataFrame([("9::8",), ("x::1::1::1",)], "value string")
     .write.mode("append").text(f"{scratch_dir}/ratings"))
    contents = {row.file: row for row in release.release_contents(spark, scratch_dir).collect()}
    assert (contents["ratings"].n_rows, contents["ratings"].n_malformed) == (6, 2)


def test_members_are_numbered_in_order_over_many_tasks(spark, scratch_dir):
    from reelwise.operators.ranking import numbered
    rows = spark.range(5000).selectExpr("id * 7919 % 5000 * 3 AS user_id").repartition(9)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = numbered(rows, "user_id", scratch_dir).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted((row.user_id, row.number) for row in found) == [
        (3 * n, n + 1) for n in range(5000)]


def test_refreshing_again_changes_nothing_more(spark, scratch_dir):
    lines = [("drops/users/b", 1, b"1::F::18::::"), ("drops/users/a", 9, b"1::M::25::3::x"),
             ("drops/users/b", 2, b"5::::::::"), ("drops/users/b", 3, b"6::M::1::2::9"),
             ("drops/users/b", 10, b"6::M::1::2::10"), ("drops/users/b", 4, b"broken::line"),
             ("drops/movies/a", 1, b"2::New ::Drama")]
    lines = spark.createDataFrame([(f, n, bytearray(line)) for f, n, line in lines],
                                  schemas.DAT_LINES)
    users = spark.createDataFrame([(1, "F", 25, 3, ""), (2, None, None, None, None)],
                                  schemas.RATER_PROFILES)
    movies = spark.createDataFrame([(2, "New", "Drama"), (3, "Old", None)], schemas.MOVIE_CATALOG)
    log = master_refresh.refresh_master_data(lines, users, movies, f"{scratch_dir}/first")
    assert sorted(tuple(row)[:4] + (row.old_value, row.new_value) for row in log.collect()) == [
        ("movie_catalog", 2, "changed", "title", "New", "New "),
        ("rater_profiles", 1, "changed", "age", "25", "18"),
        ("rater_profiles", 1, "changed", "occupation", "3", None),
        ("rater_profiles", 1, "changed", "zip_code", "", None),
        ("rater_profiles", 6, "added", "age", None, "1"),
        ("rater_profiles", 6, "added", "gender", None, "M"),
        ("rater_profiles", 6, "added", "occupation", None, "2"),
        ("rater_profiles", 6, "added", "zip_code", None, "10")]
    current = [spark.read.parquet(f"{scratch_dir}/first/{name}")
               for name in ("rater_profiles", "movie_catalog")]
    assert [df.count() for df in current] == [4, 2]
    bad = spark.read.parquet(f"{scratch_dir}/first/malformed_lines").collect()
    assert [(row.file_name, row.line_no, row.reason) for row in bad] == [
        ("drops/users/b", 4, "field_count")]
    again = master_refresh.refresh_master_data(lines, *current, f"{scratch_dir}/second")
    assert again.count() == 0
