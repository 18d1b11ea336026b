"""Loading the rating mart: what each month's load reads, and rows with odd values."""

import datetime as dt

from reelwise import schemas
from reelwise.plans import rating_mart


def at(year, month, day=15):
    return dt.datetime(year, month, day, tzinfo=dt.timezone.utc)


def test_months_share_their_members_and_movies(spark, tmp_path, monkeypatch):
    tables = {
        # a repeated row, a missing value, an unknown member and movie, and a clock set to 1970
        "movie_ratings": [(1, 10, 5, at(2020, 1)), (1, 10, 5, at(2020, 1)), (2, 11, None, at(2020, 2)),
                          (9, 99, 3, at(2020, 2)), (1, 12, 4, at(1970, 1, 1))],
        "rater_profiles": [(1, "F", 25, 3, "1"), (2, None, None, None, None)],
        # movie 12 stands twice in the catalog
        "movie_catalog": [(10, "Heat (1995)", "Action| Crime|Action"), (11, None, None),
                          (12, "Twice", ""), (12, "Twice (2001)", "Drama")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLE_SCHEMAS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet"))
    read, load_month = [], rating_mart.load_month

    def watched(spark, table, month, rows):
        read.append((month, rows.inputFiles()))
        load_month(spark, table, month, rows)

    monkeypatch.setattr(rating_mart, "load_month", watched)
    mart = rating_mart.run_rating_mart_load(spark, str(tmp_path))
    assert [month for month, _ in read] == [dt.date(1970, 1, 1), dt.date(2020, 1, 1),
                                            dt.date(2020, 2, 1), dt.date(2020, 2, 1)]
    # no load goes back to the source tables
    assert not [name for _, files in read for name in files if str(tmp_path) in name]
    found = mart.select("user_id", "movie_id", "rating", "gender", "title", "release_year", "genres")
    heat = (1, 10, 5, "F", "Heat (1995)", 1995, ["Action", "Crime"])
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([
        heat, heat, (1, 12, 4, "F", "Twice", None, []), (1, 12, 4, "F", "Twice (2001)", 2001, ["Drama"]),
        (2, 11, None, None, None, None, []), (9, 99, 3, None, None, None, [])], key=repr)
