"""Taste groups against many local searches, planted groups and tables with hardly any rows."""

import numpy as np
import pytest

from reelwise import schemas
from reelwise.plans import taste
from tests.oracle import duckdb_result

PROFILES_SQL = """
WITH g AS (SELECT movie_id, list_distinct(list_filter(list_transform(string_split(genres, '|'),
                  lambda x: trim(x, ' ')), lambda x: x <> '')) AS genres FROM movie_catalog),
r AS (SELECT user_id, genres FROM movie_ratings JOIN g USING (movie_id)
      WHERE rating IS NOT NULL AND len(genres) > 0),
m AS (SELECT user_id, count(*) AS used FROM r GROUP BY user_id HAVING count(*) >= 20)
SELECT user_id, used, genre, count(*) / used AS share
FROM (SELECT user_id, unnest(genres) AS genre FROM r) JOIN m USING (user_id)
GROUP BY user_id, used, genre
"""


def least_total(points, groups, starts):
    """The least sum of squared distances that plain k-means finds from random members."""
    random, least = np.random.default_rng(1), np.inf
    for _ in range(starts):
        centres = points[random.choice(len(points), groups, replace=False)]
        for _ in range(60):
            away = ((points[:, None] - centres) ** 2).sum(axis=2)
            nearest = away.argmin(axis=1)
            centres = np.stack([points[nearest == i].mean(axis=0) if (nearest == i).any()
                                else centres[i] for i in range(groups)])
        least = min(least, ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum())
    return least


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_groups_are_close_to_the_best_division(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    found = taste.run_member_taste_groups(spark, tables_dir).toPandas().set_index("user_id")
    rows = duckdb_result(tables_dir, PROFILES_SQL)
    profiles = rows.pivot(index="user_id", columns="genre", values="share").fillna(0)
    assert sorted(found.index) == sorted(profiles.index)
    used = rows.drop_duplicates("user_id").set_index("user_id").used
    assert found.n_ratings.to_dict() == used.to_dict()
    assert set(found.taste_group) == set(range(1, min(8, len(profiles.drop_duplicates())) + 1))
    means = profiles.groupby(found.taste_group).transform("mean")
    distance = np.sqrt(((profiles - means) ** 2).sum(axis=1))
    assert np.allclose(distance, found.distance[profiles.index])
    if len(profiles) >= 8:
        assert (distance ** 2).sum() <= 1.05 * least_total(profiles.to_numpy(), 8, 60)


def members(spark, profiles):
    return spark.createDataFrame([(n, 20, p) for n, p in enumerate(profiles)],
                                 "user_id long, n_ratings long, profile array<double>")


def test_planted_groups_are_found_whatever_the_sample_and_the_partitions(spark, scratch_dir):
    random = np.random.default_rng(5)
    planted = np.repeat(np.arange(8), 40)
    profiles = (np.eye(8)[planted] + random.normal(0, 0.02, (320, 8))).tolist()
    results = []
    for name, sample, parts in (("a", 20_000, 1), ("b", 100, 7), ("c", 20_000, 5)):
        df = members(spark, profiles).repartition(parts)
        found = taste.taste_groups(df, list("abcdefgh"), f"{scratch_dir}/{name}", sample=sample)
        groups = np.array([row.taste_group for row in found.orderBy("user_id").collect()])
        assert len(set(zip(planted, groups))) == 8
        results.append(groups.tolist())
    assert results[0] == results[2]
    sizes = spark.read.parquet(f"{scratch_dir}/a/groups")
    assert [row["size"] for row in sizes.collect()] == [40] * 8


def test_few_members_and_none(spark, scratch_dir):
    same = members(spark, [[1.0, 0.0]] * 5 + [[0.0, 1.0]] * 4)
    rows = taste.taste_groups(same, ["a", "b"], f"{scratch_dir}/same").collect()
    assert len(rows) == 9 and len({row.taste_group for row in rows}) == 2
    assert all(row.distance == 0 for row in rows)
    empty = [spark.createDataFrame([], schema) for schema in (schemas.MOVIE_RATINGS,
                                                             schemas.MOVIE_CATALOG)]
    profiles, genres = taste.genre_profiles(*empty)
    assert taste.taste_groups(profiles, genres, f"{scratch_dir}/none").collect() == []
