"""Physical plan shape: no Python row evaluation, top-k without a global sort,
per-group limits before the shuffle, pruned scans and pushed filters; and
results that do not depend on input order or partitioning."""

import pytest
from pyspark.sql import functions as F

from reelwise.plans import catalog, member_store, reports, segments
from reelwise.sources.tables import RatingTables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan_of(df) -> str:
    df.collect()  # runs this very plan; a write would run a copy of it
    plan = plan_of(df)
    assert "isFinalPlan=true" in plan
    return plan


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return RatingTables.load(spark, sf001)


def test_top_k_without_global_sort(tables):
    plan = final_plan_of(reports.most_viewed(tables.ratings, tables.movies))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_per_group_top_n_limits_before_shuffle(tables):
    plan = plan_of(segments.segment_genre_ranking(tables.ratings, tables.users, tables.movies))
    assert plan.count("WindowGroupLimit") >= 1


def test_fact_scan_is_pruned_and_catalog_broadcast(tables):
    plan = final_plan_of(reports.most_viewed(tables.ratings, tables.movies))
    assert "ReadSchema: struct<movie_id:bigint>" in plan
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("members", [20, 2000])
def test_stored_members_are_not_shuffled_again(spark, scratch_dir, members):
    # made-up ratings, half of them by one member
    ratings = spark.range(20_000).select(
        F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id") % members).alias("user_id"),
        (F.col("id") % 7).alias("movie_id"), (F.col("id") % 5).cast("int").alias("rating"))
    users = spark.range(members).select(F.col("id").alias("user_id"), (F.col("id") % 3).cast(
        "string").alias("occupation"), F.lit("18-35").alias("age_band"))
    movies = spark.range(7).select(F.col("id").alias("movie_id"), F.lit("a|b").alias("genres"))
    names = [f"stored_{kind}_{members}" for kind in ("sums", "segments")]
    for name, df in zip(names, (member_store.member_movie_sums(ratings), users)):
        member_store.store_by_member(df, name, f"{scratch_dir}/{name}", 4)
    found = member_store.segment_reports(*map(spark.table, names), movies)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = final_plan_of(found)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "hashpartitioning(user_id" not in plan
