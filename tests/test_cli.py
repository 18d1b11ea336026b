"""The command line runs batch jobs, the report suite and a JDBC warehouse load."""

import os
import uuid

import pandas as pd

from reelwise import cli
from reelwise.sources.tables import read_table


def test_run_job_writes_parquet(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "mv")
    assert cli.main(["run", "most_viewed", "--tables", sf0001, "--out", out]) == 0
    assert list(pd.read_parquet(out).position) == list(range(1, 11))


def test_report_suite_folders(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "reports")
    assert cli.main(["run", "report_suite", "--tables", sf0001, "--out", out]) == 0
    assert {"most_viewed", "top_rated", "segment_genres"} <= set(os.listdir(out))


def test_warehouse_load_over_jdbc(spark, sf0001, scratch_dir):
    url = f"jdbc:derby:memory:cli_{uuid.uuid4().hex[:8]};create=true"
    driver = "org.apache.derby.iapi.jdbc.AutoloadedDriver"
    read_table(spark, sf0001, "party_source").write.format("jdbc").option("url", url).option(
        "dbtable", "PARTY").option("driver", driver).mode("overwrite").save()
    name = f"wh_{uuid.uuid4().hex[:8]}"
    args = ["warehouse-load", "--url", url, "--source-table", "PARTY", "--driver", driver,
            "--target-table", name, "--target-location", os.path.join(scratch_dir, name),
            "--num-partitions", "2"]
    assert cli.main(args) == 0
    first = spark.table(name).count()
    assert cli.main(args) == 0
    spark.catalog.refreshTable(name)
    assert spark.table(name).count() == first > 0


def test_stream_rating_dedup(spark, sf0001, scratch_dir):
    landing, out = os.path.join(scratch_dir, "land"), os.path.join(scratch_dir, "out")
    ratings = read_table(spark, sf0001, "movie_ratings")
    ratings.repartition(2).write.parquet(os.path.join(landing, "w1"))
    args = ["stream-rating-dedup", "--landing", landing, "--table", out,
            "--checkpoint", os.path.join(scratch_dir, "ck")]
    assert cli.main(args) == 0
    assert spark.read.parquet(out).count() == ratings.distinct().count()
