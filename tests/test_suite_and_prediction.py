"""The report suite against SQL and its written files; rating prediction
against held-out ratings."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelwise.plans import suite
from tests.oracle import assert_same


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_report_suite_lines(spark, request, tables, scratch_dir):
    tables_dir = request.getfixturevalue(tables)
    out = os.path.join(scratch_dir, "reports")
    lines = suite.write_report_suite(spark, tables_dir, out)
    assert_same(lines, tables_dir, suite.REPORT_SUITE_SQL)
    for report in ("most_viewed", "top_rated", "segment_genres"):
        parts = [p for p in os.listdir(os.path.join(out, report)) if p.startswith("part-")]
        assert len(parts) == 1
        with open(os.path.join(out, report, parts[0]), encoding="utf-8") as fh:
            written = fh.read().split("\n")[:-1]
        want = [r.line for r in lines.where(F.col("report") == report).orderBy("line_no").collect()]
        assert written == want


def test_report_suite_refuses_to_write_into_inputs(spark, sf0001):
    with pytest.raises(ValueError):
        suite.write_report_suite(spark, sf0001, os.path.join(sf0001, "reports"))


def test_inputs_are_recognised_however_their_path_is_written():
    assert suite._inside("file:/data/tables/out", "/data/tables")
    assert suite._inside("/data/tables/", "file:///data/tables")
    assert suite._inside("hdfs://a/tables/out", "hdfs://a/tables/")
    assert not suite._inside("hdfs://a/tables2", "hdfs://a/tables")
