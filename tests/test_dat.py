"""The '::' drop jobs against a plain-Python reading of the same rules, over
the regular and odd line tables, plus small invented lines."""

import datetime as dt
import os
import re

import pandas as pd
import pytest

from reelwise.plans import dat_load
from tests.oracle import assert_same, rows_of, spark_rows

RULES = {"ratings": ("id", "id", "code", "id"), "users": ("id", "text", "code", "code", "text"),
         "movies": ("id", "text", "text")}
DIGITS = re.compile(r"[0-9]+")


def decode(file_name, line_no, raw):
    text = raw.decode("latin-1" if ".latin1." in file_name else "utf-8")
    if line_no == 1 and text.startswith("﻿"):
        text = text[1:]
    if text.endswith("\r"):
        text = text[:-1]
    return text


def fits(value, bits):
    return DIGITS.fullmatch(value) is not None and int(value) < 2 ** (bits - 1)


def judge(file_name, text):
    kind = re.match(r"drops/(ratings|users|movies)/", file_name).group(1)
    body = text if kind == "movies" else text.strip(" ")
    if text.strip(" ") == "":
        return kind, "blank", None
    fields = body.split("::")
    rules = RULES[kind]
    if len(fields) != len(rules):
        return kind, "field_count", None
    for value, rule in zip(fields, rules):
        if rule == "id" and not fits(value, 64):
            return kind, "bad_number", None
        if rule == "code" and value != "" and not fits(value, 32):
            return kind, "bad_number", None
    return kind, None, fields


def brute(tables_dir):
    lines = pd.read_parquet(os.path.join(tables_dir, "dat_lines.parquet"))
    out = []
    for rec in lines.itertuples(index=False):
        text = decode(rec.file_name, rec.line_no, rec.line)
        kind, reason, fields = judge(rec.file_name, text)
        out.append((rec.file_name, rec.line_no, text, kind, reason, fields))
    return out


def _null(v):
    return None if v == "" else v


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_drop_jobs_match_python_rules(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    expected = brute(tables_dir)
    decoded = rows_of(spark_rows(dat_load.run_decode_dat_text(spark, tables_dir)))
    assert decoded == rows_of(pd.DataFrame([(f, n, t) for f, n, t, *_ in expected]))
    rejects = rows_of(spark_rows(dat_load.run_dat_line_rejects(spark, tables_dir)))
    assert rejects == rows_of(pd.DataFrame(
        [(f, n, k, t, r) for f, n, t, k, r, _ in expected if r not in (None, "blank")]))
    ratings = rows_of(spark_rows(dat_load.run_parse_rating_lines(spark, tables_dir)))
    want = [(f, n, int(x[0]), int(x[1]), None if x[2] == "" else int(x[2]),
             dt.datetime.fromtimestamp(int(x[3]), dt.timezone.utc).replace(tzinfo=None))
            for f, n, t, k, r, x in expected if k == "ratings" and x is not None]
    assert ratings == rows_of(pd.DataFrame(want))
    movies = rows_of(spark_rows(dat_load.run_parse_movie_lines(spark, tables_dir)))
    assert movies == rows_of(pd.DataFrame(
        [(f, n, int(x[0]), _null(x[1]), _null(x[2]))
         for f, n, t, k, r, x in expected if k == "movies" and x is not None]))
    users = rows_of(spark_rows(dat_load.run_parse_user_lines(spark, tables_dir)))
    assert users == rows_of(pd.DataFrame(
        [(f, n, int(x[0]), _null(x[1]), None if x[2] == "" else int(x[2]),
          None if x[3] == "" else int(x[3]), _null(x[4]))
         for f, n, t, k, r, x in expected if k == "users" and x is not None]))
    report = {r.file_name: r for r in dat_load.run_dat_drop_load(spark, tables_dir).collect()}
    per_file = {}
    for f, n, t, k, r, x in expected:
        c = per_file.setdefault(f, [k, 0, 0, 0, 0])
        c[1] += 1
        c[2] += r == "blank"
        c[3] += x is not None
        c[4] += r not in (None, "blank")
    assert {f: [r.kind, r.lines, r.blank, r.loaded, r.rejected] for f, r in report.items()} \
        == per_file


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_rating_and_user_parsers_match_sql(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_same(dat_load.run_parse_rating_lines(spark, tables_dir), tables_dir,
                dat_load.PARSE_RATING_LINES_SQL)
    assert_same(dat_load.run_parse_user_lines(spark, tables_dir), tables_dir,
                dat_load.PARSE_USER_LINES_SQL)


def test_export_round_trip(spark, sf001, scratch_dir):
    ratings = spark.read.parquet(os.path.join(sf001, "movie_ratings.parquet"))
    back = dat_load.export_ratings_text(spark, ratings, os.path.join(scratch_dir, "out"))
    assert rows_of(spark_rows(back)) == rows_of(spark_rows(ratings))


def test_export_keeps_times_before_1970_and_negative_numbers(spark, scratch_dir):
    # made-up ratings with numbers that need a minus sign
    rows = [(1, 2, 3, dt.datetime(1969, 7, 20, 20, 17)), (-4, -5, -1, dt.datetime(2020, 1, 1)),
            (6, 7, None, dt.datetime(2020, 1, 1))]
    ratings = spark.createDataFrame(
        rows, "user_id BIGINT, movie_id BIGINT, rating INT, rated_at TIMESTAMP")
    back = dat_load.export_ratings_text(spark, ratings, os.path.join(scratch_dir, "out"))
    assert rows_of(spark_rows(back)) == rows_of(spark_rows(ratings))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_drop_jobs_match_sql(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    for job, sql in ((dat_load.run_decode_dat_text, dat_load.DECODE_DAT_TEXT_SQL),
                     (dat_load.run_parse_movie_lines, dat_load.PARSE_MOVIE_LINES_SQL),
                     (dat_load.run_dat_line_rejects, dat_load.DAT_LINE_REJECTS_SQL),
                     (dat_load.run_dat_drop_load, dat_load.DAT_DROP_LOAD_SQL)):
        assert_same(job(spark, tables_dir), tables_dir, sql)


def test_files_outside_drop_folders_are_not_loaded(spark, scratch_dir):
    # made-up lines: one rating drop and one file in an unrelated folder
    rows = [("drops/ratings/r.dat", 1, b"1::2::3::4"), ("other/notes.txt", 1, b"1::2::3::4")]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line binary")
    report = dat_load.load_drops(spark, lines, os.path.join(scratch_dir, "load")).collect()
    assert [(r.file_name, r.kind, r.lines, r.loaded) for r in report] == [
        ("drops/ratings/r.dat", "ratings", 1, 1)]
