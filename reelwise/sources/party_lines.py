"""Apostrophe-delimited party lines as they land from the source system.

Layout: ``party_id'valid_from'record_type'name`` with no quoting. A name that
holds an apostrophe simply continues past the third one, so the name is all
text after the third apostrophe. Empty fields and the text ``NULL`` are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions import text


def clean_line(line: Column | str) -> Column:
    """Remove one trailing carriage return, then blanks at both ends."""
    return F.trim(text.strip_one_cr(line))


def _nullable(field: Column) -> Column:
    return F.when((field == F.lit("")) | (field == F.lit("NULL")), F.lit(None)).otherwise(field)


def split_party_line(line: Column | str) -> Column:
    """Array of up to four fields; fewer than four means fewer than three apostrophes."""
    return F.split(clean_line(line), "'", 4)


def parse_party_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split cleaned lines into the four warehouse fields, all text.

    Keeps every input column except the line; blank lines and lines with
    fewer than three apostrophes are dropped (see ``party_line_rejects``).
    """
    parts = split_party_line(line_col)
    keep = [c for c in lines.columns if c != line_col]
    parsed = lines.select(*keep, clean_line(line_col).alias("_clean"), parts.alias("_f"))
    return parsed.where((F.col("_clean") != "") & (F.size("_f") == 4)).select(
        *keep,
        _nullable(F.get(F.col("_f"), 0)).alias("party_id"),
        _nullable(F.get(F.col("_f"), 1)).alias("valid_from"),
        _nullable(F.get(F.col("_f"), 2)).alias("record_type"),
        _nullable(F.get(F.col("_f"), 3)).alias("name"))


def party_line_rejects(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Non-blank lines that do not split into four fields, as stored."""
    clean = clean_line(line_col)
    return lines.where((clean != "") & (F.size(split_party_line(line_col)) < 4))


# The same rules in SQL (DuckDB) over the party_drops table: ends with a CTE
# ``r`` of parsed lines (file_name, line_no, landed_at and the four fields).
PARTY_LINE_FIELDS_SQL = """
WITH c AS (SELECT file_name, line_no, landed_at,
                  trim(CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END,
                       ' ') AS t
           FROM party_drops),
p AS (SELECT file_name, line_no, landed_at,
             regexp_extract(t, '^([^'']*)''([^'']*)''([^'']*)''(.*)$', 1) AS f1,
             regexp_extract(t, '^([^'']*)''([^'']*)''([^'']*)''(.*)$', 2) AS f2,
             regexp_extract(t, '^([^'']*)''([^'']*)''([^'']*)''(.*)$', 3) AS f3,
             regexp_extract(t, '^([^'']*)''([^'']*)''([^'']*)''(.*)$', 4) AS f4
      FROM c WHERE t <> '' AND regexp_matches(t, '^[^'']*''[^'']*''[^'']*''')),
r AS (SELECT file_name, line_no, landed_at,
             CASE WHEN f1 IN ('', 'NULL') THEN NULL ELSE f1 END AS party_id,
             CASE WHEN f2 IN ('', 'NULL') THEN NULL ELSE f2 END AS valid_from,
             CASE WHEN f3 IN ('', 'NULL') THEN NULL ELSE f3 END AS record_type,
             CASE WHEN f4 IN ('', 'NULL') THEN NULL ELSE f4 END AS name
      FROM p)
"""
