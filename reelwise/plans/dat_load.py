"""Loading landed '::' drops into typed tables, and writing ratings back out.

Lines are decoded and judged once (``judged_lines``) and that result is
written to the run's folder; the typed tables, the quarantine and the
per-file report are all read from it, so the raw bytes are decoded a single
time however many outputs there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.operators.io import materialize
from reelwise.session import join_path, new_work_dir
from reelwise.sources import dat
from reelwise.sources.tables import read_table


def drop_lines(lines: DataFrame) -> DataFrame:
    """Lines of files in one of the three drop folders (ratings, users, movies)."""
    return lines.where(dat.kind_of("file_name") != "")


def _judged(spark: SparkSession, tables_dir: str, kind: str | None = None) -> DataFrame:
    """All judged drop lines, or those of one drop folder, which the scan can skip to."""
    lines = drop_lines(read_table(spark, tables_dir, "dat_lines"))
    if kind:
        lines = lines.where(F.col("file_name").startswith(f"drops/{kind}/"))
    return dat.judged_lines(dat.decode_dat_lines(lines))


def file_load_report(judged: DataFrame) -> DataFrame:
    """Per file: kind and counts of all, blank, loaded and rejected lines."""
    return judged.groupBy("file_name", "kind").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("blank").cast("bigint")).alias("blank"),
        F.sum(F.col("valid").cast("bigint")).alias("loaded"),
        F.count("reason").alias("rejected"))


def load_drops(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write typed ratings, members and movies tables and a quarantine of
    rejected lines under ``out_dir``; return the per-file report."""
    judged = materialize(dat.judged_lines(dat.decode_dat_lines(drop_lines(lines))),
                         join_path(out_dir, "judged"))
    dat.parse_rating_lines(judged).write.mode("overwrite").parquet(join_path(out_dir, "ratings"))
    dat.parse_user_lines(judged).write.mode("overwrite").parquet(join_path(out_dir, "members"))
    dat.parse_movie_lines(judged).write.mode("overwrite").parquet(join_path(out_dir, "movies"))
    dat.dat_line_rejects(judged).write.mode("overwrite").parquet(join_path(out_dir, "quarantine"))
    return file_load_report(judged)


def ratings_text_lines(ratings: DataFrame) -> DataFrame:
    """``user::movie::rating::epoch_seconds`` per row; a null rating is empty text."""
    line = F.concat(F.col("user_id").cast("string"), F.lit("::"),
                    F.col("movie_id").cast("string"), F.lit("::"),
                    F.coalesce(F.col("rating").cast("string"), F.lit("")), F.lit("::"),
                    F.unix_seconds("rated_at").cast("string"))
    return ratings.select(line.alias("value"))


def export_ratings_text(spark: SparkSession, ratings: DataFrame, out_dir: str) -> DataFrame:
    """Write ratings as distributed '::' text parts (overwriting) and return
    them read back through the rating-line parser."""
    ratings_text_lines(ratings).write.mode("overwrite").text(out_dir)
    back = spark.read.format("text").option("lineSep", "\n").load(out_dir).select(
        F.col("_metadata.file_path").alias("file_name"), F.lit(None).cast("int").alias("line_no"),
        F.col("value").alias("text"))
    parsed = dat.judged_lines(back, kind=F.lit("ratings"), signed=True).where(F.col("valid"))
    return parsed.select("user_id", "movie_id", "rating", "rated_at")


# ---------------------------------------------------------------- jobs

def run_decode_dat_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dat.decode_dat_lines(read_table(spark, tables_dir, "dat_lines"))


def run_parse_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dat.parse_rating_lines(_judged(spark, tables_dir, "ratings"))


def run_parse_user_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dat.parse_user_lines(_judged(spark, tables_dir, "users"))


def run_parse_movie_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dat.parse_movie_lines(_judged(spark, tables_dir, "movies"))


def run_dat_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dat.dat_line_rejects(_judged(spark, tables_dir))


def run_dat_drop_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_drops(spark, read_table(spark, tables_dir, "dat_lines"),
                      new_work_dir(spark, "dat_drop_load"))


def run_export_ratings_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_ratings_text(spark, read_table(spark, tables_dir, "movie_ratings"),
                               join_path(new_work_dir(spark, "export_ratings_text"), "text"))


# ------------------------------------------------- expected results in SQL (DuckDB)

EXPORT_RATINGS_TEXT_SQL = "SELECT user_id, movie_id, rating, rated_at FROM movie_ratings"

_DECODED_UTF8 = """
WITH raw AS (SELECT file_name, line_no,
                    CASE WHEN line_no = 1 THEN regexp_replace(decode(line), '^' || chr(65279), '')
                         ELSE decode(line) END AS t0
             FROM dat_lines WHERE file_name LIKE 'drops/{kind}/%'),
d AS (SELECT file_name, line_no,
             trim(CASE WHEN suffix(t0, chr(13)) THEN t0[1:length(t0) - 1] ELSE t0 END, ' ') AS t
      FROM raw),
s AS (SELECT file_name, line_no, string_split(t, '::') AS f FROM d WHERE t <> '')
"""

PARSE_RATING_LINES_SQL = _DECODED_UTF8.format(kind="ratings") + """
SELECT file_name, line_no, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS movie_id,
       CAST(nullif(f[3], '') AS INTEGER) AS rating, to_timestamp(CAST(f[4] AS BIGINT)) AS rated_at
FROM s
WHERE len(f) = 4
  AND regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[2], '[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND (f[3] = '' OR (regexp_full_match(f[3], '[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL))
  AND regexp_full_match(f[4], '[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
"""

PARSE_USER_LINES_SQL = _DECODED_UTF8.format(kind="users") + """
SELECT file_name, line_no, CAST(f[1] AS BIGINT) AS user_id, nullif(f[2], '') AS gender,
       CAST(nullif(f[3], '') AS INTEGER) AS age, CAST(nullif(f[4], '') AS INTEGER) AS occupation,
       nullif(f[5], '') AS zip_code
FROM s
WHERE len(f) = 5
  AND regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND (f[3] = '' OR (regexp_full_match(f[3], '[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL))
  AND (f[4] = '' OR (regexp_full_match(f[4], '[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL))
"""

# Every line decoded as the drop jobs do: ISO-8859-1 maps each byte to the
# code point of the same value, written here through the hex form of the bytes.
_DECODED_ALL = """
WITH raw AS (SELECT file_name, line_no,
  CASE WHEN file_name LIKE '%.latin1.%'
       THEN coalesce(list_aggregate(list_transform(range(0, length(hex(line)), 2),
              lambda i: chr(CAST(('0x' || substr(hex(line), i + 1, 2)) AS INTEGER))),
              'string_agg', ''), '')
       ELSE decode(line) END AS t0
  FROM dat_lines),
b AS (SELECT file_name, line_no,
             CASE WHEN line_no = 1 AND starts_with(t0, chr(65279)) THEN t0[2:] ELSE t0 END AS t1
      FROM raw),
d AS (SELECT file_name, line_no,
             CASE WHEN suffix(t1, chr(13)) THEN t1[1:length(t1) - 1] ELSE t1 END AS text FROM b)
"""

JUDGED_LINES_SQL = _DECODED_ALL + """,
k AS (SELECT *, regexp_extract(file_name, '^drops/(ratings|users|movies)/', 1) AS kind,
             trim(text, ' ') = '' AS blank FROM d),
f AS (SELECT *, string_split(CASE WHEN kind = 'movies' THEN text ELSE trim(text, ' ') END, '::')
                AS f FROM k WHERE kind <> ''),
j AS (SELECT *,
  CASE WHEN blank THEN NULL
       WHEN len(f) <> CASE kind WHEN 'ratings' THEN 4 WHEN 'users' THEN 5 ELSE 3 END
            THEN 'field_count'
       WHEN NOT (regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
                 AND CASE kind
                   WHEN 'ratings' THEN regexp_full_match(f[2], '[0-9]+')
                        AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
                        AND (f[3] = '' OR (regexp_full_match(f[3], '[0-9]+')
                                          AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL))
                        AND regexp_full_match(f[4], '[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
                   WHEN 'users' THEN (f[3] = '' OR (regexp_full_match(f[3], '[0-9]+')
                                                   AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL))
                        AND (f[4] = '' OR (regexp_full_match(f[4], '[0-9]+')
                                          AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL))
                   ELSE true END)
            THEN 'bad_number' END AS reason
  FROM f)
"""

DECODE_DAT_TEXT_SQL = _DECODED_ALL + "SELECT file_name, line_no, text FROM d"

PARSE_MOVIE_LINES_SQL = JUDGED_LINES_SQL + """
SELECT file_name, line_no, CAST(f[1] AS BIGINT) AS movie_id, nullif(f[2], '') AS title,
       nullif(f[3], '') AS genres
FROM j WHERE kind = 'movies' AND NOT blank AND reason IS NULL
"""

DAT_LINE_REJECTS_SQL = JUDGED_LINES_SQL + """
SELECT file_name, line_no, kind, text, reason FROM j WHERE reason IS NOT NULL
"""

DAT_DROP_LOAD_SQL = JUDGED_LINES_SQL + """
SELECT file_name, kind, count(*) AS lines, count(*) FILTER (WHERE blank) AS blank,
       count(*) FILTER (WHERE NOT blank AND reason IS NULL) AS loaded,
       count(reason) AS rejected
FROM j GROUP BY file_name, kind
"""
