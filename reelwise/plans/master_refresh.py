"""Member and movie tables brought up to date from landed '::' files, with a log of every change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.operators.io import materialize
from reelwise.plans.dat_load import JUDGED_LINES_SQL
from reelwise.session import join_path, new_work_dir
from reelwise.sources import dat
from reelwise.sources.tables import read_table


def last_versions(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """Per id (the first of ``columns``), the values on its last line by file name and line number."""
    last = F.max(F.struct("file_name", "line_no", *columns[1:])).alias("last")
    return parsed.groupBy(columns[0]).agg(last).select(
        columns[0], *[F.col("last").getField(name).alias(name) for name in columns[1:]])


def refreshed(stored: DataFrame, versions: DataFrame) -> DataFrame:
    """``stored`` with the rows in ``versions`` put in place of those with their ids, or added."""
    return stored.join(versions, stored.columns[0], "left_anti").unionByName(versions)


def changed_values(table_name: str, stored: DataFrame, current: DataFrame) -> DataFrame:
    """One row per value that differs between two states of a table, or that a new row brings."""
    key, *fields = stored.columns
    before = stored.select(key, F.struct(*fields).alias("before"))
    both = current.select(key, F.struct(*fields).alias("after")).join(before, key, "left")
    values = F.explode(F.array(*[F.struct(
        F.lit(name).alias("field"),
        F.col("before").getField(name).cast("string").alias("old_value"),
        F.col("after").getField(name).cast("string").alias("new_value")) for name in fields]))
    change = F.when(F.col("before").isNull(), "added").otherwise("changed")
    return both.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        F.lit(table_name).alias("table_name"), F.col(key).alias("id"), change.alias("change"),
        values.alias("value")).select("table_name", "id", "change", "value.*").where(
        ~F.col("old_value").eqNullSafe(F.col("new_value")))


def refresh_master_data(lines: DataFrame, profiles: DataFrame, movies: DataFrame,
                        folder: str) -> DataFrame:
    """Write the refreshed tables and the lines that fit no layout to ``folder``; return the log."""
    masters = lines.where(F.col("file_name").startswith("drops/users/")
                          | F.col("file_name").startswith("drops/movies/"))
    judged = materialize(dat.judged_lines(dat.decode_dat_lines(masters)),
                         join_path(folder, "judged"))
    dat.dat_line_rejects(judged).write.parquet(join_path(folder, "malformed_lines"))
    logs = []
    for name, parse, stored in (("rater_profiles", dat.parse_user_lines, profiles),
                                ("movie_catalog", dat.parse_movie_lines, movies)):
        current = materialize(refreshed(stored, last_versions(parse(judged), stored.columns)),
                              join_path(folder, name))
        logs.append(changed_values(name, stored, current))
    return logs[0].unionByName(logs[1])


def run_master_data_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, profiles, movies = (read_table(spark, tables_dir, name)
                               for name in ("dat_lines", "rater_profiles", "movie_catalog"))
    return refresh_master_data(lines, profiles, movies, new_work_dir(spark, "master-data"))


def _changes_sql(table: str, kind: str, key: str, fields: dict[str, str]) -> str:
    new = ", ".join(f"{value} AS {name}" for name, value in fields.items())
    return " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, v.id, if(s.{key} IS NULL, 'added', 'changed') AS change,
       '{name}' AS field, CAST(s.{name} AS VARCHAR) AS old_value,
       CAST(v.{name} AS VARCHAR) AS new_value
FROM (SELECT CAST(f[1] AS BIGINT) AS id, {new} FROM j
      WHERE kind = '{kind}' AND NOT blank AND reason IS NULL
      QUALIFY row_number() OVER (PARTITION BY CAST(f[1] AS BIGINT)
                                 ORDER BY file_name DESC, line_no DESC) = 1) v
LEFT JOIN {table} s ON s.{key} = v.id WHERE s.{name} IS DISTINCT FROM v.{name}""" for name in fields)


MASTER_DATA_REFRESH_SQL = JUDGED_LINES_SQL + _changes_sql("rater_profiles", "users", "user_id", {
    "gender": "nullif(f[2], '')", "age": "CAST(nullif(f[3], '') AS INTEGER)",
    "occupation": "CAST(nullif(f[4], '') AS INTEGER)", "zip_code": "nullif(f[5], '')"}
) + " UNION ALL " + _changes_sql("movie_catalog", "movies", "movie_id", {
    "title": "nullif(f[2], '')", "genres": "nullif(f[3], '')"})
