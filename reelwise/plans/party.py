"""Party history: versions, current state, validity intervals and checks.

A party is identified by its id without the fixed-width padding. A *version*
is one (party, valid_from); when the source holds several rows for it (late
corrections, exact repeats) the one inserted last wins, then the least name
(null last). Versions are chosen with ``first_by`` (a partial ``min`` over an
ordering struct), so a party with very many rows is reduced in every task
before the shuffle. Windows (lead/lag) only run over one row per version,
whose count per party is bounded by the number of distinct dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwise import schemas
from reelwise.functions import text
from reelwise.functions.time import utc_date
from reelwise.operators.quantiles import exact_quantiles
from reelwise.operators.versions import asc, desc, first_by
from reelwise.sources.tables import read_table


def dated_rows(source: DataFrame) -> DataFrame:
    """Source rows with a valid_from, party id and text unpadded."""
    return source.where(F.col("valid_from").isNotNull()).select(
        text.unpad("party_id").alias("party_id"), "valid_from", "inserted_at",
        text.unpad("record_type").alias("record_type"), text.unpad("name").alias("name"))


def party_versions(source: DataFrame) -> DataFrame:
    """One row per (party_id, valid_from): the last inserted row, then the least
    name (null last)."""
    return first_by(dated_rows(source), ["party_id", "valid_from"],
                    [desc("inserted_at"), asc("name", nulls_last=True)])


def party_current_state(source: DataFrame) -> DataFrame:
    """Latest version of each party, with its number of distinct versions."""
    latest = first_by(party_versions(source), ["party_id"], [desc("valid_from")],
                      extra_aggs=[F.count(F.lit(1)).alias("versions")])
    return latest.select("party_id", "valid_from", "record_type", "name", "versions")


def party_as_of(source: DataFrame, as_of: str | dt.date = "2010-01-01") -> DataFrame:
    """State of each party on ``as_of``: its latest version dated on or before it."""
    visible = source.where(F.col("valid_from") <= F.lit(as_of).cast("date"))
    latest = first_by(party_versions(visible), ["party_id"], [desc("valid_from")])
    return latest.select("party_id", "valid_from", "record_type", "name")


def party_validity_intervals(source: DataFrame) -> DataFrame:
    """Each version valid from its valid_from until the party's next version."""
    by_party = Window.partitionBy("party_id").orderBy("valid_from")
    return party_versions(source).select(
        "party_id", "valid_from", F.lead("valid_from").over(by_party).alias("valid_to"),
        "record_type", "name")


def party_name_changes(source: DataFrame) -> DataFrame:
    """Versions whose name differs from the previous version's (null-safe)."""
    by_party = Window.partitionBy("party_id").orderBy("valid_from")
    seq = party_versions(source).select(
        "party_id", "valid_from", F.lag("name").over(by_party).alias("old_name"),
        F.col("name").alias("new_name"), F.row_number().over(by_party).alias("seq"))
    return seq.where((F.col("seq") > 1) & ~F.col("old_name").eqNullSafe(F.col("new_name"))) \
        .select("party_id", "valid_from", "old_name", "new_name")


def party_exact_repeats(source: DataFrame) -> DataFrame:
    """Rows stored more than once (all five columns equal, nulls equal)."""
    cols = ["party_id", "valid_from", "record_type", "name", "inserted_at"]
    return source.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")) \
        .where(F.col("copies") > 1)


def party_changes_by_month(source: DataFrame) -> DataFrame:
    """Versions (rows) and distinct parties per month of valid_from and record type."""
    rows = source.where(F.col("valid_from").isNotNull()).select(
        F.trunc("valid_from", "month").alias("month"), "record_type",
        text.unpad("party_id").alias("party_id"))
    per_party = rows.groupBy("month", "record_type", "party_id").agg(
        F.count(F.lit(1)).alias("rows"))
    return per_party.groupBy("month", "record_type").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("parties"))


def arrival_positions(source: DataFrame, day: str = "day") -> DataFrame:
    """Per arrival day: the greatest valid_from of rows that arrived on earlier
    days (at least the initial position).

    One row per distinct day, so the running maximum is computed over a table
    bounded by the calendar, not by the data.
    """
    daily = source.where(F.col("valid_from").isNotNull()).groupBy(day).agg(
        F.max("valid_from").alias("day_max"))
    earlier = Window.orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(day, F.greatest(
        F.lit(schemas.INITIAL_VALID_FROM).cast("date"),
        F.coalesce(F.max("day_max").over(earlier),
                   F.lit(schemas.INITIAL_VALID_FROM).cast("date"))).alias("max_seen"))


def party_late_arrivals(source: DataFrame) -> DataFrame:
    """Back-dated rows a daily resuming load never picks up: valid_from not after
    the greatest valid_from that arrived on an earlier day."""
    rows = source.where(F.col("valid_from").isNotNull()).withColumn(
        "day", utc_date("inserted_at"))
    positions = arrival_positions(rows)  # one row per calendar day
    late = rows.join(F.broadcast(positions), "day", "inner").where(F.col("valid_from") <= F.col("max_seen"))
    return late.select(text.unpad("party_id").alias("party_id"), "valid_from", "inserted_at",
                       "max_seen")


def party_arrival_delay(source: DataFrame) -> DataFrame:
    """Per UTC arrival month and record type (as stored): rows, and the median,
    90th percentile and largest number of days from valid_from to the UTC day
    of inserted_at (negative when a version arrived before it took effect)."""
    rows = source.where(F.col("valid_from").isNotNull()).select(
        F.trunc(utc_date("inserted_at"), "month").alias("arrival_month"), "record_type",
        F.datediff(utc_date("inserted_at"), "valid_from").alias("delay_days"))
    keys = ["arrival_month", "record_type"]
    stats = exact_quantiles(rows, keys, "delay_days", {"p50_days": 0.5, "p90_days": 0.9},
                            count_name="rows",
                            extra_aggs=[F.max("delay_days").alias("max_days")])
    return stats.select("arrival_month", "record_type", "rows", "p50_days", "p90_days",
                        "max_days")


def party_quality_summary(source: DataFrame) -> DataFrame:
    """Rows per issue, always all seven, before loading."""
    cols = ["party_id", "valid_from", "record_type", "name", "inserted_at"]
    per_row = source.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    flags = {
        "total": F.lit(True),
        "null_valid_from": F.col("valid_from").isNull(),
        "before_initial": F.col("valid_from") <= F.lit(schemas.INITIAL_VALID_FROM).cast("date"),
        "padded": F.col("party_id").endswith(" ") | F.coalesce(F.col("name").endswith(" "),
                                                               F.lit(False)),
        "record_type_not_upper": F.col("record_type").isNull()
        | ~F.col("record_type").rlike(r"^[A-Z]\z"),
        "null_or_empty_name": F.col("name").isNull() | (F.col("name") == ""),
    }
    sums = per_row.agg(
        *[F.coalesce(F.sum(F.when(cond, F.col("copies"))), F.lit(0)).cast("bigint").alias(name)
          for name, cond in flags.items()],
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("repeat"))
    names = list(flags) + ["repeat"]
    return sums.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("issue"), F.col(n).alias("rows")) for n in names])).alias("x")) \
        .select("x.issue", "x.rows")


# ---------------------------------------------------------------- jobs

def _source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "party_source")


def run_party_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return party_current_state(_source(spark, tables_dir))


def run_party_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return party_as_of(_source(spark, tables_dir), "2010-01-01")


def run_party_validity_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return party_validity_intervals(_source(spark, tables_dir))


def run_party_name_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return party_name_changes(_source(spark, tables_dir))


def run_party_exact_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return party_exact_repeats(_source(spark, tables_dir))


def run_party_changes_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return party_changes_by_month(_source(spark, tables_dir))


def run_party_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return party_late_arrivals(_source(spark, tables_dir))


def run_party_arrival_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return party_arrival_delay(_source(spark, tables_dir))


def run_party_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return party_quality_summary(_source(spark, tables_dir))


# ------------------------------------------------- expected results in SQL (DuckDB)

_VERSIONS = """
SELECT party_id, valid_from, record_type, name, inserted_at FROM (
  SELECT rtrim(party_id, ' ') AS party_id, valid_from, rtrim(record_type, ' ') AS record_type,
         rtrim(name, ' ') AS name, inserted_at,
         row_number() OVER (PARTITION BY rtrim(party_id, ' '), valid_from
                            ORDER BY inserted_at DESC, rtrim(name, ' ') ASC NULLS LAST,
                                     rtrim(record_type, ' ') NULLS FIRST) AS rn
  FROM party_source WHERE valid_from IS NOT NULL) WHERE rn = 1
"""

PARTY_CURRENT_STATE_SQL = f"""
WITH v AS ({_VERSIONS})
SELECT party_id, valid_from, record_type, name, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY party_id ORDER BY valid_from DESC) AS rn,
         count(*) OVER (PARTITION BY party_id) AS versions FROM v) WHERE rn = 1
"""

PARTY_AS_OF_SQL = f"""
WITH v AS ({_VERSIONS.replace("WHERE valid_from IS NOT NULL",
                              "WHERE valid_from <= DATE '2010-01-01'")})
SELECT party_id, valid_from, record_type, name FROM (
  SELECT *, row_number() OVER (PARTITION BY party_id ORDER BY valid_from DESC) AS rn FROM v)
WHERE rn = 1
"""

PARTY_VALIDITY_INTERVALS_SQL = f"""
WITH v AS ({_VERSIONS})
SELECT party_id, valid_from,
       lead(valid_from) OVER (PARTITION BY party_id ORDER BY valid_from) AS valid_to,
       record_type, name FROM v
"""

PARTY_NAME_CHANGES_SQL = f"""
WITH v AS ({_VERSIONS}),
s AS (SELECT party_id, valid_from, lag(name) OVER w AS old_name, name AS new_name,
             row_number() OVER w AS seq FROM v WINDOW w AS (PARTITION BY party_id ORDER BY valid_from))
SELECT party_id, valid_from, old_name, new_name FROM s
WHERE seq > 1 AND old_name IS DISTINCT FROM new_name
"""

PARTY_EXACT_REPEATS_SQL = """
SELECT party_id, valid_from, record_type, name, inserted_at, count(*) AS copies
FROM party_source GROUP BY ALL HAVING count(*) > 1
"""

PARTY_CHANGES_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', valid_from) AS DATE) AS month, record_type, count(*) AS rows,
       count(DISTINCT rtrim(party_id, ' ')) AS parties
FROM party_source WHERE valid_from IS NOT NULL GROUP BY 1, 2
"""

PARTY_LATE_ARRIVALS_SQL = """
WITH r AS (SELECT *, CAST(timezone('UTC', inserted_at) AS DATE) AS day FROM party_source
           WHERE valid_from IS NOT NULL),
d AS (SELECT day, max(valid_from) AS m FROM r GROUP BY day),
p AS (SELECT day, greatest(DATE '1960-01-01',
                           coalesce(max(m) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING
                                                 AND 1 PRECEDING), DATE '1960-01-01')) AS max_seen
      FROM d)
SELECT rtrim(r.party_id, ' ') AS party_id, r.valid_from, r.inserted_at, p.max_seen
FROM r JOIN p USING (day) WHERE r.valid_from <= p.max_seen
"""

PARTY_QUALITY_SUMMARY_SQL = """
WITH d AS (SELECT party_id, valid_from, record_type, name, inserted_at, count(*) AS c
           FROM party_source GROUP BY ALL)
SELECT 'total' AS issue, count(*) AS rows FROM party_source
UNION ALL SELECT 'null_valid_from', count(*) FROM party_source WHERE valid_from IS NULL
UNION ALL SELECT 'before_initial', count(*) FROM party_source WHERE valid_from <= DATE '1960-01-01'
UNION ALL SELECT 'padded', count(*) FROM party_source
          WHERE party_id LIKE '% ' OR coalesce(name LIKE '% ', false)
UNION ALL SELECT 'record_type_not_upper', count(*) FROM party_source
          WHERE record_type IS NULL OR NOT regexp_matches(record_type, '^[A-Z]$')
UNION ALL SELECT 'null_or_empty_name', count(*) FROM party_source WHERE name IS NULL OR name = ''
UNION ALL SELECT 'repeat', CAST(coalesce(sum(c - 1), 0) AS BIGINT) FROM d
"""

PARTY_ARRIVAL_DELAY_SQL = """
WITH r AS (SELECT CAST(date_trunc('month', timezone('UTC', inserted_at)) AS DATE) AS arrival_month,
                  record_type,
                  CAST(CAST(timezone('UTC', inserted_at) AS DATE) - valid_from AS INTEGER) AS d
           FROM party_source WHERE valid_from IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY arrival_month, record_type ORDER BY d) AS pos,
             count(*) OVER (PARTITION BY arrival_month, record_type) AS n FROM r)
SELECT arrival_month, record_type, max(n) AS rows,
       max(CASE WHEN pos = ceil(0.5 * n) THEN d END) AS p50_days,
       max(CASE WHEN pos = ceil(0.9 * n) THEN d END) AS p90_days, max(d) AS max_days
FROM o GROUP BY arrival_month, record_type
"""
