"""Checks on landed party files before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwise.functions import text
from reelwise.functions.time import utc_date
from reelwise.plans.party import PARTY_VALIDITY_INTERVALS_SQL, party_versions
from reelwise.sources.party_lines import (PARTY_LINE_FIELDS_SQL, parse_party_lines,
                                          party_line_rejects)
from reelwise.sources.tables import read_table


def party_drop_quarantine(drops: DataFrame) -> DataFrame:
    """Landed lines that cannot be split into the four warehouse fields."""
    return party_line_rejects(drops).select("file_name", "line_no", "line")


def file_fingerprints(drops: DataFrame) -> DataFrame:
    """Per landed file: line count and two order-independent content hashes.

    Each (line_no, line) pair is hashed, so equal fingerprints mean equal text
    at every line number with overwhelming probability; candidates are then
    verified line by line, so the result stays exact.
    """
    return drops.groupBy("file_name", "landed_at").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("h1"),
        F.bit_xor(F.hash("line_no", "line").cast("bigint")).alias("h2"))


def party_redelivered_files(drops: DataFrame) -> DataFrame:
    """Files whose content repeats a file that landed earlier (by landed_at,
    then file_name), with the earliest file of that content."""
    prints = file_fingerprints(drops)
    content = ["n_lines", "h1", "h2"]
    first = prints.groupBy(*content).agg(
        F.min(F.struct("landed_at", "file_name")).alias("first"))
    candidates = prints.join(first, content, "inner").where(
        F.col("file_name") != F.col("first.file_name")).select(
        "file_name", "landed_at", "n_lines", F.col("first.file_name").alias("first_file_name"))
    # exact check: every line of the candidate equals the first file's line
    mine = drops.select("file_name", "line_no", "line")
    theirs = drops.select(F.col("file_name").alias("first_file_name"), "line_no",
                          F.col("line").alias("first_line"))
    pairs = candidates.join(mine, "file_name").join(theirs, ["first_file_name", "line_no"])
    equal = pairs.groupBy("file_name", "landed_at", "first_file_name", "n_lines").agg(
        F.sum(F.when(F.col("line") == F.col("first_line"), 1).otherwise(0)).alias("same"))
    return equal.where(F.col("same") == F.col("n_lines")).select(
        "file_name", "landed_at", "first_file_name")


def party_drop_reconciliation(drops: DataFrame, source: DataFrame) -> DataFrame:
    """Versions carried by only one of the two feeds: landed lines whose
    (party, valid_from) has no source row, and source rows no landed line carries.

    Party ids lose trailing blanks on both sides; landed lines count only with
    a real ``yyyy-MM-dd`` date, source rows only with a valid_from. Each side
    is counted per key with a partial aggregate before the full outer join.
    Columns: side ('landed_only' or 'source_only'), party_id, valid_from,
    landed_lines, source_rows.
    """
    landed = parse_party_lines(drops).where(
        F.col("valid_from").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")).select(
        F.rtrim("party_id").alias("party_id"),
        F.try_to_date("valid_from", "yyyy-MM-dd").alias("valid_from")).where(
        F.col("valid_from").isNotNull())
    landed_keys = landed.groupBy("party_id", "valid_from").agg(
        F.count(F.lit(1)).alias("landed_lines"))
    source_keys = source.where(F.col("valid_from").isNotNull()).groupBy(
        F.rtrim("party_id").alias("party_id"), "valid_from").agg(
        F.count(F.lit(1)).alias("source_rows"))
    both = landed_keys.join(source_keys, ["party_id", "valid_from"], "full_outer")
    side = (F.when(F.col("source_rows").isNull(), F.lit("landed_only"))
            .when(F.col("landed_lines").isNull(), F.lit("source_only")))
    return both.select(side.alias("side"), "party_id", "valid_from",
                       F.coalesce("landed_lines", F.lit(0)).cast("bigint").alias("landed_lines"),
                       F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows")) \
        .where(F.col("side").isNotNull())


def party_version_in_force(drops: DataFrame, source: DataFrame) -> DataFrame:
    """Each landed line with the source version of its party that was valid on the landing day.

    Only the distinct days on which a party landed are placed among its versions, in date order, and
    take over the last version before them. So no line is compared with a range of versions, and a
    party with very many lines is reduced before anything is sorted.
    """
    lines = parse_party_lines(drops).select(
        "file_name", "line_no", text.unpad("party_id").alias("party_id"),
        F.col("name").alias("landed_name"), utc_date("landed_at").alias("day"))
    version = F.struct("valid_from", "record_type", "name")
    versions = party_versions(source).select("party_id", F.col("valid_from").alias("day"),
                                             version.alias("version"), F.lit(0).alias("asked"))
    asked = (lines.where(F.col("party_id").isNotNull()).select("party_id", "day").distinct()
             .withColumn("asked", F.lit(1)))
    # a version that starts on the landing day is in force on it
    until_now = (Window.partitionBy("party_id").orderBy("day", "asked")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    in_force = (versions.unionByName(asked, allowMissingColumns=True)
                .withColumn("version", F.last("version", ignorenulls=True).over(until_now))
                .where("asked = 1").drop("asked"))
    return lines.join(in_force, ["party_id", "day"], "left").select(
        "file_name", "line_no", "party_id", "landed_name",
        F.col("version.valid_from").alias("version_from"),
        F.col("version.record_type").alias("version_type"),
        F.col("version.name").alias("version_name"))


def run_party_version_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    return party_version_in_force(read_table(spark, tables_dir, "party_drops"),
                                  read_table(spark, tables_dir, "party_source"))


def run_party_drop_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return party_drop_reconciliation(read_table(spark, tables_dir, "party_drops"),
                                     read_table(spark, tables_dir, "party_source"))


def run_party_drop_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return party_drop_quarantine(read_table(spark, tables_dir, "party_drops"))


def run_party_redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return party_redelivered_files(read_table(spark, tables_dir, "party_drops"))


PARTY_DROP_QUARANTINE_SQL = """
WITH c AS (SELECT *, trim(CASE WHEN line LIKE '%' || chr(13) THEN line[1:length(line) - 1]
                              ELSE line END, ' ') AS t FROM party_drops)
SELECT file_name, line_no, line FROM c
WHERE t <> '' AND length(t) - length(replace(t, '''', '')) < 3
"""

PARTY_REDELIVERED_FILES_SQL = """
WITH f AS (SELECT file_name, landed_at, string_agg(CAST(line_no AS VARCHAR) || ':' || line, chr(10)
                                                   ORDER BY line_no) AS body
           FROM party_drops GROUP BY file_name, landed_at),
r AS (SELECT file_name, landed_at,
             first_value(file_name) OVER (PARTITION BY body ORDER BY landed_at, file_name) AS first_file_name
      FROM f)
SELECT file_name, landed_at, first_file_name FROM r WHERE file_name <> first_file_name
"""

PARTY_DROP_RECONCILIATION_SQL = PARTY_LINE_FIELDS_SQL + """,
l AS (SELECT rtrim(party_id, ' ') AS party_id, CAST(try_strptime(valid_from, '%Y-%m-%d') AS DATE) AS vf
      FROM r WHERE regexp_full_match(valid_from, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
lk AS (SELECT party_id, vf, count(*) AS landed_lines FROM l WHERE vf IS NOT NULL GROUP BY 1, 2),
sk AS (SELECT rtrim(party_id, ' ') AS party_id, valid_from AS vf, count(*) AS source_rows
       FROM party_source WHERE valid_from IS NOT NULL GROUP BY 1, 2)
SELECT CASE WHEN sk.source_rows IS NULL THEN 'landed_only' ELSE 'source_only' END AS side,
       coalesce(lk.party_id, sk.party_id) AS party_id, coalesce(lk.vf, sk.vf) AS valid_from,
       coalesce(lk.landed_lines, 0) AS landed_lines, coalesce(sk.source_rows, 0) AS source_rows
FROM lk FULL OUTER JOIN sk ON lk.party_id IS NOT DISTINCT FROM sk.party_id AND lk.vf = sk.vf
WHERE lk.landed_lines IS NULL OR sk.source_rows IS NULL
"""

PARTY_VERSION_IN_FORCE_SQL = PARTY_LINE_FIELDS_SQL + f"""
SELECT r.file_name, r.line_no, rtrim(r.party_id, ' ') AS party_id, r.name AS landed_name,
       v.valid_from AS version_from, v.record_type AS version_type, v.name AS version_name
FROM r LEFT JOIN ({PARTY_VALIDITY_INTERVALS_SQL}) v
  ON v.party_id = rtrim(r.party_id, ' ')
 AND v.valid_from <= CAST(timezone('UTC', r.landed_at) AS DATE)
 AND (v.valid_to IS NULL OR v.valid_to > CAST(timezone('UTC', r.landed_at) AS DATE))
"""
