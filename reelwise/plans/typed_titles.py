"""Which catalog movie a hand-typed title means, despite slips of the hand.

Two titles are near when a tenth of the longer one's characters, or fewer, must change. A typed title
is cut into one part more than that allows, so at least one part stands unchanged in a near catalog
title, at almost the same place. Of each part the few characters that are rarest in the catalog are
looked up, and only titles that hold them there and are written in almost the same characters are
compared in full. No near title is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.sources.tables import read_table

#: Titles are near when at most one in this many characters of the longer one differs.
CHARACTERS_PER_SLIP = 10

#: Characters that are looked up, at most; short titles have shorter parts.
GRAM = 6

#: Characters are told apart by their remainder of this number, which differs for letters and digits.
CHARACTER_KINDS = 39


def typed_key(title: str) -> Column:
    """The title as it is compared: without outer blanks and case; null if nothing is left."""
    return F.nullif(F.lower(F.trim(title)), F.lit(""))


def slips_allowed(typed_length: Column) -> Column:
    """The greatest distance to any near title, longer ones included."""
    return F.floor(typed_length / (CHARACTERS_PER_SLIP - 1)).cast("int")


def characters_used(title: str) -> Column:
    """Which kinds of characters a title holds, one bit for each kind; none for null."""
    return F.expr(f"coalesce(aggregate(split({title}, ''), 0L, (used, character) -> "
                  f"used | shiftleft(1L, ascii(character) % {CHARACTER_KINDS})), 0L)")


def near_titles(typed: DataFrame, known: DataFrame) -> DataFrame:
    """All pairs of a ``typed`` and a near ``known`` title, with their distance.

    Both tables hold distinct keys that are not null.
    """
    length = F.length("typed")
    parts = typed.select("typed", length.alias("typed_length"), slips_allowed(length).alias("slips"))
    # a part is at least 4 characters long, since titles of less than 9 allow no slip
    parts = parts.withColumn("width", F.expr("least(typed_length div (slips + 1), "
                                             f"if(slips = 0, typed_length, {GRAM}))").cast("int"))
    grams = parts.select("*", F.explode(F.expr("sequence(0, typed_length - width)")).alias("at"))
    # the part that holds the whole gram; grams across two parts are of no use
    part_of = "{} * (slips + 1) div typed_length"
    grams = (grams.withColumn("part", F.expr(part_of.format("at")))
             .where(F.col("part") == F.expr(part_of.format("(at + width - 1)")))
             .withColumn("gram", F.expr("substring(typed, at + 1, width)")))

    titles = known.select("known", F.length("known").alias("known_length"),
                          characters_used("known").alias("known_used"))
    widths = F.when(F.col("known_length") <= 2 * GRAM + 1, F.sequence(F.lit(1), F.lit(2 * GRAM + 1))
                    ).otherwise(F.array(F.lit(GRAM)))
    places = (titles.select("*", F.explode(widths).alias("width")).where("width <= known_length")
              .select("*", F.explode(F.expr("sequence(0, known_length - width)")).alias("known_at"))
              .select("known", "known_used", "known_at",
                      F.expr("substring(known, known_at + 1, width)").alias("gram")))
    frequency = places.groupBy("gram").agg(F.count(F.lit(1)).alias("uses"))
    rarest = (grams.join(frequency, "gram", "left").groupBy("typed", "typed_length", "slips", "part")
              .agg(F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "at", "gram"))
                   .alias("best")).where("best.uses > 0")
              .select("typed", "slips", "best.at", "best.gram",
                      characters_used("typed").alias("typed_used")))
    # a slip takes away one kind of character at most, and brings in one at most
    pairs = rarest.join(places, "gram").where(
        "abs(known_at - at) <= slips AND bit_count(typed_used & ~known_used) <= slips "
        "AND bit_count(known_used & ~typed_used) <= slips "
        "AND abs(length(known) - length(typed)) <= slips")
    most = F.floor(F.greatest(F.length("typed"), F.length("known")) / CHARACTERS_PER_SLIP).cast("int")
    return (pairs.select("typed", "known", most.alias("most")).distinct()
            .withColumn("distance", F.expr("levenshtein(typed, known, most)"))
            .where("distance >= 0").drop("most"))


def match_typed_titles(entries: DataFrame, movies: DataFrame) -> DataFrame:
    """Per entry the nearest near title of the catalog, ties by the smaller movie_id, or nulls."""
    catalog = (movies.withColumn("known", typed_key("title")).where(F.col("known").isNotNull())
               .groupBy("known").agg(F.min(F.struct("movie_id", "title")).alias("movie")))
    keyed = entries.withColumn("typed", typed_key("title"))
    # a title that many people typed is searched for once
    typed = keyed.where(F.col("typed").isNotNull()).select("typed").distinct()
    nearest = (near_titles(typed, catalog.select("known")).join(catalog, "known")
               .groupBy("typed").agg(F.min(F.struct("distance", "movie")).alias("match")))
    return keyed.join(nearest, "typed", "left").select(
        "entry_id", F.col("title").alias("typed_title"), "match.movie.movie_id",
        "match.movie.title", "match.distance")


def run_near_equal_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_typed_titles(read_table(spark, tables_dir, "title_entries"),
                              read_table(spark, tables_dir, "movie_catalog"))


#: DuckDB counts bytes, so accented letters are compared as capitals, which no key holds otherwise.
_KEY = "translate(lower(trim(title, ' ')), 'åçéêëñöøü', 'ABCDEFGHI')"

NEAR_EQUAL_TITLES_SQL = f"""
WITH c AS (SELECT movie_id, title, {_KEY} AS k FROM movie_catalog WHERE trim(title, ' ') <> ''),
n AS (SELECT *, {_KEY} AS t FROM title_entries),
p AS (SELECT t, movie_id, title, levenshtein(t, k) AS distance,
             greatest(length(t), length(k)) // 10 AS most
      FROM (SELECT DISTINCT t FROM n WHERE t <> '')
      JOIN c ON abs(length(t) - length(k)) <= greatest(length(t), length(k)) // 10),
m AS (SELECT * FROM p WHERE distance <= most
      QUALIFY row_number() OVER (PARTITION BY t ORDER BY distance, movie_id) = 1)
SELECT entry_id, n.title AS typed_title, m.movie_id, m.title,
       CAST(m.distance AS INTEGER) AS distance
FROM n LEFT JOIN m USING (t)
"""
