"""Declared schemas of the tables the jobs read and write, and the code tables
used to label report segments."""

from __future__ import annotations

from pyspark.sql import types as T

MOVIE_RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("rated_at", T.TimestampType()),
])

MOVIE_CATALOG = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

RATER_PROFILES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("occupation", T.IntegerType()),
    T.StructField("zip_code", T.StringType()),
])

PARTY_SOURCE = T.StructType([
    T.StructField("party_id", T.StringType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("record_type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("inserted_at", T.TimestampType()),
])

PARTY_DROPS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

DAT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.BinaryType()),
])

TITLE_ENTRIES = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("title", T.StringType()),
])

# The warehouse copy of the party history: every column is text, as in the
# delimited external table the load feeds.
PARTY_HISTORY = T.StructType([
    T.StructField("party_id", T.StringType()),
    T.StructField("valid_from", T.StringType()),
    T.StructField("record_type", T.StringType()),
    T.StructField("name", T.StringType()),
])

TABLE_SCHEMAS = {
    "title_entries": TITLE_ENTRIES,
    "movie_ratings": MOVIE_RATINGS,
    "movie_catalog": MOVIE_CATALOG,
    "rater_profiles": RATER_PROFILES,
    "party_source": PARTY_SOURCE,
    "party_drops": PARTY_DROPS,
    "dat_lines": DAT_LINES,
}

# Occupation code -> label, codes 0..20 of the ratings data dictionary.
# Code 0 has two spellings (see OCCUPATION_ZERO_*); codes 1..20 are shared.
OCCUPATION_LABELS = {
    1: "academic/educator",
    2: "artist",
    3: "clerical/admin",
    4: "college/grad student",
    5: "customer service",
    6: "doctor/health care",
    7: "executive/managerial",
    8: "farmer",
    9: "homemaker",
    10: "K-12 student",
    11: "lawyer",
    12: "programmer",
    13: "retired",
    14: "sales/marketing",
    15: "scientist",
    16: "self-employed",
    17: "technician/engineer",
    18: "tradesman/craftsman",
    19: "unemployed",
    20: "writer",
}

# Label sets: the report label set (used by the ranked reports) and the SQL
# label set (used by the per-code means report).
OCCUPATION_ZERO_REPORT = '"other" or not specified'
OCCUPATION_FALLBACK_REPORT = "NA"
AGE_FALLBACK_REPORT = "NA"
OCCUPATION_ZERO_SQL = "other/ or not specified"
OCCUPATION_FALLBACK_SQL = "not any occupation"
AGE_FALLBACK_SQL = "NOT DEFINED"

# Age-range code -> band label, matched on the exact code.
AGE_BANDS = {
    1: "Under 18",
    18: "18-35",
    25: "18-35",
    35: "36-50",
    45: "36-50",
    50: "50+",
    56: "50+",
}
ADULT_BANDS = ("18-35", "36-50", "50+")
AGE_CODES = tuple(AGE_BANDS)

# The eighteen genre names of the movie catalog, compared exactly.
KNOWN_GENRES = (
    "Action", "Adventure", "Animation", "Children's", "Comedy", "Crime",
    "Documentary", "Drama", "Fantasy", "Film-Noir", "Horror", "Musical",
    "Mystery", "Romance", "Sci-Fi", "Thriller", "War", "Western",
)

# The initial load position of the warehouse party table.
INITIAL_VALID_FROM = "1960-01-01"
