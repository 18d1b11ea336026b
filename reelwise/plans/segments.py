"""Audience segments: occupation and age band of each member.

Ratings meet the movie catalog first (a bounded dimension Spark broadcasts by
measured size). Member profiles grow with the data, so ratings are summed per
(member, genre) with a map-side partial aggregate and only those sums are
joined to the profiles: a member with a third of all ratings contributes one
row per genre to the shuffle, not one per rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwise.functions import labels, text
from reelwise.functions.time import utc_date
from reelwise.operators.io import materialize, write_report
from reelwise.operators.ranking import ranked_list, top_n_per_group
from reelwise.session import join_path, new_work_dir
from reelwise.sources.tables import RatingTables


def member_segments(users: DataFrame) -> DataFrame:
    """Each member's occupation label and age band ('NA' for unknown codes)."""
    return users.select("user_id", labels.occupation_label("occupation").alias("occupation"),
                        labels.age_band("age").alias("age_band"))


def _segment_means(ratings: DataFrame, movie_keys: DataFrame, key: str,
                   segs: DataFrame) -> DataFrame:
    """Mean non-null rating per (occupation, age_band, key) over catalog movies."""
    rated = ratings.where(F.col("rating").isNotNull()).join(movie_keys, "movie_id", "inner")
    sums = rated.groupBy("user_id", key).agg(F.sum("rating").cast("bigint").alias("s"),
                                            F.count(F.lit(1)).alias("n"))
    return sums.join(segs, "user_id", "inner").groupBy("occupation", "age_band", key).agg(
        _mean("s", "n").alias("avg_rating"))


def _mean(sum_col: str, count_col: str):
    return F.try_divide(F.sum(sum_col).cast("double"), F.sum(count_col))


def segment_top_genre_sets(ratings: DataFrame, users: DataFrame, movies: DataFrame,
                           n: int = 5) -> DataFrame:
    """Per (occupation, age band), the ``n`` genre strings with the best mean
    rating, joined by '$$' in rank order.

    A genre string is the whole stored genres value; it is never split.
    """
    genre_sets = movies.where(F.col("genres").isNotNull()).select("movie_id", "genres")
    return best_genre_sets(
        _segment_means(ratings, genre_sets, "genres", member_segments(users)), n)


def best_genre_sets(means: DataFrame, n: int) -> DataFrame:
    """The ``n`` best genre strings per (occupation, age band) as one ranked list."""
    best = top_n_per_group(means, ["occupation", "age_band"],
                           [F.desc("avg_rating"), F.asc("genres")], n)
    return (ranked_list(best, ["occupation", "age_band"], "genres", "rank", "$$")
            .withColumnRenamed("ranked", "ranked_genres"))


def segment_genre_ranking(ratings: DataFrame, users: DataFrame, movies: DataFrame,
                          n: int = 5) -> DataFrame:
    """Per occupation and adult age band, the ``n`` single genres with the best
    mean rating: occupation, age_band, rank, genre, avg_rating.

    A rating counts once for each genre of its movie.
    """
    genres = movies.select("movie_id", F.explode(text.split_genres("genres")).alias("genre"))
    adults = users.select("user_id", labels.occupation_label("occupation").alias("occupation"),
                          labels.adult_band("age").alias("age_band")) \
        .where(F.col("age_band").isNotNull())
    means = _segment_means(ratings, genres, "genre", adults)
    best = top_n_per_group(means, ["occupation", "age_band"],
                           [F.desc("avg_rating"), F.asc("genre")], n)
    return best.select("occupation", "age_band", "rank", "genre", "avg_rating")


def segment_genre_means(users: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean rating per raw occupation code, raw age code and genre string.

    Every member appears (one empty row when they rated nothing) and ratings
    of unknown movies fall in the null-genres group. Labels use the per-code
    report's wording; codes 18 and 25 stay separate rows.
    """
    with_genres = ratings.join(movies.select("movie_id", "genres"), "movie_id", "left")
    members = users.select("user_id", F.col("occupation").alias("occupation_code"),
                           F.col("age").alias("age_code"))
    keys = ["occupation_code", "age_code", "genres"]
    sums = with_genres.groupBy("user_id", "genres").agg(
        F.sum("rating").cast("bigint").alias("s"), F.count("rating").alias("n"))
    grouped = members.join(sums, "user_id", "left").groupBy(*keys).agg(
        _mean("s", "n").alias("avg_rating"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_ratings"))
    return grouped.select("occupation_code", "age_code", "genres",
                          labels.sql_occupation_label("occupation_code").alias("occupation"),
                          labels.sql_age_band("age_code").alias("age_band"),
                          "avg_rating", "n_ratings")


def sorted_segment_means(means: DataFrame) -> DataFrame:
    """Per-code means in report order: occupation code and age code ascending as
    numbers (nulls last), then mean rating descending (nulls last), then genres."""
    return means.orderBy(F.asc_nulls_last("occupation_code"), F.asc_nulls_last("age_code"),
                         F.desc_nulls_last("avg_rating"), F.asc_nulls_last("genres"))


def most_viewed_by_segment(ratings: DataFrame, users: DataFrame, movies: DataFrame,
                           n: int = 5) -> DataFrame:
    """Per (occupation, age band), the ``n`` most-viewed catalog movies.

    Views per (member, movie) hardly shrink the data, so rows are joined to
    their member's segment first and counted per (segment, movie) with a
    partial aggregate. The member join is an inner join, where adaptive
    execution splits a member with very many rows.
    """
    known = ratings.select("user_id", "movie_id").join(movies.select("movie_id"), "movie_id",
                                                       "left_semi")
    segs = member_segments(users)
    seg = known.join(segs, "user_id", "inner")
    views = seg.groupBy("occupation", "age_band", "movie_id").agg(
        F.count(F.lit(1)).alias("views"))
    best = top_n_per_group(views, ["occupation", "age_band"],
                           [F.desc("views"), F.asc("movie_id")], n)
    return best.select("occupation", "age_band", "rank", "movie_id", "views")


def segment_rating_drift(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Per (occupation, age band) and UTC calendar quarter of rating time: the
    number and mean of non-null ratings, and the change from the segment's
    mean in the previous calendar quarter (null when that quarter has none).

    Ratings are summed per member and quarter before they meet the segments;
    the quarter-to-quarter comparison is a self-join on that small segments x quarters table.
    """
    rated = ratings.where(F.col("rating").isNotNull()).select(
        "user_id", "rating", F.trunc(utc_date("rated_at"), "quarter").alias("quarter"))
    segs = member_segments(users)
    per_user = rated.groupBy("user_id", "quarter").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").cast("bigint").alias("s"))
    per_seg = per_user.join(segs, "user_id", "inner").groupBy(
        "occupation", "age_band", "quarter").agg(
        F.sum("n").cast("bigint").alias("n_ratings"), F.sum("s").cast("bigint").alias("s"))
    means = per_seg.select("occupation", "age_band", "quarter", "n_ratings",
                           (F.col("s") / F.col("n_ratings")).alias("avg_rating"))
    previous = means.select("occupation", "age_band",
                            F.add_months("quarter", 3).alias("quarter"),
                            F.col("avg_rating").alias("_previous"))
    return means.join(previous, ["occupation", "age_band", "quarter"], "left").select(
        "occupation", "age_band", "quarter", "n_ratings", "avg_rating",
        (F.col("avg_rating") - F.col("_previous")).alias("change"))


RETENTION_OFFSETS = (1, 3, 6)


def segment_cohort_retention(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Per (occupation, age band) and cohort month (UTC month of a member's
    first rating): the members of the cohort and the share of them who rate
    again 1, 3 and 6 calendar months later (columns retained_1, retained_3,
    retained_6). Only members with a profile and at least one rating count.

    Ratings are reduced to distinct (member, month) pairs first; the cohort is
    a window minimum over one member's months, bounded by the calendar.
    """
    active = ratings.select("user_id", F.trunc(utc_date("rated_at"), "month").alias("month")) \
        .distinct()
    by_member = Window.partitionBy("user_id")
    offsets = active.select("user_id", F.min("month").over(by_member).alias("cohort_month"),
                            "month").withColumn(
        "offset", F.months_between("month", "cohort_month").cast("int"))
    flags = offsets.groupBy("user_id", "cohort_month").agg(
        *[F.max((F.col("offset") == k).cast("int")).alias(f"_r{k}") for k in RETENTION_OFFSETS])
    segs = member_segments(users)
    joined = flags.join(segs, "user_id", "inner")
    return joined.groupBy("occupation", "age_band", "cohort_month").agg(
        F.count(F.lit(1)).alias("members"),
        *[F.avg(f"_r{k}").alias(f"retained_{k}") for k in RETENTION_OFFSETS])


def segment_genre_shift(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Per (occupation, age band) and UTC calendar year: the genre whose share of
    the segment's ratings grew most since the year before, if any grew.

    Ratings are counted per member, year and genre string before anything is
    joined to the profiles or split into genres. Growth is compared as an exact
    whole number over the common denominator of a segment and year.
    """
    counted = (ratings.where(F.col("rating").isNotNull())
               .select("user_id", "movie_id", F.year(utc_date("rated_at")).alias("year"))
               .join(movies.select("movie_id", "genres"), "movie_id", "inner")
               .groupBy("user_id", "year", "genres").agg(F.count(F.lit(1)).alias("n")))
    segment = ["occupation", "age_band", "year"]
    per_set = counted.join(member_segments(users), "user_id", "inner").groupBy(
        *segment, "genres").agg(F.sum("n").alias("n"))
    totals = per_set.groupBy(*segment).agg(F.sum("n").alias("total"))
    per_genre = (per_set.select(*segment, "n", F.explode(F.array_distinct(
        text.split_genres("genres"))).alias("genre"))
        .groupBy(*segment, "genre").agg(F.sum("n").alias("n")))
    next_year = (F.col("year") + 1).alias("year")
    before = totals.select("occupation", "age_band", next_year,
                           F.col("total").alias("total_before"))
    genre_before = per_genre.select("occupation", "age_band", next_year, "genre",
                                    F.col("n").alias("n_before"))
    growth = (F.col("n").cast("decimal(19,0)") * F.col("total_before")
              - F.col("n_before").cast("decimal(19,0)") * F.col("total"))
    grown = (per_genre.join(totals, segment).join(before, segment)
             .join(genre_before, [*segment, "genre"], "left").fillna(0, ["n_before"])
             .withColumn("growth", growth).where(F.col("growth") > 0))
    best = top_n_per_group(grown, segment, [F.desc("growth"), F.asc("genre")], 1)
    return best.select(*segment, "genre",
                       (F.col("n_before") / F.col("total_before")).alias("share_before"),
                       (F.col("n") / F.col("total")).alias("share"))


def segment_sizes(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Members, active raters and their rating rows per (occupation, age band)."""
    per_user = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    seg = member_segments(users).join(per_user, "user_id", "left")
    return seg.groupBy("occupation", "age_band").agg(
        F.count(F.lit(1)).alias("members"),
        F.count("rows").alias("raters"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("views"))


def inactive_members(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Members with a profile but no rating rows, with their raw codes."""
    raters = ratings.select("user_id").distinct()
    return users.select("user_id", "age", "occupation").join(raters, "user_id", "left_anti")


# ---------------------------------------------------------------- jobs

def run_segment_genre_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RatingTables.load(spark, tables_dir)
    return segment_genre_shift(t.ratings, t.users, t.movies)


def run_segment_top_genre_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked genre strings per segment, plus the
    ``occupation:::age_band##ranked_genres`` text report."""
    t = RatingTables.load(spark, tables_dir)
    work = new_work_dir(spark, "segment_top_genre_sets")
    kept = materialize(segment_top_genre_sets(t.ratings, t.users, t.movies),
                       join_path(work, "result"))
    write_report(kept, ["occupation", "age_band"],
                 text.segment_line("occupation", "age_band", "ranked_genres"),
                 join_path(work, "report"))
    return kept


def run_segment_genre_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RatingTables.load(spark, tables_dir)
    return segment_genre_ranking(t.ratings, t.users, t.movies)


def run_segment_genre_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RatingTables.load(spark, tables_dir)
    return segment_genre_means(t.users, t.ratings, t.movies)


def run_most_viewed_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RatingTables.load(spark, tables_dir)
    return most_viewed_by_segment(t.ratings, t.users, t.movies)


def run_segment_rating_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RatingTables.load(spark, tables_dir)
    return segment_rating_drift(t.ratings, t.users)


def run_segment_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RatingTables.load(spark, tables_dir)
    return segment_cohort_retention(t.ratings, t.users)


def run_member_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return member_segments(RatingTables.load(spark, tables_dir).users)


def run_segment_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RatingTables.load(spark, tables_dir)
    return segment_sizes(t.users, t.ratings)


def run_inactive_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RatingTables.load(spark, tables_dir)
    return inactive_members(t.users, t.ratings)


# ------------------------------------------------- expected results in SQL (DuckDB)

_OCC_REPORT = """CASE occupation WHEN 0 THEN '"other" or not specified'
  WHEN 1 THEN 'academic/educator' WHEN 2 THEN 'artist' WHEN 3 THEN 'clerical/admin'
  WHEN 4 THEN 'college/grad student' WHEN 5 THEN 'customer service'
  WHEN 6 THEN 'doctor/health care' WHEN 7 THEN 'executive/managerial' WHEN 8 THEN 'farmer'
  WHEN 9 THEN 'homemaker' WHEN 10 THEN 'K-12 student' WHEN 11 THEN 'lawyer'
  WHEN 12 THEN 'programmer' WHEN 13 THEN 'retired' WHEN 14 THEN 'sales/marketing'
  WHEN 15 THEN 'scientist' WHEN 16 THEN 'self-employed' WHEN 17 THEN 'technician/engineer'
  WHEN 18 THEN 'tradesman/craftsman' WHEN 19 THEN 'unemployed' WHEN 20 THEN 'writer'
  ELSE 'NA' END"""

_BAND_REPORT = """CASE WHEN age = 1 THEN 'Under 18' WHEN age IN (18, 25) THEN '18-35'
  WHEN age IN (35, 45) THEN '36-50' WHEN age IN (50, 56) THEN '50+' ELSE 'NA' END"""

_SEGMENTS = (f"SELECT user_id, {_OCC_REPORT} AS occupation, {_BAND_REPORT} AS age_band "
             "FROM rater_profiles")

MEMBER_SEGMENTS_SQL = _SEGMENTS

SEGMENT_TOP_GENRE_SETS_SQL = f"""
WITH seg AS ({_SEGMENTS}),
m AS (SELECT s.occupation, s.age_band, c.genres, avg(r.rating) AS avg_rating
      FROM movie_ratings r JOIN seg s USING (user_id) JOIN movie_catalog c USING (movie_id)
      WHERE r.rating IS NOT NULL AND c.genres IS NOT NULL
      GROUP BY s.occupation, s.age_band, c.genres),
k AS (SELECT *, row_number() OVER (PARTITION BY occupation, age_band
                                   ORDER BY avg_rating DESC, genres) AS rk FROM m)
SELECT occupation, age_band, string_agg(genres, '$$' ORDER BY rk) AS ranked_genres
FROM k WHERE rk <= 5 GROUP BY occupation, age_band
"""

SEGMENT_GENRE_RANKING_SQL = f"""
WITH seg AS (SELECT user_id, {_OCC_REPORT} AS occupation,
                    CASE WHEN age IN (18, 25) THEN '18-35' WHEN age IN (35, 45) THEN '36-50'
                         WHEN age IN (50, 56) THEN '50+' END AS age_band FROM rater_profiles),
g AS (SELECT DISTINCT movie_id, trim(e) AS genre
      FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS e FROM movie_catalog)
      WHERE trim(e) <> ''),
m AS (SELECT s.occupation, s.age_band, g.genre, avg(r.rating) AS avg_rating
      FROM movie_ratings r JOIN seg s USING (user_id) JOIN g USING (movie_id)
      WHERE r.rating IS NOT NULL AND s.age_band IS NOT NULL
      GROUP BY s.occupation, s.age_band, g.genre),
k AS (SELECT *, row_number() OVER (PARTITION BY occupation, age_band
                                   ORDER BY avg_rating DESC, genre) AS rk FROM m)
SELECT occupation, age_band, CAST(rk AS INTEGER) AS rank, genre, avg_rating FROM k WHERE rk <= 5
"""

SEGMENT_GENRE_MEANS_SQL = """
SELECT u.occupation AS occupation_code, u.age AS age_code, c.genres,
  CASE u.occupation WHEN 0 THEN 'other/ or not specified'
  WHEN 1 THEN 'academic/educator' WHEN 2 THEN 'artist' WHEN 3 THEN 'clerical/admin'
  WHEN 4 THEN 'college/grad student' WHEN 5 THEN 'customer service'
  WHEN 6 THEN 'doctor/health care' WHEN 7 THEN 'executive/managerial' WHEN 8 THEN 'farmer'
  WHEN 9 THEN 'homemaker' WHEN 10 THEN 'K-12 student' WHEN 11 THEN 'lawyer'
  WHEN 12 THEN 'programmer' WHEN 13 THEN 'retired' WHEN 14 THEN 'sales/marketing'
  WHEN 15 THEN 'scientist' WHEN 16 THEN 'self-employed' WHEN 17 THEN 'technician/engineer'
  WHEN 18 THEN 'tradesman/craftsman' WHEN 19 THEN 'unemployed' WHEN 20 THEN 'writer'
  ELSE 'not any occupation' END AS occupation,
  CASE WHEN u.age = 1 THEN 'Under 18' WHEN u.age IN (18, 25) THEN '18-35'
  WHEN u.age IN (35, 45) THEN '36-50' WHEN u.age IN (50, 56) THEN '50+' ELSE 'NOT DEFINED' END
  AS age_band,
  avg(r.rating) AS avg_rating, count(r.rating) AS n_ratings
FROM rater_profiles u LEFT JOIN movie_ratings r USING (user_id)
LEFT JOIN movie_catalog c ON r.movie_id = c.movie_id
GROUP BY u.occupation, u.age, c.genres
"""

MOST_VIEWED_BY_SEGMENT_SQL = f"""
WITH seg AS ({_SEGMENTS}),
v AS (SELECT s.occupation, s.age_band, r.movie_id, count(*) AS views
      FROM movie_ratings r JOIN seg s USING (user_id)
      WHERE r.movie_id IN (SELECT movie_id FROM movie_catalog)
      GROUP BY s.occupation, s.age_band, r.movie_id),
k AS (SELECT *, row_number() OVER (PARTITION BY occupation, age_band
                                   ORDER BY views DESC, movie_id) AS rk FROM v)
SELECT occupation, age_band, CAST(rk AS INTEGER) AS rank, movie_id, views FROM k WHERE rk <= 5
"""

SEGMENT_SIZES_SQL = f"""
WITH seg AS ({_SEGMENTS}),
u AS (SELECT user_id, count(*) AS rows FROM movie_ratings GROUP BY user_id)
SELECT s.occupation, s.age_band, count(*) AS members, count(u.rows) AS raters,
       CAST(coalesce(sum(u.rows), 0) AS BIGINT) AS views
FROM seg s LEFT JOIN u USING (user_id) GROUP BY s.occupation, s.age_band
"""

INACTIVE_MEMBERS_SQL = """
SELECT user_id, age, occupation FROM rater_profiles
WHERE user_id NOT IN (SELECT user_id FROM movie_ratings)
"""

SEGMENT_RATING_DRIFT_SQL = f"""
WITH seg AS ({_SEGMENTS}),
m AS (SELECT s.occupation, s.age_band,
             CAST(date_trunc('quarter', timezone('UTC', r.rated_at)) AS DATE) AS quarter,
             count(*) AS n_ratings, avg(r.rating) AS avg_rating
      FROM movie_ratings r JOIN seg s USING (user_id) WHERE r.rating IS NOT NULL GROUP BY 1, 2, 3)
SELECT m.occupation, m.age_band, m.quarter, m.n_ratings, m.avg_rating,
       m.avg_rating - p.avg_rating AS change
FROM m LEFT JOIN m p ON p.occupation = m.occupation AND p.age_band = m.age_band
                     AND p.quarter + INTERVAL 3 MONTH = m.quarter
"""

SEGMENT_COHORT_RETENTION_SQL = f"""
WITH seg AS ({_SEGMENTS}),
a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', timezone('UTC', rated_at)) AS DATE) AS month
      FROM movie_ratings),
c AS (SELECT user_id, min(month) AS cohort_month FROM a GROUP BY user_id),
f AS (SELECT c.user_id, c.cohort_month,
             max(CASE WHEN a.month = c.cohort_month + INTERVAL 1 MONTH THEN 1 ELSE 0 END) AS r1,
             max(CASE WHEN a.month = c.cohort_month + INTERVAL 3 MONTH THEN 1 ELSE 0 END) AS r3,
             max(CASE WHEN a.month = c.cohort_month + INTERVAL 6 MONTH THEN 1 ELSE 0 END) AS r6
      FROM c JOIN a USING (user_id) GROUP BY c.user_id, c.cohort_month)
SELECT s.occupation, s.age_band, f.cohort_month, count(*) AS members,
       avg(r1) AS retained_1, avg(r3) AS retained_3, avg(r6) AS retained_6
FROM f JOIN seg s USING (user_id) GROUP BY 1, 2, 3
"""

SEGMENT_GENRE_SHIFT_SQL = f"""
WITH seg AS ({_SEGMENTS}),
r AS (SELECT s.occupation, s.age_band, year(timezone('UTC', m.rated_at)) AS year, m.movie_id
      FROM movie_ratings m JOIN seg s USING (user_id) JOIN movie_catalog c USING (movie_id)
      WHERE m.rating IS NOT NULL),
t AS (SELECT occupation, age_band, year, count(*) AS total FROM r GROUP BY ALL),
g AS (SELECT DISTINCT movie_id, trim(e) AS genre
      FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS e FROM movie_catalog)
      WHERE trim(e) <> ''),
n AS (SELECT occupation, age_band, year, genre, count(*) AS n FROM r JOIN g USING (movie_id)
      GROUP BY ALL),
w AS (SELECT n.*, t.total, b.total AS total_before, coalesce(p.n, 0) AS n_before
      FROM n JOIN t USING (occupation, age_band, year)
      JOIN t b ON b.occupation = n.occupation AND b.age_band = n.age_band AND b.year = n.year - 1
      LEFT JOIN n p ON p.occupation = n.occupation AND p.age_band = n.age_band
                   AND p.year = n.year - 1 AND p.genre = n.genre),
k AS (SELECT *, row_number() OVER (PARTITION BY occupation, age_band, year
                ORDER BY n * total_before - n_before * total DESC, genre) AS rk
      FROM w WHERE n * total_before > n_before * total)
SELECT occupation, age_band, CAST(year AS INTEGER) AS year, genre, n_before / total_before AS share_before,
       n / total AS share FROM k WHERE rk = 1
"""
