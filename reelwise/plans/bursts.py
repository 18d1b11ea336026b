"""Bursts: the days on which a movie drew far more ratings than its usual share.

A run of days is scored by the log-likelihood ratio between a movie that draws its own share of the
site's ratings in the run and one that draws the same share at all times. All runs are scored on
daily counts, whose number per movie is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwise.functions.time import utc_date
from reelwise.sources.tables import read_table

LONGEST_RUN = 14
MINIMUM_VIEWS = 40


def movie_rating_bursts(ratings: DataFrame, longest: int = LONGEST_RUN,
                        minimum: int = MINIMUM_VIEWS) -> DataFrame:
    """Per movie with at least ``minimum`` views, its strongest run of up to ``longest`` days.

    Of equally strong runs the shortest counts, then the earliest. A movie without a run above its
    share has no row. Only runs that start and end on days with views are tried: a day without any
    at either end would only weaken a run.
    """
    daily = (ratings.groupBy("movie_id", F.unix_date(utc_date("rated_at")).alias("day"))
             .agg(F.count(F.lit(1)).alias("views"), F.count("rating").alias("n_ratings"),
                  F.sum("rating").cast("bigint").alias("rating_sum")))
    movies = (daily.groupBy("movie_id").agg(F.sum("views").alias("n"))
              .where(F.col("n") >= minimum))

    def ahead(window, name):
        return F.array(*[F.sum(name).over(window.rangeBetween(0, length - 1))
                         for length in range(1, longest + 1)])

    # one row per day of the calendar: the site's ratings of that day and the days after it
    site = daily.groupBy("day").agg(F.sum("views").alias("site_views"))
    calendar = site.select("day", ahead(Window.orderBy("day"), "site_views").alias("site"),
                           F.sum("site_views").over(Window.partitionBy()).alias("site_total"))
    runs = (daily.join(movies, "movie_id")
            .select("movie_id", "day", "n",
                    ahead(Window.partitionBy("movie_id").orderBy("day"), "views").alias("found"))
            .join(F.broadcast(calendar), "day")
            .select("movie_id", "day", "n", "site_total",
                    F.explode(F.arrays_zip("found", "site", F.sequence(
                        F.lit(1), F.lit(longest)).alias("length"))).alias("run"))
            .select("movie_id", "day", F.col("n").cast("double").alias("n"),
                    F.col("run.found").cast("double").alias("k"), F.col("run.length").alias("length"),
                    (F.col("n") * (F.col("run.site") / F.col("site_total"))).alias("e"))
            .where("k > e"))
    strength = F.expr("k * ln(k / e) + IF(k = n, 0D, (n - k) * ln((n - k) / (n - e)))")
    best = runs.groupBy("movie_id").agg(F.max(F.struct(
        strength.alias("strength"), (-F.col("length")).alias("shortness"),
        (-F.col("day")).alias("earliness"), F.col("e").alias("expected"))).alias("best"))
    chosen = best.select("movie_id", (-F.col("best.earliness")).alias("first"), (
        -F.col("best.earliness") - F.col("best.shortness") - 1).alias("last"), "best.expected",
        "best.strength")
    days = chosen.select("*", F.explode(F.sequence("first", "last")).alias("day"))
    return (days.join(daily, ["movie_id", "day"])
            .groupBy("movie_id", "first", "last", "expected", "strength")
            .agg(F.sum("views").alias("views"), F.try_divide(
                F.sum("rating_sum").cast("double"), F.sum("n_ratings")).alias("avg_rating"))
            .select("movie_id", F.date_from_unix_date("first").alias("first_day"),
                    F.date_from_unix_date("last").alias("last_day"), "views", "expected",
                    "strength", "avg_rating"))


def run_movie_rating_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_rating_bursts(read_table(spark, tables_dir, "movie_ratings"))


MOVIE_RATING_BURSTS_SQL = """
WITH d AS (SELECT movie_id, CAST(timezone('UTC', rated_at) AS DATE) AS day, count(*) AS views,
                  count(rating) AS n, sum(rating) AS s FROM movie_ratings GROUP BY ALL),
m AS (SELECT movie_id, sum(views) AS total FROM d GROUP BY movie_id HAVING total >= 40),
a AS (SELECT day, sum(views) AS views FROM d GROUP BY day),
w AS (SELECT a.day, len, sum(b.views) / (SELECT sum(views) FROM a) AS share
      FROM a CROSS JOIN range(1, 15) AS l(len) JOIN a b ON b.day BETWEEN a.day AND a.day + (len - 1)::INT
      GROUP BY a.day, len),
r AS (SELECT x.movie_id, x.day AS first_day, x.day + (len - 1)::INT AS last_day, len,
             CAST(any_value(m.total) AS DOUBLE) AS n, CAST(sum(y.views) AS DOUBLE) AS k,
             any_value(m.total * w.share) AS e, CAST(sum(y.s) AS DOUBLE) / nullif(sum(y.n), 0) AS avg
      FROM d x JOIN m USING (movie_id) JOIN w USING (day)
      JOIN d y ON y.movie_id = x.movie_id AND y.day BETWEEN x.day AND x.day + (len - 1)::INT
      GROUP BY x.movie_id, x.day, len)
SELECT movie_id, first_day, last_day, CAST(k AS BIGINT) AS views, e AS expected, strength,
       avg AS avg_rating
FROM (SELECT *, k * ln(k / e) + CASE WHEN k = n THEN 0 ELSE (n - k) * ln((n - k) / (n - e)) END
               AS strength FROM r WHERE k > e)
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY round(strength, 9) DESC, len, first_day) = 1
"""
