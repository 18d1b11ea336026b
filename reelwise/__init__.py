"""reelwise: ratings analytics and incremental warehouse loading on Spark.

The package is a set of DataFrame -> DataFrame functions grouped by role:

* ``sources``    typed readers for the rating and party tables, '::' text drops,
                 apostrophe-delimited party files and relational (JDBC) sources;
* ``functions``  Column helpers: code-to-label decoding, genre splitting, text
                 conformance and report line layouts;
* ``operators``  reusable relational building blocks: top-k, per-group top-n,
                 ranked lists, latest-version selection, sketches;
* ``plans``      the end-to-end jobs (reports, quality checks, party history,
                 warehouse loads, drop loading, rating prediction);
* ``streaming``  Structured Streaming jobs that keep results current as files land.

Every job takes a SparkSession plus paths, so it runs unchanged on a laptop
(``local[*]``) or a cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
