"""Quality rules: counts that junk fails, and how much a text's n-grams resemble trusted text.

Words and word pairs are hashed into a fixed number of buckets. A bucket's weight is the log of its
share in trusted texts over its share in the whole corpus, and a text's ratio is the mean weight
of its n-grams. A fixed threshold decides for every document alike, so the same text always gets
the same verdict.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm.columns import packed, unpacked
from reelwise.llm.labelled import labelled_sample
from reelwise.session import join_path

BUCKETS = 1 << 15

#: Mean log-ratio below which a text is unlike trusted text.
LEAST_RATIO = -0.12

#: n-grams of average text that every text is mixed with, so that short texts need more to fail.
PRIOR_NGRAMS = 20

REPEAT_WORDS = 5


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once a row.

    Spark copies the expression of an ordinary column into every later filter and lambda that
    names it, and a lambda would then compute it again for each element.
    """
    return df.select("*", F.inline(F.array(F.struct(
        *[column.alias(name) for name, column in columns.items()]))))


def words_of(text: Column) -> Column:
    """The words of a text, separated by ASCII white space; a null text has none."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), "[\\t-\\r]", " ")
    return F.array_remove(F.split(spaced, " "), "")


def with_ngrams(documents: DataFrame) -> DataFrame:
    """Add ``words``, and the hashes of all words (``ones``) and neighbouring pairs (``twos``)."""
    split = with_computed(documents, words=words_of(F.col("text")))
    hashed = with_computed(split, ones=F.transform("words", lambda word: F.xxhash64(word)))
    return with_computed(hashed, twos=F.transform(
        F.slice("ones", F.lit(1), F.greatest(F.size("ones") - 1, F.lit(0))),
        lambda one, i: F.xxhash64(one, F.get("ones", i + 1))))


def bucket_of(ngram: Column) -> Column:
    return F.pmod(ngram, F.lit(BUCKETS)).cast("int")


def bucket_weights(documents: DataFrame, trusted: DataFrame) -> np.ndarray:
    """The log-ratio of every bucket.

    The corpus counts cover every document. Without trusted texts all weights are 0.
    """
    def counted(df):
        found = (with_ngrams(df.select("text")).select(F.explode(F.concat("ones", "twos")))
                 .groupBy(bucket_of(F.col("col")).alias("bucket")).count().collect())
        counts = np.zeros(BUCKETS)
        for bucket, count in found:
            counts[bucket] = count
        return counts

    corpus, target = counted(documents), counted(trusted)
    if not target.any():
        return np.zeros(BUCKETS)
    return (np.log((target + 1) / (target.sum() + BUCKETS))
            - np.log((corpus + 1) / (corpus.sum() + BUCKETS)))


def repeated_words(counted: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in five-word windows that occur twice or more in the text."""
    complete = F.greatest(F.size("words") - (REPEAT_WORDS - 1), F.lit(0))
    windows = with_computed(counted, windows=F.slice(F.transform("twos", lambda two, i: F.xxhash64(
        two, F.get("twos", i + 2), F.get("ones", i + 4))), F.lit(1), complete))
    # only texts with equal windows need to know where they stand
    placed = with_computed(windows, placed=F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(F.transform(
            "windows", lambda window, i: F.struct(window.alias("window"), i.alias("at"))))))
    repeated = F.filter("placed", lambda x, i: (
        (F.get("placed", i + 1)["window"] == x["window"])
        | ((i > 0) & (F.get("placed", F.greatest(i - 1, F.lit(0)))["window"] == x["window"]))))
    starts = with_computed(placed, starts=F.sort_array(F.transform(repeated, lambda x: x["at"])))
    covered = F.aggregate(
        F.transform("starts", lambda at, i: F.least(
            F.lit(REPEAT_WORDS), F.coalesce(F.get("starts", i + 1) - at, F.lit(REPEAT_WORDS)))),
        F.lit(0).cast("long"), lambda total, words: total + words)
    return (starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))
            .drop("windows", "placed", "starts"))


def judge_quality(documents: DataFrame, trusted: DataFrame,
                  least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Add the counts, ``base_failed``, ``ngram_ratio`` and ``kept`` to every document.

    ``trusted`` holds the texts to resemble. A null or empty text has no words and fails. Columns
    of these names in the input are replaced.
    """
    added = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
             "ngram_ratio", "kept")
    # one constant, turned into an array while the query is planned
    listed = ",".join(map(str, bucket_weights(documents, trusted).tolist()))
    weights = F.split(F.lit(listed), ",").cast("array<double>")
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    counted = repeated_words(with_computed(with_ngrams(packed(documents)), lines=lines))

    def total(ngrams):
        return F.aggregate(ngrams, F.lit(0.0),
                           lambda total, ngram: total + F.get(weights, bucket_of(ngram)))

    ratio = (total("ones") + total("twos")) / (F.size("ones") + F.size("twos") + PRIOR_NGRAMS)
    n_words = F.size("words").cast("long")
    failed = (n_words < 10) | (100 * F.col("n_repeat_words") > 20 * n_words)
    judged = with_computed(
        counted, n_words=n_words, word_chars=F.length(F.array_join("words", "")).cast("long"),
        n_symbols=F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long"),
        n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        base_failed=failed, ngram_ratio=ratio)
    kept = ~F.col("base_failed") & (F.col("ngram_ratio") >= least_ratio)
    own = [name for name in documents.columns if name.lower() not in added]
    return unpacked(judged.withColumn("kept", kept), own, *added)


def judge_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge documents against a bounded sample of those labelled as good."""
    good = labelled_sample(documents, labels.filter("quality = 1"), "quality", F.lit(True))
    return judge_quality(documents, good)


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule counts of every document and whether it is kept."""
    documents, labels = (spark.read.parquet(join_path(tables_dir, f"{name}.parquet"))
                         for name in ("documents", "labels"))
    return judge_documents(documents.select("doc_id", "text"), labels).drop("text")
