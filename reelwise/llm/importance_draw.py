"""Draw the documents that resemble a target: importance resampling without replacement.

Word features are hashed into buckets. A bucket's gain tells how much likelier the target's texts are
to use it than the corpus, and a document's weight is the sum over its features, read from one array.
Random noise of the right shape turns the weights into scores whose greatest ones are a fair draw.
The score that separates drawn documents from the rest is found by counting around random pivots,
so only the drawn ones are ever sorted.
"""

from __future__ import annotations

from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reelwise.llm.arrow_text import LOWER, WORD_BYTES, map_texts
from reelwise.session import checkpoint_root, join_path

BUCKETS = 10_000
SHARE_PERCENT = 10
MIN_WORDS = 20
SEED = 2024

#: Random keys that one step of the search counts around.
PIVOTS = 12

#: Every byte as it stands in a feature: letters in lower case, a blank for what ends a word.
FEATURE_BYTES = bytes(int(LOWER[byte]) if WORD_BYTES[LOWER[byte]] else 0x20 for byte in range(256))


def feature_buckets(text: bytes, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words and the bucket of each run of 1 to ``longest`` words, repeats included."""
    words = text.translate(FEATURE_BYTES).split()
    features = words[:]
    for width in range(2, longest + 1):
        features += map(b" ".join, zip(*(words[first:] for first in range(width))))
    return len(words), np.fromiter(map(crc32, features), np.uint32, len(features)) % buckets


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """Features of all texts in each bucket; each task adds up its own first."""
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                found = feature_buckets(text, longest, buckets)[1]
                np.add.at(total, found, 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    parts = texts.select("text").filter("text IS NOT NULL").mapInArrow(
        count, StructType([StructField("bucket", LongType()), StructField("n", LongType())]))
    totals = np.zeros(buckets, np.int64)
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of a bucket's smoothed share in the target and the corpus."""
    buckets, in_corpus, in_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([floor(1000 * log(float(t + 1) * (in_corpus + buckets)
                                      / (float(s + 1) * (in_target + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def with_weights(documents: DataFrame, gains: np.ndarray, carry: list[str],
                 longest: int = 1) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, the sum of the gains of all features."""
    def start():
        def work(block: pa.RecordBatch) -> list[pa.Array]:
            rows = []
            for text in block.column("text").cast(pa.binary()).to_pylist():
                n_words, found = feature_buckets(text, longest, len(gains))
                rows.append((n_words, len(found), int(gains[found].sum())))
            return [pa.array(column, pa.int64()) for column in zip(*rows)]
        return work

    return map_texts(documents, carry, [StructField(name, LongType()) for name in
                                        ("n_words", "n_features", "weight")], start)


def key_at(rows: DataFrame, place: int) -> dict | None:
    """The row at ``place`` (from 1) in the order of all columns of ``rows``, without a sort.

    Each step takes some random rows and counts exactly how many rows come before each and how many
    equal it, then keeps the rows between the two that enclose the place. Null sorts first.
    """
    if place < 1:
        return None
    key, step = F.struct(*rows.columns), 0
    while True:
        picked = rows.orderBy(F.xxhash64(F.lit(step), *rows.columns)).limit(PIVOTS).collect()
        pivots = [row.asDict() for row in picked]
        if not pivots:
            return None
        counts = rows.agg(*[count for pivot in pivots for count in (
            F.count_if(key < literal(rows, pivot)), F.count_if(key == literal(rows, pivot)))]).first()
        before, equal = counts[::2], counts[1::2]
        low, high = None, None
        for at, (n, same) in enumerate(zip(before, equal)):
            if n < place <= n + same:
                return pivots[at]
            if n + same < place and (low is None or n > before[low]):
                low = at
            if n >= place and (high is None or n < before[high]):
                high = at
        if low is not None:
            rows = rows.filter(key > literal(rows, pivots[low]))
            place -= before[low] + equal[low]
        if high is not None:
            rows = rows.filter(key < literal(rows, pivots[high]))
        step += 1


def literal(rows: DataFrame, values: dict) -> Column:
    """The values as a struct of the columns of ``rows``."""
    return F.struct(*[F.lit(values[field.name]).cast(field.dataType).alias(field.name)
                      for field in rows.schema])


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``rank``, 1 for the first row in the order, counted in all sorted partitions at once."""
    placed = rows.orderBy(*order).select(
        "*", F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("at")).checkpoint()
    sizes = placed.groupBy("part").count()
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    return (placed.join(F.broadcast(starts), "part").withColumn("rank", F.expr("first + at + 1"))
            .drop("part", "at", "first"))


def draw_like_target(documents: DataFrame, target: DataFrame, share_percent: int = SHARE_PERCENT,
                     min_words: int = MIN_WORDS, longest: int = 1, buckets: int = BUCKETS,
                     seed: int = SEED) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every document; rank is null if not drawn.

    ``share_percent`` of the documents with at least ``min_words`` words are drawn, greatest score
    first, ties by the smaller doc_id. A null text has no words. A null doc_id draws its noise as an
    empty one and comes first among ties. Of repeated rows, which are all alike, as many are drawn
    as there is room for. Other columns are left out.
    """
    checkpoint_root(documents.sparkSession)
    gains = bucket_gains(bucket_counts(documents, longest, buckets),
                         bucket_counts(target, longest, buckets))
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = (with_weights(documents, gains, ["doc_id"], longest)
              .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
              .checkpoint())
    eligible = F.col("n_words") >= min_words
    place = scored.filter(eligible).count() * share_percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    keys = scored.filter(eligible).select((-F.col("score")).alias("least"), "doc_id")
    last = key_at(keys, place)
    if last is None:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    chosen = eligible & (F.struct((-F.col("score")).alias("least"), "doc_id") <= literal(keys, last))
    drawn = ranked(scored.filter(chosen).select(*columns, (-F.col("score")).alias("least")),
                   ["least", "doc_id"]).drop("least")
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= place, F.col("rank")))
    return drawn.union(scored.filter(~chosen).select(*columns, F.lit(None).cast("long")))


def run_importance_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the documents by their likeness to the benchmark texts."""
    documents, benchmark = (spark.read.parquet(join_path(tables_dir, f"{name}.parquet"))
                            for name in ("documents", "benchmark"))
    return draw_like_target(documents, benchmark)
