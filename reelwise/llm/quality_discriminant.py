"""Text quality by regularised quadratic discriminant analysis of document statistics.

Each text becomes a few transformed shares (symbols, capitals, repeated words and so on). Per
class, a normal density is fitted whose covariance is shrunk toward the one both classes share; a
text's score is the probability of the good class by the difference of the two log-densities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, StructField

from reelwise.llm.arrow_text import (LOWER, WORD_BYTES, map_texts, text_bytes, word_bounds,
                                     word_hashes)
from reelwise.llm.labelled import fold, labelled_sample
from reelwise.session import join_path

#: Weight of the shared covariance in each class's own.
SHRINKAGE = 0.1

#: Words of prior evidence that keep the shares of short texts near their usual values.
PRIOR_WORDS = 5.0

SYMBOLS, UPPER, DIGITS, STOPS = (np.isin(np.arange(256), list(members)) for members in (
    b"#*$%&|<>{}[]\\^~=+_@", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?"))

#: The statistics of a text, each a share of its words (bytes for the first), with the value that
#: short texts are drawn to.
STATISTICS = (("letters a word", 5.0), ("symbols", 0.02), ("capitals", 0.2), ("digits", 0.02),
              ("exclamations", 0.01), ("repeats of the word before", 0.01),
              ("repeats of any earlier word", 0.2))


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics for each text."""
    data, offsets = text_bytes(texts)
    lower = LOWER[data]
    starts, ends = word_bounds(lower, WORD_BYTES)
    firsts = np.searchsorted(starts, offsets)
    words = word_hashes(lower, starts, ends)
    text = np.repeat(np.arange(len(texts)), np.diff(firsts))

    def counted(flags, bounds):
        return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[bounds])

    order = np.lexsort((words, text))
    again = np.zeros(len(words), bool)
    again[1:] = (words[order][1:] == words[order][:-1]) & (text[order][1:] == text[order][:-1])
    follows = np.zeros(len(words), bool)
    follows[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    n = np.diff(firsts)
    counts = [counted(WORD_BYTES[lower], offsets), *(counted(kind[data], offsets)
                                                     for kind in (SYMBOLS, UPPER, DIGITS, STOPS)),
              counted(follows, firsts), counted(again, firsts)]
    usual = [value for _, value in STATISTICS]
    return np.log(0.01 + np.stack([(count + PRIOR_WORDS * value) / (n + PRIOR_WORDS)
                                   for count, value in zip(counts, usual)], axis=1))


@dataclass
class Discriminant:
    """Per class: prior log-odds, mean, inverse Cholesky factor and log-determinant."""

    log_odds: float
    means: list
    whiten: list
    log_dets: list

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of the good class for each row of statistics."""
        bad, good = (-0.5 * (((rows - mean) @ whiten.T) ** 2).sum(axis=1) - log_det
                     for mean, whiten, log_det in zip(self.means, self.whiten, self.log_dets))
        return 1 / (1 + np.exp(np.clip(bad - good - self.log_odds, -500, 500)))


def fit(rows: np.ndarray, good: np.ndarray, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit both classes; without texts of one class every text scores the other's share."""
    size = len(STATISTICS)
    share = (good.sum() + 0.5) / (len(good) + 1)
    groups = [rows[~good], rows[good]]
    if min(map(len, groups)) < 2:
        same = [np.zeros(size)] * 2, [np.zeros((size, size))] * 2, [0.0] * 2
        return Discriminant(float(np.log(share / (1 - share))), *same)
    scatter = [np.cov(group.T) for group in groups]
    shared = sum(s * len(group) for s, group in zip(scatter, groups)) / len(rows)
    factors = [np.linalg.cholesky((1 - shrinkage) * s + shrinkage * shared + 1e-4 * np.eye(size))
               for s in scatter]
    return Discriminant(float(np.log(share / (1 - share))), [g.mean(axis=0) for g in groups],
                        [np.linalg.inv(f) for f in factors],
                        [float(np.log(np.diag(f)).sum()) for f in factors])


def fit_sample(sample: DataFrame) -> Discriminant:
    """Fit on the labelled texts of a bounded sample."""
    def start():
        return lambda block: [pa.array(list(statistics(block.column("text"))),
                                       pa.list_(pa.float64()))]

    found = map_texts(sample, ["label"], [StructField("row", ArrayType(DoubleType()))],
                      start).toPandas()
    rows = np.stack(found["row"]) if len(found) else np.zeros((0, len(STATISTICS)))
    return fit(rows, found["label"].to_numpy(bool))


def score_quality(documents: DataFrame, model: Discriminant, carry: list[str]) -> DataFrame:
    """Add ``score``: how likely the text is of good quality, 0 to 1.

    Only the text decides. A null or empty text is scored by the usual values of the statistics.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vars(model))

    def start():
        model = Discriminant(**shared.value)
        return lambda block: [pa.array(model.score(statistics(block.column("text"))))]

    return map_texts(documents, carry, [StructField("score", DoubleType())], start)


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    documents, labels = (spark.read.parquet(join_path(tables_dir, f"{name}.parquet"))
                         for name in ("documents", "labels"))
    model = fit_sample(labelled_sample(documents, labels, "quality", fold(5) != 0))
    return score_quality(documents, model, ["doc_id"]).select(
        "doc_id", (fold(5) == 0).cast(BooleanType()).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
