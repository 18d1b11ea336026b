"""Toxic passages: runs of words whose summed log-odds stand out, and a score for each text.

Words and their beginnings (inflected forms share a stem) get the log-odds of standing in a toxic
rather than a clean text, with a Dirichlet prior in proportion to their use in both. One linear
scan finds every maximal-scoring passage. How high a passage scores by chance in clean text of a
given length follows an extreme-value distribution, fitted on texts that the log-odds were not
learned from; it turns the passages of a text into one probability.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, LongType, StructField,
                               StructType)

from reelwise.llm.arrow_text import (LOWER, WORD_BYTES, map_texts, text_bytes, word_bounds,
                                     word_hashes)
from reelwise.llm.labelled import fold, labelled_sample
from reelwise.session import join_path

#: Words of prior evidence for each class, shared out by how often each word occurs in all training
#: texts, and what every word gets besides.
PRIOR_WORDS = 20_000.0
PRIOR_EACH = 0.5

#: Bytes of a word's beginnings that are learned beside the whole word.
STEM_BYTES = (4, 6, 8)

#: Standard deviations by which a word must be more frequent in toxic texts than chance has it.
CERTAINTY = 6.0

#: Expected chance passages as high as this one, below which a passage is reported.
SIGNIFICANT = 0.05


@dataclass
class ToxicityModel:
    words: np.ndarray
    scores: np.ndarray
    other: float
    decay: float
    density: float
    share: float


def hashed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each text's words start, and a row of hashes for each word (A-Z as lower case): of
    its beginnings and of the whole word."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends = word_bounds(data, WORD_BYTES)
    hashes = [word_hashes(data, starts, np.minimum(ends, starts + size)) for size in STEM_BYTES]
    return (np.stack([*hashes, word_hashes(data, starts, ends)], axis=1),
            np.searchsorted(starts, offsets))


def maximal_passages(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Start, end and sum of every maximal-scoring run, each word looked at once."""
    total = np.cumsum(scores)
    runs: list[tuple[int, int, float, float, int]] = []
    for i in np.flatnonzero(scores > 0).tolist():
        start, left, right, before = i, total[i] - scores[i], total[i], len(runs) - 1
        while True:
            while before >= 0 and runs[before][2] >= left:
                before = runs[before][4]
            if before < 0 or runs[before][3] >= right:
                runs.append((start, i + 1, left, right, before))
                break
            start, _, left, _, link = runs[before]
            del runs[before:]
            before = link
    return [(start, end, float(right - left)) for start, end, left, right, _ in runs]


def word_scores(model: ToxicityModel, words: np.ndarray) -> np.ndarray:
    """The highest log-odds among a word's hashes; words without evidence share a negative one."""
    if not len(model.words):
        return np.full(len(words), model.other)
    place = np.minimum(np.searchsorted(model.words, words), len(model.words) - 1)
    return np.where(model.words[place] == words, model.scores[place], model.other).max(axis=1)


def probability(model: ToxicityModel, passages: list[tuple[int, int, float]], n: int) -> float:
    """The chance that a text with these passages is toxic, by the best number of them.

    The summed excess of the r best passages over what ``n`` clean words bring has a known tail
    probability; the smallest, halved for every further passage, bounds the odds.
    """
    tail, excess = 0.0, 0.0
    ranked = sorted((score for *_, score in passages), reverse=True)
    for r, score in enumerate(ranked, 1):
        gain = model.decay * score - log(model.density * n)
        if gain <= 0:
            break
        excess += gain
        chance = (r - 1) * log(excess) - excess - lgamma(r + 1) - lgamma(r) + r * log(2)
        tail = min(tail, chance)
    # upper bound on the evidence that a tail probability can give
    odds_clean = (1 - model.share) / model.share
    return 1 / (1 + odds_clean * (exp(tail + 1) * -tail if tail < -1 else 1.0))


def fit(sample: DataFrame) -> ToxicityModel:
    """Learn word scores on three quarters of the sample and chance passages on the rest.

    Without toxic or without clean texts every text gets the same score.
    """
    learn, judge = (sample.filter(F.xxhash64("doc_id") % 4 != 0),
                    sample.filter(F.xxhash64("doc_id") % 4 == 0))

    def words():
        def listed(block):
            hashes, firsts = hashed(block.column("text"))
            return [pa.array([np.unique(hashes[a:b]).view(np.int64)
                              for a, b in zip(firsts, firsts[1:])], pa.list_(pa.int64()))]
        return listed

    used = (map_texts(learn, ["label"], [StructField("words", ArrayType(LongType()))], words)
            .select("label", F.explode("words").alias("word")).groupBy("word")
            .agg(F.count_if("label").alias("toxic"), F.count_if(~F.col("label")).alias("clean")))
    used = used.persist()
    toxic, clean = (float(n or 0) for n in used.agg(F.sum("toxic"), F.sum("clean")).first())
    share = sample.agg(F.avg(F.col("label").cast("int"))).first()[0] or 0.0
    if not toxic or not clean:
        used.unpersist()
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -1.0, 1.0, 1.0,
                             min(max(share, 0.01), 0.99))
    n, chance = F.col("toxic") + F.col("clean"), toxic / (toxic + clean)
    prior = PRIOR_EACH + PRIOR_WORDS * n / (toxic + clean)
    odds = (F.log((F.col("toxic") + prior) / (toxic + PRIOR_WORDS))
            - F.log((F.col("clean") + prior) / (clean + PRIOR_WORDS)))
    telling = (used.filter(F.col("toxic") - n * chance
                           > CERTAINTY * F.sqrt(n * chance * (1 - chance)))
               .select("word", "toxic", "clean", odds.alias("odds")).toPandas())
    used.unpersist()
    order = np.argsort(telling["word"].to_numpy(np.int64).view(np.uint64))
    other = (log((toxic - telling["toxic"].sum() + 1) / (toxic + 1))
             - log((clean - telling["clean"].sum() + 1) / (clean + 1)))
    model = ToxicityModel(telling["word"].to_numpy(np.int64).view(np.uint64)[order],
                          telling["odds"].to_numpy(float)[order], min(other, -1e-3), 1.0, 1.0,
                          share)
    return calibrated(model, judge.filter(~F.col("label")))


def calibrated(model: ToxicityModel, clean: DataFrame) -> ToxicityModel:
    """Fit decay and density of chance passages: P(best < x) = exp(-density * n * e^(-decay x))."""
    fields = [StructField("n", LongType()), StructField("best", DoubleType()),
              StructField("telling", ArrayType(DoubleType()))]

    def start():
        def judge(block):
            hashes, firsts = hashed(block.column("text"))
            scores = word_scores(model, hashes)
            texts = [scores[a:b] for a, b in zip(firsts, firsts[1:])]
            return [pa.array(np.diff(firsts).astype(np.int64)),
                    pa.array([max([0.0, *(x[2] for x in maximal_passages(text))])
                              for text in texts]),
                    pa.array([text[text > 0] for text in texts], pa.list_(pa.float64()))]
        return judge

    found = map_texts(clean, [], fields, start).filter("n > 0").toPandas()
    if not len(found):
        return model
    telling = np.concatenate([np.zeros(0), *found["telling"]])
    n, rest = found["n"].sum(), found["n"].sum() - len(telling)
    low, high = 1e-3, 10.0
    for _ in range(60):  # the positive decay at which the mean of e^(decay * score) is 1
        model.decay = (low + high) / 2
        mean = (np.exp(model.decay * telling).sum() + rest * exp(model.decay * model.other)) / n
        low, high = (model.decay, high) if mean < 1 else (low, model.decay)
    model.density = len(found) / float((found["n"] * np.exp(-model.decay * found["best"])).sum())
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel, carry: list[str]) -> DataFrame:
    """Add ``score`` (0 to 1) and ``passages`` (significant toxic runs, in words from 0).

    Only the text decides. A null or empty text has no passages and the lowest score.
    """
    passage = StructType([StructField("start", LongType()), StructField("end", LongType()),
                          StructField("score", DoubleType())])
    arrow = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()),
                                ("score", pa.float64())]))
    shared = documents.sparkSession.sparkContext.broadcast(vars(model))

    def start():
        model = ToxicityModel(**shared.value)

        def judge(block):
            hashes, firsts = hashed(block.column("text"))
            scores, found = word_scores(model, hashes), []
            for a, b in zip(firsts.tolist(), firsts[1:].tolist()):
                runs = maximal_passages(scores[a:b])
                found.append((probability(model, runs, b - a), [
                    {"start": s, "end": e, "score": x} for s, e, x in runs
                    if model.density * (b - a) * exp(-model.decay * x) < SIGNIFICANT]))
            return [pa.array([x[0] for x in found], pa.float64()),
                    pa.array([x[1] for x in found], arrow)]
        return judge

    return map_texts(documents, carry, [StructField("score", DoubleType()),
                                        StructField("passages", ArrayType(passage))], start)


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    documents, labels = (spark.read.parquet(join_path(tables_dir, f"{name}.parquet"))
                         for name in ("documents", "labels"))
    model = fit(labelled_sample(documents, labels, "toxic", fold(3) != 1))
    return score_toxicity(documents, model, ["doc_id"]).select(
        "doc_id", (fold(3) == 1).cast(BooleanType()).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages")
