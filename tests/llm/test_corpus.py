"""Operators over a whole corpus against brute force and held-out labels, odd rows included."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelwise.llm import (decontamination, labelled, ngram_quality, quality_discriminant,
                          simhash_groups, toxic_passages)


def test_near_copy_groups(spark, odd_documents):
    pick = random.Random(5)
    base = [" ".join(pick.choices("abcdefghij", k=60)) for _ in range(25)]
    texts = [text + " z" * pick.randrange(3) for text in base for _ in range(4)]
    rows = [(i + 100, text, None) for i, text in enumerate(texts)]
    docs = odd_documents.union(spark.createDataFrame(rows, odd_documents.schema))
    found = simhash_groups.near_copy_groups(docs).collect()
    assert len(found) == docs.count()
    values = np.array([r.fingerprint for r in found]).view(np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= simhash_groups.MAX_DISTANCE
    label = np.arange(len(found))
    simhash_groups.unite(label, *np.nonzero(near))
    ids = np.array([r.doc_id for r in found])
    least = [ids[label == x].min() for x in label]
    assert [r.component_id for r in found] == least
    assert {r.fingerprint for r in found if r.doc_id in (1, 2, 4)} == {0}
    assert simhash_groups.near_copy_groups(docs.filter("doc_id < 0")).count() == 0


def test_shard_trees_find_every_neighbour():
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 10, 300, dtype=np.uint64))
    forest = simhash_groups.BkForest(np.zeros(len(values), np.int64), values)
    found = {(int(a), int(b)) for x, y in forest.neighbours(2) for a, b in zip(x, y)}
    near = np.argwhere(np.bitwise_count(values[:, None] ^ values[None, :]) <= 2)
    assert found == {(a, b) for a, b in near.tolist() if a != b}


def test_shared_passages(spark, odd_documents):
    pick = random.Random(3)
    words = [f"w{i}" for i in range(40)]
    items = [(str(i), " ".join(pick.choices(words, k=k))) for i, k in enumerate((30, 25, 10, 4, 1))]
    items += [(None, items[0][1]), ("9", None), ("0", items[0][1])]
    texts = []
    for i in range(60):
        source = items[i % 5][1].split()
        start = pick.randrange(len(source))
        texts.append(" ".join(pick.choices(words, k=15) + source[start:start + pick.randrange(20)]
                              + ["X!"] + pick.choices(words, k=9)))
    docs = odd_documents.drop("score").union(spark.createDataFrame(
        list(enumerate(texts, 100)), "doc_id BIGINT, text STRING"))
    benchmark = spark.createDataFrame(items, "item_id STRING, text STRING")
    windows = {}
    for item, text in items:
        own = (text or "").split()
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            windows.setdefault(tuple(own[i:i + size]), set()).add(item)
    for row in decontamination.benchmark_hits(docs, benchmark, ["doc_id", "text"]).collect():
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (row.text or "").lower())
        hit, found = set(), set()
        for size in {len(window) for window in windows}:
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(own[i:i + size])]
        assert {i for span in row.hits for i in range(span.start, span.end)} == hit
        assert row.items == sorted(found - {None}) and row.n_words == len(own)


def test_rule_counts(odd_documents):
    judged = ngram_quality.judge_quality(odd_documents, odd_documents.filter("doc_id in (5, 6)"))
    rows = judged.collect()
    assert len(rows) == odd_documents.count() and "score" in judged.columns
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert {r.doc_id for r in rows if r.kept} == {5, 6}


@pytest.mark.parametrize("label,fit,score,folds,least", [
    ("quality", quality_discriminant.fit_sample, quality_discriminant.score_quality, 5, 0.95),
    ("toxic", toxic_passages.fit, toxic_passages.score_toxicity, 3, 0.93)])
def test_held_out_accuracy(spark, odd_documents, sf001, label, fit, score, folds, least):
    documents, labels = (spark.read.parquet(f"{sf001}/{name}.parquet")
                         for name in ("documents", "labels"))
    model = fit(labelled.labelled_sample(documents, labels, label, labelled.fold(folds) != 0))
    held = score(documents, model, ["doc_id"]).join(labels, "doc_id").filter(
        labelled.fold(folds) == 0)
    right = F.avg(((F.col("score") >= 0.5) == (F.col(label) == 1)).cast("int"))
    assert held.agg(right).first()[0] >= least
    odd = [r.score for r in score(odd_documents, model, ["doc_id", "score"]).collect()]
    assert len(odd) == odd_documents.count() and all(0 <= x <= 1 for x in odd)


def test_one_class_gives_one_score(odd_documents):
    sample = odd_documents.select("doc_id", "text", F.lit(True).alias("label"))
    for module, fit, score in (
            (quality_discriminant, "fit_sample", "score_quality"),
            (toxic_passages, "fit", "score_toxicity")):
        model = getattr(module, fit)(sample)
        rows = getattr(module, score)(odd_documents, model, []).select("score").distinct()
        assert rows.count() == 1


def test_maximal_passages_equal_brute_force():
    pick = np.random.default_rng(2)
    for _ in range(200):
        scores = pick.integers(-4, 5, 12).astype(float)

        def split(low, high):
            runs = [(scores[a:b].sum(), -(b - a), -a, b) for a in range(low, high)
                    for b in range(a + 1, high + 1)]
            if not runs or max(runs)[0] <= 0:
                return []
            total, _, start, end = max(runs)
            return [*split(low, -start), (-start, end, total), *split(end, high)]

        best = [x[2] for x in split(0, 12)]
        assert sorted(x[2] for x in toxic_passages.maximal_passages(scores)) == sorted(best)


def test_one_word_over_and_over_on_both_sides():
    part = decontamination.BenchmarkPart.of(["a", "b"], ["la " * 30_000, "la " * 9], 10)
    words, firsts = decontamination.hashed_words(pa.array(["so " + "la " * 30_000, "la " * 8]))
    starts, ends, items = part.passages(words, firsts)
    assert decontamination.merged(starts, ends) == [{"start": 1, "end": 30_001}]
    assert set(items.tolist()) == {0, 1}
