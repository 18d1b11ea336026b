"""Importance draws, periodic runs and word BPE against plain versions of the same rules."""

import json
import re
from hashlib import sha256
from math import floor, log
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelwise.llm import importance_draw, repeated_runs, word_bpe

DEFINITION = word_bpe.read_definition(word_bpe.default_tokenizer())


def test_word_ids_equal_the_library_and_decode_alike(spark, odd_documents):
    # made-up texts: added tokens inside words, marks that combine, letters that grow in lower case
    made_up = ["a<|endoftext|>b <|startoftext|><|endoftext|", "é ́x İΣΑΣ ǅ it's I'LL 12٣",
               "non breaking and\x1cother\x85space", "z" * 70 + "!?" * 40, "Ω≈ç√∫˜µ" * 30]
    texts = spark.createDataFrame(list(enumerate(made_up, 100)), "doc_id BIGINT, text STRING")
    rows = odd_documents.unionByName(texts, allowMissingColumns=True)
    encoded = word_bpe.encode_texts(rows, DEFINITION, ["doc_id", "text", "score"])
    found = word_bpe.decode_ids(encoded, DEFINITION).collect()
    at_once = word_bpe.encode_texts(rows, DEFINITION, ["doc_id", "text", "score"], decode=True)
    assert len(found) == rows.count() and at_once.collect() == found
    library = Tokenizer.from_str(DEFINITION)
    for row in found:
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(0, 3), min_size=1, max_size=14), min_size=1, max_size=5),
       st.permutations([(a, b) for a in range(4) for b in range(4)]), st.integers(0, 16))
def test_merges_take_the_leftmost_pair_of_lowest_rank(pieces, pairs, known):
    merges = {pair: (rank, 4 + rank) for rank, pair in enumerate(pairs[:known])}
    merges[4, 4] = (known, 99)

    def plain(symbols):
        while True:
            ranks = [merges.get(pair, (len(merges),))[0] for pair in zip(symbols, symbols[1:])]
            if not ranks or min(ranks) == len(merges):
                return symbols
            at = ranks.index(min(ranks))
            symbols = symbols[:at] + [merges[symbols[at], symbols[at + 1]][1]] + symbols[at + 2:]

    expected = [plain(piece) for piece in pieces]
    assert [word_bpe.merge_symbols(piece, merges) for piece in pieces] == expected
    packed = word_bpe.merge_many(pieces, word_bpe.MergeTable(merges), 16)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in packed] == expected


def test_other_tokenizers_are_refused(tmp_path):
    path = tmp_path / "tokenizer.json"
    path.write_text(json.dumps(json.loads(DEFINITION) | {"decoder": {"type": "ByteLevel"}}))
    with pytest.raises(ValueError, match="decoder"):
        word_bpe.read_definition(str(path))


def plain_runs(words, least):
    """Every run, found by trying all periods from the smallest."""
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= period and end - start + period >= least:
                runs.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted([(*run, period) for run, period in runs.items()], key=lambda x: (x[0], x[2]))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=5), st.integers(1, 6)),
                max_size=6), st.sampled_from([2, 3, 7, 12]))
def test_runs_equal_a_search_over_all_periods(parts, least):
    words = [word for part, times in parts for word in part * times]
    found = repeated_runs.periodic_runs(repeated_runs.numbered(words), least)
    assert found == plain_runs(words, least)


def test_runs_of_odd_documents(odd_documents):
    found = repeated_runs.find_runs(odd_documents, ["doc_id", "score"])
    rows = {row.doc_id: row for row in found.collect()}
    assert found.count() == odd_documents.count() and set(rows) == set(range(1, 10))
    assert [tuple(run) for run in rows[8].runs] == [(0, 200_000, 1)]
    assert rows[8].collapsed == "word" and rows[1].collapsed == rows[4].collapsed == ""
    assert [tuple(run) for run in rows[7].runs] == [(0, 33, 11)]
    summary = {row.doc_id: row for row in repeated_runs.with_run_summary(found).collect()}
    assert summary[7][2:6] == (1, 0, 33, 11) and summary[7].exponent_milli == 3000
    assert summary[7].runs_sha256 == sha256(b"0,33,11\n").hexdigest()
    assert summary[1][2:7] == (0, None, None, None, None)
    assert summary[1].runs_sha256 == summary[1].collapsed_sha256 == sha256(b"").hexdigest()


def features(text, longest):
    lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [" ".join(words[at:at + width]) for width in range(1, longest + 1)
                        for at in range(len(words) - width + 1)]


@pytest.mark.parametrize("longest,share", [(1, 10), (2, 55), (1, 100), (1, 0)])
def test_draw_equals_a_full_sort(spark, longest, share):
    # made-up texts of 0 to 59 words; every seventh is null
    texts = {n: None if n % 7 == 3 else " ".join(f"W{(n * at) % 13}é-x" for at in range(n % 31))
             for n in range(200)}
    target = ["w1é x w2é", None, "w5é"]
    documents = spark.createDataFrame(list(texts.items()), "doc_id BIGINT, text STRING").withColumn(
        "score", F.lit("a column of the same name"))
    drawn = importance_draw.draw_like_target(
        documents, spark.createDataFrame([(x,) for x in target], "text STRING"), share,
        longest=longest, buckets=50)

    def buckets(text):
        return [crc32(feature.encode()) % 50 for feature in features(text, longest)[1]]

    corpus = np.bincount([x for text in texts.values() for x in buckets(text)], minlength=50)
    wanted = np.bincount([x for text in target for x in buckets(text)], minlength=50)
    gains = [floor(1000 * log(int(t + 1) * int(corpus.sum() + 50)
                              / (int(s + 1) * int(wanted.sum() + 50))))
             for s, t in zip(corpus, wanted)]
    expected = {}
    for n, text in texts.items():
        noise = (int(sha256(f"2024:{n}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        weight = sum(gains[x] for x in buckets(text))
        expected[n] = [len(buckets(text)), weight, weight + floor(-1000 * log(-log(noise))), None]
    long_enough = [n for n, text in texts.items() if features(text, 1)[0] >= 20]
    best = sorted(long_enough, key=lambda n: (-expected[n][2], n))
    for place, n in enumerate(best[:share * len(best) // 100], 1):
        expected[n][3] = place
    assert {row[0]: list(row[1:]) for row in drawn.collect()} == expected


def test_draw_from_repeated_and_null_ids_and_from_nothing(spark):
    text = "one two three " * 8
    rows = [(5, text)] * 3 + [(None, text)] * 2 + [(6, None)]
    documents = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    found = importance_draw.draw_like_target(documents, documents.select("text"), 60).collect()
    assert len(found) == 6
    assert sorted(row.rank for row in found if row.rank) == [1, 2, 3]
    nothing = documents.limit(0)
    assert importance_draw.draw_like_target(nothing, nothing.select("text")).count() == 0


def test_place_is_found_without_a_sort(spark):
    values = [(n * 7919) % 101 - 50 for n in range(1000)] + [None] * 5
    rows = spark.createDataFrame([(x, "a") for x in values], "x INT, y STRING")
    ordered = sorted(values, key=lambda x: (x is not None, x or 0))
    for place in (1, 5, 6, 500, 1005):
        assert importance_draw.key_at(rows, place) == {"x": ordered[place - 1], "y": "a"}
    assert importance_draw.key_at(rows, 1006) is None and importance_draw.key_at(rows, 0) is None
