"""Benchmark decontamination: words of documents that repeat a passage of a benchmark item.

Winnowing keeps, of each run of consecutive k-word hashes, the least one, so two texts that share
a passage of at least PASSAGE_WORDS words keep a common hash inside it. Documents' kept hashes
are joined with the benchmark's, and each match is extended word by word in both directions; a
shared passage counts when it is long enough. Items shorter than a passage must occur whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from reelwise.llm.arrow_text import (LOWER, WORD_BYTES, map_texts, mixed, text_bytes, word_bounds,
                                     word_hashes)
from reelwise.session import join_path

PASSAGE_WORDS = 10

#: Words in a hashed k-gram; of each PASSAGE_WORDS - GRAM_WORDS + 1 k-grams the least is kept.
GRAM_WORDS = 5

#: Benchmark text sent to the tasks at once; a larger benchmark is worked through in such parts.
BLOCK_CHARS = 20_000_000

SPAN = StructType([StructField("start", LongType()), StructField("end", LongType())])


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and where each text's words start."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends = word_bounds(data, WORD_BYTES)
    return word_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each position on."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i:i + count]
    return mixed(total)


def winnowed(words: np.ndarray, firsts: np.ndarray, passage: int) -> tuple[np.ndarray, np.ndarray]:
    """The kept k-gram hashes of each text and the words at which they start."""
    grams = gram_hashes(words, GRAM_WORDS)
    count = max(0, len(words) - passage + 1)
    best, place = grams[:count].copy(), np.arange(count)
    for i in range(1, passage - GRAM_WORDS + 1):
        less = grams[i:i + count] < best
        best[less] = grams[i:i + count][less]
        place[less] = np.flatnonzero(less) + i
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    place = np.unique(place[text[:count] == text[len(words) - count:]])
    return grams[place], place


def distinct_places(words: np.ndarray, item: np.ndarray, places: np.ndarray,
                    passage: int) -> np.ndarray:
    """Which places to keep: one of those in an item with the same words all around.

    They extend to the same passages, and an item that says one thing over and over would
    otherwise match a text that does so too in every pair of places.
    """
    around = item[places].astype(np.uint64)
    for step in range(-passage, passage):
        at = np.clip(places + step, 0, len(words) - 1)
        inside = (at == places + step) & (item[at] == item[places])
        around = mixed(around) + np.where(inside, words[at], np.uint64(0))
    return np.unique(around, return_index=True)[1]


@dataclass
class BenchmarkPart:
    """Hashes of some benchmark items, ready to be looked up."""

    ids: list
    passage: int
    words: np.ndarray
    item: np.ndarray
    hashes: np.ndarray
    places: np.ndarray
    short: dict

    @classmethod
    def of(cls, ids: list[str | None], texts: list[str], passage: int) -> BenchmarkPart:
        words, firsts = hashed_words(pa.array(texts, pa.string()))
        sizes = np.diff(firsts)
        item = np.repeat(np.arange(len(ids)), sizes)
        hashes, places = winnowed(words, firsts, passage)
        once = distinct_places(words, item, places, passage)
        hashes, places = hashes[once], places[once]
        order = np.argsort(hashes, kind="stable")
        short = {}
        for size in np.unique(sizes[(sizes > 0) & (sizes < passage)]).tolist():
            items = np.flatnonzero(sizes == size)
            whole = gram_hashes(words, size)[firsts[items]]
            by_hash = np.argsort(whole, kind="stable")
            short[size] = whole[by_hash], items[by_hash]
        return cls(ids, passage, words, item, hashes[order], places[order], short)

    def passages(self, words: np.ndarray, firsts: np.ndarray):
        """First word, end and item of every shared passage in the documents' words."""
        text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        hashes, places = winnowed(words, firsts, self.passage)
        which, match = pairs(hashes, self.hashes)
        left, right = self.extended(words, text, places[which], self.places[match])
        found = [(places[which] - left, places[which] + right, self.item[self.places[match]])]
        found[0] = tuple(x[left + right >= self.passage] for x in found[0])
        for size, (whole, items) in self.short.items():
            which, match = pairs(gram_hashes(words, size), whole)
            within = text[which] == text[which + size - 1]
            which, match = which[within], match[within]
            found.append((which, which + size, items[match]))
        return (np.concatenate(x) for x in zip(*found))

    def extended(self, words, text, at, item_at):
        """Equal words before and from each match on, up to a passage's length."""
        reach = []
        for step in (-1, 1):
            length, going = np.zeros(len(at), np.int64), np.arange(len(at))
            for i in range(1 if step < 0 else 0, self.passage + (step < 0)):
                a, b = at[going] + step * i, item_at[going] + step * i
                inside = (a >= 0) & (b >= 0) & (a < len(words)) & (b < len(self.words))
                going, a, b = going[inside], a[inside], b[inside]
                same = ((words[a] == self.words[b]) & (text[a] == text[at[going]])
                        & (self.item[b] == self.item[item_at[going]]))
                going = going[same]
                length[going] += 1
            reach.append(length)
        return reach


def pairs(hashes: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in ``hashes``, in the sorted ``known``) of all equal values."""
    low, high = np.searchsorted(known, hashes), np.searchsorted(known, hashes, "right")
    hit = np.flatnonzero(high > low)
    count = (high - low)[hit]
    offset = np.repeat(low[hit] - (np.cumsum(count) - count), count)
    return np.repeat(hit, count), offset + np.arange(count.sum())


def merged(starts: np.ndarray, ends: np.ndarray) -> list[dict]:
    """Overlapping or touching spans made one."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.concatenate(([True], starts[1:] > reach[:-1]))
    last = np.concatenate((first[1:], [True]))
    return [{"start": a, "end": b} for a, b in zip(starts[first].tolist(), reach[last].tolist())]


def benchmark_parts(benchmark: DataFrame, passage: int):
    """The benchmark's items in parts of bounded size; null texts count as empty."""
    ids, texts, chars = [], [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if text:
            ids.append(item)
            texts.append(text)
            chars += len(text)
        if chars >= BLOCK_CHARS:
            yield BenchmarkPart.of(ids, texts, passage)
            ids, texts, chars = [], [], 0
    if ids:
        yield BenchmarkPart.of(ids, texts, passage)


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, carry: list[str],
                   passage: int = PASSAGE_WORDS) -> DataFrame:
    """Add ``n_words``, ``hits`` (word spans shared with the benchmark) and ``items`` (their ids).

    Words are runs of digits, letters and non-ASCII characters, A-Z as lower case. A null or empty
    text has no words and no hits. Items without an id mark words but are not listed; equal ids
    are listed once. Documents are never shuffled: each part of the benchmark is sent to the
    tasks, which read the documents once.
    """
    context = documents.sparkSession.sparkContext
    shared = [context.broadcast(vars(part)) for part in benchmark_parts(benchmark, passage)]

    def start():
        parts = [BenchmarkPart(**part.value) for part in shared]

        def find(block):
            words, firsts = hashed_words(block.column("text"))
            spans, items = [[] for _ in range(len(block))], [set() for _ in range(len(block))]
            found = [tuple(part.passages(words, firsts)) for part in parts]
            if sum(len(x[0]) for x in found):
                starts, ends = (np.concatenate([x[i] for x in found]) for i in (0, 1))
                row = np.searchsorted(firsts, starts, "right") - 1
                for i in np.unique(row).tolist():
                    spans[i] = merged(starts[row == i] - firsts[i], ends[row == i] - firsts[i])
                for part, (begin, _, item) in zip(parts, found):
                    row = np.searchsorted(firsts, begin, "right") - 1
                    for i, k in np.unique(np.stack((row, item)), axis=1).T.tolist():
                        items[i].add(part.ids[k])
            return [pa.array(np.diff(firsts).astype(np.int64)),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()),
                                                        ("end", pa.int64())]))),
                    pa.array([sorted(x - {None}) for x in items], pa.list_(pa.string()))]
        return find

    return map_texts(documents, carry, [StructField("n_words", LongType()),
                                        StructField("hits", ArrayType(SPAN)),
                                        StructField("items", ArrayType(StringType()))], start)


def run_benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words shared with the benchmark and the items they come from."""
    documents, benchmark = (spark.read.parquet(join_path(tables_dir, f"{name}.parquet"))
                            for name in ("documents", "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return benchmark_hits(documents, benchmark, ["doc_id"]).select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))
