"""Periodic runs: stretches of a text that repeat the same words over and over.

A text's suffixes are sorted, and suffixes that share many words are united first. When two starting
positions become neighbours in a united class and lie no further apart than the words they share, the
text repeats itself from the first on, with their distance as its period.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from reelwise.llm.arrow_text import map_texts

#: Words of the shortest run.
MIN_WORDS = 12

RUN_TYPE = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


def numbered(words: list) -> np.ndarray:
    """A number for each word, from 0 on in the order in which words first occur."""
    numbers = {}
    return np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)


def sorted_suffixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes in sorted order, and the words each shares with the next one.

    Ranks of the first 1, 2, 4, ... words are found by doubling until all suffixes differ.
    """
    count = len(codes)
    places = np.arange(count)
    rank, levels = np.append(codes + 1, 0), []
    while True:
        levels.append(rank)
        ahead = rank[np.minimum(places + (1 << len(levels) - 1), count)]
        key = rank[:count] * (count + 1) + ahead
        order = np.argsort(key)
        key = key[order]
        rank = np.zeros(count + 1, np.int64)
        rank[order] = np.cumsum(np.concatenate(([True], key[1:] != key[:-1])))
        if rank[order[-1]] == count:
            break
    left, right = order[:-1].copy(), order[1:].copy()
    for level in reversed(range(len(levels))):
        same = (levels[level][left] == levels[level][right]).astype(np.int64) << level
        left += same
        right += same
    return order, left - order[:-1]


def periodic_runs(codes: np.ndarray, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every maximal run of ``numbered`` words, by start and then period.

    A run has at least ``min_words`` words and two periods, its period is the smallest one, and no
    neighbouring word continues it.
    """
    if len(codes) < max(min_words, 2):
        return []
    order, shared = sorted_suffixes(codes)
    # a run shares its length less its period, which is at least half of it
    joins = np.flatnonzero(shared >= max(1, (min_words + 1) // 2))
    joins = joins[np.argsort(-shared[joins], kind="stable")]
    parent = {at: at for join in joins.tolist() for at in (join, join + 1)}
    members = {at: [int(order[at])] for at in parent}
    words, runs = codes.tolist(), []

    def root(at: int) -> int:
        while parent[at] != at:
            parent[at] = at = parent[parent[at]]
        return at

    def seed(left: int, right: int, common: int) -> None:
        period = right - left
        if (period <= common and period + common >= min_words
                and (left == 0 or words[left - 1] != words[right - 1])):
            runs.append((left, period + common, period))

    for join, common in zip(joins.tolist(), shared[joins].tolist()):
        small, large = sorted((root(join), root(join + 1)), key=lambda at: len(members[at]))
        parent[small] = large
        new, old = members.pop(small), members[large]
        slots = [bisect_left(old, place) for place in new]
        for i, (slot, place) in enumerate(zip(slots, new)):
            # between two places of one class nothing new has become a neighbour
            if slot and (i == 0 or slots[i - 1] != slot):
                seed(old[slot - 1], place, common)
            if slot < len(old) and (i + 1 == len(slots) or slots[i + 1] != slot):
                seed(place, old[slot], common)
        for slot, place in zip(reversed(slots), reversed(new)):
            old.insert(slot, place)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds after its first period."""
    if not runs:
        return words
    start, length, period = np.array(runs).T
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, start + length, -1)
    return [words[at] for at in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]


def find_runs(df: DataFrame, carry: list[str], min_words: int = MIN_WORDS) -> DataFrame:
    """Add ``runs`` (start and length in words, and period) and ``collapsed`` to the columns carried.

    ``collapsed`` is the text with each run cut to its first period, its words joined by one blank.
    Words are separated by ASCII white space. A null text, or one without words, has no runs and
    collapses to an empty text.
    """
    def start():
        def work(block: pa.RecordBatch) -> list[pa.Array]:
            found, collapsed = [], []
            for text in block.column("text").cast(pa.binary()).to_pylist():
                words = text.split()
                runs = periodic_runs(numbered(words), min_words)
                found.append([dict(zip(RUN_TYPE.names, run)) for run in runs])
                collapsed.append(b" ".join(without_repeats(words, runs)))
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in RUN_TYPE.names]))
            return [pa.array(found, kind), pa.array(collapsed, pa.binary()).cast(pa.string())]
        return work

    return map_texts(df, carry, [StructField("runs", ArrayType(RUN_TYPE)),
                                 StructField("collapsed", StringType())], start)


def with_run_summary(found: DataFrame) -> DataFrame:
    """Replace ``runs`` and ``collapsed`` by the number of runs, the longest one and two digests.

    Of equally long runs the first counts, then the one of smaller period. ``runs_sha256`` is taken
    over a line ``start,length,period`` for each run.
    """
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"),
        (-run["period"]).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat_ws(
        ",", *[run[name].cast("string") for name in RUN_TYPE.names]))
    lines = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    return found.select(
        *[name for name in found.columns if name not in ("runs", "collapsed")],
        F.size("runs").cast("long").alias("n_runs"), (-longest["start"]).alias("start"),
        longest["length"].alias("length"), (-longest["period"]).alias("period"),
        F.floor(-1000 * longest["length"] / longest["period"]).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
