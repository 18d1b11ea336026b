"""Groups of near copies: SimHash fingerprints linked within a Hamming distance.

Fingerprints that differ in few bits agree in some blocks of bits, so each fingerprint goes to one
shard per choice of blocks. In a shard, a BK-tree (children keyed by their distance to the parent)
finds every fingerprint within the radius by following only the edges that can lead there. A shard
passes on one link per fingerprint, to the representative of its group in the shard, and the links
of all shards are joined into groups in Spark.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reelwise.llm.arrow_text import map_texts
from reelwise.session import checkpoint_root, join_path

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

#: Bits of a fingerprint, cut into blocks of (first bit, width). Two fingerprints at distance
#: 4 or less agree in at least two of six blocks.
FINGERPRINT_BITS = 64

#: Pairs of a fingerprint and a tree node looked at in one step.
STEP_PAIRS = 1 << 20


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words.

    A-Z count as lower case; words are separated by ASCII white space. Repeated shingles count
    each time. A bit is set where more than half of the shingles' hashes have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    count = len(words) - width + 1
    digest = xxhash.xxh64_digest
    ones = np.zeros(FINGERPRINT_BITS, np.int64)
    for first in range(0, count, 1 << 16):
        last = min(count, first + (1 << 16))
        spans = zip(starts[first:last].tolist(), ends[first + width - 1:last + width - 1].tolist())
        hashes = b"".join([digest(joined[a:b], HASH_SEED) for a, b in spans])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def with_fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and ``fingerprint`` (the 64 bits as a signed BIGINT) of every document."""
    def start():
        return lambda block: [pa.array(np.array(
            [fingerprint(text, shingle_words)
             for text in block.column("text").cast(pa.binary()).to_pylist()],
            np.uint64).view(np.int64))]

    return map_texts(documents, ["doc_id"], [StructField("fingerprint", LongType())], start)


class BkForest:
    """One BK-tree per shard over fingerprints sorted by shard, built level by level."""

    def __init__(self, shards: np.ndarray, values: np.ndarray):
        self.values = values
        first = np.concatenate(([True], shards[1:] != shards[:-1]))
        self.root = np.flatnonzero(first)[np.cumsum(first) - 1]
        parents, children = [], []
        rest, parent = np.flatnonzero(~first), self.root[~first]
        while rest.size:
            # those at one distance from a parent form a subtree; its first becomes the node
            key = parent * 128 + np.bitwise_count(values[rest] ^ values[parent])
            order = np.argsort(key, kind="stable")
            rest, key = rest[order], key[order]
            first = np.concatenate(([True], key[1:] != key[:-1]))
            nodes = rest[first]
            parents.append(key[first])
            children.append(nodes)
            parent = nodes[np.cumsum(first) - 1][~first]
            rest = rest[~first]
        edges = np.concatenate([np.zeros(0, np.int64), *parents])
        order = np.argsort(edges)
        self.edges = edges[order]
        self.children = np.concatenate([np.zeros(0, np.int64), *children])[order]

    def neighbours(self, radius: int):
        """Arrays of pairs (query, node) within the radius; each node of a tree is a query."""
        queries = np.arange(len(self.values))
        pending = [(queries, self.root)]
        while pending:
            query, node = pending.pop()
            if query.size > STEP_PAIRS:
                pending.append((query[STEP_PAIRS:], node[STEP_PAIRS:]))
                query, node = query[:STEP_PAIRS], node[:STEP_PAIRS]
            distance = np.bitwise_count(self.values[query] ^ self.values[node]).astype(np.int64)
            near = (distance <= radius) & (query != node)
            yield query[near], node[near]
            low = np.searchsorted(self.edges, node * 128 + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.edges, node * 128 + distance + radius, "right")
            count = high - low
            total = int(count.sum())
            if total:
                offset = np.repeat(low - (np.cumsum(count) - count), count)
                pending.append((np.repeat(query, count), self.children[offset + np.arange(total)]))


def unite(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the groups of each pair; ``label`` maps every member to the least of its group."""
    while True:
        a, b = label[left], label[right]
        apart = a != b
        if not apart.any():
            return
        left, right = left[apart], right[apart]
        np.minimum.at(label, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while True:
            above = label[label]
            if np.array_equal(above, label):
                break
            label[:] = above


def shard_links(shards: np.ndarray, values: np.ndarray, radius: int):
    """Each fingerprint that has neighbours in its shard, with its group's representative."""
    # alone in its shard: nothing to compare with
    same = shards[1:] == shards[:-1]
    shared = np.concatenate(([False], same)) | np.concatenate((same, [False]))
    shards, values = shards[shared], values[shared]
    if not values.size:
        return values, values
    label = np.arange(len(values))
    for query, node in BkForest(shards, values).neighbours(radius):
        unite(label, query, node)
    moved = label != np.arange(len(values))
    return values[moved], values[label[moved]]


def block_masks(radius: int) -> list[int]:
    """Bit masks such that fingerprints within the radius agree under at least one of them."""
    blocks = radius + 2
    edges = [round(i * FINGERPRINT_BITS / blocks) for i in range(blocks + 1)]
    bits = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(bits, 2)]


def fingerprint_links(distinct: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within the radius of each other."""
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in block_masks(radius)]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask)))
                     for i, mask in enumerate(signed)])
    shards = (distinct.select("fingerprint", F.explode(keys).alias("shard"))
              .repartition("shard").sortWithinPartitions("shard"))

    def link(batches):
        shard, value = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            shard = np.concatenate((shard, batch.column("shard").to_numpy()))
            value = np.concatenate((value, batch.column("fingerprint").to_numpy().view(np.uint64)))
            whole = int(np.searchsorted(shard, shard[-1])) if len(shard) else 0
            yield linked(shard[:whole], value[:whole])
            shard, value = shard[whole:], value[whole:]
        yield linked(shard, value)

    def linked(shard, value):
        a, b = shard_links(shard, value, radius)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                                          ["a", "b"])

    return shards.mapInArrow(link, StructType([StructField("a", LongType()),
                                               StructField("b", LongType())])).distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """``member`` and ``group`` (the least member) for every end of the links (a, b).

    Each step ties the neighbours of a node to the least of them, first the greater and then the
    smaller ones, until every group is a star. Steps grow with the logarithm of a group's size.
    """
    checkpoint_root(links.sparkSession)
    edges, before = links.filter("a != b").checkpoint(), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = (both.join(least, "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a")
                 .select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
                 .filter("a != b").distinct())
        edges = small.checkpoint()
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    stars = edges.select(F.col("a").alias("member"), F.col("b").alias("group"))
    return stars.union(edges.select("b", "b").distinct())


def near_copy_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                     radius: int = MAX_DISTANCE) -> DataFrame:
    """doc_id, fingerprint and ``component_id`` of every document.

    ``component_id`` is the least doc_id that can be reached over fingerprints at most ``radius``
    bits apart. Texts without words (null and empty ones too) share the fingerprint 0 and are
    linked like any others. Repeated doc_ids each give a row.
    """
    checkpoint_root(documents.sparkSession)
    prints = with_fingerprints(documents, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    groups = connected_groups(fingerprint_links(distinct, radius))
    grouped = (distinct.join(groups, F.col("fingerprint") == F.col("member"), "left")
               .select("fingerprint", "first_doc",
                       F.coalesce("group", "fingerprint").alias("group")))
    least = grouped.groupBy("group").agg(F.min("first_doc").alias("component_id"))
    return (prints.join(grouped.join(least, "group").select("fingerprint", "component_id"),
                        "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def run_near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash in hexadecimal and the least doc_id of its group of near copies."""
    documents = spark.read.parquet(join_path(tables_dir, "documents.parquet"))
    return near_copy_groups(documents).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
