"""Word BPE: token ids of whole texts by the merges of a tokenizer file, and token text back.

Texts are normalised and cut into pieces by the rules in the file. Each piece is merged on a segment
tree whose leaves hold the ranks of the adjacent pairs: the root names the leftmost pair of lowest
rank, and a merge updates three leaves in logarithmic time, so one very long piece costs little more
for each letter than a short one.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from tokenizers import Tokenizer

from reelwise.llm.arrow_text import map_texts
from reelwise.llm.byte_bpe import with_digests
from reelwise.session import join_path

#: Bytes of words whose ids a task remembers before it starts afresh.
REMEMBERED_BYTES = 4 << 20

#: Leaves of the trees of short pieces, which are merged many at a time. Two leaves are spare.
SHORT_SIZES = (8, 16, 32, 64)

#: Children of a node in the tree of a long piece.
FAN_OUT = 16

#: Value of a leaf whose pair cannot be merged, and the symbol beyond both ends of a piece.
NO_MERGE = 1 << 62
NO_SYMBOL = -1

#: Settings of the BPE model that change its merges and are not supported.
UNSUPPORTED = ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback",
               "ignore_merges")


def merge_symbols(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge the leftmost pair of lowest rank until no pair can be merged.

    ``merges`` gives the rank and the new symbol of each pair that can be merged.
    """
    count = len(symbols)
    find, symbols = merges.get, symbols + [NO_SYMBOL]
    after, before = list(range(1, count + 1)), list(range(-1, count))
    leaves = [pair[0] * count + at if pair else NO_MERGE
              for at, pair in enumerate(map(find, zip(symbols, symbols[1:])))]
    tree = [leaves]
    while len(tree) == 1 or len(tree[-1]) > 1:
        below = tree[-1]
        tree.append([min(below[at:at + FAN_OUT], default=NO_MERGE)
                     for at in range(0, max(len(below), 1), FAN_OUT)])
    root = tree[-1]
    while root[0] != NO_MERGE:
        left = root[0] % count
        right, leader = after[left], before[left]
        symbols[left] = merged = find((symbols[left], symbols[right]))[1]
        after[left] = follower = after[right]
        before[follower] = left
        pair = find((merged, symbols[follower]))
        leaves[left] = pair[0] * count + left if pair else NO_MERGE
        leaves[right] = NO_MERGE
        if leader >= 0:
            pair = find((symbols[leader], merged))
            leaves[leader] = pair[0] * count + leader if pair else NO_MERGE
        changed = {max(leader, 0), left, right}
        for below, level in zip(tree, tree[1:]):
            changed = {at // FAN_OUT for at in changed}
            for at in changed:
                level[at] = min(below[at * FAN_OUT:(at + 1) * FAN_OUT])
    merged, at = [], 0
    while at < count:
        merged.append(symbols[at])
        at = after[at]
    return merged


class MergeTable:
    """Ranks and results of all merges, for arrays of pairs."""

    def __init__(self, merges: dict[tuple[int, int], tuple[int, int]]):
        pairs = np.array([*merges, (NO_SYMBOL, NO_SYMBOL)], np.int64)
        ranks = np.array([rank for rank, _ in merges.values()] + [NO_MERGE], np.int64)
        keys = pairs[:, 0] << 32 | pairs[:, 1] & 0xFFFFFFFF
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], ranks[order]
        self.merged = np.zeros(len(merges), np.int64)
        self.merged[ranks[:-1]] = [symbol for _, symbol in merges.values()]

    def leaves(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
        """The value of the leaf ``at`` for each pair: its rank first, then its place."""
        key = left << 32 | right & 0xFFFFFFFF
        found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = (self.keys[found] == key) & (left != NO_SYMBOL)
        return np.where(known, self.ranks[found] * size + at, NO_MERGE)


def merge_many(pieces: list[list[int]], table: MergeTable, size: int) -> list[bytes]:
    """What ``merge_symbols`` gives for each of many short pieces, packed; all trees grow in step."""
    count = len(pieces)
    symbols = np.full((count, size), NO_SYMBOL, np.int64)
    lengths = np.fromiter(map(len, pieces), np.int64, count)
    places = np.arange(size)
    # the first place stays free, so that every symbol has one before it
    symbols[(places > 0) & (places <= lengths[:, None])] = [x for piece in pieces for x in piece]
    after, before = np.tile(places + 1, (count, 1)), np.tile(places - 1, (count, 1))
    tree = np.full((count, 2 * size), NO_MERGE, np.int64)
    tree[:, size:-1] = table.leaves(symbols[:, :-1], symbols[:, 1:], places[:-1], size)
    level = size
    while level > 1:
        tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2],
                                               tree[:, level + 1:2 * level:2])
        level //= 2
    row = np.arange(count)
    while True:
        row = row[tree[row, 1] != NO_MERGE]
        if not row.size:
            break
        rank, left = np.divmod(tree[row, 1], size)
        right, leader = after[row, left], before[row, left]
        follower = after[row, right]
        symbols[row, left], symbols[row, right] = table.merged[rank], NO_SYMBOL
        after[row, left], before[row, follower] = follower, left
        tree[row, size + right] = NO_MERGE
        tree[row, size + left] = table.leaves(symbols[row, left], symbols[row, follower], left, size)
        tree[row, size + leader] = table.leaves(symbols[row, leader], symbols[row, left], leader,
                                                size)
        node = size + np.stack((left, right, leader))
        for _ in range(size.bit_length() - 1):
            node >>= 1
            tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
    left_over = symbols != NO_SYMBOL
    ends = np.cumsum(left_over.sum(axis=1)).tolist()
    packed = symbols[left_over].astype("<u4").tobytes()
    return [packed[4 * start:4 * end] for start, end in zip([0, *ends], ends)]


class WordEncoder(dict):
    """Packed token ids (little-endian, four bytes each) by word.

    A word is what stands between ASCII white space, as UTF-8. No rule of the file reaches over it.
    """

    def __init__(self, definition: str):
        super().__init__()
        rules, parts = Tokenizer.from_str(definition), json.loads(definition)
        self.normalize = rules.normalizer.normalize_str if rules.normalizer else str
        self.cut = rules.pre_tokenizer.pre_tokenize_str
        self.ids, self.suffix = parts["model"]["vocab"], parts["model"]["end_of_word_suffix"] or ""
        self.merges = {(self.ids[a], self.ids[b]): (rank, self.ids[a + b])
                       for rank, (a, b) in enumerate(parts["model"]["merges"])}
        self.table = MergeTable(self.merges)
        self.added = {token["content"]: token["id"].to_bytes(4, "little")
                      for token in parts["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.marks = re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")
        self.held = 0

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The packed ids of whole texts; the file's added tokens count as such inside them."""
        if self.held > REMEMBERED_BYTES:
            self.clear()
            self.held = 0
        split = [text.split() for text in texts]
        self.learn({word for words in split for word in words} - self.keys())
        return [b"".join(map(self.__getitem__, words)) for words in split]

    def learn(self, words: set[bytes]) -> None:
        """Encode words that are not known yet."""
        cut = {word: [piece for part in self.marks.split(word.decode()) if part
                      for piece in self.pieces(part)] for word in words}
        packed = self.merge({piece for pieces in cut.values() for piece in pieces
                             if isinstance(piece, str)})
        for word, pieces in cut.items():
            self[word] = b"".join([packed[piece] if isinstance(piece, str) else piece
                                   for piece in pieces])
        self.held += sum(map(len, words))

    def pieces(self, part: str) -> list[str | bytes]:
        """The pieces of a part of a word, or the packed id of an added token."""
        if part in self.added:
            return [self.added[part]]
        return [piece for piece, _ in self.cut(self.normalize(part))]

    def merge(self, pieces: set[str]) -> dict[str, bytes]:
        """Packed token ids by piece. A piece's last letter carries the mark of a word's end."""
        ids, packed, smaller = self.ids, {}, 0
        for size in (*SHORT_SIZES, None):
            names = [piece for piece in pieces
                     if smaller < len(piece) and (size is None or len(piece) <= size - 2)]
            symbols = [[*map(ids.__getitem__, piece[:-1]), ids[piece[-1] + self.suffix]]
                       for piece in names]
            packed |= zip(names, merge_many(symbols, self.table, size) if size else
                          [np.array(merge_symbols(x, self.merges), "<u4").tobytes()
                           for x in symbols])
            smaller = (size or 0) - 2
        return packed


def read_definition(path: str) -> str:
    """The tokenizer file's text, once it is known to hold only what this module supports."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    rules = json.loads(definition)
    model = rules["model"]
    odd = [name for name in UNSUPPORTED if model.get(name)]
    odd += [name for name in ("decoder", "post_processor") if rules.get(name)]
    odd += [token["content"] for token in rules["added_tokens"]
            if token["normalized"] or token["single_word"] or token["lstrip"] or token["rstrip"]
            or token["content"].split() != [token["content"]]]
    if model["type"] != "BPE" or odd:
        raise ValueError(f"{path}: not a plain BPE tokenizer: {model['type']} {odd}")
    return definition


def token_text(definition: str) -> Callable[[bytes], str]:
    """The function that joins the tokens of packed ids by blanks."""
    rules = json.loads(definition)
    texts = {number: text for text, number in rules["model"]["vocab"].items()}
    texts |= {token["id"]: token["content"] for token in rules["added_tokens"]}
    token = texts.__getitem__
    return lambda packed: " ".join(map(token, np.frombuffer(packed, "<u4").tolist()))


def encode_texts(df: DataFrame, definition: str, carry: list[str],
                 decode: bool = False) -> DataFrame:
    """Add ``token_ids``: the ids of the whole text as packed little-endian 32-bit integers.

    A null or empty text, or one of white space alone, gives no ids (an empty value). With
    ``decode``, the same task also adds what ``decode_ids`` makes of the ids.
    """
    shared = df.sparkSession.sparkContext.broadcast(definition)
    outputs = [StructField("token_ids", BinaryType()), StructField("decoded", StringType())]

    def start():
        encode, text_of = WordEncoder(shared.value).encode, token_text(shared.value)

        def work(block: pa.RecordBatch) -> list[pa.Array]:
            packed = encode(block.column("text").cast(pa.binary()).to_pylist())
            ids = pa.array(packed, pa.binary())
            return [ids, pa.array(map(text_of, packed), pa.string())] if decode else [ids]
        return work

    return map_texts(df, carry, outputs if decode else outputs[:1], start)


def decode_ids(df: DataFrame, definition: str) -> DataFrame:
    """Add ``decoded``: the tokens of ``token_ids`` joined by blanks; null for null ids.

    Case and white space are lost in encoding, so this is the tokens' text, not the first one.
    """
    shared = df.sparkSession.sparkContext.broadcast(definition)
    kept = df.drop("decoded")

    def run(batches):
        text_of = token_text(shared.value)
        for batch in batches:
            decoded = [None if packed is None else text_of(packed)
                       for packed in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.string())],
                                             [*batch.schema.names, "decoded"])

    return kept.mapInArrow(run, StructType([*kept.schema, StructField("decoded", StringType())]))


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def run_word_bpe(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document: token count and digests per doc_id."""
    definition = read_definition(tokenizer or default_tokenizer())
    documents = spark.read.parquet(join_path(tables_dir, "documents.parquet"))
    return with_digests(encode_texts(documents, definition, ["doc_id"], decode=True))
