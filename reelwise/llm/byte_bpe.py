"""Byte-level BPE: token ids of whole texts, and the texts back from the ids.

The vocabulary is a list of byte strings in merge order (rank = token id). It is written out as a
sentencepiece BPE model without training: every byte stands as one letter, a piece's score is its
negative rank and the text is not normalised, so the library merges the same pairs in the same
order as the ranks demand.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2 as model_format

from reelwise.llm.arrow_text import map_texts
from reelwise.session import join_path

#: Texts are cut into these pieces, each of which is encoded by itself.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: One letter for each byte; none of them is white space to the library.
BYTE_LETTERS = {byte: chr(0x100 + byte) for byte in range(256)}

#: Encoded pieces that a task remembers before it starts afresh.
REMEMBERED_PIECES = 300_000


def read_vocabulary(path: str) -> list[bytes]:
    """Tokens in rank order from a file of ``base64-token rank`` lines."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[rank] for rank in range(len(ranks))]


def serialise_model(tokens: list[bytes]) -> bytes:
    """The vocabulary as a sentencepiece BPE model; its last piece stands for unknown input."""
    model = model_format.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=token.decode("latin-1").translate(BYTE_LETTERS), score=-rank)
    model.pieces.add(piece="<unk>", score=-len(tokens),
                     type=model_format.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model_format.TrainerSpec.BPE
    model.trainer_spec.unk_id = len(tokens)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class PieceEncoder(dict):
    """Packed token ids (little-endian, four bytes each) by piece, filled on demand."""

    def __init__(self, model: bytes):
        super().__init__()
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def __missing__(self, piece: str) -> bytes:
        letters = piece.encode("utf-8", "surrogatepass").decode("latin-1").translate(BYTE_LETTERS)
        packed = np.array(self.processor.encode(letters), "<u4").tobytes()
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        if len(piece) < 64:
            self[piece] = packed
        return packed


def encode_texts(df: DataFrame, tokens: list[bytes], carry: list[str]) -> DataFrame:
    """Add ``token_ids``: the ids of the whole text as packed little-endian 32-bit integers.

    Special-token strings in a text are ordinary text. A null or empty text gives no ids (an
    empty value).
    """
    model = df.sparkSession.sparkContext.broadcast(serialise_model(tokens))

    def start():
        encoder, pieces = PieceEncoder(model.value), regex.compile(SPLIT_PATTERN).findall
        return lambda block: [pa.array(
            [b"".join([encoder[piece] for piece in pieces(text)])
             for text in block.column("text").to_pylist()], pa.binary())]

    return map_texts(df, carry, [StructField("token_ids", BinaryType())], start)


def decode_ids(df: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Add ``decoded``: the bytes that the tokens in ``token_ids`` stand for; null for null ids."""
    vocabulary = df.sparkSession.sparkContext.broadcast(tokens)
    kept = df.drop("decoded")

    def run(batches):
        token = vocabulary.value.__getitem__
        for batch in batches:
            decoded = [None if packed is None
                       else b"".join(map(token, np.frombuffer(packed, "<u4").tolist()))
                       for packed in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())],
                                             [*batch.schema.names, "decoded"])

    return kept.mapInArrow(run, StructType([*kept.schema, StructField("decoded", BinaryType())]))


def with_digests(encoded: DataFrame) -> DataFrame:
    """Token count and SHA-256 digests of the ids and of the decoded text."""
    return encoded.select(
        *[name for name in encoded.columns if name not in ("token_ids", "decoded")],
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def run_byte_bpe(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every document: token count and digests per doc_id."""
    tokens = read_vocabulary(vocabulary or default_vocabulary())
    documents = spark.read.parquet(join_path(tables_dir, "documents.parquet"))
    return with_digests(decode_ids(encode_texts(documents, tokens, ["doc_id"]), tokens))
