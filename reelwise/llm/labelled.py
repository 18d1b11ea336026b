"""A bounded training sample of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a model is fitted on, at most.
SAMPLE_ROWS = 20_000


def fold(folds: int) -> Column:
    """The fold of a document: the CRC-32 of its doc_id written as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, training: Column,
                    rows: int = SAMPLE_ROWS) -> DataFrame:
    """doc_id, text and the boolean ``label`` of at most ``rows`` labelled training documents.

    Documents are taken in the order of a hash of their doc_id, so the sample is the same in every
    run. Only its ids, of bounded number, are sent to the tasks that read the texts.
    """
    chosen = (labels.filter(training & F.col(label).isNotNull())
              .select("doc_id", (F.col(label) == 1).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
