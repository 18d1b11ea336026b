"""Texts as NumPy arrays inside Python tasks, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from reelwise.llm.columns import named

#: Bytes of text worked on at once; a longer text is a block by itself.
BLOCK_BYTES = 2 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Bytes of words made of digits, lower-case ASCII letters and every non-ASCII character.
WORD_BYTES = np.zeros(256, dtype=bool)
WORD_BYTES[ord("0"):ord("9") + 1] = True
WORD_BYTES[ord("a"):ord("z") + 1] = True
WORD_BYTES[128:] = True

FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def map_texts(df: DataFrame, carry: list[str], outputs: list[StructField],
              start: Callable[[], Callable[[pa.RecordBatch], list]]) -> DataFrame:
    """The columns ``carry`` of ``df`` and new columns computed from blocks of its rows.

    ``start`` runs once in each task and returns the function that turns a block of rows (whose
    column ``text`` is never null: a null text counts as empty) into one array per output. A
    carried column with the name of an output is replaced.
    """
    new = {field.name.lower() for field in outputs}
    kept = [field for field in df.schema if field.name in carry and field.name.lower() not in new]
    # the library cannot pass on a column with a dot in its name
    names = ["text" if field.name == "text" else f"carried_{i}" for i, field in enumerate(kept)]
    read = [named(field.name).alias(name) for field, name in zip(kept, names)]
    read += [] if "text" in names else ["text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for block in blocks(batch):
                columns = [block.column(name) for name in names]
                filled = pc.fill_null(block.column("text"), "")
                block = block.set_column(block.schema.get_field_index("text"), "text", filled)
                yield pa.RecordBatch.from_arrays(
                    [*columns, *work(block)], [*names, *(field.name for field in outputs)])

    passed = [StructField(name, field.dataType) for field, name in zip(kept, names)]
    return (df.select(*read).mapInArrow(run, StructType([*passed, *outputs]))
            .toDF(*(field.name for field in [*kept, *outputs])))


def blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch, about BLOCK_BYTES of text at a time."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(
        zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, a blank after each, and the offset at which each starts."""
    nothing, blank = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    joined = pc.binary_join_element_wise(column.cast(pa.large_string()), nothing, blank)
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:][:len(joined) + 1]
    data = np.frombuffer(joined.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def word_bounds(data: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of word bytes start and end; ``data`` ends with another byte."""
    inside = np.concatenate(([False], word_bytes[data]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, equal wherever the word stands."""
    powers, inverses = _powers(len(data))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(data * powers[:len(data)])))
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


_KNOWN_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(count: int) -> list[np.ndarray]:
    if len(_KNOWN_POWERS[0]) < count:
        for i, factor in enumerate((FACTOR, INVERSE)):
            steps = np.full(count + count // 4, factor, np.uint64)
            steps[0] = 1
            _KNOWN_POWERS[i] = np.cumprod(steps)
    return _KNOWN_POWERS
