"""Words of many texts at once, found on their UTF-8 bytes with numpy.

All separators are ASCII, so the bytes of any other character belong to a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def packed(docs: DataFrame, columns: list[str]) -> Column:
    """Columns that a Python step only passes on, as one struct whose fields cannot clash."""
    return F.struct(F.lit(None).alias("none"), *[docs[c].alias(f"c{i}") for i, c in enumerate(columns)])


def unpacked(struct: str, columns: list[str]) -> list[Column]:
    """The columns that :func:`packed` put into ``struct``."""
    return [F.col(struct)[f"c{i}"].alias(c) for i, c in enumerate(columns)]


def text_blocks(batches: Iterator[pa.RecordBatch], size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows regrouped to about ``size`` bytes of column ``text`` each; a longer text comes alone."""
    held, used = [], 0

    def joined() -> Iterator[pa.RecordBatch]:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    for batch in batches:
        start = 0
        for i, length in enumerate(pc.binary_length(batch["text"]).to_pylist()):
            if used and used + length > size:
                held.append(batch.slice(start, i - start))
                yield from joined()
                held, used, start = [], 0, i
            used += length
        held.append(batch.slice(start))
    if held:
        yield from joined()


def block_number(count: int) -> int:
    """A number for the task's block ``count`` that no other task's block has."""
    return (TaskContext.get().partitionId() << 32) + count


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts and the last one ends."""
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1]
    if ends[-1] == ends[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[ends[0] : ends[-1]]
    return data, (ends - ends[0]).astype(np.int64)


class Words(NamedTuple):
    """Words in reading order: byte places, the number of their text, and their bytes in a row."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    letters: np.ndarray

    @property
    def length(self) -> np.ndarray:
        return self.end - self.start

    def values(self) -> pa.Array:
        """The words as a binary array."""
        ends = np.concatenate(([0], np.cumsum(self.length))).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(self.start), [None, pa.py_buffer(ends), pa.py_buffer(self.letters)])


def lower(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case."""
    return _LOWER[data]


def find_words(data: np.ndarray, texts: np.ndarray, separators: bytes) -> Words:
    """The runs of bytes other than ``separators``; ``texts`` holds the places of the texts."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    inside = table[data]
    borders = texts[(texts > 0) & (texts < len(data))]
    before, after = np.roll(inside, 1), np.roll(inside, -1)
    before[:1], after[-1:] = False, False
    before[borders], after[borders - 1] = False, False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Words(start, end, np.searchsorted(texts, start, side="right") - 1, data[inside])
