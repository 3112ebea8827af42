"""Counting hashed values in a table of fixed size.

The table has one counter per range of hash values and the same size for any
input, so it can be sent to every task. Values that share a counter are counted
together: what it says is an upper bound, and only good for choosing a faster way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 21
#: Cells that are only marked take a bit each, so there can be more of them: 4 MB.
MARK_BITS = 25
_BLOCKS = 64


def cells_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64)


def count_cells(df: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """How many of the values that ``hashes`` yields for the batches of ``df`` fall
    into each cell. Tasks count on their own; their tables are added block by block."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, pending, held = np.zeros(1 << BITS, np.int64), [], 0
        for batch in batches:
            for values in hashes(batch):
                pending.append(values)
                held += len(values)
                if held > 1 << 20:
                    counts += np.bincount(cells_of(np.concatenate(pending)), minlength=1 << BITS)
                    pending, held = [], 0
        if pending:
            counts += np.bincount(cells_of(np.concatenate(pending)), minlength=1 << BITS)
        yield from _rows({i: part for i, part in enumerate(np.split(counts, _BLOCKS)) if part.any()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"].to_pylist(), batch["counts"], strict=True):
                part = np.frombuffer(zstandard.decompress(counts.as_buffer()), np.int64)
                sums[block] = sums[block] + part if block in sums else part
        yield from _rows(sums)

    schema = "block int, counts binary"
    total = np.zeros((_BLOCKS, (1 << BITS) // _BLOCKS), np.int64)
    added = df.mapInArrow(count, schema).repartition(_BLOCKS, "block").mapInArrow(add, schema)
    for row in added.collect():  # the table, compressed
        total[row["block"]] = np.frombuffer(zstandard.decompress(row["counts"]), np.int64)
    return total.ravel()


def among_marked(df: DataFrame, hash_: str) -> Callable[[Column], Column]:
    """A test of hashes, true for all in the column ``hash_`` of ``df`` and for the few others
    that share a cell with one of them."""
    cell = F.shiftrightunsigned(hash_, 64 - MARK_BITS) + 1  # bitmaps count from 1
    bitmaps = df.groupBy(F.bitmap_bucket_number(cell).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits"))
    marks = np.zeros((1 << MARK_BITS - 15, 1 << 12), np.uint8)
    for row in bitmaps.collect():  # the marks, of fixed size
        marks[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    marks = marks.ravel()

    @F.pandas_udf("boolean")
    def marked(hashes: pd.Series) -> pd.Series:
        cells = hashes.to_numpy().view(np.uint64) >> np.uint64(64 - MARK_BITS)
        return pd.Series(marks[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1 > 0)

    return marked


def _rows(parts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for block, counts in parts.items():
        yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([zstandard.compress(counts, 1)], pa.binary())],
                                         ["block", "counts"])
