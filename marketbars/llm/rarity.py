"""A bounded table that tells frequent hashes from rare ones.

All occurrences are counted in a fixed number of buckets. Rows that fall in one bucket
are ordered by their hash, so the table gives a total order whatever its size; a crowded
table only makes the order less telling, never wrong.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BUCKET_BITS = 20
SLICES = 16


def count_buckets(docs: DataFrame, hashes: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """The logarithm of how many of all ``hashes`` of the texts fall in each bucket, in a byte each.

    Every task counts for itself and sends one row for each slice of the table.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.uint32)
        for batch in batches:
            total += np.bincount(bucket(hashes(batch["text"])), minlength=1 << BUCKET_BITS).astype(np.uint32)
        # Bytes of equal weight stand together, so that rows of small counts compress well.
        parts = [x.view(np.uint8).reshape(-1, 4).T.tobytes() for x in np.split(total, SLICES)]
        yield pa.RecordBatch.from_pydict({"slice": pa.array(range(SLICES), pa.int32()), "counts": pa.array(parts, pa.binary())})

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << BUCKET_BITS) // SLICES, np.uint64)
        for batch in batches:
            for part in batch["counts"]:
                total += np.frombuffer(part.as_buffer(), np.uint8).reshape(4, -1).T.copy().view(np.uint32)[:, 0]
        yield pa.RecordBatch.from_pydict({"slice": pa.array([key[0].as_py()], pa.int32()), "counts": pa.array([log_count(total).tobytes()], pa.binary())})

    schema = "slice int, counts binary"
    parts = docs.select("text").mapInArrow(count, schema).groupBy("slice").applyInArrow(merge, schema)
    table = np.zeros((SLICES, (1 << BUCKET_BITS) // SLICES), np.uint8)
    for row in parts.collect():  # one byte for each bucket in all
        table[row["slice"]] = np.frombuffer(row["counts"], np.uint8)
    return table.ravel()


def bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def log_count(total: np.ndarray | int) -> np.ndarray:
    """How the table keeps a count; a larger count never has a smaller value."""
    return np.round(8 * np.log2(np.add(total, 1.0))).astype(np.uint8)
