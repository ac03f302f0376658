"""What the corpus operators share: table reading, stored tables, text slices."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from geoheat.sources.storage import stored
from geoheat.sources.tables import read_table

__all__ = ["documents", "give_back", "kept", "slices", "stored", "utf8"]

T = TypeVar("T")

#: Bytes of text that a Python worker takes up at a time.
SLICE_BYTES = 1 << 20
#: Rows that go to a Python worker at a time.
BATCH_ROWS = 1_000


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus. From here on the session hands at most ``BATCH_ROWS`` rows to Python at a time.

    Spark's own limit of 10,000 rows is meant for short ones: of texts and their
    tokens, it can take hundreds of MB on either side.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return read_table(spark, tables_dir, "documents")


_KEPT: dict[tuple, object] = {}


def kept(make: Callable[..., T], *args: Hashable) -> T:
    """``make(*args)``, made once and kept for the next tasks of this Python process.

    Spark uses a process again for other stages. It keeps the state of one
    operator at a time: whatever was kept for another is let go first.
    """
    if (make, args) not in _KEPT:
        _KEPT.clear()
        _KEPT[make, args] = make(*args)
    return _KEPT[make, args]


def give_back(state: bool = False) -> None:
    """Return freed memory to the machine, for others on it; with ``state``, also what ``kept`` holds."""
    if state:
        _KEPT.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim is not None:
        trim(0)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of ``column`` each.

    A row is never cut; one longer than the limit makes a slice of its own. After
    the last slice, freed memory goes back to the machine.
    """
    if not batch.num_rows:
        return
    sizes = batch.column(batch.schema.get_field_index(column))
    sizes = np.asarray(pc.fill_null(pc.binary_length(sizes), 0), dtype=np.int64)
    part = np.cumsum(sizes) // limit
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)
    give_back()


def utf8(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray]:
    """The texts of a column as one byte array and their ``n + 1`` offsets; null is empty."""
    texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary())
    texts = pa.concat_arrays([pc.fill_null(texts, b"")])
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]
