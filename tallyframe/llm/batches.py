"""Shared helpers for steps that work on Arrow batches inside tasks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..workspace import work_root

#: Bytes of text that one vectorised step takes at a time.
CHUNK_BYTES = 1 << 20


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The Parquet table ``<folder>/<table>.parquet``, a file or a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def run_folder(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of a job, in the shared checkpoint folder."""
    return f"{work_root(spark)}/tallyframe/{job}/{uuid.uuid4().hex}"


def slices(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into pieces whose ``column`` holds about ``limit`` bytes.

    A row is never cut, so one text longer than ``limit`` is a piece by itself.
    """
    sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
    start = held = 0
    for row, size in enumerate(sizes.tolist()):
        if row > start and held + size > limit:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if batch.num_rows > start:
        yield batch.slice(start)


def gather(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    """All rows of a task in one table, or None if it has none."""
    full = [batch for batch in batches if batch.num_rows]
    return pa.Table.from_batches(full) if full else None


def binary_slices(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per pair of neighbouring ``bounds``, from the bytes of ``values``."""
    offsets = pa.py_buffer((bounds * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(values))])


def add_columns(
    docs: DataFrame,
    columns: str,
    compute: Callable[[list[bytes]], Sequence],
    text: str = "text",
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Add the columns that ``compute`` makes from a list of texts in UTF-8.

    ``columns`` declares them as DDL. ``carry`` names the input columns to keep,
    by default all; one that is named like a new column is replaced. A NULL text
    reaches ``compute`` as an empty one.
    """
    new = StructType.fromDDL(columns)
    kept = [c for c in (docs.columns if carry is None else carry) if c not in new.names]
    rows = docs.select(*dict.fromkeys([*kept, text]))

    def run(batches):
        for batch in batches:
            for part in slices(batch, text):
                made = compute(part[text].cast(pa.binary()).fill_null(b"").to_pylist())
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), *map(pa.array, made)], [*kept, *new.names])

    return rows.mapInArrow(run, StructType([*(rows.schema[c] for c in kept), *new.fields]))
