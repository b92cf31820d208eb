"""Shared pieces of the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


#: Bytes of texts that a task computes on at a time; a batch from Spark often has many times as many.
TEXT_BYTES = 4_000_000


def fold(text_id: str | Column, parts: int) -> Column:
    """Stable part number of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.col(text_id).cast("string") if isinstance(text_id, str) else text_id.cast("string")) % parts


def text_list(column: pa.Array) -> list[str]:
    """Texts of an Arrow column; a null counts as an empty text."""
    return [x or "" for x in column.to_pylist()]


def bytes_list(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of an Arrow column of texts; a null counts as an empty text."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def list_array(values: np.ndarray, sizes: Iterable[int]) -> pa.Array:
    """An Arrow list column from all its values in a row and each list's size."""
    offsets = np.concatenate([[0], np.cumsum(np.fromiter(sizes, np.int64))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {x.lower() for x in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def in_parts(batches: Iterable[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts with about ``TEXT_BYTES`` in ``column``, or a single row with more."""
    for batch in batches:
        rows = max(1, batch.num_rows // max(1, -(-batch.column(column).nbytes // TEXT_BYTES))) if batch.num_rows else 1
        for begin in range(0, batch.num_rows, rows):
            yield batch.slice(begin, rows)


def with_text_columns(
    docs: DataFrame, make: Callable[[], Callable[[pa.Array], list]], columns: str, keep_text: bool = True,
    source: str = "text", whole_batches: bool = False,
) -> DataFrame:
    """``docs`` with columns computed from its texts in Arrow batches.

    ``make`` runs once per task and returns a function from the column
    ``source`` to the new columns, in the order of the DDL text ``columns``.
    It gets few texts at a time, unless it works better on ``whole_batches``.
    Columns of ``docs`` that bear the name of a new one are replaced.
    """
    new = StructType.fromDDL(columns)
    docs = docs.drop(*(n for n in new.names if n.lower() != source.lower()))
    at = [c.lower() for c in docs.columns].index(source.lower())
    stay = [i for i in range(len(docs.columns)) if keep_text or i != at]
    schema = StructType([docs.schema[i] for i in stay] + new.fields)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = None
        for batch in batches if whole_batches else in_parts(batches, at):
            if batch.num_rows:
                compute = compute or make()
                yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in stay), *compute(batch.column(at))], names=names)

    return docs.mapInArrow(run, schema)
