"""Running a Python function over the texts of a document table in bounded pieces."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

#: UTF-8 bytes of text that a task works on at a time; a longer text is a piece of its own.
CHUNK_BYTES = 2 << 20


def text_chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch, each with about ``limit`` bytes in ``column``."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    piece = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(piece, prepend=-1))
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), batch.num_rows], strict=True):
        yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame,
    fields: str,
    prepare: Callable[[], Callable[[list[str]], list[pa.Array]]],
    key: str = "doc_id",
) -> DataFrame:
    """One output row per document: its key and the columns that a function makes of its text.

    ``prepare`` runs once per task and returns the function, which gets a list
    of texts (null as empty) and returns one array for each of ``fields``.
    """
    docs = docs.select(key, F.coalesce("text", F.lit("")).alias("text"))
    made = _parse_datatype_string(fields)
    schema = StructType([StructField(key, docs.schema[0].dataType), *made.fields])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = prepare()
        for batch in batches:
            for part in text_chunks(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column(0), *work(part.column(1).to_pylist())], names)

    return docs.mapInArrow(run, schema)
