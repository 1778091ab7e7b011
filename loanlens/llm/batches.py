"""Helpers for processing size-limited Arrow batches in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanlens.llm.columns import AliasedFrame

BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about `BATCH_BYTES`, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def encode_utf8(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each string, treating null as empty."""
    return pc.fill_null(texts, "").cast(pa.large_binary()).to_pylist()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_column(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False)


def repeat_per_element(
    values: pa.ChunkedArray | np.ndarray, column: pa.ChunkedArray
) -> np.ndarray:
    """Repeat each row's value once per element of that row's list in `column`."""
    return np.repeat(np.asarray(values), pc.list_value_length(column).to_numpy())


def split_batches_by_text_size(
    batches: Iterator[pa.RecordBatch], text: str
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most `BATCH_BYTES` of text plus one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy()
        starts = np.flatnonzero(
            run_start_mask(lengths_to_offsets(sizes)[:-1] // BATCH_BYTES)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def add_text_columns(
    docs: DataFrame,
    text_col: str,
    result_ddl: str,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
) -> DataFrame:
    """Apply `compute` to each batch of texts and append the columns declared in `result_ddl`.

    Requires no shuffle. New columns replace existing columns with the same name.
    """
    configure_arrow_batch_size(docs.sparkSession)
    aliased = AliasedFrame(docs)
    result_schema = StructType.fromDDL(result_ddl)
    schema = StructType([*aliased.rows.schema, *result_schema])
    text_alias = aliased.name(text_col)

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches, text_alias):
            yield pa.record_batch(
                [*batch.columns, *compute(batch[text_alias])], names=schema.names
            )

    return aliased.restore(
        aliased.rows.mapInArrow(append_columns, schema), *result_schema.names
    )
