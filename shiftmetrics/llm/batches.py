"""Helpers for running NumPy code over a DataFrame's text column in batches of about 1 MB.

To bound Python worker memory, these helpers lower the Arrow batch size for the whole session.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shiftmetrics.llm.frames import other_columns

# Slices of this size keep a task's working arrays small and mostly within the CPU cache.
_SLICE_BYTES = 1 << 20
_ROW_BYTES = 256
# Spark's default 64 MB batches are buffered several times per task, both off-heap and in Python.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * _SLICE_BYTES


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch on row boundaries into slices of about ``_SLICE_BYTES`` each."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    boundaries = np.flatnonzero(np.diff(end_offsets // _SLICE_BYTES)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def coalesce_arrays(
    arrays: Iterable[np.ndarray], min_rows: int
) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays into non-empty chunks of at least ``min_rows`` rows. The last may be shorter."""
    pending, num_rows = [], 0
    for array in arrays:
        pending.append(array)
        num_rows += len(array)
        if num_rows >= min_rows:
            chunk = np.concatenate(pending)
            pending = []
            num_rows = 0
            yield chunk
    if num_rows:
        yield np.concatenate(pending)


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., Mapping[str, Sequence]],
    schema: str,
    *extra_cols: Column | str
) -> DataFrame:
    """Add the columns defined by ``schema`` to ``df``, without a shuffle.

    ``compute`` receives a list of UTF-8 texts and one list for each of ``extra_cols``. It returns a mapping from
    output column name to values. No other columns are sent to Python.
    """
    df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def compute_batch(*columns: pa.Array) -> pa.Array:
        chunks = []
        for row_slice in iter_batch_slices(columns[0]):
            outputs = compute(*(column[row_slice].to_pylist() for column in columns))
            arrays = [pa.array(outputs[field.name], field.type) for field in fields]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(chunks)

    # Wrap the UDF in a generator (inline) so it is evaluated once per row, even if a later filter uses its output.
    computed = F.inline(
        F.array(F.arrow_udf(compute_batch, output_schema)(text_bytes(), *extra_cols))
    )
    return df.select(*other_columns(df, output_schema.names), computed)


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``DataFrame.mapInArrow`` with a reduced Arrow batch size."""
    df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df.mapInArrow(transform, schema)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object from this package together with its code. The caller must bound the object's size."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(cloudpickle.dumps(model)))


class _CloudpickleWrapper:
    """Unpickles to the wrapped cloudpickled object. Needed because broadcasts pickle classes by reference."""

    def __init__(self, pickled: bytes):
        self._pickled = pickled

    def __reduce__(self):
        return pickle.loads, (self._pickled,)
