"""Run vectorized Python functions on Spark's Arrow batches in bounded chunks."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillflow.llm.segments import iter_chunks

# Intermediate arrays take a dozen or so bytes per byte of text, so limit how much text a task processes at once.
CHUNK_BYTES = 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"

Columns = Mapping[str, np.ndarray | pa.Array | list]


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit.

    Each batch is copied several times during transfer to Python, always off-heap. At Spark's default batch size, this
    adds up to hundreds of megabytes per core.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of about `chunk_bytes` bytes. A longer text gets its own slice and is never split."""
    return iter_chunks(pc.binary_length(texts).to_numpy(), chunk_bytes)


def compute_text_metrics(
    metrics_fn: Callable[[pa.Array], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `metrics_fn` to arrays of untruncated `text` values and return its output columns as a struct."""
    limit_arrow_batch_size(SparkSession.active())
    struct_type = to_arrow_type(DataType.fromDDL(schema))

    def to_struct_array(columns: Columns) -> pa.Array:
        arrays = [pa.array(columns[field.name], field.type) for field in struct_type]
        return pa.StructArray.from_arrays(arrays, fields=list(struct_type))

    def measure_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_struct_array(metrics_fn(texts[chunk]))
                for chunk in iter_text_chunks(texts, chunk_bytes)
            ]
        )

    # Marked nondeterministic only to stop Spark from inlining the UDF into a later filter and evaluating it twice.
    return F.arrow_udf(measure_batch, schema).asNondeterministic()(sanitize_text())


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns of the same name."""
    field_names = df.select(struct).schema[0].dataType.names
    temp_col = field_names[0]
    return (
        df.drop(*field_names)
        .withColumn(temp_col, struct)
        .withColumns({name: F.col(temp_col)[name] for name in field_names})
    )


def group_bounds(keys: pa.Array) -> np.ndarray:
    """Return the boundary offsets of each run of consecutive equal keys."""
    change_indices = np.flatnonzero(np.asarray(pc.not_equal(keys[1:], keys[:-1])))
    return np.concatenate([[0], change_indices + 1, [len(keys)]])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that no group spans batches. The caller must keep groups small.

    Unlike `applyInArrow`, this allows thousands of small groups to be processed in one call.
    """
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = group_bounds(batch[key])[-2]
        if last_group_start or (buffered and buffered[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)
