"""Arrow batch utilities for processing text with NumPy in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Target slice size, in text bytes or list elements. A single larger value is never split.
SLICE_SIZE = 2**20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a batch size suited to rows containing full documents.

    By default Spark sends 64 MiB batches and keeps several copies off-heap. A smaller limit is set
    unless the session already configures one. It is not restored, because the plan runs lazily.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_partition, schema)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of integers or booleans. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return sums


def segment_indices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices ``start, start + 1, ...`` of all segments."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binary_array(
    data: np.ndarray | bytes, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow binary array from a byte buffer and offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def pack_token_ids(token_ids: pa.ListArray) -> pa.BinaryArray:
    """Pack each list of token ids into a binary value of little-endian unsigned 32-bit integers."""
    byte_offsets = 4 * sizes_to_offsets(token_ids.value_lengths().to_numpy())
    return to_binary_array(
        token_ids.flatten().to_numpy().astype("<u4"), byte_offsets
    ).cast(pa.binary())


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if len(values) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_bounds(values: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Return consecutive slices of a string, binary or list array, each of about ``slice_size``."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    # Add a fixed per-row overhead, since even short rows use working memory.
    cumulative_sizes = np.cumsum(
        length_func(values).fill_null(0).to_numpy() + 64, dtype=np.int64
    )
    boundaries = np.flatnonzero(np.diff(cumulative_sizes // slice_size, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*boundaries.tolist(), len(values)])
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str | int, slice_size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices in which the size of ``column`` is bounded."""
    for batch in batches:
        for bounds in slice_bounds(batch.column(column), slice_size):
            yield batch[bounds]


def with_arrow_columns(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    added_ddl: str,
    keep_column: bool = True,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns declared in ``added_ddl``, computed by applying ``func`` to ``column``."""
    added_schema = StructType.fromDDL(added_ddl)
    passthrough_schema = df.drop(
        *added_schema.names, *([] if keep_column else [column])
    ).schema
    output_names = [*passthrough_schema.names, *added_schema.names]
    # Use positional aliases so that column names cannot collide or need quoting.
    aliases = [f"c{index}" for index in range(len(df.columns) + 1)]
    passthrough_aliases = [
        alias
        for alias, name in zip(aliases, df.columns)
        if name in passthrough_schema.names
    ]
    input_df = (
        df.select("*", column).toDF(*aliases).select(*passthrough_aliases, aliases[-1])
    )
    source_index = len(passthrough_schema)

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, source_index, slice_size):
            yield pa.record_batch(
                [*batch.columns[:source_index], *func(batch.column(source_index))],
                output_names,
            )

    return map_batches(
        input_df, append_columns, StructType([*passthrough_schema, *added_schema])
    )


def sum_over_slices(
    df: DataFrame,
    column: str,
    func: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``func`` over all slices of ``df``. ``func`` must return arrays of the given ``shape``.

    Each task computes a partial sum and a shuffle combines them, so only one array is collected.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape)
        for batch in slice_batches(batches, column):
            partial_sum += func(batch)
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": partial_sum.ravel()[nonzero_indices]}
        )

    partial_sums = map_batches(df, sum_partition, "cell bigint, value double")
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.ravel()[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[str], T], config: str
) -> Callable[[], T]:
    """Return a getter for ``factory(config)``, built once per Python worker and reused by tasks."""
    broadcast = spark.sparkContext.broadcast({"recipe": config})

    def get_or_create():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["recipe"])
        return cache["built"]

    return get_or_create
