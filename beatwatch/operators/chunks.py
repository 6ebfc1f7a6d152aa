"""Helpers for processing partitions with NumPy in bounded-size chunks."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

ChunkFunction = Callable[[pa.Table], pa.Table]

CHUNK_ROWS = 20_000


def map_chunks(
    df: DataFrame,
    func: ChunkFunction,
    schema: StructType | str,
    chunk_rows: int = CHUNK_ROWS,
    whole: str | None = None,
) -> DataFrame:
    """Apply ``func`` to each partition in chunks, flushing once ``chunk_rows`` rows are buffered.

    ``whole`` names a numeric column by which partitions are already sorted. Rows with the same
    value in that column are never split across chunks.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            buffer = table if buffer is None else pa.concat_tables([buffer, table])
            if len(buffer) < chunk_rows:
                continue
            split_index = (
                np.searchsorted(buffer[whole], buffer[whole][-1].as_py())
                if whole
                else len(buffer)
            )
            if split_index:
                yield from func(buffer[:split_index]).to_batches()
                buffer = buffer[split_index:]
        if buffer:
            yield from func(buffer).to_batches()

    return df.mapInArrow(
        process_partition, schema if isinstance(schema, str) else schema.toNullable()
    )


def map_groups(
    df: DataFrame,
    group_col: str,
    func: ChunkFunction,
    schema: StructType | str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` like ``groupBy(group_col).applyInArrow``, batching small groups per call.

    The caller must partition ``df`` by the numeric column ``group_col`` and bound the group size.
    ``func`` receives rows sorted by ``group_col`` and then by ``order``.
    """
    return map_chunks(
        df.sortWithinPartitions(group_col, *order), func, schema, whole=group_col
    )
