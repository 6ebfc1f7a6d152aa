"""Bottom-k sketches: a text's k smallest shingle hashes, a uniform sample of its shingles.

All texts use the same hash function, so two sketches can estimate the overlap of their texts, and
merging sketches gives exactly the sketch of the union of their shingles.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    get,
    lit,
    lpad,
    row_number,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from beatwatch.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    segment_indices,
    slice_bounds,
)
from beatwatch.llm.shingles import shingle_sets

_HASH_RANGE = 2.0**63


@dataclass(frozen=True)
class BottomKSketch:
    """Column functions to build, merge and compare sketches of size ``k``.

    A sketch is an ascending ``array<bigint>``. Estimates are exact while the union of the sets has
    fewer than ``k`` shingles; beyond that the error scales as ``1 / sqrt(k)``.
    The column functions evaluate each row independently and return null for a null sketch.
    """

    k: int = 128
    shingle_words: int = 5

    def __post_init__(self):
        if self.k < 2 or self.shingle_words < 1:
            raise ValueError("a sketch needs at least two hashes, and a shingle a word")

    def sketch(self, text: Column | str) -> Column:
        """Compute the sketch of the full text.

        Text shorter than a shingle yields one hash. Null text or text with no words yields none.
        """

        def sketch_batch(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._least(texts[bounds]) for bounds in slice_bounds(texts)]
            )

        return arrow_udf(sketch_batch, "array<bigint>")(text)

    def fingerprint(self, sketch: Column) -> Column:
        """Format a sketch as a string: its size, a colon, and 16 hex digits per hash."""
        hex_hashes = transform(sketch, lambda value: lpad(F.hex(value), 16, "0"))
        return concat(size(sketch).cast("string"), lit(":"), array_join(hex_hashes, ""))

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two sketches into the sketch of the union of their shingles.

        Merging chunks that overlap by ``shingle_words - 1`` words gives the full text's sketch.
        """
        return F.slice(sort_array(array_union(left, right)), 1, self.k)

    def merge_groups(self, df: DataFrame, *keys: str) -> DataFrame:
        """Merge the ``sketch`` column within each group, treating null sketches as empty.

        Each task emits at most ``k`` hashes per group, regardless of group size.
        """
        hashes = df.select(*keys, explode_outer("sketch").alias("sketch")).distinct()
        rank = row_number().over(
            Window.partitionBy(*keys).orderBy(asc_nulls_last("sketch"))
        )
        bottom_k = hashes.withColumn("_place", rank).filter(col("_place") <= self.k)
        return bottom_k.groupBy(*keys).agg(
            sort_array(collect_list("sketch")).alias("sketch")
        )

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity. Returns 1 if both sketches are empty."""
        sample = self.merge(left, right)
        intersection = array_intersect(array_intersect(left, right), sample)
        return when(size(sample) == 0, 1.0).otherwise(size(intersection) / size(sample))

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of ``query``'s shingles in ``reference``; 1 if ``query`` is empty.

        Returns null if ``reference`` is so much larger that no ``query`` hash is in its range.
        """
        kth_hash = get(reference, self.k - 1)
        sample = F.filter(query, lambda value: kth_hash.isNull() | (value <= kth_hash))
        fraction = try_divide(size(array_intersect(query, reference)), size(sample))
        return when(reference.isNotNull() & (size(query) == 0), 1.0).otherwise(fraction)

    def distinct_shingles(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles from the k-th smallest hash."""
        kth_hash = get(sketch, self.k - 1)
        return coalesce(
            (self.k - 1) * _HASH_RANGE / kth_hash, size(sketch).cast("double")
        )

    def _least(self, texts: pa.Array) -> pa.ListArray:
        shingles, offsets = shingle_sets(texts, self.shingle_words)
        sizes = np.minimum(np.diff(offsets), self.k)
        bottom_k = shingles[segment_indices(offsets[:-1], sizes)] >> 1
        return to_list_array(bottom_k.view(np.int64), sizes_to_offsets(sizes))
