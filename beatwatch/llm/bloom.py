"""A blocked Bloom filter implemented entirely with SQL expressions.

Each key maps to one 512-bit block (a cache line) and sets one bit in each of its eight words.
The filter is a table with one row per block, built with an aggregation and probed with a join.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    getbit,
    lit,
    pmod,
    shiftright,
)

from beatwatch.scratch import materialize

_BLOCK_BYTES = 64
_WORD_COLUMNS = [f"bloom_word_{index}" for index in range(8)]


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A probabilistic set of 64-bit hashes, with false positives but no false negatives."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, rows: DataFrame, key: str, bits_per_key: int = 16, max_bytes: int = 2**25
    ) -> Self:
        """Build a filter from a hash column. 16 bits per key gives a 0.1% false positive rate.

        The size is capped at ``max_bytes`` so the filter can be broadcast. Beyond the cap, more
        keys only increase the false positive rate.
        """
        required_blocks = math.ceil(rows.count() * bits_per_key / 8 / _BLOCK_BYTES)
        n_blocks = max(1, min(required_blocks, max_bytes // _BLOCK_BYTES))
        one = lit(1).cast("bigint")
        words = [
            bit_or(call_function("shiftleft", one, _bit_index(key, index))).alias(word)
            for index, word in enumerate(_WORD_COLUMNS)
        ]
        blocks = rows.groupBy(_block_index(key, n_blocks).alias("bloom_block")).agg(
            *words
        )
        return cls(materialize(blocks), n_blocks)

    def probe(self, rows: DataFrame, key: str) -> DataFrame:
        """Add a ``possible_hit`` column, which is false only if the hash is not in the set."""
        bit_checks = [
            getbit(word, _bit_index(key, index)) == 1
            for index, word in enumerate(_WORD_COLUMNS)
        ]
        return (
            rows.withColumn("bloom_block", _block_index(key, self.n_blocks))
            .join(broadcast(self.blocks), "bloom_block", "left")
            .withColumn("possible_hit", coalesce(reduce(and_, bit_checks), lit(False)))
            .drop("bloom_block", *_WORD_COLUMNS)
        )


def _block_index(key: str, n_blocks: int) -> Column:
    return pmod(F.hash(key), lit(n_blocks))


def _bit_index(key: str, word_index: int) -> Column:
    return shiftright(key, 6 * word_index).bitwiseAND(63).cast("int")
