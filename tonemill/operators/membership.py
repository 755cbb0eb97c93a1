"""A Bloom filter for testing word membership in a large table, using two bytes per word."""

import math
from collections.abc import Sequence
from functools import reduce
from hashlib import md5
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonemill.arrays import to_numpy

_BYTES_PER_WORD = 2
# Each word sets up to six bits in one 64-bit cell. The bit indices are read from the digest suffix at these offsets.
_BIT_FIELDS = range(0, 36, 6)


class WordFilter(NamedTuple):
    """A blocked Bloom filter (Putze, Sanders and Singler, 2007). Uses MD5 so that JVM and Python hashes match.

    There are no false negatives. The false positive rate is about 1 in 200, or higher if the filter's size is capped.
    """

    cells: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, size: int, max_bytes: int) -> "WordFilter":
        """Build a filter on ``word``, sized for ``size`` rows. Spark sets the bits; only the cells are collected."""
        n_cells = max(min(math.ceil(size * _BYTES_PER_WORD / 8), max_bytes // 8), 1)
        digest = F.md5("word")
        cell_index = _number(F.substring(digest, 1, 15)) % n_cells
        bit_fields = _number(F.substring(digest, -9, 9))
        one = F.lit(1).cast("bigint")
        bits = (
            F.call_function(
                "shiftleft", one, (F.shiftright(bit_fields, offset) % 64).cast("int")
            )
            for offset in _BIT_FIELDS
        )
        mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
        indices, values = (
            df.filter(F.isnotnull("word"))
            .groupBy(cell_index)
            .agg(F.bit_or(mask))
            .toArrow()
            .columns
        )
        cells = np.zeros(n_cells, np.uint64)
        cells[to_numpy(indices)] = to_numpy(values).view(np.uint64)
        return cls(cells)

    def passes(self, words: Sequence[str]) -> np.ndarray:
        """Return a mask of the words that may be in the table."""
        hash_high, hash_low = (
            np.frombuffer(
                b"".join(md5(word.encode()).digest() for word in words), ">u8"
            )
            .reshape(-1, 2)
            .T
        )
        masks = reduce(
            np.bitwise_or,
            (np.uint64(1) << (hash_low >> offset) % 64 for offset in _BIT_FIELDS),
        )
        return self.cells[(hash_high >> 4) % len(self.cells)] & masks == masks

    def applied_to(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``word`` passes the filter, without a shuffle."""

        @F.arrow_udf("boolean")
        def passes(words: pa.Array) -> pa.Array:
            return pa.array(self.passes(words.fill_null("").to_pylist()))

        return df.filter(passes("word"))


def _number(hex_digits: Column) -> Column:
    return F.conv(hex_digits, 16, 10).cast("bigint")
