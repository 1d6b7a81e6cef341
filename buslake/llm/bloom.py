"""A blocked Bloom filter of fixed size, built by Spark and probed with numpy.

Every key sets one bit in each of the eight words of one 512-bit block, so a
probe touches a single cache line. The table always takes 4 MB, whatever the
number of keys: more keys only let more non-members pass, and an exact join
has to follow anyway.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = 1 << 16


def build(keys: DataFrame, column: str) -> np.ndarray:
    """The filter of all non-null 64-bit hashes in ``column``, as a (blocks, 8) array.

    Blocks are combined with a bitwise or before and after the shuffle; at
    most ``BLOCKS`` rows reach the driver.
    """
    h = F.col(column)
    bits = [F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(`{column}`, {6 * i}) & 63 as int))")).alias(f"w{i}")
            for i in range(8)]
    rows = (keys.filter(h.isNotNull()).groupBy(F.shiftrightunsigned(h, 48).alias("block"))
            .agg(*bits).toArrow())
    table = np.zeros((BLOCKS, 8), dtype=np.uint64)
    if rows.num_rows:
        at = rows.column("block").to_numpy()
        for i in range(8):
            table[at, i] = rows.column(f"w{i}").to_numpy().view(np.uint64)
    return table


def might_contain(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True where a key may have been added; False is certain."""
    h = hashes.view(np.uint64)
    block = table[(h >> np.uint64(48)).astype(np.int64)]
    found = np.ones(len(h), dtype=bool)
    for i in range(8):
        found &= (block[:, i] >> ((h >> np.uint64(6 * i)) & np.uint64(63))) & np.uint64(1) == 1
    return found
