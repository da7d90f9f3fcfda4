"""A Bloom filter over row keys, to keep rows that no join can match out of a shuffle.

The filter has a fixed size, whatever it holds: it always passes the keys put into it,
and others by chance, so a join still has to follow. With more keys it passes more.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 25  # 2^25 bits take 4 MB


class KeyFilter:
    """Made from a DataFrame of 64-bit keys; :meth:`passes` is a column expression."""

    def __init__(self, keys: DataFrame, key: Column):
        first, second = (F.shiftrightunsigned(key, 64 - BITS), key.bitwiseAND((1 << BITS) - 1))
        places = keys.select(F.explode(F.array(first, second)).alias("place"))
        words = places.groupBy(F.shiftright("place", 6).alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits"))
        found = words.toArrow()  # at most one row for every 64 bits
        self.words = np.zeros(1 << (BITS - 6), np.uint64)
        self.words[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)

    def passes(self, key: Column) -> Column:
        """Whether a key may be among those of the filter."""
        words = self.words

        @F.pandas_udf("boolean")
        def look_up(keys: pd.Series) -> pd.Series:
            keys = keys.to_numpy().view(np.uint64)
            found = np.ones(len(keys), bool)
            for place in (keys >> np.uint64(64 - BITS), keys & np.uint64((1 << BITS) - 1)):
                found &= (words[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1
            return pd.Series(found)

        return look_up(key)
