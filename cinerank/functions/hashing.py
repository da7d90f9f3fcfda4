"""Hash-derived columns: split buckets, stand-in factors and sample keys.

All of them are plain JVM expressions over ``md5``, so they are computed
inside whole-stage code generation and depend only on the row's own values,
never on partitioning or order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_NAMES = ("train", "validation", "test")


def md5_prefix_number(text: Column, n_hex: int) -> Column:
    """The first ``n_hex`` hex digits of the lowercase md5 of ``text`` as a number."""
    return F.conv(F.substring(F.md5(text), 1, n_hex), 16, 10).cast("bigint")


def split_bucket(user_id: Column, item_id: Column, seed: int = 0) -> Column:
    """Bucket 0-9 of a (user, item) pair: md5 of '<seed>:<user>:<item>', first 8 hex digits, mod 10."""
    key = F.concat_ws(":", F.lit(str(seed)), user_id.cast("string"), item_id.cast("string"))
    return md5_prefix_number(key, 8) % 10


def split_name(bucket: Column) -> Column:
    """Buckets 0-5 train, 6-7 validation, 8-9 test (a 60/20/20 split)."""
    return (F.when(bucket < 6, F.lit("train"))
            .when(bucket < 8, F.lit("validation"))
            .otherwise(F.lit("test")))


def stand_in_factor(kind: str, id_col: Column, j: int) -> Column:
    """Component ``j`` of a stand-in factor: md5 of '<kind>:<id>:<j>', first 2 hex digits, / 128."""
    key = F.concat_ws(":", F.lit(kind), id_col.cast("string"), F.lit(str(j)))
    return md5_prefix_number(key, 2).cast("double") / F.lit(128.0)


def stand_in_features(kind: str, id_col: Column, rank: int = 4) -> Column:
    """Stand-in factor vector of length ``rank``; values are multiples of 1/128.

    Dot products of such vectors are exact in double precision, which makes
    scoring results reproducible to the last bit in any engine.
    """
    return F.array(*[stand_in_factor(kind, id_col, j) for j in range(rank)])


def sample_key(row_id: Column) -> Column:
    """Pseudo-random but reproducible order key: md5 of '<row_id>', first 8 hex digits."""
    return md5_prefix_number(row_id.cast("string"), 8)
