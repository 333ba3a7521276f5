"""Deterministic surrogate keys derived only from the natural key.

Any task can compute these keys without a lookup, and they are stable across runs.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    isnull,
    lit,
    md5,
    pmod,
    to_json,
    xxhash64,
)

KeyFunction = Callable[..., Column]

# Separator and modulus of the legacy keys.
LEGACY_SEPARATOR = "\u0001"
LEGACY_MODULUS = 2147483647


def hash_key(*columns: str) -> Column:
    """Return a 64-bit key. Spark's hash skips nulls, so each column's null flag is hashed too."""
    return xxhash64(*[part for name in columns for part in (isnull(name), name)])


def digest_key(*columns: str) -> Column:
    """Return a 128-bit hex key, for billions of keys, where 64-bit hashes start to collide."""
    return md5(to_json(array(*[col(name).cast("string") for name in columns])))


def legacy_key(*columns: str) -> Column:
    """Return the 31-bit key used by older tables. Collisions start at tens of thousands of keys."""
    joined = array_join(array(*columns), LEGACY_SEPARATOR)
    return pmod(F.hash(joined), lit(LEGACY_MODULUS))
