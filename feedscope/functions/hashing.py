"""Stable hash buckets for experiment units.

A user's bucket is XXH64 with seed 0 of the user id's 8 little-endian bytes,
read as an unsigned 64-bit number, modulo the bucket count.

Spark's ``xxhash64`` hashes its arguments in turn, each result seeding the
next, starting from seed 42.  The first argument below is a constant whose
hash under seed 42 is 0, so the id is hashed with seed 0.  The signed result
is reduced modulo ``n`` and corrected by 2^64 mod ``n`` when negative, all in
``long`` arithmetic inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A long whose Spark xxhash64 (seed 42) is 0, turning the next hash into seed 0.
SEED_ZERO_PREFIX = -365884300664092260


def xxh64_seed0(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.xxhash64(F.lit(SEED_ZERO_PREFIX), c.cast("long"))


def unsigned_mod(h: Column, n: int) -> Column:
    """``h`` read as unsigned 64-bit, modulo ``n``."""
    wrap = (1 << 64) % n
    return F.pmod(F.pmod(h, F.lit(n)) + F.when(h < 0, F.lit(wrap)).otherwise(F.lit(0)), F.lit(n))


def hash_bucket(col: str | Column, num_buckets: int) -> Column:
    """Bucket 0..num_buckets-1 of an id: XXH64 seed 0, unsigned, modulo ``num_buckets``."""
    return unsigned_mod(xxh64_seed0(col), num_buckets).cast("int")
