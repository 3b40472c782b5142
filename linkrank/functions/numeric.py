"""Deterministic random numbers and histogram buckets.

Random values are hashes of a key. Unlike ``rand()`` they do not depend on partitioning or row
order, so a retried task produces the same values as the failed attempt.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)


def portable_uniform(key: Column | str, seed: int) -> Column:
    """Return a uniform value in [0, 1) from 52 bits of md5("seed:key").

    The result is reproducible in any SQL engine.
    """
    digest = md5(concat_ws(":", lit(seed), key))
    return conv(substring(digest, 1, 13), 16, 10).cast("long") / float(2**52)


def fast_uniform(*keys: Column | str, seed: int) -> Column:
    """Return a uniform value in [0, 1) using xxhash64, which is cheap enough to run per edge."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 12) / float(2**52)


def bucket_lower_bound(score: Column, width: float) -> Column:
    """Return the lower bound of a score's bucket, using the floating-point remainder.

    This differs from ``floor(score / width) * width``: at width 0.001, 0.15 falls in bucket 0.149.
    """
    return score - score % width
