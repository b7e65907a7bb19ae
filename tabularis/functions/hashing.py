"""Keyed, repeatable bucketing of rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_bucket(key: Column | str, seed: int = 1, buckets: int = 100) -> Column:
    """A bucket in ``[0, buckets)`` that depends only on the key and the seed.

    The bucket is the first eight hexadecimal digits of the MD5 digest of the
    text ``'<seed>:<key>'``, read as an unsigned integer, modulo ``buckets``.
    Unlike ``randomSplit`` it does not depend on partitioning, row order or
    the run, and with one seed a smaller share is always inside a larger one.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    as_number = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (as_number % F.lit(buckets)).cast("int")
