"""Repeatable train/test split keyed on a row key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabularis.functions.hashing import keyed_bucket


def keyed_split(
    df: DataFrame,
    key: str,
    train_share: int,
    seed: int = 1,
    bucket_col: str = "bucket",
    part_col: str = "part",
) -> DataFrame:
    """Add a hash bucket in 0..99 and ``part``: 'train' below the share.

    A plain projection: no sort, no sample and no shuffle, and the part of a
    row never depends on partitioning or the run.
    """
    return df.withColumn(bucket_col, keyed_bucket(key, seed)).withColumn(
        part_col,
        F.when(F.col(bucket_col) < F.lit(train_share), F.lit("train")).otherwise(
            F.lit("test")
        ),
    )


def split_assignments(
    df: DataFrame, key: str, shares: Sequence[int], seed: int = 1
) -> DataFrame:
    """One row per input row and share: ``key, train_share, bucket, part``."""
    base = df.select(key).withColumn("bucket", keyed_bucket(key, seed))
    share = F.explode(F.array(*[F.lit(int(s)) for s in shares])).alias("train_share")
    return base.select(key, share, "bucket").withColumn(
        "part",
        F.when(F.col("bucket") < F.col("train_share"), F.lit("train")).otherwise(
            F.lit("test")
        ),
    ).select(key, "train_share", "bucket", "part")


def train_part(df: DataFrame, key: str, train_share: int, seed: int = 1) -> DataFrame:
    """Rows of the train part."""
    return df.where(keyed_bucket(key, seed) < F.lit(train_share))


def test_part(df: DataFrame, key: str, train_share: int, seed: int = 1) -> DataFrame:
    """Rows of the test part."""
    return df.where(keyed_bucket(key, seed) >= F.lit(train_share))
