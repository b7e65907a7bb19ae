"""Current versions of keyed records delivered more than once.

A record may be delivered several times: exact repeats of one delivery, and
resubmissions with a later delivery time that replace the earlier version.
The current table is an upsert keyed on the record key in which a later
delivery time wins.  Because it is built from set functions (the row with the
greatest delivery time, and the number of distinct delivery times), applying
the deliveries in any order, in any batches or more than once gives the same
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabularis.operators.persist import SideOutputs


def upsert_versions(deliveries: DataFrame, key: str, order: str, out: SideOutputs, before: str | None = None) -> DataFrame:
    """Merge ``deliveries`` into a table of current versions and return it.

    One row per ``key``: the delivery with the greatest ``order``, all its
    columns unchanged, and ``versions``, the number of distinct ``order``
    values.  ``before`` is the folder that an earlier call wrote; its tables are
    read and never changed, so readers switch to the new folder when it is done.
    Writes ``current``, and ``deliveries`` with the (key, order) pairs seen, by
    which repeated deliveries are known again.

    The latest rows and the version counts meet in a merge join that reuses the
    partitioning both have; neither side is broadcast, since both grow with the
    number of keys.
    """
    rows, pairs = deliveries, deliveries.select(key, order)
    if before:
        read = deliveries.sparkSession.read
        rows = rows.unionByName(read.parquet(f"{before}/current").select(*rows.columns))
        pairs = pairs.unionByName(read.parquet(f"{before}/deliveries"))
    seen = out.write(pairs.distinct(), "deliveries")
    current = with_version_counts(latest_rows(rows, key, order), seen, key)
    return out.write(current.select(*deliveries.columns, "versions"), "current")


def with_version_counts(latest: DataFrame, seen: DataFrame, key: str) -> DataFrame:
    """Add ``versions``, how many of the distinct deliveries ``seen`` each ``key`` has."""
    counts = seen.groupBy(key).agg(F.count("*").cast("int").alias("versions"))
    return latest.join(counts.hint("merge"), key).select(*latest.columns, "versions")


def latest_rows(deliveries: DataFrame, key: str, order: str) -> DataFrame:
    """The delivery with the greatest ``order`` of each ``key``, without a count of its versions.

    The first row under a window, which Spark runs as a group limit on both
    sides of the shuffle, so each map task sends at most one row per key and a
    key with many copies never lands whole in one task.
    """
    newest_first = Window.partitionBy(key).orderBy(F.col(order).desc())
    return deliveries.withColumn("_rank", F.row_number().over(newest_first)).where(F.col("_rank") == 1).drop("_rank")


def one_per_key(rows: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` when rows equal in ``key`` are copies.

    The first row per key under a window, which Spark runs as a group limit
    on both sides of the shuffle, so a key with many copies collapses on the
    map side before it is shuffled.  Keeps the column order.
    """
    per_key = Window.partitionBy(key).orderBy(F.col(key))
    return rows.withColumn("_rank", F.row_number().over(per_key)).where(F.col("_rank") == 1).drop("_rank")
