"""Current screening versions maintained from the delivery stream.

Each micro-batch writes the latest delivery of every record in it and the
distinct ``(record_id, received_at)`` pairs, so a batch costs what its own
deliveries cost, however many came before, and the stream holds no state.  Every
few batches the latest deliveries are merged into a new snapshot.  The current
table is the delivery with the greatest ``received_at`` of each record, with the
number of its distinct delivery times, so an older or repeated delivery never
replaces a newer version, however late it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabularis.operators.versions import latest_rows, with_version_counts
from tabularis.streaming.common import batch_path, read_batches, run, source_stream, write_batch

CHANGES = "changes"
DELIVERIES = "deliveries"
SNAPSHOT = "current"
#: Batches between two snapshots; one table keeps one value.
SNAPSHOT_EVERY = 10


def start_version_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    output_dir: str,
    checkpoint_dir: str,
    key: str = "record_id",
    order: str = "received_at",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    snapshot_every: int = SNAPSHOT_EVERY,
):
    """Start (or resume) the stream that upserts deliveries per ``key``."""
    deliveries = source_stream(spark, source_dir, schema, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        # The snapshot holds all earlier batches and comes first, so whoever sees this batch's changes finds it.
        if batch_id and batch_id % snapshot_every == 0:
            write_batch(_merged(spark, output_dir, key, order, batch_id - snapshot_every, batch_id), output_dir, SNAPSHOT, batch_id)
        write_batch(batch.select(key, order).distinct(), output_dir, DELIVERIES, batch_id)
        write_batch(latest_rows(batch, key, order), output_dir, CHANGES, batch_id)

    return run(deliveries.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write), available_now)


def _merged(spark: SparkSession, output_dir: str, key: str, order: str, first: int, before: int | None) -> DataFrame:
    """The snapshot of batch ``first`` with the changes from that batch on, up to ``before``."""
    path = f"{output_dir.rstrip('/')}/{CHANGES}"
    changes = spark.read.parquet(path).where(F.col("batch_id") >= first)
    if before is not None:
        changes = changes.where(F.col("batch_id") < before)
    rows = changes.drop("batch_id")
    if first:
        rows = rows.unionByName(spark.read.parquet(batch_path(output_dir, SNAPSHOT, first)))
    # Each batch and the snapshot hold a key once, so sorting them before the shuffle would drop next to nothing.
    return latest_rows(rows.repartition(key), key, order)


def current_versions(spark: SparkSession, output_dir: str, key: str = "record_id", order: str = "received_at",
                     snapshot_every: int = SNAPSHOT_EVERY) -> DataFrame:
    """The current table: the last snapshot and the changes since, with ``versions``."""
    last = spark.read.parquet(f"{output_dir.rstrip('/')}/{CHANGES}").agg(F.max("batch_id")).first()[0] or 0
    seen = read_batches(spark, output_dir, DELIVERIES, before=last + 1).select(key, order).distinct()
    current = _merged(spark, output_dir, key, order, last - last % snapshot_every, None)
    return with_version_counts(current, seen, key)
