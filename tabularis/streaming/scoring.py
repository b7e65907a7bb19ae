"""Continuous scoring of pending screenings.

The preparation, model and threshold are fixed before the stream starts (a
:class:`PendingScorer`).  Repeated deliveries of a record are dropped with
the record keys kept in the state store, however late they arrive; each
micro-batch is split into scored rows and a quarantine and both are written
for that batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabularis.operators.persist import reused
from tabularis.plans.pending import PendingScorer
from tabularis.streaming.common import read_batches, run, source_stream, write_batch

SCORED = "scored"
QUARANTINE = "quarantine"


def start_scoring_stream(
    spark: SparkSession,
    scorer: PendingScorer,
    source_dir: str,
    schema: StructType,
    output_dir: str,
    checkpoint_dir: str,
    key: str = "record_id",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start (or resume) the scoring stream."""
    pending = source_stream(spark, source_dir, schema, max_files_per_trigger).dropDuplicates([key])

    def process(batch: DataFrame, batch_id: int) -> None:
        # Two tables read the micro-batch; keep it so the source read and the
        # de-duplication against the state store run once per batch.
        with reused(batch) as rows:
            scored, quarantine = scorer.split(rows)
            write_batch(scored, output_dir, SCORED, batch_id)
            write_batch(quarantine, output_dir, QUARANTINE, batch_id)

    writer = pending.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(process)
    return run(writer, available_now)


def scoring_result(spark: SparkSession, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(scored, quarantine)`` written by the stream so far."""
    return read_batches(spark, output_dir, SCORED), read_batches(spark, output_dir, QUARANTINE)
