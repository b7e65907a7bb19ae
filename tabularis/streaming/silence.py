"""Alerts for sites that stop sending, raised while the feed runs.

The clock is the latest delivery of the whole feed.  A site is silent once the
clock is more than seven days past its last delivery; it needs no further
delivery of its own to be reported.  Every micro-batch writes its alerts and,
for the next batch, each site's last delivery and whether it was reported.  A
batch that is run again reads the same earlier state and replaces its own
output, so stops and restarts change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabularis.plans.feeds import SILENT_DAYS, delivery_days, longer_than_limit
from tabularis.streaming.common import batch_path, read_batches, run, source_stream, write_batch

ALERTS = "alerts"
SITES = "sites"


def start_silence_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start (or resume) the alerts over deliveries that come in the order of ``received_at``.

    Deliveries without a site only move the clock.
    """
    deliveries = source_stream(spark, source_dir, schema, max_files_per_trigger).select("site_id", "received_at")

    def process(batch: DataFrame, batch_id: int) -> None:
        days = delivery_days(batch).withColumn("reported", F.lit(False))
        if batch_id:
            days = days.unionByName(spark.read.parquet(batch_path(output_dir, SITES, batch_id - 1)))
        judged = silences(days)
        write_batch(judged.where("later IS NULL").select("site_id", "first", "last", (F.col("reported") | F.col("silent")).alias(
            "reported")), output_dir, SITES, batch_id)
        write_batch(judged.where("silent AND NOT reported AND site_id IS NOT NULL").select(
            "site_id", F.col("last").alias("last_received_at")), output_dir, ALERTS, batch_id)

    return run(deliveries.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(process), available_now)


def silences(days: DataFrame) -> DataFrame:
    """Add ``later``, the site's next delivery, and ``silent``, whether more than seven days follow ``last`` without one."""
    order = Window.partitionBy("site_id").orderBy("last")
    clock = F.lit(days.agg(F.max("last")).first()[0]).cast("timestamp_ntz")
    return days.withColumn("later", F.lead("first").over(order)).withColumn(
        "silent", longer_than_limit(F.col("last"), F.coalesce(F.col("later"), clock)))


def silence_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """``site_id, last_received_at, due_at`` of all alerts so far."""
    alerts = read_batches(spark, output_dir, ALERTS, "site_id int, last_received_at timestamp_ntz")
    return alerts.withColumn("due_at", F.col("last_received_at") + F.make_dt_interval(F.lit(SILENT_DAYS)))


# The same alerts in DuckDB SQL over the whole table of pending screenings.
SILENCE_ALERTS_SQL = f"""
WITH gaps AS (
  SELECT site_id, received_at, lead(received_at) OVER (PARTITION BY site_id ORDER BY received_at) AS later,
         (SELECT max(received_at) FROM pending_screenings) AS clock
  FROM pending_screenings WHERE site_id IS NOT NULL
)
SELECT site_id, received_at AS last_received_at, received_at + INTERVAL {SILENT_DAYS} DAY AS due_at
FROM gaps WHERE coalesce(later, clock) > received_at + INTERVAL {SILENT_DAYS} DAY
"""
