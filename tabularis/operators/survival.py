"""Survival estimates from times that end with an event or with the last look."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def event_free_share(times: DataFrame, time: str, event: str) -> DataFrame:
    """Product-limit estimate: ``time, at_risk, events, event_free`` for each time with an event.

    ``time`` is a whole number of periods and ``event`` tells whether the event
    ended the observation or only the looking did.  Whoever was last seen at a
    time still counts as at risk then.  Rows are counted per time before
    anything is put in order, so the windows hold one row per distinct time.
    """
    counts = times.groupBy(time).agg(F.count("*").alias("ended"), F.count_if(event).alias("events"))
    at_risk = F.sum("ended").over(Window.orderBy(F.desc(time)))
    share = F.product(1 - F.col("events") / F.col("at_risk")).over(Window.orderBy(time))
    return counts.withColumn("at_risk", at_risk).where("events > 0").select(
        time, "at_risk", "events", share.alias("event_free"))
