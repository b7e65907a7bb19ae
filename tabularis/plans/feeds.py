"""Sites that stopped sending, and months in which their stroke rate shifted."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabularis.operators.changepoints import steady_periods
from tabularis.plans.screening import LABEL, modelling_set
from tabularis.sources.tables import read_table

#: Days without a delivery after which a site counts as silent.
SILENT_DAYS = 7
_DAY = 86_400_000_000


def delivery_days(deliveries: DataFrame) -> DataFrame:
    """``site_id, first, last`` delivery of each site and day.

    A silence longer than a day lies between two days with deliveries, so
    these few rows tell all silences, also of a site with very many deliveries.
    """
    return deliveries.groupBy("site_id", F.to_date("received_at").alias("day")).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last")).drop("day")


def longer_than_limit(since, until):
    """Whether more than ``SILENT_DAYS`` lie between two times."""
    return until > since + F.make_dt_interval(F.lit(SILENT_DAYS))


def site_feed_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of more than seven days in which a site sent no screenings.

    A site that is still silent when the last delivery of any site arrives has
    no ``resumed_at``; its outage lasts until that delivery.
    """
    days = delivery_days(read_table(spark, folder, "screenings", ["site_id", "received_at"]))
    newest = days.agg(F.max("last")).first()[0]
    following = F.lead("first").over(Window.partitionBy("site_id").orderBy("first"))
    until = F.coalesce("resumed_at", F.lit(newest).cast("timestamp_ntz"))
    length = F.unix_micros(until.cast("timestamp")) - F.unix_micros(F.col("silent_from").cast("timestamp"))
    return days.where("site_id IS NOT NULL").select("site_id", F.col("last").alias("silent_from"), following.alias("resumed_at")).where(
        longer_than_limit(F.col("silent_from"), until)).withColumn("days", length / _DAY)


def stroke_rate_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each site's screening months cut into periods of a steady stroke rate.

    See :func:`tabularis.operators.changepoints.steady_periods` for the choice of
    cuts.  Rows are counted per site and month first, so a site's task gets one
    row per calendar month.
    """
    months = modelling_set(spark, folder).where("site_id IS NOT NULL").groupBy(
        "site_id", F.trunc("screened_at", "month").alias("month")).agg(F.count("*").alias("rows"), F.sum(LABEL).alias("strokes"))

    def periods(site: pd.DataFrame) -> pd.DataFrame:
        site = site.sort_values("month")
        found = []
        for first, last in steady_periods(site["rows"].tolist(), site["strokes"].tolist()):
            part = site.iloc[first:last + 1]
            found.append((part["site_id"].iloc[0], part["month"].iloc[0], part["month"].iloc[-1], part["rows"].sum(), part["strokes"].sum()))
        return pd.DataFrame(found, columns=["site_id", "from_month", "to_month", "rows", "strokes"])

    schema = "site_id int, from_month date, to_month date, rows bigint, strokes bigint"
    return months.groupBy("site_id").applyInPandas(periods, schema).withColumn("stroke_rate", F.col("strokes") / F.col("rows"))


# The same outages in DuckDB SQL over the raw table.
SITE_FEED_OUTAGES_SQL = f"""
WITH gaps AS (
  SELECT site_id, received_at AS silent_from, lead(received_at) OVER (PARTITION BY site_id ORDER BY received_at) AS resumed_at,
         (SELECT max(received_at) FROM screenings) AS newest
  FROM screenings WHERE site_id IS NOT NULL
)
SELECT site_id, silent_from, resumed_at, (epoch_us(coalesce(resumed_at, newest)) - epoch_us(silent_from)) / {_DAY}.0 AS days
FROM gaps WHERE coalesce(resumed_at, newest) > silent_from + INTERVAL {SILENT_DAYS} DAY
"""
