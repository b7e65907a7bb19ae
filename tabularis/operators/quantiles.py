"""Exact quantiles of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_quantiles(rows: DataFrame, groups: Sequence[str], value: str, quantiles: dict[str, float], width: int) -> DataFrame:
    """``groups``, ``n`` and one interpolated quantile of the integer column ``value`` for each name.

    With ``n`` values in ascending order, quantile q lies at position
    q * (n - 1), counted from 0.  Values are first counted in bins of ``width``;
    the counts tell which bins hold the positions that are needed, and only the
    distinct values of those bins are ranked.  So no task sorts a whole group.
    NULLs in ``groups`` form groups of their own.
    """
    counted = rows.groupBy(*groups, value).agg(F.count("*").alias("_times"))
    binned = counted.withColumn("_bin", F.floor(F.col(value) / width))
    of_group = Window.partitionBy(*groups)
    before = F.coalesce(F.sum("_times").over(of_group.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bins = binned.groupBy(*groups, "_bin").agg(F.sum("_times").alias("_times")).select(
        *groups, "_bin", before.alias("_before"), F.col("_times").alias("_held"), F.sum("_times").over(of_group).alias("n"))
    places = [F.lit(float(q)) * (F.col("n") - 1) for q in quantiles.values()]
    ranks = F.array_distinct(F.flatten(F.array(*[F.array(F.floor(p), F.ceil(p)) for p in places])))
    wanted = bins.withColumn("_ranks", F.filter(
        ranks, lambda r: (r >= F.col("_before")) & (r < F.col("_before") + F.col("_held")))).where(F.size("_ranks") > 0)
    wanted = wanted.select(*[F.col(g).alias(f"_{g}") for g in groups], F.col("_bin").alias("_in"), "_before", "_ranks", "n")
    same = F.col("_bin") == F.col("_in")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"_{g}"))
    up_to = F.sum("_times").over(Window.partitionBy(*groups, "_bin").orderBy(value)) + F.col("_before")
    found = binned.join(wanted, same).withColumn("_end", up_to).select(
        *groups, "n", value, F.explode(F.filter("_ranks", lambda r: (r < F.col("_end")) & (
            r >= F.col("_end") - F.col("_times")))).alias("_rank"))
    at = found.groupBy(*groups, "n").agg(F.map_from_entries(F.collect_list(F.struct("_rank", value))).alias("_at"))
    out = []
    for name, place in zip(quantiles, places):
        low, high, part = F.col("_at")[F.floor(place)], F.col("_at")[F.ceil(place)], place - F.floor(place)
        out.append((low * (1 - part) + high * part).alias(name))
    return at.select(*groups, "n", *out)
