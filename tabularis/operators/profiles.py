"""Common combinations of column values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabularis.operators.persist import written


def frequent_profiles(rows: DataFrame, columns: Sequence[str], percent: int, measures: dict[str, Column]) -> DataFrame:
    """Every combination of values of some ``columns`` that at least ``percent`` of the rows hold.

    Columns that a combination leaves open are NULL; rows must hold no NULL in
    ``columns``.  ``rows`` counts the matching rows and ``measures`` names further
    sums over them.  Rows are counted per full combination first.  A value that
    is rare by itself is part of no common combination, so rare values are
    merged (at most 100 / ``percent`` values of a column are left) before the
    combinations with open columns are counted.
    """
    counted = written(rows.groupBy(*columns).agg(F.count("*").alias("rows"), *[F.sum(m).alias(n) for n, m in measures.items()]),
                      "profile-counts")
    total = counted.agg(F.sum("rows")).first()[0] or 0
    common = F.col("rows") * 100 >= percent * total
    kept = []
    for c in columns:
        values = [r[0] for r in counted.groupBy(c).agg(F.sum("rows").alias("rows")).where(common).select(c).collect()]
        kept.append(F.when(F.col(c).isin(values), F.col(c)).alias(c))
    sums = ["rows", *measures]
    merged = counted.select(*kept, *sums).groupBy(*columns).agg(*[F.sum(s).alias(s) for s in sums])
    # One bit per open column, the last column lowest.
    found = merged.cube(*columns).agg(F.grouping_id().alias("_open"), *[F.sum(s).alias(s) for s in sums]).where(
        common & (F.col("_open") < 2 ** len(columns) - 1))
    for i, c in enumerate(reversed(columns)):  # what is neither open nor set stands for rare values
        found = found.where(F.col(c).isNotNull() | (F.col("_open").bitwiseAND(F.lit(1 << i)) != 0))
    return found.select(*columns, *sums)
