"""Row validation with a reason for each rejection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first check whose condition is not true, else NULL.

    ``checks`` is an ordered list of ``(name, condition)``; a NULL condition
    counts as a failure.
    """
    return F.coalesce(
        *[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in checks],
        F.lit(None).cast("string"),
    )


def with_validity(
    df: DataFrame,
    checks: Sequence[tuple[str, Column]],
    valid_col: str = "valid",
    reason_col: str = "reason",
) -> DataFrame:
    """Add ``reason`` (first failing check) and ``valid`` (no check failed)."""
    return df.withColumn(reason_col, first_failure(checks)).withColumn(
        valid_col, F.col(reason_col).isNull()
    )


def is_flag(c: str) -> Column:
    """True when the column is 0 or 1."""
    return F.col(c).isin(0, 1)


def is_present(c: str) -> Column:
    return F.col(c).isNotNull()


def is_number(c: str) -> Column:
    """True when the column is neither NULL nor NaN."""
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))
