"""Helpers shared by the model wrappers: linear scores as plain expressions
and small result tables built from model-sized values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def linear_score(slots: Sequence[str], weights: Sequence[float], intercept: float) -> Column:
    """``intercept + sum(w_j * slot_j)`` as a Catalyst expression.

    Scoring this way needs no vector column and no model object on the
    executors: the coefficients are literals inside generated code, and rows
    with equal slots get bit-for-bit equal scores.
    """
    expr = F.lit(float(intercept))
    for s, w in zip(slots, weights):
        expr = expr + F.lit(float(w)) * F.col(s).cast("double")
    return expr


def sigmoid(margin: Column) -> Column:
    """The logistic function of a margin."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def small_table(spark: SparkSession, rows: Sequence[tuple], schema: StructType | str) -> DataFrame:
    """A table of model-sized values (coefficients, traces, centres).

    Kept in one partition, so writing it makes one file, not one per core.
    """
    return spark.createDataFrame(list(rows), schema).coalesce(1)


def terms(slots: Sequence[str]) -> list[str]:
    """Term names of a linear model: the slots, then 'intercept'."""
    return [*slots, "intercept"]
