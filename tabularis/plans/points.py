"""Prepared screening points shared by the model jobs."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabularis.functions.casts import text_to_int, truncate_to_int
from tabularis.operators.features import (
    CATEGORY, PASS, FeatureSpec, FittedFeatures, Slot, assemble, category_codes, with_vector,
)
from tabularis.operators.persist import enough_partitions, in_small_parts, reused, written
from tabularis.plans.screening import (
    CATEGORY_COLUMNS, KEY, LABEL, MODEL_COLUMNS, SCREENING_SPEC, SLOTS, with_screening_reason,
)
from tabularis.sources.tables import read_table

#: How many rows an equal point stands for.
WEIGHT = "weight"
#: Flags and label, which have two values each.
FLAG_COLUMNS = ["hypertension", "heart_disease", LABEL]


def equal_points(rows: DataFrame, *by: str) -> DataFrame:
    """One point for all ``rows`` with equal slots, label and ``by``, with their number as ``weight``.

    Slots are whole numbers of narrow ranges, so points grow far slower than
    rows, and a fit in many rounds reads each of them once a round.
    """
    return _with_features(_counted(rows, *by))


def _counted(rows: DataFrame, *by: str) -> DataFrame:
    columns = [*SLOTS, LABEL, *by]
    return rows.groupBy(*columns).agg(F.count("*").alias(WEIGHT)).sortWithinPartitions(*columns)


def _with_features(prepared: DataFrame) -> DataFrame:
    return with_vector(prepared.select("*", assemble(prepared, SLOTS)))


def _current_rows(deliveries: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The modelling set with its numbers and one number for its categories, flags and label, ``profile``.

    Slots are read off each delivery before the versions are merged.  Only few
    columns of fixed width are left then, so the merge hashes instead of sorting
    and sends a fraction of the bytes.  Equal numbers mean equal profiles: they
    are 64-bit hashes of few combinations.
    """
    values = {"profile": F.when(F.col("reason").isNull(), _profile()), "bmi": text_to_int("bmi"),
              "glucose": truncate_to_int("avg_glucose_level"), **{c: F.col(c) for c in keep}}
    judged = with_screening_reason(deliveries).select(KEY, "received_at", *[v.alias(c) for c, v in values.items()])
    merged = judged.groupBy(KEY).agg(*[F.max_by(c, "received_at").alias(c) for c in values])
    return merged.where(F.col("profile").isNotNull())


def _profile() -> Column:
    return F.xxhash64(*CATEGORY_COLUMNS, *FLAG_COLUMNS)


def _fit(rows: DataFrame, combinations: DataFrame) -> tuple[FittedFeatures, DataFrame]:
    """What :func:`fit_features` learns from the modelling set, and the codes and flags of each number in ``profile``."""
    totals = rows.groupBy("profile").agg(
        F.count("*").alias(WEIGHT), F.sum("bmi").alias("bmi"), F.count("bmi").alias("measured"))
    found = written(combinations.join(totals, "profile"), "profiles")
    codes = written(category_codes(found, CATEGORY_COLUMNS, WEIGHT), "category-codes")
    total, measured = found.agg(F.sum(F.col("bmi").cast("double")), F.sum("measured")).first()
    if not measured:
        raise ValueError("cannot impute bmi_imputed: no value of bmi is a number")
    fitted = FittedFeatures(SCREENING_SPEC, codes, {"bmi_imputed": int(total / measured)})
    coded, by_slot = found, {}
    for slot in SCREENING_SPEC.of_kind(CATEGORY):
        coded, by_slot[slot.name] = fitted.code_of(coded, slot)
    return fitted, written(coded.select("profile", *FLAG_COLUMNS, *[c.alias(name) for name, c in by_slot.items()]), "coded-profiles")


def _prepared(rows: DataFrame, fitted: FittedFeatures, coded: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``record_id``, the slots, ``stroke`` and ``keep`` of the rows, as :meth:`FittedFeatures.transform` gives them."""
    numbers = {"bmi_imputed": F.coalesce("bmi", F.lit(fitted.fills["bmi_imputed"])), "avg_glucose_level": F.col("glucose")}
    ready = rows.join(coded, "profile", "left").withColumns(numbers)
    spec = FeatureSpec(KEY, tuple(Slot(s, s, PASS) for s in SLOTS), LABEL)
    return FittedFeatures(spec, None).transform(ready, keep=keep)


@dataclass
class Points:
    """Prepared rows with the slot array and its ML vector, kept for reuse."""

    fitted: FittedFeatures | None  # None when the rows were prepared earlier
    table: DataFrame  # record_id, slots, stroke, columns kept, features (array), features_vec
    distinct: DataFrame  # slots, stroke, features and features_vec: equal points once with their weight


@contextmanager
def modelling_points(spark: SparkSession, folder: str, features: str | None = None, keep_rows: bool = True,
                     keep: Sequence[str] = ()):
    """Prepare the modelling set once and keep it while fits read it.

    The current rows are written to the session's shared folder, so the scan and
    the version merge run once, also for results that are read after the block
    has ended.  Iterative fits read from memory.  ``features`` is the path of a
    table that ``prepare_stroke_features`` wrote; it is read instead, so that
    several jobs can share one preparation.  Jobs whose fits read only the
    distinct points pass ``keep_rows=False``: all rows are then read from the
    written table.  ``keep`` names further columns of fixed width to keep.
    """
    deliveries = read_table(spark, folder, "screenings", MODEL_COLUMNS)
    with nullcontext() if features else enough_partitions(deliveries):
        if features:
            fitted, prepared = None, spark.read.parquet(features)
            distinct = equal_points(prepared)
        else:
            rows = written(_current_rows(deliveries, keep), "modelling-set")
            complete = deliveries.select(*CATEGORY_COLUMNS, *FLAG_COLUMNS).dropna().distinct()
            fitted, coded = _fit(rows, complete.withColumn("profile", _profile()))
            prepared = _prepared(rows, fitted, coded, keep)
            distinct = _with_features(in_small_parts(written(_counted(prepared), "points")))
        table = _with_features(prepared)
        with reused(distinct), reused(table) if keep_rows else nullcontext():
            yield Points(fitted, table, distinct)
