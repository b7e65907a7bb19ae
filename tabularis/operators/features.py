"""Feature preparation: category codes, lenient integer casts, mean fill and
packing of numeric slots into one point per row.

A :class:`FeatureSpec` lists the slots in order and says how each is made
from a source column.  :func:`fit_features` learns what has to be learned
from the data (category dictionaries and mean fills) in two aggregations, and
the returned :class:`FittedFeatures` applies them to any table with the same
columns: the rows it was fitted on, held-out rows or rows that arrive later.

Only one fill per imputed slot reaches the Spark driver.  The dictionaries (one
row per distinct category value) stay tables, which Spark joins by their size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabularis.functions.casts import text_to_int, truncate_to_int
from tabularis.functions.vectors import array_to_vector
from tabularis.operators.persist import written

CATEGORY = "category"
TEXT_INT_IMPUTED = "text_int_imputed"
TRUNCATE = "truncate"
PASS = "pass"


@dataclass(frozen=True)
class Slot:
    """One numeric slot: its output name, source column and how it is made.

    ``kind`` is one of ``category`` (frequency code of a text column),
    ``text_int_imputed`` (integer part of a decimal text, gaps filled with the
    truncated mean), ``truncate`` (integer part of a number) or ``pass``
    (an integer column used as it is).
    """

    name: str
    source: str
    kind: str


@dataclass(frozen=True)
class FeatureSpec:
    """Ordered slots plus the row key and, for supervised work, the label."""

    key: str
    slots: tuple[Slot, ...]
    label: str | None = None

    @property
    def slot_names(self) -> list[str]:
        return [s.name for s in self.slots]

    def of_kind(self, kind: str) -> list[Slot]:
        return [s for s in self.slots if s.kind == kind]


def category_codes(df: DataFrame, columns: Sequence[str], weight: str | None = None) -> DataFrame:
    """Frequency codes of several text columns in one pass.

    One row per column and distinct value: ``column_name, value, rows, code``.
    Code 0 is the most frequent value, ties ordered by the value's code points
    ascending; codes run 0..k-1 without gaps.  Values are compared exactly, so
    case and white space matter.  NULLs are not coded.  ``weight`` names the
    column with the number of rows that each row stands for.

    All columns are counted by a single aggregation (partial on the map side);
    the ranking window then runs over the small table of distinct values.
    """
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                for c in columns
            ]
        )
    ).alias("p")
    times = F.col(weight) if weight else F.lit(1).cast("bigint")
    counts = (
        df.select(pairs, times.alias("times"))
        .select("p.column_name", "p.value", "times")
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.sum("times").alias("rows"))
    )
    rank = Window.partitionBy("column_name").orderBy(F.desc("rows"), F.asc("value"))
    return counts.withColumn("code", (F.row_number().over(rank) - 1).cast("int"))


def truncated_mean(df: DataFrame, column: Column | str) -> int:
    """Integer part, toward zero, of the mean of the non-NULL values.

    Raises ``ValueError`` when every value is NULL rather than invent a fill.
    """
    c = F.col(column) if isinstance(column, str) else column
    mean = df.agg(F.avg(c.cast("double")).alias("m")).first()["m"]
    if mean is None:
        raise ValueError("cannot impute: the column has no non-NULL value")
    return int(mean)


@dataclass
class FittedFeatures:
    """Learned dictionaries and fills for a :class:`FeatureSpec`."""

    spec: FeatureSpec
    codes: DataFrame | None
    fills: dict[str, int] = field(default_factory=dict)

    def code_of(self, df: DataFrame, slot: Slot) -> tuple[DataFrame, Column]:
        """``df`` with the code of a category slot, and that column; added once, however often asked for.

        The dictionary is a table of its own, so Spark joins it by its size.
        """
        name = f"_code_{slot.name}"
        if name not in df.columns:
            own = self.codes.where(F.col("column_name") == slot.source).select(
                F.col("value").alias(f"_value_{slot.name}"), F.col("code").alias(name))
            same = F.col(slot.source).cast("string") == F.col(f"_value_{slot.name}")
            df = df.join(own, same, "left").drop(f"_value_{slot.name}")
        return df, F.col(name)

    def unseen_category(self, df: DataFrame) -> tuple[DataFrame, Column]:
        """Name of the first category slot whose value has no code, else NULL."""
        checks = []
        for slot in self.spec.of_kind(CATEGORY):
            df, code = self.code_of(df, slot)
            checks.append(F.when(code.isNull(), F.lit(slot.source)))
        return df, F.coalesce(*checks, F.lit(None).cast("string"))

    def slot_columns(self, df: DataFrame, handle_invalid: str = "error") -> tuple[DataFrame, list[Column]]:
        """Expressions for every slot, in slot order, as ints."""
        out: list[Column] = []
        for slot in self.spec.slots:
            if slot.kind == CATEGORY:
                df, expr = self.code_of(df, slot)
            elif slot.kind == TEXT_INT_IMPUTED:
                expr = F.coalesce(text_to_int(slot.source), F.lit(self.fills[slot.name]))
            elif slot.kind == TRUNCATE:
                expr = truncate_to_int(slot.source)
            elif slot.kind == PASS:
                expr = F.col(slot.source).cast("int")
            else:
                raise ValueError(f"unknown slot kind {slot.kind!r}")
            if handle_invalid == "error":
                expr = F.when(
                    expr.isNull(),
                    F.raise_error(F.lit(f"invalid or unseen value for slot {slot.name}")),
                ).otherwise(expr)
            out.append(expr.cast("int").alias(slot.name))
        return df, out

    def transform(
        self, df: DataFrame, handle_invalid: str = "error", keep: Sequence[str] = ()
    ) -> DataFrame:
        """Key, the slots in order, the label when the spec has one, then
        any ``keep`` columns passed through unchanged."""
        df, slots = self.slot_columns(df, handle_invalid)
        extra = [F.col(self.spec.label)] if self.spec.label and self.spec.label in df.columns else []
        return df.select(F.col(self.spec.key), *slots, *extra, *[F.col(c) for c in keep])


def fit_features(df: DataFrame, spec: FeatureSpec) -> FittedFeatures:
    """Learn category dictionaries and mean fills of ``spec`` from ``df``.

    The dictionaries are written to the session's shared folder, since every
    table that is prepared later reads them.  Callers that fit on an expensive
    table should keep it persisted for the duration.
    """
    cat_sources = [s.source for s in spec.of_kind(CATEGORY)]
    codes = written(category_codes(df, cat_sources), "category-codes") if cat_sources else None
    fills: dict[str, int] = {}
    imputed = spec.of_kind(TEXT_INT_IMPUTED)
    if imputed:
        row = df.agg(*[F.avg(text_to_int(s.source).cast("double")).alias(s.name) for s in imputed]).first()
        for s in imputed:
            if row[s.name] is None:
                raise ValueError(f"cannot impute {s.name}: no value of {s.source} is a number")
            fills[s.name] = int(row[s.name])
    return FittedFeatures(spec, codes, fills)


def assemble(df: DataFrame, slots: Sequence[str], out: str = "features") -> Column:
    """The slots as one ``array<double>`` in the given order."""
    return F.array(*[F.col(s).cast("double") for s in slots]).alias(out)


def with_vector(df: DataFrame, array_col: str = "features", out: str = "features_vec") -> DataFrame:
    """Add the dense ML vector of an ``array<double>`` column."""
    return df.withColumn(out, array_to_vector(array_col))


def label_codes(df: DataFrame, label: str) -> list[tuple[object, int, float]]:
    """Frequency codes of a label: ``(value, rows, code)``, code 0.0 first.

    Equal counts are ordered by the value's decimal text ascending, as a
    string indexer over the label does.  The list has one entry per class.
    """
    counts = df.groupBy(label).agg(F.count("*").alias("rows")).collect()
    ordered = sorted(counts, key=lambda r: (-r["rows"], str(r[label])))
    return [(r[label], r["rows"], float(i)) for i, r in enumerate(ordered)]
