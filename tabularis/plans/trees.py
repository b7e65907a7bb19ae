"""Decision trees on the nine slots.

Classification: the stroke label is coded by frequency and the categorical
slots are found over all prepared rows, before the split, the keyed 40/60 split follows, a Gini tree grows on the train part
and predicts the test part.  Regression: the same with a 20/80 split and a
variance tree on stroke as a number.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabularis.operators.features import label_codes
from tabularis.operators.split import test_part, train_part
from tabularis.operators.trees import (
    fit_classification_tree,
    fit_regression_tree,
    fit_slot_indexer,
    slot_categories,
    tree_size,
    tree_sizes,
)
from tabularis.operators.persist import SideOutputs
from tabularis.plans.points import modelling_points
from tabularis.plans.screening import (
    KEY,
    LABEL,
    SPLIT_SEED,
    TREE_CLASSIFICATION_TRAIN_SHARE,
    TREE_REGRESSION_TRAIN_SHARE,
)

MAX_CATEGORIES = 4


def index_label(spark: SparkSession, folder: str, features: str | None = None) -> DataFrame:
    """Frequency code of each stroke value: 0.0 for the more frequent."""
    with modelling_points(spark, folder, features) as pts:
        codes = label_codes(pts.table, LABEL)
    return spark.createDataFrame(
        [(int(v), int(n), c) for v, n, c in codes], "stroke int, rows bigint, indexed_stroke double"
    )


def index_vector(spark: SparkSession, folder: str, features: str | None = None) -> DataFrame:
    """Categorical slots (at most four distinct values) and their codes."""
    with modelling_points(spark, folder, features) as pts:
        indexer = fit_slot_indexer(pts.table, "features_vec", max_categories=MAX_CATEGORIES)
        return slot_categories(spark, indexer)


def _encode(codes, label: str) -> Column:
    expr = F.lit(None).cast("double")
    for value, _, code in reversed(codes):
        expr = F.when(F.col(label) == F.lit(value), F.lit(code)).otherwise(expr)
    return expr


def _decode(codes, prediction: str) -> Column:
    expr = F.lit(None).cast("int")
    for value, _, code in reversed(codes):
        expr = F.when(F.col(prediction) == F.lit(code), F.lit(int(value))).otherwise(expr)
    return expr


@dataclass
class ClassificationRun:
    train_rows: int
    test_rows: int
    predictions: DataFrame  # record_id, stroke, prediction
    model: object


def _classification(spark: SparkSession, pts) -> ClassificationRun:
    table = pts.table
    codes = label_codes(table, LABEL)
    indexer = fit_slot_indexer(table, "features_vec", max_categories=MAX_CATEGORIES)
    indexed = indexer.transform(table).withColumn("indexed_stroke", _encode(codes, LABEL))
    train = train_part(indexed, KEY, TREE_CLASSIFICATION_TRAIN_SHARE, SPLIT_SEED)
    test = test_part(indexed, KEY, TREE_CLASSIFICATION_TRAIN_SHARE, SPLIT_SEED)
    model = fit_classification_tree(train, "indexed_features", "indexed_stroke")
    scored = model.transform(test)
    predictions = scored.select(KEY, LABEL, _decode(codes, "prediction").alias("prediction"))
    n_train = train.count()
    n_test = test.count()
    return ClassificationRun(n_train, n_test, predictions, model)


def _accuracy(predictions: DataFrame) -> DataFrame:
    hit = (F.col("prediction") == F.col(LABEL)).cast("double")
    return predictions.agg(F.count("*").alias("test_rows"), F.avg(hit).alias("accuracy")).select(
        "test_rows", "accuracy", (F.lit(1.0) - F.col("accuracy")).alias("test_error")
    )


def _confusion(predictions: DataFrame) -> DataFrame:
    pairs = [(s, p) for s in (0, 1) for p in (0, 1)]
    agg = predictions.agg(
        *[
            F.sum(((F.col(LABEL) == s) & (F.col("prediction") == p)).cast("bigint")).alias(f"c{s}{p}")
            for s, p in pairs
        ]
    )
    stack = ", ".join(f"{s}, {p}, coalesce(c{s}{p}, 0L)" for s, p in pairs)
    return agg.selectExpr(f"stack(4, {stack}) as (stroke, prediction, rows)").select(
        F.col("stroke").cast("int"), F.col("prediction").cast("int"), F.col("rows").cast("bigint")
    )


def tree_classify(spark: SparkSession, folder: str, features: str | None = None) -> DataFrame:
    """Held-out predictions of the Gini tree, decoded to stroke values."""
    with modelling_points(spark, folder, features) as pts:
        return _classification(spark, pts).predictions


def classification_error(spark: SparkSession, folder: str, features: str | None = None) -> DataFrame:
    """Held-out accuracy and test error of the tree classifier."""
    with modelling_points(spark, folder, features) as pts:
        return _accuracy(_classification(spark, pts).predictions)


def tree_confusion_counts(spark: SparkSession, folder: str, features: str | None = None) -> DataFrame:
    """Held-out rows by true and predicted stroke, all four pairs."""
    with modelling_points(spark, folder, features) as pts:
        return _confusion(_classification(spark, pts).predictions)


def tree_classification_job(spark: SparkSession, folder: str, output_dir: str | None = None,
                            features: str | None = None) -> DataFrame:
    """The tree classification run: one summary row.

    ``train_rows, test_rows, accuracy, test_error, depth, num_nodes``.  Also
    writes the test predictions and confusion counts (see
    :class:`SideOutputs`).
    ``features`` names rows that were prepared before (see :func:`modelling_points`).
    """
    out = SideOutputs(spark, output_dir, "tree-classification")
    with modelling_points(spark, folder, features) as pts:
        run = _classification(spark, pts)
        acc = _accuracy(run.predictions).first()
        size = tree_size(run.model)
        out.write(run.predictions, "predictions")
        out.write(_confusion(run.predictions), "confusion")
        accuracy = float(acc["accuracy"]) if acc["accuracy"] is not None else None
        return spark.createDataFrame(
            [(run.train_rows, run.test_rows, accuracy,
              None if accuracy is None else 1.0 - accuracy, size.depth, size.num_nodes)],
            "train_rows bigint, test_rows bigint, accuracy double, test_error double, depth int, num_nodes int",
        )


@dataclass
class RegressionRun:
    train_rows: int
    test_rows: int
    predictions: DataFrame  # record_id, stroke, prediction
    model: object


def _regression(spark: SparkSession, pts) -> RegressionRun:
    table = pts.table
    indexer = fit_slot_indexer(table, "features_vec", max_categories=MAX_CATEGORIES)
    indexed = indexer.transform(table)
    train = train_part(indexed, KEY, TREE_REGRESSION_TRAIN_SHARE, SPLIT_SEED)
    test = test_part(indexed, KEY, TREE_REGRESSION_TRAIN_SHARE, SPLIT_SEED)
    model = fit_regression_tree(train, "indexed_features", LABEL)
    predictions = model.transform(test).select(KEY, LABEL, F.col("prediction").cast("double"))
    return RegressionRun(train.count(), test.count(), predictions, model)


def _rmse(predictions: DataFrame) -> DataFrame:
    err = F.col(LABEL).cast("double") - F.col("prediction")
    return predictions.agg(F.count("*").alias("test_rows"), F.sqrt(F.avg(err * err)).alias("rmse"))


def tree_regress(spark: SparkSession, folder: str, features: str | None = None) -> DataFrame:
    """Held-out predictions (leaf means) of the regression tree."""
    with modelling_points(spark, folder, features) as pts:
        return _regression(spark, pts).predictions


def holdout_rmse(spark: SparkSession, folder: str, features: str | None = None) -> DataFrame:
    """RMSE of the regression tree on the held-out rows."""
    with modelling_points(spark, folder, features) as pts:
        return _rmse(_regression(spark, pts).predictions)


def tree_regression_job(spark: SparkSession, folder: str, output_dir: str | None = None,
                        features: str | None = None) -> DataFrame:
    """The tree regression run: ``train_rows, test_rows, rmse, depth, num_nodes``.

    Also writes the test predictions (see :class:`SideOutputs`).
    ``features`` names rows that were prepared before (see :func:`modelling_points`).
    """
    out = SideOutputs(spark, output_dir, "tree-regression")
    with modelling_points(spark, folder, features) as pts:
        run = _regression(spark, pts)
        r = _rmse(run.predictions).first()
        size = tree_size(run.model)
        out.write(run.predictions, "predictions")
        return spark.createDataFrame(
            [(run.train_rows, run.test_rows, r["rmse"], size.depth, size.num_nodes)],
            "train_rows bigint, test_rows bigint, rmse double, depth int, num_nodes int",
        )


def tree_summary(spark: SparkSession, folder: str, features: str | None = None) -> DataFrame:
    """Depth, node count, feature count and classes of both fitted trees."""
    with modelling_points(spark, folder, features) as pts:
        c = _classification(spark, pts).model
        r = _regression(spark, pts).model
        return tree_sizes(spark, [("classification", c), ("regression", r)])


def _index_label_sql() -> str:
    from tabularis.plans.screening import PREPARED_CTE

    return (
        "WITH " + PREPARED_CTE + ",\n"
        "counts AS (SELECT stroke, count(*) AS rows FROM prepared GROUP BY stroke)\n"
        "SELECT stroke, rows, CAST(row_number() OVER (ORDER BY rows DESC, CAST(stroke AS VARCHAR)) - 1 AS DOUBLE)"
        " AS indexed_stroke FROM counts"
    )


# DuckDB SQL stating the label codes over the raw tables, for the tests.
INDEX_LABEL_SQL = _index_label_sql()
