"""Decision trees on Spark ML with categorical slots.

``VectorIndexer`` marks each slot with at most ``max_categories`` distinct
values as categorical and recodes it (0.0 keeps code 0, the other values
follow in ascending order); the trees then split such slots as unordered
sets and all others at binned thresholds.  Growth is level by level: each
level is one distributed pass that sums per-node histograms, so the work
grows with the rows while only histograms reach the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import VectorIndexer, VectorIndexerModel
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabularis.operators.models import small_table


def fit_slot_indexer(
    df: DataFrame, features_col: str, out: str = "indexed_features", max_categories: int = 4
) -> VectorIndexerModel:
    """Find the categorical slots of a vector column and their codes."""
    return VectorIndexer(
        inputCol=features_col, outputCol=out, maxCategories=max_categories
    ).fit(df)


def slot_categories(spark: SparkSession, indexer: VectorIndexerModel) -> DataFrame:
    """``slot, categorical, value, code`` for every slot of an indexer.

    A categorical slot has one row per distinct value; a continuous slot one
    row with NULL value and code.
    """
    maps = indexer.categoryMaps
    rows = []
    for slot in range(indexer.numFeatures):
        if slot in maps:
            for value, code in sorted(maps[slot].items(), key=lambda kv: kv[1]):
                rows.append((slot, True, float(value), int(code)))
        else:
            rows.append((slot, False, None, None))
    return small_table(spark, rows, "slot int, categorical boolean, value double, code int")


def fit_classification_tree(
    df: DataFrame,
    features_col: str,
    label: str,
    max_depth: int = 5,
    max_bins: int = 32,
    min_instances_per_node: int = 1,
    min_info_gain: float = 0.0,
    seed: int = 1,
) -> DecisionTreeClassificationModel:
    """Grow a Gini tree on a label coded 0.0, 1.0, ..."""
    return DecisionTreeClassifier(
        featuresCol=features_col,
        labelCol=label,
        impurity="gini",
        maxDepth=max_depth,
        maxBins=max_bins,
        minInstancesPerNode=min_instances_per_node,
        minInfoGain=min_info_gain,
        seed=seed,
    ).fit(df)


def fit_regression_tree(
    df: DataFrame,
    features_col: str,
    label: str,
    max_depth: int = 5,
    max_bins: int = 32,
    min_instances_per_node: int = 1,
    min_info_gain: float = 0.0,
    seed: int = 1,
) -> DecisionTreeRegressionModel:
    """Grow a variance-reducing regression tree."""
    return DecisionTreeRegressor(
        featuresCol=features_col,
        labelCol=label,
        impurity="variance",
        maxDepth=max_depth,
        maxBins=max_bins,
        minInstancesPerNode=min_instances_per_node,
        minInfoGain=min_info_gain,
        seed=seed,
    ).fit(df.withColumn(label, F.col(label).cast("double")))


@dataclass(frozen=True)
class TreeSize:
    """Size of a fitted tree, not its rules."""

    depth: int
    num_nodes: int
    num_features: int
    num_classes: int | None


def tree_size(model) -> TreeSize:
    classes = getattr(model, "numClasses", None)
    return TreeSize(int(model.depth), int(model.numNodes), int(model.numFeatures),
                    int(classes) if classes is not None else None)


def tree_sizes(spark: SparkSession, named: list[tuple[str, object]]) -> DataFrame:
    """``tree, depth, num_nodes, num_features, num_classes`` per named model."""
    rows = []
    for name, model in named:
        s = tree_size(model)
        rows.append((name, s.depth, s.num_nodes, s.num_features, s.num_classes))
    return small_table(
        spark, rows, "tree string, depth int, num_nodes int, num_features int, num_classes int"
    )
