"""Threshold curves of a score against a 0/1 label: ROC, its area, F1 by
threshold, the best threshold and a thinned ROC.

Every curve is built from one table: per distinct score, the positives and
negatives scoring exactly that, with running totals in descending score
order.  The running totals are a distributed prefix sum:

1. the per-score counts are aggregated (partially on the map side) and
   range-partitioned by score, so each partition holds one contiguous run of
   scores, sorted;
   The range-partitioned table is frozen with a reliable checkpoint, so the
   partition a score lands in can never change between the jobs below, even
   if an executor is lost and work is recomputed;
2. one small job sums each partition (one row per partition reaches the Spark
   driver) and turns those sums into per-partition offsets;
3. each partition then adds its offset to its own running sums.

No step puts all scores into one task, so the curve scales with the number of
distinct scores.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabularis.operators.persist import frozen, written

COUNTS_SCHEMA = (
    "score double, pos bigint, neg bigint, rank bigint, cum_pos bigint, cum_neg bigint"
)

# Most points a thinned ROC curve keeps between its end points.
MAX_BINNED_POINTS = 1000


def score_counts(df: DataFrame, score: str, label: str) -> DataFrame:
    """Positives and negatives per distinct score."""
    y = F.col(label).cast("int")
    return df.groupBy(F.col(score).alias("score")).agg(
        F.sum(F.when(y == 1, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(y == 1, 0).otherwise(1)).cast("bigint").alias("neg"),
    )


def _running_sums(offsets: dict[int, tuple[int, int, int]]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        started = False
        rank = pos = neg = 0
        for b in batches:
            if b.empty:
                continue
            if not started:
                rank, pos, neg = offsets.get(int(b["_pid"].iloc[0]), (0, 0, 0))
                started = True
            cp = b["pos"].cumsum() + pos
            cn = b["neg"].cumsum() + neg
            rk = pd.Series(range(1, len(b) + 1), index=b.index) + rank
            pos, neg, rank = int(cp.iloc[-1]), int(cn.iloc[-1]), int(rk.iloc[-1])
            yield pd.DataFrame(
                {
                    "score": b["score"],
                    "pos": b["pos"],
                    "neg": b["neg"],
                    "rank": rk,
                    "cum_pos": cp,
                    "cum_neg": cn,
                }
            )

    return run


@dataclass
class CumulativeCounts:
    """Per distinct score, descending: counts, rank and inclusive running sums."""

    table: DataFrame
    positives: int
    negatives: int
    distinct_scores: int


def cumulative_counts(df: DataFrame, score: str, label: str) -> CumulativeCounts:
    """Running totals of positives and negatives by descending score.

    ``rank`` numbers the distinct scores from 1 (the highest); ``cum_pos`` and
    ``cum_neg`` count the rows scoring at or above that score.
    """
    spark = df.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    counts = score_counts(df, score, label)
    ranged = frozen(
        counts.repartitionByRange(parts, F.desc("score"))
        .sortWithinPartitions(F.desc("score"))
        .withColumn("_pid", F.spark_partition_id())
    )
    totals = (
        ranged.groupBy("_pid")
        .agg(F.count("*").alias("n"), F.sum("pos").alias("p"), F.sum("neg").alias("q"))
        .collect()
    )
    offsets: dict[int, tuple[int, int, int]] = {}
    rank = pos = neg = 0
    for r in sorted(totals, key=lambda r: r["_pid"]):
        offsets[r["_pid"]] = (rank, pos, neg)
        rank, pos, neg = rank + r["n"], pos + r["p"], neg + r["q"]
    table = written(ranged.mapInPandas(_running_sums(offsets), COUNTS_SCHEMA), "score-counts")
    return CumulativeCounts(table, pos, neg, rank)


def _ratio(num, den: int):
    return num.cast("double") / F.lit(float(den)) if den > 0 else F.lit(None).cast("double")


def _end_points(spark: SparkSession, last_no: int) -> DataFrame:
    return spark.createDataFrame(
        [(0, None, 0.0, 0.0), (last_no, None, 1.0, 1.0)],
        "point_no int, threshold double, fpr double, tpr double",
    )


def roc_curve(cc: CumulativeCounts) -> DataFrame:
    """``point_no, threshold, fpr, tpr``: (0, 0), one point per distinct
    score in descending order, then (1, 1)."""
    spark = cc.table.sparkSession
    inner = cc.table.select(
        F.col("rank").cast("int").alias("point_no"),
        F.col("score").alias("threshold"),
        _ratio(F.col("cum_neg"), cc.negatives).alias("fpr"),
        _ratio(F.col("cum_pos"), cc.positives).alias("tpr"),
    )
    return _end_points(spark, cc.distinct_scores + 1).unionByName(inner)


def roc_auc(cc: CumulativeCounts) -> DataFrame:
    """Trapezoid area under the ROC curve; equal scores count one half."""
    p, n = cc.positives, cc.negatives
    if p == 0 or n == 0:
        return cc.table.sparkSession.createDataFrame([(None,)], "auc double")
    area = F.sum(F.col("neg").cast("double") * (2 * F.col("cum_pos") - F.col("pos")).cast("double"))
    return cc.table.agg((area / F.lit(2.0 * p * n)).alias("auc"))


def f1_by_threshold(cc: CumulativeCounts) -> DataFrame:
    """F1 when rows scoring at or above each distinct score are positive."""
    predicted = F.col("cum_pos") + F.col("cum_neg")
    f1 = F.when(
        F.col("cum_pos") > 0,
        F.lit(2.0) * F.col("cum_pos") / (predicted + F.lit(cc.positives)).cast("double"),
    ).otherwise(F.lit(0.0))
    return cc.table.select(
        F.col("score").alias("threshold"), predicted.alias("predicted_positive"), f1.alias("f1")
    )


def best_threshold(f1_table: DataFrame) -> DataFrame:
    """The threshold with the greatest F1; the highest threshold wins ties."""
    return f1_table.orderBy(F.desc("f1"), F.desc("threshold")).limit(1).select("threshold", "f1")


def binned_roc(cc: CumulativeCounts, max_points: int = MAX_BINNED_POINTS) -> DataFrame:
    """ROC thinned to at most ``max_points`` thresholds.

    Descending scores are cut into runs that hold equal shares of the
    negatives, and each run keeps the exact points of its first and its last
    score.  A jump between two scores is therefore kept however many rows share
    them, and the area differs from the exact one by at most half a run's share.
    """
    point = F.struct("rank", "cum_neg", "cum_pos")
    kept = cc.table.select(point.alias("p"))
    if cc.distinct_scores > max_points:
        run = F.floor(F.col("cum_neg") * (max_points // 2 - 1) / max(cc.negatives, 1))
        kept = cc.table.groupBy(run.alias("run")).agg(F.min(point).alias("first"), F.max(point).alias("last")).select(
            F.explode(F.array_distinct(F.array("first", "last"))).alias("p"))
    inner = kept.select("p.rank", _ratio(F.col("p.cum_neg"), cc.negatives).alias("fpr"),
                        _ratio(F.col("p.cum_pos"), cc.positives).alias("tpr"))
    ends = cc.table.sparkSession.createDataFrame(
        [(0, 0.0, 0.0), (cc.distinct_scores + 1, 1.0, 1.0)], "rank bigint, fpr double, tpr double")
    # At most max_points + 2 rows are numbered here.
    number = F.row_number().over(Window.orderBy("rank")) - 1
    return inner.unionByName(ends).select(number.cast("int").alias("point_no"), "fpr", "tpr")


def auc_by_group(rows: DataFrame, groups: Sequence[str], score: str, label: str, bins: int = 1000,
                 weight: str | None = None) -> DataFrame:
    """``groups``, ``rows``, ``positives`` and ``auc`` of many scored sets at once.

    The area is the share of positive-negative pairs in which the positive
    scores higher, equal scores counting one half; NULL when a group has one
    outcome only.  Distinct scores are put in order within slices of
    1 / ``bins``, so no task sorts a whole group.  ``weight`` names the column
    with the number of rows that each row stands for.
    """
    times = F.col(weight) if weight else F.lit(1)
    counts = rows.withColumn("_score", F.col(score) + 0.0).groupBy(*groups, "_score").agg(
        F.sum((F.col(label) == 1).cast("bigint") * times).alias("_pos"), F.sum((F.col(label) == 0).cast("bigint") * times).alias("_neg"),
    ).withColumn("_slice", F.floor(F.col("_score") * bins))
    below = F.sum("_neg").over(Window.partitionBy(*groups, "_slice").orderBy("_score")) - F.col("_neg") / 2
    slices = counts.withColumn("_won", F.col("_pos") * below).groupBy(*groups, "_slice").agg(
        *[F.sum(c).alias(c) for c in ("_pos", "_neg", "_won")])
    lower = F.sum("_neg").over(Window.partitionBy(*groups).orderBy("_slice")) - F.col("_neg")
    return slices.withColumn("_won", F.col("_won") + F.col("_pos") * lower).groupBy(*groups).agg(
        F.sum(F.col("_pos") + F.col("_neg")).alias("rows"), F.sum("_pos").alias("positives"),
        F.try_divide(F.sum("_won"), F.sum("_pos").cast("double") * F.sum("_neg")).alias("auc"))
