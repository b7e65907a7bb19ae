"""How far the area under a ROC curve may be off, by resampling the rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabularis.operators.curves import score_counts
from tabularis.operators.persist import frozen

RESAMPLES = 2000


def resampled_areas(rows: DataFrame, score: str, label: str, resamples: int = RESAMPLES) -> DataFrame:
    """``resample, auc`` for random resamples of all rows with replacement.

    One pass serves all resamples: each distinct score draws from a Poisson
    distribution how often its positives and negatives occur in each of them.
    The draws depend on the score alone, so a repeated run gives the same areas.
    Tasks hold contiguous ranges of scores and return one total per resample;
    pairs across ranges follow from the totals.  A resample that holds one
    outcome only has a NULL area.
    """
    parts = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = frozen(score_counts(rows, score, label).repartitionByRange(parts, "score").sortWithinPartitions("score"))

    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        positives, negatives, won, first = np.zeros(resamples), np.zeros(resamples), np.zeros(resamples), None
        for batch in batches:
            for s, pos, neg in zip(batch["score"], batch["pos"], batch["neg"]):
                first = s if first is None else first
                draw = np.random.Generator(np.random.Philox(key=int(np.float64(s).view(np.uint64))))
                p, n = draw.poisson(pos, resamples), draw.poisson(neg, resamples)
                won += p * (negatives + n / 2)
                positives += p
                negatives += n
        if first is not None:
            yield pd.DataFrame({"resample": range(resamples), "first": first, "pos": positives, "neg": negatives, "won": won})

    ranges = ranged.mapInPandas(totals, "resample int, first double, pos double, neg double, won double")
    lower = F.sum("neg").over(Window.partitionBy("resample").orderBy("first")) - F.col("neg")
    return ranges.withColumn("won", F.col("won") + F.col("pos") * lower).groupBy("resample").agg(
        F.try_divide(F.sum("won"), F.sum("pos") * F.sum("neg")).alias("auc"))
