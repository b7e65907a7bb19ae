"""Quality rules for texts: fixed base rules, and robust multivariate outliers.

Statistics of every text are compared with a minimum-covariance-determinant
estimate of its language and source: mean and covariance of the tightest three
quarters of the group.  Small groups are compared with their language, or with
all texts if that is small too.  Texts far from it in Mahalanobis distance are rejected.
Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabularis.operators.persist import written
from tabularis.sources import read_table

SPACE = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
#: Percent of words that may stand in repeated windows of three.
MOST_REPEATED = 50
#: Share of a group that the estimate is taken from.
CORE = 0.75
STEPS = 6
#: Groups with fewer texts have no estimate of their own, as it would follow single texts.
LEAST_GROUP = 50
#: Squared distance up to which a text is kept: 99.99% of a normal distribution in four dimensions.
MOST_DISTANCE = 23.5
#: The median of the squared distance under that distribution.
MEDIAN_DISTANCE = 3.357

#: Transformed statistics, each with the spread that no group's estimate goes below.
FEATURES = {
    "word_length": (lambda: F.log(F.col("word_chars") / F.col("n_words")), 0.1),
    "symbols": (lambda: F.sqrt(F.col("n_symbols") / F.col("word_chars")), 0.05),
    "repeated_lines": (lambda: F.sqrt(F.col("n_dup_lines") / F.col("n_words")), 0.05),
    "repeated_words": (lambda: F.sqrt(F.col("n_repeat_words") / F.col("n_words")), 0.1),
}


#: Columns that the verdict adds.
ADDED = ["word_chars", "n_symbols", "n_words", "n_dup_lines", "n_repeat_words", "base_failed", "distance", "kept"]


def text_statistics(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` with word, symbol, line and repetition counts in place of the text.

    A null text counts as empty: all its counts are 0.
    """
    text = F.coalesce(text_col, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, " \t\x0b\x0c\r", "") != "")
    return (
        docs.withColumns({
            "__words": F.array_remove(F.split(text, SPACE), ""),
            "word_chars": F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("bigint"),
            "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint"),
            "__lines": lines,
        })
        .withColumns({
            "n_words": F.size("__words").cast("bigint"),
            "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("bigint"),
            "__windows": _windows("__words"),
        })
        .withColumn("__sorted", F.when(F.size(F.array_distinct("__windows")) < F.size("__windows"), F.sort_array(
            F.transform("__windows", lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))))
        .withColumn("__repeated", F.sort_array(_repeated("__sorted")))
        .withColumn("n_repeat_words", F.coalesce(_covered("__repeated"), F.lit(0)).cast("bigint"))
        .drop("__words", "__lines", "__windows", "__sorted", "__repeated", text_col)
    )


def _windows(words: str) -> Column:
    """Hash of the three words from each position on."""
    first = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return F.transform(first, lambda x, i: F.xxhash64(x, F.get(words, i + 1), F.get(words, i + 2)))


def _repeated(ordered: str) -> Column:
    """Positions of the windows that equal a neighbour in hash order."""
    same = F.filter(F.transform(ordered, lambda x, i: F.when(
        (x.hash == F.get(ordered, i - 1).hash) | (x.hash == F.get(ordered, i + 1).hash), x["at"])), F.isnotnull)
    return same


def _covered(positions: str) -> Column:
    """Words in windows of three at the sorted positions; overlaps count once."""
    gaps = F.transform(positions, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(positions, i + 1) - x, F.lit(3))))
    return F.aggregate(gaps, F.lit(0), lambda total, x: total + x)


def base_failed() -> Column:
    """Too short, or mostly repetition."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def _distance(rows: DataFrame, state: DataFrame, names: list[str], scale: str | None = None) -> DataFrame:
    """``rows`` with ``distance``, squared, from their group's centre; null without an estimate.

    ``state`` has the lower Cholesky factor of the covariance, so the distance
    is the squared length of a forward substitution.
    """
    out = rows.join(state, "group", "left")
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"m_{name}")
        for j in range(i):
            rest = rest - F.col(f"l_{i}_{j}") * F.col(f"z_{j}")
        out = out.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
    square = sum((F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(1, len(names))), F.col("z_0") * F.col("z_0"))
    return out.withColumn("distance", square / F.col(scale) if scale else square).select(*rows.columns, "distance")


def _factored(moments: DataFrame, names: list[str]) -> DataFrame:
    """Means and covariances as a state: ``m_<name>`` and the Cholesky factor ``l_<i>_<j>``."""
    for i in range(len(names)):
        for j in range(i + 1):
            value = F.coalesce(F.col(f"c_{i}_{j}"), F.lit(0.0))
            for k in range(j):
                value = value - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            # The floor keeps rounding from making a variance negative.
            value = F.sqrt(F.greatest(value, F.lit(1e-6))) if i == j else value / F.col(f"l_{j}_{j}")
            moments = moments.withColumn(f"l_{i}_{j}", value)
    return moments.select("group", *(f"m_{n}" for n in names), *(f"l_{i}_{j}" for i in range(len(names)) for j in range(i + 1)))


def robust_estimates(rows: DataFrame, features: dict[str, float], core: float = CORE, steps: int = STEPS,
                     least_group: int = LEAST_GROUP, median_distance: float = MEDIAN_DISTANCE) -> DataFrame:
    """Minimum-covariance-determinant estimate of each ``group`` of ``rows``.

    Starts from medians and median deviations.  Each step takes the ``core``
    share of rows nearest to the current estimate and estimates anew from them,
    which never raises the determinant.  ``features`` names the columns and the
    least spread of each, added to the covariance, so that a statistic that is
    the same for nearly all rows stays usable.  ``scale`` brings the median
    distance to that of a normal distribution, if it is above it.  All sums are
    partial before they are shuffled, so a group may hold any share of the rows.
    Estimates are tables of known size: Spark sends them to every task, if they
    are few, instead of moving the rows.
    """
    names, floors = list(features), list(features.values())
    middle = rows.groupBy("group").agg(F.count("*").alias("n"), *(F.percentile_approx(n, 0.5).alias(f"m_{n}") for n in names))
    middle = written(middle.where(F.col("n") >= least_group).drop("n"), "medians")
    spread = rows.join(middle, "group").groupBy("group").agg(
        *(F.first(f"m_{n}").alias(f"m_{n}") for n in names),
        *(F.percentile_approx(F.abs(F.col(n) - F.col(f"m_{n}")), 0.5).alias(f"d_{n}") for n in names))
    start = spread.select("group", *(f"m_{n}" for n in names), *(
        ((1.4826 * F.col(f"d_{names[i]}")) ** 2 + floors[i] ** 2 if i == j else F.lit(0.0)).alias(f"c_{i}_{j}")
        for i in range(len(names)) for j in range(i + 1)))
    state = written(_factored(start, names), "estimates")
    for _ in range(steps):
        near = _distance(rows, state, names)
        edge = written(near.groupBy("group").agg(F.percentile_approx("distance", core).alias("edge")), "edges")
        inner = near.join(edge, "group").where("distance <= edge")
        moments = inner.groupBy("group").agg(
            *(F.avg(n).alias(f"m_{n}") for n in names),
            *((F.covar_pop(names[i], names[j]) + (floors[i] ** 2 if i == j else 0.0)).alias(f"c_{i}_{j}")
              for i in range(len(names)) for j in range(i + 1)))
        state = written(_factored(moments, names), "estimates")
    scale = _distance(rows, state, names).groupBy("group").agg(
        F.greatest(F.percentile_approx("distance", 0.5) / median_distance, F.lit(1.0)).alias("scale"))
    return written(state.join(scale, "group"), "estimates")


def judge_quality(docs: DataFrame, text_col: str = "text", group_cols: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """``docs`` without the text, with its statistics, ``base_failed``, ``distance`` and ``kept``.

    The estimates are taken from texts that pass the base rules.  Nulls in the
    group columns form groups of their own.  Texts of groups with fewer than
    ``LEAST_GROUP`` such texts are judged by the estimate of the first group
    column, then of all texts.  Only a table with fewer such texts in all gives
    no distances.  Every row stays, repeated rows too, and columns that already
    have one of the ``ADDED`` names are replaced.
    """
    # From the group itself to all texts.
    groups = [F.to_json(F.array(*(F.col("__row")[c].cast("string") for c in group_cols[:k]))) for k in range(len(group_cols), 0, -1)]
    groups.append(F.lit("[]"))
    kept = [c for c in docs.columns if c not in (text_col, *ADDED)]
    # The caller's columns travel as one, so that their names cannot clash with those used here.
    apart = docs.select(F.struct(*kept).alias("__row"), F.col(text_col).alias("text"))
    known = written(text_statistics(apart, "text").withColumn("base_failed", base_failed()), "statistics")
    rows = known.withColumns({n: F.when(~F.col("base_failed"), make()) for n, (make, _) in FEATURES.items()})
    features = {n: floor for n, (_, floor) in FEATURES.items()}
    usable = rows.where("NOT base_failed")
    own = robust_estimates(usable.select(groups[0].alias("group"), *features), features)
    wider = robust_estimates(usable.select(F.explode(F.array(*groups[1:])).alias("group"), *features), features)
    judged = _distance(rows.withColumn("group", groups[0]), own, list(features), "scale")
    for group in groups[1:]:
        nearer = judged.withColumnRenamed("distance", "__nearer").withColumn("group", group)
        judged = _distance(nearer, wider, list(features), "scale").withColumn(
            "distance", F.coalesce("__nearer", "distance")).drop("__nearer")
    far = F.coalesce(F.col("distance") > MOST_DISTANCE, F.lit(False))
    return judged.withColumn("kept", ~F.col("base_failed") & ~far).select(*(F.col("__row")[c].alias(c) for c in kept), *ADDED)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = read_table(spark, folder, "documents", ["doc_id", "lang", "source", "text"])
    return judge_quality(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                      "base_failed", "kept", "distance")
