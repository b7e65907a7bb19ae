"""Linear regression of stroke on the nine slots: the keyed 20/80 split,
an elastic-net fit on each part, traces, residuals, metrics and predictions.

The model is fitted separately on the train part and on
the test part; the test fit then scores its own rows, so its metrics are
in-sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabularis.operators.linear import LinearFit, fit_linear, regression_metrics
from tabularis.operators.split import keyed_split, test_part, train_part
from tabularis.operators.persist import SideOutputs, reused
from tabularis.plans.points import WEIGHT, equal_points, modelling_points
from tabularis.plans.screening import KEY, LABEL, LINEAR_TRAIN_SHARE, SLOTS, SPLIT_SEED

# Elastic-net settings of the linear model.
MAX_ITER = 10
REG_PARAM = 0.3
ELASTIC_NET_PARAM = 0.5


def _parts(points: DataFrame) -> dict[str, DataFrame]:
    return {
        "train": train_part(points, KEY, LINEAR_TRAIN_SHARE, SPLIT_SEED),
        "test": test_part(points, KEY, LINEAR_TRAIN_SHARE, SPLIT_SEED),
    }


def fit_rows(rows: DataFrame, weight: str | None = None) -> LinearFit:
    return fit_linear(rows, "features_vec", LABEL, SLOTS, MAX_ITER, REG_PARAM, ELASTIC_NET_PARAM, weight)


def linreg_fit(spark: SparkSession, folder: str, features: str | None = None) -> DataFrame:
    """Coefficients and intercept of the fit on the 20% train part."""
    with modelling_points(spark, folder, features) as pts:
        return fit_rows(_parts(pts.table)["train"]).coefficients(spark)


def linreg_per_split(spark: SparkSession, folder: str, features: str | None = None) -> DataFrame:
    """Coefficients of separate fits on the train and the test part."""
    with modelling_points(spark, folder, features) as pts:
        tables = [
            fit_rows(rows).coefficients(spark).select(F.lit(part).alias("part"), "term", "estimate")
            for part, rows in _parts(pts.table).items()
        ]
        return tables[0].unionByName(tables[1])


def linreg_trace(spark: SparkSession, folder: str, features: str | None = None) -> DataFrame:
    """Objective at each iteration of the train-part fit."""
    with modelling_points(spark, folder, features) as pts:
        return fit_rows(_parts(pts.table)["train"]).trace(spark)


def _residuals(fit: LinearFit, rows: DataFrame) -> DataFrame:
    pred = fit.prediction()
    return rows.select(
        KEY, LABEL, pred.alias("prediction"), (F.col(LABEL).cast("double") - pred).alias("residual")
    )


def linreg_residuals(spark: SparkSession, folder: str, features: str | None = None) -> DataFrame:
    """Label minus prediction for each train row of the train-part fit."""
    with modelling_points(spark, folder, features) as pts:
        train = _parts(pts.table)["train"]
        return _residuals(fit_rows(train), train)


def _metrics(fit: LinearFit, rows: DataFrame) -> DataFrame:
    return regression_metrics(rows.select(LABEL, fit.prediction().alias("prediction")), LABEL, "prediction")


def linreg_metrics(spark: SparkSession, folder: str, features: str | None = None) -> DataFrame:
    """RMSE and R-squared of each part's own fit on that part's rows."""
    with modelling_points(spark, folder, features) as pts:
        out = None
        for part, rows in _parts(pts.table).items():
            m = _metrics(fit_rows(rows), rows).select(F.lit(part).alias("part"), "rmse", "r2")
            m = spark.createDataFrame(m.collect(), m.schema)
            out = m if out is None else out.unionByName(m)
        return out


def _predictions(fit: LinearFit, rows: DataFrame) -> DataFrame:
    return rows.select(KEY, LABEL, fit.prediction().alias("prediction"), "features")


def linreg_predict(spark: SparkSession, folder: str, features: str | None = None) -> DataFrame:
    """The train-part fit scoring every test row."""
    with modelling_points(spark, folder, features) as pts:
        parts = _parts(pts.table)
        return _predictions(fit_rows(parts["train"]), parts["test"])


def linear_regression_job(spark: SparkSession, folder: str, output_dir: str | None = None,
                          features: str | None = None) -> DataFrame:
    """The linear regression run: one summary row per part.

    ``part, rows, iterations, rmse, r2``.  Also writes the coefficients per
    part, both objective traces, the train residuals and the test fit's
    (in-sample) predictions on the test part (see :class:`SideOutputs`).
    ``features`` names rows that were prepared before (see :func:`modelling_points`).
    """
    out = SideOutputs(spark, output_dir, "linear-regression")
    with modelling_points(spark, folder, features, keep_rows=False) as pts:
        parts = _parts(pts.table)
        split = keyed_split(pts.table, KEY, LINEAR_TRAIN_SHARE, SPLIT_SEED)
        with reused(equal_points(split, "part")) as points:
            fits = {part: fit_rows(points.where(F.col("part") == part), WEIGHT) for part in parts}
        summary_rows = []
        for part, rows in parts.items():
            m = _metrics(fits[part], rows).first()
            summary_rows.append((part, int(m["rows"]), fits[part].iterations, float(m["rmse"]), float(m["r2"])))
        coef = None
        trace = None
        for part, fit in fits.items():
            c = fit.coefficients(spark).select(F.lit(part).alias("part"), "term", "estimate")
            t = fit.trace(spark).select(F.lit(part).alias("part"), "iteration", "objective")
            coef = c if coef is None else coef.unionByName(c)
            trace = t if trace is None else trace.unionByName(t)
        out.write(coef, "coefficients")
        out.write(trace, "traces")
        out.write(_residuals(fits["train"], parts["train"]), "residuals")
        out.write(_predictions(fits["test"], parts["test"]), "predictions")
        return spark.createDataFrame(
            summary_rows, "part string, rows bigint, iterations int, rmse double, r2 double"
        )
