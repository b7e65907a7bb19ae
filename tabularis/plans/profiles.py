"""Common combinations of patient attributes and their stroke rates."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabularis.operators.profiles import frequent_profiles
from tabularis.plans.screening import CATEGORY_COLUMNS, LABEL, MODELLING_SET_SQL, modelling_set

PROFILE_COLUMNS = [*CATEGORY_COLUMNS, "hypertension", "heart_disease"]
#: Share of all rows that a listed combination holds at least.
LEAST_PERCENT = 1


def frequent_risk_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Combinations of attribute values held by at least one percent of the modelling set, with their stroke rate."""
    found = frequent_profiles(modelling_set(spark, folder), PROFILE_COLUMNS, LEAST_PERCENT, {"strokes": F.col(LABEL)})
    return found.withColumn("stroke_rate", F.col("strokes") / F.col("rows"))


# The same combinations in DuckDB SQL, each set of columns counted by itself.
FREQUENT_RISK_PROFILES_SQL = f"WITH ms AS ({MODELLING_SET_SQL})\n" + " UNION ALL ".join(
    "SELECT " + ", ".join(c if c in chosen else f"NULL AS {c}" for c in PROFILE_COLUMNS)
    + ", count(*) AS rows, CAST(sum(stroke) AS BIGINT) AS strokes, sum(stroke) / count(*) AS stroke_rate FROM ms"
    f" GROUP BY {', '.join(chosen)} HAVING count(*) * 100 >= {LEAST_PERCENT} * (SELECT count(*) FROM ms)\n"
    for k in range(1, 8) for chosen in combinations(PROFILE_COLUMNS, k))
