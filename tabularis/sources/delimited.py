"""CSV files with a header line.

Every value survives a round trip: all values are quoted, quotes inside are
doubled, white space is kept, and NULL has a marker of its own, so it differs
from the empty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_FORMAT = {
    "header": True, "quote": '"', "escape": '"', "emptyValue": "", "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READING = {"multiLine": True, "positiveInf": "Infinity", "negativeInf": "-Infinity"}
_MARKER = "\\N"


def unused_marker(df: DataFrame) -> str:
    """A text for NULL that no value of ``df`` equals: a backslash and as many N as it takes."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    longest = [F.max(F.when(F.col(c).rlike(r"^\\N+\z"), F.length(c))) for c in texts]
    taken = max([n for n in df.agg(*longest).first() if n] if texts else [], default=0)
    return _MARKER.ljust(taken + 1, "N")


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as header CSV files under ``path``, replacing an earlier run's; returns the NULL marker."""
    marker = unused_marker(df)
    df.write.mode("overwrite").options(**_FORMAT, quoteAll=True, nullValue=marker).csv(path)
    return marker


def read_csv_infer(spark: SparkSession, path: str, null_value: str | None = None, declared: StructType | None = None) -> DataFrame:
    """Read header CSV files, taking names from the header and types from the values.

    Columns in ``declared`` get their type from there instead: values alone cannot
    tell a text of digits from a number.  Inference reads the files once more.
    """
    options = _FORMAT | _READING | ({} if null_value is None else {"nullValue": null_value})
    types = {f.name: f for f in declared.fields} if declared else {}
    inferred = spark.read.options(**options, inferSchema=True).csv(path).schema
    schema = StructType([types.get(f.name, f) for f in inferred.fields])
    return spark.read.options(**options, mode="FAILFAST").schema(schema).csv(path)
