"""Parquet tables stored one folder per table name under a common root."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read table ``name`` from ``folder``.

    Selecting ``columns`` here lets the Parquet scan read only those columns;
    later filters still reach the scan through Catalyst.
    """
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df
