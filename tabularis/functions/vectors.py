"""Conversions between ML vectors and plain arrays of doubles.

A vector column may hold dense and sparse vectors row by row, so results
always leave through ``vector_to_array`` as ``array<double>``.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector as _array_to_vector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_to_doubles(vector: Column | str) -> Column:
    """An ML vector as ``array<double>``."""
    v = F.col(vector) if isinstance(vector, str) else vector
    return vector_to_array(v, "float64")


def array_to_vector(array: Column | str) -> Column:
    """An ``array<double>`` as a dense ML vector."""
    a = F.col(array) if isinstance(array, str) else array
    return _array_to_vector(a)
