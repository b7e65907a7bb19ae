"""Column expressions shared by the operators; all of them stay JVM-side."""

from tabularis.functions.casts import (
    DECIMAL_TEXT,
    INTEGER_TEXT,
    decimal_text_to_double,
    is_decimal_text,
    text_to_int,
    truncate_to_int,
)
from tabularis.functions.hashing import keyed_bucket
from tabularis.functions.vectors import array_to_vector, vector_to_doubles

__all__ = [
    "DECIMAL_TEXT",
    "INTEGER_TEXT",
    "array_to_vector",
    "decimal_text_to_double",
    "is_decimal_text",
    "keyed_bucket",
    "text_to_int",
    "truncate_to_int",
    "vector_to_doubles",
]
