"""Table and text sources."""

from tabularis.sources.delimited import read_csv_infer, write_csv
from tabularis.sources.tables import read_table

__all__ = ["read_csv_infer", "write_csv", "read_table"]
