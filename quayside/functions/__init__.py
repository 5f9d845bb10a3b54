"""Column expressions shared by the jobs.

Everything here returns a ``pyspark.sql.Column``. All but ``normalize_text``
are built-in Spark expressions that run inside whole-stage code generation;
``normalize_text`` needs Unicode normalization, which Spark SQL lacks, and
runs as an Arrow-batched pandas UDF.
"""

from quayside.functions.keys import id_state, parse_id, strip_blanks
from quayside.functions.text import (
    digits_only,
    is_day_month_year,
    normalize_text,
    width_length,
)

__all__ = [
    "digits_only",
    "id_state",
    "is_day_month_year",
    "normalize_text",
    "parse_id",
    "strip_blanks",
    "width_length",
]
