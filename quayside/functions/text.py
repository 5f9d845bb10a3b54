"""Text expressions: widths, normalization, digits and dates."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def width_length(col: Column | str) -> Column:
    """Length in Unicode code points after dropping trailing U+0020 spaces.

    This is how a ``VARCHAR(n)`` target measures a value: trailing spaces
    beyond the width are cut silently, everything else counts, leading blanks
    included. Spark's ``length`` counts code points, not UTF-16 units.
    """
    return F.length(F.rtrim(_col(col)))


def _make_normalizer():
    # Built in a closure so the UDF pickles by value: Python workers need not
    # have this package installed.
    def normalize_batch(values: pd.Series) -> pd.Series:
        import unicodedata

        def one(value):
            if value is None:
                return None
            return " ".join(unicodedata.normalize("NFC", value).split()).casefold()

        return pd.Series([one(v) for v in values], dtype=object)

    return pandas_udf(normalize_batch, StringType())


_normalize_batch = _make_normalizer()


def normalize_text(col: Column | str) -> Column:
    """Canonical form of free text for matching.

    Unicode NFC, outer white space removed, inner runs of white space made one
    space, then full case folding. Spark SQL has no Unicode normalization, so
    this runs as an Arrow-batched pandas UDF; use it on the columns that are
    matched, never on whole rows.
    """
    return _normalize_batch(_col(col))


def digits_only(col: Column | str) -> Column:
    """The ASCII digits of a value in order; other characters are dropped."""
    return F.regexp_replace(_col(col), "[^0-9]", "")


def is_day_month_year(col: Column | str) -> Column:
    """True when text is exactly ``dd/MM/yyyy`` and names a real calendar date."""
    c = _col(col)
    return c.rlike(r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z") & F.try_to_date(c, "dd/MM/yyyy").isNotNull()
