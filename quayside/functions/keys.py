"""Parsing of integer keys that arrive as text.

Feed files carry ids as free text: with blanks, leading zeros, ``.0``
suffixes, thousands separators, placeholders such as ``N/A`` or far too many
digits. The published key is a signed 64-bit integer, so a text id is usable
only when, after trimming outer white space, it is 1 to 19 ASCII digits whose
value fits in a ``bigint``. Anything else is reported, never guessed at.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest signed 64-bit value, the upper bound of a bigint key.
BIGINT_MAX_TEXT = "9223372036854775807"

# Leading or trailing Unicode white space (Java regex, Unicode classes on).
_OUTER_BLANKS = r"(?U)^\s+|\s+$"


def strip_blanks(col: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _OUTER_BLANKS, "")


def parse_id(col: Column | str) -> Column:
    """The bigint value of a text id, or null when the text is not a valid id."""
    trimmed = strip_blanks(col)
    significant = F.regexp_replace(trimmed, "^0+", "")
    fits = (F.length(significant) < 19) | (
        (F.length(significant) == 19) & (significant <= F.lit(BIGINT_MAX_TEXT))
    )
    valid = trimmed.rlike("^[0-9]{1,19}$") & fits
    number = F.when(significant == "", F.lit("0")).otherwise(significant)
    return F.when(valid, number.try_cast("bigint"))


def id_state(col: Column | str) -> Column:
    """Classify a text id as ``valid``, ``invalid`` (non-null, unusable) or ``null``."""
    c = F.col(col) if isinstance(col, str) else col
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(parse_id(c).isNotNull(), F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )
