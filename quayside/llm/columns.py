"""Column expressions that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a run of characters other than the ASCII blanks.
WORD = r"[^\x20\x09-\x0D]++"


def word_count(text: Column | str) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def is_held_out(doc_id: Column | str) -> Column:
    """True for the quarter of documents (by a checksum of the id) that models never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))
