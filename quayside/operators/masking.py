"""Substitutes for personal values that keep equal values equal.

Substitutes depend on a secret. It travels to the tasks inside the functions
made here, never as part of a query's plan, which logs would show.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Ids from 0 to below 2 ** ID_BITS can be masked; their substitutes start at 2 ** ID_BITS.
ID_BITS = 60
_ROUNDS = 6


def mask_text(secret: bytes) -> Callable[[Column | str], Column]:
    """A function that replaces text by 40 hexadecimal digits; null stays null."""

    @F.pandas_udf("string")
    def masked_text(values: pd.Series) -> pd.Series:
        return values.map(lambda v: blake2b(v.encode(), digest_size=20, key=secret).hexdigest(), na_action="ignore")

    return masked_text


def mask_id(secret: bytes) -> Callable[[Column | str], Column]:
    """A function that replaces ids by others, never two by the same; null stays null.

    The halves of an id are mixed in turns with keyed hashes of each other,
    which can be undone with the secret, so no two ids can meet. All
    substitutes are greater than any id that can be masked. An id outside the range
    from 0 to 2 ** 60 - 1 is an error.
    """
    half = ID_BITS // 2
    low = (1 << half) - 1

    def substitute(text: str) -> str:
        value = int(text)
        if not 0 <= value < 1 << ID_BITS:
            raise ValueError("an id to be masked lies outside the range from 0 to 2 ** 60 - 1")
        left, right = value >> half, value & low
        for turn in range(_ROUNDS):
            mixed = blake2b(b"%d:%d" % (turn, right), digest_size=8, key=secret).digest()
            left, right = right, left ^ (int.from_bytes(mixed) & low)
        return str((1 << ID_BITS) + (left << half | right))

    @F.pandas_udf("string")
    def masked_id(values: pd.Series) -> pd.Series:
        return values.map(substitute, na_action="ignore")

    # As text, because pandas turns integers beside nulls into inexact numbers.
    return lambda column: masked_id((F.col(column) if isinstance(column, str) else column).cast("string")).cast("bigint")
