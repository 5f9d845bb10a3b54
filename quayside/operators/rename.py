"""Renaming columns by a caller's map."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by ``mapping``, matching names without regard to case.

    All names are mapped at once, so a swap works. Names absent from the
    frame are ignored; unmapped columns pass through in place. A map that
    would leave two columns with one name (compared without case, as Spark
    resolves names) is refused.
    """
    folded: dict[str, str] = {}
    for old, new in mapping.items():
        key = old.lower()
        if key in folded and folded[key] != new:
            raise ValueError(f"column {old!r} is mapped twice")
        folded[key] = new
    names = [folded.get(c.lower(), c) for c in df.columns]
    seen: dict[str, str] = {}
    for name in names:
        if name.lower() in seen:
            raise ValueError(f"renaming gives two columns named {name!r}")
        seen[name.lower()] = name
    return df.toDF(*names)
