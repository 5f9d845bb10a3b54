"""Table contracts checked as DataFrame jobs.

Parquet tables carry no keys, widths or foreign keys, so the guarantees a
database would enforce on write are checked here before anything is written.
Each check returns the offending rows or keys; an empty result means pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import width_length


def conform_types(df: DataFrame, schema: Mapping[str, str]) -> tuple[DataFrame, DataFrame]:
    """Cast ``df`` to the declared column types and order.

    Returns ``(conformed, rejects)``. Omitted columns are filled with null.
    ``rejects`` has one row per input row and failing column: ``column_name``
    and the original ``value`` as text, plus every input column. A value fails
    when it is not null and its cast is null (``try_cast`` never raises), or
    when a number would lose its fraction; such values become null.
    """
    casts: dict[str, Column] = {}
    numbers = dict(df.dtypes)
    for name, dtype in schema.items():
        if name in df.columns:
            cast = F.col(name).try_cast(dtype)
            if numbers.get(name) in ("double", "float") or numbers.get(name, "").startswith("decimal"):
                whole = dtype.lower() in ("tinyint", "smallint", "int", "integer", "bigint", "long")
                cast = F.when(F.col(name) == F.floor(name), cast) if whole else cast
            casts[name] = cast
        else:
            casts[name] = F.lit(None).cast(dtype)
    conformed = df.select(*[casts[n].alias(n) for n in schema])
    failures = [
        F.when(F.col(n).isNotNull() & casts[n].isNull(), F.struct(F.lit(n).alias("column_name"), F.col(n).cast("string").alias("value")))
        for n in schema
        if n in df.columns
    ]
    rejects = df.select(
        "*", F.explode(F.filter(F.array(*failures), lambda x: x.isNotNull())).alias("_fail")
    ).select("*", "_fail.column_name", "_fail.value").drop("_fail")
    return conformed, rejects


def check_length(df: DataFrame, widths: Mapping[str, int], keep: Sequence[str] = ()) -> DataFrame:
    """Values longer than their declared width, one row per row and column.

    Width is counted in code points after dropping trailing spaces; null
    passes. Output: the ``keep`` columns, ``column_name`` and ``length``. The
    table is scanned once: failures of all columns are gathered into an array
    per row and exploded, instead of one scan per column.
    """
    failures = [
        F.when(width_length(c) > w, F.struct(F.lit(c).alias("column_name"), width_length(c).alias("length")))
        for c, w in widths.items()
    ]
    exploded = df.select(
        *keep, F.explode(F.filter(F.array(*failures), lambda x: x.isNotNull())).alias("_fail")
    )
    return exploded.select(*keep, "_fail.column_name", F.col("_fail.length").cast("int").alias("length"))


def within_widths(widths: Mapping[str, int]) -> Column:
    """True when every listed column fits its width (null passes)."""
    cond = F.lit(True)
    for c, w in widths.items():
        cond = cond & (F.col(c).isNull() | (width_length(c) <= w))
    return cond


def check_primary_key(
    df: DataFrame, keys: Sequence[str], target: DataFrame | None = None
) -> DataFrame:
    """Key problems of a batch: null keys, keys repeated in the batch, keys already in ``target``.

    Output: the key columns, ``problem`` (``null_key``, ``repeated``,
    ``in_target``) and ``n`` the number of batch rows with that key. Repeats
    are found with one aggregation (partial counts combine before the
    shuffle, so a hot key costs one row per map task); the target lookup is a
    semi join of the distinct batch keys.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("_null", any_null)
    nulls = counts.filter("_null").agg(F.sum("n").alias("n")).filter(F.col("n") > 0)
    nulls = nulls.select(*[F.lit(None).cast(df.schema[k].dataType).alias(k) for k in keys], F.lit("null_key").alias("problem"), "n")
    good = counts.filter(~F.col("_null")).drop("_null")
    repeated = good.filter(F.col("n") > 1).select(*keys, F.lit("repeated").alias("problem"), "n")
    out = nulls.unionByName(repeated)
    if target is not None:
        in_target = good.join(target.select(*keys), list(keys), "left_semi")
        out = out.unionByName(in_target.select(*keys, F.lit("in_target").alias("problem"), "n"))
    return out


def check_foreign_key(
    child: DataFrame, child_keys: Sequence[str], parent: DataFrame, parent_keys: Sequence[str]
) -> DataFrame:
    """Child rows whose non-null key has no parent row. A null key passes.

    A left anti join; adaptive execution picks broadcast when the parent's
    measured size allows it and splits a hot child key across tasks.
    """
    cond = None
    parent_renamed = parent.select(*[F.col(p).alias(f"_p_{p}") for p in parent_keys])
    for c, p in zip(child_keys, parent_keys):
        term = child[c] == parent_renamed[f"_p_{p}"]
        cond = term if cond is None else cond & term
    not_null = F.lit(True)
    for c in child_keys:
        not_null = not_null & F.col(c).isNotNull()
    return child.filter(not_null).join(parent_renamed, cond, "left_anti")
