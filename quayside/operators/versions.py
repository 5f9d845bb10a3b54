"""Versioned records: latest version per key, validity intervals, transitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.workspace import staged

def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    values: Sequence[str] | None = None,
) -> DataFrame:
    """Per key, the row that is greatest in ``order`` (nulls lowest).

    An aggregation of ``max(struct(order..., row))`` rather than a window:
    partial aggregation keeps one candidate per key per map task, so a key
    holding a large share of the rows never lands whole in one task. Rows
    tied on the whole order are decided by the row values, which is
    deterministic; when they are exact copies the choice does not matter.
    """
    vals = list(values) if values is not None else [c for c in df.columns if c not in keys]
    packed = F.struct(
        *[_as_col(o).alias(f"_o{i}") for i, o in enumerate(order)],
        F.struct(*[F.col(v) for v in vals]).alias("_row"),
    )
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._row.{v}").alias(v) for v in vals])


def latest_with_conflicts(
    df: DataFrame, keys: Sequence[str], stamp: str, values: Sequence[str]
) -> DataFrame:
    """Per key, the latest ``stamp`` and whether distinct rows share it.

    Returns keys, the latest stamp, ``values`` of the greatest row at it, and
    ``conflict``: true when two different rows (compared on ``values``) carry
    the latest stamp. One aggregation finds both the greatest and the least
    row at the latest stamp; they differ exactly when there is a conflict.
    The stamp is negated for the minimum via its microsecond distance from
    the epoch, an order-preserving number.
    """
    row = F.struct(*[F.col(v) for v in values])
    micros = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{stamp}`)")
    hi = F.max(F.struct(F.col(stamp).alias("_s"), row.alias("_row")))
    lo = F.min(F.struct((-micros).alias("_s"), row.alias("_row")))
    agg = df.groupBy(*keys).agg(hi.alias("_hi"), lo.alias("_lo"))
    return agg.select(
        *keys,
        F.col("_hi._s").alias(stamp),
        *[F.col(f"_hi._row.{v}").alias(v) for v in values],
        (~F.col("_hi._row").eqNullSafe(F.col("_lo._row"))).alias("conflict"),
    )


def in_ranges(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Rows written with the range of ``order`` that they fall in, ``_range``.

    Ranges hold about equally many rows, so a key at the head of ``order``
    that has a large share of them spans several ranges.
    """
    return staged(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ordered-rows")


def with_neighbour(ranged: DataFrame, order: Sequence[str], value: Column, following: bool, name: str) -> DataFrame:
    """Add ``value`` of the row before, or after, in the ``order`` of the whole table (nulls lowest).

    ``value`` is never null itself; the new column is null where there is no such row. Each task orders one range. The rows at the ends of ranges, one for each,
    come from a table that is as small as the number of ranges.
    """
    row = F.struct(*order, value.alias("_value"))
    edges = ranged.groupBy("_range").agg((F.min(row) if following else F.max(row)).alias("_edge"))
    across, within = Window.orderBy("_range"), Window.partitionBy("_range").orderBy(*order)
    step = F.lead if following else F.lag
    edges = edges.select("_range", step("_edge._value").over(across).alias("_beyond"))
    inside = ranged.withColumn(name, step(value).over(within))
    return inside.join(F.broadcast(edges), "_range").withColumn(name, F.coalesce(name, "_beyond")).drop("_beyond")


def version_intervals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    compare: Sequence[str],
    start: str,
    carry: Sequence[str] = (),
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    is_current: str | None = "is_current",
) -> DataFrame:
    """Collapse an ordered history into validity intervals.

    Per key, rows are taken ascending in the ``order`` columns (nulls
    lowest); consecutive rows equal in ``compare`` (null equal to null) form
    one version, starting at the first row's ``start``. ``carry`` columns are
    taken from that first row too. Each version ends where the next begins;
    the last stays open (``valid_to`` null) and is the current one.
    """
    whole_order = [*keys, *order]
    used = dict.fromkeys([*whole_order, *compare, *carry, start])
    state, key = F.struct(*dict.fromkeys([*keys, *compare])), F.struct(*keys)
    rows = with_neighbour(in_ranges(df.select(*used), whole_order), whole_order, state, False, "_before")
    starts = staged(rows.filter(~state.eqNullSafe(F.col("_before"))).drop("_before"), "version-starts")
    out = with_neighbour(starts, whole_order, F.struct(key.alias("key"), F.col(start).alias("start")), True, "_next")
    ends = key.eqNullSafe(F.col("_next.key"))
    cols = [*keys, *compare, *carry, F.col(start).alias(valid_from), F.when(ends, F.col("_next.start")).alias(valid_to)]
    return out.select(*cols, *([(~ends).alias(is_current)] if is_current else []))


def transitions(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str) -> DataFrame:
    """Changes of ``value`` between consecutive rows per key, counted by (from, to).

    Rows are taken ascending in the ``order`` columns, nulls lowest. Null
    differs from any value. Output: ``from_<value>``, ``to_<value>``,
    ``transitions``.
    """
    whole_order = [*keys, *order]
    seen = F.struct(F.struct(*keys).alias("key"), F.col(value).alias("value"))
    rows = in_ranges(df.select(*dict.fromkeys([*whole_order, value])), whole_order)
    pairs = with_neighbour(rows, whole_order, seen, False, "_before").filter(
        F.struct(*keys).eqNullSafe(F.col("_before.key")) & ~F.col(value).eqNullSafe(F.col("_before.value"))
    )
    return pairs.groupBy(
        F.col("_before.value").alias(f"from_{value}"), F.col(value).alias(f"to_{value}")
    ).agg(F.count(F.lit(1)).alias("transitions"))
