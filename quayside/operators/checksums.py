"""Checksums of ever smaller parts of a table, to find differences between distant copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits that name the smallest parts.
DEPTH = 3


def row_number(columns: list[str], types: dict[str, str]) -> Column:
    """A 60-bit number of a row's whole content, equal on every system.

    The row is written as text: a hyphen for null, else the length in code
    points, a colon and the value, with times to the microsecond. The number is the first 15 digits of its MD5.
    """
    texts = [F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS") if types[c].startswith("timestamp") else F.col(c).cast("string") for c in columns]
    cells = [F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.conv(F.substring(F.md5(F.concat(*cells)), 1, 15), 16, 10).cast("decimal(38,0)")


def part_of(key: str, digits: int = DEPTH) -> Column:
    """The part that a row belongs to: the first digits of its key's MD5."""
    return F.substring(F.md5(F.coalesce(F.col(key), F.lit(""))), 1, digits)


def checksum_tree(table: DataFrame, key: str, depth: int = DEPTH) -> DataFrame:
    """``part``, ``rows`` and ``checksum`` of the whole table (part ``''``) and of its parts named by 1 to ``depth`` digits.

    Sums do not depend on the order of rows, copies count each time, and a
    part's figures are the sums of those of its parts.
    """
    number = row_number(table.columns, dict(table.dtypes))
    leaves = table.select(part_of(key, depth).alias("leaf"), number.alias("number")).groupBy("leaf")
    leaves = leaves.agg(F.count(F.lit(1)).alias("n"), F.sum("number").cast("decimal(38,0)").alias("total"))
    parts = leaves.select(F.explode(F.transform(F.sequence(F.lit(0), F.lit(depth)), lambda k: F.substring("leaf", F.lit(1), k))).alias("part"), "n", "total")
    return parts.groupBy("part").agg(F.sum("n").alias("rows"), F.sum("total").cast("decimal(38,0)").alias("checksum"))


def differing_parts(one: DataFrame, other: DataFrame, depth: int = DEPTH) -> list[str]:
    """Names of the smallest parts in which two checksum trees differ."""
    leaves = [t.filter(F.length("part") == depth) for t in (one, other)]
    return sorted({r["part"] for side in (leaves[0].subtract(leaves[1]), leaves[1].subtract(leaves[0])) for r in side.select("part").collect()})


def differing_rows(one: DataFrame, other: DataFrame, key: str, depth: int = DEPTH) -> DataFrame:
    """Rows of which two copies of a table hold different numbers, with ``side`` (source or target) and the ``surplus`` there.

    Only rows of parts whose checksums differ are compared.
    """
    parts = differing_parts(checksum_tree(one, key, depth), checksum_tree(other, key, depth), depth)
    signed = [t.filter(part_of(key, depth).isin(parts)).withColumn("_sign", F.lit(s)) for t, s in ((one, 1), (other, -1))]
    counts = signed[0].unionByName(signed[1]).groupBy(*one.columns).agg(F.sum("_sign").alias("_n")).filter("_n <> 0")
    side = F.when(F.col("_n") > 0, "source").otherwise("target").alias("side")
    return counts.select(side, *one.columns, F.abs("_n").alias("surplus"))
