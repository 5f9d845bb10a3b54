"""Session views.

A session view names a lazy plan so that later SQL steps can refer to it;
nothing is materialized. Stored views are in ``operators.tables``.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def source_view(df: DataFrame, name: str, count: bool = True) -> DataFrame:
    """Register ``df`` as session view ``name``, replacing any view of that name.

    With ``count`` the row count is logged, as a load report; it costs one
    aggregate job whose partial counts are combined before any shuffle.
    Returns the frame read through the view.
    """
    df.createOrReplaceTempView(name)
    view = df.sparkSession.table(name)
    if count:
        log.info("view %s: %d rows", name, view_row_count(df.sparkSession, name))
    return view


def sql_view(
    spark: SparkSession,
    statement: str,
    name: str,
    args: Mapping[str, Any] | None = None,
    count: bool = True,
) -> DataFrame:
    """Run Spark SQL (with named ``args`` bound as parameters) and name the result.

    Steps chain: a later statement can select from ``name``. The plan, not the
    data, is registered, so Catalyst optimizes the chain as one query.
    """
    df = spark.sql(statement, args=dict(args) if args else None)
    return source_view(df, name, count=count)


def view_row_count(spark: SparkSession, name: str) -> int:
    """Exact row count of a view or table, nulls and repeated rows included."""
    return spark.table(name).agg(F.count(F.lit(1)).alias("n")).first()["n"]
