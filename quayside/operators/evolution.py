"""Numbered table versions applied once each, in order, with a history table.

Each version is a Python callable that changes catalog tables with Spark
jobs; there are no scripts to parse. A history table in the default
namespace records every attempt. Running brings the catalog to a target
version: pending versions (those without a successful history row) are
applied in numeric order, gaps allowed; the first failure is recorded and
stops the run, and a later run resumes from there. Parameters every pending
version needs are checked before any version runs.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import functions as F

from quayside.operators.tables import Catalog, create_table, table_append

log = logging.getLogger(__name__)

HISTORY_SCHEMA = {
    "installed_rank": "int",
    "version": "string",
    "description": "string",
    "installed_on": "timestamp_ntz",
    "execution_time": "int",
    "success": "boolean",
}


@dataclass(frozen=True)
class TableVersion:
    number: int
    description: str
    apply: Callable[[Catalog, Mapping[str, str]], None]
    needs: Sequence[str] = field(default_factory=tuple)


def applied_versions(catalog: Catalog, history: str) -> set[int]:
    """Version numbers with a successful history row."""
    if not catalog.exists(history):
        return set()
    number = F.col("version").try_cast("double").alias("number")
    rows = catalog.spark.table(catalog.name(history)).filter(F.col("success")).select(number).distinct().collect()
    return {int(r["number"]) for r in rows if r["number"] is not None and r["number"] % 1 == 0}


def is_blocked(versions: Sequence[TableVersion], applied: set[int]) -> bool:
    """True when a version still to apply is lower than one already applied: applying it now would break the order."""
    ours = {v.number for v in versions}
    return any(number < max(applied & ours, default=0) for number in ours - applied)


def evolve_tables(
    catalog: Catalog,
    versions: Sequence[TableVersion],
    params: Mapping[str, str],
    default_namespace: str,
    target: int | None = None,
) -> list[int]:
    """Apply pending versions up to ``target`` (default: all); return those applied now."""
    history = f"{default_namespace}.schema_version_history"
    ordered = sorted(versions, key=lambda v: v.number)
    numbers = [v.number for v in ordered]
    if len(set(numbers)) != len(numbers):
        raise ValueError("two versions share a number")
    done = applied_versions(catalog, history)
    pending = [v for v in ordered if v.number not in done and (target is None or v.number <= target)]
    missing = sorted({p for v in pending for p in v.needs if not params.get(p)})
    if missing:
        raise ValueError(f"missing parameters {missing}; no version was applied")
    create_table(catalog, history, HISTORY_SCHEMA)
    spark = catalog.spark
    rank = spark.table(catalog.name(history)).count()
    applied = []
    for v in pending:
        rank += 1
        started = time.monotonic()
        ok = True
        try:
            v.apply(catalog, params)
        except Exception:
            ok = False
            raise
        finally:
            row = spark.createDataFrame(
                [(rank, str(v.number), v.description, datetime.now(), int((time.monotonic() - started) * 1000), ok)],
                ", ".join(f"{k} {t}" for k, t in HISTORY_SCHEMA.items()),
            )
            table_append(catalog, history, row)
            log.info("version %s %s", v.number, "applied" if ok else "failed")
        applied.append(v.number)
    return applied


def describe_catalog(catalog: Catalog, namespaces: Sequence[str], skip: Sequence[str] = ()) -> list[tuple[str, str, str, int]]:
    """(object, kind, column, position) for every table and view in the logical namespaces."""
    spark = catalog.spark
    out = []
    for ns in namespaces:
        phys = catalog.namespace(ns)
        if not spark.catalog.databaseExists(phys):
            continue
        for t in spark.catalog.listTables(phys):
            if t.isTemporary or f"{ns}.{t.name}" in skip:
                continue
            kind = "view" if t.tableType == "VIEW" else "table"
            for pos, c in enumerate(spark.table(f"{phys}.{t.name}").columns, start=1):
                out.append((f"{ns}.{t.name}", kind, c, pos))
    return out
