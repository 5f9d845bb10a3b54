"""Catalog tables: namespaces, typed tables, appends, rewrites, column drops, layout.

Tables are external Parquet tables in Spark's catalog: each has an explicit
location, so dropping a catalog entry never deletes data and a rewrite can
finish before the old data is let go. A logical namespace such as ``cust``
maps to a physical catalog namespace (the logical name plus an optional
suffix), so several runs can share one catalog without touching each
other's tables. Check-then-write assumes one writer per table.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

# Rows per Parquet file written by the publishing jobs.
MAX_RECORDS_PER_FILE = 1_000_000

# Table property naming the columns of its base table a stored view reads.
VIEW_COLUMNS_PROPERTY = "quayside.view.columns"
VIEW_BASE_PROPERTY = "quayside.view.base"


@dataclass
class Catalog:
    """Where a run's namespaces and tables live.

    ``root`` is a shared folder holding table data; ``suffix`` is appended to
    every logical namespace to give the physical one.
    """

    spark: SparkSession
    root: str
    suffix: str = ""

    def namespace(self, logical: str) -> str:
        return f"{logical}{self.suffix}"

    def name(self, qualified: str) -> str:
        """Physical name of a logical ``namespace.table`` (or bare table, in ``default``)."""
        ns, _, table = qualified.rpartition(".")
        return f"{self.namespace(ns)}.{table}" if ns else table

    def logical(self, physical_ns: str) -> str:
        if self.suffix and physical_ns.endswith(self.suffix):
            return physical_ns[: -len(self.suffix)]
        return physical_ns

    def ensure_namespace(self, logical: str) -> None:
        phys = self.namespace(logical)
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {phys} LOCATION '{self.root}/{phys}.db'")

    def new_location(self, qualified: str) -> str:
        ns, _, table = qualified.rpartition(".")
        return f"{self.root}/{self.namespace(ns or 'default')}.db/{table}-{uuid.uuid4().hex[:8]}"

    def exists(self, qualified: str) -> bool:
        return self.spark.catalog.tableExists(self.name(qualified))


def _ddl(schema: StructType | Mapping[str, str]) -> str:
    if isinstance(schema, StructType):
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    return ", ".join(f"`{n}` {t}" for n, t in schema.items())


def create_table(
    catalog: Catalog,
    qualified: str,
    schema: StructType | Mapping[str, str],
    if_absent: bool = True,
    partitioned_by: Sequence[str] = (),
) -> str:
    """Create typed table ``qualified`` (and its namespace) and return its physical name.

    With ``if_absent`` an existing table is kept as it is; otherwise an
    existing table is an error.
    """
    ns = qualified.rpartition(".")[0]
    if ns:
        catalog.ensure_namespace(ns)
    phys = catalog.name(qualified)
    clause = "IF NOT EXISTS " if if_absent else ""
    parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    catalog.spark.sql(
        f"CREATE TABLE {clause}{phys} ({_ddl(schema)}) USING parquet{parts} "
        f"LOCATION '{catalog.new_location(qualified)}'"
    )
    return phys


def table_append(catalog: Catalog, qualified: str, df: DataFrame) -> None:
    """Append ``df`` to an existing table, matching columns by name.

    Columns the table lacks are dropped and columns the frame lacks are
    null; values are cast to the table's types.
    """
    phys = catalog.name(qualified)
    target = catalog.spark.table(phys).schema
    cols = []
    for f in target.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    df.select(*cols).write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).insertInto(phys)
    # The write may run in another session (a streaming batch); drop cached listings.
    catalog.spark.catalog.refreshTable(phys)


def replace_table_contents(catalog: Catalog, qualified: str, df: DataFrame) -> None:
    """Replace a table's rows with ``df``, which may read the table itself.

    The new rows are written to a fresh location first; only when that write
    is complete does the table switch to it. Readers see the old rows or the
    new ones, never a mix, and the old files stay untouched.
    """
    phys = catalog.name(qualified)
    location = catalog.new_location(qualified)
    target = catalog.spark.table(phys).schema
    df.select(*[F.col(f.name).cast(f.dataType) for f in target.fields]).write.option(
        "maxRecordsPerFile", MAX_RECORDS_PER_FILE
    ).parquet(location)
    catalog.spark.sql(f"ALTER TABLE {phys} SET LOCATION '{location}'")
    catalog.spark.catalog.refreshTable(phys)


def merge_by_key(catalog: Catalog, qualified: str, updates: DataFrame, keys: Sequence[str]) -> None:
    """Upsert: rows of ``updates`` replace the table's rows with the same key; others stay.

    Keys are unique on both sides. One full outer join reads each side once.
    Rerunning with the same updates leaves the table unchanged.
    """
    current = catalog.spark.table(catalog.name(qualified))
    typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in current.schema.fields]
    old = current.select(*keys, F.struct(*current.columns).alias("_old"))
    new = updates.select(*typed).select(*keys, F.struct(*current.columns).alias("_new"))
    merged = old.join(new, list(keys), "full").select(F.coalesce("_new", "_old").alias("_row"))
    replace_table_contents(catalog, qualified, merged.select("_row.*"))


def create_view(catalog: Catalog, view: str, table: str, columns: Sequence[str] | None = None, distinct: bool = False) -> None:
    """Create stored view ``view`` selecting ``columns`` (default: all now present) of ``table``.

    The column list is fixed at creation and recorded on the view, so a
    later column drop can tell which views depend on the column.
    """
    spark = catalog.spark
    base = catalog.name(table)
    cols = list(columns) if columns is not None else spark.table(base).columns
    select = ", ".join(f"`{c}`" for c in cols)
    props = f"'{VIEW_COLUMNS_PROPERTY}'='{','.join(cols)}', '{VIEW_BASE_PROPERTY}'='{table}'"
    spark.sql(
        f"CREATE VIEW {catalog.name(view)} TBLPROPERTIES ({props}) AS "
        f"SELECT {'DISTINCT ' if distinct else ''}{select} FROM {base}"
    )


def replace_stored_view(catalog: Catalog, view: str, table: str, columns: Sequence[str] | None = None, distinct: bool = False) -> None:
    """Drop stored view ``view`` if present and define it again over ``table``."""
    catalog.spark.sql(f"DROP VIEW IF EXISTS {catalog.name(view)}")
    create_view(catalog, view, table, columns, distinct)


def _view_properties(spark: SparkSession, phys_view: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {phys_view}").collect()
    return {r["key"]: r["value"] for r in rows}


def dependent_views(catalog: Catalog, table: str, column: str) -> list[str]:
    """Logical names of stored views in the table's namespace that read ``column`` of ``table``."""
    spark = catalog.spark
    ns = table.rpartition(".")[0]
    found = []
    for t in spark.catalog.listTables(catalog.namespace(ns)):
        if t.tableType != "VIEW" or t.isTemporary:
            continue
        props = _view_properties(spark, f"{catalog.namespace(ns)}.{t.name}")
        if props.get(VIEW_BASE_PROPERTY) == table and column in props.get(VIEW_COLUMNS_PROPERTY, "").split(","):
            found.append(f"{ns}.{t.name}")
    return found


def finish_swap(catalog: Catalog, table: str) -> bool:
    """Complete the swap of a rewritten ``table`` that stopped half-way; True if there was one to complete.

    The old table gives up its name only when its rewritten copy is complete,
    so a copy without a table of the proper name is ready to take it over.
    """
    spark, new, old = catalog.spark, f"{table}__new", f"{table}__old"
    stopped = catalog.exists(new) and catalog.exists(old) and not catalog.exists(table)
    if stopped:
        spark.sql(f"ALTER TABLE {catalog.name(new)} RENAME TO {catalog.name(table)}")
    if catalog.exists(table) and catalog.exists(old):
        spark.sql(f"DROP TABLE {catalog.name(old)}")
    return stopped


def drop_column(catalog: Catalog, table: str, column: str, cascade: bool = False) -> list[str]:
    """Remove ``column`` from ``table``, keeping every row; returns the views dropped.

    Views that read the column block the change unless ``cascade``, which
    drops them; other views keep working. The table is rewritten without
    the column to a new location, and the copy takes the table's name only when
    it is complete. A drop that stopped at any point can be run again. Dropping
    an absent column is an error.
    """
    spark = catalog.spark
    phys = catalog.name(table)
    if finish_swap(catalog, table) and column not in spark.table(phys).columns:
        return []
    current = spark.table(phys)
    if column not in current.columns:
        raise ValueError(f"column {column!r} does not exist in {table}")
    deps = dependent_views(catalog, table, column)
    if deps and not cascade:
        raise ValueError(f"cannot drop {column!r} from {table}: views {deps} depend on it")
    new, old = f"{table}__new", f"{table}__old"
    kept = [f for f in current.schema.fields if f.name != column]
    spark.sql(f"DROP TABLE IF EXISTS {catalog.name(new)}")  # an incomplete copy; only its catalog entry goes
    create_table(catalog, new, StructType(kept), if_absent=False)
    table_append(catalog, new, current)
    for v in deps:
        spark.sql(f"DROP VIEW IF EXISTS {catalog.name(v)}")
    spark.sql(f"ALTER TABLE {phys} RENAME TO {catalog.name(old)}")
    finish_swap(catalog, table)
    return deps


def rows_between(table: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Rows of ``table`` from the least to the greatest value of ``column`` in ``batch``.

    The scan skips files outside that range. What a batch may repeat is found this
    way without reading all that earlier batches wrote.
    """
    low, high = batch.agg(F.min(column), F.max(column)).first()
    return table.filter(F.col(column).between(F.lit(low), F.lit(high)))


def cluster_by_key(df: DataFrame, path: str, keys: Sequence[str | Column], partitions: int | None = None) -> None:
    """Write ``df`` to Parquet laid out by ``keys``.

    Range partitioning gives each file a narrow key range, and sorting
    within files gives each row group a narrow one, so a lookup on the
    leading key skips files and row groups by their min/max statistics. A
    key holding many rows is split across files by the trailing keys.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).write.option(
        "maxRecordsPerFile", MAX_RECORDS_PER_FILE
    ).parquet(path)


def export_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> str:
    """Write ``df`` as Parquet under ``path`` partitioned by ``partition_by``; return the folder written.

    Each export is a complete version of its own subfolder, which replaces the
    one before as soon as its reader is pointed to it; nothing is ever added
    to an earlier export or deleted from it. Rows are dealt out by partition
    value first, so each value gets few files, large values several, of at
    most ``MAX_RECORDS_PER_FILE`` rows. A null value gets its own folder.
    """
    folder = f"{path.rstrip('/')}/version-{uuid.uuid4().hex}"
    balanced = df.hint("rebalance", *partition_by)
    balanced.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(*partition_by).parquet(folder)
    return folder
