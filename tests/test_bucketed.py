"""Merges into bucketed tables, and the change feed made from them."""

from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.types import StructType

from quayside.operators.bucketed import BucketedTable
from quayside.plans.address_changes import CONTENT, RECENCY, publish_address_changes
from quayside.streaming.jobs import FEED_SCHEMA, STAMPED_MERCHANT_SCHEMA, upsert_merchant_stream
from quayside.workspace import new_run_folder

SCHEMA = "k long, v string, at int"


def test_a_merge_writes_only_changed_buckets(spark, monkeypatch):
    table = BucketedTable(spark, new_run_folder(spark, "bucketed"), StructType.fromDDL(SCHEMA), ("k",), 8).create()
    assert table.read().count() == 0
    rows = {k: (k, "a", 5) for k in [*range(60), None]}
    assert table.merge(spark.createDataFrame(list(rows.values()), SCHEMA), ["at"]).count() == 61
    before = table.folders()
    changes = table.merge(spark.createDataFrame([(7, "b", 6), (8, "late", 4), (None, "same", 5)], SCHEMA), ["at"]).collect()
    assert [(tuple(r.old), tuple(r.new)) for r in changes] == [((7, "a", 5), (7, "b", 6))]
    after = table.folders()
    assert sum(before[b] != after[b] for b in before) == 1
    rows[7] = (7, "b", 6)
    assert {tuple(r) for r in table.read().collect()} == set(rows.values()) and table.read().count() == 61

    # A merge that stops before it is listed changes nothing.
    write = DataFrameWriter.parquet

    def stopping(self, path, *args, **kwargs):
        if path.endswith("manifest"):
            raise RuntimeError("stopped")
        return write(self, path, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", stopping)
        with pytest.raises(RuntimeError, match="stopped"):
            table.merge(spark.createDataFrame([(9, "c", 9), (99, "new", 9)], SCHEMA), ["at"])
    assert table.folders() == after and {tuple(r) for r in table.read().collect()} == set(rows.values())


def test_address_changes_equal_a_plain_replay(spark, odd_dir):
    rows = [r.asDict() for r in spark.read.parquet(f"{odd_dir}/cust_address.parquet").distinct().collect()]

    def rank(row):
        return [(row[c] is not None, row[c].encode() if isinstance(row[c], str) else row[c] or 0) if c in CONTENT else row[c] for c in RECENCY]

    current, expected = {}, {}
    for month in sorted({r["extracted_at"].date().replace(day=1) for r in rows}):
        before = dict(current)
        for row in rows:
            if row["extracted_at"].date().replace(day=1) == month:
                ref = row["source_ref"]
                if ref not in current or rank(row) > rank(current[ref]):
                    current[ref] = row
        for ref, row in current.items():
            old = before.get(ref)
            changed = [c for c in CONTENT if old and old[c] != row[c]]
            if old is None or changed:
                expected[ref, month] = ("update" if old else "insert", changed, *[row[c] for c in CONTENT])
    found = publish_address_changes(spark, odd_dir).collect()
    assert len(found) == len(expected)
    assert {(r.source_ref, r.batch_month): tuple(r)[2:] for r in found} == expected


def test_a_merge_adds_only_changed_rows(spark):
    root = new_run_folder(spark, "bucketed")
    table = BucketedTable(spark, root, StructType.fromDDL(SCHEMA), ("k",), 2).create()
    for rows in ([(k, "a", 5) for k in range(60)], [(7, "b", 6), (8, "late", 4)], [(7, "c", 7)]):
        table.merge(spark.createDataFrame(rows, SCHEMA), ["at"])
    files = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    assert files.parquet(f"{root}/rows*").count() == 62
    again = BucketedTable(spark.newSession(), root, table.schema, ("k",), 2).create()
    assert {tuple(r) for r in again.read().filter("k < 9 AND k > 6").collect()} == {(7, "c", 7), (8, "a", 5)}


def test_a_merge_shuffles_given_rows_once(spark, monkeypatch):
    """Rows of one key may repeat: its greatest counts, and finding it takes no shuffle of its own."""
    table = BucketedTable(spark, new_run_folder(spark, "bucketed"), StructType.fromDDL(SCHEMA), ("k",), 8).create()
    table.merge(spark.createDataFrame([(1, "a", 5), (2, "a", 5)], SCHEMA), ["at"])
    plans, write = [], DataFrameWriter.insertInto

    def noting(self, *args, **kwargs):
        plans.append(self._df._jdf.queryExecution().executedPlan().toString())
        return write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "insertInto", noting)
    rows = [(1, "late", 4), (1, "c", 7), (1, "b", 6), (2, "late", 4), (3, "d", None), (3, "e", None)]
    table.merge(spark.createDataFrame(rows, SCHEMA), ["at"])
    assert len(plans) == 1 and plans[0].count("Exchange hashpartitioning") == 1
    assert {tuple(r) for r in table.read().collect()} == {(1, "c", 7), (2, "a", 5), (3, "e", None)}


def test_streamed_merchant_names_are_shuffled_once(spark, monkeypatch):
    root, plans, write = new_run_folder(spark, "merchant-names"), [], DataFrameWriter.insertInto
    lines = [("1", " late ", "a", 2), ("1", "A", "b", 1), ("1", " ", "b", 2), ("2", None, "a", 1), ("x", "B", "a", 3)]
    spark.createDataFrame(lines, FEED_SCHEMA).write.parquet(f"{root}/drops")
    spark.createDataFrame([("b", datetime(2025, 1, 1))], "file_name string, arrived_at timestamp_ntz").write.parquet(f"{root}/manifest")
    manifest = spark.read.parquet(f"{root}/manifest")
    table = BucketedTable(spark, f"{root}/merchants", StructType.fromDDL(STAMPED_MERCHANT_SCHEMA), ("merchant_id",), 4).create()

    def noting(self, *args, **kwargs):
        plans.append(self._df._jdf.queryExecution().executedPlan().toString())
        return write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "insertInto", noting)
    upsert_merchant_stream(spark, f"{root}/drops", manifest, table, f"{root}/checkpoint")
    assert plans and all(plan.count("Exchange hashpartitioning") == 1 for plan in plans)
    assert {tuple(r)[:2] for r in table.read().collect()} == {(1, "A"), (2, None)}
