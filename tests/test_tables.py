import pytest
from pyspark.sql import functions as F

from quayside.operators.evolution import TableVersion, applied_versions, evolve_tables
from quayside.operators.tables import (
    create_table,
    create_view,
    drop_column,
    merge_by_key,
    replace_stored_view,
    table_append,
)
from quayside.plans.merchants_publish import run_catalog


def _rows(spark, n=5):
    return spark.createDataFrame([(i, f"n{i}", f"z{i}") for i in range(n)], "id long, name string, zip string")


def test_append_by_name_and_merge_rerun_is_stable(spark):
    cat = run_catalog(spark, "test-tables")
    create_table(cat, "ns.t", {"id": "bigint", "name": "string"})
    table_append(cat, "ns.t", _rows(spark).select("name", "id", "zip"))
    assert spark.table(cat.name("ns.t")).count() == 5
    upd = spark.createDataFrame([(1, "new"), (9, "nine")], "id long, name string")
    merge_by_key(cat, "ns.t", upd, ["id"])
    merge_by_key(cat, "ns.t", upd, ["id"])
    got = dict((r["id"], r["name"]) for r in spark.table(cat.name("ns.t")).collect())
    assert got == {0: "n0", 1: "new", 2: "n2", 3: "n3", 4: "n4", 9: "nine"}


def test_drop_column_cascade_and_refusals(spark):
    cat = run_catalog(spark, "test-drop")
    create_table(cat, "ns.a", {"id": "bigint", "name": "string", "zip": "string"})
    table_append(cat, "ns.a", _rows(spark))
    create_view(cat, "ns.all_cols", "ns.a")
    create_view(cat, "ns.names", "ns.a", ["id", "name"])
    with pytest.raises(ValueError):
        drop_column(cat, "ns.a", "zip", cascade=False)
    with pytest.raises(ValueError):
        drop_column(cat, "ns.a", "nope", cascade=True)
    assert drop_column(cat, "ns.a", "zip", cascade=True) == ["ns.all_cols"]
    assert spark.table(cat.name("ns.a")).columns == ["id", "name"]
    assert spark.table(cat.name("ns.a")).count() == 5
    assert spark.table(cat.name("ns.names")).count() == 5
    assert not spark.catalog.tableExists(cat.name("ns.all_cols"))


def test_view_columns_fixed_and_redefined(spark):
    cat = run_catalog(spark, "test-views")
    create_table(cat, "ns.t", {"id": "bigint"})
    table_append(cat, "ns.t", spark.range(3))
    create_view(cat, "ns.v", "ns.t")
    spark.sql(f"ALTER TABLE {cat.name('ns.t')} ADD COLUMNS (note string)")
    assert spark.table(cat.name("ns.v")).columns == ["id"]
    replace_stored_view(cat, "ns.v", "ns.t")
    assert spark.table(cat.name("ns.v")).columns == ["id", "note"]


def test_evolve_tables_gaps_parameters_failure_and_rerun(spark):
    cat = run_catalog(spark, "test-evolve")
    cat.ensure_namespace("meta")
    seen = []
    state = {"fail": True}

    def step(n):
        def apply(c, params):
            if n == 3 and state["fail"]:
                raise RuntimeError("planned failure for the test")
            seen.append(n)
        return apply

    versions = [TableVersion(1, "one", step(1)), TableVersion(3, "three", step(3), ("p",)), TableVersion(5, "five", step(5))]
    with pytest.raises(ValueError):
        evolve_tables(cat, versions, {}, "meta")
    assert seen == []
    with pytest.raises(RuntimeError):
        evolve_tables(cat, versions, {"p": "x"}, "meta")
    assert seen == [1] and applied_versions(cat, "meta.schema_version_history") == {1}
    state["fail"] = False
    assert evolve_tables(cat, versions, {"p": "x"}, "meta") == [3, 5]
    assert evolve_tables(cat, versions, {"p": "x"}, "meta") == []
    history = spark.table(cat.name("meta.schema_version_history"))
    assert history.filter(~F.col("success")).count() == 1
