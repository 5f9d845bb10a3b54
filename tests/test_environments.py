"""Environments continued from their own history, and table changes that stop half-way."""

import pytest

from quayside.operators import tables
from quayside.operators.evolution import HISTORY_SCHEMA
from quayside.operators.tables import create_table, create_view, drop_column, table_append
from quayside.plans.environments import HISTORY_TABLE, STRUCTURE_VERSIONS, migrate_environments
from quayside.plans.merchants_publish import run_catalog


def environment(spark, *attempts):
    """An environment with two addresses where version 101 succeeded; ``attempts`` are (version, success)."""
    catalog = run_catalog(spark, "environment")
    create_table(catalog, HISTORY_TABLE, HISTORY_SCHEMA)
    table_append(catalog, HISTORY_TABLE, spark.createDataFrame([(v, ok) for v, ok in attempts], "version string, success boolean"))
    for version in STRUCTURE_VERSIONS:
        if (str(version.number), True) in attempts:
            version.apply(catalog, {})
            if version.number == 101:
                rows = spark.createDataFrame([(1, 7, "01234"), (2, None, None)], "address_id long, customer_id long, zipcode string")
                table_append(catalog, "cust.address", rows)
    return catalog


def test_environments_continue_where_they_stand(spark):
    done = [(v, True) for v in ("100", "101", "102", "104", "105")]
    catalogs = {
        "behind": environment(spark, *done[:3], ("104", False), ("7b", True)),
        "blocked": environment(spark, *done[:2], done[3]),
        "new": environment(spark),
        "ready": environment(spark, *done),
    }
    found = {r["environment"]: r for r in migrate_environments(spark, catalogs).collect()}
    assert {k: (r.outcome, r.applied, r.customer_rows, r.address_rows) for k, r in found.items()} == {
        "behind": ("migrated", ["104", "105"], 0, 2),
        "blocked": ("blocked", [], 0, 2),
        "new": ("migrated", ["100", "101", "102", "104", "105"], 0, 0),
        "ready": ("current", [], 0, 2),
    }
    assert all("zipcode" not in r.address_columns for r in found.values())
    assert not catalogs["blocked"].exists("cust.test_view_customer_address")
    assert spark.table(catalogs["blocked"].name(HISTORY_TABLE)).count() == 3
    again = migrate_environments(spark, catalogs).collect()
    assert [r.outcome for r in again] == ["current", "blocked", "current", "current"]


@pytest.mark.parametrize("stop", ["after the copy", "after the old table gave up its name"])
def test_a_stopped_column_drop_can_run_again(spark, monkeypatch, stop):
    catalog = run_catalog(spark, "stopped-drop")
    create_table(catalog, "cust.t", {"a": "bigint", "b": "string"})
    table_append(catalog, "cust.t", spark.createDataFrame([(1, "x"), (2, None)], "a long, b string"))
    create_view(catalog, "cust.only_a", "cust.t", ["a"])

    def stopping(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        if stop == "after the copy":
            patch.setattr(tables, "table_append", lambda *args: (table_append(*args), stopping()))
        else:
            finish = tables.finish_swap
            patch.setattr(tables, "finish_swap", lambda *args: stopping() if catalog.exists("cust.t__old") else finish(*args))
        with pytest.raises(RuntimeError, match="stopped"):
            drop_column(catalog, "cust.t", "b")
    drop_column(catalog, "cust.t", "b")
    for name in ("cust.t", "cust.only_a"):
        assert sorted(tuple(r) for r in spark.table(catalog.name(name)).collect()) == [(1,), (2,)]
    assert not catalog.exists("cust.t__old") and not catalog.exists("cust.t__new")
