import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quayside.operators.audit import reconcile, reconcile_counts
from quayside.operators.contracts import check_foreign_key, check_length, check_primary_key, conform_types
from quayside.operators.graph import linked_components
from quayside.operators.identity import assign_identity
from quayside.operators.rename import rename_columns
from quayside.operators.sampling import stratified_sample
from quayside.operators.versions import latest_per_key, transitions, version_intervals


def test_rename_by_map_ignores_case_and_absent_names(spark):
    df = spark.createDataFrame([("1", "a", 7)], "RetailerID string, RetailerName string, x int")
    out = rename_columns(df, {"retailerid": "merchant_id", "RETAILERNAME": "merchant_name", "store_code": "store_id"})
    assert out.columns == ["merchant_id", "merchant_name", "x"]
    swapped = rename_columns(df, {"RetailerID": "RetailerName", "RetailerName": "RetailerID"})
    assert swapped.columns == ["RetailerName", "RetailerID", "x"]
    with pytest.raises(ValueError):
        rename_columns(df, {"RetailerID": "x"})


def test_reconcile_set_difference_with_nulls_and_repeats(spark):
    src = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "id long, name string")
    from decimal import Decimal

    tgt = spark.createDataFrame([(Decimal(1), "a"), (Decimal(2), None), (Decimal(4), "d")], "key decimal(20,0), label string")
    got = sorted((r["side"], int(r["id"]), r["name"]) for r in reconcile(src, tgt).collect())
    assert got == [("source", 3, "c"), ("target", 4, "d")]


def test_reconcile_counts_matches_brute_force(spark):
    rng = random.Random(3)
    a = [(rng.randint(0, 5), rng.choice(["x", "y", None])) for _ in range(60)]
    b = [(rng.randint(0, 5), rng.choice(["x", "y", None])) for _ in range(40)]
    sa, sb = spark.createDataFrame(a, "id long, n string"), spark.createDataFrame(b, "id long, n string")
    got = {(r["id"], r["n"]): (r["source_count"], r["target_count"]) for r in reconcile_counts(sa, sb).collect()}
    ca, cb = Counter(a), Counter(b)
    want = {k: (ca[k], cb[k]) for k in set(ca) | set(cb) if ca[k] != cb[k]}
    assert got == want


def test_conform_types_reports_values_that_do_not_cast(spark):
    df = spark.createDataFrame([("1", "2026-01-05"), ("1.5", "bad"), (None, None), ("99999999999", "2026-02-30")], "id string, d string")
    conformed, rejects = conform_types(df, {"id": "bigint", "d": "date", "extra": "string"})
    assert conformed.columns == ["id", "d", "extra"]
    got = sorted((r["column_name"], r["value"]) for r in rejects.collect())
    assert got == [("d", "2026-02-30"), ("d", "bad"), ("id", "1.5")]


def test_check_length_uses_width_after_trailing_spaces(spark):
    df = spark.createDataFrame([(1, "ab", "x"), (2, "ab   ", "xy"), (3, " ab", None), (4, "abc", "é")], "k int, a string, b string")
    got = sorted((r["k"], r["column_name"], r["length"]) for r in check_length(df, {"a": 2, "b": 1}, ["k"]).collect())
    assert got == [(2, "b", 2), (3, "a", 3), (4, "a", 3)]


def test_check_primary_key_null_repeated_and_in_target(spark):
    batch = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,), (3,)], "k long")
    target = spark.createDataFrame([(3,), (9,)], "k long")
    got = sorted((r["problem"], r["k"], r["n"]) for r in check_primary_key(batch, ["k"], target).collect())
    assert got == sorted([("null_key", None, 2), ("repeated", 1, 2), ("in_target", 3, 1)], key=lambda t: (t[0], t[1] or 0))


def test_check_foreign_key_passes_nulls_and_flags_missing_parents(spark):
    child = spark.createDataFrame([(1, 10), (2, None), (3, 11), (4, 12)], "id int, fk long")
    parent = spark.createDataFrame([(10,), (10,), (12,)], "pk long")
    assert sorted(r["id"] for r in check_foreign_key(child, ["fk"], parent, ["pk"]).collect()) == [3]
    empty = spark.createDataFrame([], "pk long")
    assert sorted(r["id"] for r in check_foreign_key(child, ["fk"], empty, ["pk"]).collect()) == [1, 3, 4]


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_assign_identity_is_gap_free_and_ordered(spark, partitions):
    rng = random.Random(partitions)
    rows = [(rng.randint(0, 50), f"r{i}") for i in range(200)]
    df = spark.createDataFrame(rows, "t int, ref string").repartition(5)
    out = assign_identity(df, ["t", "ref"], "id", start_after=10, partitions=partitions).collect()
    got = sorted((r["id"], r["t"], r["ref"]) for r in out)
    want = [(i + 11, t, ref) for i, (t, ref) in enumerate(sorted(rows))]
    assert got == want
    with pytest.raises(ValueError):
        assign_identity(df.withColumn("id", F.lit(1)), ["t"], "id")


def test_latest_per_key_matches_brute_force_with_nulls(spark):
    rng = random.Random(5)
    rows = [(rng.randint(1, 6), rng.choice([1, 2, 3]), rng.choice(["a", "b", None]), rng.random()) for _ in range(80)]
    df = spark.createDataFrame(rows, "k int, t int, f string, v double")
    got = {r["k"]: (r["t"], r["f"], r["v"]) for r in latest_per_key(df, ["k"], ["t", "f"]).collect()}
    best = {}
    for k, t, f, v in rows:
        cand = (t, (f is not None, f or ""), v)
        if k not in best or cand > best[k][0]:
            best[k] = (cand, (t, f, v))
    assert got == {k: val for k, (_, val) in best.items()}


def test_version_intervals_and_transitions_match_brute_force(spark):
    rows = [(1, 1, "A"), (1, 2, "A"), (1, 3, "I"), (1, 4, None), (1, 5, None), (1, 6, "A"), (2, 1, "P"), (3, 2, None)]
    df = spark.createDataFrame(rows, "k int, t int, s string")
    got = sorted(
        ((r["k"], r["s"], r["valid_from"], r["valid_to"], r["is_current"])
         for r in version_intervals(df, ["k"], ["t"], ["s"], "t").collect()),
        key=lambda x: (x[0], x[2]),
    )
    assert got == sorted([
        (1, "A", 1, 3, False), (1, "I", 3, 4, False), (1, None, 4, 6, False), (1, "A", 6, None, True),
        (2, "P", 1, None, True), (3, None, 2, None, True),
    ], key=lambda x: (x[0], x[2]))
    moves = {(r["from_s"], r["to_s"]): r["transitions"] for r in transitions(df, ["k"], ["t"], "s").collect()}
    assert moves == {("A", "I"): 1, ("I", None): 1, (None, "A"): 1}


def test_linked_components_match_union_find(spark):
    rng = random.Random(11)
    links = [(rng.randint(1, 40), rng.randint(1, 25)) for _ in range(45)] + [(100, 999)]
    got = {r["e"]: r["component"] for r in linked_components(spark.createDataFrame(links, "e long, a long"), "e", "a").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for e, a in links:
        parent[find(("e", e))] = find(("a", a))
    groups = defaultdict(list)
    for e, _ in links:
        groups[find(("e", e))].append(e)
    want = {e: min(members) for members in groups.values() for e in members}
    assert got == want


def test_stratified_sample_sizes_and_membership(spark):
    rows = [("big", i) for i in range(500)] + [("small", i) for i in range(7)] + [(None, i) for i in range(3)] + [("small", 1)]
    df = spark.createDataFrame(rows, "s string, v int")
    out = stratified_sample(df, F.col("s"), 100).collect()
    sizes = Counter(r["_stratum"] for r in out)
    assert sizes == {"big": 100, "small": 7, None: 3}
    assert all((r["s"], r["v"]) in set(rows) for r in out)
    assert len({(r["s"], r["v"]) for r in out}) == len(out)
