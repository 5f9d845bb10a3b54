"""Histories with late versions against one rebuild for every moment of knowledge."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

from quayside.operators.known_history import history_as_known
from quayside.plans.customers import customer_history_as_known
from quayside.sources.tables import read_table


def _rank(row):
    return tuple((v is not None, v or "") for v in row)


def _rebuilt(rows):
    """Versions of one key: rows are (moment, order and compared values)."""
    held = {}
    for moment, *row in rows:
        held[moment] = max(held.get(moment, row), row, key=_rank)
    versions = []
    for moment in sorted(held):
        if not versions or versions[-1][0] != tuple(held[moment][1:]):
            versions.append((tuple(held[moment][1:]), moment))
    ends = [start for _, start in versions[1:]] + [None]
    return {(*values, start, end) for (values, start), end in zip(versions, ends, strict=True)}


def _expected(rows):
    """Rows are (key, known, moment, order, compared values...)."""
    of_key, out = defaultdict(list), []
    for key, *row in rows:
        if key is not None:
            of_key[key].append(row)
    for key, own in of_key.items():
        since = {}
        for known in sorted({r[0] for r in own}):
            now = _rebuilt([r[1:] for r in own if r[0] <= known])
            out += [(key, *v, since.pop(v), known) for v in list(since) if v not in now]
            since.update({v: known for v in now if v not in since})
        out += [(key, *v, begun, None) for v, begun in since.items()]
    return sorted(out, key=repr)


def _found(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_any_arrival_order_equals_rebuilding(spark):
    draw, day = random.Random(7), datetime(2025, 1, 1)
    rows = [
        (draw.choice([1, 1, 1, 2, 3, None]), day + timedelta(draw.randrange(40)), day + timedelta(draw.randrange(25)), draw.choice(["f", "g", None]), draw.choice(["A", "", None]), draw.choice(["x", None]))
        for _ in range(400)
    ]
    rows += rows[:50]
    schema = "id long, known timestamp_ntz, at timestamp_ntz, file string, status string, name string"
    for order in (rows, rows[::-1]):
        got = history_as_known(spark.createDataFrame(order, schema), "id", "at", "known", ["file"], ["status", "name"])
        assert got.columns == ["id", "status", "name", "valid_from", "valid_to", "known_from", "known_to"]
        assert _found(got) == _expected(rows)
    assert _found(history_as_known(spark.createDataFrame([], schema), "id", "at", "known", ["file"], ["status"])) == []


def test_late_version_splits_an_interval_and_keeps_the_old_one(spark):
    rows = [(1, 1, 10, "A"), (1, 2, 30, "A"), (1, 3, 20, "B")]
    got = history_as_known(spark.createDataFrame(rows, "id int, known int, at int, status string"), "id", "at", "known", [], ["status"])
    assert set(map(tuple, got.collect())) == {
        (1, "A", 10, None, 1, 3), (1, "A", 10, 20, 3, None), (1, "B", 20, 30, 3, None), (1, "A", 30, None, 3, None)
    }


def test_customers_as_known_equal_rebuilding(spark, odd_dir):
    values = ["status", "name", "title", "phone"]
    arrived = {r["file_name"]: r["arrived_at"] for r in read_table(spark, odd_dir, "feed_files").collect()}
    customers = read_table(spark, odd_dir, "cust_customer")
    rows = [(r["customer_id"], arrived[r["file_name"]], r["updated_at"], r["file_name"], *[r[v] for v in values]) for r in customers.collect() if r["file_name"] in arrived]
    assert _found(customer_history_as_known(spark, odd_dir)) == _expected(rows)
