"""Active merchants, undone ingest runs and customer intervals against plain Python."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

from pyspark.sql import functions as F

from quayside.operators.active_keys import count_new_days, last_seen_table
from quayside.plans.customers import customer_history_scd2
from quayside.plans.merchant_activity import active_merchants_by_day, ingest_run_undo_impact
from quayside.sources.tables import read_table
from quayside.workspace import new_run_folder


def _merchant(text):
    text = (text or "").strip()
    return int(text) if text.isascii() and text.isdigit() and len(text) <= 19 and int(text) < 2**63 else None


def _feed(spark, folder):
    rows = {(r["file_name"], r["line_no"]): r for r in read_table(spark, folder, "merchant_feed").collect()}
    arrived = {r["file_name"]: r["arrived_at"] for r in read_table(spark, folder, "feed_files").collect()}
    return list(rows.values()), arrived


def test_active_merchants_equal_brute_force(spark, odd_dir):
    rows, arrived = _feed(spark, odd_dir)
    placed = [(arrived[r["file_name"]].date(), r) for r in rows if r["file_name"] in arrived]
    first, last = min(d for d, _ in placed), max(d for d, _ in placed)
    expected = {}
    for day in (first + timedelta(n) for n in range((last - first).days + 1)):
        current = [r for d, r in placed if day - timedelta(89) <= d <= day]
        merchants = {_merchant(r["RetailerID"]) for r in current} - {None}
        expected[day] = (day, len({r["file_name"] for r in current}), len(current), len(merchants))
    assert sorted(map(tuple, active_merchants_by_day(spark, odd_dir).collect())) == sorted(expected.values())


def test_active_keys_do_not_depend_on_batches(spark):
    draw, start = random.Random(3), date(2025, 1, 1)
    visits = sorted({(draw.randrange(12), start + timedelta(draw.randrange(60))) for _ in range(90)}, key=lambda v: v[1])
    seen, steps = last_seen_table(spark, f"{new_run_folder(spark, 'test')}/seen"), Counter()
    for begin, end in ((0, 1), (1, 25), (25, 60)):
        batch = [v for v in visits if start + timedelta(begin) <= v[1] < start + timedelta(end)]
        for r in count_new_days(seen, spark.createDataFrame(batch, "key long, day date"), 7).collect():
            steps[r["day"]] += r["active"]
    active = 0
    for day in (start + timedelta(n) for n in range(70)):
        active += steps[day]
        assert active == len({k for k, d in visits if day - timedelta(6) <= d <= day})


def test_undone_runs_equal_brute_force(spark, odd_dir):
    rows, arrived = _feed(spark, odd_dir)
    runs = defaultdict(set)
    for r in read_table(spark, odd_dir, "processed_files").filter("status = 'ok'").collect():
        runs[r["run_id"]].add(r["file_name"])
    of_file = defaultdict(list)
    for r in rows:
        of_file[r["file_name"]].append(r)

    def merged(files):
        found = {}
        known = sorted(files, key=lambda f: (f in arrived and arrived[f] is not None, arrived.get(f) or 0, f))
        for f in known:
            for r in sorted(of_file[f], key=lambda r: r["line_no"]):
                key, name = _merchant(r["RetailerID"]), (r["RetailerName"] or "").strip()
                if key is not None:
                    found[key] = name if 0 < len(name) <= 256 else found.get(key)
        return found

    loaded = set().union(*runs.values()) & set(of_file)
    full, expected = merged(loaded), set()
    for run, files in runs.items():
        others = set().union(*(f for r, f in runs.items() if r != run))
        lost = (files & loaded) - others
        rest = merged(loaded - lost)
        expected.add((run, len(lost), len(full.keys() - rest.keys()), sum(full[k] != rest[k] for k in rest)))
    assert set(map(tuple, ingest_run_undo_impact(spark, odd_dir).collect())) == expected
    assert any(removed for _, _, removed, _ in expected) and any(renamed for *_, renamed in expected)


def test_customer_intervals_start_once_and_join_up(spark, odd_dir):
    found = customer_history_scd2(spark, odd_dir).collect()
    assert len({(r["customer_id"], r["valid_from"]) for r in found}) == len(found)
    starts = {(r["customer_id"], r["valid_from"]) for r in found}
    assert all(r["is_current"] if r["valid_to"] is None else (r["customer_id"], r["valid_to"]) in starts for r in found)
    ids = read_table(spark, odd_dir, "cust_customer").select(F.count_distinct("customer_id")).first()[0]
    assert sum(r["is_current"] for r in found) == ids
