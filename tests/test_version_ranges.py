"""Histories of keys that span several ranges of rows, against plain Python."""

import random
from collections import Counter
from itertools import groupby, pairwise

import pytest

from quayside.operators.versions import in_ranges, transitions, version_intervals


@pytest.fixture
def whole_ranges(spark):
    """Keep small ranges apart, as large ones are."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _rows():
    """Key 5 has two thirds of all rows, in long runs of one state; one key is null."""
    draw = random.Random(5)
    hot = [(5, t, "AIP"[t // 300 % 3] if t % 97 else None) for t in range(2000)]
    rows = hot + [(k, t, draw.choice(["A", "I", None])) for k in [None, *range(10)] if k != 5 for t in range(100)]
    draw.shuffle(rows)
    return rows


def _by_key(rows):
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    return [(k, list(own)) for k, own in groupby(ordered, lambda r: r[0])]


def test_a_frequent_key_is_dealt_to_several_ranges(spark, whole_ranges):
    ranged = in_ranges(spark.createDataFrame(_rows(), "k int, t int, s string"), ["k", "t"])
    sizes = sorted(r["count"] for r in ranged.groupBy("_range").count().collect())
    assert len(sizes) >= 6 and sizes[-1] <= 2 * sizes[len(sizes) // 2]
    assert ranged.filter("k = 5").select("_range").distinct().count() >= 4


def test_intervals_across_ranges_equal_brute_force(spark, whole_ranges):
    rows, expected = _rows(), []
    for key, own in _by_key(rows):
        starts = [own[0], *(b for a, b in pairwise(own) if a[2] != b[2])]
        ends = [r[1] for r in starts[1:]] + [None]
        expected += [(key, r[2], r[1], end, end is None) for r, end in zip(starts, ends, strict=True)]
    got = version_intervals(spark.createDataFrame(rows, "k int, t int, s string"), ["k"], ["t"], ["s"], "t")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)


def test_transitions_across_ranges_equal_brute_force(spark, whole_ranges):
    rows = _rows()
    expected = Counter((a[2], b[2]) for _, own in _by_key(rows) for a, b in pairwise(own) if a[2] != b[2])
    got = transitions(spark.createDataFrame(rows, "k int, t int, s string"), ["k"], ["t"], "s")
    assert {(r["from_s"], r["to_s"]): r["transitions"] for r in got.collect()} == expected


def test_empty_history(spark):
    empty = spark.createDataFrame([], "k int, t int, s string")
    assert version_intervals(empty, ["k"], ["t"], ["s"], "t").isEmpty() and transitions(empty, ["k"], ["t"], "s").isEmpty()
