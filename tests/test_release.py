"""Rows that wait for their parent, over restarts and in any order of arrival."""

import os

import pytest

from quayside.streaming.jobs import file_stream
from quayside.streaming.release import release_when_known
from quayside.workspace import new_run_folder

CHILD, PARENT = "ref string, owner long, note string", "owner long, name string"
CHILDREN = [("a", 1, None), ("a", 1, None), ("a", 1, "new"), ("b", None, "x"), ("b", None, "x"), ("c", 2, "y"), ("d", 9, "orphan"), ("e", 1, "z")]
PARENTS = [(1, "one"), (1, "one again"), (2, None), (None, "nobody")]
RELEASED = [("a", 1, None), ("a", 1, "new"), ("b", None, "x"), ("c", 2, "y"), ("e", 1, "z")]


@pytest.mark.parametrize("first", ["children", "parents"])
def test_rows_are_released_once_in_either_order(spark, first):
    root = new_run_folder(spark, "release-test")
    sink, drops = f"{root}/out", {"children": (CHILDREN, CHILD), "parents": (PARENTS, PARENT)}
    for name, (_, schema) in drops.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}/none")
    streams = [file_stream(spark, f"{root}/{name}", drops[name][1]) for name in drops]
    for step, name in enumerate(sorted(drops, reverse=first == "parents")):
        rows, schema = drops[name]
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}/all")
        release_when_known(*streams, "owner", sink, f"{root}/checkpoint")
        found = {tuple(r) for r in spark.read.schema(CHILD).parquet(sink).collect()}
        assert found <= set(RELEASED) and (step or len(found) < len(RELEASED))
    # The same rows again, in new files, change nothing.
    spark.createDataFrame(CHILDREN, CHILD).write.parquet(f"{root}/children/again")
    release_when_known(*streams, "owner", sink, f"{root}/checkpoint")
    assert sorted((tuple(r) for r in spark.read.schema(CHILD).parquet(sink).collect()), key=str) == sorted(RELEASED, key=str)
    # Waiting rows lie in tables, not in the memory of the stream's tasks.
    assert not os.path.exists(f"{root}/checkpoint/state")
