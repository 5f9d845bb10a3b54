"""Where running counts of streams keep their state."""

import os

from quayside.plans.merchants_publish import run_catalog
from quayside.streaming.jobs import FEED_SCHEMA, STATE_TASKS, count_lines_per_product
from quayside.workspace import new_run_folder


def test_state_has_few_tasks_however_many_the_session_has(spark):
    root, setting = new_run_folder(spark, "state-test"), "spark.sql.shuffle.partitions"
    spark.createDataFrame([("1", "A", f, n) for f in "xy" for n in range(3)], FEED_SCHEMA).write.parquet(f"{root}/drops")
    manifest = spark.createDataFrame([("x", "retail")], "file_name string, product string")
    before = spark.conf.get(setting)
    spark.conf.set(setting, "40")
    try:
        counts = count_lines_per_product(spark, f"{root}/drops", manifest, run_catalog(spark, "state-test"), "m.lines", f"{root}/checkpoint")
        assert {tuple(r) for r in counts.collect()} == {("retail", 3), (None, 3)}
        assert spark.conf.get(setting) == "40"
    finally:
        spark.conf.set(setting, before)
    assert len([d for d in os.listdir(f"{root}/checkpoint/state/0") if d.isdigit()]) == STATE_TASKS
