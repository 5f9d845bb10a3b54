"""File scans, session views, product publishing, ordered layout and repeated ingest."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from quayside.functions import normalize_text
from quayside.operators.sampling import stratified_sample
from quayside.operators.tables import cluster_by_key, rows_between
from quayside.operators.views import source_view, sql_view
from quayside.plans.merchants_publish import run_catalog
from quayside.sources.files import csv_scan, write_csv
from quayside.workspace import new_run_folder

TEXTS = ["plain", 'say "so"', "a, b", "two\nlines", " blanks ", "ü中", "back\\slash", None]


def test_csv_keeps_every_text(spark):
    folder = new_run_folder(spark, "test")
    table = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string")
    write_csv(table.filter("id % 2 = 0"), f"{folder}/2025/one")
    write_csv(table.filter("id % 2 = 1"), f"{folder}/2025/two")
    assert sorted(csv_scan(spark, folder, "id int, text string").collect()) == sorted(table.collect())
    assert csv_scan(spark, folder).dtypes == [("id", "int"), ("text", "string")]
    with pytest.raises(Exception, match="(?i)header"):
        csv_scan(spark, folder, "text string, id int").collect()


def test_large_csv_files_are_split_where_fields_have_no_line_breaks(spark):
    folder = new_run_folder(spark, "test")
    write_csv(spark.range(60000).select("id", F.repeat(F.lit("x, "), 30).alias("text")).coalesce(1), folder)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        whole, split = (csv_scan(spark, folder, "id long, text string", line_breaks=b) for b in (True, False))
        assert whole.select(F.spark_partition_id()).distinct().count() == 1
        assert split.select(F.spark_partition_id()).distinct().count() > 3
        assert split.agg(F.count("*"), F.sum("id")).first() == whole.agg(F.count("*"), F.sum("id")).first()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_views_chain_and_replace_each_other(spark):
    source_view(spark.range(10), "test_numbers")
    even = sql_view(spark, "SELECT id FROM test_numbers WHERE id % :n = 0", "test_even", {"n": 2})
    assert [r[0] for r in even.orderBy("id").collect()] == [0, 2, 4, 6, 8]
    assert sql_view(spark, "SELECT sum(id) AS s FROM test_even", "test_sum", count=False).first()["s"] == 20
    assert source_view(spark.range(3), "test_numbers").count() == 3 == spark.table("test_numbers").count()


def test_rows_laid_out_by_key_are_found_in_few_files(spark):
    folder = new_run_folder(spark, "test")
    table = spark.range(8000).select((F.col("id") * 37 % 1000).alias("key"), "id")
    cluster_by_key(table, folder, ["key", "id"], partitions=8)
    found = spark.read.parquet(folder)
    assert sorted(found.collect()) == sorted(table.collect())
    spans = found.groupBy(F.input_file_name()).agg(F.min("key").alias("low"), F.max("key").alias("high")).collect()
    assert len(spans) == 8 and all(sum(s["low"] <= k <= s["high"] for s in spans) <= 2 for k in range(1000))


def test_sampling_by_source_value_first_gives_the_same_sample(spark):
    names = ["Norvalia", " norvalia", "NORVALIA", "Else", None]
    table = spark.createDataFrame([(k, names[k % 5]) for k in range(300)], "id int, country string")
    plain, early = (stratified_sample(table, normalize_text("country"), 20, source=s).collect() for s in (None, "country"))
    assert sorted(plain, key=str) == sorted(early, key=str)
    assert Counter(r["_stratum"] for r in early) == {"norvalia": 20, "else": 20, None: 20}


def test_rows_between_of_an_empty_batch(spark):
    assert rows_between(spark.range(5), spark.range(0), "id").count() == 0
    assert rows_between(spark.range(5), spark.range(2, 4), "id").count() == 2
