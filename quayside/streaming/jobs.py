"""Streaming ingest, upserts and windowed counts over file drops."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quayside.functions import parse_id, strip_blanks
from quayside.operators.bucketed import BucketedTable
from quayside.operators.tables import Catalog, create_table, rows_between, table_append
from quayside.operators.versions import latest_per_key
from quayside.workspace import session_settings

log = logging.getLogger(__name__)

BatchHook = Callable[[int], None]

FEED_SCHEMA = "RetailerID string, RetailerName string, file_name string, line_no int"
ADDRESS_SCHEMA = (
    "source_ref string, addresstype string, customer_id bigint, status string, address1 string, "
    "address2 string, address3 string, city string, state string, country string, zipcode string, "
    "updated_at timestamp_ntz, extracted_at timestamp_ntz, file_name string"
)


def file_stream(spark: SparkSession, folder: str, schema: str | StructType, max_files: int | None = None) -> DataFrame:
    """Parquet files landing anywhere below ``folder``, read with a declared schema.

    A file is read whole within one micro-batch.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with ``trigger(availableNow=True)``; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


#: Tasks that keep a stream's state. Each has files to write in every batch, however little it holds.
STATE_TASKS = 16
#: State lies on disk, so that it may outgrow the memory of executors. A stream that continues keeps to its first settings.
STATE_SETTINGS = {
    "spark.sql.shuffle.partitions": str(STATE_TASKS),
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def start_batches(stream: DataFrame, batch: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> StreamingQuery:
    """Start to pass what is available in ``stream`` to ``batch``, one micro-batch after the other."""
    return (
        stream.writeStream.outputMode(mode)
        .foreachBatch(batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


LINE_TABLE_SCHEMA = {"file_name": "string", "line_no": "int", "RetailerID": "string", "RetailerName": "string"}


def ingest_feed_stream(
    spark: SparkSession,
    source: str,
    catalog: Catalog,
    sink: str,
    checkpoint: str,
    max_files: int | None = None,
    after_batch: BatchHook | None = None,
) -> None:
    """Append each distinct feed line landing under ``source`` to table ``sink`` exactly once.

    A file is read whole within one batch, so lines read twice collapse
    within the batch. Lines already in the sink are skipped, which makes a
    batch replayed after a stop (written but not yet committed to the
    checkpoint) write nothing twice.
    """
    create_table(catalog, sink, LINE_TABLE_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch.dropDuplicates(["file_name", "line_no"])
        present = rows_between(spark.table(catalog.name(sink)), batch, "file_name").select("file_name", "line_no")
        table_append(catalog, sink, lines.join(present, ["file_name", "line_no"], "left_anti"))
        if after_batch:
            after_batch(batch_id)

    run_available(start_batches(file_stream(spark, source, FEED_SCHEMA, max_files), write, checkpoint))


STAMPED_MERCHANT_SCHEMA = "merchant_id bigint, merchant_name string, name_arrived_at timestamp_ntz, name_file string, name_line int"


def upsert_merchant_stream(
    spark: SparkSession,
    source: str,
    manifest: DataFrame,
    target: BucketedTable,
    checkpoint: str,
    max_files: int | None = None,
    after_batch: BatchHook | None = None,
) -> None:
    """Upsert the newest valid name of each merchant from streamed feed files into ``target``.

    ``target`` keeps the position (file arrival, file, line) of the line each
    name came from, so a batch only replaces a name with a later one: batch
    boundaries, arrival order and replays do not change the result. Stored
    names without a position count as oldest. Only buckets with changed
    merchants are written.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch.withColumn("merchant_id", parse_id("RetailerID")).filter(F.col("merchant_id").isNotNull())
        lines = lines.join(manifest.select("file_name", "arrived_at"), "file_name", "left")
        name = strip_blanks("RetailerName")
        usable = (name != "") & (F.length(name) <= 256)
        stamped = {"merchant_name": name, "name_arrived_at": F.col("arrived_at"), "name_file": F.col("file_name"), "name_line": F.col("line_no")}
        names = lines.select("merchant_id", *[F.when(usable, value).alias(c) for c, value in stamped.items()])
        target.merge(names, ["name_arrived_at", "name_file", "name_line"])
        if after_batch:
            after_batch(batch_id)

    run_available(start_batches(file_stream(spark, source, FEED_SCHEMA, max_files), write, checkpoint))


def count_lines_per_product(
    spark: SparkSession, source: str, manifest: DataFrame, catalog: Catalog, target: str, checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Running count of feed lines per product; returns the final counts.

    The count is a streaming aggregation whose state lives in the
    checkpoint. Each batch appends its updated counts tagged with the batch
    id; the current count of a product is its latest row.
    """
    create_table(catalog, target, {"batch_id": "bigint", "product": "string", "lines": "bigint"})
    stream = file_stream(spark, source, FEED_SCHEMA, max_files).join(
        manifest.select("file_name", "product"), "file_name", "left"
    )
    counts = stream.groupBy("product").agg(F.count(F.lit(1)).alias("lines"))

    def write(batch: DataFrame, batch_id: int) -> None:
        present = spark.table(catalog.name(target)).filter(F.col("batch_id") == batch_id)
        rows = batch.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "product", "lines")
        table_append(catalog, target, rows.join(present, ["batch_id", "product"], "left_anti"))

    with session_settings(spark, STATE_SETTINGS):
        query = start_batches(counts, write, checkpoint, mode="update")
    run_available(query)
    return latest_per_key(spark.table(catalog.name(target)), ["product"], ["batch_id"], ["lines"])


def hourly_extraction_counts(
    spark: SparkSession, source: str, catalog: Catalog, target: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Rows and distinct source refs per hour of extraction, from a stream; nothing dropped as late.

    The stream keeps per (hour, source_ref) counts as state in the
    checkpoint; each batch appends the updated counts with its batch id. The
    result takes the latest count of every (hour, ref) and sums per hour.
    """
    create_table(catalog, target, {"batch_id": "bigint", "window_start": "timestamp_ntz", "source_ref": "string", "rows": "bigint"})
    stream = file_stream(spark, source, ADDRESS_SCHEMA, max_files)
    counts = stream.groupBy(F.window("extracted_at", "1 hour").start.alias("window_start"), "source_ref").agg(
        F.count(F.lit(1)).alias("rows")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        present = spark.table(catalog.name(target)).filter(F.col("batch_id") == batch_id)
        rows = batch.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "window_start", "source_ref", "rows")
        table_append(catalog, target, rows.join(present, ["batch_id", "window_start", "source_ref"], "left_anti"))

    with session_settings(spark, STATE_SETTINGS):
        query = start_batches(counts, write, checkpoint, mode="update")
    run_available(query)
    current = latest_per_key(spark.table(catalog.name(target)), ["window_start", "source_ref"], ["batch_id"], ["rows"])
    return current.groupBy("window_start").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("refs")
    )


def hourly_change_counts_with_watermark(
    spark: SparkSession, source: str, catalog: Catalog, target: str, checkpoint: str, delay: str = "7 days", max_files: int | None = None
) -> DataFrame:
    """Hourly row counts by source change time; rows later than the watermark are dropped.

    Every batch writes the counts of the hours it changed, so hours still open
    are reported too; the latest count of an hour is its result. The watermark
    lets the stream forget closed hours, so its state stays bounded.
    """
    create_table(catalog, target, {"batch_id": "bigint", "window_start": "timestamp_ntz", "window_end": "timestamp_ntz", "rows": "bigint"})
    # Watermarks need a zoned timestamp; the local change time is read as one.
    stream = file_stream(spark, source, ADDRESS_SCHEMA, max_files).withColumn(
        "event_time", F.col("updated_at").cast("timestamp")
    ).withWatermark("event_time", delay)
    counts = stream.groupBy(F.window("event_time", "1 hour")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.col("window.start").cast("timestamp_ntz").alias("window_start"),
        F.col("window.end").cast("timestamp_ntz").alias("window_end"),
        "rows",
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        present = spark.table(catalog.name(target)).filter(F.col("batch_id") == batch_id)
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        table_append(catalog, target, rows.join(present, ["batch_id", "window_start"], "left_anti"))

    with session_settings(spark, STATE_SETTINGS):
        query = start_batches(counts, write, checkpoint, mode="update")
    run_available(query)
    return latest_per_key(spark.table(catalog.name(target)), ["window_start"], ["batch_id"], ["window_end", "rows"])


ADDRESS_CURRENT_COLUMNS = ["source_ref", "customer_id", "status", "address1", "city", "zipcode", "updated_at", "extracted_at", "file_name"]


def upsert_address_stream(
    spark: SparkSession, source: str, target: BucketedTable, checkpoint: str,
    max_files: int | None = None, after_batch: BatchHook | None = None,
) -> None:
    """Keep one current row per source_ref in ``target`` from the streamed extract.

    Each batch keeps its latest row per ref (latest update, then
    extraction, then file) and replaces a stored row only with a later one,
    so a version arriving after a newer one never wins and replays change
    nothing. Only buckets with changed refs are written.
    """
    order = ["updated_at", "extracted_at", "file_name"]

    def write(batch: DataFrame, batch_id: int) -> None:
        target.merge(batch, order)
        if after_batch:
            after_batch(batch_id)

    run_available(start_batches(file_stream(spark, source, ADDRESS_SCHEMA, max_files), write, checkpoint))
