"""File scans and file writes.

CSV drops are read with a header row. Without a schema, types are inferred,
which costs an extra pass over the files; pass ``schema`` to read in one pass.
Fields holding commas, quotes or line breaks are quoted, with ``"`` as escape,
on writing and reading, which is lossless for any text. Headers are checked against the schema
(``enforceSchema`` off), so files with reordered columns fail instead of
being merged by position.
"""

from __future__ import annotations

import logging
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quayside.workspace import new_run_folder

log = logging.getLogger(__name__)

CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
}


def csv_scan(
    spark: SparkSession, path: str, schema: StructType | str | None = None, recursive: bool = True, line_breaks: bool = True
) -> DataFrame:
    """Read a CSV file or directory with a header row.

    Names come from the header. With ``schema`` no inference pass is made and
    the header must match it; without, types are inferred (an extra job over
    the files). Short rows are padded with null, empty fields read as null.
    With ``recursive`` every file below ``path`` is read and folder names are
    not taken as partition columns, as drops land in dated subfolders.

    Quoted fields may hold line breaks, for which each file is read by one
    task. Where the sender rules them out, turn ``line_breaks`` off: large files
    are then split between tasks.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS, multiLine=line_breaks, recursiveFileLookup=recursive)
    if schema is not None:
        return reader.schema(schema).option("enforceSchema", "false").csv(path)
    if not line_breaks:
        return reader.option("inferSchema", "true").csv(path)
    return _scan_with_types(spark, path, recursive)


def _scan_with_types(spark: SparkSession, path: str, recursive: bool) -> DataFrame:
    """Read CSV files whose fields may hold line breaks, with types inferred.

    Spark's own inference opens such files one after the other, which takes
    minutes for thousands of small ones. Here all values are scanned as text
    and written to few files without line breaks, from which types are inferred.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS, multiLine=True, recursiveFileLookup=recursive)
    lines = spark.read.options(multiLine=True, recursiveFileLookup=recursive).schema("line string").csv(path)
    first = lines.select("_metadata.file_path").first()
    if first is None:
        return reader.option("inferSchema", "true").csv(path)
    names = spark.read.options(**CSV_READ_OPTIONS, multiLine=True).csv(unquote(first[0])).columns
    texts = reader.schema(StructType([StructField(n, StringType()) for n in names])).csv(path)
    one_line = [F.regexp_replace(F.col("`" + n.replace("`", "``") + "`"), "[\r\n]", " ").alias(f"c{i}") for i, n in enumerate(names)]
    folder = new_run_folder(spark, "csv-values")
    write_csv(texts.select(*one_line).coalesce(spark.sparkContext.defaultParallelism), folder)
    found = spark.read.options(**CSV_READ_OPTIONS, inferSchema=True).csv(folder).schema
    if all(isinstance(f.dataType, StringType) for f in found):
        return texts
    return reader.schema(StructType([StructField(n, f.dataType) for n, f in zip(names, found, strict=True)])).csv(path)


def parquet_scan(spark: SparkSession, path: str, where: Column | None = None) -> DataFrame:
    """Read a Parquet file or directory; ``where`` is pushed to the scan."""
    df = spark.read.parquet(path)
    return df.filter(where) if where is not None else df


def counted(df: DataFrame, label: str) -> tuple[DataFrame, Observation]:
    """Attach a row counter to ``df`` that fills in when the frame is next run.

    The count rides on the job that writes the data, so no extra pass over
    the input is made just to log how many rows were read.
    """
    obs = Observation(label)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV with a header, quoting text so it reads back unchanged."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)
