"""Reports over the merchant CSV feed.

The merchant feed arrives as CSV drops; ``merchant_feed`` holds its data
lines as text, one row per line, with lines read twice appearing as exact
copies. A line's id is usable only when it parses as a bigint key (see
``quayside.functions.keys``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import id_state, normalize_text, parse_id, strip_blanks
from quayside.operators.audit import reconcile, reconcile_counts
from quayside.operators.contracts import check_primary_key
from quayside.operators.versions import version_intervals
from quayside.sources.tables import read_table


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct feed lines: one row per (file_name, line_no); copies collapse."""
    return read_table(spark, data_dir, "merchant_feed").dropDuplicates(["file_name", "line_no"])


def valid_lines(feed: DataFrame) -> DataFrame:
    """Feed rows whose id is usable, with the parsed ``merchant_id``."""
    return feed.withColumn("merchant_id", parse_id("RetailerID")).filter(F.col("merchant_id").isNotNull())


def feed_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file: rows (copies included), distinct lines, and lines by id state.

    Copies of a line are equal in every column, so each (file, line) has one
    id state; a first aggregation collapses copies (map-side), a second sums
    per file.
    """
    feed = read_table(spark, data_dir, "merchant_feed")
    per_line = feed.groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("copies"), F.max(id_state("RetailerID")).alias("state")
    )
    return per_line.groupBy("file_name").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("state") == "valid").alias("valid_lines"),
        F.count_if(F.col("state") == "invalid").alias("invalid_lines"),
        F.count_if(F.col("state") == "null").alias("null_lines"),
    )


def conform_merchant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines whose non-null id text does not convert to the bigint key."""
    feed = read_table(spark, data_dir, "merchant_feed")
    bad = feed.filter(F.col("RetailerID").isNotNull() & parse_id("RetailerID").isNull())
    return bad.select("file_name", "line_no", "RetailerID").dropDuplicates(["file_name", "line_no"])


def check_merchant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key problems of the feed as a batch for ``merchant_details``.

    Distinct lines only; lines with non-null unusable ids are left out (they
    are reported by the type check). Problems: ``null_key``, ``repeated`` (an
    id on several lines) and ``in_target`` (an id already served).
    """
    lines = feed_lines(spark, data_dir).select(
        "RetailerID", parse_id("RetailerID").alias("merchant_id")
    )
    usable = lines.filter(F.col("RetailerID").isNull() | F.col("merchant_id").isNotNull()).select("merchant_id")
    target = read_table(spark, data_dir, "merchant_details").select("merchant_id")
    return check_primary_key(usable, ["merchant_id"], target).select("merchant_id", "problem", F.col("n").cast("bigint"))


def duplicate_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines present more than once, with their number of copies."""
    feed = read_table(spark, data_dir, "merchant_feed")
    return (
        feed.groupBy("file_name", "line_no")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def top_feed_merchants(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Merchants making up at least ``min_share`` of the valid feed lines.

    Shares are exact: per-merchant counts are a partial aggregation and the
    total is one scalar, so nothing is estimated and no row is dropped.
    """
    ids = valid_lines(read_table(spark, data_dir, "merchant_feed")).select("merchant_id")
    counts = ids.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("n"))
    total = ids.agg(F.count(F.lit(1)).alias("t")).first()["t"]
    if not total:
        return counts.select("merchant_id", F.lit(None).cast("double").alias("share")).limit(0)
    return counts.select("merchant_id", (F.col("n") / F.lit(float(total))).alias("share")).filter(
        F.col("share") >= min_share
    )


def named_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (merchant_id, name_norm) over valid lines with a non-blank name.

    Names are normalized after the distinct, so the Python normalization runs
    once per distinct (id, name) pair, not once per line.
    """
    feed = valid_lines(read_table(spark, data_dir, "merchant_feed"))
    pairs = feed.select("merchant_id", "RetailerName").filter(F.col("RetailerName").isNotNull()).distinct()
    normed = pairs.select("merchant_id", normalize_text("RetailerName").alias("name_norm"))
    return normed.filter(F.col("name_norm") != "").distinct()


def merchant_name_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants sent under two or more names once case, blanks and Unicode form are ignored."""
    return (
        named_pairs(spark, data_dir)
        .groupBy("merchant_id")
        .agg(F.count(F.lit(1)).alias("names"))
        .filter(F.col("names") >= 2)
    )


def same_name_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized trading names carried by two or more merchant ids."""
    return (
        named_pairs(spark, data_dir)
        .groupBy("name_norm")
        .agg(F.count(F.lit(1)).alias("merchants"))
        .filter(F.col("merchants") >= 2)
    )


def merchant_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name intervals per merchant: one per run of lines carrying the same name.

    Lines are ordered by their file's arrival, then file name and line
    number; lines of files missing from the manifest are left out. Names that
    follow each other within one file all start at its arrival, so a name that returns
    in the same file has two rows with one start.
    """
    lines = valid_lines(feed_lines(spark, data_dir)).filter(F.col("RetailerName").isNotNull())
    lines = lines.withColumn("name_norm", normalize_text("RetailerName")).filter(F.col("name_norm") != "")
    files = read_table(spark, data_dir, "feed_files").select("file_name", "arrived_at")
    ordered = lines.join(files, "file_name")
    hist = version_intervals(
        ordered.withColumn("merchant_name", strip_blanks("RetailerName")),
        keys=["merchant_id"],
        order=["arrived_at", "file_name", "line_no"],
        compare=["name_norm"],
        start="arrived_at",
        carry=["merchant_name"],
        is_current=None,
    )
    return hist.select("merchant_id", "merchant_name", "valid_from", "valid_to")


def _source_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = valid_lines(read_table(spark, data_dir, "merchant_feed"))
    return feed.select("merchant_id", F.col("RetailerName").alias("merchant_name"))


def reconcile_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (id, name) pairs present in only one of feed and served table."""
    target = read_table(spark, data_dir, "merchant_details").select("merchant_id", "merchant_name")
    return reconcile(_source_pairs(spark, data_dir), target)


def reconcile_merchant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, name) rows whose number of copies differs between feed and served table."""
    target = read_table(spark, data_dir, "merchant_details").select("merchant_id", "merchant_name")
    return reconcile_counts(_source_pairs(spark, data_dir), target)


# Reference SQL (DuckDB dialect) stating the results of the reports above.
_VALID_ID_SQL = (
    "(regexp_replace(RetailerID, '^\\s+|\\s+$', '', 'g') ~ '^[0-9]{1,19}$' AND "
    "(length(ltrim(regexp_replace(RetailerID, '^\\s+|\\s+$', '', 'g'), '0')) < 19 OR "
    "ltrim(regexp_replace(RetailerID, '^\\s+|\\s+$', '', 'g'), '0') <= '9223372036854775807'))"
)

FEED_LOAD_QUALITY_SQL = f"""
WITH lines AS (
  SELECT file_name, line_no, count(*) AS copies, any_value(RetailerID) AS RetailerID
  FROM merchant_feed GROUP BY file_name, line_no)
SELECT file_name, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS lines,
  count(*) FILTER (WHERE RetailerID IS NOT NULL AND {_VALID_ID_SQL})::BIGINT AS valid_lines,
  count(*) FILTER (WHERE RetailerID IS NOT NULL AND NOT {_VALID_ID_SQL})::BIGINT AS invalid_lines,
  count(*) FILTER (WHERE RetailerID IS NULL)::BIGINT AS null_lines
FROM lines GROUP BY file_name
"""

CONFORM_MERCHANT_IDS_SQL = f"""
SELECT DISTINCT file_name, line_no, RetailerID FROM merchant_feed
WHERE RetailerID IS NOT NULL AND NOT {_VALID_ID_SQL}
"""

DUPLICATE_FEED_LINES_SQL = """
SELECT file_name, line_no, count(*)::BIGINT AS copies FROM merchant_feed
GROUP BY file_name, line_no HAVING count(*) > 1
"""

RECONCILE_MERCHANTS_SQL = f"""
WITH src AS (
  SELECT DISTINCT CAST(regexp_replace(RetailerID, '^\\s+|\\s+$', '', 'g') AS BIGINT) AS merchant_id,
         RetailerName AS merchant_name
  FROM merchant_feed WHERE RetailerID IS NOT NULL AND {_VALID_ID_SQL}),
tgt AS (SELECT DISTINCT merchant_id, merchant_name FROM merchant_details)
SELECT 'source' AS side, * FROM (SELECT * FROM src EXCEPT SELECT * FROM tgt)
UNION ALL
SELECT 'target' AS side, * FROM (SELECT * FROM tgt EXCEPT SELECT * FROM src)
"""
