"""Reports over the customer address extract.

``cust_address`` is the largest raw table. Grouping on normalized text uses a
pattern that keeps Python off the hot path: aggregate on the raw value first
(partial aggregation, whole-stage code generation), normalize the few
distinct raw values that remain, then combine the partial results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions import normalize_text, strip_blanks
from quayside.operators.contracts import check_foreign_key, check_length
from quayside.operators.sampling import stratified_sample
from quayside.operators.skew import split_join
from quayside.operators.versions import latest_per_key
from quayside.sources.files import parquet_scan
from quayside.sources.tables import read_table

ADDRESS_WIDTHS = {
    "addresstype": 5,
    "status": 1,
    "address1": 256,
    "address2": 128,
    "address3": 128,
    "city": 128,
    "state": 128,
    "country": 128,
    "zipcode": 40,
}


def _addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cust_address")


def _compact_blanks(col: str):
    """The value with every white space character removed."""
    return F.regexp_replace(F.col(col), r"(?U)\s", "")


def profile_address_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the extract: non-null count, distinct non-null values, longest text.

    One scan: every row is unpivoted to (column, value text, length), values
    are counted per (column, value) with map-side combining, then per column.
    Text forms of non-string values are exact, so distinctness is preserved.
    """
    df = _addresses(spark, data_dir)
    cells = []
    for field in df.schema.fields:
        is_text = field.dataType.simpleString() == "string"
        cells.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.col(field.name).cast("string").alias("v"),
                (F.length(field.name) if is_text else F.lit(None).cast("int")).alias("len"),
            )
        )
    long = df.select(F.explode(F.array(*cells)).alias("c")).select("c.*")
    per_value = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"), F.max("len").alias("len"))
    return per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("v").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("non_null"),
        F.count("v").alias("distinct_values"),
        F.max("len").cast("int").alias("max_length"),
    )


def late_address_rows(spark: SparkSession, data_dir: str, max_days: int = 7) -> DataFrame:
    """Distinct address rows extracted more than ``max_days`` after their source change."""
    df = _addresses(spark, data_dir)
    late = df.filter(F.col("extracted_at") > F.col("updated_at") + F.make_interval(days=F.lit(max_days))).distinct()
    return late.select(
        "source_ref",
        "updated_at",
        "extracted_at",
        F.expr("timestampdiff(DAY, updated_at, extracted_at)").cast("int").alias("lag_days"),
    )


def orphan_addresses_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct address rows whose customer id has no customer row, per normalized country."""
    df = _addresses(spark, data_dir).distinct()
    parents = read_table(spark, data_dir, "cust_customer").select("customer_id")
    orphans = check_foreign_key(df, ["customer_id"], parents, ["customer_id"])
    per_raw = orphans.groupBy("country").agg(F.count(F.lit(1)).alias("n"))
    return per_raw.groupBy(normalize_text("country").alias("country")).agg(
        F.sum("n").cast("bigint").alias("orphan_rows")
    )


def address_country_state_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts by normalized (country, state), with per-country subtotals and a grand total."""
    df = _addresses(spark, data_dir)
    per_raw = df.groupBy("country", "state").agg(F.count(F.lit(1)).alias("n"))
    normed = per_raw.select(
        normalize_text("country").alias("country"), normalize_text("state").alias("state"), "n"
    )
    rolled = normed.rollup("country", "state").agg(F.sum("n").cast("bigint").alias("rows"), F.grouping_id().alias("_g"))
    return rolled.select(
        F.when(F.col("_g") == 0, 2).when(F.col("_g") == 1, 1).otherwise(0).cast("int").alias("level"),
        "country",
        "state",
        "rows",
    )


def monthly_address_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month of the source change: rows, distinct rows and distinct source refs."""
    df = _addresses(spark, data_dir)
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    month = F.trunc(F.to_date("updated_at"), "month").alias("month")
    return per_row.groupBy(month).agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("source_ref").alias("refs"),
    )


def address_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per address type, ignoring case and outer blanks."""
    df = _addresses(spark, data_dir)
    return df.groupBy(F.upper(strip_blanks("addresstype")).alias("addresstype")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def check_address_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address values over their declared width, one row per row and column."""
    return check_length(_addresses(spark, data_dir), ADDRESS_WIDTHS, keep=["source_ref"])


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest record of every non-null customer id.

    Latest ``updated_at`` wins; ties go to the greater file name, then the
    greater (status, name, title, phone), nulls lowest.
    """
    cust = read_table(spark, data_dir, "cust_customer").filter(F.col("customer_id").isNotNull())
    return latest_per_key(
        cust,
        ["customer_id"],
        ["updated_at", "file_name", "status", "name", "title", "phone"],
        ["status", "name", "title", "phone", "load_date", "updated_at", "file_name"],
    )


def customer_address_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct address row with its customer's current name and status."""
    cust = current_customers(spark, data_dir).select("customer_id", "name", "status")
    addr = _addresses(spark, data_dir).distinct().select("customer_id", "source_ref", "address1", "city", "country")
    joined = split_join(addr, cust, "customer_id")
    return joined.select("customer_id", "name", "status", "source_ref", "address1", "city", "country")


def _place(df: DataFrame, key: str) -> DataFrame:
    """(key, normalized address1, normalized city, zipcode without blanks), nulls left out."""
    raw = df.select(key, "address1", "city", _compact_blanks("zipcode").alias("zip")).filter(
        F.col(key).isNotNull() & F.col("address1").isNotNull() & F.col("city").isNotNull() & F.col("zip").isNotNull()
    ).distinct()
    return raw.select(
        key, normalize_text("address1").alias("a1"), normalize_text("city").alias("ct"), "zip"
    ).distinct()


def member_customer_address_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member address ids and customer address refs that denote the same place."""
    members = _place(read_table(spark, data_dir, "member_address"), "address_id")
    customers = _place(_addresses(spark, data_dir), "source_ref")
    return members.join(customers, ["a1", "ct", "zip"]).select("address_id", "source_ref").distinct()


def approx_distinct_customers_by_country(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct customers per normalized country, from mergeable sketches.

    A HyperLogLog sketch is built per raw country value, the sketches of raw
    values that normalize alike are unioned, and the union is estimated.
    With ``lg_k`` 14 the relative standard error is below 1%.
    """
    df = _addresses(spark, data_dir)
    per_raw = df.groupBy("country").agg(F.hll_sketch_agg("customer_id", lg_k).alias("sk"))
    per_norm = per_raw.groupBy(normalize_text("country").alias("country")).agg(
        F.hll_union_agg("sk", True).alias("sk")
    )
    return per_norm.select("country", F.hll_sketch_estimate("sk").cast("double").alias("customers"))


def approx_address_length_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of address1, address2 and zipcode lengths.

    One pass; each column's quantile sketch is built map-side and merged, so
    nothing is sorted. Rank error is at most 1/``accuracy`` of the count.
    """
    df = _addresses(spark, data_dir)
    qs = [0.5, 0.9, 0.99]
    cols = ["address1", "address2", "zipcode"]
    agg = df.agg(*[F.percentile_approx(F.length(c), qs, accuracy).alias(c) for c in cols])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("q")) for c in cols])
    return agg.select(F.explode(rows).alias("r")).select(
        "r.column_name",
        F.col("r.q")[0].cast("int").alias("p50"),
        F.col("r.q")[1].cast("int").alias("p90"),
        F.col("r.q")[2].cast("int").alias("p99"),
    )


def sample_addresses_by_country(spark: SparkSession, data_dir: str, per_country: int = 100, seed: int = 17) -> DataFrame:
    """Up to ``per_country`` random distinct address rows from each normalized country."""
    df = _addresses(spark, data_dir)
    sample = stratified_sample(df, normalize_text("country"), per_country, seed, source="country")
    return sample.select(F.col("_stratum").alias("country"), "source_ref", "updated_at", "extracted_at")


def latest_address_per_ref(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of each source record: latest update, then latest extraction, then file."""
    vals = ["customer_id", "status", "address1", "city", "country", "zipcode", "updated_at"]
    return latest_per_key(
        _addresses(spark, data_dir), ["source_ref"], ["updated_at", "extracted_at", "file_name"], vals
    )


def address_dedup_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address rows grouped into places per customer after text normalization.

    Rows are first counted per raw (customer, address1, city, zip, ref), so
    repeated rows and versions cost one normalization each.
    """
    df = _addresses(spark, data_dir).filter(F.col("customer_id").isNotNull() & F.col("address1").isNotNull())
    raw = df.groupBy(
        "customer_id", "address1", "city", _compact_blanks("zipcode").alias("zipcode_norm"), "source_ref"
    ).agg(F.count(F.lit(1)).alias("n"))
    normed = raw.select(
        "customer_id",
        normalize_text("address1").alias("address1_norm"),
        normalize_text("city").alias("city_norm"),
        "zipcode_norm",
        "source_ref",
        "n",
    )
    return normed.groupBy("customer_id", "address1_norm", "city_norm", "zipcode_norm").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count_distinct("source_ref").alias("refs")
    )


def customers_without_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer ids that never occur on an address row."""
    ids = read_table(spark, data_dir, "cust_customer").select("customer_id").filter(F.col("customer_id").isNotNull())
    # Distinct first: one bulk customer owns a large share of the rows.
    used = _addresses(spark, data_dir).select("customer_id").distinct()
    return ids.distinct().join(used, "customer_id", "left_anti")


def top_customers_by_addresses(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` customers by distinct source refs; ties go to the smaller id."""
    df = _addresses(spark, data_dir).filter(F.col("customer_id").isNotNull())
    refs = df.select("customer_id", "source_ref").distinct().groupBy("customer_id").agg(F.count(F.lit(1)).alias("refs"))
    best = refs.orderBy(F.col("refs").desc(), F.col("customer_id").asc()).limit(top)
    w = Window.orderBy(F.col("refs").desc(), F.col("customer_id").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "refs")


def check_address_customer_fk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (source_ref, customer_id) whose customer id has no customer row."""
    pairs = _addresses(spark, data_dir).select("source_ref", "customer_id").distinct()
    parents = read_table(spark, data_dir, "cust_customer").select("customer_id")
    return check_foreign_key(pairs, ["customer_id"], parents, ["customer_id"])


def scan_addresses_parquet(spark: SparkSession, data_dir: str, country: str = "Norvalia") -> DataFrame:
    """Address rows of one country, read with the filter pushed into the Parquet scan."""
    df = parquet_scan(spark, f"{data_dir.rstrip('/')}/cust_address.parquet", F.col("country") == F.lit(country))
    return df.select("source_ref", "customer_id", "city", "extracted_at")


def check_member_address_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplied member address keys that are null or on more than one row.

    ``rows`` counts the rows with the key, copies included; ``versions`` the
    distinct rows among them.
    """
    df = read_table(spark, data_dir, "member_address")
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = per_row.groupBy("address_id").agg(
        F.sum("copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    flagged = per_key.filter(F.col("address_id").isNull() | (F.col("rows") > 1))
    return flagged.select(
        "address_id",
        F.when(F.col("address_id").isNull(), F.lit("null_key")).otherwise(F.lit("repeated")).alias("problem"),
        "rows",
        "versions",
    )


# Reference SQL (DuckDB dialect) stating the results of the reports above.
LATE_ADDRESS_ROWS_SQL = """
SELECT source_ref, updated_at, extracted_at, (date_diff('microsecond', updated_at, extracted_at) // 86400000000)::INT AS lag_days
FROM (SELECT DISTINCT * FROM cust_address)
WHERE extracted_at > updated_at + INTERVAL 7 DAY
"""

MONTHLY_ADDRESS_CHANGES_SQL = """
SELECT date_trunc('month', updated_at)::DATE AS month, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS versions,
       count(DISTINCT source_ref)::BIGINT AS refs
FROM (SELECT *, count(*) AS copies FROM cust_address GROUP BY ALL) GROUP BY 1
"""

CHECK_ADDRESS_LENGTHS_SQL = " UNION ALL ".join(
    f"SELECT source_ref, '{c}' AS column_name, length(rtrim({c}, ' '))::INT AS length "
    f"FROM cust_address WHERE length(rtrim({c}, ' ')) > {w}"
    for c, w in ADDRESS_WIDTHS.items()
)

CUSTOMERS_WITHOUT_ADDRESS_SQL = """
SELECT DISTINCT customer_id FROM cust_customer c
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cust_address a WHERE a.customer_id = c.customer_id)
"""

TOP_CUSTOMERS_BY_ADDRESSES_SQL = """
SELECT row_number() OVER (ORDER BY refs DESC, customer_id)::INT AS rank, customer_id, refs FROM (
  SELECT customer_id, count(DISTINCT source_ref)::BIGINT AS refs FROM cust_address
  WHERE customer_id IS NOT NULL GROUP BY customer_id)
ORDER BY refs DESC, customer_id LIMIT 20
"""

CHECK_ADDRESS_CUSTOMER_FK_SQL = """
SELECT DISTINCT source_ref, customer_id FROM cust_address a
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cust_customer c WHERE c.customer_id = a.customer_id)
"""

SCAN_ADDRESSES_PARQUET_SQL = """
SELECT source_ref, customer_id, city, extracted_at FROM cust_address WHERE country = 'Norvalia'
"""

CHECK_MEMBER_ADDRESS_KEYS_SQL = """
SELECT address_id, CASE WHEN address_id IS NULL THEN 'null_key' ELSE 'repeated' END AS problem,
       sum(copies)::BIGINT AS rows, count(*)::BIGINT AS versions
FROM (SELECT *, count(*) AS copies FROM member_address GROUP BY ALL)
GROUP BY address_id HAVING address_id IS NULL OR sum(copies) > 1
"""

LATEST_ADDRESS_PER_REF_SQL = """
SELECT source_ref, customer_id, status, address1, city, country, zipcode, updated_at FROM cust_address
QUALIFY row_number() OVER (PARTITION BY source_ref ORDER BY updated_at DESC, extracted_at DESC,
  file_name DESC NULLS LAST, customer_id DESC NULLS LAST, status DESC NULLS LAST, address1 DESC NULLS LAST,
  city DESC NULLS LAST, country DESC NULLS LAST, zipcode DESC NULLS LAST) = 1
"""
