"""Prepare a document collection for training: from raw documents to subword ids.

``run`` applies the stages in order. Each stage takes the session, the
documents that its predecessor kept and the folder of the raw tables. Results
are written between stages, so a lost executor never sends the job back
further than to the last stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.languages import identify_language, language_dictionaries
from quayside.llm.mixing import mix_sources
from quayside.llm.near_duplicates import near_duplicates
from quayside.llm.personal_data import redacted
from quayside.llm.subwords import encode_text, load_vocabulary
from quayside.workspace import staged


def _rows(docs: DataFrame) -> DataFrame:
    """Each document as one struct beside a key that only equal ids with equal texts share."""
    key: Column = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    return docs.select(F.struct("*").alias("doc"), key.alias("key"), "text", "source")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language is unclear, and texts without letters."""
    language = identify_language("text", language_dictionaries(docs))
    return docs.select(F.struct("*").alias("doc"), language.alias("language")).filter("language.accepted").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: that with the smallest id."""
    rows = _rows(docs)
    kept = near_duplicates(rows, "key", "text").filter("kept").select("key")
    return rows.select("key", "doc").join(kept, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count their characters anew."""
    clean = docs.withColumn("text", redacted("text"))
    return clean.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else clean


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    rows = _rows(docs)
    copies = mix_sources(rows, "key").groupBy("key").agg(F.max("copies").cast("int").alias("copies")).filter("copies > 0")
    taken = rows.select("key", "doc").join(copies, "key")
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy")).select("doc.*")


def encode_subwords(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the subword ids of each text as ``ids``."""
    return docs.withColumn("ids", encode_text("text", load_vocabulary()))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data redaction", redact_personal_data),
    ("source mixing", mix_to_target_weights),
    ("subword encoding", encode_subwords),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the raw table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), "pipeline")
    return STAGES[-1][1](spark, docs, sf_dir)
