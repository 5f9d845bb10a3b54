"""Corpus operators applied to the raw tables ``documents`` and ``embeddings``.

Each function takes the session and the folder of the raw tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.columns import is_held_out
from quayside.llm.exact_search import top_inner_products
from quayside.llm.languages import identify_language, language_dictionaries
from quayside.llm.licenses import license_notices
from quayside.llm.mixing import mix_sources
from quayside.llm.near_duplicates import near_duplicates
from quayside.llm.neighbours import nearest_neighbours
from quayside.llm.ngram_join import ngram_classes
from quayside.llm.personal_data import personal_data
from quayside.llm.repeated_passages import remove_repeated_passages
from quayside.llm.subwords import decode_ids, encode_text, load_vocabulary
from quayside.llm.token_alignment import TokenizerPair, align_tokens
from quayside.llm.toxicity import toxic_words, toxicity
from quayside.llm.whitening import whiten


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicates of every document, and whether it is the one to keep."""
    return near_duplicates(_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = _documents(spark, data_dir)
    dictionaries = language_dictionaries(docs.filter(F.col("doc_id").isNotNull() & ~is_held_out("doc_id")))
    found = docs.select("doc_id", is_held_out("doc_id").alias("held_out"), identify_language("text", dictionaries).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score", "found.accepted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mix_sources(_documents(spark, data_dir)).drop("copies")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    base = ("email", "ip", "card", "phone")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = _documents(spark, data_dir).select("doc_id", personal_data("text").alias("found"))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in base]
    based = F.filter("found", lambda s: s["kind"].isin(*base))
    return found.select("doc_id", *counts, F.sha2(listed(based), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def document_subwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subword ids of every document, and whether decoding restores its text."""
    vocabulary = load_vocabulary()
    coded = _documents(spark, data_dir).select("doc_id", "text", encode_text("text", vocabulary).alias("ids"))
    restored = decode_ids("ids", vocabulary).eqNullSafe(F.col("text"))
    return coded.select("doc_id", "ids", F.coalesce(F.size("ids"), F.lit(0)).alias("n_ids"), restored.alias("restored"))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest integer inner products of every fiftieth vector with all others."""
    return top_inner_products(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "id % 50 = 0", k=5)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours, as the index finds them, of every hundredth vector."""
    return nearest_neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "id % 100 = 0", k=10)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them."""
    docs, labels = _documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    weights = toxic_words(docs, labels.filter(~is_held_out("doc_id")))
    judged = docs.select("doc_id", is_held_out("doc_id").alias("held_out"), toxicity("text", weights).alias("found"))
    predicted = (F.col("found.score") >= 0.3).cast("int").alias("predicted")
    return judged.select("doc_id", "held_out", "found.score", predicted, F.size("found.passages").alias("n_passages"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur elsewhere too."""
    return remove_repeated_passages(_documents(spark, data_dir)).drop("kept_text")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that documents name in their texts."""
    return license_notices(_documents(spark, data_dir))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how common the matches are."""
    found = align_tokens(_documents(spark, data_dir), TokenizerPair.load())
    sizes = [F.size(f"{side}_ids").cast("long").alias(f"n_{side}") for side in "ab"]
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return found.select("doc_id", *sizes, "n_groups", "n_links", "n_best", "count_sum", digest)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector along the sixteen leading components of the collection, with variance 1 each."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def ngram_join_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of every document under links between sets of 4-word n-grams that overlap by 85% or more."""
    return ngram_classes(_documents(spark, data_dir))
