"""Trading names that differ by a single character."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans.merchant_feed import named_pairs
from quayside.workspace import staged


def one_character_apart(names: DataFrame) -> DataFrame:
    """Pairs ``name_a`` < ``name_b`` of the distinct, non-blank ``name`` that one edit turns into each other.

    Two such names are equal once a character is left out of one or both, so
    names only meet where they share a hash of such a form.
    """
    places = F.sequence(F.lit(1), F.length("name"))
    shorter = F.transform(places, lambda k: F.xxhash64(F.concat(F.substr("name", F.lit(1), k - 1), F.substr("name", k + 1))))
    forms = names.select("name", F.explode(F.array_distinct(F.concat(F.array(F.xxhash64("name")), shorter))).alias("form"))
    a, b = forms.withColumnRenamed("name", "name_a"), forms.withColumnRenamed("name", "name_b")
    pairs = a.join(b, "form").filter(F.col("name_a") < F.col("name_b")).select("name_a", "name_b")
    return pairs.filter(F.levenshtein("name_a", "name_b") == 1).distinct()


def similar_merchant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names one edit apart, with the merchants that carry each and both, to spot typing errors.

    Names are compared in normalized form, so case, blanks and Unicode form
    make no difference.
    """
    carried = staged(named_pairs(spark, data_dir), "merchant-names")
    merchants = carried.groupBy(F.col("name_norm").alias("name")).agg(F.count("*").alias("merchants"))
    pairs = staged(one_character_apart(merchants.select("name")), "similar-names")
    a = carried.withColumnRenamed("name_norm", "name_a")
    b = carried.withColumnRenamed("name_norm", "name_b")
    shared = pairs.join(a, "name_a").join(b, ["name_b", "merchant_id"]).groupBy("name_a", "name_b").agg(F.count("*").alias("shared"))
    return (
        pairs.join(merchants.toDF("name_a", "merchants_a"), "name_a")
        .join(merchants.toDF("name_b", "merchants_b"), "name_b")
        .join(shared, ["name_a", "name_b"], "left")
        .select("name_a", "name_b", "merchants_a", "merchants_b", F.coalesce("shared", F.lit(0)).alias("shared_merchants"))
    )
