"""Toxic passages by maximum-scoring segment search.

Each word weighs the logarithm of its odds in toxic against other documents,
smoothed by a Dirichlet prior and lowered by two standard errors. Along a
text, toxic words add their weight and all others cost a little; the segments
with the highest totals are the toxic passages. How high a total chance would
reach follows an extreme-value distribution that grows with the text's
length, which turns the best segment into a score for the document.
"""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The model learns from at most this many labelled documents, those with the smallest hashes of their ids.
LABELLED = 50_000
#: Words in fewer documents than this are not learned; of the others, at most so many with the largest weights.
MIN_DOCUMENTS, MAX_WORDS = 5, 20_000
#: The prior is worth this share of the labelled documents.
PRIOR = 1 / 50
#: Documents added to both counts of a word in its standard error, which is endless for a count of 0.
SMOOTHING = 1
#: The least weight that makes a word toxic.
MIN_WEIGHT = 2.0
#: Cost of each other word within a passage.
WORD_COST = 0.05
#: Chance segments per word of text, and the length that shorter texts count as.
DENSITY, LEAST_WORDS = 0.2, 50
#: Passages below this total are not reported.
MIN_PASSAGE = 3.0

_NOT_LETTERS = r"[^\p{L}]+"
_WORD = re.compile(r"[^\W\d_]+")

PASSAGES = "array<struct<first_word:int,last_word:int,total:double>>"


def toxic_words(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> dict[str, float]:
    """Weights of the words that mark toxic documents.

    ``labels`` has ``id_col`` and ``label_col`` (1 toxic, 0 not). Equal texts
    count once. Rows with a null id, text or label are ignored.
    """
    chosen = labels.select(id_col, F.col(label_col).cast("int").alias("toxic")).dropna().dropDuplicates([id_col])
    chosen = chosen.orderBy(F.xxhash64(id_col), id_col).limit(LABELLED)
    # The limit above bounds the broadcast.
    known = docs.select(id_col, F.lower(text_col).alias("text")).dropna().join(F.broadcast(chosen), id_col)
    known = known.groupBy(F.xxhash64("text").alias("hash")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))
    words = known.select("toxic", F.explode(F.array_distinct(F.split("text", _NOT_LETTERS))).alias("word"))
    # The empty word stands once for every document.
    words = words.filter("word != ''").union(known.select("toxic", F.lit("")))
    counts = words.groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")).filter(F.expr("t + c") >= MIN_DOCUMENTS)
    totals = counts.filter("word = ''").select(F.col("t").alias("all_t"), F.col("c").alias("all_c"))
    # One row.
    counts = counts.filter("word != '' AND t > 0").join(F.broadcast(totals))
    prior = PRIOR * (F.col("all_t") + F.col("all_c"))
    expected = PRIOR * (F.col("t") + F.col("c"))
    t, c = F.col("t") + expected, F.col("c") + expected
    odds = F.log(t / (F.col("all_t") + prior - t)) - F.log(c / (F.col("all_c") + prior - c))
    weight = odds - 2 * F.sqrt(1 / (F.col("t") + SMOOTHING) + 1 / (F.col("c") + SMOOTHING))
    top = counts.select("word", weight.alias("weight")).filter(F.col("weight") >= MIN_WEIGHT).orderBy(F.desc("weight"), "word").limit(MAX_WORDS)
    return {row["word"]: row["weight"] for row in top.collect()}


def best_segments(hits: list[tuple[int, float]], cost: float = WORD_COST) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of a text, in one pass over its toxic words.

    ``hits`` are (position, weight); every position between costs ``cost``.
    A segment is (first position, last position, total); none can be extended
    or joined with another to a higher total.
    """
    done: list[tuple[int, int, float]] = []
    open_: list[tuple[int, int, float, float]] = []  # first, last, running total before and after
    total, last = 0.0, -1
    for position, weight in hits:
        before = total - cost * (position - last - 1)
        total, last = before + weight, position
        first = position
        while open_:
            k = len(open_) - 1
            while k >= 0 and open_[k][2] >= before:
                k -= 1
            if k < 0:  # nothing later can reach back past this minimum
                done += [(a, b, right - left) for a, b, left, right in open_]
                open_ = []
            elif open_[k][3] < total:
                first, before = open_[k][0], open_[k][2]
                del open_[k:]
                continue
            break
        open_.append((first, position, before, total))
    return done + [(a, b, right - left) for a, b, left, right in open_]


def toxicity(text: Column | str, weights: dict[str, float]) -> Column:
    """``score`` (0 to 1) and ``passages`` of a text, as a struct.

    The score is the probability that a clean text of this length has no
    segment as toxic as the best one found. Texts that are null, empty or
    without toxic words get 0 and no passages. Passages count words from 0.
    """

    @F.pandas_udf(f"score double, passages {PASSAGES}")
    def judge(texts: pd.Series) -> pd.DataFrame:
        def one(text: str | None) -> tuple[float, list]:
            words = _WORD.findall(text.lower()) if text else []
            hits = [(k, weights[w]) for k, w in enumerate(words) if w in weights]
            if not hits:
                return 0.0, []
            segments = best_segments(hits)
            top = max(total for _, _, total in segments)
            score = math.exp(-DENSITY * max(LEAST_WORDS, len(words)) * math.exp(-top))
            return score, [{"first_word": a, "last_word": b, "total": s} for a, b, s in segments if s >= MIN_PASSAGE]

        return pd.DataFrame([one(t) for t in texts], columns=["score", "passages"])

    return judge(text)
