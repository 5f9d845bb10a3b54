"""Language identification by compression.

A text is in the language whose writing helps most to compress it. Each
language has a zstandard dictionary of raw text. A document's words,
in small letters and without digits and signs, are cut into pieces; each piece
is compressed with every dictionary, and the language with the smallest total
wins. Where the runner-up is nearly as small, the document is rejected.
"""

from __future__ import annotations

from itertools import groupby

import pandas as pd
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each dictionary holds at most this many excerpts of at most this many characters.
EXCERPTS, EXCERPT_CHARS = 1024, 1000
#: Bytes of a text that are compressed at a time, so that a long text cannot teach the compressor its own language.
PIECE_BYTES = 1000
#: Share by which the best total must beat the second best.
MIN_MARGIN = 0.005

#: A letter, and the letters and combining marks that follow. Signs such as the superscript two are no letters.
_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def _letters(text: str) -> bytes:
    """The words of a text without signs, digits and immediate repeats."""
    return " ".join(word for word, _ in groupby(_WORD.findall(text.lower()))).encode()


def language_dictionaries(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """Raw-text dictionary of each language of ``lang_col``, from a bounded sample.

    Texts fall into 1,024 classes by their hash; of each language and class the
    text with the smallest hash gives one excerpt of up to 1,000 characters,
    cut at a place that the hash decides. Rows with a null text or language
    are ignored. The result has as many entries as there are languages, of at
    most 1,024,000 characters each.
    """
    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    known = known.withColumn("hash", F.xxhash64("text"))
    chosen = known.groupBy("lang", F.pmod("hash", F.lit(EXCERPTS)).alias("class")).agg(F.min("hash").alias("hash"))
    room = F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(0)) + 1
    excerpt = F.substring("text", F.pmod("hash", room).cast("int") + 1, F.lit(EXCERPT_CHARS))
    # At most 1,024 hashes a language.
    rows = known.join(F.broadcast(chosen), ["lang", "hash"]).select("lang", "hash", excerpt.alias("excerpt")).distinct()
    found: dict[str, list[str]] = {}
    for row in rows.orderBy("lang", "hash").collect():
        found.setdefault(row["lang"], []).append(row["excerpt"])
    return {lang: _letters("\n".join(excerpts)) for lang, excerpts in found.items()}


def identify_language(text: Column | str, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> Column:
    """``lang_pred``, ``score`` and ``accepted`` of a text, as a struct.

    ``score`` is the share by which the best total is smaller than the second
    best (1 when only one language is known). ``accepted`` is false where it is
    below ``min_margin``. A text that is null or has no letter, or any text
    when no language is known, gets ``und``, 0 and false. Equal totals go to
    the language that sorts first.
    """
    known = sorted(dictionaries.items())
    compressors: list[tuple[str, zstandard.ZstdCompressor]] = []

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        if not compressors:
            for lang, raw in known:
                trained = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                trained.precompute_compress(level=3)
                compressors.append((lang, zstandard.ZstdCompressor(dict_data=trained, write_content_size=False)))

        def one(text: str | None) -> tuple[str, float, bool]:
            raw = _letters(text or "")
            if not raw or not compressors:
                return "und", 0.0, False
            pieces = [raw[k : k + PIECE_BYTES] for k in range(0, len(raw), PIECE_BYTES)]
            totals = sorted((sum(len(c.compress(p)) for p in pieces), lang) for lang, c in compressors)
            margin = 1 - totals[0][0] / totals[1][0] if len(totals) > 1 else 1.0
            return totals[0][1], margin, margin >= min_margin

        return pd.DataFrame([one(t) for t in texts], columns=["lang_pred", "score", "accepted"])

    return identify(text)
