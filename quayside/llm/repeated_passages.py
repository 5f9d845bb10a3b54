"""Removal of passages that occur more than once in a collection.

A passage is a window of consecutive words. Counting every window of a large
collection would move several times its size, so windows are first told apart
by an anchor: the run of 8 words with the smallest hash among those in the
window. Equal windows have equal anchors at equal places, so only windows
whose anchor occurs more than once are counted. All counts are sums over
hashes with partial sums in each task; neither a passage that every document
shares nor a large group of copies ends up in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.workspace import staged

WINDOW, ANCHOR = 35, 8


def run_hashes(words: list[bytes], length: int) -> np.ndarray:
    """64-bit hash of each run of ``length`` consecutive words."""
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return _joined(hashed, length)


def _joined(hashed: np.ndarray, length: int) -> np.ndarray:
    """Hashes of runs, put together from runs of half the length."""
    if length == 1:
        return hashed
    half = length // 2
    left, right = _joined(hashed, half), _joined(hashed, length - half)[half:]
    mixed = left[: len(right)] * np.uint64(0x9E3779B97F4A7C15) + right
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


def window_anchors(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of the text, the place of its anchor and the anchor's hash."""
    runs = run_hashes(words, ANCHOR)
    each = np.lib.stride_tricks.sliding_window_view(runs, window - ANCHOR + 1)
    places = each.argmin(axis=1) + np.arange(len(each))
    return places, runs[places].view(np.int64)


def _sha(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _anchors(window: int):
    """Word count and digest of each text, and the hash of each distinct place of an anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, anchors = [], [], []
            for text in batch.column(2).cast(pa.binary()).to_pylist():
                words = (text or b"").split()
                counts.append(len(words))
                digests.append(_sha(words))
                if len(words) < window:
                    anchors.append([])
                    continue
                places, hashes = window_anchors(words, window)
                anchors.append(hashes[np.concatenate([[True], places[1:] != places[:-1]])])
            arrays = [pa.array(counts, pa.int64()), pa.array(digests, pa.string()), pa.array(anchors, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *arrays], ["id", "row", "n_words", "sha256", "anchors"])

    return run


def _windows(window: int):
    """Hash and place of each window whose anchor is shared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(k).to_pylist() for k in (0, 2)), batch.column(1).cast(pa.binary()).to_pylist(), strict=True)
            for row, shared, text in rows:
                words = text.split()
                starts = np.flatnonzero(np.isin(window_anchors(words, window)[1], np.array(shared, np.int64)))
                hashes = run_hashes(words, window)[starts].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes), pa.array(np.full(len(starts), row, np.int64)), pa.array(starts.astype(np.int32))], ["hash", "row", "start"]
                )

    return run


def _shortened(window: int):
    """Texts without the words that the given windows cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for text, starts in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist(), strict=True):
                words = text.split()
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, starts, 1)
                np.add.at(change, np.array(starts) + window, -1)
                kept.append([w for w, covers in zip(words, np.cumsum(change), strict=False) if not covers])
            arrays = [pa.array([b" ".join(k) for k in kept]).cast(pa.string()), pa.array(map(len, kept), pa.int64()), pa.array(map(_sha, kept))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["row", "kept_text", "n_kept", "kept_sha256"])

    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Remove each word that lies in a window of words which also starts anywhere else.

    Output, one row per input row: ``id_col``, ``n_words``, ``n_removed``,
    ``kept_text`` (words joined by one blank; null where nothing was removed),
    ``kept_sha256`` (of the kept words joined by one blank). Windows are judged
    on the input, so every copy of a passage goes. Words are runs of
    characters other than ASCII blanks and compared as they are. Null and
    empty texts have no words. Equal rows are documents of their own, so both
    lose their windows.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    id_type = slim.schema["id"].dataType.simpleString()
    read = staged(
        slim.mapInArrow(_anchors(window), f"id {id_type}, row long, n_words long, sha256 string, anchors array<long>"), "anchors"
    )
    places = read.select("row", F.explode("anchors").alias("anchor"))
    shared = places.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    sharing = places.join(shared, "anchor").groupBy("row").agg(F.collect_set("anchor").alias("shared"))
    # Equal rows give their windows one by one, so they count as repeated.
    suspects = staged(slim.select("row", "text").join(sharing, "row"), "suspects")

    windows = staged(suspects.mapInArrow(_windows(window), "hash long, row long, start int"), "windows")
    repeated = windows.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1").select("hash")
    covered = windows.join(repeated, "hash").groupBy("row").agg(F.collect_set("start").alias("starts"))
    shortened = (
        suspects.select("row", "text")
        .dropDuplicates(["row"])
        .join(covered, "row")
        .mapInArrow(_shortened(window), "row long, kept_text string, n_kept long, kept_sha256 string")
    )
    return read.drop("anchors").join(shortened, "row", "left").select(
        F.col("id").alias(id_col),
        "n_words",
        (F.col("n_words") - F.coalesce("n_kept", "n_words")).alias("n_removed"),
        "kept_text",
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"),
    )
