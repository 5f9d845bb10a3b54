"""Tokens of two vocabularies matched by the bytes of the text that they cover.

Used to carry per-token data (losses, labels, embeddings) from one tokenizer to
another. All work inside a task is done on whole Arrow columns:

1. Texts become two lists of token ids, which are written once, packed into bytes:
   a worker gets thousands of texts at a time, and all their tokens lie in memory.
2. Flattened, each list's byte lengths add up to the places where its tokens
   end. Each place where a token of either side ends stands for one pair of tokens
   that share bytes, and for the end of a group where both sides end.
3. Tasks count their pairs of ids with a grouped table; Spark adds the counts up.
4. Every text is aligned again and its links look their pair's count up.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quayside.workspace import staged

#: How byte-level merging splits a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text, and tokens, that a worker aligns at a time; one longer text makes a slice of its own.
SLICE_BYTES, SLICE_TOKENS = 2**20, 2**17
#: Pairs of ids whose counts a worker holds. Further pairs are dealt out by their second id and take another pass.
PAIRS_AT_ONCE = 4_000_000


def _byte_letters() -> dict[str, int]:
    """The letters that stand for single bytes in a byte-level vocabulary: visible Latin-1 characters for themselves, those from U+0100 on for the others, in order."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


@dataclass
class TokenizerPair:
    """A byte-level vocabulary (A) and a SentencePiece model (B)."""

    ranks: dict[bytes, int]
    model: bytes

    @classmethod
    def load(cls, byte_level_file: str | None = None, model_file: str | None = None) -> TokenizerPair:
        """Read both files, by default ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
        with open(byte_level_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
            content = json.load(file)
        special, letters = {t["id"] for t in content["added_tokens"]}, _byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if i not in special}
        with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
            return cls(ranks, file.read())

    def encoders(self) -> tuple[Callable[[list[str]], list[list[int]]], Callable[[list[str]], list[list[int]]]]:
        """Functions that turn texts into the ids of A and of B. Strings of special tokens count as plain text."""
        merged = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=self.ranks, special_tokens={})
        pieces = SentencePieceProcessor(model_proto=self.model)
        return lambda texts: [merged.encode_ordinary(" " + t) for t in texts], lambda texts: pieces.encode(texts, num_threads=1)

    def spelled(self) -> tuple[pa.Array, pa.Array]:
        """The bytes of every token of A and of B, by id."""
        of_a = dict(zip(self.ranks.values(), self.ranks, strict=True))
        pieces = SentencePieceProcessor(model_proto=self.model)
        names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
        of_b = [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        return pa.array([of_a.get(i, b"") for i in range(max(of_a, default=-1) + 1)], pa.binary()), pa.array(of_b, pa.binary())


def _slices(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Runs of rows of about ``limit`` in size each."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1 if len(sizes) else []
    ends = [0, *map(int, cuts), len(sizes)]
    return [(a, b - a) for a, b in zip(ends, ends[1:], strict=False) if b > a]


def _packed(tokens: pa.ListArray, kind: np.dtype) -> pa.Array:
    """Each list's ids side by side as bytes, as many for an id as ``kind`` has."""
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(tokens).to_numpy())]) * kind.itemsize
    ids = tokens.flatten().to_numpy().astype(kind)
    return pa.Array.from_buffers(pa.binary(), len(tokens), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids)])


def _unpacked(packed: pa.Array, kind: np.dtype) -> pa.ListArray:
    """The lists of ids that ``_packed`` turned into bytes."""
    packed = packed.cast(pa.binary())
    _, places, content = packed.buffers()
    ends = np.frombuffer(places, np.int32)[packed.offset : packed.offset + len(packed) + 1]
    ids = np.frombuffer(content or b"", np.uint8)[ends[0] : ends[-1]].view(kind)
    return pa.ListArray.from_arrays(pa.array((ends - ends[0]) // kind.itemsize), pa.array(ids.astype(np.int32)))


def _joined(tokens: pa.ListArray, spelled: pa.Array) -> list[bytes]:
    """The bytes that each list's tokens spell together."""
    # Spelled out in order, the tokens lie side by side in one buffer.
    spelled_out = spelled.take(tokens.flatten())
    places = np.frombuffer(spelled_out.buffers()[1], np.int32)
    everything, ends = spelled_out.buffers()[2].to_pybytes(), places[tokens.offsets.to_numpy()].tolist()
    return [everything[a:b] for a, b in zip(ends, ends[1:], strict=False)]


def _tokenized(pair: TokenizerPair, kind: np.dtype):
    token_list = pa.list_(pa.int32())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (encode_a, encode_b), (spelled_a, spelled_b) = pair.encoders(), pair.spelled()
        for batch in batches:
            for start, count in _slices(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False) + 1, SLICE_BYTES):
                part = batch.slice(start, count)
                texts = [t or "" for t in part.column(1).to_pylist()]
                a, b = pa.array(encode_a(texts), token_list), pa.array(encode_b(texts), token_list)
                wanted = [(" " + t).encode() if t else None for t in texts]
                whole = pa.array([w == x == y for w, x, y in zip(wanted, _joined(a, spelled_a), _joined(b, spelled_b), strict=True)])
                kept = [_packed(pc.if_else(whole, ids, pa.scalar([], token_list)), kind) for ids in (a, b)]
                yield pa.RecordBatch.from_arrays([part.column(0), *kept], ["id", "a_packed", "b_packed"])

    return run


@dataclass
class Alignment:
    """Links and groups of some texts. ``link_a`` and ``link_b`` hold each link's positions among all tokens of its side, ``last_a`` and ``last_b`` those of each group's last tokens."""

    a: np.ndarray
    b: np.ndarray
    text_of_a: np.ndarray
    text_of_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    last_a: np.ndarray
    last_b: np.ndarray


def align(a_ids: pa.ListArray, b_ids: pa.ListArray, length_a: np.ndarray, length_b: np.ndarray) -> Alignment:
    """Align lists of tokens that spell the same texts; ``length_a`` and ``length_b`` give the bytes of each id."""
    flat = [pc.list_flatten(ids).to_numpy() for ids in (a_ids, b_ids)]
    parents = [pc.list_parent_indices(ids).to_numpy() for ids in (a_ids, b_ids)]
    # Both sides spell the same bytes text by text, so places in the slice name a text and a place in it.
    ends = [np.cumsum(lengths[ids]) for ids, lengths in zip(flat, (length_a, length_b), strict=True)]
    marks = np.zeros((2, 1 + max((int(e[-1]) for e in ends if len(e)), default=0)), bool)
    for mark, end in zip(marks, ends, strict=True):
        mark[end] = True
    # Up to each place where a token ends, the tokens that ended before it tell which one covers it.
    ending = marks[:, np.flatnonzero(marks[0] | marks[1])]
    link_a, link_b = (np.cumsum(e) - e for e in ending)
    both = ending[0] & ending[1]
    return Alignment(*flat, *parents, link_a, link_b, link_a[both], link_b[both])


def _pair_counts(length_a: np.ndarray, length_b: np.ndarray, kind: np.dtype):
    def counted(tables: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(tables).group_by(["a", "b"], use_threads=False).aggregate([("n", "sum")]).rename_columns(["a", "b", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            for start, count in _slices(pc.binary_length(batch.column(0)).to_numpy() // kind.itemsize + 1, SLICE_TOKENS):
                part = batch.slice(start, count)
                found = align(_unpacked(part.column(0), kind), _unpacked(part.column(1), kind), length_a, length_b)
                links = {"a": found.a[found.link_a], "b": found.b[found.link_b], "n": np.ones(len(found.link_a), np.int64)}
                held = [*held, counted([pa.table(links)])]
                if sum(map(len, held)) > PAIRS_AT_ONCE:
                    held = [counted(held)]
                    if len(held[0]) > PAIRS_AT_ONCE // 2:
                        yield from held.pop().to_batches()
        if held:
            yield from counted(held).to_batches()

    return run


def _written_groups(found: Alignment, n_texts: int, numerals: pa.Array, width: int) -> list[str]:
    """``a1,a2|b1;a3|b2,b3`` for each text. ``numerals`` spells ids followed by a comma, a bar, a semicolon and nothing, ``width`` of each."""
    index_a, index_b = np.arange(len(found.a)), np.arange(len(found.b))
    group_a, group_b = np.searchsorted(found.last_a, index_a), np.searchsorted(found.last_b, index_b)
    first_b = np.concatenate([[0], found.last_b[:-1] + 1])
    sign_a = (found.last_a[group_a] == index_a) * 1
    sign_b = (found.last_b[group_b] == index_b) * 2
    sign_b[np.flatnonzero(np.diff(found.text_of_b, append=-1))] = 3
    order = np.empty(len(found.a) + len(found.b), np.int64)
    order[index_a + first_b[group_a]] = found.a + sign_a * width
    order[index_b + found.last_a[group_b] + 1] = found.b + sign_b * width
    text = numerals.take(pa.array(order)).cast(pa.large_string())
    places = np.frombuffer(text.buffers()[1], np.int64)
    tokens = np.bincount(found.text_of_a, minlength=n_texts) + np.bincount(found.text_of_b, minlength=n_texts)
    ends, written = places[np.concatenate([[0], np.cumsum(tokens)])], text.buffers()[2].to_pybytes()
    return [written[a:b].decode() for a, b in zip(ends, ends[1:], strict=False)]


def _described(length_a: np.ndarray, length_b: np.ndarray, kind: np.dtype, pairs: np.ndarray, counts: np.ndarray, best: np.ndarray, last: bool):
    """Add the counts of some pairs of ids to each text; in the last pass, unpack its tokens and describe its groups too."""
    width = max(len(length_a), len(length_b))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numerals = pa.array([f"{i}{sign}" for sign in (",", "|", ";", "") for i in range(width)]) if last else None
        for batch in batches:
            for start, count in _slices(pc.binary_length(batch["a_packed"]).to_numpy() // kind.itemsize + 1, SLICE_TOKENS):
                part = batch.slice(start, count)
                a_ids, b_ids = _unpacked(part["a_packed"], kind), _unpacked(part["b_packed"], kind)
                found = align(a_ids, b_ids, length_a, length_b)
                text = found.text_of_a[found.link_a]
                wanted = found.a[found.link_a].astype(np.int64) + width * found.b[found.link_b].astype(np.int64)
                at = np.searchsorted(pairs, wanted)
                at[at == len(pairs)] = 0
                known = pairs[at] == wanted if len(pairs) else np.zeros(len(at), bool)
                text_known, at = text[known], at[known]
                # Sums of whole numbers stay exact: differences of running totals, not floating-point weights.
                bounds = np.searchsorted(text_known, np.arange(count + 1))
                sums = [np.diff(np.concatenate([[0], np.cumsum(v[at])])[bounds]) for v in (best.astype(np.int64), counts)]
                n_best, count_sum = (pc.add(part[c], pa.array(v)) for c, v in zip(("n_best", "count_sum"), sums, strict=True))
                tokens = {"a_ids": a_ids, "b_ids": b_ids} if last else {c: part[c] for c in ("a_packed", "b_packed")}
                columns = {"id": part["id"], **tokens, "n_best": n_best, "count_sum": count_sum}
                if last:
                    columns["n_links"] = pa.array(np.bincount(text, minlength=count), pa.int64())
                    columns["n_groups"] = pa.array(np.bincount(found.text_of_a[found.last_a], minlength=count), pa.int64())
                    columns["groups"] = pa.array(_written_groups(found, count, numerals, width) if len(found.a) else [""] * count, pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    return run


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of both tokenizers in every text.

    A link is a pair of tokens that share bytes; a group is a shortest run of
    tokens of both sides that spells the same bytes. A pair of ids counts as
    often as links of all texts hold it.

    Output, one row per input row: ``id_col``, ``a_ids``, ``b_ids``,
    ``groups`` (ids as ``a1,a2|b1;a3|b2,b3``), ``n_groups``, ``n_links``,
    ``n_best`` (links whose pair is the commonest of its second id, ties
    included) and ``count_sum`` (the counts of all links together). Both
    tokenizers see the text behind one blank. Texts that are null or empty, or that a
    tokenizer does not spell byte by byte, have no tokens. Repeated rows and
    null ids stay; other columns are ignored.
    """
    length_a, length_b = (pc.binary_length(s).to_numpy().astype(np.int64) for s in tokenizers.spelled())
    width = max(len(length_a), len(length_b))
    kind = np.min_scalar_type(width)
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    key = f"id {slim.schema['id'].dataType.simpleString()}"
    packed = f"{key}, a_packed binary, b_packed binary"
    texts = staged(slim.mapInArrow(_tokenized(tokenizers, kind), packed), "tokens")

    partial = texts.select("a_packed", "b_packed").mapInArrow(_pair_counts(length_a, length_b, kind), "a int, b int, n long")
    counts = partial.groupBy("a", "b").agg(F.sum("n").alias("n"))
    top = F.col("n") == F.max("n").over(Window.partitionBy("b"))
    counts = staged(counts.select((F.col("a") + F.lit(width).cast("long") * F.col("b")).alias("pair"), "b", "n", top.alias("best")), "pair-counts")
    shards = max(1, -(-counts.count() // PAIRS_AT_ONCE))

    found = texts.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for k in range(shards):
        last = k == shards - 1
        shard = counts.filter(F.pmod(F.hash("b"), F.lit(shards)) == k).select("pair", "n", "best").toArrow().sort_by("pair")
        held = [shard[c].to_numpy() for c in ("pair", "n", "best")]
        schema = f"{key}, a_ids array<int>, b_ids array<int>" if last else packed
        more = ", n_links long, n_groups long, groups string" if last else ""
        found = found.mapInArrow(_described(length_a, length_b, kind, *held, last), f"{schema}, n_best long, count_sum long{more}")
        if not last:
            found = staged(found, "counted")
    return found.select(F.col("id").alias(id_col), "a_ids", "b_ids", "groups", "n_groups", "n_links", "n_best", "count_sum")
