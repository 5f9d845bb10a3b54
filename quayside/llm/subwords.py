"""Subword encoding and decoding with the vocabulary of a SentencePiece model.

A text is split before each run of blanks into marked words. The distinct words of a
batch are segmented in sorted order, that is, depth-first along the trie they
form: the best scores up to each character depend on the characters before it
alone, so a word reuses those of the prefix it shares with its predecessor.
"""

from __future__ import annotations

import math
import os
from array import array
from dataclasses import dataclass, field
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MARK = "▁"
#: Stands for a mark that the text itself contains; no text holds a lone surrogate.
_OWN_MARK = "\ud800"
_CUT = "\ud801"
#: Texts whose words a worker holds at a time.
TEXTS = 500
#: Segmented words that a worker remembers.
REMEMBERED = 300_000


def _marked_words(text: str) -> list[str]:
    """The text's words, each with the whole run of blanks before it."""
    marked = (MARK + text.replace(MARK, _OWN_MARK)).replace(" ", _CUT + MARK).replace(MARK + _CUT, MARK)
    # No piece contains a line break, so words can also be cut before one.
    return marked.replace("\n", _CUT + "\n").split(_CUT)


@dataclass
class Vocabulary:
    """Scores and ids of the pieces and of what they end in, and the ids of the 256 single bytes."""

    tails: dict[str, tuple[float, int]]
    byte_ids: list[int]
    byte_score: float
    raw: list[bytes]
    known: dict[str, bytes] = field(default_factory=dict)

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Read a model file with byte pieces.

        Models built by merging store each piece's rank in place of a log
        probability; its score is then that of a Zipf distribution.
        """
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        scores = [model.get_score(i) for i in ids]
        if all(s == int(s) for s in scores):
            scores = [-math.log(2 - s) for s in scores]
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        names = {i: model.id_to_piece(i) for i in plain}
        pieces = {name: (scores[i], i) for i, name in names.items() if MARK not in name.lstrip(MARK)}
        tails = {name[k:]: (-math.inf, -1) for name in pieces for k in range(1, len(name))} | pieces
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        raw = [names[i].replace(MARK, " ").encode() if i in names else b"" for i in ids]
        for value, i in enumerate(byte_ids):
            raw[i] = bytes([value])
        return cls(tails, byte_ids, min(s for s, _ in pieces.values()), raw)

    def _spelled(self, char: str) -> tuple[int, ...]:
        return tuple(self.byte_ids[b] for b in (MARK if char == _OWN_MARK else char).encode())

    def learn(self, words: set[str]) -> None:
        """Segment the words into the pieces of the highest total score."""
        best, via, last, tail = [0.0], [(0, -1)], "", self.tails.get
        for word in sorted(words):
            shared = len(commonprefix((last, word)))
            del best[shared + 1 :], via[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                top, step, start = -math.inf, None, end - 1
                while start >= 0 and (piece := tail(word[start:end])):
                    if (score := best[start] + piece[0]) > top:
                        top, step = score, (start, piece[1])
                    start -= 1
                if step is None:  # no piece ends here: spell the character
                    top, step = best[end - 1] + self.byte_score, (end - 1, -1)
                best.append(top)
                via.append(step)
            found, at = [], len(word)
            while at:
                end, (at, piece_id) = at, via[at]
                found.extend((piece_id,) if piece_id >= 0 else reversed(self._spelled(word[end - 1])))
            found.reverse()
            self.known[word] = array("i", found).tobytes()
            last = word

    def encode(self, texts: pa.Array) -> pa.Array:
        marked = [_marked_words(t) if t else [] for t in texts.to_pylist()]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn({w for words in marked for w in words if w not in self.known})
        coded = [b"".join(map(self.known.__getitem__, words)) for words in marked]
        ends = pa.array(np.cumsum([0, *map(len, coded)]) // 4, pa.int32())
        offsets = pa.compute.if_else(pa.concat_arrays([texts.is_null(), pa.array([False])]), None, ends)
        return pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(coded), np.int32)))

    def decode(self, ids: pa.Array) -> pa.Array:
        pieces = list(map(self.raw.__getitem__, ids.flatten().to_numpy().tolist()))
        ends = np.cumsum(pa.compute.list_value_length(ids).fill_null(0).to_numpy()).tolist()
        texts = [b"".join(pieces[a:b])[1:].decode(errors="replace") for a, b in zip([0, *ends], ends, strict=False)]
        return pa.compute.if_else(ids.is_null(), None, pa.array(texts, pa.string()))


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """The vocabulary of ``model_file``, by default of ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    return Vocabulary.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encode_text(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Ids of a text's pieces. Null stays null, the empty text has none.

    Characters outside the vocabulary are spelled out in bytes, so
    ``decode_ids`` restores every text exactly. Of equally good segmentations
    the one with the shortest last piece wins.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        parts = [vocabulary.encode(texts.slice(k, TEXTS)) for k in range(0, max(1, len(texts)), TEXTS)]
        return pa.concat_arrays(parts)

    # So marked, a column of ids that several expressions read is worked out once.
    return encode.asNondeterministic()(text)


def decode_ids(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """The text that ``encode_text`` turned into ``ids``; null stays null."""

    @F.arrow_udf("string")
    def decode(values: pa.Array) -> pa.Array:
        return pa.concat_arrays([vocabulary.decode(values.slice(k, TEXTS)) for k in range(0, max(1, len(values)), TEXTS)])

    return decode(ids)
