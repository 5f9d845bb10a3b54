"""Token alignment, whitening and the n-gram join against brute force, on small made-up rows."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quayside.llm import ngram_join, token_alignment
from quayside.llm.ngram_join import ngram_classes
from quayside.llm.token_alignment import TokenizerPair, align_tokens
from quayside.llm.whitening import leading_components, whiten

DOCS = "doc_id long, text string, id string, row string, size string, a_ids string"


def docs_of(spark, texts):
    """Documents 1, 2, ... with columns whose names clash with the operators' own."""
    return spark.createDataFrame([(k, t, "x", "y", "z", "w") for k, t in enumerate(texts, 1)], DOCS)


def words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=4)) for _ in range(n))


def classes_by_brute_force(texts, width, percent):
    sets = {}
    for k, text in enumerate(texts, 1):
        w = (text or "").encode().lower().split()
        sets[k] = {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in range(1, a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


def edited(rng, text, n):
    changed = text.split()
    for _ in range(n):
        changed[rng.randrange(len(changed))] = "edited"
    return " ".join(changed)


@pytest.mark.parametrize("block", [2048, 3])
def test_ngram_classes_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", block)
    rng = random.Random(block)
    common = words(rng, 30)
    texts = [None, "", " \n\t", "one two", "ONE two", "one two three four", "é É", "é é"]
    for _ in range(10):
        base = words(rng, rng.choice([8, 60, 300]))
        texts += [base, base.upper(), f"{base} {common}", *(edited(rng, base, rng.randrange(1, 4)) for _ in range(6))]
    texts.append(words(rng, 20_000))
    found = ngram_classes(docs_of(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == classes_by_brute_force(texts, 4, 85)


def test_ngram_classes_keep_repeated_rows_and_null_ids(spark):
    rows = [(5, "a b c d e"), (5, "a b c d e"), (None, "A b c d e"), (None, "alone here"), (2, None)]
    found = ngram_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(5, 2, 5), (5, 2, 5), (None, 2, 5), (None, 1, None), (2, 0, 2)], key=str)
    assert ngram_classes(spark.createDataFrame(rows, "doc_id long, text string").limit(0)).count() == 0


def aligned_by_brute_force(texts, tokenizers):
    encode_a, encode_b = tokenizers.encoders()
    spelled_a, spelled_b = (s.to_pylist() for s in tokenizers.spelled())
    result, counts, linked = {}, Counter(), {}
    for k, text in enumerate(texts, 1):
        a, b = (encode([text or ""])[0] for encode in (encode_a, encode_b))
        whole = (" " + (text or "")).encode()
        if not text or b"".join(spelled_a[i] for i in a) != whole or b"".join(spelled_b[i] for i in b) != whole:
            a, b = [], []
        ends_a, ends_b = np.cumsum([0, *(len(spelled_a[i]) for i in a)]), np.cumsum([0, *(len(spelled_b[i]) for i in b)])
        linked[k] = [(a[i], b[j]) for i in range(len(a)) for j in range(len(b)) if ends_a[i] < ends_b[j + 1] and ends_b[j] < ends_a[i + 1]]
        counts.update(linked[k])
        groups, cuts = [], sorted(set(ends_a.tolist()) & set(ends_b.tolist()))
        for low, high in zip(cuts, cuts[1:], strict=False):
            sides = [[str(ids[i]) for i in range(len(ids)) if low <= ends[i] < high] for ids, ends in ((a, ends_a), (b, ends_b))]
            groups.append("|".join(map(",".join, sides)))
        result[k] = (a, b, ";".join(groups), len(groups))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    return {
        k: (*r, len(linked[k]), sum(counts[p] == best[p[1]] for p in linked[k]), sum(counts[p] for p in linked[k])) for k, r in result.items()
    }


@pytest.mark.parametrize("at_once", [4_000_000, 150])
def test_aligned_tokens_equal_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(token_alignment, "PAIRS_AT_ONCE", at_once)
    monkeypatch.setattr(token_alignment, "SLICE_TOKENS", 50)
    rng = random.Random(9)
    texts = [None, "", " ", "a", "Hello  world,\n\tnaïve café <|endoftext|> </s> 日本語 🙂", "a▁b", "\x00x", "  two leading", "tail  "]
    texts += [" ".join(rng.choices(["token", "tokens", "aligned", "überall", "12345", "the", "'s"], k=rng.randrange(1, 30))) for _ in range(30)]
    tokenizers = TokenizerPair.load()
    found = align_tokens(docs_of(spark, texts), tokenizers).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == aligned_by_brute_force(texts, tokenizers)


def test_alignment_of_repeated_rows_long_texts_and_no_rows(spark):
    rows = [(1, "same text"), (1, "same text"), (None, "x " * 60_000), (2, "y" * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = align_tokens(docs, TokenizerPair.load())
    assert found.count() == 4 and found.filter("n_groups = 0").count() == 0
    assert align_tokens(docs.limit(0), TokenizerPair.load()).count() == 0


def test_tokens_of_many_texts_take_two_bytes_each_on_their_way_to_a_worker():
    tokenizers, texts = TokenizerPair.load(), ["naïve café 日本語", "", None, *["token aligned "] * 50]
    kind = np.min_scalar_type(max(map(len, tokenizers.spelled())))
    batch = pa.RecordBatch.from_pydict({"id": range(len(texts)), "text": texts})
    (found,) = token_alignment._tokenized(tokenizers, kind)(iter([batch]))
    for column, encode in zip(found.columns[1:], tokenizers.encoders(), strict=True):
        ids = [encode([t])[0] if t else [] for t in texts]
        assert column.nbytes <= 2 * sum(map(len, ids)) + 4 * (len(texts) + 1)
        assert token_alignment._unpacked(column, kind).to_pylist() == ids
        assert token_alignment._unpacked(column.slice(3, 7), kind).to_pylist() == ids[3:10]


def test_byte_level_tokens_are_those_of_the_vocabulary_file(spark):
    import os

    usual = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    usual.encode_special_tokens = True
    rng, (encode, _) = random.Random(4), TokenizerPair.load().encoders()
    texts = ["".join(rng.choices([*"abest' \n\té1中", "<|endoftext|>", "the", "ing", chr(rng.randrange(0x3000))], k=40)) for _ in range(500)]
    assert encode(texts) == [e.ids for e in usual.encode_batch([" " + t for t in texts], add_special_tokens=False)]


def test_leading_components_of_a_known_matrix():
    rng = np.random.default_rng(1)
    for size, k in ((1, 3), (6, 6), (90, 5)):
        turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
        matrix = (turn * np.linspace(1, 2, size)) @ turn.T
        values, vectors = leading_components(lambda block, m=matrix: m @ block, size, k)
        assert np.allclose(values, np.linspace(1, 2, size)[::-1][:k], atol=1e-13)
        assert abs(matrix @ vectors - vectors * values).max() < 1e-13


def test_whitened_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    points = np.round(rng.normal(size=(300, 20)) * np.linspace(1, 4, 20), 2)
    rows = [(k, p.tolist(), "x", 1) for k, p in enumerate(points)]
    odd = [(900, None, "x", 1), (901, [1.0, None] * 10, "x", 1), (902, [float("nan")] * 20, "x", 1), (903, [float("-inf")] * 20, "x", 1), (904, [1.0], "x", 1), (None, points[0].tolist(), "x", 1)]
    table = spark.createDataFrame([*rows, *odd, rows[3]], "vec_id long, embedding array<double>, x string, n int")
    found = whiten(table).toPandas()
    cells = np.floor(points * 64).astype(int) + 1_000_000
    n, sums = 300, cells.sum(axis=0)
    centred = (n * cells - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:16], vectors[:, ::-1][:, :16]
    assert len(found) == 302 * 16 and set(found["n"]) == {n}
    one = found[found["vec_id"].notna()].drop_duplicates(["vec_id", "component"]).set_index(["vec_id", "component"]).sort_index()
    assert one["deviation"].to_numpy().reshape(300, 16)[:, 0].tolist() == ((n * cells - sums) ** 2).sum(axis=1).tolist()
    white, expected = one["whitened"].to_numpy().reshape(300, 16), centred @ (vectors / np.sqrt(values))
    assert np.allclose(abs(white), abs(expected), atol=1e-10)
    assert np.allclose(one["explained"].to_numpy()[:16], values / np.trace(centred.T @ centred / n))
    assert found["identity_error"].max() < 1e-12


def test_whitening_of_huge_cells_equal_vectors_and_no_rows(spark):
    schema = "vec_id long, embedding array<double>"
    huge = whiten(spark.createDataFrame([(1, [1e300, 0.0]), (2, [0.0, 1.0]), (3, [5.0, 7.0])], schema)).collect()
    assert {r.component for r in huge} <= {1, 2} and any(r.deviation is None for r in huge)
    equal = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)
    assert whiten(equal).count() == 0
    assert whiten(equal.limit(0)).columns == whiten(equal).columns
