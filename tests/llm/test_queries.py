"""The corpus reports over whole tables with odd rows, against plain Python."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from math import isfinite

import numpy as np
import pytest

from quayside.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/documents.parquet").collect()
    return {r["doc_id"]: r["text"] or "" for r in rows}


@pytest.fixture(scope="module")
def vectors(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/embeddings.parquet")
    column = next(c for c, kind in rows.dtypes if kind.startswith("array"))
    found = {r["vec_id"]: r[column] for r in rows.collect()}
    return {k: np.array(v, float) for k, v in found.items() if v is not None and all(x is not None and isfinite(x) for x in v)}


def _classes(texts, width, percent):
    """Set size and smallest reachable id of each document, from all pairs that share a shingle."""
    sets, holders = {}, defaultdict(list)
    for k, text in texts.items():
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text))
        sets[k] = {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()
        for shingle in sets[k]:
            holders[shingle].append(k)
    root = {k: k for k in texts}

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for k, own in sets.items():
        shared = Counter(other for shingle in own for other in holders[shingle] if other < k)
        for other, n in shared.items():
            if 100 * n >= percent * (len(own) + len(sets[other]) - n):
                a, b = sorted((top(k), top(other)))
                root[b] = a
    return {(k, len(sets[k]), top(k)) for k in texts}


def test_near_duplicate_groups(spark, odd_dir, texts):
    found = queries.near_duplicate_groups(spark, odd_dir).collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in found} == _classes(texts, 5, 75)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found) and len(found) == len(texts)


def test_ngram_join_classes(spark, odd_dir, texts):
    found = queries.ngram_join_classes(spark, odd_dir).collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in found} == _classes(texts, 4, 85)
    assert len(found) == len(texts)


def _luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data_digests(spark, odd_dir, texts):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and _luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    found = {r["doc_id"]: r for r in queries.document_personal_data(spark, odd_dir).collect()}
    assert found.keys() == texts.keys()
    for k, text in texts.items():
        spans = {kind: [m.span() for m in re.finditer(p, text) if valid(m[0])] for kind, (p, valid) in kinds.items()}
        listed = ",".join(f"{kind}:{a}:{b}" for kind, places in spans.items() for a, b in places)
        assert [found[k][f"n_{kind}"] for kind in kinds] == [len(places) for places in spans.values()]
        assert found[k]["base_sha256"] == sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(found[k]["spans"].split(","))


def test_documents_without_repeats(spark, odd_dir, texts):
    words = {k: WORD.findall(text) for k, text in texts.items()}
    windows = Counter(hash(tuple(w[i : i + 35])) for w in words.values() for i in range(len(w) - 34))
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in queries.documents_without_repeats(spark, odd_dir).collect()}
    for k, w in words.items():
        gone = {j for i in range(len(w) - 34) if windows[hash(tuple(w[i : i + 35]))] > 1 for j in range(i, i + 35)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        assert found.pop(k) == (len(w), len(gone), sha256(kept.encode()).hexdigest())
    assert not found


def test_top_products(spark, odd_dir, vectors):
    ids = np.array(sorted(vectors))
    whole = np.floor(256 * np.array([vectors[k] for k in ids])).astype(np.int64)
    expected = set()
    for query in ids[ids % 50 == 0]:
        scores = whole @ whole[ids == query][0]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:5]
        expected |= {(query, rank, ids[i], scores[i]) for rank, i in enumerate(best, 1)}
    found = queries.top_products(spark, odd_dir).select("query_id", "rank", "vec_id", "score").collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected)


def test_held_out_documents_get_their_language(spark, odd_dir):
    asked = queries.document_languages(spark, odd_dir).join(spark.read.parquet(f"{odd_dir}/documents.parquet"), "doc_id")
    rows = asked.filter("held_out AND lang IS NOT NULL AND lang_pred != 'und'").collect()
    assert len(rows) > 50 and sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.9 * len(rows)
