"""Each corpus operator against brute force or an exact round trip, on small made-up rows."""

import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quayside.llm.exact_search import top_inner_products
from quayside.llm.languages import _letters, identify_language, language_dictionaries
from quayside.llm.licenses import known_notices, license_notices
from quayside.llm.mixing import mix_sources, target_sizes
from quayside.llm.near_duplicates import near_duplicates
from quayside.llm.neighbours import nearest_neighbours
from quayside.llm.personal_data import personal_data, redacted
from quayside.llm.repeated_passages import remove_repeated_passages
from quayside.llm.subwords import decode_ids, encode_text, load_vocabulary
from quayside.llm.toxicity import best_segments, toxic_words, toxicity

DOCS = "doc_id long, text string, lang string, source string, id string, size string"


def docs_of(spark, texts, lang=None, source="s"):
    """Documents 1, 2, ... with columns whose names clash with the operators' own."""
    return spark.createDataFrame([(k, t, lang, source, "x", "y") for k, t in enumerate(texts, 1)], DOCS)


def words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=4)) for _ in range(n))


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", " \n ", "one two", "ONE two", "one two three"]
    for _ in range(12):
        base = words(rng, rng.choice([8, 40, 120])).split()
        texts.append(" ".join(base))
        for _ in range(rng.randrange(6)):
            base = list(base)
            base[rng.randrange(len(base))] = "edited"
            texts.append(" ".join(base))
    sets = {}
    for k, text in enumerate(texts, 1):
        w = (text or "").lower().split()
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in range(1, a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = near_duplicates(docs_of(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {k: (len(sets[k]), group[k], group[k] == k) for k in sets}


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates(docs_of(spark, ["a"]).limit(0)).count() == 0


def test_languages_are_told_apart_and_texts_without_letters_rejected(spark):
    rng = random.Random(2)
    aa, zz = (["".join(rng.choices("abcdefghijklmnop", k=9)) for _ in range(150)] for _ in range(2))  # made-up vocabularies
    one, two = (docs_of(spark, [" ".join(rng.choices(v, k=60)) for _ in range(40)], lang) for v, lang in ((aa, "aa"), (zz, "zz")))
    known = language_dictionaries(one.union(two))
    assert set(known) == {"aa", "zz"}
    asked = docs_of(spark, [" ".join(aa[:30]), " ".join(zz[:30]).upper(), None, "", "12 !?", "\u00b2 \u00bd \u2460", "\u0301"])
    found = asked.select(identify_language("text", known).alias("r")).select("r.*").collect()
    assert [r.lang_pred for r in found] == ["aa", "zz", *["und"] * 5]
    assert [r.accepted for r in found] == [True, True, *[False] * 5]


def test_combining_marks_stay_with_their_letters():
    assert _letters("\u0939\u093f\u0928\u094d\u0926\u0940 7 hindi").decode() == "\u0939\u093f\u0928\u094d\u0926\u0940 hindi"


def test_targets_stop_at_three_times_the_size():
    assert target_sizes([100, 100, 100], [5, 2, 1]) == [187.5, 75.0, 37.5]
    assert target_sizes([10, 100, 100], [5, 2, 1]) == [30.0, 120.0, 60.0]
    assert target_sizes([0, 0], [5, 2]) == [0.0, 0.0]


def test_mix_comes_near_its_targets_and_agrees_with_itself(spark):
    rng = random.Random(3)
    rows = [(k, words(rng, rng.randrange(30)), None, rng.choice(["a", "b", "b", "b", None]), "x", "y") for k in range(600)]
    docs = spark.createDataFrame([*rows, (601, None, None, "a", "x", "y"), rows[0], rows[0]], DOCS)
    found = mix_sources(docs).toPandas()
    assert len(found) == 603
    assert (found["taken"] <= 3 * found["size"]).all()
    totals = found.groupby("source_size").agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(totals["taken"] - totals["target"]) <= 30).all()
    again = mix_sources(docs.repartition(3)).toPandas()
    assert found.groupby("doc_id")["taken"].sum().equals(again.groupby("doc_id")["taken"].sum())


def test_vector_searches(spark):
    rng = np.random.default_rng(4)
    points = np.round(rng.normal(size=(400, 8)), 1)
    rows = [(k, [float(x) for x in p], 0) for k, p in enumerate(points)]
    odd = [(900, None, 0), (901, [1.0, None] * 4, 0), (902, [float("nan")] * 8, 0), (903, [float("inf")] * 8, 0), (904, [1.0], 0), (None, [1.0] * 8, 0)]
    table = spark.createDataFrame([*rows, *odd, rows[3]], "vec_id long, embedding array<double>, id int")
    scaled, ids = np.floor(points * 256).astype(int), np.arange(400)
    products = top_inner_products(table, "id % 50 = 0", k=5).toPandas().set_index(["query_id", "rank"]).sort_index()
    near = nearest_neighbours(table, "id % 20 = 0", k=10).toPandas()
    for q in range(0, 400, 50):
        others = ids[ids != q]
        score = scaled[others] @ scaled[q]
        best = np.lexsort((others, -score))[:5]
        assert products.loc[q, "vec_id"].tolist() == others[best].tolist()
        assert products.loc[q, "score"].tolist() == score[best].tolist()
    hits = 0
    for q in range(0, 400, 20):
        others = ids[ids != q]
        distance = np.sqrt(((points[others] - points[q]) ** 2).sum(axis=1))
        hits += len(set(others[np.argsort(distance, kind="stable")[:10]]) & set(near[near["query_id"] == q]["vec_id"]))
    assert hits >= 0.9 * 200
    assert not set(near["vec_id"]) & {900, 901, 902, 903, 904}


def test_toxic_segments_equal_brute_force():
    rng = random.Random(5)
    for _ in range(200):
        hits = sorted((p, rng.choice([0.1, 0.3, 1.0])) for p in rng.sample(range(60), rng.randrange(1, 12)))
        line = [-0.05] * 60
        for p, w in hits:
            line[p] = w
        best = max(sum(line[a:b]) for a in range(60) for b in range(a + 1, 61))
        found = best_segments(hits)
        assert max(total for *_, total in found) == pytest.approx(best)
        assert all(total == pytest.approx(sum(line[a : b + 1])) for a, b, total in found)


def test_toxicity_learns_marked_words(spark):
    rng = random.Random(6)
    # "grumpf" stands for a toxic word; it is made up for this test.
    texts = [words(rng, 40) + (" grumpf" if k % 4 == 0 else "") for k in range(400)]
    docs = docs_of(spark, texts)
    labels = docs.select("doc_id", F.col("text").contains("grumpf").cast("int").alias("toxic"))
    weights = toxic_words(docs, labels)
    assert set(weights) == {"grumpf"}
    found = docs_of(spark, ["so grumpf it is", "all is well", "", None]).select(toxicity("text", weights).alias("r")).select("r.*").collect()
    assert found[0].score > 0.3 and [r.score for r in found[1:]] == [0, 0, 0]
    assert [(p.first_word, p.last_word) for p in found[0].passages] == [(1, 1)]


def test_toxicity_learns_from_few_documents(spark):
    rng = random.Random(10)
    # "grumpf" stands for a toxic word; it is made up for this test.
    texts = [words(rng, 40) + (" grumpf" if k % 10 == 0 else "") for k in range(80)]
    docs = docs_of(spark, texts)
    assert set(toxic_words(docs, docs.select("doc_id", F.col("text").contains("grumpf").cast("int").alias("toxic")))) == {"grumpf"}


def test_personal_data(spark):
    # All numbers and addresses are made up for this test.
    text = "é a@b.c.d x 10.0.0.256 10.0.0.1.2, 4111 1111 1111 1111, 4111111111111112 +1 (017) 555-7713 GB82 WEST 1234 5698 7654 32."
    found = docs_of(spark, [text, "", None, "1" * 50_000, "a" * 50_000]).select(personal_data("text").alias("r"), redacted("text").alias("t")).collect()
    spans = [(s.kind, text[s.start : s.end]) for s in found[0].r]
    assert spans == [
        ("email", "a@b.c.d"),
        ("ip", "10.0.0.1"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (017) 555-7713"),
        ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    assert found[0].t == "é [EMAIL] x 10.0.0.256 [IP].2, [CARD], 4111111111111112 [PHONE] [IBAN]."
    assert [r.r for r in found[1:]] == [[]] * 4
    assert [r.t for r in found[1:]] == ["", None, "1" * 50_000, "a" * 50_000]


def test_account_numbers_end_where_their_country_says(spark):
    # All numbers are made up for this test or are the usual examples.
    numbers = ["ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "AT611904300234573201", "SE45 5000 0000 0583 9825 7466", "NO93 8601 1117 947", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"]
    texts = [f"{n}{after}" for n in numbers for after in (" BIC CAIXESBB", " A 1", " 1234 5678", ", x", "")]
    texts += ["ES91 2100 0418 4502 0005 1333 BIC", "ES91 2100 0418 4502 0005 1332X"]
    found = docs_of(spark, texts).select("doc_id", "text", personal_data("text").alias("r"), redacted("text").alias("t")).orderBy("doc_id").collect()
    spans = [[r.text[s.start : s.end] for s in r.r if s.kind == "iban"] for r in found]
    assert spans == [[n] for n in numbers for _ in range(5)] + [[], []]
    assert found[0].t == "[IBAN] BIC CAIXESBB"


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(7)
    shared, texts = words(rng, 60), [None, "", "short", "la " * 90]
    for k in range(20):
        texts.append(" ".join([words(rng, rng.randrange(50)), shared if k % 3 else "", words(rng, 20)]))
    texts += [texts[5]] * 3
    split = [(t or "").encode().split() for t in texts]
    windows = [tuple(w[k : k + 35]) for w in split for k in range(len(w) - 34)]
    expected = {}
    for i, w in enumerate(split, 1):
        gone = {p for k in range(len(w) - 34) if windows.count(tuple(w[k : k + 35])) > 1 for p in range(k, k + 35)}
        expected[i] = (len(w), len(gone), hashlib.sha256(b" ".join(x for p, x in enumerate(w) if p not in gone)).hexdigest())
    found = remove_repeated_passages(docs_of(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == expected


def test_subwords_restore_every_text(spark):
    texts = ["Hello  world\n\n", "", None, " ", "▁ mark ▁", "汉字 😀\t\0", "x" * 20_000, "the the the"]
    vocabulary = load_vocabulary()
    coded = docs_of(spark, texts).select("text", encode_text("text", vocabulary).alias("ids"))
    found = coded.select("ids", decode_ids("ids", vocabulary).alias("back")).collect()
    assert [r.back for r in found] == texts
    assert found[1].ids == [] and found[2].ids is None


def test_subwords_of_indented_text_score_best():
    vocabulary = load_vocabulary()
    rng = random.Random(11)
    texts = [" " * 15, "  if x:" + " " * 16 + "return y  ", *("".join(rng.choices(["  ", " ", "the", "re", "turn", " " * 9], k=12)) for _ in range(50))]
    found = vocabulary.encode(pa.array(texts)).to_pylist()
    assert found[0] == [vocabulary.raw.index(b" " * 16)]
    assert vocabulary.decode(pa.array(found, pa.list_(pa.int32()))).to_pylist() == texts
    scores = {piece: score for piece, (score, piece_id) in vocabulary.tails.items() if piece_id >= 0}
    by_id = {piece_id: score for score, piece_id in vocabulary.tails.values()}
    for text, ids in zip(texts, found, strict=True):
        marked, best = "▁" + text.replace(" ", "▁"), [0.0]
        for end in range(1, len(marked) + 1):
            best.append(max(best[k] + scores.get(marked[k:end], -math.inf) for k in range(end)))
        assert sum(by_id[i] for i in ids) == pytest.approx(best[-1])


def test_licenses(spark):
    filler = words(random.Random(8), 500)
    texts = [f"{filler} Released under the\nMIT license! {filler}", filler, "", None, "This work is licensed under the GNU General Public Licence, version 3", "license license"]
    texts.append("x this work is LICENSED under the gnu general public license version 3 y")
    found = license_notices(docs_of(spark, texts)).collect()
    assert {(r.doc_id, r.license, r.containment) for r in found} == {(1, "MIT", 1.0), (7, "GPL-3.0", 1.0)}


def test_licenses_by_name_notice_and_full_text(spark):
    known = {name: text for name, text in known_notices() if len(text) > 500}
    # The sentences and the author are made up for this test.
    expected = {
        "It is licensed under the MIT License.": {"MIT"},
        "This module is distributed under the ISC license": {"ISC"},
        "SPDX-License-Identifier: LGPL-2.1-or-later": {"LGPL-2.1"},
        "SPDX-License-Identifier: MIT-0": {"MIT-0"},
        "Text is available under CC BY-SA 4.0 unless noted": {"CC-BY-SA-4.0"},
        "Under the Creative Commons Attribution-ShareAlike 3.0 Unported license": {"CC-BY-SA-3.0"},
        "To the public domain under CC0 1.0 Universal": {"CC0-1.0"},
        "This is free and unencumbered software released into the public domain.": {"Unlicense"},
        "subject to the terms of the Mozilla Public License, v. 2.0. If a copy": {"MPL-2.0"},
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or": {"GPL-2.0"},
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License": {"AGPL-3.0"},
        "Licensed under the Apache License, Version 2.0, or released under the MIT license": {"Apache-2.0", "MIT"},
        "The license of the club is a matter of public record.": set(),
        **{f"Copyright 2020 A. Nyone\n{text}\nThe end": {name} for name, text in known.items()},
    }
    found = {k: set() for k in range(1, len(expected) + 1)}
    for row in license_notices(docs_of(spark, list(expected))).collect():
        found[row.doc_id].add(row.license)
    assert len(known) > 20 and dict(zip(expected, found.values(), strict=True)) == expected


def test_licenses_with_words_inserted_at_any_place(spark):
    notice = "Redistribution and use in source and binary forms, with or without {}modification, are permitted provided that the following conditions are met"
    texts = [f"{'la ' * k}{notice.format('any small ' * n)}" for k in range(40) for n in (0, 1, 5)]
    found = license_notices(docs_of(spark, texts)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(k, "BSD") for k in range(1, len(texts) + 1)]


def test_pipeline_stages_keep_columns_and_clean_documents(spark, tmp_path):
    from corpus_pipeline import STAGES

    rng = random.Random(9)
    texts = [words(rng, 60, "abcdefgh") for _ in range(30)]
    # The address is made up for this test.
    docs = docs_of(spark, [*texts, texts[0], texts[1] + " me@mail.example", "123", None], "aa").withColumn("doc_id", F.col("doc_id"))
    kept = docs
    for name, stage in STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    found = kept.orderBy("doc_id").collect()
    assert [r.doc_id for r in found] == list(range(1, 31))
    assert [r.text for r in found] == texts
    assert not any(re.search("@", r.text) for r in found)
    for name, stage in STAGES[3:]:
        kept = stage(spark, kept, str(tmp_path))
    assert set(kept.columns) == {*docs.columns, "ids"}
    assert kept.filter("ids IS NULL").count() == 0
