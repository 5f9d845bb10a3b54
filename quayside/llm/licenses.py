"""License notices in texts, found by the word shingles they share with known notices.

The known notices are a bounded table: the full texts in ``license_texts``
(one file for each license, named by its SPDX identifier), the usual short
notices, and the ways to name a license. Every shingle of a text is looked up
in that table, so no match depends on chance or on where the text is cut.

Everything is built from column functions, so texts never leave the engine.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH, MIN_CONTAINMENT = 4, 0.75

#: Names of licenses by SPDX identifier; "BSD" and the like stand where a text doesn't tell the variant.
NAMES = {
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD"),
    "AGPL-3.0": ("GNU Affero General Public License version 3", "GNU Affero General Public License v3", "GNU AGPLv3", "AGPLv3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    "Artistic-1.0": ("Artistic License 1.0",),
    "Artistic-2.0": ("Artistic License 2.0",),
    "BSD": ("BSD License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0"),
    "CC0-1.0": ("CC0 1.0 Universal", "CC0 1.0", "Creative Commons Zero v1.0 Universal"),
    "CDDL-1.0": ("Common Development and Distribution License, Version 1.0", "Common Development and Distribution License 1.0"),
    "EPL-1.0": ("Eclipse Public License v1.0", "Eclipse Public License, Version 1.0", "Eclipse Public License 1.0"),
    "EPL-2.0": ("Eclipse Public License v2.0", "Eclipse Public License, Version 2.0", "Eclipse Public License 2.0", "Eclipse Public License, v. 2.0"),
    "EUPL-1.2": ("European Union Public Licence v1.2", "European Union Public Licence, Version 1.2", "European Union Public Licence 1.2"),
    "GFDL-1.2": ("GNU Free Documentation License, Version 1.2",),
    "GFDL-1.3": ("GNU Free Documentation License, Version 1.3",),
    "GPL-1.0": ("GNU General Public License version 1",),
    "GPL-2.0": ("GNU General Public License version 2", "GNU General Public License v2", "GNU GPLv2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License version 3", "GNU General Public License v3", "GNU GPLv3", "GPLv3"),
    "ISC": ("ISC License",),
    "LGPL-2.0": ("GNU Library General Public License version 2",),
    "LGPL-2.1": ("GNU Lesser General Public License version 2.1", "GNU Lesser General Public License v2.1", "GNU LGPLv2.1", "LGPLv2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License version 3", "GNU Lesser General Public License v3", "GNU LGPLv3", "LGPLv3"),
    "MIT": ("MIT License",),
    "MIT-0": ("MIT No Attribution License",),
    "MPL-1.1": ("Mozilla Public License Version 1.1", "Mozilla Public License 1.1", "Mozilla Public License v1.1"),
    "MPL-2.0": ("Mozilla Public License Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License v2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"),
    "PSF-2.0": ("Python Software Foundation License Version 2",),
    "Unlicense": ("Unlicense", "Unlicense License"),
    "WTFPL": ("Do What The Fuck You Want To Public License",),
    "Zlib": ("zlib License",),
}

_GNU = "under the terms of the GNU {} General Public License as published by the Free Software Foundation, either version {} of the License"

#: Usual short notices that say more than the name.
SHORT = (
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    *((f"GPL-{v}.0", _GNU.format("", v)) for v in (1, 2, 3)),
    *((f"LGPL-{v}", _GNU.format("Lesser", v.removesuffix(".0"))) for v in ("2.1", "3.0")),
    ("LGPL-2.0", _GNU.format("Library", 2)),
    ("AGPL-3.0", _GNU.format("Affero", 3)),
)

_CC = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
_CC_KINDS = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def _tokens(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def _naming(name: str) -> list[str]:
    """The name with as many of the usual words before it as fill a shingle."""
    before = ("licensed under the", "released under the", "distributed under the", "available under the", "licensed under", "released under")
    missing = max(0, WIDTH - len(_tokens(name)))
    return sorted({" ".join([*b.split()[len(b.split()) - missing :], name]) for b in before if len(b.split()) >= missing})


def known_notices() -> list[tuple[str, str]]:
    """Licenses and their notices: full texts, short notices, names and SPDX tags."""
    names = dict(NAMES)
    for kind in _CC_KINDS:
        for version, area in _CC_VERSIONS.items():
            spelled = "-".join(_CC[k] for k in kind.split("-"))
            names[f"CC-{kind}-{version}"] = (f"CC {kind} {version}", f"Creative Commons {spelled} {version}", f"{spelled} {version} {area}")
    found = [(license, notice) for license, spelled in names.items() for name in spelled for notice in _naming(name)]
    found += [(license, f"SPDX-License-Identifier: {license}") for license in names]
    texts = (f for f in files("quayside.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt"))
    return [*found, *SHORT, *((f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in sorted(texts, key=lambda f: f.name))]


def _shingles(text: Column) -> Column:
    """Hash of each run of ``WIDTH`` words; a shorter text is one run."""
    words = F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")

    def hashed(bound: Column) -> Column:
        last = F.greatest(F.size(bound) - (WIDTH - 1), F.least(F.size(bound), F.lit(1)))
        places = F.slice(F.sequence(F.lit(0), last), 2, last)
        return F.transform(places, lambda k: F.xxhash64(F.array_join(F.slice(bound, k, WIDTH), " ")))

    # A lambda's argument is worked out once, not again for every shingle.
    return F.transform(F.array(words), hashed)[0]


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Licenses that documents name: ``id_col``, ``license``, ``containment`` (0.75 to 1, the best match).

    ``notices`` are licenses and texts, by default ``known_notices()``. A
    document has a row for each license found, most have none. A notice of n
    shingles is found where three quarters of them lie within 2n. Where
    notices of several licenses match the same words, the one with the most
    shingles there counts: a GPL 2 notice is nearly one of GPL 3. Case, signs
    and line breaks don't matter. Null and empty texts have no licenses; rows
    with equal ids count as one document.
    """
    rows = [(k, *notice) for k, notice in enumerate(known_notices() if notices is None else notices)]
    templates = docs.sparkSession.createDataFrame(rows, "notice int, license string, text string")
    templates = templates.select("notice", "license", F.array_distinct(_shingles(F.col("text"))).alias("wanted"))
    # As many rows as the notices have different shingles.
    wanted = templates.select(F.explode("wanted").alias("shingle"), "notice", "license", F.size("wanted").alias("length"))
    wanted = wanted.groupBy("shingle").agg(F.collect_list(F.struct("notice", "license", "length")).alias("known"))

    slim = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("row"), F.posexplode(_shingles(F.col(text_col))).alias("place", "shingle"))
    hits = slim.join(F.broadcast(wanted), "shingle").select("id", "row", "place", "shingle", F.inline("known"))
    # Stretches of 4n that start every 2n hold each stretch of 2n whole.
    stretch = F.floor(F.col("place") / (2 * F.col("length")))
    hits = hits.withColumn("stretch", F.explode(F.array(stretch - 1, stretch)))
    matches = hits.groupBy("id", "row", "notice", "license", "length", "stretch").agg(
        F.collect_set("shingle").alias("shared"), F.collect_set("place").alias("places")
    )
    matches = matches.withColumn("n", F.size("shared")).filter(F.col("n") >= MIN_CONTAINMENT * F.col("length"))
    return _best(matches).groupBy(F.col("id").alias(id_col), "license").agg(F.max("containment").alias("containment"))


def _best(matches: DataFrame) -> DataFrame:
    """Matches without those that another license explains better."""
    match = F.struct("license", (F.col("n") / F.col("length")).alias("containment"), "n", "places")
    texts = matches.groupBy("id", "row").agg(F.collect_list(match).alias("all"), F.count_distinct("license").alias("licenses"))

    def beaten(m: Column) -> Column:
        def beats(o: Column) -> Column:
            same = 2 * F.size(F.array_intersect(m["places"], o["places"])) > F.size(m["places"])
            return (o["license"] != m["license"]) & (o["n"] > m["n"]) & same

        return F.exists("all", beats)

    kept = F.when(F.col("licenses") == 1, F.col("all")).otherwise(F.filter("all", lambda m: ~beaten(m)))
    return texts.select("id", F.inline(kept)).select("id", "license", "containment")
