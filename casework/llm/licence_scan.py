"""Licence notices and licence texts in documents, by word-bigram overlap with templates.

Passages (single lines, and blocks of lines between blank lines) are lower-cased and reduced to words of letters and
digits. The Dice coefficient of two bigram sets of sizes a and b is at most 2 * min(a, b) / (a + b), so a template is
compared only with passages of a size that can reach the threshold. Everything runs as column expressions.

A notice within a longer line or paragraph is found by its anchor, a word pair that is rare elsewhere: wherever it occurs,
each wording with that anchor is compared with as many words around it as the wording has.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_PERMISSION = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    "the Software."
)
_BSD_OPENING = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met:"
)
_BSD_CLAUSES = (
    " 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_NAMES = (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)


def _gnu(kind: str, version: str, subject: str = "program") -> str:
    """Notice of a GNU licence."""
    return (
        f"This {subject} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} "
        f"Public License as published by the Free Software Foundation, either version {version} of the License, or (at "
        "your option) any later version."
    )


def _creative_commons(short: str, long: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {short} 4.0.",
        f"This work is licensed under a Creative Commons {long} 4.0 International License.",
    )


#: The conditions that the BSD licences share. A text is under the one with three clauses if it declares that one too.
_BSD = "BSD"
#: Licence (SPDX identifier) and the wordings by which texts declare it.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.", _PERMISSION),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        _BSD_NAMES,
        _BSD_OPENING + _BSD_CLAUSES + _BSD_NAMES,
    ),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.",),
    _BSD: (_BSD_OPENING, _BSD_OPENING + _BSD_CLAUSES),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        _gnu("General", "3"),
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        _gnu("General", "2"),
    ),
    "AGPL-3.0": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        _gnu("Affero General", "3"),
    ),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        _gnu("Lesser General", "3"),
        _gnu("Lesser General", "3", "library"),
    ),
    "LGPL-2.1": (
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        _gnu("Lesser General", "2.1"),
        _gnu("Lesser General", "2.1", "library"),
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "CC0-1.0": ("This work is dedicated to the public domain under CC0 1.0.",),
}

#: Word pairs that show where a notice may stand. Wordings that resemble each other share theirs.
ANCHORS = (
    "mit license", "apache license", "general public", "mozilla public", "creative commons", "cc by", "cc0 1", "bsd 3",
    "bsd 2", "binary forms", "endorse or", "hereby granted",
)


def find_licences(
    docs: DataFrame, threshold: float = 0.8, templates: dict[str, tuple[str, ...]] | None = None
) -> DataFrame:
    """Licences declared in the texts of `docs` (columns doc_id, text; others are not read).

    Returns one row per row of `docs`: doc_id, `licences` (sorted identifiers, each once; empty if none), and the best
    match, `licence` with its `dice` (null if none; of equal ones the first by name). Null and empty texts declare
    nothing. Each passage declares its best match at or above `threshold`.
    """
    wordings, anchored = [], {}
    for name, texts in sorted((TEMPLATES if templates is None else templates).items()):
        for text in texts:
            words = re.sub(r"[^a-z0-9]+", " ", text.lower()).split()
            pairs = sorted({f"{a} {b}" for a, b in zip(words, words[1:], strict=False)})
            in_order = [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]
            for anchor in [a for a in (*ANCHORS, max(pairs, key=len, default="")) if a in pairs][:1]:
                anchored.setdefault(anchor, []).append((len(wordings), name, pairs, in_order.index(anchor), len(words)))
            wordings.append((name, pairs))
    sizes = [len(pairs) for _, pairs in wordings]
    least = min(sizes) * threshold / (2 - threshold)
    most = max(sizes) * (2 - threshold) / threshold

    text = F.coalesce("text", F.lit(""))
    blocks = F.filter(F.split(text, r"\n[ \t\r]*\n"), lambda block: block.contains("\n"))
    lower = F.lower(text)
    hinted = reduce(or_, [lower.contains(a.split()[0]) & lower.contains(a.split()[1]) for a in anchored])
    plain = F.when(hinted, F.trim(F.regexp_replace(lower, "[^a-z0-9]+", " ")))
    passages = docs.select("doc_id", F.concat(F.split(text, "\n"), blocks).alias("passages"), plain.alias("plain"))
    passages = passages.withColumn("all_words", F.split("plain", " "))
    within = F.concat(*[_around(anchor, rivals) for anchor, rivals in anchored.items()])
    words = F.transform(
        "passages", lambda p: F.split(F.trim(F.regexp_replace(F.lower(p), "[^a-z0-9]+", " ")), " ")
    )
    # A passage of n words has at most n - 1 distinct bigrams.
    worded = passages.select("doc_id", within.alias("within"), F.filter(words, lambda w: F.size(w) - 1 >= least).alias("words"))
    bigrams = F.transform("words", _bigrams)
    sized = worded.select("doc_id", "within", F.filter(bigrams, lambda b: F.size(b).between(least, most)).alias("bigrams"))

    def best(found: Column) -> Column:
        scores = [
            F.when(
                F.size(found).between(len(pairs) * threshold / (2 - threshold), len(pairs) * (2 - threshold) / threshold),
                _score(found, rank, name, pairs),
            )
            for rank, (name, pairs) in enumerate(wordings)
        ]
        return F.array_max(F.array(*scores))

    scored = F.concat(F.transform("bigrams", best), "within")
    matches = sized.select("doc_id", F.filter(scored, lambda m: m["dice"] >= threshold).alias("found"))
    three = F.array_contains("found.licence", "BSD-3-Clause")
    bsd = F.when(three, "BSD-3-Clause").otherwise("BSD-2-Clause")
    named = F.transform("found", lambda m: m.withField("licence", F.when(m["licence"] == _BSD, bsd).otherwise(m["licence"])))
    matches = matches.select("doc_id", named.alias("found"))
    top = F.array_max("found")
    return matches.select(
        "doc_id",
        F.array_sort(F.array_distinct(F.col("found.licence"))).alias("licences"),
        top["licence"].alias("licence"),
        top["dice"].alias("dice"),
    )


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences declared in every text of `documents`."""
    return find_licences(spark.read.parquet(f"{base_dir}/documents.parquet"))


def _score(found: Column, rank: int, name: str, pairs: list[str]) -> Column:
    """Dice coefficient of a passage's bigrams and those of a wording."""
    shared = F.size(F.array_intersect(found, F.array(*map(F.lit, pairs))))
    dice = (shared * 2.0 / (F.size(found) + len(pairs))).alias("dice")
    return F.struct(dice, F.lit(-rank).alias("order"), F.lit(name).alias("licence"))


def _around(anchor: str, rivals: list[tuple[int, str, list[str], int, int]]) -> Column:
    """The best score at each place of `all_words` where the anchor stands."""
    first, second = anchor.split()
    words = F.col("all_words")
    places = F.filter(
        F.sequence(F.lit(1), F.size(words) - 1),
        lambda k: (F.element_at(words, k) == first) & (F.element_at(words, k + 1) == second),
    )

    def best(place: Column) -> Column:
        scores = []
        for rank, name, pairs, before, size in rivals:
            start = F.greatest(place - before, F.lit(1))
            window = F.slice(words, start, place - before + size - start)
            scores.append(_score(_bigrams(window), rank, name, pairs))
        return F.array_max(F.array(*scores))

    none = F.array().cast("array<struct<dice:double,order:int,licence:string>>")
    return F.when(F.col("plain").contains(anchor), F.transform(places, best)).otherwise(none)


def _bigrams(words: Column) -> Column:
    return F.array_distinct(
        F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1), lambda a, b: F.concat_ws(" ", a, b))
    )
