"""Licence texts and notices in documents, by Dice similarity to templates.

Only DataFrame functions are used.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Licence notices and texts as their authors publish them, without names and years.  The second
#: field holds the words, comma between phrases, that tell a licence from its relatives.
TEMPLATES = [
    ("MIT", "mit", "Released under the MIT License."),
    ("MIT", "mit", "This project is licensed under the terms of the MIT license."),
    ("MIT", "", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions:"""),
    ("ISC", "", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("BSD", "", """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met:"""),
    ("BSD-3-Clause", "", """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission."""),
    ("BSD", "bsd", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("Apache-2.0", "apache,2 0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "apache,2 0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at"""),
    ("MPL-2.0", "mozilla,2 0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at"""),
    ("Unlicense", "public domain", "This is free and unencumbered software released into the public domain."),
    ("Unlicense", "", """Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
        source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""),
    ("EPL-1.0", "eclipse,v1 0", """All rights reserved. This program and the accompanying materials are made available under
        the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at"""),
    ("EPL-2.0", "eclipse,2 0", """This program and the accompanying materials are made available under the terms of the
        Eclipse Public License 2.0 which is available at"""),
    ("EPL-2.0", "eclipse,v 2 0", """This program and the accompanying materials are made available under the terms of the
        Eclipse Public License v. 2.0 which is available at"""),
]
for _id, _name, _version in (
        ("GPL-2.0", "GNU General", "2"), ("GPL-3.0", "GNU General", "3"), ("AGPL-3.0", "GNU Affero General", "3"),
        ("LGPL-2.0", "GNU Library General", "2"), ("LGPL-2.1", "GNU Lesser General", "2.1"), ("LGPL-3.0", "GNU Lesser General", "3")):
    _telling = f"{_name},version {_version}".lower().replace(".", " ")
    TEMPLATES += [
        (_id, _telling, f"This work is licensed under the {_name} Public License, version {_version}."),
        (_id, _telling, f"""This program is free software: you can redistribute it and/or modify it under the terms of the
            {_name} Public License as published by the Free Software Foundation, either version {_version} of the License,
            or (at your option) any later version."""),
    ]
for _code, _name in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _version, _area in (("4.0", "International"), ("3.0", "Unported"), ("2.0", "Generic")):
        TEMPLATES += [
            (f"CC-{_code}-{_version}", f"cc {_code} {_version}".lower().replace("-", " ").replace(".", " "), f"Licensed under CC {_code} {_version}."),
            (f"CC-{_code}-{_version}", f"{_name} {_version}".lower().replace("-", " ").replace(".", " "),
             f"This work is licensed under a Creative Commons {_name} {_version} {_area} License."),
        ]
TEMPLATES += [("CC0-1.0", "cc0 1 0", f"Licensed under CC0 1.0{_rest}.") for _rest in ("", " Universal", " Universal Public Domain Dedication")]
#: Short names in running text.
for _id, _names in (
        ("MIT", "MIT"), ("ISC", "ISC"), ("Apache-2.0", "Apache 2.0,Apache-2.0"), ("MPL-2.0", "MPL 2.0,MPLv2"), ("BSD-2-Clause", "BSD 2-Clause,2-Clause BSD"),
        ("BSD-3-Clause", "BSD 3-Clause,3-Clause BSD"), ("GPL-2.0", "GPLv2,GPL v2,GPL 2.0"), ("GPL-3.0", "GPLv3,GPL v3,GPL 3.0"),
        ("AGPL-3.0", "AGPLv3,AGPL v3,AGPL 3.0"), ("LGPL-2.1", "LGPLv2.1,LGPL v2.1,LGPL 2.1"), ("LGPL-3.0", "LGPLv3,LGPL v3,LGPL 3.0")):
    for _name in _names.split(","):
        _telling = _name.lower().replace("-", " ").replace(".", " ")
        TEMPLATES += [(_id, _telling, f"Licensed under the {_name}."), (_id, _telling, f"Licensed under the {_name} license.")]
#: The line that names a file's licence by its identifier.
for _id in sorted({x[0] for x in TEMPLATES} - {"BSD"} | {"BSD-2-Clause"}):
    TEMPLATES.append((_id, f"identifier {_id}".lower().replace("-", " ").replace(".", " "), f"SPDX-License-Identifier: {_id}"))


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits; white space and punctuation count the same."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _pairs(words: Column) -> Column:
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)),
                      lambda a, b: F.concat_ws(" ", a, b))


def _bigrams(words: Column) -> Column:
    return F.array_distinct(_pairs(words))


def _dice(own: Column, pairs: Column) -> Column:
    return 2.0 * F.size(F.array_intersect(own, pairs)) / (F.size(own) + F.size(pairs))


def _tells(words: Column, telling: Column) -> Column:
    """Whether all the phrases that a template can't do without occur in ``words``."""
    line = F.concat(F.lit(" "), F.concat_ws(" ", words), F.lit(" "))
    return F.forall(telling, lambda t: F.contains(line, F.concat(F.lit(" "), t, F.lit(" "))))


def _openings(share: float) -> list[tuple]:
    """``(license, telling, pairs, pair, before, length)`` for the word pairs that can open a window.

    A match has at least ``share`` of a template's pairs.  One of any set larger than the rest is
    therefore in it, and the longest pairs, which tend to be the rarest, make up that set.
    """
    found = []
    for name, telling, template in TEMPLATES:
        words = re.findall("[a-z0-9]+", template.lower())
        pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
        distinct = sorted(set(pairs), key=lambda p: (-len(p), p))
        rare = distinct[: int(len(distinct) * (1 - share) + 1e-9) + 1]
        found += [(name, [t for t in telling.split(",") if t], distinct, p, i, len(words)) for i, p in enumerate(pairs) if p in rare]
    return found


def _promising(text: Column, openings: list[tuple]) -> Column:
    """Whether a text has any of the word pairs without which no template matches."""
    pairs = {x[3] for x in openings}
    longer = {max(p.split(" "), key=len) for p in pairs}  # cheaper to look for, and most texts have none
    return (F.arrays_overlap(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), F.lit(sorted(longer)))
            & F.arrays_overlap(_pairs(_words(text)), F.lit(sorted(pairs))))


def _inside(docs: DataFrame, openings: list[tuple], least: float) -> DataFrame:
    """``(id, license, dice, passage)`` for windows of a template's length anywhere in ``text``."""
    rare, reach = F.lit(sorted({x[3] for x in openings})), max(x[5] for x in openings)
    plain = F.transform("parts", lambda w: F.regexp_replace(F.lower(w), r"[^\p{L}\p{N}]+", ""))
    # A part is a word with all that follows it up to the next word.
    parts = F.split(F.regexp_replace("text", r"^[^\p{L}\p{N}]+", ""), r"(?<=[^\p{L}\p{N}])(?=[\p{L}\p{N}])")
    hits = F.filter(F.transform(_pairs(plain), lambda p, i: F.struct(p.alias("pair"), (i + 1).alias("at"))),
                    lambda x: F.array_contains(rare, x["pair"]))
    first = F.greatest(F.col("hit.at") - reach, F.lit(1))
    near = (docs.select("id", parts.alias("parts"))
            .select("id", "parts", F.explode(hits).alias("hit"))
            .select("id", "hit.pair", (F.col("hit.at") - first + 1).alias("at"), F.slice("parts", first, 2 * reach).alias("parts")))
    table = docs.sparkSession.createDataFrame(
        openings, "license string, telling array<string>, pairs array<string>, pair string, before int, length int")
    return (near.join(F.broadcast(table), "pair")
            .withColumn("parts", F.slice("parts", F.greatest(F.col("at") - F.col("before"), F.lit(1)), F.col("length")))
            .withColumn("words", plain).withColumn("dice", _dice(_bigrams(F.col("words")), F.col("pairs")))
            .where((F.col("dice") >= least) & _tells(F.col("words"), F.col("telling")))
            .select("id", "license", "dice", F.regexp_replace(F.concat_ws("", "parts"), r"\s[^\p{L}\p{N}]*$", "").alias("passage")))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8) -> DataFrame:
    """``(id_col, license, dice, passage)`` for each document and licence, with the best passage.

    Passages are the lines of a text, its paragraphs of several lines, and windows of as many words
    as a template has, wherever one of the template's rare word pairs occurs.  A notice is thus
    found inside comments, too, and in the midst of a line.

    The Dice coefficient of two sets of word pairs, ``2 |A & B| / (|A| + |B|)``, can reach
    ``least`` only if the smaller set has at least ``least / (2 - least)`` times the larger one's
    size.  Templates are therefore looked up by the sizes they can match, and only those are
    compared, and only if the passage has the words that tell the template's licence and version
    from others.  A passage counts for its best template, ties going to the first by name; of several
    passages the best one is reported, ties going to the shortest and then the first in order of
    their characters.  NULL and empty texts match nothing; rows that share an id count as one.
    """
    spark = docs.sparkSession
    share = least / (2 - least)
    openings = _openings(share)
    docs = docs.where(_promising(F.col(text_col), openings))
    templates = (spark.createDataFrame(TEMPLATES, "license string, telling string, template string")
                 .select("license", F.filter(F.split("telling", ","), lambda t: t != "").alias("telling"), _bigrams(_words(F.col("template"))).alias("pairs"))
                 .withColumn("size", F.explode(F.sequence(F.ceil(F.size("pairs") * share - 1e-9), F.floor(F.size("pairs") / share + 1e-9)))))
    lines = F.split(F.col(text_col), r"\r?\n")
    paragraphs = F.filter(F.split(F.col(text_col), r"\r?\n[ \t]*\r?\n"), lambda p: p.contains("\n"))
    passages = (docs.select(F.col(id_col).alias("id"), F.explode(F.concat(lines, paragraphs)).alias("passage"))
                .select("id", "passage", _words(F.col("passage")).alias("words")))
    # A set of word pairs is no larger than the text's word count less one.
    fewest = F.lit(templates.agg(F.min("size")).first()[0])
    sized = (passages.where(F.size("words") > fewest).select("id", "passage", "words", _bigrams(F.col("words")).alias("own"))
             .withColumn("size", F.size("own").cast("long")))
    matches = F.expr("array_sort(found, (x, y) -> case when x.dice != y.dice then if(x.dice > y.dice, -1, 1) "
                     "when x.license != y.license then if(x.license < y.license, -1, 1) else 0 end)")
    by_size = templates.groupBy("size").agg(F.collect_list(F.struct("license", "telling", "pairs")).alias("candidates"))
    score = F.transform("candidates", lambda t: F.struct(
        t["license"].alias("license"), t["telling"].alias("telling"), _dice(F.col("own"), t["pairs"]).alias("dice")))
    whole = (sized.join(F.broadcast(by_size), "size")  # as many rows as sizes that a template can match
             .withColumn("found", F.filter(score, lambda x: (x["dice"] >= least) & _tells(F.col("words"), x["telling"])))
             .where(F.size("found") > 0).select("id", matches[0].alias("best"), "passage").select("id", "best.license", "best.dice", "passage"))
    inside = _inside(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), openings, least)
    return (whole.unionByName(inside).groupBy(F.col("id").alias(id_col), "license")
            .agg(F.max("dice").alias("dice"), F.min_by("passage", F.struct(-F.col("dice"), F.length("passage"), "passage")).alias("passage")))
