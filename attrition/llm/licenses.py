"""Licence notices in texts, by likeness to known templates.

A passage (a line, or a whole short text) is lower-cased and stripped of
punctuation, and its set of word pairs is compared with each template's by the
Dice coefficient.  Two sets can only be alike if their sizes are, so most
passages are set aside by their number of words alone.  Notices that are wrapped
over lines, or stand within a longer line, are found by comparing runs of words
as long as each template.  All of it is column expressions: no shuffle, no join,
and no Python on the data.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Usual notices, by SPDX licence identifier.
TEMPLATES: dict[str, list[str]] = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2",
        "SPDX-License-Identifier: GPL-2.0-only",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        "SPDX-License-Identifier: GPL-3.0-only",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
}


def _words(text: str) -> list[str]:
    return re.sub(r"[^a-z0-9]+", " ", text.lower()).split()


def _template_pairs(text: str) -> list[str]:
    words = _words(text)
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _pairs(words: Column) -> Column:
    """Distinct pairs of neighbouring words."""
    after = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    before = F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.array_distinct(F.zip_with(before, after, lambda a, b: F.concat_ws(" ", a, b)))


def _telling_words(known: list[tuple[str, list[str]]], ratio: float) -> list[str]:
    """Words of which every passage that is like a template has at least one."""
    chosen: set[str] = set()
    for _, pairs in known:
        left = [p.split() for p in pairs]
        words = sorted({w for p in left for w in p}, key=lambda w: (w not in chosen, -len(w), w))
        while left and len(left) >= len(pairs) * ratio:
            chosen.add(words[0])
            left = [p for p in left if words[0] not in p]
            words = words[1:]
    return sorted(w for w in chosen if not any(o != w and o in w for o in chosen))


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a column that is computed once a row, however often later expressions use it."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def _notices_in_runs(docs: DataFrame, known: list[tuple[str, list[str]]], lengths: list[int], likeness: float, most: int) -> DataFrame:
    """Runs of words that are like a template of as many words, unless their lines or the whole text are.

    Lines and texts of over ``most`` characters are not compared as a whole, so runs in them always count.

    A best run begins with a pair of words of the template, so only those places
    are tried.  Of overlapping runs for one licence the likest counts.
    """
    ratio = likeness / (2 - likeness) - 1e-9
    every = sorted({p for _, pairs in known for p in pairs})
    telling = _telling_words(known, ratio)
    longest = max(lengths)
    reach = int(longest / ratio) + 1
    least = {(length, -int(-len(pairs) * ratio // 1)) for (_, pairs), length in zip(known, lengths)}

    def dice(mine: Column, pairs: list[str]) -> Column:
        return 2.0 * F.size(F.array_intersect(mine, F.array(*map(F.lit, pairs)))) / (F.size(mine) + len(pairs))

    def names(mine: Column) -> Column:
        """Licences that a passage with the distinct pairs ``mine`` is like."""
        held = F.transform(F.array(mine), lambda m: F.array(*(F.when(dice(m, pairs) >= likeness - 1e-9, F.lit(name)) for name, pairs in known)))
        return F.flatten(held)

    lines = F.split(F.lower(F.regexp_replace("text", r"[^\p{L}\p{N}\n]+", " ")), "\n")
    words = F.flatten(
        F.transform(
            "lines",
            lambda line, i: F.transform(
                F.filter(F.split(line, " "), lambda w: w != ""), lambda w: F.struct(w.alias("word"), (i + 1).alias("line"), (F.length(line) <= most).alias("short"))
            ),
        )
    )
    count = F.greatest(F.size("words") - 1, F.lit(0))
    pairs = F.zip_with(
        F.slice("words", 1, count),
        F.slice("words", 2, count),
        lambda a, b: F.struct(F.concat_ws(" ", a["word"], b["word"]).alias("pair"), a["line"].alias("line"), b["line"].alias("last"), a["short"].alias("short")),
    )
    some = F.exists(F.array(F.lower("text")), lambda t: reduce(Column.__or__, (t.contains(w) for w in telling)))
    short = F.aggregate("lines", F.lit(-1), lambda n, line: n + 1 + F.length(line)) <= most
    texts = _once(docs.where(some).select("doc_id", "text"), "lines", lines).select("doc_id", "lines", short.alias("short"))
    texts = _once(_once(texts, "words", words).select("doc_id", "short", "words"), "pairs", pairs).select("doc_id", "short", "pairs")
    hits = F.filter(F.transform("pairs", lambda p, i: F.when(p["pair"].isin(every), i)), lambda at: at.isNotNull())
    texts = _once(texts, "hits", hits)

    def dense(at: Column, i: Column) -> Column:
        return reduce(Column.__or__, (F.coalesce(F.get("hits", i + (n - 1)) < at + length, F.lit(False)) for length, n in sorted(least)))

    starts = F.filter(F.transform("hits", lambda at, i: F.when(dense(at, i), at)), lambda at: at.isNotNull())
    texts = _once(texts, "starts", starts).where(F.size("starts") > 0)

    def tried(at: Column) -> Column:
        run = lambda length: F.array_distinct(F.transform(F.slice("pairs", at + 1, length), lambda p: p["pair"]))
        return F.array(
            *(
                F.struct(F.lit(name).alias("license"), at.alias("at"), (at + length).alias("end"), dice(run(length), pairs).alias("dice"))
                for (name, pairs), length in zip(known, lengths)
            )
        )

    found = F.flatten(F.transform("starts", lambda at: F.filter(tried(at), lambda x: x["dice"] >= likeness - 1e-9)))
    texts = _once(texts, "found", found).where(F.size("found") > 0)
    near = longest * len(known)

    def beaten(x: Column, i: Column) -> Column:
        others = F.slice("found", F.greatest(i + 1 - near, F.lit(1)), 2 * near)
        return F.exists(
            others,
            lambda y: (y["license"] == x["license"])
            & (y["at"] <= x["end"])
            & (x["at"] <= y["end"])
            & ((y["dice"] > x["dice"]) | ((y["dice"] == x["dice"]) & ((y["at"] < x["at"]) | ((y["at"] == x["at"]) & (y["end"] < x["end"]))))),
        )

    texts = _once(texts, "best", F.array_distinct(F.filter("found", lambda x, i: ~beaten(x, i))))
    texts = _once(texts, "whole", names(F.array_distinct(F.transform("pairs", lambda p: p["pair"]))))

    def in_line(x: Column) -> Column:
        """Whether a line that the run touches is reported for the same licence."""
        around = F.slice("pairs", F.greatest(x["at"] + 1 - reach, F.lit(1)), 2 * reach + longest)
        first, last = F.get("pairs", x["at"])["line"], F.get("pairs", F.least(x["end"], F.size("pairs")) - 1)["last"]
        line = lambda n: F.array_distinct(F.transform(F.filter(around, lambda p: (p["line"] == n) & (p["last"] == n) & p["short"]), lambda p: p["pair"]))
        return F.exists(F.sequence(first, last), lambda n: F.coalesce(F.array_contains(F.filter(names(line(n)), lambda m: m.isNotNull()), x["license"]), F.lit(False)))

    alone = F.filter("best", lambda x: ~(F.col("short") & F.exists("whole", lambda w: w.eqNullSafe(x["license"]))) & ~in_line(x))
    report = F.transform(alone, lambda x: F.struct(F.get("pairs", x["at"])["line"].alias("passage"), x["license"].alias("license"), x["dice"].alias("dice")))
    return texts.select("doc_id", F.explode(F.array_distinct(report)).alias("found")).select("doc_id", "found.*")


def license_notices(docs: DataFrame, likeness: float = 0.8, templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """Passages whose Dice coefficient with a template is at least ``likeness``.

    Returns ``doc_id``, ``passage`` (line number from 1; 0: the text as a
    whole, if it has several lines; for a notice wrapped over lines or within a
    longer one: the line where it begins), ``license`` and ``dice``, the best template
    of each licence.  Null and empty texts have no passages; repeated rows are
    reported each.
    """
    known = [(name, _template_pairs(t)) for name, texts in templates.items() for t in texts]
    lengths = [len(_words(t)) - 1 for texts in templates.values() for t in texts]
    sizes = [len(pairs) for _, pairs in known]
    ratio = likeness / (2 - likeness) - 1e-9  # sizes of sets that are just alike enough pass
    every = F.array(*(F.lit(p) for p in sorted({p for _, pairs in known for p in pairs})))
    plain = F.lower(F.regexp_replace("text", r"[^\p{L}\p{N}\n]+", " "))
    lines = F.split(plain, "\n")
    # A text of one line is its own passage; longer ones are also tried as a whole.
    whole = F.when(F.size(lines) > 1, F.translate(plain, "\n", " ")).otherwise("")
    most = int(8 * max(len(t) for texts in templates.values() for t in texts) / ratio)
    passages = docs.select("doc_id", F.posexplode(F.concat(F.array(whole), lines)).alias("passage", "line"))
    # Repeated pairs count once, so a passage may have more words than distinct pairs, never fewer.
    few = min(sizes) * ratio
    words = F.filter(F.split("line", " "), lambda w: w != "")
    sized = (
        passages.where(F.length("line").between(int(2 * few), most))
        .select("doc_id", "passage", F.array_distinct(_pairs(words)).alias("pairs"))
        .select("doc_id", "passage", F.size("pairs").alias("size"), F.array_intersect("pairs", every).alias("pairs"))
        .where(F.size("pairs") >= few)
    )
    scores: dict[str, list[Column]] = {}
    for name, pairs in known:
        shared = F.size(F.array_intersect("pairs", F.array(*map(F.lit, pairs))))
        fits = F.col("size").between(len(pairs) * ratio, len(pairs) / ratio)
        scores.setdefault(name, []).append(F.when(fits, 2.0 * shared / (F.col("size") + len(pairs))).otherwise(0.0))
    best = [F.struct(F.lit(n).alias("license"), reduce(F.greatest, s).alias("dice")) for n, s in scores.items()]
    in_lines = (
        sized.select("doc_id", "passage", F.explode(F.array(*best)).alias("found"))
        .select("doc_id", "passage", "found.*")
        .where(F.col("dice") >= likeness - 1e-9)
    )
    return in_lines.unionAll(_notices_in_runs(docs, known, lengths, likeness, most))
