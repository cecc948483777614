"""License scans: align texts with license notices by patience and report how much of a notice they hold.

Words that are unique on both sides anchor the alignment; the longest run of
anchors in the same order is kept and the gaps between them are aligned in the
same way.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimdesk.llm.words import hashes, slices, small_batches, string_bytes, words

LEAST_COVERAGE = 0.8
MARKS = ".,;:!?\"'()[]<>*#$%&|/"

#: Words that tell licenses apart: a notice must agree with the text on all of them.
TELLING = frozenset("lesser affero mit apache mozilla gnu cc by-sa by-nc by-nd by-nc-sa by-nc-nd neither endorse "
                    "1.0 1.1 2.0 2.1 2.5 3.0 4.0".split())
#: These too where a notice names a version; elsewhere they number clauses.
VERSIONS = frozenset("123")

_GNU = ("{} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
        "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution. {}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR "
        "IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
        "PARTICULAR PURPOSE ARE DISCLAIMED.")

#: Public notices by which works name their license.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software"),
    ("GPL-2.0", _GNU.format("This program", "General", "2")),
    ("LGPL-2.0", _GNU.format("This library", "Library General", "2")),
    ("LGPL-2.1", _GNU.format("This library", "Lesser General", "2.1")),
    ("LGPL-3.0", _GNU.format("This library", "Lesser General", "3")),
    ("AGPL-3.0", _GNU.format("This program", "Affero General", "3")),
    ("BSD-2-Clause", _BSD.format("")),
    ("BSD-3-Clause", _BSD.format("Neither the name of the copyright holder nor the names of its contributors may be used to "
                                 "endorse or promote products derived from this software without specific prior written "
                                 "permission. ")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
)


def notice_words(text: str) -> list[str]:
    """Lower-case words without the marks around them."""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    return [w for w in (word.strip(MARKS).lower() for word in found) if w]


def _longest_run(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence in which the second numbers rise, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    back = []
    for k, (_, b) in enumerate(pairs):
        at = bisect_left(tops, b)
        back.append(piles[at - 1] if at else -1)
        if at == len(tops):
            tops.append(b)
            piles.append(k)
        else:
            tops[at], piles[at] = b, k
    out, k = [], piles[-1] if piles else -1
    while k >= 0:
        out.append(pairs[k])
        k = back[k]
    return out[::-1]


def align(text: list[str], notice: list[str]) -> list[tuple[int, int]]:
    """Pairs of places (in text, in notice) that hold the same word, rising on both sides."""
    out: list[tuple[int, int]] = []
    open_ = [(0, len(text), 0, len(notice))]
    while open_:
        a, b, c, d = open_.pop()
        while a < b and c < d and text[a] == notice[c]:
            out.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == notice[d - 1]:
            b, d = b - 1, d - 1
            out.append((b, d))
        here, there = Counter(text[a:b]), Counter(notice[c:d])
        at = {word: k for k, word in enumerate(notice[c:d], c) if there[word] == 1}
        run = _longest_run([(k, at[word]) for k, word in enumerate(text[a:b], a) if here[word] == 1 and word in at])
        out += run
        edges = [(a - 1, c - 1), *run, (b, d)]
        if run:
            open_ += [(x + 1, y, u + 1, v) for (x, u), (y, v) in zip(edges, edges[1:]) if y > x + 1 and v > u + 1]
    return sorted(out)


def _agree(text: list[str], notice: list[str], pairs: list[tuple[int, int]]) -> bool:
    """Whether all telling words of the notice, and of the text between the first and last pair, are aligned."""
    telling = TELLING | VERSIONS if "version" in notice else TELLING
    here, there = {a for a, _ in pairs}, {b for _, b in pairs}
    return (all(k in there for k, word in enumerate(notice) if word in telling)
            and all(k in here for k in range(pairs[0][0], pairs[-1][0]) if text[k] in telling))


def find_notices(text: list[str], notices: list[tuple[str, list[str]]],
                 least: float = LEAST_COVERAGE) -> list[tuple[str, float, int, int]]:
    """(license, coverage, first word, last word) of notices in a text; of overlapping ones the best covered stays."""
    places: dict[str, list[int]] = {}
    marked = {word for _, notice in notices for word in notice}
    for k, word in enumerate(text):
        if word in marked:
            places.setdefault(word, []).append(k)
    found = []
    for name, notice in notices:
        need = math.ceil(least * len(notice) - 1e-9)
        # One place more than may be missing: a covered notice has at least one of them here.
        rare = sorted(range(len(notice)), key=lambda i: (len(places.get(notice[i], ())), i))[:len(notice) - need + 1]
        done = -1
        for k in sorted({p - i for i in rare for p in places.get(notice[i], ())}):
            slack = 2 + len(notice) // 4
            if k + len(notice) // 2 <= done:
                continue
            start = max(done + 1, k - slack)
            part = text[start:k + len(notice) + slack]
            pairs = align(part, notice)
            if pairs and len(pairs) >= need and _agree(part, notice, pairs):
                found.append((name, len(pairs) / len(notice), start + pairs[0][0], start + pairs[-1][0]))
                done = found[-1][3]
    kept: list[tuple[str, float, int, int]] = []
    for hit in sorted(found, key=lambda h: (-h[1], h[2] - h[3], h)):
        if all(hit[3] < k[2] or k[3] < hit[2] for k in kept):
            kept.append(hit)
    return sorted(kept, key=lambda h: h[2])


def scan_licenses(documents: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """License notices of each whole text, in order, with coverage and the places of their first and last words.

    A text that holds too few of a notice's words to cover it is not aligned
    with it. A null or empty text has no notices; extra columns are ignored.
    """
    small_batches(documents.sparkSession)
    listed = [(name, notice_words(text)) for name, text in notices]
    vocabulary = sorted({w for _, notice in listed for w in notice})
    keys = hashes(*string_bytes(pa.array(vocabulary, pa.string())))
    order = keys.argsort()
    wanted = np.array([[notice.count(w) for w in vocabulary] for _, notice in listed])[:, order]
    least = np.ceil(LEAST_COVERAGE * wanted.sum(1) - 1e-9)
    schema = "doc_id long, notices array<struct<license:string, coverage:double, first_word:long, last_word:long>>"
    kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int64()),
                               ("last_word", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_keys = keys[order]
        for batch in slices(batches):
            found = words(batch.column("text"))
            plain = pc.utf8_lower(pc.utf8_trim(found.strings, MARKS))
            hashed = hashes(*string_bytes(plain))
            place = np.minimum(np.searchsorted(sorted_keys, hashed), len(sorted_keys) - 1)
            hit = sorted_keys[place] == hashed
            held = np.bincount(found.rows[hit] * len(keys) + place[hit], minlength=batch.num_rows * len(keys))
            held = held.reshape(batch.num_rows, len(keys))
            able = np.stack([np.minimum(held, w).sum(1) >= n for w, n in zip(wanted, least, strict=True)], 1)
            rows: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for k in np.flatnonzero(able.any(1)):
                text = [w for w in plain[int(found.first[k]):int(found.first[k + 1])].to_pylist() if w]
                rows[k] = [dict(zip(("license", "coverage", "first_word", "last_word"), h, strict=True)) for h in
                           find_notices(text, [n for n, fits in zip(listed, able[k], strict=True) if fits])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(rows, kind)],
                                             names=["doc_id", "notices"])

    return documents.select("doc_id", "text").mapInArrow(scan, schema)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in the whole documents table; license is the best covered one of each document."""
    found = scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    best = F.array_max(F.transform("notices", lambda n: F.struct(n["coverage"], -n["first_word"], n["license"].alias("license"))))
    return found.withColumn("license", best["license"])
