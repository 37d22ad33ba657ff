"""Licences of files: TF-IDF cosine of their texts, headers and statements to templates, then inheritance down the folders."""

from __future__ import annotations

import re
from collections import Counter
from math import log
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armada.llm.store import new_folder, stored

#: Usual statements of common licences, by SPDX identifier.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License. See LICENSE in the project root for license information."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
                 "Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
                 "Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
                 "Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("Apache-2.0 OR MIT", "Licensed under either of the Apache License, Version 2.0 or the MIT license at your option."),
    ("Apache-2.0 OR MIT", "Dual-licensed under the MIT License and the Apache License, Version 2.0."),
)
#: Terms of the Creative Commons licences of version 4.0.
COMMONS = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
#: Identifiers that stand in one-line SPDX tags, besides those of the statements and texts.
TAGGED = ("0BSD", "BSL-1.0", "CC0-1.0", "EPL-2.0", "ISC", "Unlicense", "Zlib")
#: Endings of such identifiers that name the same licence.
TAG_ENDINGS = ("", "-only", "-or-later")
#: Whole licences, one file for each SPDX identifier.
TEXTS = Path(__file__).parent / "licence_texts"
FILE_NAME = r"(?i)^(?:licen[cs]e|copying|notice)(?:[.-].*)?$"


TERM = re.compile(r"[a-z]+|[0-9]+(?:\.[0-9]+)*")
COMMENT = re.compile(r"/\*(?:(?!/\*|\*/).)*\*/|(?:^[ \t]*(?:#|//|\*|--|;|%)[^\n]*(?:\n|\Z))+", re.M | re.S)
BLANK = re.compile(r"\n(?:[^\w\n]*\n)+")
SENTENCE = re.compile(r"(?<=[.!?])\s+")
DENIAL = re.compile(r"(?:\bnot|\bnever|\bno\s+longer|n't)\s+(?:\w+\s+){0,2}"
                    r"(?:released|(?:dual-)?licensed|distributed|available|covered|provided|offered|subject|under)\b", re.I)
STATEMENT = 40  # words at most in a statement that a denial turns round; whole licences deny much


def denied(passage: str) -> bool:
    """Whether a statement says that a licence does not apply."""
    return bool(DENIAL.search(passage)) and len(passage.split()) <= STATEMENT


def passages(text: str):
    """Yield ``(extent, passage)``: 0 for the whole text and its comment blocks, 1 for paragraphs, 2 for sentences and lines."""
    yield 0, text
    for block in COMMENT.finditer(text):
        yield 0, block[0]
    for paragraph in BLANK.split(text):
        yield 1, paragraph
        for sentence in SENTENCE.split(paragraph):
            yield 2, sentence
            if "\n" in sentence and not denied(sentence):
                for line in sentence.split("\n"):
                    yield 2, line


def short_notices():
    """Yield ``(licence, text)``: Creative Commons notices, and the SPDX tag of every known licence and each ending it may have."""
    commons = [(f"CC-{terms}-4.0", f"{start} under CC {terms} 4.0.") for terms in COMMONS
               for start in ("Licensed", "This text is licensed", "This work is licensed")]
    yield from commons
    known = {*TAGGED, *(path.stem for path in TEXTS.glob("*.txt")), *(licence for licence, _ in (*TEMPLATES, *commons))}
    for licence in sorted(known):
        for ending in TAG_ENDINGS if "GPL" in licence else [""]:
            yield licence, f"SPDX-License-Identifier: {licence}{ending}"


class Templates:
    """Unit vectors of all templates over their terms; a term counts with its idf times one plus the logarithm of its count."""

    def __init__(self):
        texts = [(path.stem, path.read_text()) for path in sorted(TEXTS.glob("*.txt"))]
        given = [*TEMPLATES, *short_notices(), *texts]
        self.texts = slice(-len(texts), None)
        words = [Counter(TERM.findall(text.lower())) for _, text in given]
        self.licences = [licence for licence, _ in given]
        self.place = {w: i for i, w in enumerate(sorted(set().union(*words)))}
        self.idf = {w: 1 + log(len(words) / sum(w in ws for ws in words)) for w in self.place}
        self.unseen = 1 + log(len(words))
        self.weights = np.zeros((len(self.place), len(words)))
        for k, ws in enumerate(words):
            for w, n in ws.items():
                self.weights[self.place[w], k] = self.idf[w] * (1 + log(n))
        self.weights /= np.linalg.norm(self.weights, axis=0)
        self.squares = self.weights ** 2

    def similarities(self, words: list[str]) -> np.ndarray:
        """Cosine to every template."""
        counts = Counter(words)
        w = {t: self.idf.get(t, self.unseen) * (1 + log(n)) for t, n in counts.items()}
        known = [t for t in w if t in self.place]
        norm = sum(x * x for x in w.values()) ** 0.5
        return np.array([w[t] for t in known]) @ self.weights[[self.place[t] for t in known]] / norm if known else np.zeros(len(self.licences))

    def reachable(self, words: list[str], threshold: float) -> bool:
        """Whether these words, or some of them, can be that close to a template.

        By the Cauchy-Schwarz inequality no cosine exceeds the length of the template's part that the words cover.
        """
        known = [self.place[t] for t in self.place.keys() & set(words)]
        return bool(known) and self.squares[known].sum(axis=0).max() >= threshold ** 2 - 1e-9

    def closest(self, text: str, threshold: float) -> tuple[int, float, str] | None:
        """``(extent, -similarity, licence)`` of the widest passage that reaches the threshold, then of the closest."""
        if not self.reachable(TERM.findall(text.lower()), threshold):
            return None
        best = None
        for extent, passage in passages(text):
            if best and extent > best[0]:
                continue
            words = TERM.findall(passage.lower())
            if self.reachable(words, threshold):
                near = np.round(self.similarities(words), 9)
                if near.max() >= threshold and not denied(passage):
                    found = (extent, -float(near.max()), min(self.licences[k] for k in np.flatnonzero(near == near.max())))
                    best = min(best or found, found)
        return best

    def is_licence(self, text: str, threshold: float) -> bool:
        """Whether a text is a whole licence, and not a file that has one in a comment."""
        near = lambda part: self.similarities(TERM.findall(part.lower()))[self.texts].max() >= threshold
        return bool(near(text)) and not any(near(block[0]) for block in COMMENT.finditer(text))


def statement_licences(files: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id, path, licence, similarity, whole``: the closest template of each file that states a licence.

    The whole text and its comment blocks are compared first, then paragraphs, then sentences and lines;
    the widest that reaches the threshold decides, as licences share sentences. Line breaks count as
    spaces. Words that no template has count with the highest idf, so a statement inside other prose
    in its sentence loses similarity. A short statement that a licence does not apply states none. Of equally close templates, the first by licence name counts.
    ``whole`` tells files that are a licence from those that only state one.
    """
    templates = Templates()

    def stated(text: str):
        best = templates.closest(text, threshold)
        return best and (*best, best[0] == 0 and templates.is_licence(text, threshold))

    def run(batches):
        for batch in batches:
            found = [stated(text.as_py() or "") for text in batch.column("text")]
            rows = pa.array([i for i, f in enumerate(found) if f], pa.int64())
            extent, similarity, licence, whole = zip(*filter(None, found), strict=True) if len(rows) else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), batch.column("path").take(rows), pa.array(extent, pa.int32()),
                 pa.array(similarity, pa.float64()), pa.array(licence, pa.string()), pa.array(whole, pa.bool_())],
                ["doc_id", "path", "extent", "s", "licence", "whole"])

    kind = files.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, path string, extent int, s double, licence string, whole boolean"
    return (files.select("doc_id", "path", "text").mapInArrow(run, schema)
            .groupBy("doc_id", "path").agg(F.min(F.struct("extent", "s", "licence", "whole")).alias("best"))
            .select("doc_id", "path", F.col("best.licence").alias("licence"), (-F.col("best.s")).alias("similarity"), "best.whole"))


def scan_licences(files: DataFrame, threshold: float = 0.8, named: bool = True) -> DataFrame:
    """``doc_id, path, licence, similarity, inherited_from`` for every row of ``files`` (``doc_id, path, text``).

    A file's own statement comes first. Otherwise the licence file (LICENSE, COPYING or NOTICE, with
    any ending) in the nearest folder above decides, and ``inherited_from`` names that folder; of
    several in one folder, the first licence by name. Without either, the licence is null. Null texts
    state nothing, null paths inherit nothing. Rows alike in ``doc_id`` and ``path`` share one result
    row each; other columns are ignored.

    Without ``named`` the last part of a path is no file name: a file whose whole text is a licence is
    then the licence file of its folder, unless it lies in none.
    """
    rows = files.select("doc_id", "path", F.coalesce("text", F.lit("")).alias("text"))
    own = stored(statement_licences(rows, threshold), new_folder(files.sparkSession, "licences"))
    parts = F.split("path", "/")
    folder = F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
    grants = F.element_at(parts, -1).rlike(FILE_NAME) if named else F.col("whole") & (folder != "")
    granted = (own.where(grants).groupBy(folder.alias("folder")).agg(F.min("licence").alias("granted")))
    keys = rows.select("doc_id", "path").distinct()
    above = (keys.where("path IS NOT NULL").select("doc_id", "path", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts) - 1), lambda k: F.array_join(F.slice(parts, 1, k), "/"))).alias("folder")))
    nearest = (above.join(granted, "folder").groupBy("doc_id", "path")
               .agg(F.max(F.struct(F.length("folder").alias("n"), "folder", "granted")).alias("near")))
    same = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"]) & a["path"].eqNullSafe(b["path"])
    base = rows.select("doc_id", "path")
    found = base.join(own, same(base, own), "left").select(base["doc_id"], base["path"], "licence", "similarity")
    return (found.join(nearest, same(found, nearest), "left")
            .select(found["doc_id"], found["path"], F.coalesce("licence", "near.granted").alias("licence"), "similarity",
                    F.when(F.col("licence").isNull(), F.col("near.folder")).alias("inherited_from")))
