"""Which licence each file of a source tree is under.

Paragraphs and runs of lines that use licence words are compared with the paragraphs
that tell licences apart (standard file headers, the permission, and the titles of full
texts) by the cosine of their TF-IDF vectors; term rarity is counted over all files. A
file without a notice of its own gets the licence of the nearest directory above it that
has a licence file. If that file is of no known licence, neither is what lies below it:
its licence is "unknown".

Files without text have no notice; a NULL path has no directory. Texts may be of any
length. If a directory has several licence files, the first recognised one by path
counts. Columns in keep must not be called as the result's.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.staging import map_rows, text_bytes, written
from creditflow.llm.textbatch import Words, chunks, distinct

# By SPDX identifier: how projects name the licence, the standard header of a file, and
# the title or the permission by which the full text is known.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at""",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"],
    "BSD-2-Clause": [
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met:"""],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission."""],
    "CC-BY-4.0": ["Licensed under CC BY 4.0 Creative Commons Attribution 4.0 International"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
    "GPL-2.0-or-later": [
        """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option)
        any later version.""",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3"],
    "GPL-3.0-or-later": [
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
        any later version.""",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "MIT": [
        "Released under the MIT License",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
        permit persons to whom the Software is furnished to do so, subject to the following conditions:"""],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
        "Mozilla Public License Version 2.0"],
}
# A text that has the paragraph of both is under the second.
REFINED = {"BSD-2-Clause": "BSD-3-Clause"}
UNKNOWN = "unknown"
LICENCE_FILE = r"(?i)^(un)?(licen[sc]e|copying|notice)([.-].*)?$"
NOTICE_FILE = r"(?i)^notice([.-].*)?$"  # credits, mostly: says nothing if no licence is recognised
MARKS = (b"licen", b"copyright", b"released under", b"redistribut", b"permission", b"mozilla")
COMMENT = b" \t\r/*#;%\"'!<>-"
ALIKE = 0.7


class Notices:
    """Scores lines against the templates."""

    def __init__(self, templates: dict[str, list[str]]):
        given = [(n, text) for n in sorted(templates) for text in [*templates[n], f"SPDX-License-Identifier: {n}"]]
        self.names = [n for n, _ in given]
        texts = [self.words(text.encode()) for _, text in given]
        self.terms = sorted({w for words in texts for w in words})
        self.vocabulary = np.sort(Words([b" ".join(self.terms)]).hashes())
        self.texts = texts

    @staticmethod
    def words(line: bytes) -> list[bytes]:
        return [w.strip(b".,;:()\"'*#/-") for w in line.lower().split()]

    def candidates(self, texts: list[bytes]) -> list[list[bytes]]:
        """Each text's runs of lines with a licence word, and its paragraphs with one,
        without the marks that make a line a comment."""
        out = []
        for text in texts:
            low, found = text.lower(), []
            if any(m in low for m in MARKS):
                run, paragraph = [], []
                for line in [*low.split(b"\n"), b""]:
                    line = line.strip(COMMENT)
                    marked = any(m in line for m in MARKS)
                    for part, ends in ((run, not marked), (paragraph, not line)):
                        if not ends:
                            part.append(line)
                        elif part:
                            found.append(b" ".join(part))
                            part.clear()
            out.append([f for f in dict.fromkeys(found) if any(m in f for m in MARKS)])
        return out

    def counts(self, texts: list[bytes]) -> np.ndarray:
        """In how many texts each term of the templates stands."""
        words = Words([t.lower() for t in texts])
        hashes = words.hashes()
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        hit = np.flatnonzero(self.vocabulary[at] == hashes)
        text = np.searchsorted(words.first, hit, side="right") - 1
        return np.bincount(distinct(text * len(self.vocabulary) + at[hit]) % len(self.vocabulary), minlength=len(self.vocabulary))

    def best(self, parts: list[bytes], rarity: dict[bytes, float], unseen: float) -> tuple[str | None, float]:
        """The licence whose template is most like one of the parts, and how much."""
        def vector(words: list[bytes]) -> dict[bytes, float]:
            out: dict[bytes, float] = {}
            for w in words:
                out[w] = out.get(w, 0.0) + rarity.get(w, unseen)
            return out

        others = [vector(words) for words in self.texts]
        sizes = [sum(v * v for v in other.values()) ** 0.5 for other in others]
        scores: dict[str, float] = {}
        for own in map(vector, map(self.words, parts)):
            size = sum(v * v for v in own.values()) ** 0.5
            for name, other, length in zip(self.names, others, sizes, strict=True):
                score = sum(v * own.get(w, 0.0) for w, v in other.items()) / max(size * length, 1e-9)
                scores[name] = max(scores.get(name, 0.0), score)
        name = max(scores, key=lambda n: scores[n], default=None)
        if scores.get(REFINED.get(name), 0.0) >= ALIKE:
            name = REFINED[name]
        return name, scores.get(name, 0.0)


def scanned(files: DataFrame, keep: Sequence[str] = (), path: str = "path", text: str = "text",
            templates: dict[str, list[str]] | None = None) -> DataFrame:
    """The columns in keep, path, licence, score of the file's own notice, and
    origin: notice, the directory it is inherited from, or NULL."""
    notices = Notices(templates or TEMPLATES)

    def count(batch: pa.RecordBatch):
        for _, texts in chunks(batch["body"]):
            found = notices.counts(texts)
            yield {"term": list(range(-1, len(found))), "files": [len(texts), *found.tolist()]}

    bodies = files.select(text_bytes(text).alias("body"))
    totals = {r.term: r.files for r in map_rows(bodies, count, "term int, files long")
              .groupBy("term").agg(F.sum("files").alias("files")).collect()}
    every = totals.get(-1, 0)
    place = {int(h): i for i, h in enumerate(notices.vocabulary)}
    hashes = Words([b" ".join(notices.terms)]).hashes()
    rarity = {w: float(np.log((2 + every) / (1 + totals.get(place[int(h)], 0)))) for w, h in zip(notices.terms, hashes, strict=True)}
    unseen = float(np.log(2 + every))
    kinds = ", ".join(f"`{n}` {t}" for n, t in files.select(*keep).dtypes)

    def score(batch: pa.RecordBatch):
        for start, texts in chunks(batch["body"]):
            best = [notices.best(parts, rarity, unseen) if parts else (None, 0.0) for parts in notices.candidates(texts)]
            yield {n: batch[n].slice(start, len(texts)) for n in batch.schema.names if n != "body"} | {
                "__own": [name if s >= ALIKE else None for name, s in best], "score": [s for _, s in best]}

    own = written(map_rows(files.select(*keep, F.col(path).alias("__path"), text_bytes(text).alias("body")), score,
                           (kinds + ", " if kinds else "") + "__path string, __own string, score double"), "notices")
    folder = F.regexp_extract("__path", r"^(.*)/[^/]*$", 1)
    name = F.regexp_extract("__path", r"([^/]*)$", 1)
    named = own.where(name.rlike(LICENCE_FILE) & (F.col("__own").isNotNull() | ~name.rlike(NOTICE_FILE)))
    stated = named.groupBy(folder.alias("above")).agg(F.coalesce(
        F.min_by("__own", F.struct(F.col("__own").isNull(), "__path")), F.lit(UNKNOWN)).alias("given"))
    # Only distinct directories look upwards, however many files they hold.
    folders = own.select(folder.alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = folders.select("folder", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("above")).distinct()
    nearest = above.join(stated, "above").groupBy("folder").agg(
        F.max_by("given", F.length("above")).alias("given"), F.max_by("above", F.length("above")).alias("above"))
    joined = own.withColumn("folder", folder).join(nearest, "folder", "left")
    return joined.select(*keep, F.col("__path").alias("path"), F.coalesce("__own", "given").alias("licence"), "score",
                         F.when(F.col("__own").isNotNull(), "notice").otherwise(F.col("above")).alias("origin"))
