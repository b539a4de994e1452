"""Licences by path, archive audits, site posteriors and the whole pipeline."""

import os
import random

from pyspark.sql import functions as F

from creditflow.llm import fixity, jobs, licenses


def test_licences_come_from_notices_or_the_nearest_directory(spark):
    mit, gpl = "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3."
    rows = [("a/LICENSE", mit), ("a/b/COPYING", gpl), ("a/x.txt", "some words"), ("a/b/c/y.txt", None), ("a/bb/y.txt", ""),
            ("a/b/z.txt", "text\n\n" + mit + "\nmore"), ("q/y.txt", "a license to thrill"), (None, mit), (None, None), ("top.txt", "x")]
    files = spark.createDataFrame([(*r, 1) for r in rows + rows[2:3]], "path string, text string, score int")
    found = [(r.path, r.licence, r.origin) for r in licenses.scanned(files).collect()]
    assert sorted(found, key=str) == sorted([
        ("a/LICENSE", "MIT", "notice"), ("a/b/COPYING", "GPL-3.0-only", "notice"), ("a/x.txt", "MIT", "a"), ("a/x.txt", "MIT", "a"),
        ("a/b/c/y.txt", "GPL-3.0-only", "a/b"), ("a/bb/y.txt", "MIT", "a"), ("a/b/z.txt", "MIT", "notice"), ("q/y.txt", None, None),
        (None, "MIT", "notice"), (None, None, None), ("top.txt", None, None)], key=str)
    assert licenses.scanned(files.limit(0)).count() == 0


# Files as projects have them.
APACHE = """/*
 * Copyright 2021 The Authors
 *
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 *     http://www.apache.org/licenses/LICENSE-2.0
 *
 * Unless required by applicable law or agreed to in writing, software
 * distributed under the License is distributed on an "AS IS" BASIS.
 */
int main() { return 0; }"""
GPL = """# This file is part of a tool.
#
# It is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.

import os"""
MIT = """MIT License

Copyright (c) 2020 Someone

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice shall be included in all copies."""
BSD = """Copyright (c) 2019, Someone. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice.
2. Redistributions in binary form must reproduce the above copyright notice."""
BSD3 = BSD + """

3. Neither the name of the organization nor the names of its contributors
may be used to endorse or promote products derived from this software
without specific prior written permission."""


def test_standard_headers_and_texts_below_another_licence(spark):
    cases = {"a.c": (APACHE, "Apache-2.0"), "b.py": (GPL, "GPL-3.0-or-later"), "c/LICENSE": (BSD, "BSD-2-Clause"),
             "d/LICENSE.txt": (BSD3, "BSD-3-Clause"), "e.rs": ("// SPDX-License-Identifier: MPL-2.0\nfn main() {}", "MPL-2.0"),
             "f/COPYING": ("GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nPreamble " + "words " * 5000, "GPL-3.0-or-later"),
             "g/LICENSE": ("All rights reserved. Ask us before any use.", "unknown"), "g/h/i.c": ("int x;", "unknown"),
             "j/NOTICE": ("Thanks to everyone.", "MIT"), "c/x.c": ("int y;", "BSD-2-Clause"), "LICENSE": (MIT, "MIT"), "k.c": ("int z;", "MIT")}
    filler = [(f"top/many/{i}.txt", f"some other words {i}") for i in range(300)]
    files = spark.createDataFrame([("top/" + path, text) for path, (text, _) in cases.items()] + filler, "path string, text string")
    found = {r.path: r.licence for r in licenses.scanned(files).collect()}
    assert {p: found["top/" + p] for p in cases} == {p: licence for p, (_, licence) in cases.items()}


def test_audit_finds_exactly_the_damaged_records(spark):
    pages = spark.range(3000).selectExpr("if(id = 5, null, id) as page_id", "concat('http://h/', id) as url",
                                         "if(id = 9, null, repeat(cast(id as string), cast(id % 200 as int))) as html")
    archive = fixity.warc_records(pages, 3)
    spots = archive.select("file", "start", "record").collect()
    for file in range(3):
        own = sorted((r.start, len(r.record)) for r in spots if r.file == file)
        assert all(a + n == b for (a, n), (b, _) in zip(own, own[1:])) and own[0][0] == 0
    assert fixity.audit(archive, archive).count() == 0
    # Deliberately corrupted text, a lost record and one too many.
    replica = archive.where("page_id is null or page_id <> 70").withColumn(
        "record", F.when(F.col("page_id").isin(3, 2500), F.lit(b"bad")).otherwise(F.col("record"))).unionByName(
        archive.where("page_id = 8").withColumn("start", F.lit(10**9)))
    found = {(r.page_id, r.fault) for r in fixity.audit(archive, replica).join(archive, ["file", "start"], "left").collect()}
    assert found == {(70, "missing"), (3, "changed"), (2500, "changed"), (None, "added")}
    assert fixity.audit(archive.limit(0), archive).count() == 3000
    assert fixity.audit(archive.limit(0), archive.limit(0)).count() == 0


def test_posteriors_agree_with_held_out_labels(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(folder + "/labels.parquet")
    held = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    data = str(tmp_path)
    spark.read.parquet(folder + "/documents.parquet").unionByName(
        spark.createDataFrame([(None, None, None, None, None), (-1, "", None, "new", 0)],
                              "doc_id long, text string, lang string, source string, n_chars long")).write.parquet(data + "/documents.parquet")
    labels.where(~held).write.parquet(data + "/labels.parquet")
    found = jobs.quality_posteriors(spark, data)
    assert found.count() == 10002
    tested = found.join(labels.where(held).withColumnsRenamed({"quality": "q", "toxic": "t"}), "doc_id")
    row = tested.agg(*[F.avg(((F.col(a) >= 0.5).cast("int") == F.col(b)).cast("int")).alias(a) for a, b in (("quality", "q"), ("toxic", "t"))],
                     F.avg(F.when((F.col("q") == 1) & (F.col("t") == 0), F.col("kept").cast("int"))).alias("clean")).first()
    assert row.quality > 0.97 and row.toxic > 0.94 and row.clean > 0.99, row


def test_pipeline_stages_keep_the_documents_columns(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(folder + "/documents.parquet").limit(400)
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns, name
        assert 0 < after.count() <= before, name
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() == before


def test_pipeline_removes_long_shared_headers_and_near_copies(spark):
    import corpus_pipeline

    rng = random.Random(8)

    def lines(n):
        return [" ".join("".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randint(2, 9))) for _ in range(12)) for _ in range(n)]

    header, bodies = lines(4), [lines(5) for _ in range(6)]
    texts = ["\n".join(header + body) for body in bodies]
    texts.append(texts[2] + " end")  # a near copy
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for name, stage in corpus_pipeline.STAGES[1:3]:
        docs = stage(spark, docs, "")
    left = {r.doc_id: r.text.split("\n") for r in docs.collect()}
    assert left == {i: (header if i == 0 else []) + body for i, body in enumerate(bodies)}


def test_pipeline_looks_for_repeated_lines_in_near_copies_too(spark):
    import corpus_pipeline

    rng = random.Random(9)

    def line():
        return " ".join("".join(rng.choice("abdeiklmnorstu") for _ in range(6)) for _ in range(9))

    body, shared, own = [line() for _ in range(12)], line(), line()
    # One edit apart each, so that the first and the last are linked only by the near copy's line.
    shared_in_copy, shared_in_last = "x" + shared[1:], "xy" + shared[2:]
    only_in_copy = line()
    texts = ["\n".join([shared, *body]), "\n".join([shared_in_copy, *body, only_in_copy]),
             "\n".join([shared_in_last, own, only_in_copy])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id: r.text for r in corpus_pipeline.lines(spark, docs, "").collect()}
    # The line that stands elsewhere in a near copy only is not lost with it.
    assert left == {0: texts[0], 2: "\n".join([own, only_in_copy])}
