"""Token ids against the tokenizers library, shuffles, passages and quality statistics."""

import collections
import os
import random
import re
import types

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditflow.llm import bpe, jobs, quality_rules, sharding, substring_copies


def test_ids_and_decoded_text_equal_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    vocabulary = jobs.vocabulary()
    whole = tokenizers.Tokenizer.from_str(vocabulary)
    rng = random.Random(1)
    # Made-up strings with contractions, marks, scripts and the vocabulary's special tokens.
    texts = ["it's 'tis  they'll \"'s", "<|endoftext|>a<|startoftext|> x", "ẞ İ ΟΔΟΣ", "a b c\x1cd", "", None, " \n",
             "word " * 5000]
    texts += ["".join(rng.choice("ab'é1ß́ !ñ漢 😀sStTdD.çx") for _ in range(rng.randint(1, 30))) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in bpe.token_lists(bpe.encoded(docs, vocabulary)).collect():
        want = whole.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == want and row.n_tokens == len(want)
        assert row.decoded == whole.decode(want, skip_special_tokens=False)


def test_plain_words_cost_one_search_for_special_tokens():
    pytest.importorskip("tokenizers")
    coder, searched = bpe.FragmentCoder(jobs.vocabulary()), []
    found = coder.special.search
    coder.special = types.SimpleNamespace(search=lambda text: searched.append(text) or found(text))
    coder.encode([b"some plain words", b"", b"and a few more"])
    assert len(searched) == 1


def test_shuffle_is_complete_even_and_repeatable(spark):
    rows = spark.range(5003).selectExpr("id % 4000 as at", "if(id % 7 = 0, null, id) as block")
    found = sharding.shuffled(rows, 24, seed=3, block_rows=100)
    got = found.collect()
    assert found.columns == ["at", "block", "shard", "slot"]
    assert collections.Counter((r[0], r[1]) for r in got) == collections.Counter((r[0], r[1]) for r in rows.collect())
    sizes = collections.Counter(r.shard for r in got)
    assert set(sizes) == set(range(24)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(size))
    assert sharding.shuffled(rows.limit(0), 24).count() == 0


def test_draws_follow_the_hypergeometric_law():
    rng = np.random.default_rng(0)
    mine = [sharding.drawn(30, 50, 20, rng) for _ in range(20000)]
    theirs = np.random.default_rng(1).hypergeometric(30, 50, 20, 20000)
    assert abs(np.mean(mine) - 7.5) < 0.05 and abs(np.var(mine) - np.var(theirs)) < 0.15
    assert abs(sharding.drawn(10**12, 23 * 10**12, 24 * 10**6, rng) - 10**6) < 10**4
    sent = sharding.communication([100, 0, 1, 57], 7, 0)
    assert sent.sum(axis=1).tolist() == [100, 0, 1, 57] and set(sent.sum(axis=0)) <= {22, 23}


def test_repeated_passages_survive_insertions(spark):
    rng = random.Random(2)

    def prose(n):
        return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(n)]

    shared = prose(70)
    texts = [" ".join(prose(rng.randint(0, 300)) + (shared if k % 3 == 0 else []) + prose(rng.randint(1, 200))) for k in range(60)]
    docs = spark.createDataFrame([*enumerate(texts), (100, None), (101, ""), (None, texts[1]), (1, texts[1])], "doc_id long, text string")
    found = substring_copies.repeated_passages(docs)
    by_id = collections.defaultdict(list)
    for r in found.collect():
        by_id[r.doc_id].append(r)
    for k, text in enumerate(texts):
        if k % 3 == 0 and k:
            (row,), body = by_id[k], text.encode()
            (passage,) = row.passages
            held = set(body[passage.begin:passage.end].decode().split())
            assert len(held & set(shared)) >= 40
        elif k != 1:
            assert by_id[k][0].passages == []
    assert sorted(len(r.passages) for r in by_id[1]) == [0, 1] and len(by_id[None][0].passages) == 1
    assert by_id[100][0].passages == by_id[101][0].passages == []
    left = substring_copies.repeated_passages(docs, ["doc_id", "text"]).select(
        "doc_id", "text", "passages", substring_copies.without_passages(F.col("text"), F.col("passages")).alias("left"))
    for r in left.where("text is not null").collect():
        body, want, at = r.text.encode(), b"", 0
        for p in r.passages:
            want, at = want + body[at:p.begin], p.end
        assert r.left.encode() == want + body[at:]


def test_quality_statistics_equal_a_plain_count(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(folder + "/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "a b c a b c a b c"), (-4, "é | é |\n\n \r\né | é |\n"), (None, "x " * 100000)],
                                "doc_id long, text string")
    every = docs.union(odd)
    texts = {r.doc_id: r.text or "" for r in every.collect()}
    kept = 0
    for r in quality_rules.judge(every).collect():
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (r.kept and r.base_failed)
        kept += r.kept
    assert quality_rules.passing(every).count() == kept > 100
    assert quality_rules.passing(every.limit(0)).count() == 0
