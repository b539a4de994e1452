"""Repeated passages against brute force over all runs of words."""

import random

from pyspark.sql import functions as F

from creditflow.llm.substring_copies import MIN_WORDS, repeated_passages, without_passages


def prose(rng, n):
    return ["".join(rng.choice("abdeiklmnorstué") for _ in range(rng.randint(1, 9))) for _ in range(n)]


def expected(rows):
    """Per row, the word ranges covered by runs of MIN_WORDS words that stood before."""
    seen, out = set(), {}
    for k in sorted(range(len(rows)), key=lambda k: (rows[k][0] is None, rows[k][0] or 0, k)):
        words, ranges = (rows[k][1] or "").split(), []
        for i in range(len(words) - MIN_WORDS + 1):
            run = tuple(words[i:i + MIN_WORDS])
            if run in seen:
                if ranges and i < ranges[-1][1]:
                    ranges[-1][1] = i + MIN_WORDS
                else:
                    ranges.append([i, i + MIN_WORDS])
            seen.add(run)
        out[rows[k][2]] = [" ".join(words[a:b]) for a, b in ranges]
    return out


def found(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, place int")
    return {r.place: [" ".join(r.text.encode()[p.begin:p.end].decode().split()) for p in r.passages]
            for r in repeated_passages(docs, ["place", "text"]).collect()}


def test_passages_in_other_documents_have_their_true_ends(spark):
    rng = random.Random(5)
    texts = []
    for size in [29, 30, 31, 35, 51, 55, 60, 70, 200] * 12:
        passage = prose(rng, size)
        texts += [" ".join(prose(rng, rng.randint(0, 90)) + passage + prose(rng, rng.randint(0, 90))) for _ in range(2)]
    rows = [(i, t, i) for i, t in enumerate(texts)]
    rows += [(None, texts[7], 900), (7, texts[7], 901), (902, None, 902), (903, "", 903), (904, " \n ", 904)]
    assert found(spark, rows) == expected(rows)


def test_passages_repeated_within_one_document(spark):
    rng = random.Random(6)
    passage, other = prose(rng, 51), prose(rng, 40)
    text = " ".join(passage + prose(rng, 60) + passage + prose(rng, 9) + other + passage)
    rows = [(1, text, 1), (2, " ".join(prose(rng, 20) + other), 2), (3, "one two " * 60, 3)]
    result = found(spark, rows)
    assert result == expected(rows)
    assert result[1] == [" ".join(passage)] * 2 and result[2] == [" ".join(other)]


def test_text_without_its_passages(spark):
    rng = random.Random(7)
    passage = " ".join(prose(rng, 51))
    docs = spark.createDataFrame([(1, f"é {passage} x"), (2, f"é è {passage} y")], "doc_id long, text string")
    left = repeated_passages(docs, ["doc_id", "text"]).select(
        "doc_id", without_passages(F.col("text"), F.col("passages")).alias("kept"))
    kept = {r.doc_id: r.kept for r in left.collect()}
    assert kept == {1: f"é {passage} x", 2: "é è  y"}
