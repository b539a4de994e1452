"""Quality rules as a short-circuit cascade.

Every document gets its word statistics. Documents that pass the base test
(enough words, not mostly repeated phrases) then meet a list of rules; the first
that rejects a document ends its evaluation. A sample shows what each rule costs
and how many documents it rejects, and the rules run in order of rejections per
second. The order changes the time only: a document is kept if no rule rejects it.

Texts that are NULL, empty or blank have no words and fail the base test.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.staging import map_rows, text_bytes
from creditflow.llm.textbatch import Words, chunks, distinct, windows

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _repeated(runs: np.ndarray) -> int:
    """Words covered by three-word runs that occur at least twice."""
    ordered = np.sort(runs)
    twice = distinct(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return 0
    found = twice[np.minimum(np.searchsorted(twice, runs), len(twice) - 1)] == runs
    covered = np.zeros(len(runs) + 2, dtype=bool)
    for shift in range(3):
        covered[shift:shift + len(runs)] |= found
    return int(covered.sum())


def statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Word statistics of each text, by column name."""
    words = Words(texts)
    runs, first = windows(words.hashes(), 3), words.first.tolist()

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.add.reduceat(flags, words.offsets[:-1], dtype=np.int64)

    spans = np.zeros(len(words.data) + 1, dtype=np.int8)
    spans[words.start] = 1
    spans[words.end] -= 1
    in_word = np.cumsum(spans[:-1], dtype=np.int8).view(bool)
    lines = [[line for line in text.split(b"\n") if line.strip()] for text in texts]
    return {
        "n_words": np.diff(words.first),
        "word_chars": per_text(in_word & ((words.data & 0xC0) != 0x80)),
        "n_symbols": per_text(_SYMBOL[words.data]),
        "n_dup_lines": np.array([len(own) - len(set(own)) for own in lines]),
        "n_repeat_words": np.array([_repeated(runs[a:max(a, b - 2)])
                                    for a, b in zip(first[:-1], first[1:], strict=True)]),
    }


def base_failed(found: dict[str, np.ndarray]) -> np.ndarray:
    """Under 50 words, or over half of the words in repeated three-word runs."""
    return (found["n_words"] < 50) | (100 * found["n_repeat_words"] > 50 * found["n_words"])


# A rule takes the texts still in question and their statistics, and flags those it rejects.
Rule = Callable[[list[bytes], dict[str, np.ndarray]], np.ndarray]


def many_symbols(texts: list[bytes], found: dict[str, np.ndarray]) -> np.ndarray:
    """Markup, tables and symbol noise: over one symbol for ten words."""
    return 10 * found["n_symbols"] > found["n_words"]


def odd_word_length(texts: list[bytes], found: dict[str, np.ndarray]) -> np.ndarray:
    """Mean word length outside 2 to 12 characters."""
    return (found["word_chars"] < 2 * found["n_words"]) | (found["word_chars"] > 12 * found["n_words"])


def repeated_lines(texts: list[bytes], found: dict[str, np.ndarray]) -> np.ndarray:
    """Over half of the lines equal to an earlier one."""
    lines = np.array([text.count(b"\n") + 1 for text in texts])
    return 2 * found["n_dup_lines"] > lines


def shouting(texts: list[bytes], found: dict[str, np.ndarray]) -> np.ndarray:
    """Over three in ten ASCII letters are capitals."""
    def share(text: bytes) -> bool:
        data = np.frombuffer(text, dtype=np.uint8)
        capitals = np.count_nonzero((data >= 65) & (data <= 90))
        return 10 * capitals > 3 * (capitals + np.count_nonzero((data >= 97) & (data <= 122)))
    return np.fromiter(map(share, texts), dtype=bool, count=len(texts))


def one_word_dominates(texts: list[bytes], found: dict[str, np.ndarray]) -> np.ndarray:
    """One word makes up over three tenths of the text."""
    words = Words(texts)
    hashes, first = words.hashes(), words.first.tolist()

    def most(own: np.ndarray) -> int:
        own = np.sort(own)
        edges = np.flatnonzero(own[1:] != own[:-1])
        return int(np.diff(edges, prepend=-1, append=len(own) - 1).max(initial=0)) if len(own) else 0
    top = np.array([most(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)])
    return 10 * top > 3 * found["n_words"]


RULES: tuple[Rule, ...] = (many_symbols, odd_word_length, repeated_lines, shouting, one_word_dominates)


def measured_order(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text",
                   sample_rows: int = 2000) -> list[Rule]:
    """The rules by rejections per second, as measured on sample_rows documents."""
    def measure(batch: pa.RecordBatch):
        for _, texts in chunks(batch["text"]):
            found = statistics(texts)
            for k, rule in enumerate(rules):
                began = time.perf_counter()
                rejected = int(rule(texts, found).sum())
                yield {"rule": [k], "seconds": [time.perf_counter() - began], "rejected": [rejected]}

    sample = docs.select(text_bytes(text).alias("text")).limit(sample_rows)
    rows = (map_rows(sample, measure, "rule int, seconds double, rejected long")
            .groupBy("rule").agg(F.sum("seconds").alias("s"), F.sum("rejected").alias("r")).collect())
    worth = {row.rule: row.r / max(row.s, 1e-9) for row in rows}
    return [rules[k] for k in sorted(range(len(rules)), key=lambda k: -worth.get(k, 0.0))]


def cascade(texts: list[bytes], found: dict[str, np.ndarray], rules: Sequence[Rule]) -> np.ndarray:
    """Which texts pass the base test and every rule; each rule sees only what is left."""
    left = np.flatnonzero(~base_failed(found))
    for rule in rules:
        if not len(left):
            break
        rejected = rule([texts[i] for i in left], {name: column[left] for name, column in found.items()})
        left = left[~rejected]
    kept = np.zeros(len(texts), dtype=bool)
    kept[left] = True
    return kept


def judge(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text",
          rules: Sequence[Rule] = RULES) -> DataFrame:
    """The columns named in keep, the word statistics, base_failed and kept; one
    row per document, repeated rows included."""
    ordered = measured_order(docs, rules, text)
    kinds = dict(docs.select(*keep).dtypes)
    out = (", ".join(f"`{name}` {kind}" for name, kind in kinds.items())
           + f", {STATISTICS}, base_failed boolean, kept boolean")

    def run(batch: pa.RecordBatch):
        for start, texts in chunks(batch["__text"]):
            found = statistics(texts)
            yield ({name: batch[name].slice(start, len(texts)) for name in keep} | found
                   | {"base_failed": base_failed(found), "kept": cascade(texts, found, ordered)})

    return map_rows(docs.select(*keep, text_bytes(text).alias("__text")), run, out)


def passing(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, with their own columns."""
    names = [f"c{k}" for k in range(len(docs.columns))]
    plain = docs.toDF(*names).withColumn("body", F.col(names[docs.columns.index(text)]))
    return judge(plain, names, "body").where("kept").select(*names).toDF(*docs.columns)
