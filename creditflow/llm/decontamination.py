"""Benchmark passages in training documents, also lightly reworded ones.

1. All documents are cut into passages. Their TF-IDF vectors, over hashed terms,
   span a latent space found by a randomised singular value decomposition: each
   task multiplies its passages with one random matrix, the products are summed
   by Spark, and the driver factors the sum, whose size does not depend on the
   data. Benchmark items take part in it, so the space can tell them apart.
2. Windows of 8 to 64 words slide over every document. Those near an item in the
   latent space are candidates; a longer item is looked for by each of its passages,
   and where one is found, the place of the whole item follows.
3. A candidate counts if the longest common subsequence of words covers four
   fifths of the item, or half of it and the answer stands there word for word. Of
   items of fewer than ten words only exact copies count.

An item without an answer column has its last line as answer, or if it is a single
line, its last sentences of at least four words. Items and texts
that are NULL or without words match nothing. Words are compared in lower case
(A-Z), with punctuation at their ends left out. Texts may have any length: they are
worked on in blocks of passages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.staging import map_rows, text_bytes
from creditflow.llm.textbatch import MARKS, Words, chunks, distinct

TERMS, RANK = 1 << 15, 32
BARE = 0
PASSAGE, STEP = 32, 8
WINDOWS = (8, 16, 24, 32, 48, 64)
NEAR, NEAR_SHORT = 0.8, 0.6  # a short item may fill little over half of its window
PASSAGES_AT_ONCE, WINDOWS_AT_ONCE = 1 << 11, 1 << 13
SURE, REWORDED = 0.8, 0.5
ANSWER_WORDS = 4
SHORT = 10
ITEMS_AT_ONCE = 4096


@dataclass
class Item:
    item_id: int
    words: list[bytes]
    answer: list[bytes]

    def __post_init__(self):
        self.distinct = set(self.words)


def plain_words(text: bytes) -> list[bytes]:
    return [w for w in (w.strip(MARKS) for w in text.lower().split()) if w]


def answer_of(text: bytes) -> bytes:
    """The last line, or the end of a single line: as few sentences as have ANSWER_WORDS."""
    *before, last = text.strip().split(b"\n")
    if before:
        return last
    sentences = re.split(rb"(?<=[.!?])\s+", last)
    for k in range(len(sentences) - 1, 0, -1):
        end = b" ".join(sentences[k:])
        if len(plain_words(end)) >= ANSWER_WORDS:
            return end
    return last


def _terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed term of each word, BARE if it is punctuation only, and the
    first word of each text."""
    words = Words([t.lower() for t in texts])
    words.trim()
    terms = (words.hashes() >> np.uint64(49)).astype(np.int64)
    terms[words.bare()] = BARE
    return terms, words.first


def _cuts(first: np.ndarray, size: int) -> np.ndarray:
    """Where blocks of size words begin; each text begins a new one."""
    counts = np.diff(first)
    blocks = -(-counts // size)
    return (np.repeat(first[:-1], blocks)
            + size * (np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)))


def _total(parts: DataFrame, shape: tuple[int, ...], kind: type) -> np.ndarray:
    """Element-wise sum of arrays that tasks return in pieces (piece, values)."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, values in zip(batch["piece"].to_pylist(), batch["values"].to_pylist(), strict=True):
                sums[piece] = sums.get(piece, 0) + np.frombuffer(values, kind)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([v.tobytes() for v in sums.values()], pa.binary())],
                                         names=["piece", "values"])
    rows = parts.repartition("piece").mapInArrow(add, "piece int, values binary").collect()
    if not rows:
        return np.zeros(shape, kind)
    return np.concatenate([np.frombuffer(r["values"], kind) for r in sorted(rows, key=lambda r: r["piece"])]).reshape(shape)


def _summed(docs: DataFrame, add, shape: tuple[int, ...], kind: type) -> np.ndarray:
    """Sum over all documents of what add(texts, total) adds to total."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, kind)
        for batch in batches:
            for _, texts in chunks(batch["body"]):
                add(texts, total)
        pieces = np.array_split(total.reshape(-1), 16)
        yield pa.RecordBatch.from_arrays([pa.array(range(16), pa.int32()), pa.array([p.tobytes() for p in pieces], pa.binary())],
                                         names=["piece", "values"])
    return _total(docs.mapInArrow(run, "piece int, values binary"), shape, kind)


def _sums(vectors: np.ndarray, terms: np.ndarray, cuts: np.ndarray, size: int) -> np.ndarray:
    """Sum of the terms' vectors in each block of at most size terms."""
    ends = np.append(cuts[1:], len(terms))
    out = np.take(vectors, terms[cuts], axis=0)
    for k in range(1, size):
        at = cuts + k
        out += np.take(vectors, np.where(at < ends, terms[np.minimum(at, len(terms) - 1)], BARE), axis=0)
    return out


def _product(texts: list[bytes], scaled_test: np.ndarray, total: np.ndarray) -> None:
    """Add T'A test to total: T has the passages' term counts, A is T by rarity."""
    terms, first = _terms(texts)
    if not len(terms):
        return
    cuts = np.append(_cuts(first, PASSAGE), len(terms))
    for k in range(0, len(cuts) - 1, PASSAGES_AT_ONCE):
        some = cuts[k:k + PASSAGES_AT_ONCE + 1]
        _add_passages(terms[some[0]:some[-1]], some[:-1] - some[0], scaled_test, total)


def _add_passages(terms: np.ndarray, cuts: np.ndarray, scaled_test: np.ndarray, total: np.ndarray) -> None:
    seen = _sums(scaled_test, terms, cuts, PASSAGE)
    passage = np.repeat(np.arange(len(cuts)), np.diff(cuts, append=len(terms)))
    order = np.argsort(terms.astype(np.uint16), kind="stable")
    terms, passage = terms[order], passage[order]
    starts = np.flatnonzero(np.diff(terms, prepend=-1))
    counts = np.diff(starts, append=len(terms))
    # Common terms by a small matrix of counts, the others one occurrence at a time.
    common = counts > 8
    if common.any():
        row = np.repeat(np.cumsum(common) - 1, counts)
        held = np.repeat(common, counts)
        table = np.bincount(row[held] * len(cuts) + passage[held], minlength=common.sum() * len(cuts))
        total[terms[starts[common]]] += table.reshape(-1, len(cuts)).astype(np.float32) @ seen
    starts, counts = starts[~common], counts[~common]
    for k in range(counts.max(initial=0)):
        at = starts[counts > k] + k
        total[terms[at]] += np.take(seen, passage[at], axis=0)


def latent_space(docs: DataFrame, items: list[bytes]) -> np.ndarray:
    """Maps a term to its place in the latent space, scaled by its rarity."""
    def count(texts: list[bytes], total: np.ndarray) -> None:
        terms, first = _terms(texts)
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        total[:TERMS] += np.bincount(distinct(text * TERMS + terms) % TERMS, minlength=TERMS)
        total[TERMS] += len(texts)

    counts = _summed(docs, count, (TERMS + 1,), np.int64)
    weight = np.log((1 + counts[TERMS]) / (1 + counts[:TERMS])).astype(np.float32)
    weight += np.float32(1e-3)
    weight[BARE] = 0
    test = np.linalg.qr(np.random.default_rng(0).standard_normal((TERMS, RANK)))[0].astype(np.float32)
    scaled = weight[:, None] * test
    total = _summed(docs, lambda texts, t: _product(texts, scaled, t), (TERMS, RANK), np.float32).astype(np.float64)
    own = np.zeros((TERMS, RANK), np.float32)
    for k in range(0, len(items), 256):
        _product(items[k:k + 256], scaled, own)
    if own.any():
        total += own * (np.linalg.norm(total) / np.linalg.norm(own))
    total *= weight[:, None]
    # Factor A'A from its product with the test matrix (the Nystroem method).
    shift = np.finfo(np.float32).eps * max(np.linalg.norm(total), 1.0)
    total += shift * test
    inner = test.T @ total
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    root = vectors / np.sqrt(np.maximum(values, shift * 1e-3))
    directions = np.linalg.svd(total @ root, full_matrices=False)[0]
    return directions.astype(np.float32) * weight[:, None]


def common_words(a: Sequence[bytes], b: Sequence[bytes]) -> int:
    """Length of the longest common subsequence, one bit for each word of a."""
    where: dict[bytes, int] = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for y in b:
        if match := where.get(y):
            met = row & match
            row = ((row + met) | (row - met)) & full
    return len(a) - row.bit_count()


def confirmed(item: Item, region: list[bytes]) -> bool:
    """Whether the region holds the item's words in order, or most and its answer. A
    short item must stand there word for word."""
    if len(item.words) < SHORT:
        return _holds(region, item.words)
    if len(item.words) - len(item.distinct.difference(region)) < REWORDED * len(item.words):
        return False
    shared = common_words(item.words, region)
    if shared >= SURE * len(item.words):
        return True
    return shared >= REWORDED * len(item.words) and _holds(region, item.answer)


def _holds(region: list[bytes], words: list[bytes]) -> bool:
    return len(words) > 0 and any(region[i:i + len(words)] == words for i in range(len(region) - len(words) + 1))


class Search:
    """Finds items in texts; a copy goes to every task."""

    def __init__(self, items: list[Item], space: np.ndarray):
        self.items, self.space = items, space
        terms, first = _terms([b" ".join(i.words) for i in items])
        self.terms = [set(terms[a:b].tolist()) for a, b in zip(first[:-1], first[1:], strict=True)]
        # The passages of each item: one, unless it is longer than the largest window.
        cuts = _cuts(first, WINDOWS[-1])
        self.item = np.searchsorted(first, cuts, side="right") - 1
        self.offset = cuts - first[self.item]
        places = np.add.reduceat(space[terms], cuts)
        places /= np.maximum(np.linalg.norm(places, axis=1, keepdims=True), 1e-9)
        lengths = np.diff(cuts, append=len(terms))
        nearest = np.abs(np.log(lengths[:, None] / np.array(WINDOWS))).argmin(axis=1)
        self.by_window = [(size, np.flatnonzero(nearest == k), places[nearest == k])
                          for k, size in enumerate(WINDOWS) if (nearest == k).any()]

    def near(self, terms: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int]]:
        """(text, item, word at which the item may begin). Of windows that follow each
        other in one text and are near the same passage, the nearest."""
        if not len(terms):
            return []
        found = []
        for step in (STEP // 2, STEP):  # short windows take smaller steps
            sizes = [w for w in self.by_window if (w[0] < 2 * STEP) == (step < STEP)]
            if not sizes:
                continue
            cuts = _cuts(first, step)
            sums = np.zeros((len(cuts) + 1, self.space.shape[1]))
            np.cumsum(_sums(self.space, terms, cuts, step), axis=0, dtype=np.float64, out=sums[1:])
            text = np.searchsorted(first, cuts, side="right") - 1
            last = np.searchsorted(cuts, first[1:])[text]
            for start in range(0, len(cuts), WINDOWS_AT_ONCE):
                begin = np.arange(start, min(start + WINDOWS_AT_ONCE, len(cuts)))
                for size, passages, places in sizes:
                    windows = (sums[np.minimum(begin + size // step, last[begin])] - sums[begin]).astype(np.float32)
                    windows /= np.maximum(np.sqrt(np.einsum("ij,ij->i", windows, windows)), 1e-9)[:, None]
                    likeness = places @ windows.T
                    which, at = np.divmod(np.flatnonzero(likeness >= (NEAR if step == STEP else NEAR_SHORT)), len(windows))
                    run = np.cumsum((np.diff(which, prepend=-1) != 0) | (np.diff(at, prepend=-2) != 1)
                                    | (np.diff(text[begin[at]], prepend=-1) != 0))
                    best = np.lexsort((-likeness[which, at], run))
                    best = best[np.diff(run[best], prepend=0) != 0]
                    at, passage = begin[at[best]], passages[which[best]]
                    word = cuts[at] - first[text[at]] - self.offset[passage]
                    found.extend(zip(text[at].tolist(), self.item[passage].tolist(), word.tolist(), strict=True))
        return found

    def matches(self, texts: list[bytes]) -> list[list[int]]:
        """The ids of the items in each text, in order."""
        out: list[set[int]] = [set() for _ in texts]
        split: dict[int, list[bytes]] = {}
        terms, first = _terms(texts)
        flat, begins = terms.tolist(), first.tolist()
        for text, k, word in sorted(self.near(terms, first)):
            item = self.items[k]
            if item.item_id in out[text]:
                continue
            size = len(item.words)
            start, end = max(0, word - size // 2 - STEP), word + size + size // 2 + STEP
            # Equal words have equal terms: with too few of these, it can't be confirmed.
            seen = flat[begins[text] + start:min(begins[text] + end, begins[text + 1])]
            if size - len(self.terms[k].difference(seen)) < REWORDED * size:
                continue
            if text not in split:
                split = {text: texts[text].lower().split()}
            region = [w for w in (w.strip(MARKS) for w in split[text][start:end]) if w]
            if confirmed(item, region):
                out[text].add(item.item_id)
        return [sorted(x) for x in out]


def _items(benchmark: DataFrame, item_id: str, text: str, answer: str | None) -> Iterator[list[Item]]:
    """The benchmark in blocks of at most about ITEMS_AT_ONCE items."""
    rows = benchmark.select(F.col(item_id).cast("long").alias("id"), text_bytes(text).alias("text"),
                            (text_bytes(answer) if answer else F.lit(None).cast("binary")).alias("answer")).where("id is not null")
    blocks = -(-rows.count() // ITEMS_AT_ONCE)
    for k in range(blocks):
        block = []
        for row in rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).collect():
            body = bytes(row.text)
            words = plain_words(body)
            if words:
                last = bytes(row.answer) if row.answer is not None else answer_of(body)
                block.append(Item(row.id, words, plain_words(last)))
        if block:
            yield block


def contaminated(docs: DataFrame, benchmark: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text",
                 item_id: str = "item_id", item_text: str = "text", answer: str | None = None) -> DataFrame:
    """The columns in keep and items: the ids of the benchmark items in the document."""
    bodies = docs.select(text_bytes(text).alias("body"))
    blocks = list(_items(benchmark, item_id, item_text, answer))
    every = [b" ".join(i.words) for block in blocks for i in block]
    space = latent_space(bodies, every) if every else np.zeros((TERMS, RANK), np.float32)
    searches = [Search(block, space) for block in blocks]
    kinds = ", ".join(f"`{n}` {t}" for n, t in docs.select(*keep).dtypes)

    def run(batch: pa.RecordBatch):
        for start, texts in chunks(batch["__body"]):
            found = [sorted({i for part in parts for i in part}) for parts in zip(*(s.matches(texts) for s in searches), strict=True)]
            yield {n: batch[n].slice(start, len(texts)) for n in keep} | {"items": found or [[] for _ in texts]}

    return map_rows(docs.select(*keep, text_bytes(text).alias("__body")), run, kinds + ", items array<long>")


def clean_documents(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with their own columns."""
    names = [f"c{k}" for k in range(len(docs.columns))]
    found = contaminated(docs.toDF(*names), benchmark, names, names[docs.columns.index(text)])
    return found.where(F.size("items") == 0).select(*names).toDF(*docs.columns)
