"""Passages repeated across documents and within one, by content-defined chunks.

A gear hash rolls over the words of each text and cuts it into chunks that do not
overlap, four words long on average. Cuts depend on the words just before them alone,
so an insertion moves no cut but those beside it, and equal passages have equal chunks.
Chunks are deduplicated by digest. Every run of min_words words is looked up under the
digest of the longest chunk inside it (a run without a whole chunk, under its own hash).
Where a chunk has the same surroundings everywhere, these are compared as a whole; where
they differ, near the ends of a passage, they are compared run by run. Of equal ones the
first, by doc_id, row and position, is the original. What the others cover is a repeated
passage: passages are extended to their true ends, to the word.

Chunks are compared by a 64-bit hash. Blank space between words does not count. Texts
of fewer than min_words words have no chunks. Repeated rows are documents of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.filters import filter_of
from creditflow.llm.staging import map_rows, text_bytes, written
from creditflow.llm.textbatch import Runs, Words, chunks

GEAR_BITS = 2  # a cut follows where so many last bits of the hash are zero
MIN_WORDS = 30


def gear_cuts(words: np.ndarray) -> np.ndarray:
    """Where chunks begin. The hash is doubled and a word's value added at each step, so
    its last bits depend on as many last words."""
    rolled = words.copy()
    for k in range(1, GEAR_BITS):
        rolled[k:] += words[:-k] << np.uint64(k)
    return np.flatnonzero(rolled & np.uint64((1 << GEAR_BITS) - 1) == 0) + 1


def least_between(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The least of values[low:high + 1] for each pair, none of them empty."""
    level = np.log2(high - low + 1).astype(np.int64)
    out = np.zeros(len(low), dtype=values.dtype)
    for k in range(int(level.max(initial=-1)) + 1):
        some = level == k
        out[some] = np.minimum(values[low[some]], values[high[some] - (1 << k) + 1])
        values = np.minimum(values[:-(1 << k)], values[1 << k:])
    return out


class Chunks:
    """What the runs of a list of texts are looked up by: for runs in a row with the same
    chunk, the first and last + 1 of their words, the chunk's digest, and the hash of all
    their words."""

    def __init__(self, texts: list[bytes], min_words: int):
        self.words = Words(texts)
        first, word = self.words.first, self.words.hashes()
        self.runs = Runs(word)
        last = np.repeat(first[1:], np.diff(first))
        begin = np.flatnonzero(np.arange(len(word)) + min_words <= last)
        cuts = gear_cuts(word)
        digest = self.runs.hashes(cuts[:-1], cuts[1:])
        # Chunks inside a run, with the words that their first cut depends on.
        low = np.searchsorted(cuts, begin + GEAR_BITS)
        high = np.searchsorted(cuts, begin + min_words, side="right") - 2
        held = low <= high
        # The longest chunk, as short ones are common; of these the least digest, then the first.
        short = np.uint64(63) - np.minimum(np.diff(cuts), 63).astype(np.uint64)
        order = short << np.uint64(58) | digest >> np.uint64(38) << np.uint64(32) | np.arange(len(digest), dtype=np.uint64)
        chunk = -1 - begin
        chunk[held] = (least_between(order, low[held], high[held]) & np.uint64((1 << 32) - 1)).astype(np.int64)
        opens = np.flatnonzero(np.append(True, chunk[1:] != chunk[:-1])) if len(begin) else begin
        self.start, self.end = begin[opens], begin[np.append(opens[1:], len(begin)) - 1] + min_words if len(begin) else begin
        body = self.runs.hashes(self.start, self.end)
        self.key = np.where(held[opens], digest[np.maximum(chunk[opens], 0)] if len(digest) else body, body).view(np.int64)
        self.body = body.view(np.int64)


def repeated_passages(docs: DataFrame, keep: Sequence[str] = ("doc_id",), doc_id: str = "doc_id", text: str = "text",
                      min_words: int = MIN_WORDS) -> DataFrame:
    """The columns in keep, n_chunks and copied_chunks (of those that runs are looked up by: all, and those in a passage),
    and passages: begin and end (in UTF-8 bytes) of each passage with an earlier copy."""
    kinds = ", ".join(f"`{n}` {t}" for n, t in docs.select(*keep).dtypes)

    def keys(batch: pa.RecordBatch):
        for _, texts in chunks(batch["body"]):
            found = Chunks(texts, min_words)
            yield {"key": pa.array(found.key), "body": pa.array(found.body)}

    cuts = written(map_rows(docs.select(text_bytes(text).alias("body")), keys, "key long, body long").groupBy("key").agg(
        F.count("*").alias("n"), F.min("body").alias("low"), F.max("body").alias("high")).where("n > 1")
        .selectExpr("key", "low <> high as differ"), "cuts")
    shared, differing = filter_of(cuts, "key"), filter_of(cuts.where("differ"), "key")

    def runs(batch: pa.RecordBatch):
        for start, texts in chunks(batch["body"]):
            found = Chunks(texts, min_words)
            words, first = found.words, found.words.first
            apart = differing.may_hold(found.key)
            whole = shared.may_hold(found.key) & ~apart
            count = (found.end - found.start - min_words + 1)[apart]
            single = np.repeat(found.start[apart] - np.cumsum(count) + count, count) + np.arange(count.sum())
            begin, end = np.append(found.start[whole], single), np.append(found.end[whole], single + min_words)
            order = np.argsort(begin)
            begin, end = begin[order], end[order]
            run = found.runs.hashes(begin, end).view(np.int64)
            of, chunk_of = (np.searchsorted(first, x, side="right") - 1 for x in (begin, found.start))
            # Later ones in the same text are copies, whatever other texts hold.
            order = np.lexsort((begin, run, of))
            again = np.zeros(len(run), dtype=bool)
            again[order[1:]] = (run[order[1:]] == run[order[:-1]]) & (of[order[1:]] == of[order[:-1]])
            lists = {"runs": (run, pa.int64(), begin), "again": (again, pa.bool_(), begin),
                     "begins": (words.start[begin] - words.offsets[of], pa.int32(), begin),
                     "ends": (words.end[end - 1] - words.offsets[of], pa.int32(), begin),
                     "chunks": (words.start[found.start] - words.offsets[chunk_of], pa.int32(), found.start)}
            yield {n: batch[n].slice(start, len(texts)) for n in batch.schema.names if n != "body"} | {
                name: pa.ListArray.from_arrays(pa.array(np.searchsorted(place, first), pa.int32()), pa.array(values, kind))
                for name, (values, kind, place) in lists.items()}

    split = written(map_rows(
        docs.select(*keep, F.col(doc_id).cast("long").alias("__doc"), F.monotonically_increasing_id().alias("__row"),
                    text_bytes(text).alias("body")), runs,
        kinds + ", __doc long, __row long, runs array<long>, again array<boolean>, begins array<int>, ends array<int>, chunks array<int>"),
        "passages")
    single = split.select("__doc", "__row", F.posexplode(F.arrays_zip("runs", "again")).alias("at", "r")).where("not r.again").select(
        "__doc", "__row", "at", F.col("r.runs").alias("run"))
    # NULL ids last, then the lower id and row; longs only, so that the aggregation hashes.
    doc = F.coalesce("__doc", F.lit((1 << 63) - 1))
    several = single.groupBy("run").agg(F.min(doc).alias("doc"), F.count("*").alias("n")).where("n > 1")
    found = single.join(several.select("run", "doc"), "run")
    firsts = found.where(doc == F.col("doc")).groupBy("run").agg(F.min("__row").alias("first"))
    copies = (found.join(firsts, "run").where("__row <> first")
              .groupBy("__row").agg(F.collect_list("at").alias("copied")))
    joined = split.join(copies, "__row", "left").select(*keep, "again", "begins", "ends", "chunks", "copied")

    def passages(batch: pa.RecordBatch):
        out, copied_chunks = [], []
        for again, begins, ends, opens, copied in zip(
                *(batch[n] for n in ("again", "begins", "ends", "chunks", "copied")), strict=True):
            taken = np.array(again.as_py(), dtype=bool)
            taken[np.array(copied.as_py() or [], dtype=np.int64)] = True
            begin, end = (x.values.to_numpy()[taken] for x in (begins, ends))
            # Runs that overlap are one passage.
            new = np.flatnonzero(np.append(True, begin[1:] >= end[:-1])) if len(begin) else np.zeros(0, np.int64)
            begin, end = begin[new], end[np.append(new[1:], len(end)) - 1] if len(new) else end
            out.append([{"begin": a, "end": b} for a, b in zip(begin.tolist(), end.tolist(), strict=True)])
            places = opens.values.to_numpy()
            copied_chunks.append(int((np.searchsorted(begin, places, side="right") - np.searchsorted(end, places, side="right")).sum()))
        yield {n: batch[n] for n in keep} | {"n_chunks": [len(x) for x in batch["chunks"]],
                                             "copied_chunks": copied_chunks, "passages": out}

    return map_rows(joined, passages, kinds + ", n_chunks int, copied_chunks int, passages array<struct<begin:int,end:int>>")


def without_passages(text: F.Column, passages: F.Column) -> F.Column:
    """The text with these byte ranges taken out."""
    body = text.cast("binary")
    starts = F.concat(F.array(F.lit(0)), F.transform(passages, lambda p: p["end"]))
    ends = F.concat(F.transform(passages, lambda p: p["begin"]), F.array(F.octet_length(text)))
    kept = F.zip_with(starts, ends, lambda a, b: F.substring(body, a + 1, b - a))
    return F.aggregate(kept, F.lit(b"").cast("binary"), lambda total, part: F.concat(total, part)).cast("string")
