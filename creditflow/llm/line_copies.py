"""Repeated lines across documents, equal up to a few edits.

Two lines are linked if their edit distance is at most one per 40 characters of
the shorter one, and at most two; shorter lines must be equal. Blank space around
a line does not count. A class is all that links connect; its first line, by
doc_id and position, stays.

A line allowed t edits is cut into t + 1 segments, one of which an edited copy
must hold unchanged, moved by at most t places. Lines look their substrings up
under (length, segment, substring) keys. Lines that share a key form loose
clusters, which are then checked with a banded bit-parallel edit distance.

NULL, empty and blank texts have no lines to drop. Repeated rows are documents of
their own, so the lines of the later one are copies.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.clusters import checked, connected, reach
from creditflow.llm.filters import filter_of
from creditflow.llm.staging import dropped as drop_table
from creditflow.llm.staging import map_rows, text_bytes, written
from creditflow.llm.textbatch import Runs, chunks, mix

CHARS_PER_EDIT, MOST_EDITS = 40, 2
BUCKET_LINES = 1 << 16


def allowed(length):
    """Edits allowed for a shorter line of this length."""
    return np.clip(length // CHARS_PER_EDIT, 0, MOST_EDITS)


class Lines:
    """The lines of a list of texts: blank ones have node 0 and no length."""

    def __init__(self, texts: list[bytes]):
        decoded = [t.decode("utf-8", "replace") for t in texts]
        self.chars = np.frombuffer("\n".join([*decoded, ""]).encode("utf-32-le"), dtype=np.uint32)
        space = (self.chars == 32) | ((self.chars >= 9) & (self.chars <= 13))
        edges = np.flatnonzero(np.diff(space.view(np.int8), prepend=1, append=1))
        breaks = np.flatnonzero(self.chars == 10)
        line = np.searchsorted(breaks, edges[::2])
        opens = np.flatnonzero(np.diff(line, prepend=-1))
        self.runs = Runs(self.chars)
        self.start, self.end = np.zeros((2, len(breaks)), dtype=np.int64)
        self.start[line[opens]] = edges[::2][opens]
        self.end[line[opens]] = edges[1::2][np.append(opens[1:], len(line)) - 1] if len(opens) else 0
        self.node = np.where(self.end > self.start, self.runs.hashes(self.start, self.end), np.uint64(0)).view(np.int64)
        self.offsets = np.searchsorted(breaks, np.cumsum([0, *(len(t) + 1 for t in decoded)]))


def segment_keys(lines: Lines) -> tuple[np.ndarray, np.ndarray]:
    """Lookup keys of the lines that allow edits, each with its line's node."""
    node, first = np.unique(lines.node, return_index=True)
    start, length = lines.start[first], (lines.end - lines.start)[first]
    keys, nodes = [], []
    for shorter in range(MOST_EDITS + 1):  # by how much the other line is shorter
        other = length - shorter
        edits = allowed(other)
        base = other // (edits + 1)
        plain = edits + 1 - (other - base * (edits + 1))  # these segments are not longer by one
        for k in range(MOST_EDITS + 1):
            begin, size = k * base + np.maximum(0, k - plain), base + (k >= plain)
            left = edits - k
            low = np.maximum(begin - k, begin + shorter - left)
            high = np.minimum(begin + k, begin + shorter + left)
            for move in range(-MOST_EDITS, 2 * MOST_EDITS + 1):
                at = begin + move
                use = np.flatnonzero((edits >= max(shorter, 1)) & (left >= 0) & (low <= at) & (at <= high)
                                     & (at >= 0) & (at + size <= length))
                place = start[use] + at[use]
                found = lines.runs.hashes(place, place + size[use])
                keys.append(mix(found + (other[use] * 4 + k).astype(np.uint64)))
                nodes.append(node[use])
    return np.concatenate(keys), np.concatenate(nodes)


def _meet(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between lines with equal keys, and where each distinct key is first."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    pairs = np.stack([nodes[order[1:]][same], nodes[order[:-1]][same]], axis=1)
    return pairs[pairs[:, 0] != pairs[:, 1]], order[np.append(True, ~same)] if len(order) else order


def _loose_links(docs: DataFrame, lines: int) -> DataFrame:
    """Links (a, b) between nodes of lines that share a key. Equal keys within a
    batch are linked there and travel once, so a common key stays small. A task holds
    one bucket at a time; their number follows that of the lines."""
    buckets = max(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), lines // BUCKET_LINES)

    def look_up(batch: pa.RecordBatch):
        parts = [segment_keys(Lines(texts)) for _, texts in chunks(batch["body"])]
        keys, nodes = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else np.zeros((2, 0), np.int64)
        pairs, firsts = _meet(keys, nodes)
        keys, nodes = keys[firsts], nodes[firsts]
        bucket = (keys % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        edges = np.flatnonzero(np.diff(bucket[order], prepend=-1))
        packed = np.stack([keys.view(np.int64), nodes], axis=1)[order]
        out = [(int(bucket[order[a]]), packed[a:b].tobytes())
               for a, b in zip(edges, np.append(edges[1:], len(order)), strict=True)]
        if len(pairs):
            out.append((-1 - int(pairs[0, 0] % buckets), pairs.tobytes()))
        yield {"bucket": [b for b, _ in out], "pairs": [p for _, p in out]}

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(bucket: int, blobs: list[bytes]) -> pa.RecordBatch:
            pairs = np.frombuffer(b"".join(blobs), dtype=np.int64).reshape(-1, 2)
            if bucket >= 0:
                pairs = _meet(pairs[:, 0], pairs[:, 1])[0]
            pairs = np.unique(np.sort(pairs, axis=1), axis=0)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], names=["a", "b"])

        now, blobs = None, []
        for batch in batches:
            for bucket, pairs in zip(batch["bucket"].to_pylist(), batch["pairs"].to_pylist(), strict=True):
                if bucket != now and blobs:
                    yield links(now, blobs)
                    blobs = []
                now = bucket
                blobs.append(pairs)
        if blobs:
            yield links(now, blobs)

    looked = map_rows(docs.select("body"), look_up, "bucket long, pairs binary")
    return looked.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(meet, "a long, b long")


def within(a: str, b: str, most: int) -> bool:
    """Whether the edit distance of a and b is at most most (under 32).

    A column of the distance table is kept as the bits where it steps up or down,
    within most cells of the diagonal; it ends once no cell can stay in reach.
    """
    if abs(len(a) - len(b)) > most:
        return False
    head = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    a, b = a[head:], b[head:]
    tail = next((i for i, (x, y) in enumerate(zip(reversed(a), reversed(b), strict=False)) if x != y), min(len(a), len(b)))
    a, b = a[:len(a) - tail], b[:len(b) - tail]
    if not a or not b:
        return max(len(a), len(b)) <= most
    where: dict[str, int] = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    up, down, last, score = full, 0, 1 << (len(a) - 1), len(a)
    for j, y in enumerate(b):
        band = ((1 << (j + most + 1)) - 1) & full
        same = where.get(y, 0) & band
        cross = same | down
        flat = (((same & up) + up) ^ up) | same
        rise, fall = down | ~(flat | up) & full, up & flat
        score += bool(rise & last) - bool(fall & last)
        rise, fall = rise << 1 | 1, fall << 1
        up, down = (fall | ~(cross | rise)) & full, rise & cross
        if score - (len(b) - 1 - j) > most:
            return False
    return score <= most


def _alike(nodes: np.ndarray, bodies: list[bytes]) -> Iterator[tuple[int, int]]:
    lines = [b.decode("utf-8") for b in bodies]
    lengths = np.array([len(x) for x in lines])
    letters = np.array([np.bincount(np.frombuffer(x.encode("utf-32-le"), np.uint32) % 64, minlength=64) for x in lines])

    def matches(item: int, rest: np.ndarray) -> np.ndarray:
        most = allowed(np.minimum(lengths[rest], lengths[item]))
        # An edit changes at most two letter counts.
        found = (np.abs(lengths[rest] - lengths[item]) <= most) & (
            np.abs(letters[rest] - letters[item]).sum(axis=1) <= 2 * most)
        for k in np.flatnonzero(found).tolist():
            found[k] = within(lines[item], lines[rest[k]], int(most[k]))
        return found

    return reach(len(lines), matches)


def copied_lines(docs: DataFrame, keep: Sequence[str] = ("doc_id",), doc_id: str = "doc_id",
                 text: str = "text", last: str | None = None, used: Sequence[DataFrame] = ()) -> DataFrame:
    """Per document: the columns in keep, n_lines (non-blank), and the numbers
    (from 0) of lines that have an earlier copy: own in the document itself,
    foreign in another; foreign_chars is the length of the latter, chars of all.

    Documents for which the column last is true come after all others. The tables in
    used are dropped once the lines are stored; the text must then be among keep."""
    def number(batch: pa.RecordBatch):
        for start, texts in chunks(batch["body"]):
            lines = Lines(texts)
            yield {n: batch[n].slice(start, len(texts)) for n in batch.schema.names if n != "body"} | {
                name: pa.ListArray.from_arrays(pa.array(lines.offsets, pa.int32()), pa.array(values, kind))
                for name, values, kind in (("nodes", lines.node, pa.int64()), ("sizes", lines.end - lines.start, pa.int32()))}

    kinds = ", ".join(f"`{n}` {t}" for n, t in docs.select(*keep).dtypes)
    numbered = written(map_rows(
        docs.select(*keep, F.col(doc_id).cast("long").alias("__doc"), F.monotonically_increasing_id().alias("__row"),
                    (F.col(last) if last else F.lit(False)).alias("__last"), text_bytes(text).alias("body")), number,
        kinds + ", __doc long, __row long, __last boolean, nodes array<long>, sizes array<int>"), "lines")
    for table in used:
        drop_table(table)
    # Texts among the columns to keep are stored by now: docs need not be made again.
    bodies = (numbered if text in keep else docs).select(text_bytes(text).alias("body"))
    lines = numbered.agg(F.coalesce(F.sum(F.size("nodes")), F.lit(0))).first()[0]
    single = numbered.select("__last", "__doc", "__row", F.arrays_zip("nodes", "sizes").alias("l")).select(
        "__last", "__doc", "__row", F.posexplode("l").alias("line", "l")).select(
        "__last", "__doc", "__row", "line", F.col("l.nodes").alias("node"), F.col("l.sizes").alias("size")).where("node <> 0")
    place = F.struct(F.col("__last").alias("last"), F.col("__doc").isNull().alias("none"), F.col("__doc").alias("doc"), F.col("__row").alias("row"), "line")
    classes = connected(_loose_links(bodies, lines))
    clusters = classes.select("node", F.col("root").alias("cluster")).unionByName(
        classes.select(F.col("root").alias("node"), F.col("root").alias("cluster")).distinct())
    wanted = filter_of(clusters, "node")

    def bodies_of(batch: pa.RecordBatch):
        for _, texts in chunks(batch["body"]):
            lines = Lines(texts)
            node, first = np.unique(lines.node, return_index=True)
            first = first[wanted.may_hold(node) & (node != 0)]
            yield {"node": lines.node[first],
                   "body": [lines.chars[lines.start[i]:lines.end[i]].tobytes().decode("utf-32-le").encode() for i in first]}

    texts = map_rows(bodies, bodies_of, "node long, body binary").join(clusters, "node").groupBy("node").agg(
        F.first("cluster").alias("cluster"), F.first("body").alias("body"))
    near = connected(checked(texts, _alike))
    firsts = single.groupBy("node").agg(F.min(place).alias("first"), F.count("*").alias("count")).join(
        near, "node", "left").withColumn("root", F.coalesce("root", "node"))
    roots = firsts.groupBy("root").agg(F.min("first").alias("top"), F.sum("count").alias("all")).where("all > 1")
    tops = firsts.select("node", "root").join(roots, "root").select("node", "top")
    copies = single.join(tops, "node").where(~((F.col("top.row") == F.col("__row")) & (F.col("top.line") == F.col("line"))))
    own = F.col("top.row") == F.col("__row")
    dropped = copies.groupBy("__row").agg(
        F.sort_array(F.collect_list(F.when(own, F.col("line")))).alias("own"),
        F.sort_array(F.collect_list(F.when(~own, F.col("line")))).alias("foreign"),
        F.sum(F.when(own, 0).otherwise(F.col("size"))).alias("foreign_chars"))
    none = F.array().cast("array<int>")
    return numbered.join(dropped, "__row", "left").select(
        *keep, F.size(F.filter("nodes", lambda n: n != 0)).alias("n_lines"),
        F.coalesce("own", none).alias("own"), F.coalesce("foreign", none).alias("foreign"),
        F.coalesce("foreign_chars", F.lit(0).cast("long")).alias("foreign_chars"),
        F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n).alias("chars"))


def without_copied_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", last: str | None = None,
                         used: Sequence[DataFrame] = ()) -> DataFrame:
    """The documents without repeated lines, with their own columns.

    A near copy of another document loses most of its lines here, so that the two are
    no longer alike: near-duplicates are best found before. If they are marked in the
    column last, no other document loses a line to them. For used see copied_lines.
    """
    names = [f"c{k}" for k in range(len(docs.columns))]
    body = names[docs.columns.index(text)]
    plain = docs.toDF(*names)
    found = copied_lines(plain, names, names[docs.columns.index(doc_id)], body,
                         names[docs.columns.index(last)] if last else None, used).withColumn("drop", F.concat("own", "foreign"))
    cut = F.array_join(F.filter(F.split(body, "\n", -1), lambda line, i: ~F.array_contains(F.col("drop"), i)), "\n")
    return found.withColumn(
        body, F.when(F.size("drop") > 0, cut).otherwise(F.col(body))).select(*names).toDF(*docs.columns)
