"""Near-duplicate documents by MinHash and a forest of sorted signatures.

Documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.75; a group is all that links connect.

1. Documents with equal shingle sets form one class, however many there are.
2. Each class gets a MinHash signature. Every tree of the forest sorts the
   classes by its own part of the signature. Neighbours with the longest common
   prefix are compared; in a sparse region these are all that share its first
   two values, in a dense one only those that share more. A dense region is also
   compared with its most central members, so that copies of one original meet
   it wherever they are sorted.
3. Signature matches make loose clusters; inside them links are confirmed on the
   full shingle sets.

A pair at exactly 0.75 is missed by all 16 trees with a chance of about 2 in a
million. Texts without a word (also NULL) have an empty set and no links.
Repeated rows and repeated ids are separate documents of one class.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.clusters import checked, connected, reach
from creditflow.llm.filters import filter_of, likely
from creditflow.llm.staging import map_rows, text_bytes, written
from creditflow.llm.textbatch import chunks, mix, shingle_sets

TREES, DEPTH = 16, 6
HASHES = TREES * DEPTH
NEIGHBOURS = 16
CENTRES = 3
LOOSE = int(0.58 * HASHES)  # four standard deviations below 0.75

_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The top 16 bits of the least value of each hash function."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for k in range(0, len(shingles), 1024):
        least = np.minimum(least, (shingles[k:k + 1024, None] * _FACTORS).min(axis=0))
    return mix(least).astype(np.uint16)


def _signed(text: str):
    """Adds to each row its number of shingles, its set's hash and its signature."""
    def sign(batch: pa.RecordBatch):
        for start, texts in chunks(batch[text]):
            sets = shingle_sets(texts)
            yield {name: batch[name].slice(start, len(texts)) for name in batch.schema.names} | {
                "n_shingles": [len(s) for s in sets],
                "set_id": [int(mix(s).sum(dtype=np.uint64).view(np.int64)) if len(s) else None for s in sets],
                "signature": [signature(s).tobytes() if len(s) else None for s in sets]}
    return sign


def forest_links(rows: tuple[np.ndarray, np.ndarray, np.ndarray]) -> list[tuple[int, int]]:
    """Loose links among sorted rows: their region, node and sketch. At most one
    link fewer than rows: those that connect nothing new are left out."""
    region, node, sketch = rows
    label = np.arange(len(node))
    found: list[tuple[int, int]] = []

    def root(i: int) -> int:
        while label[i] != i:
            label[i] = label[label[i]]
            i = label[i]
        return i

    def join(a: np.ndarray, b: np.ndarray) -> None:
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
        alike = np.count_nonzero(sketch[a] == sketch[b], axis=1) >= LOOSE
        for i, j in zip(a[alike].tolist(), b[alike].tolist(), strict=True):
            x, y = root(i), root(j)
            if x != y:
                label[max(x, y)] = min(x, y)
                found.append((int(node[i]), int(node[j])))
        while (label[label] != label).any():
            label[:] = label[label]

    starts = np.flatnonzero(np.append(True, region[1:] != region[:-1]))
    sizes = np.diff(starts, append=len(region))
    for start, size in zip(starts[sizes > NEIGHBOURS].tolist(), sizes[sizes > NEIGHBOURS].tolist(), strict=True):
        some = start + np.unique(np.linspace(0, size - 1, 64).astype(int))
        likeness = (sketch[some][:, None] == sketch[some][None]).sum(axis=(1, 2))
        for centre in some[np.argsort(-likeness, kind="stable")[:CENTRES]]:
            others = np.arange(start, start + size)
            join(np.full(size, centre), others)
    for step in range(1, min(NEIGHBOURS, len(node) - 1) + 1):
        a = np.flatnonzero(region[step:] == region[:-step])
        if not len(a):
            break
        join(a, a + step)
    return found


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within a run of sorted rows; each batch starts with the end of the last."""
    kept = None
    for batch in batches:
        if not len(batch):
            continue
        order = np.frombuffer(b"".join(batch["place"].to_pylist()), dtype=np.uint8).reshape(len(batch), -1)
        head = np.ascontiguousarray(order[:, :5])
        rows = (head, batch["node"].to_numpy(),
                _opened(np.frombuffer(b"".join(batch["sketch"].to_pylist()), dtype=np.uint8).reshape(len(batch), -1)))
        if kept:
            rows = tuple(np.concatenate(x) for x in zip(kept, rows, strict=True))
        region = np.cumsum(np.append(0, (rows[0][1:] != rows[0][:-1]).any(axis=1)))
        links = forest_links((region, *rows[1:]))
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links, strict=True)], names=["a", "b"])
        kept = tuple(x[-NEIGHBOURS:] for x in rows)


def _closed(values: np.ndarray) -> np.ndarray:
    """The last four bits of each value, two in a byte."""
    half = values.astype(np.uint8) & 15
    return half[:, ::2] << 4 | half[:, 1::2]


def _opened(sketch: np.ndarray) -> np.ndarray:
    return np.concatenate([sketch >> 4, sketch & 15], axis=1)


def _spread(batch: pa.RecordBatch):
    """A row for each tree: its place (tree, then the tree's six values), node and sketch."""
    values = np.frombuffer(b"".join(batch["signature"].to_pylist()), dtype=np.uint16).reshape(-1, HASHES)
    sketch = pa.array([x.tobytes() for x in _closed(values)], pa.binary())
    for tree in range(TREES):
        places = values[:, tree * DEPTH:(tree + 1) * DEPTH].astype(">u2")
        yield {"place": [bytes([tree]) + x.tobytes() for x in places], "node": batch["node"], "sketch": sketch}


def _similar(nodes: np.ndarray, texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Confirm links on the full shingle sets."""
    sets = shingle_sets(texts)
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(nodes, kind="stable")
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    own = [codes[end - size:end] for end, size in zip(ends, sizes, strict=True)]
    marked = np.zeros(codes.max(initial=0) + 1, dtype=bool)

    def matches(item: int, rest: np.ndarray) -> np.ndarray:
        item, rest = order[item], order[rest]
        fits = (4 * sizes[rest] >= 3 * sizes[item]) & (4 * sizes[item] >= 3 * sizes[rest])
        out = np.zeros(len(rest), dtype=bool)
        near = rest[fits]
        if len(near):
            marked[own[item]] = True
            shared = np.add.reduceat(marked[np.concatenate([own[i] for i in near])],
                                     np.cumsum(np.append(0, sizes[near][:-1])), dtype=np.int64)
            marked[own[item]] = False
            out[fits] = 100 * shared >= 75 * (sizes[near] + sizes[item] - shared)
        return out

    return ((int(order[a]), int(order[b])) for a, b in reach(len(sets), matches))


def grouped(docs: DataFrame, keep: Sequence[str], doc_id: str = "doc_id", text: str = "text",
            used: list[DataFrame] | None = None) -> DataFrame:
    """The columns named in keep (none may be called as those below), and per row:
    n_shingles, component_id (the least doc_id of the group) and first (whether
    the row stands for its group: the least doc_id, and of equal ones one row).
    The written tables that the result is read from are added to used."""
    # The text is stored once, also if it is among the columns to keep.
    inner = text if text in keep else "__text"
    plain = docs.select(*keep, F.col(doc_id).cast("long").alias("__doc"), F.monotonically_increasing_id().alias("__row"),
                        *([] if text in keep else [F.col(text).alias(inner)]))
    signed = written(map_rows(plain, _signed(inner), ", ".join(f"`{n}` {t}" for n, t in plain.dtypes)
                              + ", n_shingles long, set_id long, signature binary"), "signed")
    # Least doc_id, NULL ids last, then the first row.
    rank = F.struct(F.col("__doc").isNull().alias("none"), F.col("__doc").alias("doc"), F.col("__row").alias("row"))
    classes = written(signed.where("set_id is not null").groupBy(F.col("set_id").alias("node")).agg(
        F.min(rank).alias("top"), F.min_by("signature", "__row").alias("signature"), F.min("__row").alias("row")),
        "classes")
    places = map_rows(classes.select("node", "signature"), _spread, "place binary, node long, sketch binary")
    loose = connected(places.repartitionByRange("place", "node").sortWithinPartitions("place", "node")
                      .mapInArrow(_forest, "a long, b long"))
    clusters = loose.select("node", F.col("root").alias("cluster")).unionByName(
        loose.select(F.col("root").alias("node"), F.col("root").alias("cluster")).distinct())
    wanted = written(clusters.join(classes.select("node", "row"), "node"), "clusters")
    bodies = likely(signed.select(F.col("__row").alias("row"), text_bytes(inner).alias("body")), "row", filter_of(wanted, "row"))
    members = bodies.join(wanted, "row").select("cluster", "node", "body")
    links = connected(checked(members, _similar))
    rooted = classes.select("node", "top").join(links, "node", "left").withColumn("root", F.coalesce("root", "node"))
    tops = rooted.groupBy("root").agg(F.min("top").alias("top"))
    if used is not None:
        used += [signed, classes, loose, wanted, links]
    labels = rooted.select("node", "root").join(tops, "root").select(F.col("node").alias("set_id"), "top")
    return signed.select(*keep, "__doc", "__row", "n_shingles", "set_id").join(labels, "set_id", "left").select(
        *keep, "n_shingles",
        F.when(F.col("top").isNull(), F.col("__doc")).otherwise(F.col("top.doc")).alias("component_id"),
        F.coalesce(F.col("top.row") == F.col("__row"), F.lit(True)).alias("first"))


def marked(docs: DataFrame, mark: str, used: list[DataFrame], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All documents, with a column that says whether they are a near copy of one that
    stays. The tables added to used may be dropped once the result is stored."""
    names = [f"c{k}" for k in range(len(docs.columns))]
    found = grouped(docs.toDF(*names), names, names[docs.columns.index(doc_id)], names[docs.columns.index(text)], used)
    return found.select(*names, ~F.col("first")).toDF(*docs.columns, mark)


def without_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group, with its own columns."""
    names = [f"c{k}" for k in range(len(docs.columns))]
    plain = docs.toDF(*names)
    found = grouped(plain, names, names[docs.columns.index(doc_id)], names[docs.columns.index(text)])
    return found.where("first").select(*names).toDF(*docs.columns)
