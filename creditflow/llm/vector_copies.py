"""Near-duplicate vectors: cosine of at least 0.98 within the same label.

1. A rotation is learned on a bounded sample (iterative quantisation), so that the
   signs of the rotated entries make a balanced binary code that keeps neighbours
   near each other.
2. The code is cut into four parts, each a table of its own. A vector is entered
   under its part and under the two parts that differ in one of the entries nearest
   to zero, the likeliest to differ in a near copy. Vectors that meet in a table and
   differ in few bits form loose clusters.
3. Inside the clusters all pairs are compared by their cosine in double precision.

Equal vectors are one class, so their number does not matter. On random vectors at
exactly 0.98, one pair in a thousand never meets; closer ones hardly ever fail to.
Large clusters and full table entries are cut into blocks, and each pair of blocks
is compared on its own.

Vectors that are NULL, empty, zero or hold NULL or non-finite entries, and those
without a label, link with nothing. Vectors of different lengths are never linked.
Of repeated ids each row counts as a vector of its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.clusters import by_task, checked, connected, in_blocks, reach
from creditflow.llm.filters import filter_of, likely
from creditflow.llm.staging import map_rows, written
from creditflow.llm.textbatch import mix

COSINE = 0.98
BITS, PARTS, FLIPS = 64, 4, 2
SAMPLE = 20_000  # vectors that the rotation is learned on, about


def radius(bits: int) -> int:
    """The bits in which a pair at the least cosine may differ: three standard
    deviations above the expected number."""
    share = np.arccos(COSINE) / np.pi
    return int(np.ceil(bits * share + 3 * np.sqrt(bits * share * (1 - share))))


def units(packed: list[bytes], kind: str, dims: int) -> np.ndarray:
    """Packed vectors as unit vectors of doubles, filled up with zeros to dims."""
    out = np.zeros((len(packed), dims))
    for row, body in zip(out, packed, strict=True):
        entries = np.frombuffer(body, dtype=kind)
        row[:len(entries)] = entries
    out /= np.abs(out).max(axis=1, keepdims=True, initial=1e-300)  # so that no square overflows or vanishes
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def learned_rotation(sample: np.ndarray, bits: int = BITS, rounds: int = 50) -> np.ndarray:
    """A matrix (dimensions by bits) whose product with a vector has the code as signs.

    The leading axes of the sample are turned, by turns, towards the corners that
    their signs name, until vectors lie near the corners of a cube.
    """
    axes = np.linalg.svd(sample.T @ sample)[0][:, :bits]
    flat = sample @ axes
    turn = np.linalg.qr(np.random.default_rng(0).standard_normal((flat.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(flat.T @ np.where(flat @ turn > 0, 1.0, -1.0))
        turn = left @ right
    return axes @ turn


def parts_of(bits: int) -> list[np.ndarray]:
    """The places of a code that belong to each table."""
    return [part for part in np.array_split(np.arange(bits), PARTS) if len(part)]


def coded(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's code, and the places of every part nearest to changing, a byte each."""
    signs = (entries > 0).astype(np.uint64) @ (np.uint64(1) << np.arange(entries.shape[1], dtype=np.uint64))
    near = [part[np.argsort(np.abs(entries[:, part]), axis=1, kind="stable")[:, :FLIPS]] for part in parts_of(entries.shape[1])]
    # A part of a single place names it twice.
    near = np.concatenate([np.resize(n.T, (FLIPS, len(n))).T if n.shape[1] < FLIPS else n for n in near], axis=1)
    flips = np.zeros((len(entries), PARTS * FLIPS), dtype=np.uint8)
    flips[:, :near.shape[1]] = near
    return signs, flips.view(np.uint64).ravel()


def table_keys(codes: np.ndarray, flips: np.ndarray, bits: int) -> np.ndarray:
    """The keys that each vector is entered under, a row a vector."""
    places = flips.view(np.uint8).reshape(len(flips), PARTS, FLIPS).astype(np.uint64)
    keys = []
    for table, part in enumerate(parts_of(bits)):
        own = codes & np.uint64(sum(1 << int(p) for p in part))
        # The table's number is mixed in, as entries of different tables may be equal.
        for key in (own, *(own ^ (np.uint64(1) << places[:, table, k]) for k in range(FLIPS))):
            keys.append(mix(key + np.uint64(table + 1)))
    return np.column_stack(keys)


def _compared(kind: str):
    """Compare all vectors of a task, or those of its two blocks with each other: links
    (a, b) that span each component, and a row (a, a) with the number of links of a,
    copies of the linked vectors included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in by_task(batches):
            node, copies, side = (rows[c].to_numpy() for c in ("node", "copies", "side"))
            bodies = rows["body"].to_pylist()
            vectors = units(bodies, kind, max(map(len, bodies)) // np.dtype(kind).itemsize)
            near = np.zeros((len(node), len(node)), dtype=bool)
            for start in range(0, len(node), 512):
                near[start:start + 512] = vectors[start:start + 512] @ vectors.T >= COSINE
            near &= side[:, None] != side if side.any() else ~np.eye(len(node), dtype=bool)
            pairs = np.array(list(reach(len(node), lambda item, rest, near=near: near[item, rest])), dtype=int).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(node[pairs[:, 0]], node)), pa.array(np.append(node[pairs[:, 1]], node)),
                 pa.array(np.append(np.zeros(len(pairs), dtype=np.int64), near @ copies))], names=["a", "b", "links"])
    return run


def grouped(rows: DataFrame, keep: Sequence[str], vec_id: str = "vec_id", vector: str = "embedding",
            label: str = "label", sample: int = SAMPLE) -> DataFrame:
    """Per row the columns in keep, n_links (the other vectors linked with it directly)
    and component_id (the least vec_id that links lead to; rows without an id count
    as vectors, but name no component)."""
    kind = "<f4" if dict(rows.dtypes)[vector] == "array<float>" else "<f8"
    names = [f"c{k}" for k in range(len(keep))]
    plain = rows.select(*[F.col(c).alias(n) for c, n in zip(keep, names, strict=True)], F.col(vec_id).cast("long").alias("id"),
                        F.when(F.col(label).isNotNull(), F.xxhash64(label)).alias("label"),
                        F.monotonically_increasing_id().alias("row"),
                        F.col(vector).cast("array<float>" if kind == "<f4" else "array<double>").alias("vector"))
    count, longest = plain.agg(F.count("*"), F.max(F.size("vector"))).first()
    longest = max(longest or 0, 1)
    # About so many distinct vectors, the same ones in every run.
    luck = F.pmod(F.xxhash64("vector"), F.lit(1 << 30)) < int(min(1.0, sample / max(1, count)) * (1 << 30))
    some = _usable(plain.where(luck).select("vector").distinct().toArrow()["vector"].combine_chunks(), kind)
    rotation = learned_rotation(units([b for b in some if b], kind, longest), min(BITS, longest))
    bits = rotation.shape[1]

    def encode(batch: pa.RecordBatch) -> dict[str, object]:
        bodies = _usable(batch["vector"], kind)
        bodies = [b if known else None for b, known in zip(bodies, batch["label"].is_valid().to_pylist(), strict=True)]
        codes, flips = np.zeros((2, len(bodies)), dtype=np.uint64)
        fits = np.array([b is not None for b in bodies], dtype=bool)
        if fits.any():
            codes[fits], flips[fits] = coded(units([b for b in bodies if b], kind, longest) @ rotation)
        return {n: batch[n] for n in batch.schema.names if n != "vector"} | {
            "body": bodies, "code": codes.view(np.int64), "flips": flips.view(np.int64)}

    kinds = ", ".join(f"{n} {t}" for n, t in plain.drop("vector").dtypes)
    stored = written(map_rows(plain, encode, kinds + ", body binary, code long, flips long").withColumn(
        "node", F.when(F.col("body").isNotNull(), F.xxhash64("label", "body"))), "vectors")
    # Copies of a vector have the same label and length; rounding may give them other codes, of which any serves.
    classes = written(stored.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("id").alias("least"), F.min("row").alias("row"), F.min("code").alias("code"),
        F.min("flips").alias("flips"), F.min(F.xxhash64("label", F.octet_length("body"))).alias("kind")), "vector-classes")

    def enter(batch: pa.RecordBatch) -> dict[str, object]:
        codes, flips, kinds = (batch[c].to_numpy().view(np.uint64) for c in ("code", "flips", "kind"))
        keys = mix(table_keys(codes, flips, bits) ^ kinds[:, None])
        return {"cluster": keys.view(np.int64).ravel(), "node": np.repeat(batch["node"].to_numpy(), keys.shape[1]),
                "body": [c.tobytes() for c in np.repeat(codes, keys.shape[1])]}

    most = radius(bits)

    def near_codes(nodes: np.ndarray, bodies: list[bytes]) -> Iterator[tuple[int, int]]:
        codes = np.frombuffer(b"".join(bodies), dtype=np.uint64)
        return reach(len(codes), lambda item, rest: np.bitwise_count(codes[rest] ^ codes[item]) <= most)

    loose = connected(checked(map_rows(classes.select("node", "code", "flips", "kind"), enter,
                                       "cluster long, node long, body binary"), near_codes))
    clusters = loose.select("node", F.col("root").alias("cluster")).unionByName(
        loose.select(F.col("root").alias("node"), F.col("root").alias("cluster")).distinct())
    wanted = written(clusters.join(classes.select("node", "row", "copies"), "node"), "vector-clusters")
    members = likely(stored.select("row", "body"), "row", filter_of(wanted, "row")).join(wanted, "row")
    # Two blocks of a cluster are two sides; a block compared with itself has one.
    tasks = in_blocks(members).select(
        F.xxhash64("cluster", F.least("own", "other"), F.greatest("own", "other")).alias("task"), "node", "copies",
        (F.signum(F.col("own") - F.col("other"))).cast("int").alias("side"), "body")
    compared = written(tasks.repartition("task").sortWithinPartitions("task").mapInArrow(
        _compared(kind), "a long, b long, links long"), "vector-links")

    counts = compared.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    rooted = classes.select("node", "copies", "least").join(connected(compared.select("a", "b")), "node", "left").join(
        counts, "node", "left").withColumn("root", F.coalesce("root", "node"))
    tops = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    labels = rooted.where("copies > 1 or links > 0").join(tops, "root").select(
        "node", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    found = stored.select(*names, "id", "node").join(labels, "node", "left").select(
        *names, F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return found.toDF(*keep, "n_links", "component_id")


def _usable(vectors: pa.Array, kind: str) -> list[bytes | None]:
    """Each vector's packed entries; None if it can have no direction."""
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).astype(kind)
    sizes = vectors.value_lengths().fill_null(0).to_numpy()
    ends = np.cumsum(sizes)
    bad, some = (np.append(0, np.cumsum(x)) for x in (~np.isfinite(values), values != 0))
    fits = (bad[ends] == bad[ends - sizes]) & (some[ends] > some[ends - sizes])
    return [values[end - size:end].tobytes() if ok else None for end, size, ok in zip(ends, sizes, fits, strict=True)]
