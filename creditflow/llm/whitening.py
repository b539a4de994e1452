"""Whitened embeddings: each vector's place on the leading principal components,
scaled so that the components have unit variance and no correlation.

Entries are counted in steps of 1/256 (x = floor(256 * c)), and every distinct
vector of such steps counts once, so copies do not pull the components. Sums are
exact: entries are whole numbers, centred on the rounded mean before they are
multiplied, and the rest of the mean is taken off the sum.

Eigenvalues are found by slicing the spectrum. The signs in an LDL' factorisation
of the shifted covariance say how many eigenvalues lie above the shift; halving an
interval by these counts isolates the k-th one, Rayleigh quotient iteration then
converges to it, and two more counts certify that it is the k-th.

Vectors that are NULL or hold NULL or non-finite entries are left out, and so are
those of another length than most (of equally common lengths, the longest).
Components without variance are not returned. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.staging import map_rows, written

STEPS = 256
_LARGEST = float(2**63 - 1024)


def in_steps(vectors: pa.Array) -> tuple[np.ndarray, list[bytes]]:
    """Row numbers of the usable vectors, and each one's steps as packed longs."""
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    sizes = vectors.value_lengths().fill_null(0).to_numpy()
    ends = np.cumsum(sizes)
    bad = np.append(0, np.cumsum(~np.isfinite(values)))  # a NULL entry is a NaN here
    rows = np.flatnonzero((sizes > 0) & (bad[ends] == bad[ends - sizes]))
    steps = np.clip(np.floor(np.where(np.isfinite(values), values, 0) * STEPS), -_LARGEST, _LARGEST).astype(np.int64)
    return rows, [steps[ends[i] - sizes[i]:ends[i]].tobytes() for i in rows]


def _matrix(packed: pa.Array, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype=np.int64).reshape(-1, dims)


def _exact(x: np.ndarray, times: int) -> np.ndarray:
    """x, as Python integers if times its largest entry would not fit a long."""
    return x if int(np.abs(x.astype(np.float64)).max(initial=0)) * times < 2**62 else x.astype(object)


class Fit(NamedTuple):
    """What the distinct vectors have in common."""

    dims: int
    count: int
    sums: list[int]
    covariance: np.ndarray


def fitted(steps: DataFrame) -> Fit | None:
    """Count, sums and covariance of the distinct vectors in column x."""
    lengths = steps.groupBy((F.octet_length("x") / 8).cast("int").alias("dims")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("dims")).first()
    if not most:
        return None
    dims, count = most
    fit_list = steps.where(F.octet_length("x") == 8 * dims).select("x")

    def add(batch: pa.RecordBatch) -> dict[str, object]:
        x = _matrix(batch["x"], dims)
        return {"dim": range(dims), "total": [str(s) for s in _exact(x, len(x)).sum(axis=0)]}

    totals = map_rows(fit_list, add, "dim int, total string").groupBy("dim").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    sums = [int(r.total) for r in totals.orderBy("dim").collect()]  # one row a dimension
    middle = np.array([round(s / count) for s in sums], dtype=np.int64)

    def multiply(batch: pa.RecordBatch) -> dict[str, object]:
        centred = (_matrix(batch["x"], dims) - middle).astype(np.float64)
        return {"dim": range(dims), "products": (centred.T @ centred).tolist()}

    products = map_rows(fit_list, multiply, "dim int, products array<double>").select(
        "dim", F.posexplode("products").alias("other", "product")).groupBy("dim", "other").agg(F.sum("product").alias("product"))
    covariance = np.zeros((dims, dims))
    for dim, other, product in products.collect():  # one row a pair of dimensions
        covariance[dim, other] = product / count
    rest = np.array([(s - count * int(m)) / count for s, m in zip(sums, middle, strict=True)])
    return Fit(dims, count, sums, covariance - np.outer(rest, rest))


def above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed shift: the positive pivots
    of an LDL' factorisation, with blocks of two where no single pivot is safe."""
    a = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(a):
        i = int(np.abs(np.diag(a)).argmax())
        p, q = np.unravel_index(np.abs(a - np.diag(np.diag(a))).argmax(), a.shape)
        if abs(a[i, i]) >= 0.64 * abs(a[p, q]):
            if a[i, i] == 0:
                break  # nothing but zeros is left
            pivots = [i]
            positive += bool(a[i, i] > 0)
        else:
            pivots = [p, q]
            positive += 1  # such a block has one positive and one negative eigenvalue
        rest = np.setdiff1d(np.arange(len(a)), pivots)
        side = a[np.ix_(rest, pivots)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(pivots, pivots)], side.T)
    return positive


def leading(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit vectors as
    columns: up to most of them, and none without variance."""
    dims = len(matrix)
    top = float(np.trace(matrix))
    noise = 8 * dims * np.finfo(float).eps * top
    values: list[float] = []
    vectors = np.zeros((dims, 0))
    rng = np.random.default_rng(0)
    while len(values) < min(most, dims):
        k = len(values) + 1
        low, high = noise, top + 2 * noise
        if above(matrix, low) < k:
            break
        vector = rng.standard_normal(dims)
        while True:
            # Halve until the k-th eigenvalue is alone, or cannot be told from the next.
            below, over = above(matrix, low), above(matrix, high)
            while (below, over) != (k, k - 1) and high - low > noise:
                middle = (low + high) / 2
                count = above(matrix, middle)
                low, high, below, over = (middle, high, count, over) if count >= k else (low, middle, below, count)
            shift = (low + high) / 2
            for _ in range(60):
                try:
                    vector = np.linalg.solve(matrix - shift * np.eye(dims), vector)
                except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
                    shift += noise / 8
                    continue
                vector -= vectors @ (vectors.T @ vector)
                vector /= np.linalg.norm(vector)
                value = float(vector @ matrix @ vector)
                if np.linalg.norm(matrix @ vector - value * vector) <= noise / 8 or shift == value:
                    break
                shift = value if low < value < high else (low + high) / 2
            # The counts on both sides certify the number; else the interval was too wide.
            if high - low <= noise or above(matrix, value - noise) >= k > above(matrix, value + noise):
                break
            middle = (low + high) / 2
            low, high = (middle, high) if above(matrix, middle) >= k else (low, middle)
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def whitened(rows: DataFrame, keep: Sequence[str], vector: str = "embedding", components: int = 4) -> DataFrame:
    """Per usable row and component (from 1): the columns in keep, component, n (the
    number of distinct vectors), deviation (the squared distance from their mean
    times n squared, exact; NULL beyond 64 bits), whitened, explained (the
    component's share of the variance) and identity_error (by how much the whitened
    distinct vectors' covariance differs from the identity, at most)."""
    names = [f"c{k}" for k in range(len(keep))]
    kept = [F.col(c).alias(n) for c, n in zip(keep, names, strict=True)]
    plain = rows.select(*kept, F.col(vector).cast("array<double>").alias("vector"))

    def step(batch: pa.RecordBatch) -> dict[str, object]:
        usable, packed = in_steps(batch["vector"])
        return {n: batch[n].take(pa.array(usable)) for n in names} | {"x": packed}

    kinds = "".join(f"{n} {t}, " for n, t in plain.drop("vector").dtypes)
    steps = map_rows(plain, step, kinds + "x binary")
    distinct = written(steps.select("x").distinct(), "distinct-vectors")
    fit = fitted(distinct)
    out = kinds + "component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fit is None:
        return rows.sparkSession.createDataFrame([], out).toDF(*keep, *[c.split()[0] for c in out.split(", ")[len(keep):]])
    dims, count, sums, covariance = fit
    values, vectors = leading(covariance, components)
    mean = np.array([s / count for s in sums])
    scaled = vectors / np.sqrt(values)

    def squares(batch: pa.RecordBatch) -> dict[str, object]:
        white = (_matrix(batch["x"], dims) - mean) @ scaled
        return {"products": [(white.T @ white).ravel().tolist()]}

    products = map_rows(distinct.where(F.octet_length("x") == 8 * dims), squares, "products array<double>").select(
        F.posexplode("products").alias("at", "product")).groupBy("at").agg(F.sum("product").alias("product"))
    error = max((abs(r.product / count - (r["at"] % (len(values) + 1) == 0)) for r in products.collect()), default=0.0)
    share = values / np.trace(covariance)

    def project(batch: pa.RecordBatch) -> Iterator[dict[str, object]]:
        x = _matrix(batch["x"], dims)
        white = (x - mean) @ scaled
        apart = _exact(x, count) * count - np.array(sums, dtype=object if max(map(abs, sums)) >= 2**62 else np.int64)
        squared = (_exact(apart, int(np.abs(apart.astype(np.float64)).max(initial=0)) * dims + 1) ** 2).sum(axis=1)
        deviation = [int(d) if d < 2**63 else None for d in squared]
        for k in range(len(values)):
            yield {n: batch[n] for n in names} | {
                "component": np.full(len(x), k + 1), "n": np.full(len(x), count), "deviation": deviation,
                "whitened": white[:, k], "explained": np.full(len(x), share[k]), "identity_error": np.full(len(x), error)}

    found = map_rows(steps.where(F.octet_length("x") == 8 * dims), project, out)
    return found.toDF(*keep, *found.columns[len(keep):])
