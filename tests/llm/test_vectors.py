"""Whitened embeddings and near-duplicate vectors against direct computations."""

import math

import numpy as np
import pytest

from creditflow.llm import vector_copies, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, n long"  # n clashes with a result column


def unit(rng, count, dims=64):
    x = rng.standard_normal((count, dims))
    return x / np.linalg.norm(x, axis=1)[:, None]


def near(rng, x, cosine):
    y = unit(rng, 1, len(x))[0]
    y -= (y @ x) * x
    return cosine * x + math.sqrt(1 - cosine**2) * y / np.linalg.norm(y)


ODD = [(None, [1.0] * 64, 1), (900, None, 1), (901, [], 1), (902, [0.0] * 64, 1), (903, [math.nan] + [1.0] * 63, 1),
       (904, [math.inf] + [1.0] * 63, 1), (905, [None] + [1.0] * 63, 1), (906, [1.0, 2.0], 1), (907, [1.0] * 64, None)]


@pytest.fixture(scope="module")
def vectors(spark):
    """300 vectors, near copies of some at several distances, exact copies and odd rows."""
    rng = np.random.default_rng(3)
    base = unit(rng, 300)
    made = list(base) + [near(rng, base[i], c) for i in range(30) for c in (0.97, 0.981, 0.99, 0.999)] + [base[7]] * 40
    rows = [(i, x.tolist(), i % 3 if i < 300 else (i - 300) // 4 % 3 if i < 420 else 1) for i, x in enumerate(made)]
    return spark.createDataFrame([(*r, 5) for r in rows + ODD], SCHEMA)


def test_whitened_equals_direct_decomposition(vectors):
    rows = {}
    for r in vectors.collect():
        if r.embedding and len(r.embedding) == 64 and all(v is not None and math.isfinite(v) for v in r.embedding):
            rows.setdefault(r.vec_id, np.floor(256 * np.array(r.embedding, dtype=np.float64)))
    fit = np.unique(list(rows.values()), axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    found = whitening.whitened(vectors, ["vec_id", "n"]).toPandas()
    found.columns = ["vec_id", "given", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert set(found["given"]) == {5} and set(found["n"]) == {len(fit)}
    assert len(found) == 4 * (300 + 120 + 40 + 3)  # of the odd rows, zeros and the two without id or label are usable
    for component, part in found.groupby("component"):
        x = np.array([rows[None if math.isnan(v) else int(v)] for v in part["vec_id"]])
        want = (x - fit.mean(axis=0)) @ axes[:, -component] / math.sqrt(values[-component])
        assert np.allclose(np.abs(part["whitened"]), np.abs(want), atol=1e-9)
        assert np.allclose(part["explained"], values[-component] / values.sum())
        apart = len(fit) * x.astype(np.int64) - fit.astype(np.int64).sum(axis=0)
        assert part["deviation"].tolist() == (apart**2).sum(axis=1).tolist()
    assert found["identity_error"].max() < 1e-9


@pytest.mark.parametrize("values", [[3, 2, 1, 0.5, 0.1], [2, 2, 2, 1], [1, 1 - 1e-15, 0.5], [5, 0, 0], [0, 0]])
def test_spectrum_slices_number_equal_and_missing_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values),) * 2))[0]
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    assert whitening.above(matrix, 0.7) == sum(v > 0.7 for v in values)
    found, axes = whitening.leading(matrix, 4)
    assert np.allclose(found, [v for v in values if v > 0][:4])
    assert np.allclose(matrix @ axes, axes * found) and np.allclose(axes.T @ axes, np.eye(len(found)))


def test_deviation_is_exact_or_null(spark):
    big = [[2.0**40, 0.0], [0.0, 1.0], [0.0, 2.0]]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(big)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.deviation for r in whitening.whitened(rows, ["vec_id"], components=1).collect()}
    assert found == {0: None, 1: None, 2: None}


def test_vector_groups_equal_comparison_of_all_pairs(vectors):
    rows = [(r.vec_id, r.label, np.array(r.embedding, dtype=np.float64)) for r in vectors.collect()
            if r.label is not None and r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)]
    links = {k: [j for j, (_, label, y) in enumerate(rows) if j != k and label == rows[k][1] and len(x) == len(y)
                 and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98] for k, (_, _, x) in enumerate(rows)}
    want = {}
    for k, (vec_id, _, _) in enumerate(rows):
        seen, todo = {k}, [k]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        want[vec_id] = (len(links[k]), min((rows[j][0] for j in seen if rows[j][0] is not None), default=None))
    found = vector_copies.grouped(vectors, ["vec_id", "n"]).collect()
    assert len(found) == vectors.count() and {r.n for r in found} == {5}
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {
        r.vec_id: want.get(r.vec_id, (0, r.vec_id)) for r in found}
    assert sum(n for n, _ in want.values()) > 1600


def test_recall_at_the_least_similarity(spark):
    """Pairs just above the limit, the hardest to meet."""
    rng = np.random.default_rng(8)
    base = unit(rng, 2000)
    rows = [(2 * i + k, v.tolist(), 1) for i, x in enumerate(base) for k, v in enumerate((x, near(rng, x, 0.98001)))]
    found = vector_copies.grouped(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), ["vec_id"])
    assert found.where("n_links = 1").count() >= 0.99 * 4000


def test_split_clusters_count_each_pair_once(spark, monkeypatch):
    from creditflow.llm import clusters
    monkeypatch.setattr(clusters, "BLOCK", 16)
    rng = np.random.default_rng(5)
    centre = unit(rng, 1)[0]
    rows = [(i, near(rng, centre, 0.999).tolist(), 1) for i in range(100)]
    found = vector_copies.grouped(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), ["vec_id"]).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(99, 0)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert whitening.whitened(none, ["vec_id"]).collect() == []
    assert vector_copies.grouped(none, ["vec_id"]).collect() == []
