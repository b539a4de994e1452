"""Quality and toxicity of documents, with what is known of the sites they are from.

A logistic model over a document's words and form is fitted on labelled documents,
at most SAMPLE of them, and scores every document. Hosts and paths then get the
mean score of their documents, shrunk by empirical Bayes: a path towards its host,
a host towards the whole, the more so the fewer documents it has. How much is
estimated from how far the sites differ. A document's posterior adds its own
evidence to that of its path.

NULL hosts and paths form groups of their own. Texts without words are scored by
their form alone. Without labels every score is one half.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.quality_rules import statistics
from creditflow.llm.staging import map_rows, text_bytes, written
from creditflow.llm.textbatch import Words, chunks, distinct

TERMS = 1 << 18
FORM = 24  # features of form: six measures in four steps each
SAMPLE = 6000
SIGNAL = 4.0  # standard deviations by which a term must favour one label


def features(texts: list[bytes]) -> list[np.ndarray]:
    """The features present in each text."""
    words = Words([t.lower() for t in texts])
    words.trim()
    terms = (words.hashes() >> np.uint64(46)).astype(np.int64) + FORM
    found = statistics(texts)
    count = np.maximum(found["n_words"], 1)
    capitals = np.array([sum(map(t.count, (b"!", b"?"))) for t in texts])
    measures = (found["n_symbols"] / count, found["n_repeat_words"] / count, found["n_dup_lines"] / count * 10,
                capitals / count, np.abs(found["word_chars"] / count - 5) / 5, 20 / count)
    steps = np.stack([np.digitize(m, (0.05, 0.2, 0.5)) for m in measures], axis=1) + 4 * np.arange(6)
    return [np.concatenate([form, distinct(terms[a:b])]) for form, a, b in
            zip(steps, words.first[:-1], words.first[1:], strict=True)]


def fitted(rows: list[np.ndarray], labels: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Weights of a logistic model over the features of form and the terms that
    clearly favour one label; the last weight is its constant."""
    weights = np.zeros(FORM + TERMS + 1)
    if not len(rows) or labels.min() == labels.max():
        return weights
    columns, sizes = np.concatenate(rows), np.array([len(r) for r in rows])
    owner = np.repeat(np.arange(len(rows)), sizes)
    seen_in, share = np.bincount(columns, minlength=len(weights)), labels.mean()
    surplus = np.bincount(columns, labels[owner], minlength=len(weights)) - share * seen_in
    telling = np.abs(surplus) >= SIGNAL * np.sqrt(share * (1 - share) * np.maximum(seen_in, 5))
    telling[:FORM] = True
    used, place = np.unique(columns[telling[columns]], return_inverse=True)
    owner = owner[telling[columns]]
    small, constant, seen = np.zeros(len(used)), 0.0, np.full(len(used), 1e-6)
    for _ in range(rounds):
        score = np.bincount(owner, small[place], minlength=len(rows)) + constant
        wrong = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels
        step = np.bincount(place, wrong[owner], minlength=len(used)) / len(rows) + 1e-3 * small
        seen += step * step
        small -= 0.2 * step / np.sqrt(seen)
        constant -= wrong.mean()
    weights[used], weights[-1] = small, constant
    return weights


def _shrunk(groups: DataFrame, prior: F.Column, strength: float) -> F.Column:
    """Posterior mean of a group of n documents with this sum of scores."""
    return (F.col("total") + strength * prior) / (F.col("n") + strength)


def _strength(groups: DataFrame, mean: float) -> float:
    """Documents that the prior counts for: large if groups hardly differ."""
    row = groups.agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.pow(F.col("total") / F.col("n") - mean, 2)).alias("between"),
                     F.sum("squares").alias("squares"), F.count("*").alias("groups")).first()
    if not row.n:
        return 1.0
    within = max(row.squares / row.n - mean * mean - row.between / row.n, 1e-9)
    spread = max(row.between / row.n - within * row.groups / row.n, 1e-9)
    return min(within / spread, 1e6)


def judged(docs: DataFrame, labels: DataFrame, targets: Sequence[str], host: F.Column, path: F.Column,
           keep: Sequence[str] = ("doc_id",), doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The columns in keep and for each target (a 0/1 column of labels) the
    document's evidence, site posterior and own posterior."""
    known = labels.select(doc_id, *targets).dropna().dropDuplicates([doc_id]).orderBy(F.xxhash64(doc_id)).limit(SAMPLE)

    def learn(batch: pa.RecordBatch):
        for start, texts in chunks(batch["body"]):
            yield {n: batch[n].slice(start, len(texts)) for n in targets} | {
                "features": [f.astype(np.int32).tobytes() for f in features(texts)]}

    kinds = dict(known.dtypes)
    # A label may meet repeated documents; the limit holds for those too.
    sample = map_rows(docs.select(doc_id, text_bytes(text).alias("body")).join(F.broadcast(known), doc_id).limit(SAMPLE), learn,
                      ", ".join(f"`{t}` {kinds[t]}" for t in targets) + ", features binary").collect()
    rows = [np.frombuffer(r.features, np.int32).astype(np.int64) for r in sample]
    models = np.stack([fitted(rows, np.array([float(r[t]) for r in sample])) for t in targets], axis=1)

    def score(batch: pa.RecordBatch):
        for start, texts in chunks(batch["body"]):
            logits = np.stack([models[f].sum(axis=0) + models[-1] for f in features(texts)])
            yield {n: batch[n].slice(start, len(texts)) for n in batch.schema.names if n != "body"} | {
                f"{t}_evidence": np.clip(logits[:, k], -12, 12) for k, t in enumerate(targets)}

    named = docs.select(*keep, host.cast("string").alias("__host"), path.cast("string").alias("__path"), text_bytes(text).alias("body"))
    out = written(map_rows(named, score, ", ".join(f"`{n}` {t}" for n, t in named.dtypes if n != "body")
                           + "".join(f", {t}_evidence double" for t in targets)), "evidence")
    for target in targets:
        chance = 1 / (1 + F.exp(-F.col(f"{target}_evidence")))
        paths = out.groupBy("__host", "__path").agg(F.count("*").alias("n"), F.sum(chance).alias("total"), F.sum(chance * chance).alias("squares"))
        hosts = paths.groupBy("__host").agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("squares").alias("squares"))
        whole = hosts.agg(F.sum("total") / F.sum("n")).first()[0]
        mean = 0.5 if whole is None else min(max(whole, 1e-6), 1 - 1e-6)
        above = hosts.select(F.col("__host").alias("h"), _shrunk(hosts, F.lit(mean), _strength(hosts, mean)).alias("prior"))
        sites = paths.join(above, F.col("__host").eqNullSafe(F.col("h"))).select(
            F.col("__host").alias("h"), F.col("__path").alias("p"), _shrunk(paths, F.col("prior"), _strength(paths, mean)).alias(f"{target}_site"))
        odds = F.log(F.col(f"{target}_site") / (1 - F.col(f"{target}_site"))) - float(np.log(mean / (1 - mean)))
        out = out.join(sites, F.col("__host").eqNullSafe(F.col("h")) & F.col("__path").eqNullSafe(F.col("p"))).drop("h", "p").withColumn(
            target, 1 / (1 + F.exp(-F.col(f"{target}_evidence") - odds)))
    return out.drop("__host", "__path")
