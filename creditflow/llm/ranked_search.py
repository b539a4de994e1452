"""The best documents for each text of a query set, by a BM25-like score.

A term is a longest run of ASCII letters and digits and of characters beyond ASCII;
only A-Z are lower-cased. A term that df of the N documents with terms hold weighs
w = floor(1000 * ln((2N + 2) / (2df + 1))). A document with n terms, of L in all, has
the length factor m = 75 + 25nN div L, and each of a query's terms (repeats count)
that it holds tf times adds w * (10^9 * tf div (1000 * tf + 12 * m)).

The terms are dealt to owners by how common they are. Bundles of queries, one per
block of documents, pass the owners in turn, rare terms first; each owner adds what
its terms contribute to the bundle's accumulators (query, document, score so far).
An accumulator is dropped once it cannot reach the block's best scores even with
all terms still to come, and a query takes up no new documents once their remaining
terms cannot; neither can change the result. Scores are whole numbers throughout.

Texts without a term (also NULL) neither find nor are found. Repeated rows are
documents or queries of their own. Equal scores rank by the least doc_id, NULL last.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.llm.filters import Filter, filter_of
from creditflow.llm.staging import map_rows, text_bytes, written
from creditflow.llm.textbatch import Runs, chunks

OWNERS = (1 / 256, 1 / 16, 1.0)  # the largest share of documents that an owner's terms occur in
BLOCK_BITS = 14  # documents a block: memory for one bundle grows with this
QUERIES = 256  # queries a bundle, about

_CODE = np.arange(256)
_LETTER = (_CODE >= 128) | ((_CODE >= 48) & (_CODE < 58)) | ((_CODE >= 97) & (_CODE < 123))


def term_counts(texts: list[bytes], wanted: Filter | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The number of terms of each text, and its distinct terms (text number, hash,
    occurrences), only those that wanted may hold."""
    data = np.frombuffer(b"\n".join([*texts, b""]).lower(), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_LETTER[data].view(np.int8), prepend=0, append=0))
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), edges[::2], side="right")
    term = Runs(data).hashes(edges[::2], edges[1::2]).view(np.int64)
    lengths = np.bincount(text, minlength=len(texts))
    if wanted is not None:
        held = wanted.may_hold(term)
        text, term = text[held], term[held]
    order = np.lexsort((term, text))
    text, term = text[order], term[order]
    first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (term[1:] != term[:-1]))) if len(text) else text
    return lengths, text[first], term[first], np.diff(first, append=len(text))


def _counter(wanted: Filter | None = None):
    """Adds each row's number of terms, and its distinct terms with their occurrences."""
    def count(batch: pa.RecordBatch):
        for start, texts in chunks(batch["body"]):
            lengths, text, term, times = term_counts(texts, wanted)
            ends = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
            yield {n: batch[n].slice(start, len(texts)) for n in batch.schema.names if n != "body"} | {
                "length": lengths, "terms": pa.ListArray.from_arrays(ends, pa.array(term)),
                "times": pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32)))}
    return count


def _occurrences(counted: DataFrame, *columns: str) -> DataFrame:
    return counted.select(*columns, F.explode(F.arrays_zip("terms", "times")).alias("t")).select(
        *columns, F.col("t.terms").alias("term"), F.col("t.times").alias("times"))


def contribute(scores: np.ndarray, postings: tuple[np.ndarray, ...], terms: pd.DataFrame) -> None:
    """Add to scores (queries by documents) what the postings (term, place, factor)
    add for the queries' terms (term, query, weight)."""
    order = np.argsort(postings[0], kind="stable")
    held, place, factor = (x[order] for x in postings)
    terms = terms.sort_values("term")
    known, start = np.unique(terms["term"].to_numpy(), return_index=True)
    end = np.append(start[1:], len(terms))
    low, high = np.searchsorted(held, known, side="left"), np.searchsorted(held, known, side="right")
    query, weight = terms["query"].to_numpy(), terms["weight"].to_numpy()
    common = 16 * (high - low) > scores.shape[1]  # at most 16 times as many as a document has terms
    for i in np.flatnonzero((high > low) & ~common).tolist():
        some, docs = slice(start[i], end[i]), slice(low[i], high[i])
        scores[np.ix_(query[some], place[docs])] += weight[some, None] * factor[docs]
    common = np.flatnonzero(common)
    weights, factors = np.zeros((len(scores), len(common))), np.zeros((len(common), scores.shape[1]))
    for k, i in enumerate(common.tolist()):
        weights[query[start[i]:end[i]], k] = weight[start[i]:end[i]]
        factors[k, place[low[i]:high[i]]] = factor[low[i]:high[i]]
    if weights.sum(axis=1).max(initial=0) * factors.max(initial=0) >= 2**53:  # doubles would round
        weights, factors = weights.astype(np.int64), factors.astype(np.int64)
    scores += (weights @ factors).astype(np.int64)


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().astype(np.int64)


def _passed(owner: int, best: int):
    """What an owner does with the bundle of a block: takes its postings and the
    bundle's rows, one a query, and returns the rows for the next owner. terms holds the
    query's terms still to come: owner, term, weight and the most that the term adds to
    a document, four by four."""
    def run(postings: pa.Table, bundle: pa.Table) -> pa.Table:
        count = len(bundle)
        sizes, held = (np.array(bundle[c].combine_chunks().value_lengths()) for c in ("terms", "places"))
        terms = pd.DataFrame(_flat(bundle["terms"]).reshape(-1, 4), columns=["owner", "term", "weight", "most"])
        terms["query"] = np.repeat(np.arange(count), sizes // 4)
        own, later = terms[terms["owner"] == owner], terms[terms["owner"] > owner]
        found = tuple(_flat(postings[c]) for c in ("term", "place", "factor"))
        place = _flat(bundle["places"])
        scores = np.zeros((count, max(found[1].max(initial=0), place.max(initial=0)) + 1), dtype=np.int64)
        scores[np.repeat(np.arange(count), held), place] = _flat(bundle["scores"])
        taking = bundle["taking"].to_numpy()
        known = (scores > 0) | taking[:, None]
        contribute(scores, found, own)
        scores *= known
        rest = np.zeros(count, dtype=np.int64)
        np.add.at(rest, later["query"].to_numpy(), later["most"].to_numpy())
        least = np.ones(count, dtype=np.int64)
        if best <= scores.shape[1]:
            least = np.maximum(np.partition(scores, -best, axis=1)[:, -best], 1)
        row, place = np.nonzero((scores > 0) & (scores + rest[:, None] >= least[:, None]))
        score = scores[row, place]
        if owner == len(OWNERS) - 1:  # equal scores rank by place
            order = np.lexsort((place, -score, row))
            row, place, score = row[order], place[order], score[order]
            kept = np.arange(len(row)) - np.searchsorted(row, row) < best
            row, place, score = row[kept], place[kept], score[kept]
        ends = pa.array(np.searchsorted(row, np.arange(count + 1)), pa.int32())
        left = pa.array(np.append(0, np.cumsum(4 * np.bincount(later["query"], minlength=count))), pa.int32())
        return pa.table({
            **{c: bundle[c] for c in ("bundle", "block", "query")}, "taking": taking & (rest >= least),
            "terms": pa.ListArray.from_arrays(left, pa.array(later[["owner", "term", "weight", "most"]].to_numpy().ravel())),
            "places": pa.ListArray.from_arrays(ends, pa.array(place)), "scores": pa.ListArray.from_arrays(ends, pa.array(score))})
    return run


def _packed(common: np.ndarray, owners: np.ndarray, total: int, length: int):
    """Documents with their terms as postings: a row for each owner and block of a
    batch. common: the terms of all owners but the first, sorted, with their owners."""
    def pack(batch: pa.RecordBatch):
        times, term = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("times", "terms"))
        sizes = batch["terms"].value_lengths().to_numpy()
        norm = np.repeat(75 + 25 * batch["length"].to_numpy() * total // length, sizes)
        at = np.repeat(batch["at"].to_numpy(), sizes)
        near = np.minimum(np.searchsorted(common, term), max(len(common) - 1, 0))
        owner = np.where(common[near] == term, owners[near], 0) if len(common) else np.zeros_like(term)
        order = np.lexsort((at >> BLOCK_BITS, owner))
        owner, at, term, factor = (x[order] for x in (owner, at, term, 10**9 * times // (1000 * times + 12 * norm)))
        block = at >> BLOCK_BITS
        starts = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (block[1:] != block[:-1]))) if len(at) else at
        ends = pa.array(np.append(starts, len(at)), pa.int32())
        yield {"owner": owner[starts], "block": block[starts]} | {
            name: pa.ListArray.from_arrays(ends, pa.array(values)) for name, values in
            (("term", term), ("place", at & ((1 << BLOCK_BITS) - 1)), ("factor", factor))}
    return pack


BUNDLE = ("bundle long, block long, query long, taking boolean, terms array<long>, places array<long>, scores array<long>")


def best_documents(queries: DataFrame, docs: DataFrame, best: int = 20, query_id: str = "item_id", doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Per query its best documents with a score above 0: query_id, rank (from 1), doc_id
    and score."""
    counts = "length long, terms array<long>, times array<int>"
    asked = written(map_rows(
        queries.select(F.col(query_id).alias("id"), F.monotonically_increasing_id().alias("query"), text_bytes(text).alias("body")),
        _counter(), f"id {dict(queries.dtypes)[query_id]}, query long, {counts}").where("length > 0"), "queries")
    wanted = filter_of(_occurrences(asked).select("term").distinct(), "term")
    # Numbered in the order of their ids, so that equal scores within a block rank by place.
    counted = written(map_rows(
        docs.select(F.col(doc_id).alias("id"), text_bytes(text).alias("body")), _counter(wanted),
        f"id {dict(docs.dtypes)[doc_id]}, {counts}").where("length > 0").sortWithinPartitions(F.asc_nulls_last("id"))
        .withColumn("at", F.monotonically_increasing_id()), "term-counts")
    total, length = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(1))).first()
    bundles = -(-asked.count() // QUERIES)

    factor = F.expr(f"1000000000L * times div (1000L * times + 12L * (75L + 25L * length * {total}L div {length}L))")
    weight = F.floor(1000 * F.log(F.lit(2.0 * total + 2) / (2 * F.col("df") + 1)))
    terms = written(_occurrences(counted, "length").groupBy("term").agg(F.count("*").alias("df"), F.max(factor).alias("most")).select(
        "term", weight.alias("weight"), "most",
        sum((F.col("df") > share * total).cast("long") for share in OWNERS[:-1]).alias("owner")), "terms")
    # Fewer than 256 times as many terms as a document has on average: a share of 1/256 each.
    common = terms.where("owner > 0").select("term", "owner").orderBy("term").toArrow()
    postings = written(map_rows(counted.drop("id"), _packed(common["term"].to_numpy(), common["owner"].to_numpy(), total, length),
                                "owner long, block long, term array<long>, place array<long>, factor array<long>"), "postings")
    worth = F.col("weight") * F.col("times")
    lists = _occurrences(asked, "query").join(terms, "term").groupBy("query").agg(
        F.flatten(F.collect_list(F.array("owner", "term", worth, worth * F.col("most")))).alias("terms")).withColumn(
        "bundle", F.pmod(F.xxhash64("query"), F.lit(max(bundles, 1))))
    block = F.shiftright("at", BLOCK_BITS)
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(bundles, 1) - 1).cast("long"))).alias("bundle")
    none = F.array().cast("array<long>")
    carried = counted.select(block.alias("block")).distinct().select("block", every).join(lists, "bundle").select(
        "bundle", "block", "query", F.lit(True).alias("taking"), "terms", none.alias("places"), none.alias("scores"))
    for owner in range(len(OWNERS)):
        own = postings.where(F.col("owner") == owner).select(every, "block", "term", "place", "factor")
        carried = own.groupBy("bundle", "block").cogroup(carried.groupBy("bundle", "block")).applyInArrow(_passed(owner, best), BUNDLE)

    found = carried.select("query", "block", F.explode(F.arrays_zip("places", "scores")).alias("f")).select(
        "query", (F.shiftleft("block", BLOCK_BITS) + F.col("f.places")).alias("at"), F.col("f.scores").alias("score")).join(
        counted.select("at", F.col("id").alias("doc")), "at")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc"), "at")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).join(
        asked.select("query", "id"), "query").select(F.col("id").alias(query_id), "rank", F.col("doc").alias(doc_id), "score")
