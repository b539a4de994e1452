"""Connected components of large graphs, and exact checks inside loose clusters.

A near-duplicate search first links whatever may be similar (a loose graph with
few links a node), then checks each loose cluster exactly. Both steps move only
nodes that have a link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.staging import dropped, written

BLOCK, BLOCK_BYTES = 4096, 1 << 25


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots themselves, root being the
    smallest node of the component. links: two long columns a and b.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then does the same with its smaller ones.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                    .distinct(), "links")
    while not _is_star(edges):
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        large = (both.join(least, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.least("node", "least").alias("root")).distinct())
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (large.join(least, "node").where("root <> least")
                 .select(F.col("root").alias("node"), F.col("least").alias("root"))
                 .unionByName(least.withColumnRenamed("least", "root")))
        before, edges = edges, written(small.distinct(), "links")
        dropped(before)
    return edges


def _is_star(edges: DataFrame) -> bool:
    """Whether each node has one root and no root has one itself."""
    ends = edges.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("root").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where(
        "up > 1 or up = 1 and down = 1").isEmpty()


def in_blocks(members: DataFrame) -> DataFrame:
    """The members (cluster, node, body) of clusters of two or more, each with its
    own block and, row by row, every block to compare it with."""
    sizes = members.groupBy("cluster").agg(F.count("*").alias("count"), F.sum(F.octet_length("body")).alias("bytes"))
    blocks = sizes.where("count > 1").select(
        "cluster", F.ceil(F.greatest(F.col("count") / BLOCK, F.col("bytes") / BLOCK_BYTES)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    return members.join(blocks, "cluster").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))


def checked(members: DataFrame, link: Callable[[np.ndarray, list[bytes]], Iterator[tuple[int, int]]]) -> DataFrame:
    """Confirmed links (a, b) among the members of each loose cluster.

    members: cluster long, node long, body binary, one row a node. link gets the
    nodes and bodies of a cluster and yields index pairs that connect all that
    belongs together. A cluster of over BLOCK members or BLOCK_BYTES bytes is cut into
    blocks and each pair of blocks is checked on its own, so that no task holds more
    than two.
    """
    dealt = (in_blocks(members).withColumn("task", F.xxhash64("cluster", F.least("own", "other"), F.greatest("own", "other")))
             .select("task", "node", "body"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in by_task(batches):
            nodes = rows["node"].to_numpy()
            pairs = list(link(nodes, rows["body"].to_pylist()))
            if pairs:
                a, b = np.array(pairs).T
                yield pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b])], names=["a", "b"])

    return dealt.repartition("task").sortWithinPartitions("task").mapInArrow(run, "a long, b long")


def by_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each task value, as one table; rows arrive sorted by task."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        task = batch["task"].to_numpy()
        starts = np.flatnonzero(np.append(True, task[1:] != task[:-1])) if len(task) else task
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(task)], strict=True):
            if kept and kept[-1]["task"][0].as_py() != task[start]:
                yield pa.Table.from_batches(kept)
                kept = []
            kept.append(batch.slice(start, end - start))
    if kept:
        yield pa.Table.from_batches(kept)


def reach(count: int, matches: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Index pairs that span each component of count items. matches(i, rest) says
    which of rest are linked with i; items already reached are not asked again."""
    rest = np.arange(count)
    while len(rest):
        start, rest = int(rest[0]), rest[1:]
        frontier = [start]
        while frontier and len(rest):
            item = frontier.pop()
            found = matches(item, rest)
            frontier.extend(rest[found].tolist())
            yield from ((start, int(i)) for i in rest[found])
            rest = rest[~found]
