"""A uniform random shuffle of rows into shards whose sizes differ by at most one.

The rows are written once, which fixes their order, and cut into blocks. For
every block and shard the number of rows that go from one to the other is drawn
from the exact (multivariate hypergeometric) law of a uniform shuffle. Rows are
permuted within their block and dealt out by these numbers, then permuted again
within their shard. No task sorts more than about a block.

The draws depend on the seed alone, and lost tasks repeat the same choice. Any
value, NULL and repeated rows included, may stand in any column.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.llm.staging import written

BLOCK_ROWS = 1 << 17


def drawn(marked: int, others: int, sample: int, rng: np.random.Generator) -> int:
    """How many marked rows a sample without replacement holds, for populations of
    any size: inverts the distribution around its mode."""
    low, high = max(0, sample - others), min(sample, marked)
    total = marked + others
    if low == high:
        return low
    mode = min(high, max(low, (sample + 1) * (marked + 1) // (total + 2)))
    share = marked / total
    reach = int(12 * np.sqrt(sample * share * (1 - share)) + 40)
    values = np.arange(max(low, mode - reach), min(high, mode + reach) + 1, dtype=np.float64)
    k = values[:-1]
    steps = np.log(marked - k) + np.log(sample - k) - np.log(k + 1) - np.log(others - sample + k + 1)
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.cumsum(np.exp(logs - logs.max()))
    return int(values[min(np.searchsorted(chances, rng.random() * chances[-1], side="right"), len(values) - 1)])


def communication(blocks: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each block sends to each shard."""
    rng = np.random.default_rng(seed)
    total = sum(blocks)
    free = [total // shards + (s < total % shards) for s in range(shards)]
    out = np.zeros((len(blocks), shards), dtype=np.int64)
    for b, size in enumerate(blocks):
        rest = sum(free)
        for s in range(shards):
            rest -= free[s]
            out[b, s] = drawn(free[s], rest, size, rng)
            size -= int(out[b, s])
            free[s] -= int(out[b, s])
    return out


def shuffled(rows: DataFrame, shards: int, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The rows with two more columns: shard, from 0, and slot, gapless from 0 in it."""
    spark = rows.sparkSession
    names = [f"c{k}" for k in range(len(rows.columns))]
    fixed = written(rows.toDF(*names).withColumn("at", F.monotonically_increasing_id()), "rows")
    # Ids count up within each written part; a part has over 2^33 between it and the next.
    fixed = fixed.withColumn("block", F.floor(F.col("at") / block_rows))
    sizes = fixed.groupBy("block").count().orderBy("block").collect()
    sent = communication([r["count"] for r in sizes], shards, seed)
    ends = [(r.block, [int(x) for x in np.cumsum(row)]) for r, row in zip(sizes, sent, strict=True)]
    table = spark.createDataFrame(ends, "block long, ends array<long>")
    local = F.row_number().over(Window.partitionBy("block").orderBy(F.xxhash64(F.lit(seed), "at"), "at"))
    dealt = (fixed.withColumn("place", local).join(table, "block")
             .withColumn("shard", F.size(F.filter("ends", lambda end: end < F.col("place")))))
    # A random key orders each shard; its first bits split the shard into bins.
    bins = max(1, -(-sum(r["count"] for r in sizes) // (shards * block_rows)))
    dealt = dealt.withColumn("key", F.xxhash64(F.lit(seed + 1), "at")).withColumn("bin", F.pmod("key", F.lit(bins)))
    if bins == 1:
        before = F.lit(0)
    else:
        counts = dealt.groupBy("shard", "bin").count()
        table = counts.withColumn("before", F.sum("count").over(
            Window.partitionBy("shard").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1))).drop("count")
        dealt = dealt.join(table, ["shard", "bin"])
        before = F.coalesce("before", F.lit(0))
    slot = F.row_number().over(Window.partitionBy("shard", "bin").orderBy("key", "at")) - 1 + before
    return dealt.withColumn("slot", slot.cast("long")).select(
        *[F.col(n).alias(c) for n, c in zip(names, rows.columns, strict=True)], "shard", "slot")
