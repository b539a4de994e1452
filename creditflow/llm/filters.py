"""A hashed membership filter, to leave out rows before a join.

The filter never misses a member. It has 16 places a member, up to a fixed size;
a set too large for that fills it up and lets more rows through to the join, which
stays exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.textbatch import mix

FEWEST_BITS, MOST_BITS = 16, 29  # of a place: the filter has at most 64 MB
PER_MEMBER = 16


class Filter(NamedTuple):
    """Which places are taken, as bits; a value's place is the top of its hash."""

    words: np.ndarray
    bits: int

    def may_hold(self, values: np.ndarray) -> np.ndarray:
        """Whether each value may be a member; a False is certain."""
        place = mix(values.astype(np.int64).view(np.uint64)) >> np.uint64(64 - self.bits)
        return (self.words[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def filter_of(df: DataFrame, column: str) -> Filter:
    """The filter of a long column, put together from the tasks' parts."""
    members = df.select(F.col(column).alias("value"))
    bits = int(np.clip(np.ceil(np.log2(PER_MEMBER * members.count() + 1)), FEWEST_BITS, MOST_BITS))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.unique(mix(batch["value"].to_numpy().view(np.uint64)) >> np.uint64(64 - bits)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(place >> 6), pa.array((place & 63).astype(np.int32))], names=["word", "bit"])

    found = members.mapInArrow(places, "word long, bit int").groupBy("word").agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
    words = np.zeros(1 << (bits - 6), dtype=np.int64)
    words[found["word"].to_numpy()] = found["bits"].to_numpy()
    return Filter(words.view(np.uint64), bits)


def likely(df: DataFrame, column: str, members: Filter) -> DataFrame:
    """The rows whose value may be a member."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(members.may_hold(batch[column].to_numpy())))

    return df.mapInArrow(run, df.schema)
