"""Fixity audit of web archives: find damaged records by comparing hash trees.

An archive is a table of WARC records with their file and byte offset. Each
record is a leaf. A node covers an offset range of its file, 256 times as long as
its children's, and hashes them in order; the root of a file covers all of it.
Two replicas compare roots first and then only the children of nodes that
differ, down to the records.

A record without a page (NULL) has an empty body. Rows with a NULL file or offset
belong to no archive and are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.llm.staging import written

FIRST_BITS, STEP_BITS = 16, 8  # the lowest nodes cover 64 KiB
FILE_BITS = 40


def warc_records(pages: DataFrame, files: int, page_id: str = "page_id", url: str = "url", body: str = "html") -> DataFrame:
    """Pages as WARC resource records: page_id, file, start (byte offset) and record."""
    payload = F.coalesce(F.col(body).cast("binary"), F.lit(b""))
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), F.lit("WARC-Type: resource"),
                       F.concat(F.lit("WARC-Target-URI: "), F.coalesce(url, F.lit(""))),
                       F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.sha2(payload, 256)),
                       F.concat(F.lit("Content-Length: "), F.octet_length(payload)), F.lit(""), F.lit(""))
    records = pages.select(F.col(page_id).alias("page_id"), F.pmod(F.xxhash64(page_id, url), F.lit(files)).alias("file"),
                           F.concat(head.cast("binary"), payload, F.lit(b"\r\n\r\n")).alias("record"))
    placed = records.withColumn("size", F.octet_length("record").cast("long"))
    # A file has a bounded size, so its records fit one sort.
    before = Window.partitionBy("file").orderBy("page_id", F.xxhash64("record")).rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0).cast("long"))).drop("size")


def _hashed(children: DataFrame, bits: int) -> DataFrame:
    """Nodes over offset ranges of 2^bits bytes: file, start, digest."""
    parts = F.sort_array(F.collect_list(F.struct("start", "digest")))
    return children.groupBy("file", F.shiftright("start", bits).alias("range")).agg(parts.alias("parts")).select(
        "file", F.shiftleft("range", bits).alias("start"),
        F.sha2(F.array_join(F.transform("parts", lambda p: F.concat_ws(":", p["start"], p["digest"])), "|"), 256).alias("digest"))


def tree(records: DataFrame) -> list[DataFrame]:
    """The levels of the hash tree, records first and file roots last."""
    leaves = records.where("file is not null and start is not null").select("file", "start", F.sha2("record", 256).alias("digest"))
    # Records that claim the same place are one leaf.
    levels = [written(leaves.groupBy("file", "start").agg(F.sha2(F.array_join(F.sort_array(F.collect_list("digest")), "|"), 256)
                                                          .alias("digest")), "leaves")]
    for bits in [*range(FIRST_BITS, FILE_BITS, STEP_BITS), 62]:
        levels.append(written(_hashed(levels[-1], bits), "nodes"))
    return levels


def audit(archive: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ: file, start, and fault (changed, missing or added in the replica)."""
    ours, theirs = tree(archive), tree(replica)
    bits = [*range(FIRST_BITS, FILE_BITS, STEP_BITS), 62]
    wrong = None
    for level in range(len(ours) - 1, -1, -1):
        sides = [side[level] for side in (ours, theirs)]
        if wrong is not None:
            parent = F.shiftleft(F.shiftright("start", bits[level]), bits[level])
            above = wrong.select("file", F.col("start").alias("parent"))
            sides = [side.withColumn("parent", parent).join(above, ["file", "parent"], "left_semi") for side in sides]
        a, b = (side.select("file", "start", F.col("digest").alias(name)) for side, name in zip(sides, ("ours", "theirs"), strict=True))
        wrong = written(a.join(b, ["file", "start"], "full").where("not (ours <=> theirs)"), "mismatches")
    return wrong.select("file", "start", F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "added")
                        .otherwise("changed").alias("fault"))
