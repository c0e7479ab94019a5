"""Exact copies of texts, found with an extendible-hash index on shared files.

A text's 64-bit hash is its key.  The directory starts as one bucket for all
keys; while a bucket holds too many, the directory doubles and the bucket is
split by the next bit.  Each bucket is then a range of keys.  Texts are read
once, for their keys and SHA-256 digests; an entry of the index has both, so
texts that share a key are told apart by their digests and chained.  Entries
are sorted by bucket and key over all tasks, and a task may own part of a
bucket or several, but all entries of a key.  The shared folder gets one entry
for each distinct text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.shared import saved


def directory(counts: dict[int, int], bits: int, capacity: int) -> list[tuple[int, int]]:
    """``(first cell, local depth)`` of each bucket, in key order.

    ``counts`` has the number of keys by their upper ``bits`` bits (the
    cells).  A bucket of local depth d holds ``2 ** (bits - d)`` cells.
    """
    done, open_buckets = [], [(0, 0)]
    while open_buckets:
        first, depth = open_buckets.pop()
        cells = 1 << (bits - depth)
        held = sum(counts.get(c, 0) for c in range(first, first + cells)) if depth else sum(counts.values())
        if held <= capacity or depth == bits:
            done.append((first, depth))
        else:
            open_buckets += [(first, depth + 1), (first + cells // 2, depth + 1)]
    return sorted(done)


def _digest(text: str):
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def _keyed(docs: DataFrame, text: str) -> DataFrame:
    """``doc_id, key, text_sha256`` of every row."""
    return docs.select("doc_id", F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("key"), _digest(text).alias("text_sha256"))


def build_index(keyed: DataFrame, capacity: int = 100_000) -> DataFrame:
    """The index: one row for each distinct text, written to the shared folder bucket by bucket.

    ``chain`` numbers different texts of one key; ``keep_id`` is the largest
    doc_id of the text and ``group_size`` its number of rows.  ``keyed`` has
    ``doc_id, key, text_sha256`` of every row; ``capacity`` is the most keys a
    bucket may hold.
    """
    bits = max(1, (keyed.count() // capacity).bit_length() + 3)
    cell = f"CAST(shiftrightunsigned(key, {64 - bits}) AS INT)"
    keys = keyed.select("key").distinct()
    counts = {r.cell: r.n for r in keys.selectExpr(f"{cell} AS cell").groupBy("cell").agg(F.count("*").alias("n")).collect()}
    buckets = directory(counts, bits, capacity)
    owners = [k for k, (_, depth) in enumerate(buckets) for _ in range(1 << (bits - depth))]
    texts = keyed.groupBy("key", "text_sha256").agg(
        F.max(F.col("doc_id").cast("long")).alias("keep_id"), F.count("*").alias("group_size")
    )
    placed = texts.withColumn("bucket", F.get(F.lit(owners), F.expr(cell))).repartitionByRange("bucket", "key")
    chain = "row_number() OVER (PARTITION BY bucket, key ORDER BY text_sha256) - 1 AS chain"
    return saved(placed.selectExpr("bucket", "key", chain, "keep_id", "group_size", "text_sha256"), "text-index")


def exact_copies(docs: DataFrame, text: str = "text", capacity: int = 100_000) -> DataFrame:
    """For every row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of rows with the same text the one with the largest doc_id stays.  A null
    text counts as empty, and a null doc_id as smaller than any other.  Of
    rows that repeat doc_id and text, one stays.
    """
    copy = "row_number() OVER (PARTITION BY doc_id, key, text_sha256 ORDER BY key) AS copy"
    keyed = saved(_keyed(docs, text).selectExpr("*", copy), "text-keys")
    index = build_index(keyed, capacity).drop("bucket", "chain")
    found = keyed.join(index, ["key", "text_sha256"])
    return found.select(
        "doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id AND copy = 1").alias("kept"), "text_sha256"
    )


def drop_exact_copies(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text: that of the largest doc_id."""
    index = build_index(saved(_keyed(docs, text), "text-keys"))
    # Digest and id in one column, so that whole rows are shuffled once for the join and the rows that repeat both.
    kept = index.select(F.concat_ws(" ", "text_sha256", F.col("keep_id").cast("string")).alias("_own"))
    marked = docs.withColumn("_own", F.concat_ws(" ", _digest(text), F.col("doc_id").cast("long").cast("string")))
    return marked.join(kept, "_own", "left_semi").dropDuplicates(["_own"]).drop("_own")
