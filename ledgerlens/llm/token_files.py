"""Token ids of a corpus in compressed files, in the order of doc_id.

A file is a Parquet table with one row for each run of whole documents:
``part`` and ``run`` number the runs in order, ``doc_ids`` and ``doc_tokens``
list the documents, and ``data`` holds their ids as blocks of the range coder,
each with its own models and checksum.  Spark commits the files, so a task that
is run again never leaves half a file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.range_coder import decode_blocks, encode_blocks
from ledgerlens.llm.word_tokens import slices_by_size, word_tokenizer

RUN_TYPE = "part int, run int, doc_ids array<long>, doc_tokens array<long>, n_tokens long, data binary"
TOKENS_TYPE = "part int, run int, doc_id long, start long, n_tokens long, ids_crc32 long"


def _encoded(batches: Iterator, tokenizer: str, end_id: int, chars: int) -> Iterator:
    import pyarrow as pa
    from pyspark import TaskContext

    part, run = TaskContext.get().partitionId(), 0
    encoder = word_tokenizer(tokenizer)
    types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary()]
    names = [x.split()[0] for x in RUN_TYPE.split(", ")]
    for batch in batches:
        doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for lo, hi in slices_by_size(texts, chars):
            ids, lengths = encoder.encode(texts[lo:hi])
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            row = (part, run, doc_ids[lo:hi], lengths + 1, len(ids), b"".join(encode_blocks(ids)))
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)
            run += 1


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, run_chars: int = 12_000_000) -> None:
    """Writes the ids of every whole text, each closed by ``end_id``, to ``path`` in ascending order of doc_id.

    ``tokenizer`` is the path of a vocabulary whose tokens never span white
    space.  A null or empty text has only the closing id; null doc_ids come
    first, and repeated ones lie side by side.
    """
    ordered = docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").repartitionByRange("doc_id")
    encode = partial(_encoded, tokenizer=tokenizer, end_id=end_id, chars=run_chars)
    ordered.sortWithinPartitions("doc_id").mapInArrow(encode, RUN_TYPE).write.parquet(path)


def _decoded(batches: Iterator, with_ids: bool) -> Iterator:
    import pyarrow as pa

    types = [pa.int32(), pa.int32(), *[pa.int64()] * 4, *[pa.list_(pa.int32())] * with_ids]
    names = [x.split()[0] for x in TOKENS_TYPE.split(", ")] + ["ids"] * with_ids
    for batch in batches:
        for row in batch.to_pylist():
            ids = decode_blocks([row["data"]])[0].astype("<u4")
            ends = np.cumsum(row["doc_tokens"])
            texts = np.split(ids, ends[:-1])
            n = len(texts)
            columns = [[row["part"]] * n, [row["run"]] * n, row["doc_ids"], ends - row["doc_tokens"], row["doc_tokens"]]
            columns += [[zlib.crc32(t) for t in texts]] + [[t.astype(np.int32) for t in texts]] * with_ids
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def read_tokens(spark, path: str, with_ids: bool = True) -> DataFrame:
    """One row for each document of the files in ``path``.

    ``start`` counts the ids of all documents before it; ``ids`` are its own.
    A block whose ids don't match its checksum fails the read.
    """
    runs = spark.read.parquet(path)
    totals = runs.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_part_start"))
    inside = Window.partitionBy("part").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("part", "run", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)).alias("_run_start"))
    schema = TOKENS_TYPE + ", ids array<int>" * with_ids
    texts = runs.select("part", "run", "doc_ids", "doc_tokens", "data").mapInArrow(partial(_decoded, with_ids=with_ids), schema)
    placed = texts.join(starts.join(parts, "part"), ["part", "run"])
    return placed.withColumn("start", F.expr("start + _run_start + _part_start")).drop("part", "run", "_run_start", "_part_start")
