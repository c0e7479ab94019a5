"""Packing documents into training sequences of equal attention cost.

A sequence costs one part for each token, and one for each pair of tokens of
the same document, so long documents weigh more than their length.  Within a
task's stretch of documents, the longest goes first, each to the cheapest
sequence with room for it.  Only what finds no room anywhere is cut, so all
sequences of a stretch but a few are full.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from ledgerlens.llm.word_tokens import slices_by_size, word_tokenizer

PIECE_TYPE = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>"
)


def pack(lengths: np.ndarray, capacity: int, pair_cost: float = 1 / 2048) -> list[tuple[int, int, int, int, int]]:
    """``(document, start, length, sequence, offset)`` of each piece; the pieces hold every token once.

    ``pair_cost`` is the cost of a pair of tokens of one document, that of a token being 1.
    """
    pieces = []
    full = lengths // capacity
    number = int(full.sum())
    sequence = 0
    for doc in np.flatnonzero(full):
        for k in range(full[doc]):
            pieces.append((int(doc), k * capacity, capacity, sequence, 0))
            sequence += 1
    rest = lengths - full * capacity
    bins = -(-int(rest.sum()) // capacity)
    room, cost = np.full(bins, capacity), np.zeros(bins)

    def put(doc: int, start: int, length: int, at: int) -> None:
        pieces.append((doc, start, length, number + at, int(capacity - room[at])))
        room[at] -= length
        cost[at] += length + pair_cost * length * length

    for doc in np.argsort(-rest, kind="stable"):
        left = int(rest[doc])
        start = int(full[doc]) * capacity
        while left:
            costs = np.where(room >= left, cost, np.inf)
            at = int(np.argmin(costs))
            if room[at] < left:  # no sequence has room for all of it
                at = int(np.argmax(room))
            length = min(left, int(room[at]))
            put(int(doc), start, length, at)
            start, left = start + length, left - length
    return pieces


def _packed(batches: Iterator, tokenizer: str, end_id: int, capacity: int, with_ids: bool, chars: int) -> Iterator:
    import pyarrow as pa
    from pyspark import TaskContext

    sequence = TaskContext.get().partitionId() << 40
    encoder = word_tokenizer(tokenizer)
    types = [pa.int64()] * 7 + [pa.list_(pa.int32())] * with_ids
    names = [x.split()[0] for x in PIECE_TYPE.split(", ")][: len(types)]
    for batch in batches:
        doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for lo, hi in slices_by_size(texts, chars):
            ids, lengths = encoder.encode(texts[lo:hi])
            ends = np.cumsum(lengths)
            ids = np.insert(ids, ends, end_id).astype("<u4")
            lengths = lengths + 1
            begins = np.cumsum(lengths) - lengths
            rows, last = [], -1
            for doc, start, length, at, offset in pack(lengths, capacity):
                own = ids[begins[doc] + start : begins[doc] + start + length]
                row = (doc_ids[lo + doc], start, length, zlib.crc32(own), int(lengths[doc]), sequence + at, offset)
                rows.append((*row, own.astype(np.int32)) if with_ids else row)
                last = max(last, at)
            sequence += last + 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def packed(
    docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048, with_ids: bool = True, group_chars: int = 3_000_000
) -> DataFrame:
    """One row for each piece of a document: where it lies in the document and in its sequence, and its ids.

    ``tokenizer`` is the path of a vocabulary whose tokens never span white
    space; ``end_id`` closes every document, so a null or empty text is one
    token.  Documents are packed in groups of about ``group_chars`` characters
    without a shuffle, and only a group's last few sequences can have padding.
    Repeated rows are packed like any other.
    """
    pack_batches = partial(
        _packed, tokenizer=tokenizer, end_id=end_id, capacity=capacity, with_ids=with_ids, chars=group_chars
    )
    schema = PIECE_TYPE if with_ids else PIECE_TYPE.removesuffix(", ids array<int>")
    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").mapInArrow(pack_batches, schema)
