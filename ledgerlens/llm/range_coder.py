"""A context-mixing range coder for token ids, run over many blocks at once.

Blocks of one call advance in step, one id at a time, as the lanes of numpy
arrays.  Each block's contexts start empty, and it carries the number of its
ids and a checksum.

An id is predicted three ways.  Order 2 names the id that last followed the
previous two ids, order 1 the one that last followed the previous id, and
order 0 gives every id a share by its frequency.  How far orders 2 and 1 are
trusted is learned from how often they were right at the same confidence; what
they leave over goes to order 0.  The shares and frequencies are those of all
blocks of a call, and are stored with the first of them.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 1024  # shorter blocks make more lanes, which cost less an id
MAX_ID = (1 << 16) - 1
HEADER = struct.Struct("<IIII")  # bytes of tables, ids, payload bytes, crc32 of the ids as little-endian uint32

_SLOTS = 10  # bits of a context's place in the order-1 and order-2 tables
_SHARE = 12  # bits of the shares of order 2, order 1 and order 0
_PARTS = 20  # bits of the shares of ids in order 0
_NAMED = MAX_ID + 1  # stands for an id that order 2 or 1 named, and takes the whole of order 0
_ENDED = 48  # stands for the shares beyond a block's end, which cost nothing
_U = np.uint64
_WORD = _U(32)
_LEAST = _U(1 << 32)
_AFTER = np.array([1, 2, 3, 3, 0], np.uint32)  # the confidence after a right guess at each confidence, and after a wrong one


class _Contexts:
    """For each lane, the ids that last followed each context, times 4 and plus their confidence."""

    def __init__(self, lanes: int):
        self.base = np.arange(lanes) << _SLOTS
        self.last = self.before = np.zeros(lanes, np.int64)
        self.two, self.one = np.zeros((2, lanes << _SLOTS), np.uint32)

    def guesses(self) -> tuple[np.ndarray, np.ndarray]:
        mask = (1 << _SLOTS) - 1
        self.at_one = self.base + (self.last & mask)
        self.at_two = self.base + ((self.last * 1485 + self.before) & mask)
        self.said = self.two.take(self.at_two), self.one.take(self.at_one)
        return self.said

    def learn(self, ids: np.ndarray) -> None:
        entry = (ids << 2).astype(np.uint32)
        for table, at, said in zip((self.two, self.one), (self.at_two, self.at_one), self.said):
            table[at] = entry + _AFTER.take(said - entry, mode="clip")
        self.last, self.before = ids, self.last


class _Shares:
    """Where the shares of the three orders start and how wide they are, and the same for ids in order 0."""

    def __init__(self, orders: np.ndarray, ids: np.ndarray):
        self.ids = ids
        widths = np.append(orders.reshape(-1), 1 << _SHARE)
        starts = np.append((np.cumsum(orders, axis=1) - orders).reshape(-1), 0)
        sizes = np.zeros(_NAMED + 1, np.int64)
        sizes[: len(ids)] = ids
        begins = np.cumsum(sizes) - sizes
        sizes[_NAMED], begins[_NAMED] = 1 << _PARTS, 0
        self.orders, self.widths, self.starts = orders, widths.astype(_U), starts.astype(_U)
        self.sizes, self.begins = sizes.astype(_U), begins.astype(_U)

    @classmethod
    def learned(cls, orders: np.ndarray, ids: np.ndarray) -> _Shares:
        """Shares in proportion to how often each order was right, and each id left to order 0."""
        return cls(_scaled(orders + 1, 1 << _SHARE), _scaled(ids.reshape(1, -1), 1 << _PARTS)[0])

    def to_bytes(self) -> bytes:
        packed = zlib.compress(np.append(self.orders, self.ids).astype("<u4").tobytes(), 1)
        return packed + bytes(-len(packed) % 4)

    @classmethod
    def from_bytes(cls, data: bytes) -> _Shares:
        try:
            values = np.frombuffer(zlib.decompressobj().decompress(data), "<u4").astype(np.int64)
        except zlib.error as error:
            raise ValueError("the tables of a run of token ids are damaged") from error
        return cls(values[:_ENDED].reshape(-1, 3), values[_ENDED:])


def _scaled(counts: np.ndarray, total: int) -> np.ndarray:
    """Each row of ``counts`` scaled to sum up to ``total``; whatever was counted keeps at least 1."""
    seen = counts > 0
    free = total - seen.sum(axis=1, keepdims=True)
    scaled = seen + counts * free // np.maximum(counts.sum(axis=1, keepdims=True), 1)
    scaled[np.arange(len(counts)), counts.argmax(axis=1)] += total - scaled.sum(axis=1)
    return scaled


def _predicted(grid: np.ndarray, last_ids: int) -> tuple[np.ndarray, np.ndarray, _Shares]:
    """For each id of ``grid`` (one column a block), the share that it falls in and its place in order 0."""
    shares, left = np.empty(grid.shape, np.uint8), np.empty(grid.shape, np.int32)
    contexts = _Contexts(grid.shape[1])
    for step, ids in enumerate(grid):
        ids = ids.astype(np.int64)
        two, one = contexts.guesses()
        not_two = two >> 2 != ids
        new = not_two & (one >> 2 != ids)
        shares[step] = ((two & 3) * 4 + (one & 3)) * 3 + not_two + new
        left[step] = np.maximum(ids, ~new * _NAMED)
        contexts.learn(ids)
    shares[last_ids:, -1], left[last_ids:, -1] = _ENDED, _NAMED
    orders = np.bincount(shares.reshape(-1), minlength=_ENDED + 1)[:_ENDED].reshape(-1, 3)
    counts = np.bincount(left.reshape(-1), minlength=_NAMED + 1)[:_NAMED]
    return shares, left, _Shares.learned(orders, counts[: max(1, np.flatnonzero(counts).max(initial=0) + 1)])


def encode_blocks(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> list[bytes]:
    """Cuts ``ids`` (each at most 65,535) into blocks of ``block_ids``, to be joined in this order."""
    if len(ids) and int(ids.max()) > MAX_ID:
        raise ValueError(f"ids above {MAX_ID} can't be coded")
    if not len(ids):
        return []
    lanes = -(-len(ids) // block_ids)
    steps = min(block_ids, len(ids))
    counts = np.full(lanes, steps)
    counts[-1] = len(ids) - (lanes - 1) * steps
    grid = np.zeros(lanes * steps, np.uint16)
    grid[: len(ids)] = ids
    shares, left, tables = _predicted(np.ascontiguousarray(grid.reshape(lanes, steps).T), counts[-1])
    low, span = np.zeros(lanes, _U), np.full(lanes, ~_U(0))
    room = steps + steps // 16 + 4  # an id takes at most 33 bits
    out, first = np.zeros(lanes * room, np.uint32), np.arange(lanes) * room
    end = first.copy()
    for share, own in zip(shares, left):
        part = span >> _U(_SHARE)
        ahead = part * tables.starts.take(share)
        part = part * tables.widths.take(share) >> _U(_PARTS)
        ahead += part * tables.begins.take(own)
        span = part * tables.sizes.take(own)
        low += ahead
        at = end[low < ahead] - 1
        while len(at):  # the sum carries into the words before it
            out[at] += np.uint32(1)
            at = at[out[at] == 0] - 1
        at = np.flatnonzero(span < _LEAST)
        out[end[at]] = low[at] >> _WORD
        end[at] += 1
        low[at] <<= _WORD
        span[at] <<= _WORD
    out[end], out[end + 1] = low >> _WORD, low & (_LEAST - _U(1))
    blocks, lead = [], tables.to_bytes()
    for k in range(lanes):
        own = grid[k * steps : k * steps + counts[k]].astype("<u4")
        payload = out[first[k] : end[k] + 2].astype("<u4").tobytes()
        blocks.append(HEADER.pack(len(lead), len(own), len(payload), zlib.crc32(own)) + lead + payload)
        lead = b""
    return blocks


def decode_blocks(data: list[bytes]) -> list[np.ndarray]:
    """The ids of each run of blocks, as ``encode_blocks`` wrote and the caller joined them.

    Raises ValueError when a block's ids don't match its checksum.
    """
    return [np.concatenate([np.empty(0, np.uint32), *_decoded_run(blob)]) for blob in data]


def _decoded_run(blob: bytes):
    at, tables, starts, counts, sums = 0, None, [], [], []
    while at < len(blob):
        lead, n, size, crc = HEADER.unpack_from(blob, at)
        at += HEADER.size
        if lead:
            if starts:
                yield from _decoded(blob, tables, starts, counts, sums)
            tables, starts, counts, sums = _Shares.from_bytes(blob[at : at + lead]), [], [], []
        starts.append((at + lead) // 4), counts.append(n), sums.append(crc)
        at += lead + size
    if starts:
        yield from _decoded(blob, tables, starts, counts, sums)


def _decoded(blob: bytes, tables: _Shares, starts: list[int], counts: list[int], sums: list[int]):
    """The ids of blocks that share their tables; ``starts`` are the places of their payloads, in words."""
    words, at = np.frombuffer(blob, "<u4"), np.array(starts)
    code = words[at].astype(_U) << _WORD | words[at + 1]
    at += 2
    span, contexts = np.full(len(at), ~_U(0)), _Contexts(len(at))
    owner = np.repeat(np.arange(len(tables.ids), dtype=np.uint16), tables.ids)
    grid = np.empty((max(counts), len(at)), np.uint16)
    for step in range(len(grid)):
        two, one = contexts.guesses()
        share = ((two & 3) * 4 + (one & 3)) * 3
        part = span >> _U(_SHARE)
        not_two = code >= part * tables.starts.take(share + 1)
        new = code >= part * tables.starts.take(share + 2)
        share += not_two
        share += new
        code -= part * tables.starts.take(share)
        part = part * tables.widths.take(share) >> _U(_PARTS)
        ids = owner.take((code // part).view(np.int64), mode="clip").astype(np.int64)
        named = np.flatnonzero(~new)
        ids[named] = _NAMED
        code -= part * tables.begins.take(ids)
        span = part * tables.sizes.take(ids)
        ids[named] = np.where(not_two[named], one[named], two[named]) >> 2
        contexts.learn(ids)
        grid[step] = ids
        small = np.flatnonzero(span < _LEAST)
        code[small] = code[small] << _WORD | words.take(at[small], mode="clip")
        at[small] += 1
        span[small] <<= _WORD
    for own, n, crc in zip(np.ascontiguousarray(grid.T), counts, sums):
        ids = own[:n].astype("<u4")
        if zlib.crc32(ids) != crc:
            raise ValueError("a block of token ids doesn't match its checksum")
        yield ids
