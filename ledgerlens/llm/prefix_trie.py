"""The trie of shared openings in a table of conversations.

Every distinct sequence of first turns is a node.  Conversations are sorted by
their turns and dealt to tasks in ranges.  A task holds its range as padded
matrices of turn ids, sorts them, and marks where a node starts: a row differs
from the one before in some turn so far.  Sums over the stretches between marks
give all nodes of a depth at once.  Only openings of a range's first and last
conversation can go on in another range; these few nodes are put together
afterwards, in one task whose rows grow with the number of ranges, not with
that of conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.shared import saved
from ledgerlens.llm.sorting import split_ranks

# Turns that are sorted at a time; longer conversations go on in another matrix.
BAND = 16
PADDING = np.iinfo(np.int64).min
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", *COUNTS]
NODE_TYPE = ", ".join(["shard long", "key binary", "parent_key binary", "chars long", *(f"{c} long" for c in NODE_COLUMNS), "ends array<long>"])
COMMON_TYPE = ", ".join(["shard long", "key binary", "first boolean", *(f"{c} long" for c in NODE_COLUMNS)])


class PrefixTrie(NamedTuple):
    """``nodes``, one row for each; ``ends``, the node (``conv_id, depth``) that all turns of ``member`` lead to."""

    nodes: DataFrame
    ends: DataFrame


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, path``: the ids (128 bits) and lengths of each conversation's turns in order."""
    role, text = "coalesce(role, '')", "coalesce(text, '')"
    turn = f"struct(turn, xxhash64({role}, {text}) AS a, xxhash64({text}, 1, {role}) AS b, char_length({text}) AS chars)"
    known = turns.where("conv_id IS NOT NULL").selectExpr("CAST(conv_id AS BIGINT) AS conv_id", f"{turn} AS t")
    paths = known.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("path"))
    if conversations is not None:
        every = conversations.where("conv_id IS NOT NULL").selectExpr("CAST(conv_id AS BIGINT) AS conv_id").distinct()
        paths = paths.join(every, "conv_id", "full")
    return paths.selectExpr("conv_id", "coalesce(transform(path, t -> struct(t.a, t.b, t.chars)), array()) AS path")


def _sorted_rows(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, convs: np.ndarray) -> np.ndarray:
    """The rows in the order of their turn ids, ended ones first, then of their conversation's id."""
    ranks, rows, at = np.zeros(len(convs), np.int64), np.arange(len(convs)), 0
    while len(rows):
        matrix = np.full((2 * BAND, len(rows)), PADDING)
        for k in range(BAND):
            there = np.flatnonzero(lengths[rows] > at + k)
            matrix[2 * k : 2 * k + 2, there] = ids[:, starts[rows[there]] + at + k]
        by = np.lexsort((*matrix[::-1], ranks[rows]))
        rows, matrix = rows[by], matrix[:, by]
        differs = np.append(True, (matrix[:, 1:] != matrix[:, :-1]).any(axis=0))
        ranks[rows], sharing = split_ranks(ranks[rows], differs)
        at += BAND
        rows = rows[(sharing > 1) & (lengths[rows] >= at)]
    return np.lexsort((convs, ranks))


def _keys(ids: np.ndarray) -> list[bytes]:
    """A digest of each opening of one conversation, from no turns to all."""
    so_far = hashlib.blake2b(digest_size=16)
    keys = [so_far.digest()]
    for turn in np.ascontiguousarray(ids.T):
        so_far.update(turn.tobytes())
        keys.append(so_far.digest())
    return keys


def _levels(ids, chars, starts, lengths, convs) -> list[dict[str, np.ndarray]]:
    """The nodes of each depth over sorted rows, in their order; ``parent`` is a place in the depth before."""
    levels, rows, above = [], np.arange(len(convs)), np.zeros(len(convs), np.int64)
    while len(rows):
        depth = len(levels)
        change = np.append(True, above[1:] != above[:-1])
        if depth:
            turn = ids[:, starts[rows] + depth - 1]
            change[1:] |= (turn[:, 1:] != turn[:, :-1]).any(axis=0)
        firsts, node = np.flatnonzero(change), np.cumsum(change) - 1
        ended = lengths[rows] == depth
        levels.append({
            "parent": above[firsts],
            "chars": chars[starts[rows[firsts]] + depth - 1] if depth else np.zeros(1, np.int64),
            "conv_id": np.minimum.reduceat(convs[rows], firsts),
            "n_convs": np.diff(np.append(firsts, len(rows))),
            "n_ended": np.bincount(node[ended], minlength=len(firsts)),
            "ended": convs[rows[ended]],
        })
        rows, above = rows[~ended], node[~ended]
    return levels


def _shard_nodes(batches: Iterator) -> Iterator:
    import pyarrow as pa
    from pyspark import TaskContext

    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    shard = TaskContext.get().partitionId()
    table = pa.Table.from_batches(batches).combine_chunks()
    convs, paths = table["conv_id"].to_numpy(), table["path"].combine_chunks()
    turns = paths.flatten()
    ids = np.stack([turns.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in "ab"])
    chars = turns.field("chars").to_numpy(zero_copy_only=False).astype(np.int64)
    lengths = paths.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    order = _sorted_rows(ids, starts, lengths, convs)
    starts, lengths, convs = starts[order], lengths[order], convs[order]

    levels = _levels(ids, chars, starts, lengths, convs)
    # Nodes that can go on in another range: the openings of the first and the last row.
    common = [{} for _ in levels]
    for row, place in ((0, 0), (-1, -1)):
        for depth, key in enumerate(_keys(ids[:, starts[row] : starts[row] + lengths[row]])):
            common[depth][place % len(levels[depth]["conv_id"])] = key
    below = None
    for level, keys in zip(reversed(levels), reversed(common)):
        size = len(level["conv_id"])
        parents = below["parent"] if below else np.empty(0, np.int64)
        level["n_children"] = np.bincount(parents, minlength=size)
        level["n_leaves"] = (level["n_children"] == 0).astype(np.int64)
        level["saved_tokens"] = (level["n_convs"] - 1) * level["chars"]
        for count in ("n_leaves", "saved_tokens"):
            level[count][list(keys)] = 0  # known when the ranges are put together
            if below:
                np.add.at(level[count], parents, below[count])
        below = level
    for depth, (level, keys) in enumerate(zip(levels, common)):
        size = len(level["conv_id"])
        parent_keys = [common[depth - 1].get(p) for p in level["parent"].tolist()] if depth else [None]
        parent_convs = levels[depth - 1]["conv_id"][level["parent"]] if depth else np.zeros(1, np.int64)
        ends = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(level["n_ended"])), pa.int32()), pa.array(level["ended"]))
        columns = {
            "shard": np.full(size, shard),
            "key": pa.array([keys.get(i) for i in range(size)], pa.binary()),
            "parent_key": pa.array(parent_keys, pa.binary()),
            "chars": level["chars"],
            "conv_id": level["conv_id"],
            "depth": np.full(size, depth),
            "parent_conv_id": pa.array(parent_convs, mask=np.array([k is not None for k in parent_keys]) | (depth == 0)),
            **{c: level[c] for c in COUNTS},
            "ends": ends,
        }
        yield pa.RecordBatch.from_pydict({k: v if isinstance(v, pa.Array) else pa.array(v, pa.int64()) for k, v in columns.items()})


def _recombined(batches: Iterator) -> Iterator:
    """Whole figures for every node that ranges may have in common, one row for each range that has it."""
    import pyarrow as pa

    rows = [r for b in batches for r in b.to_pylist()]
    nodes: dict[bytes, dict] = {}
    for r in rows:
        node = nodes.setdefault(r["key"], {**r, "shards": 0, **dict.fromkeys(COUNTS, 0)})
        node["shards"] += 1
        node["conv_id"] = min(node["conv_id"], r["conv_id"])
        for c in COUNTS:
            node[c] += r[c]
    for node in nodes.values():
        if node["depth"]:  # a child in several ranges was counted in each
            nodes[node["parent_key"]]["n_children"] -= node["shards"] - 1
    added = {key: [int(n["n_children"] == 0), (n["n_convs"] - 1) * n["chars"]] for key, n in nodes.items()}
    for key, node in sorted(nodes.items(), key=lambda item: -item[1]["depth"]):
        node["n_leaves"] += added[key][0]
        node["saved_tokens"] += added[key][1]
        if node["depth"]:
            above = nodes[node["parent_key"]]
            node["parent_conv_id"] = above["conv_id"]
            added[node["parent_key"]] = [x + y for x, y in zip(added[node["parent_key"]], added[key])]
    found = [{**nodes[r["key"]], "shard": r["shard"], "first": r["shard"] == nodes[r["key"]]["shard"]} for r in rows]
    if found:
        types = [("shard", pa.int64()), ("key", pa.binary()), ("first", pa.bool_()), *((c, pa.int64()) for c in NODE_COLUMNS)]
        yield pa.RecordBatch.from_pylist(found, pa.schema(types))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie over ``turns`` (``conv_id, turn, role, text``).

    A node is known by its least member (``conv_id``) and its ``depth``; the
    root has no turns and all conversations.  ``n_convs`` counts its members,
    ``n_children`` the nodes one turn further, ``n_leaves`` the childless nodes
    from it on, and ``saved_tokens`` the characters that storing each turn from
    it on once saves.

    Turns are ordered by ``turn``, null first, and repeated rows are repeated
    turns; turns of the same number are ordered by a checksum.  A null role or
    text is empty.  Rows without a conv_id belong to no conversation.
    ``conversations`` (``conv_id``) may name more, which have no turns.  Without
    any conversation there is no node.  Other columns are ignored.
    """
    paths = _paths(turns, conversations).repartitionByRange("path", "conv_id")
    parts = saved(paths.mapInArrow(_shard_nodes, NODE_TYPE), "trie-parts")
    inner, edge = parts.where("key IS NULL"), parts.where("key IS NOT NULL")
    common = saved(edge.drop("ends").repartition(1).mapInArrow(_recombined, COMMON_TYPE), "trie-common")

    above = common.selectExpr("shard", "key AS parent_key", "conv_id AS _above")
    placed = inner.join(above, ["shard", "parent_key"], "left").withColumn("parent_conv_id", F.coalesce("_above", "parent_conv_id"))
    nodes = placed.select(*NODE_COLUMNS).union(common.where("first").select(*NODE_COLUMNS))
    ends = inner.selectExpr("explode(ends) AS member", "conv_id", "depth").union(
        edge.selectExpr("shard", "key", "explode(ends) AS member")
        .join(common.select("shard", "key", "conv_id", "depth"), ["shard", "key"])
        .select("member", "conv_id", "depth")
    )
    return PrefixTrie(nodes, ends)
