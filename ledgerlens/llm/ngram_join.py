"""Documents that share nearly all their word n-grams, found with signature trees.

Documents are sets of three-word shingles; two are linked at a Jaccard
similarity of 0.9 or more.  A signature is a bitmap of a set's shingles.  Sets
are the leaves of a tree whose nodes hold the bitmaps of all their sets combined
by OR, and the range of their sizes.  Two trees, or a tree and itself, are walked
together: a pair of nodes is left out if their sizes are too far apart, or if
the bits they have in common allow too small an overlap.  Whatever remains is
confirmed on the full sets.

To deal the work to tasks, shingles are divided by their hash into one more part
than two linked sets can have differences, so linked sets agree on a whole part.
Sets that agree on one meet in a family.  A task gets many small families, or a
piece of a large one.  Copies in a large family are
linked piece by piece, and only what stays apart from the family's main group is
compared with all its pieces.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.near_dup import connected, word_hash
from ledgerlens.llm.shared import saved

NGRAM_WORDS = 3
# Linked sets of a and b shingles differ in (a + b) / DIFFERENCE at most, as 90 of 100 must be in both.
DIFFERENCE = 19
# Sets are divided alike if their sizes are in one class; a class ends at this many times its start.
CLASS_GROWTH = 1.4
# Parts of fewer shingles say too little.  Small sets are divided several times, so that some part is large enough:
# less than one linked pair in ten million agrees on no such part.
LEAST_PART = 3
DIVISIONS = 20
# What a task compares at a time: shingles, each set counting as SET_WEIGHT more.
TASK_WEIGHT = 1_000_000
SET_WEIGHT = 500
LEAF = 16
FANOUT = 4
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _GOLDEN
    return x ^ (x >> np.uint64(29))


def ngrams(text: str | None, known: dict[bytes, int], size: int = NGRAM_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct n-grams of ``text``; ``known`` keeps hashes of words from text to text.

    A-Z are lower-cased.  A text of fewer words than an n-gram has one, of all its words; without words, none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    for w in set(words).difference(known):
        known[w] = word_hash(w)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    found = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        found = _mixed(found + hashes[k : k + len(found)])
    return np.unique(found)


def parts(ngram_hashes: np.ndarray) -> np.ndarray:
    """A key for each part of the set: linked sets have one in common."""
    size = len(ngram_hashes)
    if size < 9:  # no other set can be linked
        return np.empty(0, np.uint64)
    classes = {int(np.log(n) / np.log(CLASS_GROWTH)) for n in (size, size / 0.9)}
    keys = []
    for size_class in classes:
        number = int(2 * CLASS_GROWTH ** (size_class + 1) / DIFFERENCE) + 1
        for division in range(1 + DIVISIONS // number):
            own = np.sort(_mixed(ngram_hashes + np.uint64(division))) if division else ngram_hashes
            part = (own >> np.uint64(32)) * np.uint64(number) >> np.uint64(32)
            ends = np.searchsorted(part, np.arange(number + 1, dtype=np.uint64))
            sums = np.append(np.uint64(0), np.cumsum(_mixed(own)))
            key = sums[ends[1:]] - sums[ends[:-1]] + np.uint64(size_class * 64 + division)
            keys.append(_mixed(key)[np.diff(ends) >= LEAST_PART])
    return np.unique(np.concatenate(keys))


def _sketches(texts):
    import pyarrow as pa

    known: dict[bytes, int] = {}
    rows = []
    for t in texts:
        own = ngrams(t.as_py(), known)
        if len(known) > 500_000:
            known.clear()
        digest = hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None
        rows.append((digest, len(own), parts(own).view(np.int64) if len(own) else None))
    columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.int64(), pa.list_(pa.int64())))]
    return pa.StructArray.from_arrays(columns, ["set_id", "n_shingles", "parts"])


def _full_sets(texts):
    import pyarrow as pa

    known: dict[bytes, int] = {}
    return pa.array([ngrams(t.as_py(), known).view(np.int64) for t in texts], pa.list_(pa.int64()))


class SignatureTree:
    """Levels of nodes over sets in the given order: OR-combined bitmaps, size ranges, and shingles that share a bit."""

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets], np.int64)
        words = 1 << max(2, int(4 * sizes.mean() - 1).bit_length() - 6)
        bits = np.zeros((len(sets), words), np.uint64)
        for row, own in zip(bits, sets):
            at = _mixed(own) >> np.uint64(64 - (words.bit_length() + 5))
            np.bitwise_or.at(row, (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63)))
        surplus = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        self.levels = [(bits, sizes, sizes, surplus)]
        while len(self.levels[-1][0]) > 1:
            bits, least, most, surplus = self.levels[-1]
            firsts = np.arange(0, len(bits), self.width(len(self.levels)))
            self.levels.append((
                np.bitwise_or.reduceat(bits, firsts),
                np.minimum.reduceat(least, firsts),
                np.maximum.reduceat(most, firsts),
                np.maximum.reduceat(surplus, firsts),
            ))

    @staticmethod
    def width(level: int) -> int:
        """How many nodes of the level below one of ``level`` has."""
        return LEAF if level == 1 else FANOUT

    def possible(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs of nodes may hold linked sets: their greatest overlap is 9/19 of the least sizes together."""
        bits, least, most, surplus = self.levels[level]
        fits = (10 * most[a] >= 9 * least[b]) & (10 * most[b] >= 9 * least[a])
        at = np.flatnonzero(fits)
        for piece in np.array_split(at, len(at) * bits.shape[1] // 2_000_000 + 1):
            x, y = a[piece], b[piece]
            overlap = np.bitwise_count(bits[x] & bits[y]).sum(axis=1, dtype=np.int64) + np.minimum(surplus[x], surplus[y])
            fits[piece] = DIFFERENCE * overlap >= 9 * (least[x] + least[y])
        return fits

    def below(self, level: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of children of the pairs of nodes, each once."""
        width, size = self.width(level), len(self.levels[level - 1][0])
        own, other = (k.ravel() for k in np.indices((width, width)))
        x, y = (a[:, None] * width + own).ravel(), (b[:, None] * width + other).ravel()
        keep = (x < size) & (y < size) & (x <= y)
        return x[keep], y[keep]


def joined(sets: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """The label of each set after links: the least of those that it is linked with, directly or through others.

    Sets of one label are together already and aren't compared.
    """
    tree, labels = SignatureTree(sets), labels.copy()
    level = len(tree.levels) - 1
    a = b = np.zeros(1, np.int64)
    while level > 1:
        a, b = tree.below(level, a, b)
        level -= 1
        fits = tree.possible(level, a, b)
        a, b = a[fits], b[fits]
    near_first = np.argsort(b - a, kind="stable")
    for leaves in np.array_split(near_first, len(a) // 64 + 1) if level else ():
        x, y = tree.below(1, a[leaves], b[leaves])
        apart = labels[x] != labels[y]
        x, y = x[apart], y[apart]
        fits = tree.possible(0, x, y)
        x, y = x[fits], y[fits]
        while len(x):
            first, second = sets[x[0]], sets[y[0]]
            common = len(np.intersect1d(first, second, assume_unique=True))
            least, other = sorted((labels[x[0]], labels[y[0]]))
            x, y = x[1:], y[1:]
            if DIFFERENCE * common >= 9 * (len(first) + len(second)):
                labels[labels == other] = least
                apart = labels[x] != labels[y]
                x, y = x[apart], y[apart]
    return labels


def _linked(table):
    """The labels that one task's sets join, as ``a, b``; ``a`` is the least of its group."""
    import pyarrow as pa

    table = table.combine_chunks().sort_by([("family", "ascending"), ("n_shingles", "ascending")])
    labels, column = table["label"].to_numpy(), table["shingles"].combine_chunks()
    ends = column.offsets.to_numpy()
    sets = np.split(column.values.to_numpy().view(np.uint64), ends[1:-1])
    pairs = np.unique(np.stack([joined(sets, labels), labels]), axis=1)
    pairs = pairs[:, pairs[0] != pairs[1]]
    return pa.table({"a": pairs[0], "b": pairs[1]})


def _families(nodes: DataFrame) -> DataFrame:
    """``node, family`` such that sets that agree on a part have a family in common; nearly all have just one.

    A part belongs to the least node that its sets have any part in common with.
    """
    keys = nodes.select("node", F.explode("parts").alias("part"))
    heads = keys.groupBy("part").agg(F.min("node").alias("head"), F.count("*").alias("n")).where("n > 1").drop("n")
    agreeing = saved(keys.join(heads.hint("merge"), "part"), "ngram-parts")
    nearest = agreeing.groupBy("node").agg(F.min("head").alias("near"))
    families = agreeing.join(nearest, "node").groupBy("part").agg(F.min("near").alias("family"))
    return agreeing.join(families, "part").select("node", "family").distinct()


def _apart(members: DataFrame, linked: DataFrame) -> DataFrame:
    """Links of what is apart from the main group of a large family, compared with every piece of the family."""
    labelled = members.drop("label").join(connected(linked), "node", "left").withColumn("label", F.coalesce("label", "node"))
    labelled = saved(labelled, "ngram-labels")
    main = labelled.groupBy("family").agg(F.mode("label", True).alias("main"))
    rest = labelled.join(main, "family").where("label <> main").drop("main")
    sizes = rest.groupBy("family").agg(F.ceil(F.sum("weight") / TASK_WEIGHT).alias("rests"))
    rest = rest.join(sizes, "family").withColumn("other", F.expr("pmod(xxhash64(node, 1), rests)"))
    to_all = rest.withColumn("piece", F.explode(F.expr("sequence(0, pieces - 1)")))
    pieces = labelled.join(sizes, "family").withColumn("other", F.explode(F.expr("sequence(0, rests - 1)")))
    columns = ["family", "piece", "other", "node", "label", "n_shingles", "shingles"]
    both = to_all.select(*columns).union(pieces.select(*columns))
    return both.groupBy("family", "piece", "other").applyInArrow(_linked, "a long, b long")


def ngram_groups(docs: DataFrame, text: str = "text") -> DataFrame:
    """For every row: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the least doc_id reached over links, itself included.
    Texts without words (null, empty, blank) are linked with nothing.  Rows with
    the same set are one node, so copies cost one comparison.  A null doc_id
    counts as larger than any other.  Other columns are ignored.
    """
    rows = docs.select("doc_id", F.col(text).alias("_text")).withColumn("text_id", F.xxhash64("_text"))
    sketch = F.arrow_udf(_sketches, "struct<set_id:binary,n_shingles:long,parts:array<long>>")
    sketches = saved(rows.withColumn("s", sketch("_text")).select("doc_id", "text_id", "s.*"), "ngram-sketches")
    distinct = sketches.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("first_doc"),
        F.min(F.struct("doc_id", "text_id")).alias("row"),
        F.first("n_shingles").alias("n_shingles"),
        F.first("parts").alias("parts"),
    )
    nodes = saved(distinct.withColumn("node", F.monotonically_increasing_id()), "ngram-nodes")
    members = _families(nodes).join(nodes.select("node", "n_shingles", "row"), "node")
    members = saved(members.withColumn("weight", F.col("n_shingles") + SET_WEIGHT), "ngram-members")
    wanted = members.selectExpr("node", "row.doc_id AS _id", "row.text_id AS _text_id").distinct()
    same_row = rows.text_id.eqNullSafe(F.col("_text_id")) & rows.doc_id.eqNullSafe(F.col("_id"))
    # What grows with the documents is never broadcast, so the plan is the same at every size.
    found = rows.join(wanted.hint("merge"), same_row).dropDuplicates(["node"])
    sets = saved(found.select("node", F.arrow_udf(_full_sets, "array<long>")("_text").alias("shingles")), "ngram-sets")

    sizes = members.groupBy("family").agg(F.sum("weight").alias("of_family"))
    tasks = sizes.where(f"of_family <= {TASK_WEIGHT}").agg(F.ceil(F.sum("of_family") / TASK_WEIGHT)).first()[0] or 1
    dealt = members.drop("row").join(sizes, "family").withColumn("pieces", F.expr(f"CAST(ceil(of_family / {TASK_WEIGHT}) AS BIGINT)"))
    piece = f"CASE WHEN pieces = 1 THEN pmod(xxhash64(family), {tasks}) ELSE pmod(xxhash64(node), pieces) END"
    dealt = dealt.withColumns({"piece": F.expr(piece), "label": F.col("node")}).join(sets, "node")

    large = F.expr("CASE WHEN pieces > 1 THEN family END")
    linked = saved(dealt.groupBy(large.alias("large"), "piece").applyInArrow(_linked, "a long, b long"), "ngram-links")
    in_pieces = dealt.where("pieces > 1")
    if not in_pieces.isEmpty():
        linked = linked.union(saved(_apart(in_pieces, linked), "ngram-links"))

    groups = nodes.join(connected(linked), "node", "left").select("set_id", "first_doc", F.coalesce("label", "node").alias("label"))
    firsts = groups.groupBy("label").agg(F.min("first_doc").alias("component_id"))
    components = groups.join(firsts, "label").select("set_id", "component_id")
    return sketches.join(components, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
