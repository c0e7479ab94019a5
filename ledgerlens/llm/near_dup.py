"""Near-duplicate documents by an inverted join of MinHash signature coordinates.

Documents are sets of five-word shingles.  A signature holds the least hash of
the set under each of ``COORDINATES`` hash functions, and two sets agree on a
coordinate with the probability of their Jaccard similarity.  Documents are
posted under their (coordinate, value) pairs, rare pairs first: two documents
that agree on ``LEAST_MATCHES`` coordinates share one of the first
``COORDINATES - LEAST_MATCHES + 1`` of either, so only that prefix is posted, and
documents with too few shared pairs are skipped.  Candidates that agree often
enough are confirmed on their full shingle sets.

A group of n copies is never expanded into n * n pairs.  Each document is first
compared with one leader, the most typical document that it shares a posting
with.  Two documents of one leader can only be similar if what each shares with
it is large enough for both, or if they share shingles that it lacks; other
pairs of a group are never made.  Shingles that an eighth of a group has count as the
leader's for this bound.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest as word_hash

from ledgerlens.llm.shared import saved

SHINGLE_WORDS = 5
COORDINATES = 64
# A pair of similarity 0.75 agrees on fewer than 33 of 64 coordinates once in about 20,000 cases.
LEAST_MATCHES = 33
# A leader takes in documents that agree with it this often: too unlike to be linked with it, they may be with each other.
GROUP_MATCHES = 24
# Further candidates that a document is compared with before the exact search for its remaining links.
CLOSEST = 4
_RANDOM = np.random.default_rng(20_240_229)
_FACTORS = _RANDOM.integers(1, 1 << 63, COORDINATES, dtype=np.uint64) | np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 1 << 63, COORDINATES, dtype=np.uint64)


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``text``.

    A-Z are lower-cased.  A text of fewer words than a shingle has one, of all its words; without words, none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(word_hash, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[k : k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    mixed.sort()
    return mixed[np.append(True, mixed[1:] != mixed[:-1])]


def signature(shingle_hashes: np.ndarray) -> np.ndarray:
    """The least hash of a set under each hash function, cut to 31 bits."""
    least = np.full(COORDINATES, ~np.uint64(0))
    for at in range(0, len(shingle_hashes), 512):
        hashes = np.multiply.outer(_FACTORS, shingle_hashes[at : at + 512]) + _SHIFTS[:, None]
        least = np.minimum(least, hashes.min(axis=1))
    return (least >> np.uint64(33)).astype(np.int32)


def _sketcher():
    @F.arrow_udf("struct<set_id:binary,n_shingles:long,signature:array<int>>")
    def sketch(texts):
        import pyarrow as pa

        rows = []
        for t in texts:
            own = shingles(t.as_py())
            if len(own):
                digest = hashlib.blake2b(own.tobytes(), digest_size=16).digest()
                rows.append({"set_id": digest, "n_shingles": len(own), "signature": signature(own)})
            else:
                rows.append({"set_id": None, "n_shingles": 0, "signature": None})
        fields = [("set_id", pa.binary()), ("n_shingles", pa.int64()), ("signature", pa.list_(pa.int32()))]
        return pa.array(rows, pa.struct(fields))

    return sketch


def _full_sets():
    @F.arrow_udf("array<long>")
    def full_sets(texts):
        import pyarrow as pa

        return pa.array([shingles(t.as_py()).view(np.int64) for t in texts], pa.list_(pa.int64()))

    return full_sets


def connected(links: DataFrame) -> DataFrame:
    """``node, label`` for every node of ``links`` (``a, b``); ``label`` is the least node that it reaches.

    In each round a node takes the least label around it, then the label of
    that label, so long chains shrink by half or more.
    """
    both = saved(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    while True:
        around = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        nearer = labels.join(around, labels.node == around.a).select("node", F.col("label").alias("was"), F.least("label", "near").alias("now"))
        further = labels.select(F.col("node").alias("now"), F.col("label").alias("next"))
        labels = saved(nearer.join(further, "now").select("node", F.least("now", "next").alias("label"), "was"), "labels")
        changed = not labels.where("label <> was").isEmpty()
        labels = labels.drop("was")
        if not changed:
            return labels


def _postings(nodes: DataFrame) -> DataFrame:
    """``node, places, weight`` of each node that can be similar to another.

    ``places`` is its prefix of (coordinate, value) pairs; ``weight`` adds up
    how many nodes share each of its pairs, which is most for typical ones.
    """
    pairs = nodes.select("node", F.posexplode("signature").alias("k", "value")).selectExpr(
        "node", "shiftleft(CAST(k AS BIGINT), 32) + value AS place"
    )
    shared = pairs.groupBy("place").agg(F.count("*").alias("n")).where("n > 1")
    found = pairs.join(shared, "place").groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("n", "place"))).alias("pairs"), F.sum("n").alias("weight")
    )
    # Pairs that no other node has come first in the order and fill up the prefix.
    prefix = f"slice(pairs, 1, size(pairs) - {LEAST_MATCHES - 1})"
    return found.where(f"size(pairs) >= {LEAST_MATCHES}").selectExpr("node", f"{prefix}.place AS places", "weight")


def _matching(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The distinct ``a, b`` with the number of coordinates on which they agree."""
    left, right = (nodes.select(F.col("node").alias(k), F.col("signature").alias(f"sig_{k}")) for k in "ab")
    same = "size(filter(zip_with(sig_a, sig_b, (x, y) -> x = y), m -> m))"
    return pairs.join(left, "a").join(right, "b").selectExpr("a", "b", f"{same} AS matches")


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b, n_a, n_b``, ``common`` (the number of shingles in both full sets) and ``only_b`` (those just in b)."""

    @F.arrow_udf("struct<common:long,only_b:array<long>>")
    def compare(left, right):
        import pyarrow as pa

        only = [np.setdiff1d(b.values, a.values, assume_unique=True) for a, b in zip(left, right)]
        common = [len(b.values) - len(x) for b, x in zip(right, only)]
        fields = [pa.array(common, pa.int64()), pa.array(only, pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(fields, ["common", "only_b"])

    left, right = sets.toDF("a", "set_a"), sets.toDF("b", "set_b")
    joined = pairs.select("a", "b").join(left, "a").join(right, "b").withColumn("_c", compare("set_a", "set_b"))
    return joined.selectExpr("a", "b", "size(set_a) AS n_a", "size(set_b) AS n_b", "_c.common", "_c.only_b")


SIMILAR = "100 * common >= 75 * (n_a + n_b - common)"


def _against_core(led: DataFrame) -> DataFrame:
    """``led`` with ``common`` and ``only_b`` counted against the core of each leader's group, not the leader alone.

    The core is the leader's set and the shingles that it lacks but an eighth of its group has.  Such a shingle
    would otherwise tie together all pairs of the group.  ``linked`` tells whether the leader itself is similar.
    """
    sizes = led.groupBy("a").agg(F.count("*").alias("members"))
    held = led.select("a", F.explode("only_b").alias("shingle")).groupBy("a", "shingle").agg(F.count("*").alias("n"))
    frequent = held.where("n > 2").join(sizes, "a").where("8 * n >= members")
    core = frequent.groupBy("a").agg(F.collect_list("shingle").alias("core"))
    rest = "CASE WHEN core IS NULL THEN only_b ELSE array_except(only_b, core) END"
    marked = led.withColumn("linked", F.expr(SIMILAR)).join(core, "a", "left").withColumn("only_b", F.expr(rest))
    return marked.selectExpr("a", "b", "n_b", "n_b - size(only_b) AS common", "only_b", "linked")


def _left_over(places: DataFrame, led: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct ``a, b`` of different groups that can be similar though no leader links them."""
    leaders = led.select(F.col("b").alias("node"), F.col("a").alias("leader"))
    placed = places.join(leaders, "node", "left").join(labels, "node", "left").selectExpr(
        "place", "node", "coalesce(label, node) AS label", "coalesce(leader, node) AS leader"
    )
    placed = saved(placed, "placed")
    ends = placed.groupBy("place").agg(
        F.min("leader").alias("first"), F.max("leader").alias("last"), F.mode("label", True).alias("main")
    )
    others = placed.join(ends.where("first < last").select("place", "main"), "place").where("label <> main")
    others = others.selectExpr("place", "node AS x", "label AS label_x", "leader AS leader_x")
    across = others.join(placed, "place").where("label <> label_x AND leader <> leader_x").selectExpr("x", "node")

    own = _against_core(led).join(labels.withColumnRenamed("node", "b"), "b", "left").selectExpr(
        "a AS leader", "b AS node", "coalesce(label, b) AS label", "n_b AS n", "common", "only_b", "linked"
    )
    own = saved(own, "members")
    apart = own.where("NOT linked").selectExpr(
        "node AS x", "leader", "label AS label_x", "n AS n_x", "common AS common_x", "only_b AS only_x"
    )
    # What two sets have in common is at most the least that either shares with the core, plus what both add to it.
    near_core = apart.drop("only_x").where("4 * common_x >= 3 * n_x")
    enough = near_core.join(own.drop("only_b").where("4 * common >= 3 * n"), "leader").where(
        "label <> label_x AND 7 * least(common, common_x) >= 3 * (n + n_x)"
    )
    bounds = ["x", "node", "n", "n_x", "common", "common_x"]
    lacking = apart.selectExpr("x", "leader", "label_x", "n_x", "common_x", "explode(only_x) AS shingle").join(
        own.selectExpr("node", "leader", "label", "n", "common", "explode(only_b) AS shingle"), ["leader", "shingle"]
    ).where("label <> label_x").groupBy(*bounds).agg(F.count("*").alias("added"))
    lacking = lacking.where("7 * (least(common, common_x) + added) >= 3 * (n + n_x)")
    pairs = across.union(enough.select("x", "node")).union(lacking.select("x", "node"))
    return pairs.selectExpr("least(x, node) AS a", "greatest(x, node) AS b").distinct()


def near_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """For every row: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the least doc_id reached over links of similarity 0.75
    or more, itself included, and that document is ``kept``.  Texts without
    words (null, empty, blank) are linked with nothing.  Rows with the same
    set are one node, so copies cost one comparison.  A null doc_id counts as
    larger than any other.
    """
    docs = docs.select("doc_id", F.col(text).alias("text"), F.sha2(F.col(text), 256).alias("text_sha256"))
    sketched = docs.select("doc_id", "text_sha256", _sketcher()(F.col("text")).alias("s"))
    sketches = saved(sketched.select("doc_id", "text_sha256", "s.*"), "sketches")
    distinct = sketches.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("first_doc"),
        F.expr("min_by(text_sha256, struct(doc_id IS NULL, doc_id)) AS first_text"),
        F.first("signature").alias("signature"),
        F.first("n_shingles").alias("n_shingles"),
    )
    nodes = saved(distinct.withColumn("node", F.monotonically_increasing_id()), "nodes")
    postings = saved(_postings(nodes), "postings")

    # Only texts that can be similar to another are compared, so the rest aren't split again.
    posted = postings.select("node").join(nodes, "node").select("node", "first_doc", "first_text")
    # By id too, so that the many copies of a text don't meet in one task; ids can be null or name several texts.
    of_first = F.expr("doc_id <=> first_doc AND text_sha256 <=> first_text")
    texts = docs.join(posted, of_first).select("node", "text").dropDuplicates(["node"])
    sets = saved(texts.select("node", _full_sets()(F.col("text")).alias("shingles")), "sets")

    places = postings.select("node", "weight", F.explode("places").alias("place"))
    leaders = places.groupBy("place").agg(F.max_by("node", F.struct("weight", "node")).alias("a"), F.count("*").alias("n"))
    pairs = places.join(leaders.where("n > 1"), "place").where("node <> a").select("a", F.col("node").alias("b")).distinct()
    # The most typical of those that agree on some coordinates, so that a group has few leaders.
    rank = F.struct(F.col("matches") >= GROUP_MATCHES, "weight", "a")
    weights = postings.select(F.col("node").alias("a"), "weight")
    found = saved(_matching(pairs, nodes).join(weights, "a"), "candidates")
    tops = found.groupBy("b").agg(F.max_by("a", rank).alias("a"))
    # A leader's own leader is a candidate too, so that a group doesn't fall apart by which postings were shared.
    above = tops.join(tops.toDF("a", "top"), "a").where("top <> b").select(F.col("top").alias("a"), "b")
    candidates = saved(found.union(_matching(above, nodes).join(weights, "a").select(*found.columns)), "candidates")
    led = saved(_compared(candidates.groupBy("b").agg(F.max_by("a", rank).alias("a")), sets), "led")
    # Whoever that leader doesn't link is also tried with the closest of its other candidates.
    apart = led.where(f"NOT ({SIMILAR})").select("b", F.col("a").alias("leader"))
    others = candidates.where(f"matches >= {LEAST_MATCHES}").join(apart, "b").where("a <> leader")
    closest = others.groupBy("b").agg(F.sort_array(F.collect_set(F.struct("matches", "a")), False).alias("near"))
    closest = closest.selectExpr("b", f"explode(slice(near, 1, {CLOSEST})) AS n").select("n.a", "b")
    links = saved(led.where(SIMILAR).select("a", "b").union(_compared(closest, sets).where(SIMILAR).select("a", "b")), "near")

    rest = _matching(_left_over(places, led, connected(links)), nodes).where(f"matches >= {LEAST_MATCHES}")
    labels = connected(links.union(_compared(rest, sets).where(SIMILAR).select("a", "b")))

    groups = nodes.join(labels, "node", "left").select("set_id", "first_doc", F.coalesce("label", "node").alias("label"))
    firsts = groups.groupBy("label").agg(F.min("first_doc").alias("component_id"))
    components = groups.join(firsts, "label").select("set_id", "component_id")
    found = sketches.join(components, "set_id", "left")
    return found.select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    ).withColumn("kept", F.expr("doc_id <=> component_id"))


def drop_near_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that of the least doc_id."""
    kept = near_duplicates(docs, text).where("kept").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
