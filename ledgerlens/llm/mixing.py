"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots.  Slot i takes the i-th point of the golden
ratio sequence, which fills [0, 1) evenly however far it runs, and the source
whose stretch of the cumulative weights holds that point.  So every stretch of
the mix is close to the target weights, not just the whole.  A source's
documents are shuffled and laid end to end in blocks of equal word counts; its
slots, ranked in order, take its blocks in turn, and start over when it ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.shared import saved, with_running_total

SPACE_SQL = r"[\\x20\\x09-\\x0D]"
WORD_SQL = r"[^\\x20\\x09-\\x0D]+"
GOLDEN = 0.6180339887498949
# Slots or documents of one source that are ordered by one task.
CHUNK_ROWS = 50_000


def sized(docs: DataFrame, text: str = "text", source: str = "source") -> DataFrame:
    """``doc_id, source_key, size``: the words of each text, and a key that sorts sources by code point, null last."""
    return docs.selectExpr(
        "doc_id",
        f"coalesce(concat('=', `{source}`), '~') AS source_key",
        f"CAST(coalesce(regexp_count(`{text}`, '{WORD_SQL}'), 0) AS BIGINT) AS size",
    )


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_repeats: int = 3) -> DataFrame:
    """For each source: ``source_key, n_docs, source_size, target``, one row each.

    Sources take ``weights`` in turn, in the order of their keys.  Targets
    share the size of all sources by weight; a source stops at
    ``most_repeats`` times its own size, and the others share what is left.
    """
    sources = sizes.groupBy("source_key").agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"))
    listed = ", ".join(f"CAST({w} AS DOUBLE)" for w in weights)
    weighed = sources.selectExpr(
        "*", f"element_at(array({listed}), CAST((row_number() OVER (ORDER BY source_key) - 1) % {len(weights)} + 1 AS INT)) AS weight"
    ).withColumn("most", F.col("source_size") * F.lit(float(most_repeats)))
    # By rising most / weight, sources are full up to some place; the others share the rest at one rate.
    order = Window.orderBy(F.col("most") / F.col("weight"), "source_key")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    rated = weighed.withColumn("rate", left / F.sum("weight").over(after))
    # The rate rises while a source that is full is left out, and falls from there on.
    target = F.least(F.col("most"), F.max("rate").over(everything) * F.col("weight"))
    return rated.select("source_key", "n_docs", "source_size", target.alias("target"))


def schedule(spark, sources: DataFrame, block_words: int, total_words: int, n_sources: int) -> DataFrame:
    """The mix's slots: ``position, source_key, rank``; ``rank`` counts a source's slots from 0.

    [0, 1) is cut into even cells, and a slot is compared only with the
    sources whose stretch meets its cell.
    """
    cells = 4 * n_sources
    upto = Window.orderBy("source_key").rowsBetween(Window.unboundedPreceding, 0)
    share = F.col("target") / F.lit(float(max(total_words, 1)))
    stretches = sources.withColumn("_to", F.sum(share).over(upto)).withColumn("_from", F.col("_to") - share)
    spread = stretches.where("target > 0").selectExpr(
        "source_key", "_from", "_to", f"explode(sequence(CAST(floor(_from * {cells}) AS INT), CAST(floor(_to * {cells}) AS INT))) AS cell"
    )
    slots = spark.range(-(-total_words // block_words)).selectExpr("id AS position", f"(id + 0.5D) * {GOLDEN}D % 1 AS point")
    slots = slots.selectExpr("position", "point", f"CAST(floor(point * {cells}) AS INT) AS cell", f"position DIV {CHUNK_ROWS} AS chunk")
    taken = slots.join(spread, "cell").where("point >= _from AND point < _to").selectExpr("position", "source_key", "chunk", "1L AS one")
    return with_running_total(taken, "source_key", "chunk", ["position"], "one", "rank").select("position", "source_key", "rank")


def mixed(docs: DataFrame, weights=(5, 2, 1), most_repeats: int = 3, block_words: int = 4096, seed: int = 17, text="text", source="source"):
    """The mix and what it was made from: ``(pieces, sizes, sources)``.

    ``pieces`` has one row for each stretch of a document that a slot takes:
    ``position`` of the slot, ``copy`` (how often its source was used up before), ``doc_id``, ``_row`` (the document's row in
    ``sizes``), ``from_word`` and ``n_words``.  A source's last slot is cut
    where its target is met.  Reruns give the same mix for the same rows:
    documents are shuffled by a hash of their id and ``seed``.  Null and empty
    texts have no words and are in no piece; a null source is one source.
    """
    spark = docs.sparkSession
    sizes = saved(sized(docs, text, source).withColumn("_row", F.monotonically_increasing_id()), "sizes")
    sources = saved(source_targets(sizes, weights, most_repeats), "sources")
    whole = sources.agg(F.count("*"), F.coalesce(F.sum("source_size"), F.lit(0))).first()
    slots = schedule(spark, sources, block_words, int(whole[1]), max(int(whole[0]), 1))

    info = sources.selectExpr(
        "source_key", "n_docs", "source_size", "CAST(round(target) AS BIGINT) AS words", f"CAST(ceil(source_size / {block_words}) AS BIGINT) AS n_blocks"
    )
    # Every slot that the targets need, at the place the sequence gives it, or at the end if it gives a source one too few.
    needed = info.where("words > 0").selectExpr(
        "*", f"words DIV source_size * n_blocks + CAST(ceil(words % source_size / {block_words}) AS BIGINT) AS n_slots"
    ).selectExpr("*", "explode(sequence(0L, n_slots - 1)) AS rank")
    ranked = needed.join(slots, ["source_key", "rank"], "left").selectExpr(
        "coalesce(position, 9223372036854775807L) AS position", "source_key", "rank DIV n_blocks AS copy", "rank % n_blocks AS block",
        f"words - (rank DIV n_blocks * source_size + rank % n_blocks * {block_words}) AS left_words",
    )
    chunked = sizes.where("size > 0").join(info.select("source_key", "n_docs"), "source_key").selectExpr(
        "doc_id", "_row", "source_key", "size", f"xxhash64(doc_id, {seed}) AS place",
        f"pmod(xxhash64({seed}, doc_id), n_docs DIV {CHUNK_ROWS} + 1) AS chunk",
    )
    laid = with_running_total(chunked, "source_key", "chunk", ["place", "size", "_row"], "size", "begin")
    stretches = laid.selectExpr(
        "*", f"explode(sequence(begin DIV {block_words}, (begin + size - 1) DIV {block_words})) AS block"
    ).selectExpr(
        "doc_id", "_row", "source_key", "block", "begin",
        f"greatest(begin, block * {block_words}) AS lo", f"least(begin + size, (block + 1) * {block_words}) AS hi",
    )
    pieces = ranked.join(stretches, ["source_key", "block"]).selectExpr(
        "position", "copy", "doc_id", "_row", "lo - begin AS from_word", f"least(hi, block * {block_words} + left_words) - lo AS n_words"
    )
    return pieces.where("n_words > 0"), sizes, sources


def taken_words(docs: DataFrame, **options) -> DataFrame:
    """For every row: ``doc_id, size, source_size, target, taken``; ``taken`` counts repeats."""
    pieces, sizes, sources = mixed(docs, **options)
    taken = pieces.groupBy("_row").agg(F.sum("n_words").alias("taken"))
    joined = sizes.join(sources.drop("n_docs"), "source_key").join(taken, "_row", "left")
    return joined.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` in the order of the mix, each document as often as the mix takes it.

    A copy stands where the first slot that takes some of it does.  Where a
    source's target is met inside a document, the text of that copy ends there;
    other columns stay as they are.  A document without words stays once, at
    the end.
    """
    pieces, sizes, _ = mixed(docs, **options)
    copies = pieces.groupBy("_row", "copy").agg(F.min("position").alias("_position"), F.sum("n_words").alias("_words"))
    rows = sizes.groupBy(F.col("doc_id").alias("_id"), F.col("size").alias("_size")).agg(F.min("_row").alias("_row"))
    placed = rows.join(copies, "_row", "left").where("_size = 0 OR _words > 0").drop("_row")
    words = f"CAST(coalesce(regexp_count(text, '{WORD_SQL}'), 0) AS BIGINT) AS _own_size"
    own = docs.selectExpr("struct(*) AS _doc", "doc_id AS _own_id", "text AS _text", words)
    joined = own.join(placed, F.col("_own_id").eqNullSafe(F.col("_id")) & (F.col("_own_size") == F.col("_size")))
    # Slots take a document from its first word on, so what is taken of a copy is its beginning.
    begun = f"array_join(slice(regexp_extract_all(_text, '{SPACE_SQL}*{WORD_SQL}', 0), 1, CAST(_words AS INT)), '')"
    cut = F.expr(f"CASE WHEN _words < _size THEN {begun} ELSE _text END").alias("text")
    ordered = joined.orderBy(F.col("_position").asc_nulls_last(), F.xxhash64("_id", "copy"))
    return ordered.select(*[cut if c == "text" else F.col(f"_doc.`{c}`") for c in docs.columns])
