"""Toxicity scores learned from document labels, down to the offending sentence.

Only whole documents are labelled, though a single sentence makes one toxic.
So each sentence gets a probability of its own, and the document's follows by
noisy-or: it is clean only if every sentence is.  Training on the documents'
labels through that formula teaches the sentence model, which then also says
where in a text the offence lies.  A leak term holds what no sentence explains,
such as labels given in error.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class SentenceModel:
    """Log-odds of a sentence: ``bias`` plus the weight of each distinct known word in it."""

    weights: dict[str, float]
    bias: float
    leak: float

    def sentences(self, text: str | None) -> list[tuple[int, int, float]]:
        """``(start, end, probability)`` of each sentence that holds a known word."""
        text = text or ""
        if self.weights.keys().isdisjoint(_WORD.findall(text.lower())):
            return []
        found = []
        for m in _SENTENCE.finditer(text):
            known = self.weights.keys() & set(_WORD.findall(m[0].lower()))
            if known:
                odds = self.bias + sum(self.weights[w] for w in sorted(known))
                found.append((m.start(), m.end(), float(1 / (1 + np.exp(-odds)))))
        return found

    def score(self, sentences: list[tuple[int, int, float]]) -> float:
        """Noisy-or of the leak and the sentences."""
        return float(1 - (1 - self.leak) * np.prod([1 - p for _, _, p in sentences]))


def labelled_sample(docs: DataFrame, labels: DataFrame, most_rows: int) -> DataFrame:
    """``text, toxic`` of at most ``most_rows`` labelled documents, drawn by a hash of ``doc_id``.

    The drawn ids are few enough by that bound to be sent to every task, so the documents aren't shuffled.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int"))
    drawn = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic")


def telling_words(sample: DataFrame, most_words: int, least_documents: int = 5) -> list[str]:
    """The words whose share of toxic documents lies furthest above the sample's, in standard errors (3 at least)."""

    @F.arrow_udf("array<string>")
    def words(texts):
        import pyarrow as pa

        return pa.array([sorted(set(_WORD.findall((t.as_py() or "").lower()))) for t in texts], pa.list_(pa.string()))

    base = sample.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]
    if not 0 < base < 1:
        return []
    counts = sample.select(F.explode(words("text")).alias("word"), "toxic").groupBy("word")
    counts = counts.agg(F.count("*").alias("n"), F.sum("toxic").alias("bad")).where(F.col("n") >= least_documents)
    surplus = (F.col("bad") - F.col("n") * base) / F.sqrt(F.col("n") * base * (1 - base))
    rows = counts.withColumn("z", surplus).where("z >= 3").orderBy(F.desc("z"), "word").limit(most_words)
    return [r.word for r in rows.collect()]


def _gradient(known, sentence_of, doc_of, toxic, weights, bias, leak):
    """Gradients of the mean log likelihood by the weights, the bias and the leak's log-odds."""
    odds = bias + np.bincount(sentence_of, weights[known], len(doc_of))
    p = 1 / (1 + np.exp(-odds))
    clean = np.exp(np.bincount(doc_of, np.log1p(-np.minimum(p, 1 - 1e-9)), len(toxic))) / (1 + np.exp(leak))
    # d log L / d log clean is 1 for a clean document and -clean / (1 - clean) for a toxic one.
    by_clean = np.where(toxic == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0) / len(toxic)
    by_odds = -by_clean[doc_of] * p
    return np.bincount(known, by_odds[sentence_of], len(weights)), by_odds.sum(), -by_clean.sum() / (1 + np.exp(-leak))


def fit(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, most_words: int = 1_000) -> SentenceModel:
    """Trains on at most ``most_rows`` labelled documents and ``most_words`` words, whatever the corpus holds.

    Without labels of both kinds no word is known, and every score is the
    share of toxic labels (0 without any).
    """
    sample = labelled_sample(docs, labels, most_rows).persist()
    try:
        words = telling_words(sample, most_words)
        number = {w: i for i, w in enumerate(words)}

        @F.arrow_udf("array<array<int>>")
        def known_words(texts):
            import pyarrow as pa

            rows = []
            for t in texts:
                own = [number.keys() & set(_WORD.findall(m[0].lower())) for m in _SENTENCE.finditer(t.as_py() or "")]
                rows.append([sorted(number[w] for w in s) for s in own if s])
            return pa.array(rows, pa.list_(pa.list_(pa.int32())))

        rows = sample.select("toxic", known_words("text").alias("sentences")).collect()
    finally:
        sample.unpersist()
    toxic = np.array([r.toxic for r in rows], np.int64)
    share = float(toxic.mean()) if len(toxic) else 0.0
    if not words:
        return SentenceModel({}, 0.0, share)
    bags = [(doc, bag) for doc, r in enumerate(rows) for bag in r.sentences]
    doc_of = np.array([doc for doc, _ in bags], np.int64)
    sentence_of = np.repeat(np.arange(len(bags)), [len(bag) for _, bag in bags])
    known = np.array([w for _, bag in bags for w in bag], np.int64)
    values = np.concatenate([np.zeros(len(words)), [-2.0, np.log(share / (1 - share)) - 1]])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, 601):  # Adam, with a small penalty on the weights
        by_word, by_bias, by_leak = _gradient(known, sentence_of, doc_of, toxic, values[:-2], values[-2], values[-1])
        gradient = np.concatenate([by_word - 2e-5 * values[:-2], [by_bias, by_leak]])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        values += 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights = {w: float(v) for w, v in zip(words, values)}
    return SentenceModel(weights, float(values[-2]), float(1 / (1 + np.exp(-values[-1]))))


def with_toxicity(docs: DataFrame, model: SentenceModel, text: str = "text", least: float = 0.3) -> DataFrame:
    """Adds ``score`` (0 to 1) of the whole text and ``offending``: its sentences of probability ``least`` or more.

    Each offending sentence has its place (code points, end exclusive) and
    probability.  A null or empty text scores the model's leak.
    """

    @F.arrow_udf("struct<score:double,offending:array<struct<start:int,end:int,probability:double>>>")
    def judge(texts):
        import pyarrow as pa

        scores, offending = [], []
        for t in texts:
            own = model.sentences(t.as_py())
            scores.append(model.score(own))
            offending.append([{"start": s, "end": e, "probability": p} for s, e, p in own if p >= least])
        span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())])
        columns = [pa.array(scores, pa.float64()), pa.array(offending, pa.list_(span))]
        return pa.StructArray.from_arrays(columns, ["score", "offending"])

    judged = docs.withColumn("_judged", judge(F.col(text)))
    return judged.withColumns({"score": F.col("_judged.score"), "offending": F.col("_judged.offending")}).drop("_judged")
