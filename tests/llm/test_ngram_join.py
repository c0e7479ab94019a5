"""Groups of documents with nearly all n-grams in common, against every pair compared, on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerlens.llm import ngram_join

SCHEMA = "doc_id long, text string, node string, label string"  # the last two clash with the join's own columns


def word_sets(rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[doc_id] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    return sets


def groups_of(sets: dict):
    """The least key that each key reaches over pairs of sets with 90 of 100 members in common."""
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if sets[a] and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def near_copies(rng: random.Random, size: int, copies: int, changes: int) -> list[str]:
    base = [f"b{rng.randrange(10**6)}" for _ in range(size)]
    texts = []
    for _ in range(copies):
        words = list(base)
        for _ in range(rng.randint(0, changes)):
            words[rng.randrange(size)] = f"n{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    return texts


ODD = [None, "", " \n", "one", "One", "two words", "TWO  words", "Ünï cöde x", "ünï cöde x", "a b c " * 4000]


# With a small weight, the copies of one text are too many for a task.
@pytest.mark.parametrize("task_weight", [ngram_join.TASK_WEIGHT, 20_000])
def test_groups_match_every_pair_compared(spark, monkeypatch, task_weight):
    monkeypatch.setattr(ngram_join, "TASK_WEIGHT", task_weight)
    rng = random.Random(4)
    texts = ODD + near_copies(rng, 150, 120, 9) + near_copies(rng, 14, 20, 1) + near_copies(rng, 60, 30, 3)
    rows = [(i, text, "x", None) for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, SCHEMA)
    sets = word_sets(rows)
    group = groups_of(sets)
    got = ngram_join.ngram_groups(table).collect()
    assert {tuple(r) for r in got} == {(d, len(s), group[d]) for d, s in sets.items()} and len(got) == len(rows)


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(7, "a b c d", "x", None)] * 2 + [(None, "a b c d", "x", None), (None, "e f g", "x", None)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = sorted(ngram_join.ngram_groups(table).collect(), key=str)
    assert [tuple(r) for r in got] == [(7, 2, 7), (7, 2, 7), (None, 1, None), (None, 2, 7)]
    assert ngram_join.ngram_groups(table.where("false")).count() == 0


def test_linked_sets_agree_on_a_part():
    rng = np.random.default_rng(1)
    for size in [*range(9, 60), 100, 300, 2000]:
        for _ in range(40):
            own = np.unique(rng.integers(0, (1 << 64) - 1, size, dtype=np.uint64))
            fewer = np.delete(own, rng.choice(size, size // 10, replace=False))
            if 100 * len(fewer) >= 90 * size and len(fewer) < size:
                assert len(np.intersect1d(ngram_join.parts(own), ngram_join.parts(fewer)))


def test_tree_tells_all_groups():
    rng = random.Random(9)
    for _ in range(10):
        texts = [t for size in (15, 60, 400) for t in near_copies(rng, size, rng.randint(1, 60), size // 20)]
        known: dict[bytes, int] = {}
        sets = [ngram_join.ngrams(t, known) for t in texts]
        group = groups_of({i: set(s.tolist()) for i, s in enumerate(sets)})
        assert dict(enumerate(ngram_join.joined(sets, np.arange(len(sets))).tolist())) == group
