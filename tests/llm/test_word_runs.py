"""Periodic runs of words against a search of every period, on texts made up for the tests."""

from __future__ import annotations

import random

import pytest

from ledgerlens.llm.word_runs import collapsed, find_runs, with_word_runs


def every_period(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Runs found by comparing the words with themselves at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                length = i - start + period
                if length >= max(12, 2 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("seed", range(40))
def test_runs_match_a_search_of_every_period(seed):
    rng = random.Random(seed)
    texts = []
    for _ in range(8):
        words = [str(rng.randrange(rng.choice([1, 2, 3, 30]))).encode() for _ in range(rng.randint(0, 80))]
        if words and rng.random() < 0.5:  # a stretch repeated to the end
            start, period = rng.randrange(len(words)), rng.randint(1, 9)
            words = words[:start] + (words[start : start + period] * len(words))[: len(words) - start]
        texts.append(words)
    assert find_runs(texts) == [every_period(words) for words in texts]


def test_long_texts_of_one_word_or_one_line():
    line = [b"so", b"it", b"goes", b"on", b"and", b"on", b"then"]
    assert find_runs([[b"x"] * 60_000, line * 5_000]) == [[(0, 60_000, 1)], [(0, 35_000, 7)]]
    apart = [w for i in range(4_000) for w in (*line, str(i).encode())]
    assert find_runs([apart]) == [[]]


def test_runs_are_cut_to_one_period():
    words = [b"a", b"b", b"c", *[b"x", b"y"] * 7, b"d"]
    assert collapsed(words, find_runs([words])[0]) == "a b c x y d"


def test_odd_texts_and_columns(spark):
    song = "la " * 11 + "la\n"
    rows = [(1, None, "x"), (2, "", "x"), (3, " \t\n", None), (4, song, "x"), (4, song, "x"), (None, "a b", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = with_word_runs(table)
    assert got.columns == ["doc_id", "text", "runs", "collapsed"]
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got.collect()]
    la = (4, [(0, 12, 1)], "la")
    assert found == [(1, [], ""), (2, [], ""), (3, [], ""), la, la, (None, [], "a b")]
    assert with_word_runs(table.where("false")).count() == 0
