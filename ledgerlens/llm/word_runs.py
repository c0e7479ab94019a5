"""Periodic runs of words: phrases, lines or passages that a text repeats back to back.

A run is a stretch of words that repeats itself with some period and can't be
extended.  If it starts at word s with period q, the texts from s and from
s + q agree until the run's end and are preceded by different words: a maximal
pair.  Suffixes are sorted, and the intervals of sorted suffixes that share
words are merged from the longest shared stretch down.  Each interval lists its
places by the word on their left, so only places with different left words are
paired.  Pairs no further apart than they agree are exactly the runs.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.sorting import split_ranks
from ledgerlens.llm.word_tokens import slices_by_size

LEAST_WORDS = 12
# The two places of a run's pair agree on at least half of the run.
LEAST_SHARED = LEAST_WORDS // 2
# Texts are searched in groups of about this many characters, so that small ones share the set-up.
GROUP_CHARS = 2_000_000
RUNS_TYPE = "array<struct<start:long,length:long,period:long>>"


def _after(ranks: np.ndarray, places: np.ndarray, step: int) -> np.ndarray:
    """The ranks ``step`` words after ``places``; 0, which is no rank, beyond the last word."""
    at = places + step
    return np.where(at < len(ranks), ranks[np.minimum(at, len(ranks) - 1)], 0)


def _sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places that share ``LEAST_SHARED`` words with another, in suffix order, and how many each shares with the one before."""
    every = np.arange(len(words))
    levels = [(1, words)]
    for size, step, first, then in ((2, 1, 0, 0), (3, 2, 1, 0), (6, 3, 2, 2)):
        both = levels[first][1] * (len(words) + 2) + _after(levels[then][1], every, step)
        levels.append((size, np.unique(both, return_inverse=True)[1] + 1))
    order = np.argsort(levels[-1][1], kind="stable")
    ranks = np.empty(len(words), np.int64)
    _, firsts, counts = np.unique(levels[-1][1][order], return_index=True, return_counts=True)
    ranks[order] = np.repeat(firsts + 1, counts)
    levels[-1] = (LEAST_SHARED, ranks)
    shared = order[np.repeat(counts > 1, counts)]
    unsettled, size = shared, LEAST_SHARED
    while len(unsettled):  # groups that agree on `size` words are split by the `size` words after those
        then = _after(ranks, unsettled, size)
        by = np.lexsort((then, ranks[unsettled]))
        unsettled, then = unsettled[by], then[by]
        split, counts = split_ranks(ranks[unsettled], np.append(True, then[1:] != then[:-1]))
        ranks = ranks.copy()
        ranks[unsettled] = split
        unsettled, size = unsettled[counts > 1], 2 * size
        levels.append((size, ranks))
    shared = shared[np.argsort(ranks[shared])]
    agree = np.zeros(max(len(shared) - 1, 0), np.int64)
    for size, level in reversed(levels):
        same = _after(level, shared[:-1], agree) == _after(level, shared[1:], agree)
        agree += np.where(same, size, 0)
    return shared, np.append(0, agree)[: len(shared)]


class _Interval:
    """Places whose texts share a stretch of words: all of them, and by the word on their left, each in order."""

    def __init__(self, place: int, left: int):
        self.places = [place]
        self.by_left = {left: [place]}

    def merge(self, other: _Interval, shared: int, found: dict) -> _Interval:
        """Both together; puts the runs that their pairs are into ``found``: (start, length) to period."""
        small, large = sorted((self, other), key=lambda x: len(x.places))
        for left, places in small.by_left.items():
            for place in places:
                near = bisect_left(large.places, place - shared), bisect_right(large.places, place + shared)
                if near[1] - near[0] > len(large.by_left):
                    groups = [own for key, own in large.by_left.items() if key != left]
                    partners = [p for own in groups for p in own[bisect_left(own, place - shared) : bisect_right(own, place + shared)]]
                else:
                    same = large.by_left.get(left, ())
                    partners = [p for p in large.places[near[0] : near[1]] if not _holds(same, p)]
                for p in partners:
                    period = abs(p - place)
                    if shared + period >= LEAST_WORDS:
                        run = min(p, place), shared + period
                        found[run] = min(period, found.get(run, period))
        for left, places in small.by_left.items():
            own = large.by_left.setdefault(left, [])
            for place in places:
                insort(own, place)
                insort(large.places, place)
        return large


def _holds(places: list[int], place: int) -> bool:
    at = bisect_left(places, place)
    return at < len(places) and places[at] == place


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """For each list of words its runs as (start, length, period), by start, then period."""
    number = {w: i for i, w in enumerate({w for own in texts for w in own})}
    lengths = np.array([len(own) for own in texts], np.int64)
    ends = np.cumsum(lengths)
    words = np.fromiter((number[w] for own in texts for w in own), np.int64, int(lengths.sum()))
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not len(words):
        return runs
    left = np.append(-1, words[:-1])
    left[(ends - lengths)[lengths > 0]] = -1
    # Words of different texts count as different, so no two places of different texts agree.
    apart = np.unique(np.repeat(np.arange(len(texts)), lengths) * len(number) + words, return_inverse=True)[1] + 1
    found: dict[tuple[int, int], int] = {}
    open_intervals: list[tuple[int, _Interval]] = []

    def close(shared: int) -> None:
        while len(open_intervals) > 1 and open_intervals[-1][0] >= shared:
            depth, last = open_intervals.pop()
            before, node = open_intervals.pop()
            open_intervals.append((before, node.merge(last, depth, found)))

    places, agree = _sorted_suffixes(apart)
    for place, before, shared in zip(places.tolist(), left[places].tolist(), agree.tolist()):
        if shared < LEAST_SHARED:
            close(LEAST_SHARED)
            open_intervals.clear()
        close(shared)
        open_intervals.append((shared, _Interval(place, before)))
    close(LEAST_SHARED)
    owners = np.searchsorted(ends, [start for start, _ in found], "right")
    for ((start, length), period), owner in zip(found.items(), owners.tolist()):
        runs[owner].append((start - int(ends[owner] - lengths[owner]), length, period))
    return [sorted(own, key=lambda r: (r[0], r[2])) for own in runs]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by single blanks, each run cut to its first period."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [w for w, inside in zip(words, np.cumsum(change).tolist()) if not inside]
    return b" ".join(words).decode()


def _searched(texts):
    import pyarrow as pa

    texts = texts.to_pylist()
    runs, short = [], []
    for lo, hi in slices_by_size(texts, GROUP_CHARS):
        words = [(t or "").encode().split() for t in texts[lo:hi]]
        for own, found in zip(words, find_runs(words)):
            runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
            short.append(collapsed(own, found))
    run_type = pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "length", "period")]))
    return pa.StructArray.from_arrays([pa.array(runs, run_type), pa.array(short, pa.string())], ["runs", "collapsed"])


def with_word_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``runs`` (start word, length, period) and ``collapsed``, the text with each run cut to one period.

    Runs have at least ``LEAST_WORDS`` words and two whole periods; the period
    is the smallest.  Words are divided by ASCII white space.  A null, empty or
    blank text has no runs and an empty ``collapsed``.  Every row is judged by
    itself, repeated rows included.  Columns of ``docs`` named like the two new
    ones are replaced.
    """
    found = docs.drop("runs", "collapsed") if text not in ("runs", "collapsed") else docs
    search = F.arrow_udf(_searched, f"struct<runs:{RUNS_TYPE},collapsed:string>")
    added = found.withColumn("_found", search(F.col(text)))
    return added.withColumns({"runs": F.col("_found.runs"), "collapsed": F.col("_found.collapsed")}).drop("_found")


def longest_run(runs: Column) -> Column:
    """The longest of an array of runs; on ties the first, then that of the smallest period.  Null without runs."""
    sizes = F.transform(runs, lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period")))
    best = F.array_max(sizes)
    return F.when(best.isNotNull(), F.struct((-best.start).alias("start"), best.length.alias("length"), (-best.period).alias("period")))
