"""Sorting long sequences a few places at a time."""

from __future__ import annotations

import numpy as np


def split_ranks(ranks: np.ndarray, differs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranks of sorted items after one more comparison, and how many items share each of them.

    An item's rank is the place of its group's first item in the whole order.
    ``ranks`` holds those so far, in order; ``differs`` tells for every item
    whether the new comparison sets it apart from the item before.
    """
    new_group = np.append(True, ranks[1:] != ranks[:-1])
    firsts = np.flatnonzero(new_group | differs)
    counts = np.diff(np.append(firsts, len(ranks)))
    group_first = np.maximum.accumulate(np.where(new_group, np.arange(len(ranks)), 0))
    return np.repeat(ranks[firsts] + firsts - group_first[firsts], counts), np.repeat(counts, counts)
