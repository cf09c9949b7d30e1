"""Linking similar rows that stand near each other in a sorted order."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def stars(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest row reachable from each of ``size`` rows over the given links."""
    root = np.arange(size)
    while len(left):
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        while (new != new[new]).any():
            new = new[new]
        if (new == root).all():
            break
        root = new
        apart = root[left] != root[right]
        left, right = left[apart], right[apart]
    return root


def link_ahead(size: int, together: Callable[[np.ndarray, int], np.ndarray],
               similar: Callable[[np.ndarray, np.ndarray], np.ndarray], enough: int = 3) -> np.ndarray:
    """Link similar rows of one sorted stretch and return each row's smallest linked row.

    ``together(i, step)`` says whether rows i and i + step still belong to one region
    of the order (once false, it stays false for larger steps); ``similar(i, j)``
    compares rows.  A pair is compared while either row has fewer than ``enough``
    links, so large regions of copies take a few comparisons per row, and a row
    without a partner is compared with its whole region.
    """
    found = np.zeros(size, np.int64)
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    ahead = behind = np.arange(size)
    step = 1
    while len(ahead) or len(behind):
        ahead = ahead[(ahead + step < size) & (found[ahead] < enough)]
        ahead = ahead[together(ahead, step)]
        behind = behind[(behind >= step) & (found[behind] < enough)]
        behind = behind[together(behind - step, step)]
        earlier = behind - step
        i = np.concatenate([ahead, earlier[found[earlier] >= enough]])
        hit = i[similar(i, i + step)]
        left.append(hit)
        right.append(hit + step)
        found[hit] += 1
        found[hit + step] += 1
        step += 1
    return stars(size, np.concatenate(left), np.concatenate(right))
