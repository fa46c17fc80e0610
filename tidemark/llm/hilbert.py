"""Sorting points along a Hilbert curve and keeping them in flat blocks.

Neighbours on the curve are neighbours in space, so a block of consecutive
points fits into a small box.  The coordinate transform is the one that John
Skilling published in "Programming the Hilbert curve" (2004).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Coordinates that the curve runs through; it ignores further ones.
AXES = 12


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """Positions of whole-number ``points`` (a row each) in the order of a Hilbert curve through their box."""
    if not len(points):
        return np.zeros(0, np.int64)
    points = points[:, :AXES]
    axes = points.shape[1]
    bits = min(10, 60 // axes)
    low = points.min(axis=0)
    span = np.maximum(points.max(axis=0) - low, 1)
    x = ((points - low) * ((1 << bits) - 1) // span).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(axes):
            high = (x[i] >> bit & 1).astype(bool)
            swapped = np.where(high, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(high, below, swapped)
            x[i] ^= swapped
    for i in range(1, axes):
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    place = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for i in range(axes):
            place = place << 1 | (x[i] ^ flip) >> bit & 1
    return np.argsort(place, kind="stable")


class Blocks(NamedTuple):
    """Blocks of points: the points, how many of them count, their box and their sum.

    The last point of a block that isn't full is repeated to its end.
    """

    points: np.ndarray
    sizes: np.ndarray
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray


def flat_blocks(points: np.ndarray, size: int) -> Blocks:
    """Cut ``points`` into blocks of ``size`` consecutive points."""
    count = -(-len(points) // size)
    sizes = np.full(count, size)
    sizes[-1:] = len(points) - size * (count - 1)
    filled = points[np.minimum(np.arange(count * size), len(points) - 1)].reshape(count, size, -1)
    starts = np.arange(0, len(points), size)
    return Blocks(filled, sizes, filled.min(axis=1), filled.max(axis=1), np.add.reduceat(points, starts, axis=0))


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each box, which entries can be the nearest one to a point inside it.

    An entry is out if even the nearest corner of the box is further from it
    than the whole box is from another entry.
    """
    below, above = low[:, None] - entries, entries - high[:, None]
    nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
    furthest = np.maximum((entries - low[:, None]) ** 2, (entries - high[:, None]) ** 2).sum(axis=2)
    return nearest <= furthest.min(axis=1, keepdims=True)


def nearest_entries(points: np.ndarray, listed: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest listed entry of each block's points and its squared distance; the lower index wins a tie."""
    choice, distance = np.zeros(points.shape[:2], np.int64), np.zeros(points.shape[:2], np.int64)
    lengths = listed.sum(axis=1)
    ranked = np.argsort(~listed, axis=1, kind="stable")  # each block's entries first, in ascending order
    longest = 1
    while True:
        here = np.flatnonzero((lengths <= longest) & (lengths > longest // 2))
        if len(here):
            short = ranked[here, :longest]
            apart = np.zeros((len(here), points.shape[1], short.shape[1]), np.int64)
            for k in range(points.shape[2]):
                apart += (points[here, :, None, k] - entries[short, k][:, None]) ** 2
            unlisted = np.arange(short.shape[1]) >= lengths[here, None]
            apart = np.where(unlisted[:, None], np.iinfo(np.int64).max, apart)
            best = apart.argmin(axis=2)
            choice[here] = np.take_along_axis(short, best, axis=1)
            distance[here] = apart.min(axis=2)
        if longest >= len(entries):
            return choice, distance
        longest *= 2
