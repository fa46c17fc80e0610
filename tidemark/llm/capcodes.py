"""Spherical caps around the directions of random product codes.

A code rotates the space at random, cuts it into three parts and draws some
random directions in each.  Every choice of one direction for each part is a
filter, so a code has very many filters without storing any.  A vector falls
into the filters whose direction is nearly as close to it as that of the
closest one.  They are found part by part: what a choice loses against the best
one adds up over the parts, and a choice is dropped once it has lost too much.
"""

from __future__ import annotations

import math

import numpy as np

#: Parts that the space is cut into, and components that a part has at least.
PARTS, PART_DIMS = 3, 4
#: Directions drawn in one part: at least and at most.
DIRECTIONS = 16, 2048
#: Vectors decoded at a time, which bounds the memory of half-made choices.
DECODED = 512
#: Pairs of random vectors that the slack is measured on.
MEASURED = 4000


class CapCode:
    """One product code over vectors of ``dims`` components, with about ``filters`` filters."""

    def __init__(self, dims: int, filters: int, seed: int):
        parts = max(1, min(PARTS, dims // PART_DIMS))
        least, most = DIRECTIONS
        self.width = min(most, max(least, math.ceil(filters ** (1 / parts))))
        rng = np.random.default_rng([seed, dims])
        self.rotation = np.linalg.qr(rng.standard_normal((dims, dims)))[0]
        self.cuts = np.linspace(0, dims, parts + 1).astype(int)
        self.directions = []
        for a, b in zip(self.cuts[:-1], self.cuts[1:], strict=True):
            drawn = rng.standard_normal((self.width, b - a))
            self.directions.append(drawn / np.linalg.norm(drawn, axis=1, keepdims=True) / math.sqrt(parts))

    def near(self, units: np.ndarray, slack: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every (row, filter, loss) of unit vectors whose cosine is within ``slack`` of the row's best."""
        found = [self._decode(units[at : at + DECODED], slack, at) for at in range(0, max(len(units), 1), DECODED)]
        rows, filters, losses = (np.concatenate(column) for column in zip(*found, strict=True))
        return rows, filters, losses

    def _decode(self, units: np.ndarray, slack: float, first: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        turned = units @ self.rotation
        rows, filters, lost = np.arange(len(units)), np.zeros(len(units), np.int64), np.zeros(len(units))
        for a, b, directions in zip(self.cuts[:-1], self.cuts[1:], self.directions, strict=True):
            cosine = turned[:, a:b] @ directions.T
            loss = lost[:, None] + (cosine.max(axis=1, keepdims=True) - cosine)[rows]
            at, choice = np.nonzero(loss <= slack)
            rows, filters, lost = rows[at], filters[at] * self.width + choice, loss[at, choice]
        return rows + first, filters, lost


def needed_slack(code: CapCode, cosine: float, missed: float) -> float:
    """The least slack with which two vectors at ``cosine`` share a filter, but for a share of ``missed``.

    Measured on random pairs: the code's rotation makes all pairs at one angle alike.
    """
    rng = np.random.default_rng(len(code.rotation))
    one, other = rng.standard_normal((2, MEASURED, len(code.rotation)))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-12)
    other = cosine * one + math.sqrt(max(0.0, 1 - cosine**2)) * other
    slack = 0.02
    while True:
        (rows, filters, lost), (rows2, filters2, lost2) = code.near(one, slack), code.near(other, slack)
        span = np.int64(code.width) ** len(code.directions)
        _, a, b = np.intersect1d(rows * span + filters, rows2 * span + filters2, assume_unique=True, return_indices=True)
        needed = np.full(MEASURED, np.inf)
        np.minimum.at(needed, rows[a], np.maximum(lost[a], lost2[b]))
        enough = np.sort(needed)[-1 - int(missed * MEASURED)]
        if enough <= slack:
            return float(enough)
        slack *= 1.5
