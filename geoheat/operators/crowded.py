"""Pair counts between two crowds of places, without comparing every pair.

Both crowds are halved again and again, across and along, into groups of places
that lie together. Two groups whose boxes are wholly within the distance count at
once, and two that are wholly beyond it not at all. Only places on the rim are
compared one by one, so the work grows with the circumference of a circle around
a place and not with its area.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Places that are compared one by one are in groups of at most this many.
_GROUP = 64
#: Pairs of groups that are looked at together.
_PAIRS = 1 << 13
#: Pairs of the smallest groups that are compared together, few enough for a processor's cache.
_RIM_PAIRS = 32
#: Error of a squared distance from a matrix product, as a share of the largest squared coordinate.
_ERROR = 1e-14

Crowd = tuple[np.ndarray, np.ndarray, np.ndarray]  # x, y, weight


@dataclass(frozen=True)
class _Halved:
    """Groups of places at every level: the first has one, each next one twice as many."""

    boxes: list[np.ndarray]  # low x, low y, high x, high y
    sums: list[np.ndarray]
    places: np.ndarray  # x and y by smallest group
    weights: np.ndarray


def _halved(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> _Halved:
    depth = (-(-len(x) // _GROUP) - 1).bit_length()
    size = -(-len(x) // (1 << depth))
    # Copies without weight fill up the groups.
    filled = np.concatenate([np.arange(len(x)), np.zeros((size << depth) - len(x), np.int64)])
    places, weights = np.stack([x, y])[:, filled], np.where(np.arange(len(filled)) < len(x), weight[filled], 0)
    for level in range(depth):
        rows = places[level % 2].reshape(1 << level, -1)
        half = np.argpartition(rows, rows.shape[1] // 2, axis=1)
        order = (half + np.arange(1 << level)[:, None] * rows.shape[1]).ravel()
        places, weights = places[:, order], weights[order]
    places, weights = places.reshape(2, -1, size), weights.reshape(-1, size)
    boxes, sums = [np.concatenate([places.min(axis=2), places.max(axis=2)])], [weights.sum(axis=1)]
    for _ in range(depth):
        box = boxes[-1].reshape(4, -1, 2)
        boxes.append(np.concatenate([box[:2].min(axis=2), box[2:].max(axis=2)]))
        sums.append(sums[-1].reshape(-1, 2).sum(axis=1))
    return _Halved(boxes[::-1], sums[::-1], places, weights)


def _length(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(x * x + y * y)


def _rim_weight(one: _Halved, other: _Halved, p: np.ndarray, q: np.ndarray, d: float) -> int:
    """The weight of near pairs of places in the pairs ``p, q`` of smallest groups.

    Squared distances come from matrix products. Where their error could
    matter, the distance itself decides.
    """
    middle = one.places[:, :1, :1]
    (x, y), (u, v) = one.places - middle, other.places - middle
    a = np.stack([x, y, x * x + y * y, np.ones_like(x)], axis=2)
    b = np.stack([-2 * u, -2 * v, np.ones_like(u), u * u + v * v], axis=1)
    error = _ERROR * max(a[:, :, 2].max(), b[:, 3].max())
    weights = other.weights.astype(np.float64)[:, :, None]
    total = 0
    for k in range(0, len(p), _RIM_PAIRS):
        i, j = p[k : k + _RIM_PAIRS], q[k : k + _RIM_PAIRS]
        squares = np.matmul(a[i], b[j])
        near = squares <= d * d - error
        unsure = np.flatnonzero(~(near | (squares > d * d + error)))
        if len(unsure):
            pair, m, n = np.unravel_index(unsure, near.shape)
            near[pair, m, n] = _length(*(one.places[:, i[pair], m] - other.places[:, j[pair], n])) <= d
        total += int((np.matmul(near.astype(np.float64), weights[j])[:, :, 0].astype(np.int64) * one.weights[i]).sum())
    return total


def pair_weight_between(a: Crowd, b: Crowd, d: float) -> int:
    """Sum of ``w_a * w_b`` over all pairs of places of ``a`` and ``b`` within ``d``.

    Rounding keeps the order of lengths, so a box never says other than the
    places in it would.
    """
    if not len(a[0]) or not len(b[0]):
        return 0
    if int(a[2].sum()) * int(b[2].sum()) >= 1 << 63:
        raise OverflowError("the number of pairs may not fit a long")
    one, other = _halved(*a), _halved(*b)
    total, root = 0, np.zeros(1, np.int64)
    waiting, rim = [(0, 0, root, root)], []
    with np.errstate(over="ignore", invalid="ignore"):
        while waiting:
            i, j, p, q = waiting.pop()
            if len(p) > _PAIRS:
                waiting += [(i, j, p[k : k + _PAIRS], q[k : k + _PAIRS]) for k in range(0, len(p), _PAIRS)]
                continue
            left, right = one.boxes[i][:, p], other.boxes[j][:, q]
            ahead, behind = right[2:] - left[:2], left[2:] - right[:2]
            inside = _length(*np.maximum(ahead, behind)) <= d
            total += int((one.sums[i][p[inside]] * other.sums[j][q[inside]]).sum())
            unsettled = ~inside & (_length(*np.maximum(np.maximum(-ahead, -behind), 0.0)) <= d)
            p, q = p[unsettled], q[unsettled]
            more_left, more_right = len(one.boxes) - 1 - i, len(other.boxes) - 1 - j
            if not more_left and not more_right:
                rim.append((p, q))
                continue
            # The side with larger groups is halved, or both.
            if more_left >= more_right:
                i, p, q = i + 1, np.concatenate([2 * p, 2 * p + 1]), np.concatenate([q, q])
            if more_right >= more_left:
                j, p, q = j + 1, np.concatenate([p, p]), np.concatenate([2 * q, 2 * q + 1])
            if len(p):
                waiting.append((i, j, p, q))
        if rim:
            total += _rim_weight(one, other, *(np.concatenate(x) for x in zip(*rim)), d)
    return total
