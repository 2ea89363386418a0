"""Metric trees built middle-out from anchors, for grouping points by their nearest entry.

A set of points is first covered by about the square root of its size of
*anchors*: each new anchor is the point farthest from its own anchor and takes
over the points that are nearer to it.  Anchors' balls are then merged in
pairs, the tightest pair first, up to one root, and crowded balls are divided
the same way below.  Every ball caches the number and the sum of its points.

To find the nearest of a list of entries for all points, each ball inherits
the entries that its parent could not rule out, and rules out more.  Once one
entry is left it owns the whole ball, and the cached number and sum stand for
all its points.
"""

from __future__ import annotations

import numpy as np

#: Points that a ball may hold without being divided.
LEAF = 512

#: Sizes up to which all sums of squares of a part are exact in floating point.
EXACT = 1 << 20


def distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer points (rows) to integer entries (columns)."""
    most = max((int(np.abs(a).max()) for a in (points, entries) if a.size), default=0)
    if most <= EXACT:
        p, e = points.astype(float), entries.astype(float)
        return np.einsum("ij,ij->i", p, p)[:, None] - 2 * (p @ e.T) + np.einsum("ij,ij->i", e, e)
    return np.stack([((points - e) ** 2).sum(1) for e in entries], 1)


class MetricTree:
    """A tree over the rows of an integer array.

    ``order`` lists the points so that each ball holds a stretch of them, from
    ``start`` to ``stop``.  ``left`` and ``right`` are its children, -1 below.
    """

    FIELDS = np.dtype([("left", "<i4"), ("right", "<i4"), ("start", "<i4"), ("stop", "<i4"), ("radius", "<f8")])

    def __init__(self, points: np.ndarray, order: np.ndarray, balls: np.ndarray):
        self.order, self.balls = order, balls
        self.points = points[order]
        total = np.zeros((len(points) + 1, points.shape[1]), np.int64)
        np.cumsum(self.points, axis=0, out=total[1:])
        self.counts = (balls["stop"] - balls["start"]).astype(np.int64)
        self.sums = total[balls["stop"]] - total[balls["start"]]
        self.centres = self.sums / np.maximum(self.counts, 1)[:, None]

    @classmethod
    def build(cls, points: np.ndarray) -> MetricTree:
        balls: list[list] = []
        exact = points.astype(float)
        order = _grow(exact, np.arange(len(points)), balls)[1]
        table = np.array([tuple(b) for b in _placed(balls)], cls.FIELDS)
        return cls(points, order.astype(np.int32), table)

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest entry of every point, and each entry's number and sum of points.

        Ties go to the lower index.  The first result is in the order of the
        points that the tree was built from.
        """
        many = len(entries)
        e = entries.astype(float)
        apart = np.sqrt(np.maximum(distances(entries, entries), 0).astype(float))
        counts, sums = np.zeros(many, np.int64), np.zeros((many, entries.shape[1]), np.int64)
        nearest = np.zeros(len(self.order), np.int64)
        # An entry equal to an earlier one never wins a tie.
        listed = np.zeros((1, many), bool)
        listed[0, np.unique(entries, axis=0, return_index=True)[1]] = True
        balls, loose, lists = np.array([len(self.balls) - 1]), [], []
        while len(balls):
            centre, radius = self.centres[balls], self.balls["radius"][balls]
            away = np.einsum("ij,ij->i", centre, centre)[:, None] - 2 * (centre @ e.T) + np.einsum("ij,ij->i", e, e)
            best = np.where(listed, away, np.inf).argmin(1)
            rows = np.arange(len(balls))
            lead = away - away[rows, best][:, None]
            reach = 2 * radius[:, None] * apart[best]
            # Beyond rounding, every point of the ball is nearer to the best entry.
            listed = listed & ~(lead > reach + 1e-6 + 1e-9 * (np.abs(away) + reach))
            owned = listed.sum(1) == 1
            for ball, entry in zip(balls[owned].tolist(), best[owned].tolist(), strict=True):
                nearest[self.balls["start"][ball] : self.balls["stop"][ball]] = entry
            np.add.at(counts, best[owned], self.counts[balls[owned]])
            np.add.at(sums, best[owned], self.sums[balls[owned]])
            leaf = self.balls["left"][balls] < 0
            at = np.flatnonzero(leaf & ~owned)
            loose += [np.arange(a, b) for a, b in zip(self.balls["start"][balls[at]].tolist(), self.balls["stop"][balls[at]].tolist(), strict=True)]
            lists += [np.repeat(listed[i : i + 1], self.counts[balls[i]], axis=0) for i in at]
            inner = np.flatnonzero(~leaf & ~owned)
            listed = np.concatenate([listed[inner], listed[inner]])
            balls = np.concatenate([self.balls["left"][balls[inner]], self.balls["right"][balls[inner]]])
        if loose:
            at = np.concatenate(loose)
            found = distances(self.points[at], entries)
            far = np.inf if found.dtype.kind == "f" else np.iinfo(np.int64).max
            nearest[at] = which = np.where(np.concatenate(lists), found, far).argmin(1)
            counts += np.bincount(which, minlength=many)
            np.add.at(sums, which, self.points[at])
        out = np.empty_like(nearest)
        out[self.order] = nearest
        return out, counts, sums


def _anchors(points: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner and distance to it for each point, and the anchors' places."""
    places = [0]
    away = np.sqrt(((points - points[0]) ** 2).sum(1))
    owner = np.zeros(len(points), np.int64)
    while len(places) < count:
        new = int(away.argmax())
        if away[new] == 0:
            break
        # A point at most half as far from its anchor as the new one is stays there.
        between = np.sqrt(((points[places] - points[new]) ** 2).sum(1))
        open_ = np.flatnonzero(2 * away > between[owner])
        nearer = np.sqrt(((points[open_] - points[new]) ** 2).sum(1))
        taken = nearer < away[open_]
        owner[open_[taken]], away[open_[taken]] = len(places), nearer[taken]
        places.append(new)
    return owner, away, np.array(places)


def _grow(points: np.ndarray, rows: np.ndarray, balls: list[list]) -> tuple[int, np.ndarray]:
    """Add the balls of some points to ``balls``, as (left, right, rows or None, radius);
    returns the number of their root and the points in its order."""
    mine = points[rows]
    centre = mine.mean(0) if len(rows) else np.zeros(points.shape[1])
    radius = float(np.sqrt(((mine - centre) ** 2).sum(1).max(initial=0)))
    if len(rows) <= LEAF or radius == 0:
        balls.append([-1, -1, len(rows), radius])
        return len(balls) - 1, rows
    owner, _, places = _anchors(mine, max(2, int(len(rows) ** 0.5)))
    if len(places) == 1:
        balls.append([-1, -1, len(rows), radius])
        return len(balls) - 1, rows
    sorted_rows = rows[np.argsort(owner, kind="stable")]
    groups = np.split(sorted_rows, np.cumsum(np.bincount(owner, minlength=len(places)))[:-1])
    nodes, orders, centres, radii, sizes = [], [], [], [], []
    for group in groups:
        node, order = _grow(points, group, balls)
        nodes.append(node)
        orders.append(order)
        centres.append(points[group].mean(0))
        radii.append(balls[node][3])
        sizes.append(len(group))
    return _merge(nodes, orders, np.array(centres), np.array(radii), np.array(sizes, float), balls)


def _merge(nodes, orders, centres, radii, sizes, balls) -> tuple[int, np.ndarray]:
    """Merge balls in pairs, the tightest pair first, until one is left."""
    gap = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(2)) + radii[:, None] + radii[None]
    np.fill_diagonal(gap, np.inf)
    for _ in range(len(nodes) - 1):
        a, b = divmod(int(gap.argmin()), len(nodes))
        size = sizes[a] + sizes[b]
        centre = (centres[a] * sizes[a] + centres[b] * sizes[b]) / size
        radius = max(float(np.sqrt(((centre - centres[i]) ** 2).sum())) + radii[i] for i in (a, b))
        balls.append([nodes[a], nodes[b], int(size), radius])
        nodes[a], orders[a] = len(balls) - 1, [orders[a], orders[b]]
        centres[a], radii[a], sizes[a] = centre, radius, size
        gap[b], gap[:, b] = np.inf, np.inf
        row = np.sqrt(((centres - centre) ** 2).sum(1)) + radii + radius
        row[np.isinf(gap[a])] = np.inf
        gap[a], gap[:, a] = row, row
        last = a
    return nodes[last], np.concatenate(list(_flat(orders[last])))


def _flat(tree):
    """The arrays of nested pairs, from left to right."""
    stack = [tree]
    while stack:
        part = stack.pop()
        if isinstance(part, list):
            stack += [part[1], part[0]]
        else:
            yield part


def _placed(balls: list[list]) -> list[list]:
    """Give each ball the stretch of the order that it holds; parents follow their children."""
    start = {len(balls) - 1: 0}
    out = [None] * len(balls)
    for node in range(len(balls) - 1, -1, -1):
        left, right, size, radius = balls[node]
        out[node] = [left, right, start[node], start[node] + size, radius]
        if left >= 0:
            start[left], start[right] = start[node], start[node] + balls[left][2]
    return out
