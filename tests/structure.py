"""Plain-Python versions of the queries on a graph's structure."""

from __future__ import annotations

from collections import Counter, defaultdict

from . import brute


def members(folder: str) -> tuple[list, list]:
    """(ids, edges between different members) of the social graph."""
    ids = {r[0] for r in brute.table(folder, "members")}
    edges = [(s, d) for s, d, *_ in brute.table(folder, "member_links") if s in ids and d in ids and s != d]
    return sorted(ids), edges


def reach(edges, starts) -> set:
    out = defaultdict(list)
    for s, d in edges:
        out[s].append(d)
    seen, stack = set(starts), list(starts)
    while stack:
        for v in out[stack.pop()]:
            if v not in seen:
                seen.add(v)
                stack.append(v)
    return seen


def core(ids, edges) -> set:
    """The largest set in which all reach each other (Kosaraju's algorithm)."""
    out, into = defaultdict(list), defaultdict(list)
    for s, d in edges:
        out[s].append(d)
        into[d].append(s)
    done, order = set(), []
    for v in ids:
        stack = [(v, iter(out[v]))] if v not in done else []
        done.add(v)
        while stack:
            u, rest = stack[-1]
            w = next((w for w in rest if w not in done), None)
            if w is None:
                order.append(u)
                stack.pop()
            else:
                done.add(w)
                stack.append((w, iter(out[w])))
    taken, sets = set(), []
    for v in reversed(order):
        if v in taken:
            continue
        found, stack = {v}, [v]
        taken.add(v)
        while stack:
            for w in into[stack.pop()]:
                if w not in taken:
                    taken.add(w)
                    found.add(w)
                    stack.append(w)
        sets.append(found)
    return min(sets, key=lambda s: (-len(s), min(s)))


def bow_tie(ids, edges) -> dict:
    middle = core(ids, edges)
    back = [(d, s) for s, d in edges]
    into, out, any_way = reach(back, middle), reach(edges, middle), reach(edges + back, middle)
    return {v: "core" if v in middle else "in" if v in into else "out" if v in out else "side" if v in any_way else "apart" for v in ids}


def cheapest_network(edges) -> set:
    """Kruskal's algorithm over (weight, a, b)."""
    parent = {}

    def find(v):
        parent.setdefault(v, v)
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    kept = set()
    for w, a, b in sorted({(w, min(s, d), max(s, d)) for s, d, w in edges if s != d}):
        if find(a) != find(b):
            parent[find(a)] = find(b)
            kept.add((a, b, w))
    return kept


def edge_usage(ids, edges, origins) -> dict:
    least = {}
    for s, d, w in edges:
        least[s, d] = min(w, least.get((s, d), w))
    used = Counter()
    for origin in origins:
        for _, _, path in brute.dijkstra_paths(ids, edges, origin).values():
            used.update(zip(path, path[1:]))
    return {pair: (least[pair], n) for pair, n in used.items()}


def triangles(ids, edges) -> dict:
    near = defaultdict(set)
    for s, d in edges:
        near[s].add(d)
        near[d].add(s)
    out = {}
    for v in ids:
        n = len(near[v])
        t = sum(len(near[v] & near[u]) for u in near[v]) // 2
        out[v] = (n, t, t / (n * (n - 1) / 2) if n > 1 else None)
    return out


def similar(edges, k) -> dict:
    into, out = defaultdict(set), defaultdict(set)
    for s, d in edges:
        into[d].add(s)
        out[s].add(d)
    best = {}
    for v in into:
        shared = Counter(u for s in into[v] for u in out[s] if u != v)
        rated = [(-n / len(into[v] | into[u]), u, n) for u, n in shared.items()]
        for i, (score, u, n) in enumerate(sorted(rated)[:k]):
            best[v, i + 1] = (u, n, -score)
    return best


def suggestions(edges, k) -> dict:
    out = defaultdict(set)
    for s, d in edges:
        out[s].add(d)
    best = {}
    for v in list(out):
        common = Counter(c for b in out[v] for c in out[b] if c != v and c not in out[v])
        for i, (n, c) in enumerate(sorted((-n, c) for c, n in common.items())[:k]):
            best[v, i + 1] = (c, -n)
    return best


def communities(ids, edges, rounds) -> dict:
    near = defaultdict(list)
    for s, d in edges:
        near[s].append(d)
        near[d].append(s)
    label = {v: v for v in ids}
    for _ in range(rounds):
        label = {v: min((-n, x) for x, n in Counter(label[u] for u in near[v]).items())[1] if near[v] else label[v] for v in ids}
    return label


def neighbour_sets(edges) -> dict:
    out = defaultdict(set)
    for s, d in edges:
        if s != d:
            out[s].add(d)
            out[d].add(s)
    return out


def cores(ids, edges) -> dict:
    """Core numbers by peeling the vertex with the fewest neighbours left."""
    left, k, out = neighbour_sets(edges), 0, dict.fromkeys(ids, 0)
    while left:
        v = min(left, key=lambda u: len(left[u]))
        k = max(k, len(left[v]))
        out[v] = k
        for u in left.pop(v):
            left[u].discard(v)
    return out


def campaign(edges, k: int) -> list:
    """(vertex, followers, new followers, reached) of each choice."""
    follow = defaultdict(set)
    for s, d in edges:
        if s != d:
            follow[d].add(s)
    told, out = set(), []
    while len(out) < k and follow:
        v = min((v for v in follow if v not in {o[0] for o in out}), key=lambda u: (-len(follow[u] - told), u), default=None)
        if v is None or not follow[v] - told:
            break
        new = len(follow[v] - told)
        told |= follow[v]
        out.append((v, len(follow[v]), new, len(told)))
    return out


def cut_off(edges, source) -> dict:
    """How many vertices are no longer reached when each vertex is taken away."""
    out = defaultdict(list)
    for s, d in edges:
        out[s].append(d)
    usual, lost = reach(edges, [source]), {}
    for x in usual - {source}:
        seen, stack = {source, x}, [source]
        while stack:
            fresh = set(out[stack.pop()]) - seen
            seen |= fresh
            stack += fresh
        if len(seen) < len(usual):
            lost[x] = len(usual) - len(seen)
    return lost


def closeness(ids, edges) -> dict:
    """Exact sums of 1 / distance by a search backwards from every vertex."""
    into = defaultdict(set)
    for s, d in edges:
        into[d].add(s)
    out = {}
    for v in ids:
        seen, ring, distance, total = {v}, {v}, 0, 0.0
        while ring:
            total += len(ring) / distance if distance else 0
            ring = set().union(*(into[u] for u in ring)) - seen
            seen |= ring
            distance += 1
        out[v] = total
    return out
