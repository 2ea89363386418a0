"""Plain-Python versions of the graph algorithms, for checking results."""

from __future__ import annotations

import heapq
from collections import defaultdict, deque

import duckdb
import numpy as np


def table(folder: str, name: str) -> list[tuple]:
    return duckdb.connect().execute(f"SELECT * FROM read_parquet('{folder}/{name}.parquet')").fetchall()


def link_graph(folder: str):
    """(ids, edges) of the rank graph, parsed exactly as stored."""
    ids = set()
    for _, line in table(folder, "article_lines"):
        if "\t" in line:
            ids.add(line.split("\t")[0])
    edges = []
    for _, line in table(folder, "link_lines"):
        if "\t" in line:
            parts = line.split("\t")
            if parts[0] in ids and parts[1] in ids:
                edges.append((parts[0], parts[1]))
    return sorted(ids), edges


def station_graph(folder: str, need_weight: bool):
    ids = {r[0] for r in table(folder, "stations")}
    values = {r[0]: r[2] for r in table(folder, "stations")}
    labels = {r[0]: r[1] for r in table(folder, "stations")}
    edges = []
    for s, d, w in table(folder, "tracks"):
        if s is None or d is None or s not in ids or d not in ids:
            continue
        if need_weight and w is None:
            continue
        edges.append((s, d, w))
    return sorted(ids), edges, values, labels


def pagerank(ids, edges, r=0.1, n=35):
    index = {v: i for i, v in enumerate(ids)}
    out = np.zeros(len(ids))
    for s, _ in edges:
        out[index[s]] += 1
    src = np.array([index[s] for s, _ in edges], dtype=np.int64)
    dst = np.array([index[d] for _, d in edges], dtype=np.int64)
    x = np.ones(len(ids))
    for _ in range(n):
        msg = np.zeros(len(ids))
        np.add.at(msg, dst, x[src] / out[src])
        x = r + (1 - r) * msg
    return dict(zip(ids, x * len(ids) / x.sum()))


def personalized(ids, edges, source, r=0.5, n=10):
    index = {v: i for i, v in enumerate(ids)}
    out = np.zeros(len(ids))
    for s, _ in edges:
        out[index[s]] += 1
    src = np.array([index[s] for s, _ in edges], dtype=np.int64)
    dst = np.array([index[d] for _, d in edges], dtype=np.int64)
    x = np.zeros(len(ids))
    x[index[source]] = 1.0
    reach = np.zeros(len(ids), dtype=bool)
    reach[index[source]] = True
    for _ in range(n):
        msg = np.zeros(len(ids))
        np.add.at(msg, dst, x[src] / out[src])
        x = (1 - r) * msg
        x[index[source]] += r
        nxt = reach.copy()
        nxt[dst[reach[src]]] = True
        reach = nxt
    x = x / x.sum()
    return {ids[i]: x[i] for i in range(len(ids)) if reach[i] and x[i] > 0}


def dijkstra_paths(ids, edges, source):
    """(cost, hops, path) per reachable vertex, ties by hops then path."""
    adj = defaultdict(list)
    for s, d, w in edges:
        adj[s].append((d, w))
    best = {source: (0, 0, (source,))}
    pq = [(0, 0, (source,))]
    done = set()
    while pq:
        c, h, p = heapq.heappop(pq)
        u = p[-1]
        if u in done or best.get(u) != (c, h, p):
            continue
        done.add(u)
        for v, w in adj[u]:
            cand = (c + w, h + 1, p + (v,))
            if v not in best or cand < best[v]:
                best[v] = cand
                heapq.heappush(pq, cand)
    return best


def bfs_hops(ids, edges, source):
    adj = defaultdict(list)
    for s, d, *_ in edges:
        adj[s].append(d)
    dist = {source: 0}
    q = deque([source])
    while q:
        u = q.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    return dist


def ancestors_best(ids, edges, value, pick):
    """pick(value over the vertex and all vertices that can reach it)."""
    radj = defaultdict(list)
    for s, d, *_ in edges:
        radj[d].append(s)
    out = {}
    for v in ids:
        seen = {v}
        stack = [v]
        while stack:
            u = stack.pop()
            for x in radj[u]:
                if x not in seen:
                    seen.add(x)
                    stack.append(x)
        vals = [value(u) for u in seen if value(u) is not None]
        out[v] = pick(vals) if vals else None
    return out


def components(ids, edges):
    parent = {v: v for v in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d, *_ in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for v in ids:
        groups[find(v)].append(v)
    return {v: min(g) for g in groups.values() for v in g}
