"""Plain-Python implementations of the graph algorithms, for checking small test graphs."""

from __future__ import annotations

from collections import defaultdict, deque


def adjacency(edge_rows):
    out = defaultdict(set)
    for u, x in edge_rows:
        out[u].add(x)
    return out


def mutual_neighbors(out):
    nbr = defaultdict(set)
    for u, fs in out.items():
        for x in fs:
            if x != u and u in out.get(x, ()):
                nbr[u].add(x)
    return nbr


def components(nbr):
    comp, seen = {}, set()
    for s in sorted(nbr):
        if s in seen:
            continue
        group, q = [], deque([s])
        seen.add(s)
        while q:
            v = q.popleft()
            group.append(v)
            for w in nbr[v]:
                if w not in seen:
                    seen.add(w)
                    q.append(w)
        m = min(group)
        for v in group:
            comp[v] = m
    return comp


def bfs(nbr, source):
    dist = {source: 0}
    q = deque([source])
    while q:
        v = q.popleft()
        for w in nbr.get(v, ()):
            if w not in dist:
                dist[w] = dist[v] + 1
                q.append(w)
    return dist


def core_numbers(nbr):
    deg = {v: len(ns) for v, ns in nbr.items()}
    core, removed = {}, set()
    k = 0
    remaining = dict(deg)
    while remaining:
        v = min(remaining, key=lambda x: (remaining[x], x))
        k = max(k, remaining[v])
        core[v] = k
        del remaining[v]
        removed.add(v)
        for w in nbr[v]:
            if w in remaining:
                remaining[w] -= 1
    return core


def scc(out, nodes):
    index, low, on, stack, comp = {}, {}, set(), [], {}
    counter = [0]
    succ = {v: [x for x in out.get(v, ()) if x != v] for v in nodes}
    for root in nodes:
        if root in index:
            continue
        work = [(root, iter(succ[root]))]
        index[root] = low[root] = counter[0]
        counter[0] += 1
        stack.append(root)
        on.add(root)
        while work:
            v, it = work[-1]
            advanced = False
            for w in it:
                if w not in index:
                    index[w] = low[w] = counter[0]
                    counter[0] += 1
                    stack.append(w)
                    on.add(w)
                    work.append((w, iter(succ[w])))
                    advanced = True
                    break
                if w in on:
                    low[v] = min(low[v], index[w])
            if advanced:
                continue
            work.pop()
            if work:
                low[work[-1][0]] = min(low[work[-1][0]], low[v])
            if low[v] == index[v]:
                members = []
                while True:
                    w = stack.pop()
                    on.discard(w)
                    members.append(w)
                    if w == v:
                        break
                m = min(members)
                for w in members:
                    comp[w] = m
    return comp


def pagerank(out, nodes, damping=0.85, rounds=300):
    nodes = sorted(nodes)
    n = len(nodes)
    succ = {v: [x for x in out.get(v, ()) if x != v] for v in nodes}
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(rounds):
        dangling = sum(rank[v] for v in nodes if not succ[v])
        new = {v: (1 - damping) / n + damping * dangling / n for v in nodes}
        for v in nodes:
            if succ[v]:
                share = damping * rank[v] / len(succ[v])
                for x in succ[v]:
                    new[x] += share
        rank = new
    return rank
