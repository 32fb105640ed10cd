"""Plain sequential replay of the link event stream, for checking the jobs that depend on its order."""

import pyarrow.parquet as pq


class Components:
    def __init__(self):
        self.parent, self.low, self.size = {}, {}, {}

    def add(self, x):
        if x not in self.parent:
            self.parent[x], self.low[x], self.size[x] = x, x, 1

    def find(self, x):
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra == rb:
            return False
        self.parent[rb] = ra
        self.size[ra] += self.size[rb]
        self.low[ra] = min(self.low[ra], self.low[rb])
        return True

    def link(self, a, b):
        for v in (a, b):
            if v is not None:
                self.add(v)
        if a is not None and b is not None:
            return self.union(a, b)
        return False


def load(folder):
    def rows(name):
        return pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    return rows("link_edges"), rows("link_events"), rows("link_queries")


def first_deliveries(events):
    first = {}
    for e in events:
        key = (e["arrival_time"], e["batch_id"],
               e["src"] is None, e["src"] or 0, e["dst"] is None, e["dst"] or 0,
               e["rule"] is None, e["rule"] or "", e["event_time"])
        if e["event_id"] not in first or key < first[e["event_id"]][0]:
            first[e["event_id"]] = (key, e)
    return sorted((e for _, e in first.values()), key=lambda e: (e["arrival_time"], e["event_id"]))


def base(edges):
    comps = Components()
    for e in edges:
        comps.link(e["src"], e["dst"])
    return comps


def merges(folder):
    edges, events, _ = load(folder)
    comps, out = base(edges), []
    for e in first_deliveries(events):
        a, b = e["src"], e["dst"]
        if a is None or b is None:
            continue
        comps.add(a)
        comps.add(b)
        ra, rb = comps.find(a), comps.find(b)
        if ra != rb:
            la, lb = comps.low[ra], comps.low[rb]
            out.append((e["event_id"], la, lb, min(la, lb)))
            comps.union(a, b)
    return out


def per_batch(folder):
    edges, events, _ = load(folder)
    comps = base(edges)
    by_batch = {}
    for e in first_deliveries(events):
        by_batch.setdefault(e["batch_id"], []).append(e)
    out = []
    for b in sorted({e["batch_id"] for e in events}):
        for e in by_batch.get(b, []):
            comps.link(e["src"], e["dst"])
        roots = {}
        for v in comps.parent:
            r = comps.find(v)
            roots[r] = roots.get(r, 0) + 1
        out.append((b, len(comps.parent), len(roots), max(roots.values(), default=0)))
    return out


def lookups(folder):
    edges, events, queries = load(folder)
    comps, ordered, pos, out = base(edges), first_deliveries(events), 0, []
    for q in sorted(queries, key=lambda q: (q["asked_at"], q["query_id"])):
        while pos < len(ordered) and ordered[pos]["arrival_time"] <= q["asked_at"]:
            comps.link(ordered[pos]["src"], ordered[pos]["dst"])
            pos += 1
        u, v = q["left_id"], q["right_id"]
        if u is None or v is None:
            linked = None
        elif u == v:
            linked = True
        else:
            linked = u in comps.parent and v in comps.parent and comps.find(u) == comps.find(v)
        out.append((q["query_id"], u, v, linked))
    return out
