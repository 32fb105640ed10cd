"""Small plain-Python implementations and result normalisation for the tests."""

import datetime as dt
import math


def union_find_labels(pairs):
    """Smallest id of each component, by a plain union-find over (src, dst) pairs."""
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        for v in (a, b):
            if v is not None:
                parent.setdefault(v, v)
        if a is not None and b is not None:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in parent}


def normalise(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def as_bag(rows):
    """Rows as a sorted list of normalised tuples (order-insensitive comparison)."""
    return sorted((tuple(normalise(v) for v in row) for row in rows), key=repr)
