"""Attaching component labels to rows keyed by a node id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.operators.skew import find_hot_keys, lookup_join


def attach(
    rows: DataFrame,
    key: Column | str,
    lookup: DataFrame,
    lookup_key: str,
    *,
    how: str = "left",
    hot_keys: Sequence | None = None,
) -> DataFrame:
    """Join ``lookup`` (one row per key) to ``rows`` on ``key``, hot keys split off.

    ``key`` may be an expression; it is materialised as column ``__key`` and
    dropped again.  Rows whose key is NULL stay out of the shuffle if they are many.
    ``hot_keys`` are looked for in ``rows`` unless given.
    """
    keyed = rows.withColumn("__key", F.col(key) if isinstance(key, str) else key)
    if hot_keys is None:
        hot_keys = find_hot_keys(keyed, "__key", rows.count())
    return lookup_join(keyed, "__key", lookup, lookup_key, how=how, hot_keys=hot_keys).drop("__key")


def replace_ends(rows: DataFrame, ends: Sequence[str], lookup: DataFrame, value: str) -> DataFrame:
    """Replace every column in ``ends`` by its ``value`` in ``lookup`` (``__node`` and value); ids without one stay."""
    # Looked for before the first join, which would otherwise be made again for each search.
    total = rows.count()
    hot = {end: find_hot_keys(rows, end, total) for end in ends}
    for end in ends:
        rows = attach(rows, end, lookup, "__node", hot_keys=hot[end]).withColumn(end, F.coalesce(value, end)).drop(value)
    return rows


def label_of(labels: DataFrame, alias: str = "component_id") -> DataFrame:
    """Labels as a lookup table ``(__node, <alias>)``."""
    return labels.select(F.col("node").alias("__node"), F.col("component_id").alias(alias))
