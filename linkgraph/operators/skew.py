"""Joins that stay balanced when one key holds a large share of the rows.

Many joins here attach one value per node (its minimum neighbour, its label)
to every edge row of that node.  A placeholder record or the centre of a
giant component can own a third of all edge rows, and a plain shuffle join
would send all of them to one task.  ``lookup_join`` splits such hot keys
off: their few lookup rows are broadcast (their number is bounded, see
``find_hot_keys``) while every other key takes the ordinary shuffle join.
Adaptive query execution's skew handling stays on as a second line of
defence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds this many times the average rows of a shuffle partition.
HOT_FACTOR = 4.0
# Rows to sample when estimating key frequencies.
SAMPLE_ROWS = 2_000_000


def heavy_keys(
    df: DataFrame, key: str, total_rows: int, threshold_rows: float, *, seed: int = 17
) -> list:
    """Keys estimated to hold at least ``threshold_rows`` of ``total_rows`` rows.

    Frequencies are estimated on a sample of about ``SAMPLE_ROWS`` rows (all
    rows when there are fewer); about ``total_rows / threshold_rows`` keys can
    qualify at most.  NULL counts as a key and is returned as None.
    """
    if total_rows <= 0:
        return []
    fraction = min(1.0, SAMPLE_ROWS / total_rows)
    sampled = df.select(key)
    if fraction < 1.0:
        sampled = sampled.sample(fraction=fraction, seed=seed)
    heavy = (
        sampled.groupBy(key)
        .count()
        .where(F.col("count") >= threshold_rows * fraction)
    )
    return [row[0] for row in heavy.collect()]


def may_be_hot(df: DataFrame, largest: int, total_rows: int) -> bool:
    """Whether a key with ``largest`` rows is one that :func:`find_hot_keys` looks for."""
    return largest >= HOT_FACTOR * total_rows / int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, key: str, total_rows: int) -> list:
    """Join keys worth splitting off: those with :data:`HOT_FACTOR` times the rows of a partition.

    Only a share of the rows counts, so inputs of every size are treated
    alike, and about ``partitions / 4`` keys can qualify at most, which is
    safe to broadcast.  NULL can be one of them (None).  Missing a hot key
    only costs time: every key is joined exactly either way.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if total_rows <= 0 or partitions < HOT_FACTOR:
        return []
    return heavy_keys(df, key, total_rows, HOT_FACTOR * total_rows / partitions)


def lookup_join(
    big: DataFrame,
    big_key: str,
    lookup: DataFrame,
    lookup_key: str,
    *,
    how: str = "inner",
    hot_keys: Sequence = (),
) -> DataFrame:
    """Join ``big`` to ``lookup`` (at most one row per key) on big_key = lookup_key.

    ``lookup_key`` is dropped from the result.  With ``hot_keys`` the rows of
    those keys are joined against a broadcast of their lookup rows and the
    remaining rows by a shuffle join; the union is the same as a plain join.
    None among them keeps rows with a NULL key, which match nothing, out of
    the shuffle.
    """
    if how not in ("inner", "left"):
        raise ValueError("lookup_join supports inner and left joins")
    renamed = lookup.withColumnRenamed(lookup_key, "__lookup_key")
    cond = F.col(big_key) == F.col("__lookup_key")
    if not hot_keys:
        return big.join(renamed, cond, how).drop("__lookup_key")
    keys = [key for key in hot_keys if key is not None]
    held = F.col("__lookup_key").isin(keys) if keys else F.lit(False)
    is_hot = F.col(big_key).isin(keys) if keys else F.lit(False)
    is_hot = F.coalesce(is_hot, F.lit(False)) & F.col(big_key).isNotNull()
    if None in hot_keys:
        is_hot = is_hot | F.col(big_key).isNull()
    hot = big.where(is_hot).join(F.broadcast(renamed.where(held)), cond, how)
    cold = big.where(~is_hot).join(renamed.where(~held), cond, how)
    return hot.unionByName(cold).drop("__lookup_key")
