"""Edge tables.

An edge table is any DataFrame with ``src`` and ``dst`` columns.  Direction is
ignored downstream, repeated rows and loops are allowed, and a row with one
NULL end only declares the other end as a vertex.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgraph.functions.ids import strict_long


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise ValueError naming every required column that is absent (case-sensitive)."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"edge table must have columns {list(names)}; missing: {missing}")


_INTEGRAL = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)


def as_node_id(df: DataFrame, name: str) -> Column:
    """Column ``name`` as bigint: a plain cast for integer types, strict otherwise.

    Integer columns always convert, so they keep a plain cast and their
    NULL filters still reach the file scan.
    """
    if isinstance(df.schema[name].dataType, _INTEGRAL):
        return F.col(name).cast("bigint")
    return strict_long(F.col(name), name)


def edge_table(df: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Keep only ``src`` and ``dst`` as bigint; fail on values that are not integers.

    One output row per input row; NULLs stay NULL.  Numeric fractions are
    truncated toward zero.
    """
    require_columns(df, src, dst)
    return df.select(as_node_id(df, src).alias("src"), as_node_id(df, dst).alias("dst"))


def with_vertices(
    edges: DataFrame, records: DataFrame, record_id: str = "record_id"
) -> DataFrame:
    """Append a loop (v, v) for every declared vertex so isolated ones get a label."""
    loops = records.select(
        F.col(record_id).cast("bigint").alias("src"), F.col(record_id).cast("bigint").alias("dst")
    )
    return edge_table(edges).unionByName(loops)
