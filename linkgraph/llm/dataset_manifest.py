"""A Merkle manifest: one digest for a whole table, and a proof for every row.

Rows are the leaves of a binary hash tree for each group, and the groups' tops
are the leaves of one more tree.  Whoever holds the root can check a single row
against it with the digests that stand beside the row's path, without reading
any other row.

A window over blocks of consecutive rows builds :data:`LEVELS` levels at once.
On each level a node lives in the row of its first leaf, so its sibling stands
a fixed number of rows away: ``lead`` finds the right one, ``lag`` the left one.
The blocks' tops are the leaves of the next pass, of which a few suffice for
any table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkgraph import storage
from linkgraph.llm.ordered import number_rows
from linkgraph.plans.tables import write_table

#: Tree levels that one pass builds at most, over blocks of 2 ** LEVELS rows.
LEVELS = 6

_PATH = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the parts one after the other."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values, each with its length in bytes, so that no two rows read alike.

    A value is written as ``length:text`` in UTF-8 and null as ``-``.
    """
    texts = [value.cast("string") for value in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to when it is hashed with the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, beside: digest(beside["left"], node, beside["right"]))


def siblings(path: Column) -> Column:
    """All siblings on a path in one string, from the leaf upwards."""
    return F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), "")


def _climb(nodes: DataFrame, levels: int) -> DataFrame:
    """Add ``top``, the digest of each block (in its first row), and every row's ``path`` up to it."""
    place, size = F.col("position"), F.col("size")
    rows = nodes.withColumns({"block": F.floor(place / (1 << levels)), "__node0": F.col("digest")})
    window = Window.partitionBy("key", "block").orderBy("position")
    for level in range(levels):
        gap, node = 1 << level, F.col(f"__node{level}")
        slot = F.pmod(place, F.lit(2 * gap))
        left, right = F.lag(node, gap).over(window), F.lead(node, gap).over(window)
        joined = F.when(slot == 0, digest(node, F.coalesce(right, F.lit(""))))
        beside = F.struct(
            F.coalesce(F.when(slot == gap, left), F.lit("")).alias("left"),
            F.coalesce(F.when(slot == 0, right), F.lit("")).alias("right"),
        )
        # A group of one node has reached its top.
        rows = rows.withColumns({
            f"__beside{level}": F.when(size > gap, F.array(beside)).otherwise(F.array().cast(_PATH)),
            f"__node{level + 1}": F.when(size > gap, joined).otherwise(node),
        })
    rows = rows.withColumn("path", F.col(f"__beside{levels - 1}"))
    for level in reversed(range(levels - 1)):
        # A node's path goes on where its parent's begins, in the row of the parent's first leaf.
        above = F.lag("path", 1 << level).over(window)
        first = F.pmod(place, F.lit(2 << level)) == 0
        rows = rows.withColumn("path", F.concat(f"__beside{level}", F.when(first, F.col("path")).otherwise(above)))
    return rows.select(*nodes.columns, "block", F.col(f"__node{levels}").alias("top"), "path")


def _grow(nodes: DataFrame, largest: int, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Build the trees over ``nodes`` (key, position, size, digest) and give each node its path.

    ``largest`` is the size of the largest tree.  ``finish`` gets the top of
    every tree and returns it with ``root`` and with the ``path`` beyond it.
    """
    if largest <= 1:
        return finish(nodes.withColumn("subroot", F.col("digest")))
    levels = min(LEVELS, (largest - 1).bit_length())
    span = 1 << levels
    climbed = _climb(nodes, levels)
    tops = climbed.where(F.col("position") % span == 0).select(
        "key", F.col("block").alias("position"), F.ceil(F.col("size") / span).alias("size"), F.col("top").alias("digest")
    )
    tops = write_table(tops, storage.new_work_dir(nodes.sparkSession, "manifest"))
    higher = _grow(tops, -(-largest // span), finish).select(
        "key", F.col("position").alias("block"), "subroot", "root", F.col("path").alias("__further")
    )
    joined = climbed.join(higher, ["key", "block"])
    return joined.select(*nodes.columns, "subroot", "root", F.concat("path", "__further").alias("path"))


def _largest(nodes: DataFrame) -> int:
    return nodes.agg(F.max("size")).first()[0] or 0


def _join_tops(tops: DataFrame) -> DataFrame:
    """Build the tree over the tops of all groups, in the order of their keys."""
    members = tops.select(F.lit("").alias("key"), F.col("key").alias("__member"), "digest")
    members = number_rows(members, "key", "__member").drop("stretch")
    grown = _grow(members, _largest(members), lambda top: top.withColumns({"root": F.col("digest"), "path": F.array().cast(_PATH)}))
    return tops.join(grown.select(F.col("__member").alias("key"), "root", "path"), "key")


def build_manifest(rows: DataFrame, leaf: Column, group: str = "lang", order: str = "doc_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """Digests and proof of every row: ``order, *keep, leaf, subroot, root, path``.

    ``leaf`` is the digest of a row, usually ``leaf_digest`` of its columns.
    The rows of a ``group`` are leaves in the order of column ``order``, null
    first; rows that share it stand in the order of their digests, so repeated
    rows give the same root in any order.  Pairs of nodes are hashed together
    until one is left, the group's ``subroot``; a node without a partner is
    hashed alone.  Subroots, null group first and the others by their bytes,
    lead to ``root`` likewise.  ``path`` lists the sibling on each level, with
    an empty string on the side where there is none.

    Texts are read once and only digests are moved.  An empty table gives no rows.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(F.col(order).alias("__order"), *(F.col(c).alias(f"__keep_{c}") for c in keep), key.alias("key"), leaf.alias("digest"))
    nodes = number_rows(leaves, "key", F.col("__order").asc_nulls_first(), F.col("digest")).drop("stretch")
    grown = _grow(nodes, _largest(nodes), _join_tops)
    return grown.select(
        F.col("__order").alias(order), *(F.col(f"__keep_{c}").alias(c) for c in keep),
        F.col("digest").alias("leaf"), "subroot", "root", "path",
    )
