"""Similarity join of texts on five-word shingles, by chosen paths.

Every text is a set of shingles.  Sets are split again and again on shared
tokens that are sampled by min-hash: a node of the tree sends every set to the
child named by its token at one coordinate of the sets' sketches, some nodes
also to one named by a second coordinate.  Similar sets keep meeting with a
steady chance, others part quickly.  Small buckets are compared in full, large
ones are split further, and the whole is repeated until the target recall is
reached.  More splits need more repetitions, so sets that come into a large
bucket are sent through further runs.

Texts with equal sets are one class and are joined once.  Buckets that cannot
be split because their sets are nearly equal are compared in pairs of blocks,
so no task ever holds a whole group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph import storage
from linkgraph.llm.shingles import mixed, shingle_hashes
from linkgraph.llm.texts import map_texts
from linkgraph.operators.components import connected_components
from linkgraph.plans.tables import write_table

SIMILARITY = 0.8
RECALL = 0.9999
#: Splits before buckets are first counted, from one count to the next, and after
#: which a bucket is compared as it is.
FIRST_DEPTH = 3
MORE_DEPTH = 2
LAST_DEPTH = 7
#: Sets that are compared in full at a time.
BLOCK_SETS = 500

#: Low bits of a node that hold its run.
_RUN = np.uint64(255)


def runs_needed(similarity: float, recall: float, depth: int) -> int:
    """Repetitions after which a pair of that similarity has met with chance ``recall``.

    All nodes of a run at one depth use the same two coordinates, so the chance
    follows from how many nodes the pair shares at each depth.
    """
    second, shared = 1 / similarity - 1, np.array([0.0, 1.0])
    for _ in range(depth):
        following = np.zeros(2 * len(shared) - 1)
        for nodes, chance in enumerate(shared):
            again = [math.comb(nodes, k) * second**k * (1 - second) ** (nodes - k) for k in range(nodes + 1)]
            following[0] += chance * (1 - similarity) ** 2
            following[nodes] += chance * similarity * (1 - similarity)
            following[: nodes + 1] += chance * (1 - similarity) * similarity * np.array(again)
            following[nodes : 2 * nodes + 1] += chance * similarity**2 * np.array(again)
        shared = following
    return math.ceil(math.log(1 - recall) / math.log(shared[0]))


def shingle_sets(texts: list[str]) -> list[tuple[bytes | None, np.ndarray]]:
    """Digest and distinct shingles of each text, the latter as sorted 32-bit hash values.

    The digest is made from 64 bits of each shingle: a text of up to five words
    has only one, and shorter values would make copies of different texts.
    """
    found = []
    for own in shingle_hashes(texts, bits=64):
        digest = blake2b(np.unique(own).tobytes(), digest_size=16).digest() if len(own) else None
        found.append((digest, np.unique((own >> np.uint64(32)).astype(np.uint32))))
    return found


@cache
def _functions(runs: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and shifts of two hash functions for every depth of every run."""
    factors, shifts = np.random.default_rng(11).integers(0, 1 << 32, (2, runs * LAST_DEPTH * 2), dtype=np.uint32)
    return factors | np.uint32(1), shifts


def sketch(shingles: np.ndarray, runs: int) -> np.ndarray:
    """Smallest hash value of a non-empty set under each function of the runs, cut to 16 bits."""
    factors, shifts = _functions(runs)
    best = np.full(len(factors), 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(shingles), 256):
        best = np.minimum(best, (shingles[start : start + 256, None] * factors + shifts).min(axis=0))
    # The upper bits of a smallest value are mostly 0.
    return best.astype(np.uint16)


def _split(nodes: np.ndarray, sketches: np.ndarray, owner: np.ndarray, depth: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Children of nodes at ``depth`` that the sets ``owner`` are in: (sets, nodes).  About 1 / similarity for each."""
    run = nodes & _RUN
    again = (mixed(nodes) >> np.uint64(40)) < np.uint64(int((1 / similarity - 1) * 2**24))
    rows = np.concatenate([np.arange(len(nodes)), np.flatnonzero(again)])
    second = np.arange(len(rows)) >= len(nodes)
    chosen = (run[rows].astype(np.int64) * LAST_DEPTH + depth) * 2 + second
    token = sketches[owner[rows], chosen].astype(np.uint64) << np.uint64(1) | second.astype(np.uint64)
    return owner[rows], mixed(nodes[rows] + mixed(token + np.uint64(1))) & ~_RUN | run[rows]


def descend(nodes: np.ndarray, sketches: np.ndarray, owner: np.ndarray, depths: range, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The sets and nodes that follow after splits at all of ``depths``."""
    for depth in depths:
        owner, nodes = _split(nodes, sketches, owner, depth, similarity)
    return owner, nodes


def _sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(len(column), -1)


def _shingle_classes(docs: DataFrame, runs: int) -> DataFrame:
    """``doc_id``, a digest of the set of shingles and its sketch; null for texts without words."""

    def prepare():
        def work(texts: list[str]) -> list[pa.Array]:
            sets = shingle_sets(texts)
            sketches = [sketch(own, runs).tobytes() if len(own) else None for _, own in sets]
            return [pa.array([digest for digest, _ in sets], pa.binary()), pa.array(sketches, pa.binary())]

        return work

    return map_texts(docs, "set_id binary, sketch binary", prepare)


def _first_nodes(classes: DataFrame, similarity: float, runs: range, depth: int) -> DataFrame:
    """The nodes that each class reaches at ``depth`` in the given runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                roots = np.tile(np.array(runs, dtype=np.uint64), batch.num_rows)
                owner = np.repeat(np.arange(batch.num_rows), len(runs))
                owner, nodes = descend(roots, _sketches(batch.column(1)), owner, range(depth), similarity)
                found = [batch.column(0).take(pa.array(owner)), pa.array(nodes.view(np.int64))]
                yield pa.RecordBatch.from_arrays(found, ["set_id", "node"])

    return classes.select("set_id", "sketch").mapInArrow(run, "set_id binary, node bigint")


def _next_nodes(nodes: DataFrame, classes: DataFrame, similarity: float, depth: int) -> DataFrame:
    """The nodes that follow the given ones at ``depth`` after :data:`MORE_DEPTH` splits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                above, depths = batch.column(1).to_numpy().view(np.uint64), range(depth, depth + MORE_DEPTH)
                owner, reached = descend(above, _sketches(batch.column(2)), np.arange(batch.num_rows), depths, similarity)
                found = [batch.column(0).take(pa.array(owner)), pa.array(reached.view(np.int64))]
                yield pa.RecordBatch.from_arrays(found, ["set_id", "node"])

    with_sketch = nodes.join(classes.select("set_id", "sketch"), "set_id").select("set_id", "node", "sketch")
    return with_sketch.mapInArrow(run, "set_id binary, node bigint")


def _runs(similarity: float, recall: float) -> tuple[int, int]:
    """Runs for all sets, and for those that come into a large bucket.

    A pair can be missed in either way, so each has half of the allowed misses.
    """
    first, last = (runs_needed(similarity, (1 + recall) / 2, depth) for depth in (FIRST_DEPTH, LAST_DEPTH))
    if last > _RUN:
        raise ValueError(f"similarity {similarity} and recall {recall} need {last} runs, more than {_RUN}")
    return first, last


def _buckets(classes: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Buckets to compare in full: ``set_id, node, sets``, each set of members once."""
    spark = classes.sparkSession
    first_runs, all_runs = _runs(similarity, recall)
    nodes = _first_nodes(classes, similarity, range(first_runs), FIRST_DEPTH)
    done = None
    for depth in range(FIRST_DEPTH, LAST_DEPTH + 1, MORE_DEPTH):
        sizes = nodes.groupBy("node").agg(
            F.count("*").alias("sets"), *(F.bit_xor(F.xxhash64("set_id", F.lit(i))).alias(f"members{i}") for i in (0, 1))
        )
        shared = nodes.join(sizes.where("sets > 1"), "node")
        shared = write_table(shared, storage.new_work_dir(spark, f"paths-{depth}"))
        large = (F.col("sets") > BLOCK_SETS) & F.lit(depth < LAST_DEPTH)
        done = shared.where(~large) if done is None else done.unionByName(shared.where(~large))
        rest = shared.where(large).select("set_id", "node")
        if rest.isEmpty():
            break
        nodes = _next_nodes(rest, classes, similarity, depth)
        if depth == FIRST_DEPTH:
            crowded = classes.join(rest.select("set_id").distinct(), "set_id", "left_semi")
            further = range(first_runs, all_runs)
            nodes = nodes.unionByName(_first_nodes(crowded, similarity, further, FIRST_DEPTH + MORE_DEPTH))
    # The runs mostly find the same groups again; one bucket of each is enough.
    same = ["sets", "members0", "members1"]
    once = done.groupBy(*same).agg(F.min("node").alias("node"))
    return done.join(once.select("node"), "node", "left_semi").select("set_id", "node", "sets").distinct()


def _links(table: pa.Table, similarity: float) -> pa.Table:
    """Compare the sets of a bucket or of two of its blocks.

    Returns for each set with links the number of texts it links to, and one
    other text of its connected group.  Of the buckets that two sets share,
    only the smallest counts their link.
    """
    # A repeated row brings its set twice.
    table = table.take(pa.array(np.unique(table["set_id"].to_numpy(), return_index=True)[1]))
    node, left, right = (table[name][0].as_py() for name in ("node", "left", "right"))
    sets = [np.frombuffer(own, dtype=np.uint32) for own in table["shingles"].to_pylist()]
    sizes = np.array([len(own) for own in sets])
    common = _common(sets)
    linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-4
    np.fill_diagonal(linked, False)
    # Two sets of one shingle are equal or have nothing in common, and equal ones are one set here.
    single = np.flatnonzero(sizes == 1)
    linked[np.ix_(single, single)] = False
    if left != right:
        block = table["own_block"].to_numpy()
        linked &= block[:, None] != block
    nodes = table["nodes"].combine_chunks()
    values, owner = nodes.flatten().to_numpy(), np.repeat(np.arange(len(sets)), nodes.value_lengths().to_numpy())
    for smaller in np.unique(values[values < node]):
        together = owner[values == smaller]
        linked[np.ix_(together, together)] = False
    found = np.flatnonzero(linked.any(axis=1))
    copies, first = table["copies"].to_numpy(), table["first_id"].to_numpy()
    return pa.table(
        {
            "set_id": table["set_id"].take(pa.array(found)),
            "links": pa.array(linked[found] @ copies, pa.int64()),
            "src": pa.array(first[found], pa.int64()),
            "dst": pa.array(first[_groups(linked)[found]], pa.int64()),
        }
    )


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    _, token, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), [len(own) for own in sets]), seen > 1
    row, token = row[shared[token]], (np.cumsum(shared) - 1)[token[shared[token]]]
    order = np.argsort(token, kind="stable")
    row, token = row[order], token[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 2048
    for start in range(0, int(shared.sum()), width):
        own = slice(*np.searchsorted(token, [start, start + width]))
        held = np.zeros((len(sets), min(width, int(shared.sum()) - start)), dtype=np.float32)
        held[row[own], token[own] - start] = 1
        common += held @ held.T
    return common


def _groups(linked: np.ndarray) -> np.ndarray:
    """The smallest row that each row reaches over links."""
    group = np.arange(len(linked))
    for start in range(len(linked)):
        if group[start] == start:
            reached = new = np.arange(len(linked)) == start
            while new.any():
                new = linked[new].any(axis=0) & ~reached
                reached = reached | new
            group[reached] = start
    return group


def similar_texts(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Join all texts whose five-word shingles have a Jaccard similarity of ``similarity`` or more.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; further columns are
    ignored.  Returns ``doc_id, class_id, n_links``, one row per input row:
    ``n_links`` is the number of other rows whose text is similar, and
    ``class_id`` the smallest id that can be reached over such links.

    Case, signs and white space make no difference.  Texts of fewer than five
    words are similar if their words are the same.  Null texts and texts
    without words have no links and are their own class; so are rows without
    id, whose class is null.  Repeated rows link to each other.  A pair of
    just the given similarity is found with chance ``recall``, closer ones
    with a greater one; found links are exact.

    Sketches, buckets and links are written to the checkpoint folder.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    rows = write_table(_shingle_classes(docs, _runs(similarity, recall)[1]), storage.new_work_dir(spark, "sketches"))
    classes = write_table(
        rows.where("doc_id is not null and set_id is not null")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.max("sketch").alias("sketch")),
        storage.new_work_dir(spark, "classes"),
    )
    buckets = write_table(_buckets(classes, similarity, recall), storage.new_work_dir(spark, "buckets"))
    links = write_table(_compared(docs, classes, buckets, similarity), storage.new_work_dir(spark, "links"))
    groups = connected_components(links.select("src", "dst")).withColumnRenamed("node", "first_id")
    counted = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    found = (
        classes.drop("sketch")
        .join(groups, "first_id", "left")
        .join(counted, "set_id", "left")
        .select(
            "set_id",
            F.coalesce("component_id", "first_id").alias("component_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        )
    )
    return rows.join(found, "set_id", "left").select(
        "doc_id",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("class_id"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("links", F.lit(0))).otherwise(0).alias("n_links"),
    )


def _compared(docs: DataFrame, classes: DataFrame, buckets: DataFrame, similarity: float) -> DataFrame:
    """Links found in all buckets, as :func:`_links` returns them."""
    asked = (
        buckets.groupBy("set_id")
        .agg(F.collect_list("node").alias("nodes"), F.collect_list(F.struct("node", "sets")).alias("buckets"))
        .join(classes.drop("sketch"), "set_id")
    )

    def prepare():
        def work(texts: list[str]) -> list[pa.Array]:
            sets = shingle_sets(texts)
            return [pa.array([d for d, _ in sets], pa.binary()), pa.array([own.tobytes() for _, own in sets], pa.binary())]

        return work

    sets = map_texts(docs, "set_id binary, shingles binary", prepare)
    # Copies share a set; the one of the row with the smallest id is used.
    held = sets.join(asked.withColumnRenamed("first_id", "doc_id"), ["doc_id", "set_id"]).withColumnRenamed("doc_id", "first_id")
    blocks = F.ceil(F.col("bucket.sets") / BLOCK_SETS).cast("int")
    own = F.col("own_block")
    pairs = F.transform(
        F.sequence(F.lit(0), blocks - 1),
        lambda other: F.struct(F.least(own, other).alias("left"), F.greatest(own, other).alias("right")),
    )
    dealt = (
        held.withColumn("bucket", F.explode("buckets"))
        .withColumn("own_block", F.pmod(F.xxhash64("set_id", F.lit(2)), blocks).cast("int"))
        .withColumn("pair", F.explode(pairs))
        .select("set_id", "first_id", "copies", "shingles", "nodes", "own_block", "bucket.node", "pair.*")
    )
    return dealt.groupBy("node", "left", "right").applyInArrow(
        lambda table: _links(table, similarity), "set_id binary, links bigint, src bigint, dst bigint"
    )
