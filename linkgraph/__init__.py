"""Connected components and record-linkage analytics on Spark DataFrames.

The package labels every vertex of a (possibly huge) edge table with the
smallest id of its connected component, using only DataFrame operations so
the graph never has to fit on one machine.  Around that core it offers the
individual propagation steps, per-round statistics, a seeded distributed
random-graph generator, edge-list text parsing, label comparison and the
record-linkage reports built on top of the labels.

Subpackages:

* ``functions``  column expressions (strict id casts, text parsing, keys)
* ``sources``    readers and writers (edge tables, edge-list text, legacy
                 exports, random graphs, label files)
* ``operators``  graph operators (propagation round, fixpoint loop, star
                 contraction, skew-aware joins, comparisons, summaries)
* ``plans``      end-to-end jobs over a folder of tables
* ``streaming``  Structured Streaming jobs over the link event stream
"""

from linkgraph.operators.components import connected_components
from linkgraph.operators.fixpoint import converge
from linkgraph.operators.graph import (
    adjacency,
    dedup_pairs,
    extract_components,
    min_neighbor,
    pair_delta,
    propagate,
    symmetrize,
    vertices,
)
from linkgraph.sources.edges import edge_table, with_vertices

__all__ = [
    "adjacency",
    "connected_components",
    "converge",
    "dedup_pairs",
    "edge_table",
    "extract_components",
    "min_neighbor",
    "pair_delta",
    "propagate",
    "symmetrize",
    "vertices",
    "with_vertices",
]
