"""The propagation loop: rounds until one changes nothing.

Each round is one Spark job.  A single aggregation over the tagged union of
the old state and the round's candidates removes repeats and flags added and
removed pairs; the counts arrive through ``DataFrame.observe`` while the new
state is written, so no extra pass over the data is needed.  Only those few
counts reach the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgraph import storage
from linkgraph.operators.graph import added_expr, flag_changes, propagate, removed_expr
from linkgraph.operators.rounds import RoundStore
from linkgraph.operators.skew import find_hot_keys

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("iteration", T.LongType(), False),
        T.StructField("added_edges", T.LongType(), False),
        T.StructField("removed_edges", T.LongType(), False),
        T.StructField("converged", T.BooleanType(), False),
    ]
)

STATE_SCHEMA = "node bigint, neighbor bigint"


@dataclass
class Convergence:
    """Outcome of ``converge``: the last state and what each round did."""

    state: DataFrame
    rounds: list[tuple[int, int, int, bool]]
    converged: bool
    work_dir: str

    @property
    def iterations(self) -> int:
        return len(self.rounds)

    def history(self) -> DataFrame:
        """Per-round statistics: iteration, added_edges, removed_edges, converged."""
        spark = self.state.sparkSession
        return spark.createDataFrame(self.rounds, HISTORY_SCHEMA)


def converge(
    state: DataFrame,
    *,
    max_iterations: int = 100,
    work_dir: str | None = None,
    on_round: Callable[[int, int, int, bool], None] | None = None,
) -> Convergence:
    """Repeat propagation rounds from ``state`` until a round changes nothing.

    The round count includes that confirming round.  With a cap of 0 the
    state is returned untouched.  Stops at ``max_iterations`` without an
    error; ``Convergence.converged`` tells whether the fixed point was
    reached.  Restarting with the same ``work_dir`` resumes after the last
    completed round.
    """
    if max_iterations < 0:
        raise ValueError("max_iterations must be 0 or more")
    spark = state.sparkSession
    store = RoundStore(spark, work_dir or storage.new_work_dir(spark, "propagation"), STATE_SCHEMA)
    progress = store.load_progress()
    if progress is None:
        metrics = store.save(
            state.select("node", "neighbor"), 0, F.count(F.lit(1)).alias("rows")
        )
        progress = {"round": 0, "rows": int(metrics["rows"]), "rounds": [], "converged": False}
        store.save_progress(progress)
    step = int(progress["round"])
    rows = int(progress["rows"])
    rounds = [tuple(r) for r in progress["rounds"]]
    done = bool(progress["converged"])
    while not done and step < max_iterations:
        current = store.read(step)
        hot = find_hot_keys(current, "node", rows)
        flags = flag_changes(current, propagate(current, hot_keys=hot))
        obs = Observation(f"propagation-{uuid.uuid4().hex}")
        # Observed before the filter, so the counts cover every flagged pair.
        flags = flags.observe(
            obs,
            added_expr().alias("added"),
            removed_expr().alias("removed"),
            F.count_if(F.col("in_new")).alias("rows"),
        )
        store.save(flags.where(F.col("in_new")).select("node", "neighbor"), step + 1)
        metrics = store.observed(obs, step + 1)
        added, removed = int(metrics["added"]), int(metrics["removed"])
        rows = int(metrics["rows"])
        step += 1
        done = added == 0 and removed == 0
        rounds.append((step, added, removed, done))
        store.save_progress({"round": step, "rows": rows, "rounds": rounds, "converged": done})
        store.discard(step - 1)
        if on_round is not None:
            on_round(step, added, removed, done)
    return Convergence(store.read(step), rounds, done, store.work_dir)
