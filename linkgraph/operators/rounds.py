"""Per-round state for iterative jobs.

A round's result is kept in the executors' cache (memory, spilling to disk)
and, every ``durable_every`` rounds, written as a parquet table in the job's
working folder under the shared checkpoint folder.  A cached round whose
blocks are lost with an executor is recomputed from the last written table,
so the lineage never spans more than ``durable_every`` rounds.  Each written
table is followed by a small JSON manifest; a restarted job reads it and
continues from the last written round.  Only folders written by this
process are deleted.
"""

from __future__ import annotations

import json
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession

from linkgraph import storage


class RoundStore:
    """Round tables ``round-00000``, ``round-00001``, ... plus a manifest."""

    def __init__(self, spark: SparkSession, work_dir: str, schema: str, durable_every: int = 1):
        if durable_every < 1:
            raise ValueError("durable_every must be 1 or more")
        self.spark = spark
        self.work_dir = work_dir.rstrip("/")
        self.schema = schema
        self.durable_every = durable_every
        self._written: set[int] = set()
        self._replaced: list[str] = []
        self._cached: dict[int, DataFrame] = {}
        self.suffix: dict[int, str] = {}

    def path(self, step: int, suffix: str | None = None) -> str:
        tag = self.suffix.get(step, "") if suffix is None else suffix
        return f"{self.work_dir}/round-{step:05d}{tag}"

    def replace(self, df: DataFrame, step: int, suffix: str) -> None:
        """Write a new version of round ``step`` beside the old one and switch to it.

        The old version stays until ``drop_replaced``, which may run once the
        saved progress names the new one.
        """
        old = self.path(step)
        df.write.mode("overwrite").parquet(self.path(step, suffix))
        self.suffix[step] = suffix
        if step in self._written:
            self._replaced.append(old)
        self._written.add(step)

    def drop_replaced(self) -> None:
        while self._replaced:
            storage.delete(self.spark, self._replaced.pop())

    def is_durable(self, step: int) -> bool:
        return step % self.durable_every == 0

    def save(self, df: DataFrame, step: int, *metrics, force_durable: bool = False) -> dict:
        """Materialise round ``step`` and return the observed metrics.

        The round is written durably when ``step`` is a multiple of
        ``durable_every`` (or ``force_durable``), and cached otherwise.
        """
        obs = None
        if metrics:
            obs = Observation(f"round-{uuid.uuid4().hex}")
            df = df.observe(obs, *metrics)
        if force_durable or self.is_durable(step):
            df.write.mode("overwrite").parquet(self.path(step))
            self._written.add(step)
        else:
            cached = df.persist(StorageLevel.MEMORY_AND_DISK)
            cached.count()
            self._cached[step] = cached
        return self.observed(obs, step) if obs is not None else {}

    def observed(self, obs: Observation, step: int) -> dict:
        """Metrics of an observation made while materialising ``step``.

        A plan over no partitions never reports its metrics; that only
        happens when the round is empty, where every count is 0.
        """
        try:
            return dict(obs.get)
        except Exception:
            if self.read(step).limit(1).count() != 0:
                raise
            return _ZeroCounts()

    def read(self, step: int) -> DataFrame:
        if step in self._cached:
            return self._cached[step]
        return self.spark.read.schema(self.schema).parquet(self.path(step))

    def discard(self, step: int) -> None:
        """Release a round materialised earlier by this process."""
        cached = self._cached.pop(step, None)
        if cached is not None:
            cached.unpersist()
        if step in self._written:
            storage.delete(self.spark, self.path(step))
            self._written.discard(step)

    def save_progress(self, progress: dict) -> None:
        storage.write_text(self.spark, f"{self.work_dir}/progress.json", json.dumps(progress))

    def load_progress(self) -> dict | None:
        text = storage.read_text(self.spark, f"{self.work_dir}/progress.json")
        return json.loads(text) if text else None


class _ZeroCounts(dict):
    """Metrics of an empty table: every count is 0."""

    def __missing__(self, key):
        return 0
