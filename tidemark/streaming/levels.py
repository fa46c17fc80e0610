"""State that grows by small runs, merged level by level.

A batch writes only its own changes, as one run.  Once ``fanout`` runs of a
level have come together, the next batch merges them with its own rows into one
run of the level above.  A row is thus written again once a level, which makes
the work for a change grow with the logarithm of the number of batches, and
readers combine at most ``fanout - 1`` runs of each level.

The list of runs is plain data, ``[folder, level]`` for each run with the
newest last; a job keeps it in its commit, so that a batch that runs again
starts from the same runs and overwrites its own folder.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Runs of one level that are merged into one of the next.
FANOUT = 8


class LeveledRuns:
    """A stored table of changes in ``folder``.

    ``combine`` reduces changes to what readers need to know of them: combining
    runs that were combined before must give what all their changes give at once.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | T.StructType,
        combine: Callable[[DataFrame], DataFrame],
        fanout: int = FANOUT,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.combine = combine
        self.fanout = fanout

    def changes(self, runs: list) -> DataFrame:
        """The changes of ``runs`` as they are stored, not combined across runs."""
        if not runs:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[path for path, _ in runs])

    def read(self, runs: list) -> DataFrame:
        """The state that all ``runs`` add up to."""
        return self.combine(self.changes(runs))

    def append(self, rows: DataFrame, runs: list, tag: str) -> list:
        """Store a batch's combined changes in the folder ``tag`` and return the new list of runs."""
        kept, merged, level = self._due(runs)
        if merged:
            rows = self.combine(self.changes(merged).unionByName(rows))
        target = os.path.join(self.folder, tag)
        rows.write.mode("overwrite").parquet(target)
        return [*kept, [target, level]]

    def _due(self, runs: list) -> tuple[list, list, int]:
        """Which runs stay, which the next one takes in, and its level."""
        kept, level = list(runs), 0
        while True:
            same = [run for run in kept if run[1] == level]
            if len(same) < self.fanout - 1:
                return kept, runs[len(kept) :], level
            kept = kept[: -len(same)]
            level += 1
