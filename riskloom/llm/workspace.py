"""Intermediate tables for jobs whose shuffles are as large as the corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom import runtime
from riskloom.session import tuned

RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


class Workspace(runtime.Workspace):
    """A workspace that cleans up shuffle files after each table is written, so only one step's files are on disk."""

    def stage(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        with tuned(df.sparkSession, RELEASE_SHUFFLES):
            return super().stage(df, partition_by)
