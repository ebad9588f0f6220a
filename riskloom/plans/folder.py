"""Access to the tables of a data folder."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.scorecards import Scorecards
from riskloom.runtime import run_concurrently, new_scratch_path
from riskloom.sources.tables import read_table


class DataFolder:
    """The input tables and scratch output directory for a single query."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)

    def path(self, table_name: str) -> str:
        return f"{self.root}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        return read_table(self.spark, self.path(table_name))

    def table_and_scorecards(self, table_name: str) -> tuple[DataFrame, Scorecards]:
        """Load a table and the production scorecards concurrently."""
        load_scorecards = partial(Scorecards.load, self.spark, self.root)
        df, scorecards = run_concurrently(
            self.spark, partial(self.table, table_name), load_scorecards
        )
        return df, scorecards

    @cached_property
    def output(self) -> str:
        return new_scratch_path(self.spark, "query")
