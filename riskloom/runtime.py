"""Spark runtime utilities: shared scratch storage, reliable checkpoints, and bounded collects and broadcasts."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, Self

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.columns import to_aliased_sql, with_sql_columns
from riskloom.functions.literals import quoted
from riskloom.sources.files import resolve_hadoop_path
from riskloom.sources.tables import materialize_table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SMALL_TABLE_ROWS = 100_000
MAX_CONCURRENT_ACTIONS = 8

_checkpoint_dir_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors for checkpoints and scratch data.

    On a cluster it must be set in `spark.checkpoint.dir`. Only a local session falls back to a
    temporary directory, which is deleted on process exit.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="riskloom-")
            atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def _get_checkpoint_path(checkpointed_df: DataFrame) -> str:
    return (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )


class Workspace:
    """A scratch directory under the shared directory for one job's intermediate tables.

    Unlike checkpoints, staged tables support column and partition pruning. As a context manager, the
    workspace deletes everything it wrote on exit, so results must be persisted elsewhere first.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, purpose)
        self._checkpoints: list[str] = []

    def stage(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write `rows` as Parquet and return a DataFrame backed by the written files."""
        return materialize_table(
            rows, f"{self._folder}/{uuid.uuid4().hex}.parquet", partition_by
        )

    def stage_vectors(self, rows: DataFrame, width: int) -> DataFrame:
        """Stage rows that have a `vector` column of length `width`.

        Each element is stored in its own column, so flags and category codes take a few bits instead of eight bytes.
        """
        element_exprs = {
            f"_element_{index}": f"vector[{index}]" for index in range(width)
        }
        staged_df = self.stage(
            rows.selectExpr("* EXCEPT (vector)", *to_aliased_sql(element_exprs))
        )
        return with_sql_columns(
            staged_df, vector=f"array({', '.join(element_exprs)})"
        ).selectExpr(*map(quoted, rows.columns))

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Checkpoint `rows` for the lifetime of the workspace. Unlike `stage`, this preserves partitioning."""
        checkpointed_df = materialize(rows)
        self._checkpoints.append(_get_checkpoint_path(checkpointed_df))
        return checkpointed_df

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for path in (self._folder, *self._checkpoints):
            file_system, hadoop_path = resolve_hadoop_path(self._spark, path)
            file_system.delete(hadoop_path, True)


class RollingCheckpoint:
    """Checkpointing for iterative algorithms. Each iteration deletes the previous checkpoint."""

    def __init__(self) -> None:
        self._written: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint `rows`, invalidating the DataFrame returned by the previous call."""
        checkpointed_df = materialize(rows)
        if self._written:
            file_system, hadoop_path = resolve_hadoop_path(
                rows.sparkSession, self._written
            )
            file_system.delete(hadoop_path, True)
        self._written = _get_checkpoint_path(checkpointed_df)
        return checkpointed_df


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def collect_bounded(
    rows: DataFrame, description: str, limit: int = SMALL_TABLE_ROWS
) -> list[Row]:
    """Collect a small settings or statistics table to the driver, raising `ValueError` above `limit` rows."""
    collected_rows = rows.take(limit + 1)
    if len(collected_rows) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}")
    return collected_rows


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` is at most `SMALL_TABLE_ROWS`. Assumes the rows are narrow."""
    return rows.hint("broadcast") if row_count <= SMALL_TABLE_ROWS else rows


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Checkpoint a lookup table and broadcast it if small, to avoid shuffling the large side of a join."""
    checkpointed_df = materialize(rows)
    return broadcast_if_small(checkpointed_df, checkpointed_df.count())


def join_skewed(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Inner join potentially skewed `rows` to a materialized, narrow `lookup_df` with unique join keys.

    `count_col` holds the row count per key. Hot keys, those with over 1 / `SMALL_TABLE_ROWS` of the total count,
    are broadcast; there can be at most `SMALL_TABLE_ROWS` of them. Only the remaining keys use a shuffle join.
    """
    keys = list(keys)
    key_count, total_matches = lookup_df.agg(F.count("*"), F.sum(count_col)).first()
    if key_count <= SMALL_TABLE_ROWS:
        return rows.join(lookup_df.hint("broadcast"), keys)
    hot_keys_df = lookup_df.where(
        F.col(count_col) > total_matches / SMALL_TABLE_ROWS
    ).hint("broadcast")
    return rows.join(hot_keys_df, keys).unionByName(
        rows.join(hot_keys_df, keys, "left_anti").join(lookup_df, keys)
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local tuples via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, schema=to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
