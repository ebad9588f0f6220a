"""Parquet tables that support atomic micro-batch updates with concurrent readers."""

from __future__ import annotations

import math
import time
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from json import JSONDecodeError
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import with_sql_columns
from riskloom.functions.literals import quoted
from riskloom.operators.rows import union_all
from riskloom.runtime import materialize, create_small_dataframe
from riskloom.sources.files import resolve_hadoop_path, read_json, write_json
from riskloom.sources.tables import read_table, materialize_table

RETENTION_SECONDS = 3_600.0


class TablePart(NamedTuple):
    """One Parquet directory of a table, identified by the version that added it."""

    version: int
    rows: int


@dataclass(frozen=True)
class ManifestTable:
    """A directory of Parquet parts with a manifest listing the active ones.

    Each update is written as a new part and committed by the next manifest, so readers never see a partial
    update. Commits alternate between two manifest files; if one is truncated, readers fall back to the other.

    Replaced parts are retained for `retention_seconds`, so a DataFrame from `read` stays valid at least that long. A
    later commit deletes expired parts, but only those written by this instance, never those from earlier runs.
    """

    path: str
    retention_seconds: float = field(default=RETENTION_SECONDS, kw_only=True)
    _expiries: dict[TablePart, float] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def _folder(self, version: int) -> str:
        return f"{self.path}/part-{version}.parquet"

    def _state(self, spark: SparkSession) -> tuple[int, list[TablePart]]:
        snapshots = [(0, [])]
        for manifest_index in (0, 1):
            with suppress(FileNotFoundError, JSONDecodeError):
                manifest = read_json(
                    spark, f"{self.path}/manifest-{manifest_index}.json"
                )
                snapshots.append(
                    (
                        manifest["version"],
                        [TablePart(**part) for part in manifest["parts"]],
                    )
                )
        return max(snapshots)

    def _read_parts(
        self, spark: SparkSession, parts: Sequence[TablePart], schema: str
    ) -> DataFrame:
        dfs = [read_table(spark, self._folder(part.version), schema) for part in parts]
        return union_all(dfs or [create_small_dataframe(spark, [], schema)])

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the current snapshot, which is empty before the first commit."""
        return self._read_parts(spark, self._state(spark)[1], schema)

    def replace(self, rows: DataFrame, keep_parts: int = 0) -> None:
        """Replace all parts except the first `keep_parts` with `rows`."""
        version, parts = self._state(rows.sparkSession)
        new_part = TablePart(
            version + 1, materialize_table(rows, self._folder(version + 1)).count()
        )
        manifest = {
            "version": version + 1,
            "parts": [part._asdict() for part in (*parts[:keep_parts], new_part)],
        }
        write_json(
            rows.sparkSession, manifest, f"{self.path}/manifest-{version % 2}.json"
        )
        self._expiries[new_part] = math.inf
        self._retire(rows.sparkSession, parts[keep_parts:])

    def _retire(self, spark: SparkSession, replaced: Sequence[TablePart]) -> None:
        now = time.monotonic()
        self._expiries.update(
            {
                part: now + self.retention_seconds
                for part in replaced
                if part in self._expiries
            }
        )
        for part in [part for part, expiry in self._expiries.items() if expiry <= now]:
            file_system, hadoop_path = resolve_hadoop_path(
                spark, self._folder(part.version)
            )
            file_system.delete(hadoop_path, True)
            del self._expiries[part]


@dataclass(frozen=True)
class UpsertTable(ManifestTable):
    """A merge-on-read table that keeps the latest row per `key`, ordered by the `recency` columns.

    Each upsert appends a new part, and rows are deduplicated on read. Preceding parts are compacted into the new
    part while they are at most twice its accumulated size. Small batches therefore write little data, and both
    the part count and write amplification grow only logarithmically.
    """

    key: str
    recency: Sequence[str]

    def latest(self, rows: DataFrame) -> DataFrame:
        """Return the latest row per key. Tasks deduplicate before the shuffle, so hot keys do not cause skew."""
        order_by = ", ".join(f"{quoted(name)} DESC" for name in self.recency)
        ranked_df = with_sql_columns(
            rows,
            _age=f"row_number() OVER (PARTITION BY {quoted(self.key)} ORDER BY {order_by})",
        )
        return ranked_df.filter("_age = 1").drop("_age")

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        return self.latest(super().read(spark, schema))

    def upsert(self, changes: DataFrame) -> None:
        """Merge `changes` into the table. Upserts are idempotent, and stale rows never overwrite newer ones."""
        spark = changes.sparkSession
        changes = materialize(changes)
        if row_count := changes.count():
            (_, parts), parts_to_compact = self._state(spark), []
            while parts and parts[-1].rows <= 2 * row_count:
                parts_to_compact.append(parts.pop())
                row_count += parts_to_compact[-1].rows
            merged_df = changes.unionByName(
                self._read_parts(
                    spark, parts_to_compact, changes.schema.toNullable().toDDL()
                )
            )
            self.replace(self.latest(merged_df), keep_parts=len(parts))
