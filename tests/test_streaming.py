"""Tests that streaming output matches the equivalent batch job after restarts and replayed micro-batches."""

import json
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskloom.plans import lending_sql
from riskloom.sources.tables import read_table
from riskloom.streaming import latest_table, monitors
from riskloom.streaming.inbox import STATE_STORE_SETTINGS, FileStreamSource
from riskloom.streaming.latest_table import UpsertTable, ManifestTable
from tests.support import assert_same_table, read_pandas, rows, run_sql

MONITORS = {
    "risk segments": (
        monitors.track_risk_segments,
        "new_loans",
        lending_sql.STREAM_RISK_SEGMENTS,
    ),
    "tier mix": (
        monitors.track_tier_mix,
        "applications",
        lending_sql.STREAM_DAILY_TIER_MIX,
    ),
    "decisions": (
        monitors.track_decisions,
        "applications",
        lending_sql.STREAM_LATEST_DECISIONS,
    ),
}
VERSION_SCHEMA = "key int, version int, note string"


def inject_failure_before_commit(monkeypatch):
    """Make the stream fail after writing a micro-batch but before committing it to the checkpoint."""
    original_run_stream = monitors.run_stream

    def run_and_crash(stream, mode, write_batch, *args):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise OSError("made-up crash")

        original_run_stream(stream, mode, write_and_crash, *args)

    monkeypatch.setattr(monitors, "run_stream", run_and_crash)


@pytest.mark.parametrize("name", MONITORS)
def test_stream_matches_batch_after_crash_late_data_and_redelivery(
    spark, small_data, tmp_path, monkeypatch, name
):
    monitor, source, statement = MONITORS[name]
    events = pq.read_table(f"{small_data}/{source}.parquet")
    older_indices, newer_indices = np.array_split(np.arange(len(events)), 2)
    (tmp_path / "inbox").mkdir()
    monitor_args = (
        spark,
        FileStreamSource(f"{tmp_path}/inbox", files_per_batch=1),
        small_data,
        f"{tmp_path}/out",
    )
    assert monitor(*monitor_args).isEmpty()

    pq.write_table(events.take(newer_indices), tmp_path / "inbox" / "first.parquet")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_before_commit(patch)
        monitor(*monitor_args)

    pq.write_table(
        events.take(np.append(older_indices, newer_indices[:50])),
        tmp_path / "inbox" / "second.parquet",
    )
    assert_same_table(
        monitor(*monitor_args).drop("submitted_at").toArrow(),
        run_sql(small_data, statement),
    )
    assert all(
        spark.conf.get(setting, None) is None for setting in STATE_STORE_SETTINGS
    )


def test_backfill_runs_multiple_batches_and_quarantines_all_invalid_submissions(
    spark, small_data, tmp_path
):
    monitors.track_decisions(
        spark,
        FileStreamSource.backfill(spark, f"{small_data}/applications.parquet"),
        small_data,
        str(tmp_path),
    )
    assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]*"))) >= 3
    valid_ids = run_sql(small_data, lending_sql.DECIDE_APPLICATIONS)[
        "submission_id"
    ].to_pylist()
    quarantined_ids = {
        row.submission_id
        for row in read_table(spark, f"{tmp_path}/quarantine.parquet").collect()
    }
    assert quarantined_ids == set(
        read_pandas(small_data, "applications").submission_id
    ) - set(valid_ids)


def test_small_upsert_writes_incrementally_and_ignores_stale_rows(
    spark, table, tmp_path
):
    target = UpsertTable(f"{tmp_path}/t", "key", ["version"])
    target.upsert(table(VERSION_SCHEMA, *((key, 5, "first") for key in range(2_000))))
    old_files = set(Path(target.path).glob("*/*.parquet"))
    target.upsert(
        table(VERSION_SCHEMA, (3, 6, "newer"), (3, 4, "stale"), (4, 1, "stale"))
    )
    new_files = set(Path(target.path).glob("*/*.parquet")) - old_files
    assert (
        all(path.exists() for path in old_files)
        and sum(pq.read_metadata(path).num_rows for path in new_files) == 2
    )
    expected = [
        (3, 6, "newer") if key == 3 else (key, 5, "first") for key in range(2_000)
    ]
    assert rows(target.read(spark, VERSION_SCHEMA), "key") == expected


def test_snapshot_remains_readable_until_retention_expires(
    spark, table, tmp_path, monkeypatch
):
    ManifestTable(f"{tmp_path}/t").replace(
        table(VERSION_SCHEMA, (1, 0, "of an earlier run"))
    )
    target = ManifestTable(f"{tmp_path}/t", retention_seconds=60)
    clock = iter([0, 10, 20, 75])
    monkeypatch.setattr(
        latest_table, "time", SimpleNamespace(monotonic=lambda: next(clock))
    )
    target.replace(table(VERSION_SCHEMA, (1, 1, "seen")))
    snapshot_df = target.read(spark, VERSION_SCHEMA)
    for version in (2, 3):
        target.replace(table(VERSION_SCHEMA, (1, version, "later")))
    assert rows(snapshot_df) == [(1, 1, "seen")]
    target.replace(table(VERSION_SCHEMA, (1, 4, "last")))
    assert sorted(part.stem for part in Path(target.path).glob("part-*")) == [
        "part-1",
        "part-3",
        "part-4",
        "part-5",
    ]


def test_repeated_upserts_are_compacted(spark, table, tmp_path):
    target = UpsertTable(f"{tmp_path}/t", "key", ["version"], retention_seconds=0)
    for key in range(12):
        target.upsert(table(VERSION_SCHEMA, (key, 1, "added")))
    assert (
        target.read(spark, VERSION_SCHEMA).count() == 12
        and len(list(Path(target.path).glob("part-*"))) <= 4
    )


@pytest.mark.parametrize("written_bytes", [0, 20])
def test_interrupted_commit_leaves_table_unchanged(
    spark, table, tmp_path, monkeypatch, written_bytes
):
    target = ManifestTable(f"{tmp_path}/t")
    target.replace(table(VERSION_SCHEMA, (1, 1, "old")))

    def write_partial_json_and_crash(_, document, path):
        Path(path).write_text(json.dumps(document)[:written_bytes])
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(latest_table, "write_json", write_partial_json_and_crash)
        target.replace(table(VERSION_SCHEMA, (1, 2, "new")))
    assert rows(target.read(spark, VERSION_SCHEMA)) == [(1, 1, "old")]
    target.replace(table(VERSION_SCHEMA, (1, 2, "new")))
    assert rows(target.read(spark, VERSION_SCHEMA)) == [(1, 2, "new")]
