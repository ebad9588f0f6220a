"""Tests for reading multiline CSV files in parallel. All file contents are synthetic."""

import csv
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskloom.operators.reconciliation import reconcile_export
from riskloom.session import tuned
from riskloom.sources import records
from riskloom.sources.tables import read_table, write_table
from tests.support import NAN, losing_shuffles, rows

SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "3000",
    "spark.sql.files.openCostInBytes": "0",
}
SCHEMA = "id int, note string, rate double, remark string"


def write_multiline_csv(path, line_end, seed=0, count=300):
    """Write a CSV with embedded quotes, delimiters and newlines. Some fields resemble records; one exceeds a block."""
    rng = random.Random(seed)
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\n\n",
        "\r",
        "\r\n",
        " ",
        "é😀",
        "\\",
        "7,looks,1.5,real",
    ]
    notes = [
        "x" + "".join(rng.choices(fragments, k=rng.randrange(6)))
        for _ in range(2 * count)
    ]
    notes[count] = "a long story\n" * 700
    with path.open("w", newline="") as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerow(["id", "note", "rate", "remark"])
        writer.writerows(
            (seed * count + n, notes[n], n / 4, notes[count + n]) for n in range(count)
        )


def uses_whole_file_reader(df):
    return "FileScan csv" in df._jdf.queryExecution().executedPlan().toString()


def assert_matches_whole_file_read(spark, df, path, **options):
    expected_df = read_table(spark, str(path), multiLine=True, **options)
    assert df.dtypes == expected_df.dtypes
    assert Counter(df.collect()) == Counter(expected_df.collect())


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_csv_is_split_across_tasks(spark, tmp_path, line_end):
    write_multiline_csv(path := tmp_path / "t.csv", line_end)
    with tuned(spark, SMALL_PARTITION_CONF):
        df = read_table(spark, str(path), task_bytes=3_000)
    assert not uses_whole_file_reader(df)
    assert df.select(F.spark_partition_id()).distinct().count() >= 8
    assert_matches_whole_file_read(spark, df, path)


def test_tasks_read_blocks_from_multiple_files_without_broadcast(
    spark, tmp_path, monkeypatch
):
    (csv_dir := tmp_path / "t.csv").mkdir()
    for seed, line_end in enumerate(["\n", "\r\n", "\n"]):
        write_multiline_csv(csv_dir / f"{seed}.csv", line_end, seed, count=40)
    (csv_dir / "header only.csv").write_text("id,note,rate,remark\n")
    (csv_dir / "unended.csv").write_text(
        'id,note,rate,remark\n\n-1,"",,"a\nb"\n-1,"",,"a\nb"'
    )
    monkeypatch.setattr(records, "MAX_BROADCAST_BLOCKS", 0)
    with tuned(
        spark,
        SMALL_PARTITION_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"},
    ):
        df = read_table(spark, str(csv_dir), SCHEMA, task_bytes=0)
        assert not uses_whole_file_reader(df)
        assert_matches_whole_file_read(spark, df, csv_dir, schema=SCHEMA)
    assert df.filter("id < 40").count() == 42


def test_lost_shuffle_output_is_recomputed_from_same_blocks(spark, tmp_path):
    write_multiline_csv(path := tmp_path / "t.csv", "\n")
    with tuned(spark, SMALL_PARTITION_CONF):
        df = read_table(spark, str(path), SCHEMA, task_bytes=0)
    with losing_shuffles(spark, every=2) as shuffle_losses:
        assert_matches_whole_file_read(spark, df, path, schema=SCHEMA)
    assert shuffle_losses


def test_irregular_files_fall_back_to_whole_file_reader(spark, tmp_path):
    contents = {
        "regular": 'a|b\n"two\nlines"|x\na|b\n',
        "stray quotes": 'a|b\n5" disk|x\ny|z\n7" disk|x\n',
        "unclosed": 'a|b\nx|"open\nto the end\n',
        "mixed line ends": 'a|b\n"two\nlines"|x\r\ny|z\n',
        "returns only": 'a|b\r"two\rlines"|x\ry|z\r',
        "late header": '\na|b\n"two\nlines"|y\n',
    }
    (csv_dir := tmp_path / "t.csv").mkdir()
    for name, content in contents.items():
        (csv_dir / f"{name}.csv").write_bytes(content.encode())
    assert_matches_whole_file_read(
        spark, read_table(spark, str(csv_dir), task_bytes=0, sep="|"), csv_dir, sep="|"
    )


@pytest.mark.parametrize(
    "content", ['b,a\n1,"x\ny"\n', 'a,b\none,"x\ny"\n', 'a,b\n1,"x\ny",z\n']
)
def test_header_type_or_field_count_mismatch_raises(spark, tmp_path, content):
    (tmp_path / "t.csv").write_text(content)
    with pytest.raises(Exception, match="MALFORMED_RECORD|header does not conform"):
        read_table(
            spark, f"{tmp_path}/t.csv", "a int, b string", task_bytes=0
        ).collect()


def test_parallel_read_of_single_loans_csv_matches_whole_file_read(
    spark, dirty_data, tmp_path
):
    loans = read_table(spark, f"{dirty_data}/loans.parquet")
    path = f"{tmp_path}/loans.csv"
    write_table(loans.coalesce(1), path)
    with tuned(spark, {"spark.sql.files.maxPartitionBytes": "300000"}):
        df = read_table(spark, path, loans.schema, task_bytes=300_000)
    assert not uses_whole_file_reader(df)
    assert_matches_whole_file_read(spark, df, path, schema=loans.schema)


def test_reconciliation_detects_missing_changed_and_shifted_values(table):
    schema = "rate double, note string, remark string"
    unchanged = [(1.0, "a\nb", "c\nd\ne\nf")]
    source = [
        *unchanged,
        (NAN, "", "x"),
        *[(1.0, "a\nb", None)] * 2,
        (2.0, "a\n\nb", None),
        (3.0, "a\n\n\nb", None),
    ]
    exported = [
        *unchanged,
        (None, None, "x"),
        (1.0, "a\nb", None),
        (2.5, "a\n\nb", None),
        (3.0, None, "a\n\n\nb"),
    ]
    assert rows(
        reconcile_export(table(schema, *source), table(schema, *exported)), "line_count"
    ) == [
        (1, 1, 1, True),
        (2, 2, 1, False),
        (3, 1, 1, False),
        (4, 1, 1, False),
        (5, 1, 1, True),
    ]
    assert rows(reconcile_export(*[table("id int", (1,))] * 2)) == [(1, 1, 1, True)]
