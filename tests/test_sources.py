"""Tests for table I/O, extract ingestion and storage. All file contents, including malformed ones, are synthetic."""

import csv

import pytest
from pyspark.sql import functions as F

from riskloom.jobs.intake import compact_table, export_table, ingest_extracts
from riskloom.operators.rows import align_by_key, binarize_target, union_with_origin
from riskloom.session import tuned
from riskloom.sources.extracts import parse_extracts
from riskloom.sources.files import read_json, write_json
from riskloom.sources.tables import read_table, materialize_table, write_table
from tests.support import INF, NAN, collect_column, rows

EDGE_CASE_STRINGS = [
    " padded ",
    " ",
    "a,b",
    '"',
    '""',
    'say "hi"',
    "back\\slash\\",
    '\\"',
    "cr\ronly",
    "\r",
    "lf\nonly",
    "crlf\r\nboth",
    "\n",
    "null",
    "NaN",
    "n/a",
    "#comment",
    "\ttab\t",
    "é😀",
    "nul\x00byte",
    "﻿mark",
    "long " * 10_000,
]


def test_csv_round_trip_preserves_edge_case_strings(table, tmp_path):
    stored_df = materialize_table(
        table(
            "note string, id int", *((t, i) for i, t in enumerate(EDGE_CASE_STRINGS))
        ),
        f"{tmp_path}/t.csv",
    )
    assert collect_column(stored_df, "note") == EDGE_CASE_STRINGS


def test_csv_round_trip_preserves_precision_and_converts_nan_and_empty_strings_to_null(
    table, tmp_path
):
    numbers = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, INF, -INF, None]
    input_df = table(
        "id int, x double, note string",
        *((i, x, "") for i, x in enumerate([*numbers, NAN])),
    )
    stored_df = materialize_table(input_df, f"{tmp_path}/t.csv")
    assert collect_column(stored_df, "x") == [*numbers, None]
    assert set(collect_column(stored_df, "note")) == {None}


def test_csv_schema_is_inferred_and_reader_options_pass_through(spark, tmp_path):
    (tmp_path / "t.CSV").write_text("id;rate;term\n1;7.5; 36 months\n")
    df = read_table(spark, f"{tmp_path}/t.CSV", sep=";")
    assert df.dtypes == [("id", "int"), ("rate", "double"), ("term", "string")]
    assert rows(df) == [(1, 7.5, " 36 months")]


def test_large_csv_is_split_across_tasks_unless_multiline(spark, tmp_path):
    csv_dir = tmp_path / "with blank.csv"
    notes = [f'say "{n}", twice' for n in range(3_000)]
    csv_dir.mkdir()
    for name, texts in {
        "plain": notes,
        "broken": [f"{note}\n1,and go on" for note in notes],
    }.items():
        with (csv_dir / f"{name}.csv").open("w", newline="") as file:
            csv.writer(file).writerows(
                [("file", "note"), *((name, text) for text in texts)]
            )

    def get_task_counts_and_notes(path, **options):
        pdf = (
            read_table(spark, str(path), **options)
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
        return {
            name: (group.task.nunique(), sorted(group.note))
            for name, group in pdf.groupby("file")
        }

    with tuned(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        file_result = get_task_counts_and_notes(csv_dir / "plain.csv")
        dir_result = get_task_counts_and_notes(csv_dir)
        assert file_result["plain"][0] >= 8 and dir_result["plain"][0] >= 8
        assert file_result["plain"][1] == dir_result["plain"][1] == sorted(notes)
        assert dir_result["broken"] == (
            1,
            [f"{note}\n1,and go on" for note in sorted(notes)],
        )
        assert (
            get_task_counts_and_notes(csv_dir / "plain.csv", multiLine=True)["plain"][0]
            == 1
        )


@pytest.mark.parametrize(
    ("content", "options", "expected"),
    [
        (
            'a,b,c\n5" disk,"two\nlines",7" disk\n',
            {},
            [('5" disk', "two\nlines", '7" disk')],
        ),
        ('a|b\n"x|"|"y\nz"\n', {"sep": "|"}, [("x|", "y\nz")]),
        ("a,b\n'two\nlines',x\n", {"quote": "'"}, [("two\nlines", "x")]),
        ("a\n \nx\n", {}, [(" ",), ("x",)]),
        ("a,b\na,b\n", {}, [("a", "b")]),
    ],
    ids=[
        "even number of quotes",
        "own separator",
        "own quote",
        "line of blanks",
        "row like the header",
    ],
)
def test_csv_with_ambiguous_lines_is_not_split(
    spark, tmp_path, content, options, expected
):
    (tmp_path / "t.csv").write_text(content)
    assert rows(read_table(spark, f"{tmp_path}/t.csv", **options)) == expected


def test_missing_paths_and_unsupported_extensions_raise(spark, tmp_path):
    write_table(spark.range(1), f"{tmp_path}/t.pq")
    with pytest.raises(FileNotFoundError):
        read_table(spark, f"{tmp_path}/absent.parquet")
    with pytest.raises(FileNotFoundError):
        ingest_extracts(spark, [f"{tmp_path}/absent.csv"], str(tmp_path))
    with pytest.raises(ValueError, match="suffix"):
        ingest_extracts(spark, [f"{tmp_path}/t.xlsx"], str(tmp_path))
    with pytest.raises(ValueError, match="suffix"):
        export_table(spark, f"{tmp_path}/t.pq", f"{tmp_path}/t.json")


def test_job_rejects_overwriting_its_input(spark, tmp_path):
    write_table(spark.range(1), f"{tmp_path}/t.parquet")
    with pytest.raises(ValueError, match="overwrite the input"):
        compact_table(spark, f"{tmp_path}/t.parquet", f"file:{tmp_path}/./t.parquet")
    assert read_table(spark, f"{tmp_path}/t.parquet").count() == 1


def test_json_documents_round_trip(spark, tmp_path):
    document = {"name": "é", "limits": [-INF, 0.1]}
    write_json(spark, {"replaced": True}, f"{tmp_path}/new/d.json")
    write_json(spark, document, f"{tmp_path}/new/d.json")
    assert read_json(spark, f"{tmp_path}/new/d.json") == document


def test_extract_lines_are_accepted_rejected_or_skipped(table):
    valid_lines = {
        '1,"a, ""b""",2.5,x': (1, 'a, "b"', 2.5),
        '"2",null,,': (2, "null", None),
        '3, back\\,-1,""': (3, " back\\", -1.0),
        '4,"",0,x': (4, None, 0.0),
        f'5,"{"long, " * 50_000}",0,x': (5, "long, " * 50_000, 0.0),
    }
    invalid_lines = [
        '6,"open,1,x',
        '7,a,1,"open',
        "8,few",
        "9,a,1,x,many",
        ",a,1,x",
        "1.5,a,1,x",
        "10,a,NaN,x",
        "11,a,1e3,x",
        "12,a, 1,x",
        f"{2**63},a,1,x",
        f"13,a,{'9' * 400},x",
        " ",
    ]
    lines = ["id,title,dti,ignored", *valid_lines, "", *invalid_lines]
    input_df = table(
        "file_name string, line_no bigint, line string",
        *(("a.csv", line_no, line) for line_no, line in enumerate(lines, 1)),
        ("headless.csv", 2, "14,a,1,x"),
    )
    parsed = parse_extracts(
        input_df,
        {"id": "bigint", "title": "string", "dti": "double", "is_default": "int"},
    )
    accepted = parsed.where("problem IS NULL").select(
        "id", "title", "dti", "is_default"
    )
    assert rows(accepted, "id") == [(*values, None) for values in valid_lines.values()]
    assert sorted(
        collect_column(parsed.where("problem IS NOT NULL"), "line")
    ) == sorted([*invalid_lines, "14,a,1,x"])


def test_ingest_unions_csv_files_with_different_schemas_and_is_idempotent(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text("id,dti,title\n1,5,Car\n\nfooter\nid,dti,title\n")
    (tmp_path / "b.csv").write_text("title,id\r\nHouse,2\r\nCar,1\r\n")
    for _ in range(2):
        loans = ingest_extracts(spark, [f"{tmp_path}/*.csv"], f"{tmp_path}/out")
    assert rows(loans.select("id", "dti", "title"), "id", "dti") == [
        (1, None, "Car"),
        (1, 5.0, "Car"),
        (2, None, "House"),
    ]
    quarantine = (
        read_table(spark, f"{tmp_path}/out/quarantine.parquet")
        .orderBy("line")
        .collect()
    )
    assert [(row.file_name[-5:], row.line) for row in quarantine] == [
        ("a.csv", "footer"),
        ("a.csv", "id,dti,title"),
    ]


def test_compact_table_downcasts_only_when_values_are_strictly_within_type_bounds(
    spark, table, tmp_path
):
    input_df = table(
        "tiny int, edge int, big bigint, none int, x double, endless double, huge double, note string",
        (-127, 127, 2**31, None, NAN, INF, 1e39, "a"),
        (126, 0, 0, None, 1.5, 1.0, 0.0, None),
    )
    write_table(input_df, f"{tmp_path}/wide.parquet")
    compact_table(spark, f"{tmp_path}/wide.parquet", f"{tmp_path}/narrow.parquet")
    dtypes = [
        dtype for _, dtype in read_table(spark, f"{tmp_path}/narrow.parquet").dtypes
    ]
    assert dtypes == [
        "tinyint",
        "smallint",
        "bigint",
        "bigint",
        "float",
        "double",
        "double",
        "string",
    ]


def test_tables_union_by_name_and_align_by_key(table):
    left = table("id int, a string", (1, "x"), (1, "x"), (2, "y"))
    right = table("b int, id int", (5, 2), (6, 3), (6, 3))
    assert rows(
        union_with_origin({"l": left, "r": right}).distinct(), "dataset", "id"
    ) == [
        ("l", 1, "x", None),
        ("l", 2, "y", None),
        ("r", 2, None, 5),
        ("r", 3, None, 6),
    ]
    assert rows(align_by_key({"l": left, "r": right}), "id") == [
        (1, "x", True, None, False),
        (2, "y", True, 5, True),
        (3, None, False, 6, True),
    ]


def test_binarize_target_maps_statuses_to_labels_and_drops_unmapped_rows(table):
    loans = table(
        "id int, status string",
        (1, "Charged Off"),
        (2, "Fully Paid"),
        (3, "Current"),
        (4, None),
    )
    labelled = binarize_target(
        loans, "status", defaulted=["Charged Off", "Default"], repaid=["Fully Paid"]
    )
    assert labelled.columns == ["id", "is_default"]
    assert rows(labelled, "id") == [(1, 1), (2, 0)]
    overlapping = binarize_target(
        loans, "status", ["Charged Off", "Fully Paid"], ["Fully Paid"], ["Charged Off"]
    )
    assert rows(overlapping) == [(2, 0)]
