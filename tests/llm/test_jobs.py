"""Test the corpus jobs end to end through the CLI."""

import pytest

from riskloom import cli
from riskloom.llm.jobs import JOBS
from riskloom.llm.queries import PACKING_TOKENIZER
from riskloom.llm.tokenizer_files import tokenizer_path
from riskloom.sources.tables import read_table
from tests.support import read_pandas


def run(command):
    cli.main(["--show", "0", *command.split()], cli.build_parser(JOBS, "riskloom.llm"))


def test_every_job_has_help(capsys):
    for job in JOBS:
        with pytest.raises(SystemExit, match="0"):
            run(f"{job.__name__.replace('_', '-')} --help")
        assert "usage: riskloom.llm" in capsys.readouterr().out


def test_url_index_built_from_rules_file_is_reusable_across_runs(
    spark, small_data, tmp_path
):
    (tmp_path / "rules.csv").write_text("host,path,verdict\nexample.org,,block\n")
    run(f"index-urls --rules {tmp_path}/rules.csv --index {tmp_path}/index")
    path_args = f"--pages {small_data}/pages.parquet --destination {tmp_path}/o.parquet"
    for _ in range(2):
        run(f"judge-urls {path_args} --index {tmp_path}/index")
    blocked_count = (
        read_table(spark, f"{tmp_path}/o.parquet").where("verdict = 'block'").count()
    )
    assert (
        blocked_count
        == read_pandas(small_data, "pages")
        .url.str.lower()
        .str.contains("example.org/")
        .sum()
        > 0
    )


def test_pack_sequences_writes_full_sequences(spark, small_data, tmp_path):
    path_args = (
        f"--documents {small_data}/documents.parquet --destination {tmp_path}/o.parquet"
    )
    run(
        f"pack-sequences {path_args} --tokenizer {tokenizer_path(PACKING_TOKENIZER)} --window 500"
    )
    sequences_df = read_table(spark, f"{tmp_path}/o.parquet")
    assert (
        sequences_df.count() > 100
        and sequences_df.where("n_tokens < 500 OR length(ids) != 2000").count() <= 1
    )


def test_pack_whole_documents_writes_nearly_full_sequences(spark, small_data, tmp_path):
    path_args = (
        f"--documents {small_data}/documents.parquet --destination {tmp_path}/o.parquet"
    )
    run(
        f"pack-whole-documents {path_args} --tokenizer {tokenizer_path(PACKING_TOKENIZER)} --window 3000"
    )
    sequences = read_pandas(tmp_path, "o")
    assert (
        set(sequences.ids.map(len)) == {12_000}
        and len(sequences) <= sequences.n_tokens.sum() // 3_000 + 2
    )


def test_collapses_loops_and_merges_conversations(spark, small_data, tmp_path):
    run(
        f"collapse-loops --documents {small_data}/documents.parquet --destination {tmp_path}/texts.parquet"
    )
    texts = read_pandas(tmp_path, "texts")
    assert (
        (texts.collapsed.str.split().map(len) < texts.text.str.split().map(len))
        == (texts.runs.map(len) > 0)
    ).all()
    assert (texts.cleaned.str.split() == texts.collapsed.str.split()).all()
    output_args = (
        f"--destination {tmp_path}/nodes.parquet --ends {tmp_path}/ends.parquet"
    )
    run(f"merge-conversations --turns {small_data}/conversations.parquet {output_args}")
    turns = read_pandas(small_data, "conversations")
    assert set(read_pandas(tmp_path, "nodes").text.dropna()) == set(turns.text)
    assert sorted(read_pandas(tmp_path, "ends").conv_id) == sorted(set(turns.conv_id))
