"""Tests for the command-line interface."""

import pytest

from riskloom import cli
from riskloom.jobs import sampling


def test_every_job_has_help(capsys):
    for job in cli.JOBS:
        with pytest.raises(SystemExit, match="0"):
            cli.main([job.__name__.replace("_", "-"), "--help"])
        assert "usage: riskloom" in capsys.readouterr().out


def test_options_use_job_parameter_types_and_defaults():
    command = "oversample --loans a.csv --destination b.parquet --ratio 0.5 --neighbors 3 --features dti int_rate"
    options = cli.build_parser().parse_args(command.split())
    assert (options.job, options.method) == (sampling.oversample, "smote")
    assert (options.ratio, options.neighbors, options.features) == (
        0.5,
        3,
        ["dti", "int_rate"],
    )


def test_json_overrides_preserve_other_defaults_and_reject_unknown_keys(capsys):
    base_args = "train-default-model --loans a.csv --model m".split()
    options = cli.build_parser().parse_args(
        [*base_args, "--settings", '{"depth": 6}', "--oversampling", '{"recall": 0.9}']
    )
    assert (
        options.settings,
        options.oversampling.recall,
        options.oversampling.ratio,
    ) == ({"depth": 6}, 0.9, 0.4)
    with pytest.raises(SystemExit, match="2"):
        cli.build_parser().parse_args([*base_args, "--cleaning", '{"leaks": []}'])
    assert "Unknown settings ['leaks']" in capsys.readouterr().err


@pytest.mark.usefixtures("spark")
def test_job_runs_and_prints_result(small_data, tmp_path, capsys):
    input_args = ["--loans", f"{small_data}/loans.parquet", "--models", small_data]
    cli.main(["stress-default-risk", *input_args, "--output", str(tmp_path)])
    assert "Severe" in capsys.readouterr().out
    assert (tmp_path / "comparison.csv").is_dir()


@pytest.mark.usefixtures("spark")
def test_invalid_path_exits_with_single_line_error(small_data, tmp_path, capsys):
    input_args = ["--loans", f"{small_data}/loans.parquet", "--models", "nowhere"]
    with pytest.raises(SystemExit, match="1"):
        cli.main(["compute-expected-loss", *input_args, "--output", str(tmp_path)])
    assert (
        capsys.readouterr().err
        == "riskloom: error: There are no saved models at 'nowhere'\n"
    )
