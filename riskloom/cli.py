"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from typing import Any, get_args, get_origin, get_type_hints

from riskloom.jobs import (
    default_models,
    evaluation,
    intake,
    lending,
    loss_models,
    portfolio,
    preprocessing,
    sampling,
    upkeep,
    validation,
)
from riskloom.session import build_session
from riskloom.settings import Overrides, apply_overrides
from riskloom.streaming import monitors

JOBS: Sequence[Callable[..., Any]] = (
    intake.ingest_extracts,
    intake.export_table,
    intake.deliver_table,
    intake.compact_table,
    intake.profile_table,
    preprocessing.label_loans,
    preprocessing.select_columns,
    preprocessing.encode_text,
    preprocessing.fit_cleaning,
    preprocessing.apply_cleaning,
    preprocessing.fit_features,
    preprocessing.apply_features,
    sampling.split_loans,
    sampling.oversample,
    sampling.oversample_and_clean,
    sampling.prepare_training_data,
    default_models.train_default_model,
    default_models.train_stacked_model,
    default_models.train_blend,
    default_models.rank_features,
    default_models.trace_boosting,
    default_models.review_boosted_trees,
    default_models.trace_network,
    validation.audit_neighbors,
    validation.leave_out_vintages,
    validation.cross_validate,
    validation.size_forest,
    validation.leave_out_models,
    upkeep.backtest_models,
    upkeep.recalibrate_model,
    upkeep.validate_out_of_time,
    loss_models.derive_lgd,
    loss_models.derive_ead,
    loss_models.train_loss_models,
    loss_models.train_risk_models,
    evaluation.publish_scores,
    evaluation.evaluate_models,
    evaluation.compare_models,
    evaluation.sweep_thresholds,
    portfolio.compute_expected_loss,
    portfolio.stress_default_risk,
    portfolio.stress_expected_loss,
    lending.decide_applications,
    lending.find_recourse,
    monitors.track_risk_segments,
    monitors.track_tier_mix,
    monitors.track_decisions,
)


def _get_option_parser(type_hint: Any, default: Any) -> Callable[[str], Any]:
    """Return the argparse type converter for an option. Settings groups are passed as a JSON object of overrides."""

    def settings(text: str) -> Any:
        try:
            overrides = dict(json.loads(text))
            return (
                apply_overrides(default, overrides)
                if is_dataclass(default)
                else overrides
            )
        except ValueError as error:
            raise argparse.ArgumentTypeError(error) from error

    value_type = next(iter(get_args(type_hint)), type_hint)
    return settings if is_dataclass(default) or value_type == Overrides else value_type


def _add_options(parser: argparse.ArgumentParser, job: Callable[..., Any]) -> None:
    type_hints = get_type_hints(job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        type_hint = type_hints[parameter.name]
        required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=_get_option_parser(type_hint, parameter.default),
            nargs="+" if get_origin(type_hint) is Sequence else None,
            required=required,
            default=None if required else parameter.default,
            help=None if required else "default: %(default)s",
        )


def build_parser(
    jobs: Sequence[Callable[..., Any]] = JOBS, program: str = "riskloom"
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description="Runs one job on Spark.")
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    parser.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="a Spark setting",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in jobs:
        description = inspect.getdoc(job)
        name = job.__name__.replace("_", "-")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    parser = parser or build_parser()
    options = vars(parser.parse_args(argv))
    job, master, spark_conf, rows_to_show = (
        options.pop(name) for name in ("job", "master", "conf", "show")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    spark = build_session(master, dict(spark_conf))
    try:
        result = job(spark, **options)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")
    if result is not None and rows_to_show:
        result.show(rows_to_show)
