"""Model maintenance jobs: backtest saved models against actual outcomes and recalibrate them without retraining."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import KEY_COLUMN, LABEL_COLUMN, with_sql_columns, require_columns
from riskloom.functions.literals import quoted, text
from riskloom.functions.parsing import loan_date
from riskloom.jobs.default_models import train_default_model
from riskloom.models.loading import load_scorer
from riskloom.models.trained import ModelSet, TrainedModels
from riskloom.operators.backtest import backtest
from riskloom.operators.calibration import IsotonicCalibration
from riskloom.operators.rows import (
    to_long_form,
    deduplicate_by_key,
    filter_settled,
    union_all,
)
from riskloom.operators.splits import split_by_date, stratified_split
from riskloom.runtime import Workspace, run_concurrently
from riskloom.session import SHUFFLE_CLEANUP_SETTINGS, tuned
from riskloom.settings import Overrides
from riskloom.sources.files import is_within
from riskloom.sources.tables import read_source, materialize_table, write_table

BACKTEST_COLUMNS = (KEY_COLUMN, LABEL_COLUMN, "loan_amnt")


def _load_unique_settled_loans(
    spark: SparkSession, loans: str, destination: str, *extra_columns: str
) -> DataFrame:
    loans_df = read_source(spark, loans, destination)
    require_columns(loans_df, [*BACKTEST_COLUMNS, *extra_columns], "loan table")
    return deduplicate_by_key(filter_settled(loans_df))


def backtest_models(
    spark: SparkSession, loans: str, models: Sequence[str], destination: str
) -> DataFrame:
    """Write a report of the saved models' expected versus actual defaults by issue year and PD grade.

    Settled loans are deduplicated by key, and loans without an issue date get a null `vintage`. If the verdict for
    the latest years is 'understated', run `recalibrate_model`.
    """
    loans_df = _load_unique_settled_loans(spark, loans, destination, "issue_d")
    scorer = load_scorer(spark, models)
    scored_df = with_sql_columns(
        scorer.score(loans_df, ["pd"]), vintage=f"year({loan_date('issue_d')})"
    )
    return materialize_table(backtest(scored_df, ["vintage"]), destination)


def recalibrate_model(
    spark: SparkSession, loans: str, model: str, output: str, test_share: float = 0.3
) -> DataFrame:
    """Refit a trained default model's calibration on recently settled `loans` and save the result to `output`.

    Preprocessing and ranking are unchanged, and the `model` directory is not modified. The loans must not overlap
    the model's training data. They are scored once; a `test_share` fraction is held out and backtested with
    `calibration` set to 'none', 'saved' and 'refitted', the last using the model reloaded from `output`. The report
    is returned and written to `backtest.parquet` under `output`.
    """
    if is_within(spark, model, output):
        raise ValueError(f"Writing {output!r} would overwrite the model {model!r}")
    report_path = f"{output}/backtest.parquet"
    saved_models = ModelSet.load(spark, model)
    if not (
        model_names := [
            member.name for member in saved_models.members if member.predicts == "pd"
        ]
    ):
        raise ValueError(f"There is no default model at {model!r}")
    with Workspace(spark, "recalibration") as workspace:
        predictions_df = saved_models.predict(
            _load_unique_settled_loans(spark, loans, report_path), ["pd"]
        )
        scored_df = workspace.stage(
            predictions_df.selectExpr(*BACKTEST_COLUMNS, *map(quoted, model_names))
        )
        split_df = workspace.stage(
            stratified_split(scored_df, test_share, validation_share=0)
        )
        train_df, test_df = (
            split_df.filter(f"split = {text(split)}") for split in ("train", "test")
        )
        if train_df.select(LABEL_COLUMN).distinct().count() < 2:
            raise ValueError("A calibration needs both repaid and defaulted loans")
        long_df = to_long_form(
            with_sql_columns(train_df, true_label=LABEL_COLUMN),
            model_names,
            "double",
            ["true_label"],
            "probability",
        )
        curves = IsotonicCalibration.fit(
            long_df.withColumnRenamed("feature", "model")
        ).curves
        saved_models.with_calibrations(curves).save(spark, output)
        scorers = {
            "none": TrainedModels([saved_models], calibrated=False),
            "saved": TrainedModels([saved_models]),
            "refitted": TrainedModels([ModelSet.load(spark, output)]),
        }
        variant_dfs = [
            with_sql_columns(scorer.combine(test_df, ["pd"]), calibration=text(name))
            for name, scorer in scorers.items()
        ]
        return materialize_table(
            backtest(union_all(variant_dfs), ["calibration"]), report_path
        )


def validate_out_of_time(
    spark: SparkSession,
    loans: str,
    output: str,
    kind: str = "weighted_logistic_regression",
    recent_share: float = 0.4,
    settings: Overrides | None = None,
) -> DataFrame:
    """Train a default model on older loans and validate its saved calibration on the most recent ones.

    Writes the loans split by period, the `trained` model and the `recalibrated` model under `output`. `kind` and
    `settings` are passed to `train_default_model`. Returns the backtest report from `recalibrate_model`.
    """
    splits_dir = f"{output}/loans"
    with tuned(spark, SHUFFLE_CLEANUP_SETTINGS), Workspace(
        spark, "periods"
    ) as workspace:
        loans_df = workspace.stage(
            _load_unique_settled_loans(spark, loans, splits_dir, "issue_d")
        )
        split_df = workspace.stage(split_by_date(loans_df, recent_share), ["split"])
        paths = {
            "train": f"{splits_dir}/older.parquet",
            "test": f"{splits_dir}/recent.parquet",
        }
        dfs_by_path = {
            path: split_df.filter(f"split = {text(split)}").drop("split")
            for split, path in paths.items()
        }
        run_concurrently(
            spark, *(partial(write_table, df, path) for path, df in dfs_by_path.items())
        )
    train_default_model(
        spark, paths["train"], f"{output}/trained", kind, settings=settings
    )
    return recalibrate_model(
        spark, paths["test"], f"{output}/trained", f"{output}/recalibrated"
    )
