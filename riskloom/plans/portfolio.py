"""Loss labels, expected loss and stress tests for the loan portfolio, using the deployed models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import KEY_COLUMN, LABEL_COLUMN
from riskloom.jobs import loss_models, portfolio
from riskloom.models.accuracy import compute_scorecard_errors
from riskloom.models.scorer import TARGETS
from riskloom.operators import loss, stress
from riskloom.operators.features import FeatureEngineer
from riskloom.operators.loss_labels import LOSS_LABELS, label_summary, labelled_defaults
from riskloom.operators.rows import deduplicate_by_key
from riskloom.plans.folder import DataFolder
from riskloom.runtime import materialize


def derive_lgd_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a loss given default (LGD) label for each defaulted loan from borrower attributes."""
    data = DataFolder(spark, data_dir)
    return loss_models.derive_lgd(spark, data.path("loans"), data.output).select(
        KEY_COLUMN, LABEL_COLUMN, "lgd_base", "noise", "lgd"
    )


def derive_ead_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive an exposure at default (EAD) label for each defaulted loan from its amount and borrower attributes."""
    data = DataFolder(spark, data_dir)
    labelled_df = loss_models.derive_ead(spark, data.path("loans"), data.output)
    return labelled_df.select(
        KEY_COLUMN, LABEL_COLUMN, "utilization_base", "noise", "ead_utilization", "ead"
    )


def loss_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the three observed loss labels of defaulted loans."""
    data = DataFolder(spark, data_dir)
    defaults_df = labelled_defaults(
        data.table("loans"), data.table("loan_losses"), LOSS_LABELS
    )
    return label_summary(materialize(defaults_df.select(*LOSS_LABELS)), LOSS_LABELS)


def loss_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the saved LGD and EAD models and their ensembles against observed labels."""
    data = DataFolder(spark, data_dir)
    loans_df, scorecards = data.table_and_scorecards("loans")
    targets = loss_models.LOSS_TARGETS
    return compute_scorecard_errors(
        labelled_defaults(loans_df, data.table("loan_losses"), targets),
        scorecards,
        targets,
    )


def expected_loss_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PD, LGD, EAD, expected loss and risk category of each loan."""
    data = DataFolder(spark, data_dir)
    return portfolio.compute_expected_loss(
        spark, data.path("loans"), [data.root], data.output
    )


def _score_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    loans_df, scorecards = DataFolder(spark, data_dir).table_and_scorecards("loans")
    return loss.with_expected_loss(deduplicate_by_key(loans_df), scorecards)


def risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the portfolio's expected loss by risk band."""
    return loss.risk_segments(_score_portfolio(spark, data_dir))


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means, medians and total expected loss for the whole portfolio and for each state."""
    scored_df = materialize(
        _score_portfolio(spark, data_dir).select(
            "addr_state", *TARGETS, "expected_loss"
        )
    )
    return loss.portfolio_summary(scored_df, state="addr_state")


def stress_test_pd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the probability of default (PD) distribution under each stress scenario."""
    data = DataFolder(spark, data_dir)
    return portfolio.stress_default_risk(
        spark, data.path("loans"), [data.root], data.output, data.path("scenarios")
    )


def stress_test_expected_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the expected loss distribution under each stress scenario."""
    data = DataFolder(spark, data_dir)
    return portfolio.stress_expected_loss(
        spark, data.path("loans"), [data.root], data.output, data.path("scenarios")
    )


def _load_stress_inputs(spark: SparkSession, data_dir: str) -> tuple:
    data = DataFolder(spark, data_dir)
    return portfolio.stress_inputs(
        spark, data.path("loans"), [data.root], data.path("scenarios")
    )


def stressed_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shocked inputs and resulting expected loss for each loan and stress scenario."""
    stressed_df = FeatureEngineer().transform(
        stress.stressed_loss(*_load_stress_inputs(spark, data_dir)), ["loan_to_income"]
    )
    return stressed_df.select(
        KEY_COLUMN,
        "scenario",
        *stress.SHOCKS,
        "loan_to_income",
        *TARGETS,
        "expected_loss",
    )


def stress_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loan counts and expected loss by risk band transition under each stress scenario."""
    return stress.band_migration(*_load_stress_inputs(spark, data_dir))
