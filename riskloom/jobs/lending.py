"""Jobs for loan application decisioning and recourse plans for rejected borrowers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.literals import double
from riskloom.models.loading import load_scorer
from riskloom.models.scorer import TARGETS
from riskloom.operators import decisions, recourse
from riskloom.operators.rows import deduplicate_by_key
from riskloom.runtime import Workspace, run_concurrently
from riskloom.session import tuned
from riskloom.sources.files import read_json, write_json
from riskloom.sources.tables import read_table, materialize_table, write_table

DECISION_COLUMNS = (
    *TARGETS,
    "expected_loss",
    "decision",
    "tier",
    "pd_level",
    "loss_level",
    "reject_reasons",
)


def decide_applications(
    spark: SparkSession,
    applications: str,
    models: Sequence[str],
    output: str,
    template: str | None = None,
) -> DataFrame:
    """Write a decision for each valid submission, and quarantine the invalid ones.

    `template` is the path to a JSON file of default values for loan fields that are not on the application form.
    """
    applications_df, scorer = run_concurrently(
        spark,
        lambda: read_table(spark, applications),
        lambda: load_scorer(spark, models),
    )
    field_defaults = (
        read_json(spark, template) if template else decisions.DEFAULT_TEMPLATE
    )
    valid_df = deduplicate_by_key(
        decisions.valid_submissions(applications_df), decisions.SUBMISSION_KEY
    )
    invalid_df = deduplicate_by_key(
        decisions.invalid_submissions(applications_df), decisions.SUBMISSION_KEY
    )
    decisions_df = decisions.decide_submissions(
        valid_df, scorer, field_defaults
    ).select(decisions.SUBMISSION_KEY, *DECISION_COLUMNS)
    written_df, _ = run_concurrently(
        spark,
        lambda: materialize_table(decisions_df, f"{output}/decisions.parquet"),
        lambda: write_table(invalid_df, f"{output}/quarantine.parquet"),
    )
    return written_df


def find_recourse(
    spark: SparkSession,
    loans: str,
    models: Sequence[str],
    output: str,
    threshold: float = recourse.APPROVAL_THRESHOLD,
) -> DataFrame:
    """Write each rejected borrower's lowest-cost recourse plan, the approval rate and a summary by strategy.

    The portfolio is scored once. For approved loans, only the PD is retained for downstream steps.
    """
    loans_df, scorer = run_concurrently(
        spark, lambda: read_table(spark, loans), lambda: load_scorer(spark, models)
    )
    scored_df = scorer.score(scorer.with_codes(deduplicate_by_key(loans_df)), ["pd"])

    def write_plans() -> DataFrame:
        options_df = recourse.recourse_options_from_scored(
            staged_df.filter("loan IS NOT NULL").select("loan.*"), scorer, threshold
        )
        plans_df = materialize_table(
            recourse.cheapest_options(options_df), f"{output}/plans.parquet"
        )
        write_table(recourse.summarize_recourse(plans_df), f"{output}/summary.csv")
        return plans_df

    def write_approvals() -> None:
        write_json(
            spark,
            recourse.approval_counts(staged_df, threshold).first().asDict(),
            f"{output}/approvals.json",
        )

    with tuned(spark), Workspace(spark, "recourse") as workspace:
        staged_df = workspace.stage(
            scored_df.selectExpr(
                "pd", f"IF(pd >= {double(threshold)}, struct(*), NULL) AS loan"
            )
        )
        plans_df, _ = run_concurrently(spark, write_plans, write_approvals)
    return plans_df
