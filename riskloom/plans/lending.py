"""Batch and streaming queries for lending decisions, pricing, advice and recourse, using the production models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import KEY_COLUMN, with_sql_columns
from riskloom.functions.literals import double
from riskloom.jobs import lending
from riskloom.models.scorer import Scorer
from riskloom.operators import decisions, recourse
from riskloom.operators.rows import deduplicate_by_key
from riskloom.plans.folder import DataFolder
from riskloom.runtime import materialize
from riskloom.streaming import monitors
from riskloom.streaming.inbox import FileStreamSource


def decide_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision and tier for each valid submission, with the reasons for automatic rejections."""
    data = DataFolder(spark, data_dir)
    return lending.decide_applications(
        spark, data.path("applications"), [data.root], data.output
    )


def invalid_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submissions that fail validation, with their missing or out-of-range inputs."""
    invalid_df = decisions.invalid_submissions(
        DataFolder(spark, data_dir).table("applications")
    )
    return invalid_df.select(
        decisions.SUBMISSION_KEY, "applicant_id", "invalid_inputs"
    ).distinct()


def _compute_decisions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Scorer]:
    applications, scorer = DataFolder(spark, data_dir).table_and_scorecards(
        "applications"
    )
    submissions = deduplicate_by_key(
        decisions.valid_submissions(applications), decisions.SUBMISSION_KEY
    )
    return decisions.decide_submissions(submissions, scorer), scorer


def price_approved_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the APR, monthly payment and total interest for each approved application."""
    decisions_df, _ = _compute_decisions(spark, data_dir)
    pricing_columns = (
        "apr",
        "term_months",
        "monthly_payment",
        "total_interest",
        "total_repayment",
    )
    return decisions.price_approved(decisions_df).select(
        decisions.SUBMISSION_KEY, "tier", "pd", *pricing_columns
    )


def application_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to four changes per rejected or conditional applicant, each enough to reach a better tier."""
    return decisions.recommend_changes(*_compute_decisions(spark, data_dir))


def sample_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 100 rejected borrowers for review and add portfolio-wide approval counts."""
    loans, scorer = DataFolder(spark, data_dir).table_and_scorecards("loans")
    scored_df = materialize(
        scorer.score(deduplicate_by_key(loans), ["pd"]).select(KEY_COLUMN, "pd")
    )
    counts = recourse.approval_counts(scored_df).first()
    return with_sql_columns(
        recourse.sample_rejected(scored_df),
        rejected_count=f"{counts.rejected_count}L",
        approved_count=f"{counts.approved_count}L",
        rejected_share=double(counts.rejected_share),
    )


def counterfactual_recourse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest-cost plan that gets each rejected borrower approved, if one exists."""
    data = DataFolder(spark, data_dir)
    return lending.find_recourse(
        spark, data.path("loans"), [data.root], data.output
    ).drop("description", "changes")


def _compute_recourse_options(spark: SparkSession, data_dir: str) -> DataFrame:
    loans, scorer = DataFolder(spark, data_dir).table_and_scorecards("loans")
    return recourse.recourse_options(deduplicate_by_key(loans), scorer)


def recourse_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every strategy that gets a rejected borrower approved, ranked by ascending cost."""
    return _compute_recourse_options(spark, data_dir).drop("original_pd", "changes")


def explain_recourse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each recourse option's probability, cost and list of changes as display text."""
    return recourse.explain(_compute_recourse_options(spark, data_dir))


def recourse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the cost and risk reduction of the lowest-cost plans by strategy."""
    plans = recourse.cheapest_options(
        _compute_recourse_options(spark, data_dir)
    ).select("strategy", "cost_score", "original_pd", "new_pd")
    return recourse.summarize_recourse(materialize(plans))


def recourse_feasibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate advisers' proposed changes against the recourse rules and compute their cost."""
    data = DataFolder(spark, data_dir)
    return recourse.check_plans(
        data.table("change_plans"), data.table("recourse_rules")
    )


def stream_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all new loans and return the final expected loss per risk band."""
    data = DataFolder(spark, data_dir)
    return monitors.track_risk_segments(
        spark,
        FileStreamSource.backfill(spark, data.path("new_loans")),
        data.root,
        data.output,
    )


def stream_daily_tier_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all applications and return submission counts, loan amounts and expected loss per day and tier."""
    data = DataFolder(spark, data_dir)
    return monitors.track_tier_mix(
        spark,
        FileStreamSource.backfill(spark, data.path("applications")),
        data.root,
        data.output,
    )


def stream_latest_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all applications and return the latest decision for each applicant."""
    data = DataFolder(spark, data_dir)
    applications = FileStreamSource.backfill(spark, data.path("applications"))
    return monitors.track_decisions(spark, applications, data.root, data.output).drop(
        "submitted_at"
    )
