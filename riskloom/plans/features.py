"""Feature engineering queries, each returning one row per row of the input loan table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import KEY_COLUMN
from riskloom.jobs import preprocessing
from riskloom.operators.feature_catalog import BUCKETS, FEATURE_GROUPS
from riskloom.operators.features import FeatureEngineer
from riskloom.plans.folder import DataFolder


def _compute_features(
    spark: SparkSession, data_dir: str, *feature_names: str
) -> DataFrame:
    return (
        FeatureEngineer()
        .transform(DataFolder(spark, data_dir).table("loans"), feature_names)
        .select(KEY_COLUMN, *feature_names)
    )


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all 50 features to the new loans, using saved bucket edges fitted on the settled loans."""
    data = DataFolder(spark, data_dir)
    preprocessing.fit_features(spark, data.path("loans"), data.output)
    return preprocessing.apply_features(
        spark, data.path("new_loans"), data.output, f"{data.output}/loans.parquet"
    )


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute affordability and utilization ratios."""
    return _compute_features(spark, data_dir, *FEATURE_GROUPS["ratios"])


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute credit age, issue date components and years of employment."""
    return _compute_features(spark, data_dir, *FEATURE_GROUPS["time"])


def credit_behavior_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account, inquiry and delinquency indicators, and the account health score."""
    account_health_features = (
        "account_activity_ratio",
        "active_bc_ratio",
        "account_health_score",
    )
    return _compute_features(
        spark, data_dir, *FEATURE_GROUPS["credit"], *account_health_features
    )


def risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag high payment burden, excessive debt, high loan-to-income, frequent inquiries and risky purposes."""
    debt_burden_features = (
        "payment_burden_ratio",
        "high_payment_burden",
        "total_debt_to_income",
        "excessive_debt_flag",
    )
    loan_to_income_features = ("loan_to_income_ratio", "high_loan_to_income")
    other_features = (
        "fico_dti_risk",
        "inquiry_risk",
        "high_risk_purpose",
        "low_risk_purpose",
    )
    return _compute_features(
        spark,
        data_dir,
        *debt_burden_features,
        *loan_to_income_features,
        *other_features,
    )


def overall_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rule-based risk score and its components."""
    credit_history_features = (
        "delinq_recency_risk",
        "composite_delinquency_risk",
        "credit_stability_score",
    )
    credit_stress_features = (
        "revol_util_numeric",
        "high_utilization_risk",
        "credit_stress_score",
    )
    return _compute_features(
        spark,
        data_dir,
        *credit_history_features,
        *credit_stress_features,
        "overall_risk_score",
    )


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise interaction features, and account and balance totals."""
    return _compute_features(
        spark, data_dir, *FEATURE_GROUPS["interactions"], *FEATURE_GROUPS["totals"]
    )


def fixed_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucketize credit score, debt-to-income ratio, income and loan amount using fixed edges."""
    return _compute_features(spark, data_dir, *BUCKETS)


def quantile_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucketize income and loan amount for new loans, using saved quintiles fitted on the settled loans."""
    data = DataFolder(spark, data_dir)
    feature_names = ["income_bucket", "loan_amnt_bucket"]
    preprocessing.fit_features(
        spark, data.path("loans"), data.output, groups=["buckets"]
    )
    return (
        FeatureEngineer.load(spark, data.output)
        .transform(data.table("new_loans"), feature_names)
        .select(KEY_COLUMN, *feature_names)
    )
