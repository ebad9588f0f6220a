"""Model training on settled loans, and analyses that use the newly trained models."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import with_sql_columns
from riskloom.jobs import default_models, lending, loss_models, portfolio
from riskloom.models.preparation import MODEL_CLEANING, TRAINING_OVERSAMPLING
from riskloom.plans.cleaning import LEAKAGE_COLUMNS
from riskloom.plans.folder import DataFolder
from riskloom.sources.files import read_json


def _train_default_model(
    spark: SparkSession, data_dir: str, model_type: str
) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return default_models.train_default_model(
        spark, data.path("loans"), data.output, model_type
    ).drop("calibrated")


def train_pd_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a regularized logistic regression and score all settled loans."""
    return _train_default_model(spark, data_dir, "logistic_regression")


def train_pd_class_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and calibrate a logistic regression with balanced class weights, and score all settled loans."""
    data = DataFolder(spark, data_dir)
    return default_models.train_default_model(
        spark, data.path("loans"), data.output, "weighted_logistic_regression"
    )


def train_pd_with_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 100 boosted trees with leakage columns excluded and relaxed cleaning rules, and score all settled loans."""
    data = DataFolder(spark, data_dir)
    scored_df = default_models.train_default_model(
        spark,
        data.path("loans"),
        data.output,
        "boosted_trees",
        settings={"rounds": 100, "depth": 6, "rate": 0.1, "patience": None},
        cleaning=replace(
            MODEL_CLEANING,
            leakage=LEAKAGE_COLUMNS,
            max_missing_share=0.8,
            outlier_method=None,
        ),
        oversampling=replace(TRAINING_OVERSAMPLING, ratio=0.6),
    )
    training_record = read_json(
        spark, f"{data.output}/{default_models.TRAINING_RECORD}"
    )
    return with_sql_columns(
        scored_df.drop("calibrated"),
        dropped_columns=str(len(training_record["dropped_columns"])),
        synthetic_rows=f"{training_record['synthetic_rows']}L",
        tree_count=str(training_record["tree_count"]),
    )


def train_pd_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a class-balanced random forest of 200 trees and score all settled loans."""
    return _train_default_model(spark, data_dir, "random_forest")


def train_pd_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees and score all settled loans using the trees up to the best validation round."""
    return _train_default_model(spark, data_dir, "boosted_trees")


def train_pd_neural_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a neural network with three hidden layers and score all settled loans."""
    return _train_default_model(spark, data_dir, "neural_network")


def train_weighted_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ensemble weights for the saved models that maximize validation AUC, and report test performance."""
    data = DataFolder(spark, data_dir)
    return default_models.train_blend(spark, data.path("model_scores"), data.output)


def train_stacking_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a stacking ensemble and return the four base model scores and stacked score for each settled loan.

    Base model scores for training loans are out-of-fold predictions.
    """
    data = DataFolder(spark, data_dir)
    return default_models.train_stacked_model(spark, data.path("loans"), data.output)


def train_lgd_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train two LGD regressors and return the observed LGD, both predictions and their mean per labelled default."""
    data = DataFolder(spark, data_dir)
    return loss_models.train_loss_models(
        spark, data.path("loans"), data.path("loan_losses"), data.output, "lgd"
    )


def train_ead_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train two EAD regressors and return the observed EAD, both predictions and their mean per labelled default."""
    data = DataFolder(spark, data_dir)
    return loss_models.train_loss_models(
        spark, data.path("loans"), data.path("loan_losses"), data.output, "ead"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most important features for the logistic regression, random forest and boosted-tree PD models."""
    return default_models.rank_features(
        spark, DataFolder(spark, data_dir).path("loans")
    )


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boosted-tree PD model's train and validation AUC for each round until training stops."""
    return default_models.trace_boosting(
        spark, DataFolder(spark, data_dir).path("loans")
    )


def boosted_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node of the boosted-tree PD model up to the best round, with its split or leaf statistics."""
    data = DataFolder(spark, data_dir)
    return default_models.review_boosted_trees(spark, data.path("loans"), data.output)


def network_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neural network PD model's learning rate, loss and AUC for each epoch until training stops."""
    data = DataFolder(spark, data_dir)
    return default_models.trace_network(spark, data.path("loans"), data.output)


def _train_risk_models(data: DataFolder, losses_path: str | None) -> list[str]:
    loss_models.train_risk_models(
        data.spark, data.path("loans"), f"{data.output}/models", losses_path
    )
    return [f"{data.output}/models"]


def expected_loss_trained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the risk models, then load them to compute the expected loss of each new loan."""
    data = DataFolder(spark, data_dir)
    model_dirs = _train_risk_models(data, data.path("loan_losses"))
    return portfolio.compute_expected_loss(
        spark, data.path("new_loans"), model_dirs, data.output
    )


def stress_test_trained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stress test new loans with newly trained models, recomputing all features from each scenario's shocked inputs."""
    data = DataFolder(spark, data_dir)
    model_dirs = _train_risk_models(data, data.path("loan_losses"))
    loans_path = data.path("new_loans")
    scenarios_path = data.path("scenarios")
    comparison_df = portfolio.stress_expected_loss(
        spark, loans_path, model_dirs, data.output, scenarios_path
    )
    return comparison_df.select(
        "scenario", "loan_count", "mean_pd", "mean_lgd", "mean_ead", "total_el"
    )


def recourse_trained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest-cost recourse plan for each rejected new borrower using a newly trained ensemble.

    The `changes` column is serialized as JSON.
    """
    data = DataFolder(spark, data_dir)
    plans_df = lending.find_recourse(
        spark, data.path("new_loans"), _train_risk_models(data, None), data.output
    )
    return with_sql_columns(plans_df, changes="to_json(changes)")
