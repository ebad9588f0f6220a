"""Model evaluation queries over deduplicated predictions with a valid label and probability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import KEY_COLUMN
from riskloom.jobs import evaluation
from riskloom.operators import blending, calibration, curves, metrics, thresholds
from riskloom.plans.folder import DataFolder
from riskloom.sources.stores import PredictionStore

BASE_MODELS = (
    "logistic_regression",
    "random_forest",
    "boosted_trees",
    "neural_network",
)
BY_MODEL = ("model",)
BY_MODEL_AND_SPLIT = ("model", "split")
VALIDATION_FILTER = "split = 'validation'"
TEST_FILTER = "split = 'test'"


def _load_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.valid_scores(DataFolder(spark, data_dir).table("model_scores"))


def publish_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish scores to the prediction store and read back the base and stacked models' test predictions."""
    data = DataFolder(spark, data_dir)
    evaluation.publish_scores(spark, data.path("model_scores"), data.output)
    predictions = PredictionStore(spark, data.output).read(
        [*BASE_MODELS, "stacking_ensemble"], "test"
    )
    return predictions.drop("split")


def prediction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each loan's scores into one column for each of the four base models."""
    return blending.prediction_matrix(_load_valid_scores(spark, data_dir), BASE_MODELS)


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all classification and probability metrics per model and split."""
    data = DataFolder(spark, data_dir)
    return evaluation.evaluate_models(spark, data.path("model_scores"), data.output)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models at their tuned thresholds and compare them with the logistic regression baseline."""
    data = DataFolder(spark, data_dir)
    return evaluation.compare_models(spark, data.path("model_scores"), data.output)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix per model and split."""
    return metrics.confusion_matrix(
        _load_valid_scores(spark, data_dir), BY_MODEL_AND_SPLIT
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve on the test split."""
    return curves.roc_curve(
        _load_valid_scores(spark, data_dir).filter(TEST_FILTER), BY_MODEL
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact precision-recall curve on the test split."""
    return curves.precision_recall_curve(
        _load_valid_scores(spark, data_dir).filter(TEST_FILTER), BY_MODEL
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC per model and split to within 0.1%, usually without sorting the scores."""
    return curves.approx_roc_auc(
        _load_valid_scores(spark, data_dir), BY_MODEL_AND_SPLIT
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and accuracy at 100 thresholds on the validation split."""
    data = DataFolder(spark, data_dir)
    return evaluation.sweep_thresholds(
        spark, data.path("model_scores"), data.output
    ).drop("tp", "fp", "tn", "fn")


def best_threshold_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's best threshold on a 100-point grid for each of precision, recall, F1 and accuracy."""
    grid = thresholds.unit_grid_counts(
        _load_valid_scores(spark, data_dir).filter(VALIDATION_FILTER), BY_MODEL
    )
    return thresholds.select_best_thresholds(grid, BY_MODEL)


def best_threshold_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's best threshold within its validation score range for each of four metrics."""
    grid = thresholds.build_range_grid(
        _load_valid_scores(spark, data_dir).filter(VALIDATION_FILTER),
        BY_MODEL,
        decimals=9,
    )
    best_thresholds = thresholds.best_thresholds(
        grid, BY_MODEL, thresholds.RANGE_METRICS
    )
    return best_thresholds.select(
        "model", "metric", "threshold", "metric_value", "tp", "fp", "tn", "fn"
    )


def best_threshold_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the threshold that maximizes F1 among evenly indexed points of each model's validation ROC curve."""
    grid = thresholds.roc_grid(
        _load_valid_scores(spark, data_dir).filter(VALIDATION_FILTER), BY_MODEL
    )
    best_thresholds = thresholds.best_thresholds(
        grid, BY_MODEL, ["f1"], prefer_high=True
    )
    return best_thresholds.selectExpr(
        "model", "point_count", "threshold", "metric_value AS f1_score"
    )


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed default rates in ten probability bins."""
    return calibration.calibration_curve(
        _load_valid_scores(spark, data_dir), BY_MODEL_AND_SPLIT
    )


def calibrate_sigmoid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit sigmoid calibration on the validation split and apply it to the test scores."""
    scores = _load_valid_scores(spark, data_dir)
    calibrated = calibration.SigmoidCalibration.fit(
        scores.filter(VALIDATION_FILTER)
    ).transform(scores.filter(TEST_FILTER))
    return calibrated.select(
        "model", KEY_COLUMN, "probability", "slope", "intercept", "calibrated"
    )


def _calibrate_test_scores_isotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = _load_valid_scores(spark, data_dir)
    return calibration.IsotonicCalibration.fit(
        scores.filter(VALIDATION_FILTER)
    ).transform(scores.filter(TEST_FILTER))


def calibrate_isotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit isotonic calibration on the validation split and apply it to the test scores."""
    return _calibrate_test_scores_isotonic(spark, data_dir).select(
        "model", KEY_COLUMN, "probability", "calibrated"
    )


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much isotonic calibration improves Brier score, log loss and calibration error on the test split."""
    return calibration.calibration_report(
        _calibrate_test_scores_isotonic(spark, data_dir), BY_MODEL
    )
