"""DuckDB reference implementations of the `evaluation` queries."""

from riskloom.plans.common_sql import VALID_SCORES, format_columns

_BASE_MODELS = (
    "logistic_regression",
    "random_forest",
    "boosted_trees",
    "neural_network",
)
_VALIDATION_SCORES = f"(FROM {VALID_SCORES} WHERE split = 'validation')"
_CURVE_WINDOW = "PARTITION BY model, split ORDER BY probability DESC"


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def _confusion_counts_sql(threshold: str) -> str:
    return f"""count(*) FILTER (true_label = 1 AND probability >= {threshold}) AS tp,
               count(*) FILTER (true_label = 0 AND probability >= {threshold}) AS fp,
               count(*) FILTER (true_label = 0 AND probability < {threshold}) AS tn,
               count(*) FILTER (true_label = 1 AND probability < {threshold}) AS fn"""


_PRECISION = _safe_divide("tp", "tp + fp")
_RECALL = _safe_divide("tp", "tp + fn")
_FPR = _safe_divide("fp", "fp + tn")
_F1 = _safe_divide("2 * tp", "2 * tp + fp + fn")
_ACCURACY = _safe_divide("tp + tn", "tp + fp + tn + fn")
_METRIC_COLUMNS = (
    f"{_PRECISION} AS precision_score, {_RECALL} AS recall_score, {_F1} AS f1_score"
)

_CURVE_POINTS = f"""(
    SELECT *, sum(bad) OVER ({_CURVE_WINDOW}) AS tp, sum(good) OVER ({_CURVE_WINDOW}) AS fp,
           sum(bad) OVER (PARTITION BY model, split) - tp AS fn, sum(good) OVER (PARTITION BY model, split) - fp AS tn
    FROM (SELECT model, split, probability, sum(true_label) AS bad, sum(1 - true_label) AS good
          FROM {VALID_SCORES} GROUP BY ALL))"""

_ROC_CORNER_POINTS = f"""(
    SELECT *, row_number() OVER ({_CURVE_WINDOW}) AS point_no, 1 + count(*) OVER (PARTITION BY model, split) AS point_count
    FROM (FROM {_CURVE_POINTS} WHERE tp + fn > 0 AND fp + tn > 0
          QUALIFY row_number() OVER ({_CURVE_WINDOW}) = 1 OR lead([bad, good]) OVER ({_CURVE_WINDOW}) IS DISTINCT FROM [bad,
          good]))"""

# Compute ROC AUC with the rank-sum (Mann-Whitney U) formula.
_AUC = f"""(
    SELECT model, split,
           (avg(mid_rank) FILTER (true_label = 1) - (sum(true_label) + 1) / 2)
               / nullif(sum(1 - true_label), 0) AS roc_auc
    FROM (SELECT *, rank() OVER (PARTITION BY model, split ORDER BY probability)
                    + (count(*) OVER (PARTITION BY model, split, probability) - 1) / 2 AS mid_rank FROM {VALID_SCORES})
    GROUP BY ALL)"""

_UNIT_GRID = f"""(
    SELECT model, step, step / 99 AS threshold, {_confusion_counts_sql("step / 99")}
    FROM (SELECT *, unnest(range(100))::INTEGER AS step FROM {_VALIDATION_SCORES}) GROUP BY model, step)"""

PUBLISH_PREDICTIONS = f"""
    SELECT model, id, true_label, probability, IF(probability >= 0.5, 1, 0) AS predicted_label
    FROM {VALID_SCORES} WHERE split = 'test' AND model IN ({format_columns(_BASE_MODELS, "'{0}'")}, 'stacking_ensemble')"""

PREDICTION_MATRIX = f"""
    SELECT id, split, max(true_label) AS true_label,
           {format_columns(_BASE_MODELS, "any_value(probability) FILTER (model = '{0}') AS {0}")},
           count(*)::INTEGER AS model_count
    FROM {VALID_SCORES} WHERE model IN ({format_columns(_BASE_MODELS, "'{0}'")}) GROUP BY id, split"""

EVALUATION_REPORT = f"""
    WITH totals AS (
        SELECT model, split, {_confusion_counts_sql("0.5")}, avg((probability - true_label) ** 2) AS brier_score,
               -avg(ln(least(greatest(IF(true_label = 1, probability, 1 - probability), 2 ** -52), 1 - 2 ** -52)))
                   AS log_loss,
               avg(true_label) AS actual, avg(IF(probability >= 0.5, 1, 0)) AS said
        FROM {VALID_SCORES} GROUP BY model, split
    ), areas AS (
        SELECT model, split, sum(strip) AS pr_auc
        FROM (SELECT *, bad / (tp + fn) * ({_PRECISION} + lag({_PRECISION}, 1, 1) OVER ({_CURVE_WINDOW})) / 2 AS strip
              FROM {_CURVE_POINTS} WHERE tp + fn > 0 AND fp + tn > 0)
        GROUP BY ALL
    )
    SELECT * EXCLUDE (actual, said), {_ACCURACY} AS accuracy, {_METRIC_COLUMNS}, {_safe_divide("tn", "tn + fp")} AS specificity,
           {_FPR} AS fpr, {_safe_divide("fn", "fn + tp")} AS fnr,
           {_safe_divide("tp / (tp + fp + tn + fn) - actual * said", "sqrt(actual * said * (1 - actual) * (1 - said))")}
               AS mcc,
           coalesce(1 - (1 - accuracy) / nullif(actual + said - 2 * actual * said, 0), 0) AS kappa
    FROM totals JOIN {_AUC} USING (model, split) LEFT JOIN areas USING (model, split)"""


def _best_metric_labels_sql(
    sort_orders: dict[str, str],
    partition_clause: str,
    tie_breaker: str,
    condition_template: str = "true",
) -> str:
    def label_sql(metric: str, sort_order: str) -> str:
        is_top_ranked = f"row_number() OVER ({partition_clause} ORDER BY {sort_order}, {tie_breaker}) = 1"
        return f"IF({condition_template.format(sort_order.split()[0])} AND {is_top_ranked}, '{metric}', NULL)"

    return f"nullif(concat_ws(',', {', '.join(label_sql(metric, sort_order) for metric, sort_order in sort_orders.items())}), '')"


_METRIC_SORT_ORDERS = {
    "precision": "precision_score DESC",
    "recall": "recall_score DESC",
    "f1": "f1_score DESC",
}
_LIFT_OVER_BASELINE = "100 * ({0} / nullif(max({0}) FILTER (model = 'logistic_regression') OVER (), 0) - 1)"

COMPARE_MODELS = f"""
    WITH tuned AS (
        SELECT model, first(threshold ORDER BY {_F1} DESC, step) AS threshold
        FROM {_UNIT_GRID} WHERE tp + fn > 0 AND fp + tn > 0 GROUP BY model
    ), tested AS (
        SELECT model, threshold, roc_auc, {_METRIC_COLUMNS}, {_FPR} AS fpr
        FROM (SELECT model, split, threshold, {_confusion_counts_sql("threshold")} FROM {VALID_SCORES} JOIN tuned USING (model)
              GROUP BY ALL)
        JOIN {_AUC} USING (model, split) WHERE split = 'test' AND roc_auc IS NOT NULL
    )
    SELECT *, (row_number() OVER (ORDER BY round(recall_score - fpr, 12) DESC, model))::INTEGER AS tradeoff_rank,
           {_best_metric_labels_sql({"auc": "round(roc_auc,12) DESC", **_METRIC_SORT_ORDERS, "fpr": "fpr"}, "", "model")} AS best_in,
           {_LIFT_OVER_BASELINE.format("roc_auc")} AS auc_lift_pct, {_LIFT_OVER_BASELINE.format("recall_score")} AS recall_lift_pct,
           {_LIFT_OVER_BASELINE.format("f1_score")} AS f1_lift_pct
    FROM tested"""

CONFUSION_MATRIX = f"""
    SELECT *, {_safe_divide("row_count", "sum(row_count) OVER (PARTITION BY model, split, true_label)")} AS class_share
    FROM (SELECT model, split, unnest([0, 0, 1, 1]) AS true_label, unnest([0, 1, 0, 1]) AS predicted_label,
                 unnest([tn, fp, fn, tp]) AS row_count
          FROM (SELECT model, split, {_confusion_counts_sql("0.5")} FROM {VALID_SCORES} GROUP BY ALL))"""

ROC_CURVE = f"""
    WITH points AS (FROM {_ROC_CORNER_POINTS} WHERE split = 'test')
    SELECT model, point_no, probability AS threshold, {_FPR} AS fpr, {_RECALL} AS tpr FROM points
    UNION ALL SELECT DISTINCT model, 0, NULL, 0, 0 FROM points"""

PRECISION_RECALL_CURVE = f"""
    WITH points AS (
        SELECT *, (tp + fn) / (tp + fp + tn + fn) AS base_rate FROM {_CURVE_POINTS} WHERE split = 'test' AND tp + fn > 0
    )
    SELECT model, row_number() OVER ({_CURVE_WINDOW}) AS point_no, probability AS threshold,
           {_PRECISION} AS precision_score, {_RECALL} AS recall_score, base_rate
    FROM points
    UNION ALL SELECT DISTINCT model, 0, NULL, 1, 0, base_rate FROM points"""

THRESHOLD_SWEEP = f"""
    SELECT *, {_best_metric_labels_sql({**_METRIC_SORT_ORDERS, "accuracy": "accuracy DESC"}, "PARTITION BY model", "step", "{0} > 0")} AS best_for
    FROM (SELECT model, step, threshold, {_METRIC_COLUMNS}, {_ACCURACY} AS accuracy FROM {_UNIT_GRID})"""

BEST_THRESHOLD_GRID = f"""
    SELECT model, metric, IF(max(x) > 0, first(threshold ORDER BY x DESC, step), 0.5) AS threshold,
           max(x) AS metric_value
    FROM (SELECT *, unnest(['precision', 'recall', 'f1', 'accuracy']) AS metric,
                 unnest([{_PRECISION}, {_RECALL}, {_F1}, {_ACCURACY}]) AS x FROM {_UNIT_GRID})
    GROUP BY model, metric"""

BEST_THRESHOLD_RANGE = f"""
    WITH candidates AS (
        SELECT DISTINCT model, round(lo + unnest(range(100)) * (hi - lo) / 99, 9) AS threshold
        FROM (SELECT model, min(probability) AS lo, max(probability) AS hi FROM {_VALIDATION_SCORES} GROUP BY model)
    )
    FROM (SELECT *, unnest(['f1', 'precision', 'recall', 'tpr_fpr']) AS metric,
                 unnest([{_F1}, {_PRECISION}, {_RECALL}, {_RECALL} - {_FPR}]) AS metric_value
          FROM (SELECT model, threshold, {_confusion_counts_sql("threshold")} FROM {_VALIDATION_SCORES} JOIN candidates USING (model)
                GROUP BY ALL))
    QUALIFY row_number() OVER (PARTITION BY model, metric ORDER BY round(metric_value, 13) DESC, threshold) = 1"""

BEST_THRESHOLD_ROC = f"""
    SELECT model, point_count, probability AS threshold, {_F1} AS f1_score
    FROM {_ROC_CORNER_POINTS}
    WHERE split = 'validation' AND (point_count <= 100 OR point_no IN [i * (point_count - 1) // 99 FOR i IN range(100)])
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY f1_score DESC, probability DESC) = 1"""

CALIBRATION_CURVE = f"""
    SELECT model, split, len([edge FOR edge IN range(1, 10) IF probability > edge / 10])::INTEGER AS bin,
           count(*) AS row_count, avg(probability) AS mean_probability, avg(true_label) AS default_rate
    FROM {VALID_SCORES} GROUP BY ALL"""
