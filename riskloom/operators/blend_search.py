"""Branch-and-bound search (Land and Doig, 1960) for the best model blend weights, in steps of 0.1.

AUC, F1 and recall minus false-positive rate are step functions of the weights, so gradient methods do not apply.
However, none of them decreases when defaults score higher or repaid loans score lower. A region of blends, in which
the weights of the first models are fixed, therefore has an upper bound: its metric if every loan got its best-case
score. One pass over the loans computes the bounds of thousands of regions. Regions that cannot beat the best blend
so far are pruned, and the rest are split on the next model's weight. Blends that also pass a tighter bound are
evaluated exactly.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import permutations

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame

from riskloom.columns import with_sql_columns
from riskloom.functions.literals import double_array_literal
from riskloom.kernels.arrays import to_matrix
from riskloom.kernels.blends import ROUNDING_TOLERANCE, compute_best_case_histograms
from riskloom.kernels.ranking import UniformBins, auc_from_histogram
from riskloom.operators.blending import Weights
from riskloom.operators.curves import roc_auc
from riskloom.operators.metrics import DEFAULT_THRESHOLD, metric_sql, outcome_counts
from riskloom.resident import (
    MAX_PASS_SUMS,
    to_blocks,
    cached,
    coalesce_by_row_count,
    sum_by_key,
)

log = logging.getLogger(__name__)

BLEND_METRICS = ("auc", "f1", "tpr_fpr")
SEARCH_METHODS = ("complete", "greedy")
WEIGHT_STEPS = 10
AUC_TOLERANCE = 0.001
COARSE_BINS, FINE_BINS = 256, 4_096
NUM_FINALISTS = 3
BLENDS_PER_SCAN = 1_024

# Takes a model order, weights for the leading models and a bin count; returns `compute_best_case_histograms` output.
HistogramFn = Callable[[np.ndarray, np.ndarray, int], np.ndarray]
# Returns the exact metric of each blend, omitting blends for which it is undefined.
MetricFn = Callable[[Sequence[Weights]], dict[Weights, float]]


def _portions(rows: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
    return (
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    )


def _neighboring_weights(weight_steps: np.ndarray) -> np.ndarray:
    """Return `weight_steps`, followed by every neighbor that moves weight from one model to another."""
    identity = np.eye(len(weight_steps), dtype=int)
    pairs = permutations(range(len(weight_steps)), 2)
    deltas = [
        amount * (identity[dst] - identity[src])
        for src, dst in pairs
        for amount in range(1, weight_steps[src] + 1)
    ]
    return np.vstack([weight_steps, *(weight_steps + delta for delta in deltas)])


class WeightSearch:
    """Driver-side weight search that accesses the data only through `histogram_fn` and `metric_fn`."""

    def __init__(
        self,
        model_count: int,
        metric: str,
        histogram_fn: HistogramFn,
        metric_fn: MetricFn,
    ):
        self._metric = metric
        self._tally = histogram_fn
        self._measure = metric_fn
        self._models = np.arange(model_count)
        self._values: dict[Weights, float] = {}

    def run(self, complete: bool = True) -> Weights:
        """Evaluate equal weights, single models and a hill-climbing result, then run branch and bound if `complete`."""
        single_model_weights = WEIGHT_STEPS * np.eye(len(self._models), dtype=int)
        equal_weights = np.ones(len(self._models))
        model_metrics = self._rated(
            self._models, single_model_weights, FINE_BINS, tie_credit=0.5
        )
        self._settle(
            np.vstack(
                [
                    equal_weights,
                    single_model_weights,
                    self._climbed(single_model_weights[model_metrics.argmax()]),
                ]
            )
        )
        if not self._values:
            log.warning(
                "No blend has a defined %s; falling back to equal weights", self._metric
            )
            return tuple((equal_weights / len(equal_weights)).tolist())
        if complete and len(self._models) > 1:
            # Branch on the weakest models first: weight on them quickly lowers the upper bound.
            self._branch(model_metrics.argsort(kind="stable"), np.empty((1, 0), int))
        return max(self._values, key=self._values.get)

    @property
    def _bar(self) -> float:
        return max(self._values.values()) + (
            AUC_TOLERANCE if self._metric == "auc" else ROUNDING_TOLERANCE
        )

    def _rated(
        self,
        order: np.ndarray,
        weight_steps: np.ndarray,
        bins: int,
        tie_credit: float = 1.0,
    ) -> np.ndarray:
        """Return each region's upper bound or, with half credit for same-bin pairs, each blend's estimated metric."""
        bins = bins if self._metric == "auc" else 2
        batches = _portions(weight_steps / WEIGHT_STEPS, MAX_PASS_SUMS // bins // 2)
        return np.concatenate(
            [
                [],
                *(
                    self._metric_of(self._tally(order, batch, bins), tie_credit)
                    for batch in batches
                ),
            ]
        )

    def _metric_of(self, histograms: np.ndarray, tie_credit: float) -> np.ndarray:
        if self._metric == "auc":
            return auc_from_histogram(histograms, tie_credit)
        (tn, fp), (fn, tp) = histograms.transpose(1, 2, 0)
        if self._metric == "f1":
            return 2 * tp / (2 * tp + fp + fn).clip(1)
        return tp / (tp + fn).clip(1) - fp / (fp + tn).clip(1)

    def _settle(self, raw_weights: np.ndarray) -> None:
        blends = dict.fromkeys(
            map(tuple, (raw_weights / raw_weights.sum(axis=1, keepdims=True)).tolist())
        )
        if unevaluated := [
            weights for weights in blends if weights not in self._values
        ]:
            self._values |= self._measure(unevaluated)

    def _climbed(self, weight_steps: np.ndarray) -> np.ndarray:
        while best_index := self._rated(
            self._models,
            neighbors := _neighboring_weights(weight_steps),
            FINE_BINS,
            tie_credit=0.5,
        ).argmax():
            weight_steps = neighbors[best_index]
        return weight_steps

    def _branch(self, order: np.ndarray, regions: np.ndarray) -> None:
        """Search the regions depth first, one batch per pass over the data, to limit memory use."""
        parent_indices, weight_steps = np.nonzero(
            regions.sum(axis=1, keepdims=True) + np.arange(WEIGHT_STEPS + 1)
            <= WEIGHT_STEPS
        )
        regions = np.column_stack([regions[parent_indices], weight_steps])
        if is_leaf_level := regions.shape[1] == len(order) - 1:
            regions = np.column_stack([regions, WEIGHT_STEPS - regions.sum(axis=1)])
        for batch in _portions(regions, MAX_PASS_SUMS // COARSE_BINS // 2):
            candidates = batch[self._rated(order, batch, COARSE_BINS) > self._bar]
            (self._decide if is_leaf_level else self._branch)(order, candidates)

    def _decide(self, order: np.ndarray, blends: np.ndarray) -> None:
        """Evaluate blends exactly, highest upper bound first, until no bound exceeds the pruning threshold."""
        upper_bounds = self._rated(order, blends, FINE_BINS)
        batch_size = NUM_FINALISTS
        ranking = np.argsort(-upper_bounds, kind="stable")
        while len(ranking := ranking[upper_bounds[ranking] > self._bar]):
            self._settle(blends[ranking[:batch_size]][:, order.argsort()])
            ranking = ranking[batch_size:]
            batch_size = BLENDS_PER_SCAN


def _compute_exact_metrics(
    matrix: DataFrame, metric: str, candidates: Sequence[Weights]
) -> dict[Weights, float]:
    """Evaluate multiple blends at once by exploding each loan into one row per blend."""
    weights_by_model = enumerate(zip(*candidates, strict=True))
    weighted_sum_sql = " + ".join(
        f"{double_array_literal(weights)}[blend] * scores[{index}]"
        for index, weights in weights_by_model
    )
    blended_df = with_sql_columns(
        with_sql_columns(matrix, blend=f"explode(sequence(0, {len(candidates) - 1}))"),
        probability=weighted_sum_sql,
    )
    if metric == "auc":
        metrics_df = roc_auc(blended_df, ["blend"]).select("blend", "roc_auc")
    else:
        metrics_df = outcome_counts(blended_df, ["blend"]).selectExpr(
            "blend", metric_sql(metric)
        )
    return {
        candidates[blend_index]: value
        for blend_index, value in sorted(metrics_df.collect())
        if value is not None
    }


def _compute_histograms(
    blocks: RDD,
    span: tuple[float, float],
    order: np.ndarray,
    weights: np.ndarray,
    bins: int,
) -> np.ndarray:
    def compute_block_histograms(
        fit_id: int, scores: np.ndarray, labels: np.ndarray
    ) -> dict[int, np.ndarray]:
        return {
            fit_id: compute_best_case_histograms(
                scores[:, order], labels, weights, UniformBins(*span, bins)
            )
        }

    return sum_by_key(blocks.map(lambda block: compute_block_histograms(*block)))[0]


def search_weights(
    matrix: DataFrame, model_count: int, metric: str = "auc", search: str = "complete"
) -> Weights:
    """Return the weights that maximize `metric`, or equal weights if the metric is undefined.

    `matrix` is the materialized output of `complete_score_vectors`. The result is at least as good as equal weights
    and as each single model. The 'complete' search also guarantees, for any number of models, that no blend in steps
    of 0.1 is better (for AUC, by more than `AUC_TOLERANCE`). In the worst case it evaluates every blend: 19,448 for
    eight models and 352,716 for twelve. The 'greedy' search only moves weight between pairs of models until the
    metric stops improving. F1 and recall minus false-positive rate are computed at the default threshold.
    """
    if metric not in BLEND_METRICS:
        raise ValueError(f"Unknown metric {metric!r}; choose from {BLEND_METRICS}")
    if search not in SEARCH_METHODS:
        raise ValueError(f"Unknown search {search!r}; choose from {SEARCH_METHODS}")
    agg_exprs = [
        ", ".join(f"{agg_name}(scores[{index}])" for index in range(model_count))
        for agg_name in ("avg", "min", "max")
    ]
    row_count, *score_stats = matrix.selectExpr(
        "count(*)", *(f"array({sql})" for sql in agg_exprs)
    ).first()
    if not row_count:
        return (1 / model_count,) * model_count
    # Mean-centering each model's scores preserves the ranking and makes the AUC upper bounds much tighter.
    means, min_scores, max_scores = np.array(score_stats)
    centers = means if metric == "auc" else DEFAULT_THRESHOLD
    span = (
        ((min_scores - means).min(), (max_scores - means).max())
        if metric == "auc"
        else (-1.0, 1.0)
    )
    coalesced_df = coalesce_by_row_count(
        matrix.selectExpr("0 AS fit", "scores", "true_label"), row_count
    )
    blocks = to_blocks(
        coalesced_df,
        lambda _, batch: [
            to_matrix(batch["scores"]) - centers,
            batch["true_label"].to_numpy(),
        ],
    )
    with cached(blocks):
        histogram_fn = partial(_compute_histograms, blocks, span)
        metric_fn = partial(_compute_exact_metrics, matrix, metric)
        return WeightSearch(model_count, metric, histogram_fn, metric_fn).run(
            complete=search == "complete"
        )
