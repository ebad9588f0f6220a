"""Gradient-boosted trees with early stopping on validation AUC.

Each round fits one tree to the current residuals with a Newton step and adds it, scaled by the learning rate
(Friedman, Hastie and Tibshirani 2000). Training and validation rows keep a running margin, so the cost of a
round does not grow with the number of earlier rounds.

MLlib's boosting gives its first tree full weight, has no leaf regularization and stops at the first tree that brings
no improvement. Calling its tree learner once per round would re-bin all rows each time.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from riskloom.kernels.growth import SplitRule
from riskloom.models.growing import TreeGrower, TreeSettings
from riskloom.models.learners import Learner, best_iteration
from riskloom.models.predictors import BoostedPredictor, RoundMetrics
from riskloom.models.preparation import Examples


def rounds_until_early_stop(aucs: Sequence[float], patience: int) -> int:
    """Return the number of rounds left until training is `patience` rounds past the first round with the best AUC."""
    return (best_iteration(aucs) if aucs else 1) + patience - len(aucs)


@dataclass(frozen=True)
class _BaseBoosting(TreeSettings, Learner):
    """Base boosting learner. Each tree samples a `row_share` fraction of rows and `feature_share` of features.

    `penalty` and `l1_penalty` are the L2 and L1 penalties on leaf values. A split requires a gain of `min_split_gain`,
    and each child needs `min_leaf_rows` rows and a cover of `min_child_weight`; see `SplitRule`.
    """

    rounds: int = 100
    depth: int = 6
    rate: float = 0.1
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf_rows: int = 1
    min_child_weight: float = 0.0
    min_split_gain: float = 0.0
    l1_penalty: float = 0.0
    penalty: float = 0.0

    def __post_init__(self) -> None:
        if self.rounds < 1 or not (
            0 < self.row_share <= 1 and 0 < self.feature_share <= 1
        ):
            raise ValueError(
                "Boosting needs a round, and shares of rows and features above 0 and at most 1"
            )

    def _boost(
        self,
        grower: TreeGrower,
        base_margins: Sequence[float],
        logistic: bool,
        patience: int | None,
    ) -> list[BoostedPredictor]:
        """Boost all fits together. With early stopping, each stops independently and is truncated to its best round."""
        limits = (
            self.depth,
            self.min_leaf_rows,
            self.min_child_weight,
            self.min_split_gain,
        )
        rule = SplitRule(*limits, self.l1_penalty, self.penalty, self.rate)
        trees, active_fits = [[] for _ in base_margins], range(len(base_margins))

        def get_validation_aucs(fit: int) -> list[float]:
            return [validation_auc for _, validation_auc in grower.aucs[fit]]

        for round_idx in range(self.rounds):
            keys = [(fit, round_idx) for fit in active_fits]
            samplers = {
                key: grower.draw(key, logistic, self.row_share, self.feature_share)
                for key in keys
            }
            new_trees = grower.grow(rule, samplers)
            active_fits = [
                fit
                for fit in active_fits
                if patience is None
                or rounds_until_early_stop(get_validation_aucs(fit), patience)
            ]
            if not active_fits:
                break
            grower.add({fit: new_trees[fit, round_idx] for fit in active_fits})
            for fit in active_fits:
                trees[fit].append(new_trees[fit, round_idx])
        grower.measure_last()

        predictors = []
        for fit, base_margin in enumerate(base_margins):
            best_round = (
                best_iteration(get_validation_aucs(fit)) if grower.aucs[fit] else None
            )
            history = [
                RoundMetrics(round_no, *aucs, round_no == best_round)
                for round_no, aucs in enumerate(grower.aucs[fit], 1)
            ]
            final_trees = trees[fit] if patience is None else trees[fit][:best_round]
            predictors.append(
                BoostedPredictor(final_trees, base_margin, logistic, history)
            )
        return predictors


@dataclass(frozen=True)
class BoostedRegressor(_BaseBoosting):
    """Least-squares boosting for a fixed number of rounds, initialized at the mean label."""

    def fit_each(
        self, train_sets: Sequence[Examples], validation_sets: Sequence[Examples] = ()
    ) -> list[BoostedPredictor]:
        base_margins = [train.label_total / train.count for train in train_sets]
        with TreeGrower(self, train_sets, base_margins) as grower:
            return self._boost(grower, base_margins, logistic=False, patience=None)


@dataclass(frozen=True)
class BoostedClassifier(_BaseBoosting):
    """Log-loss boosting. With validation data, stops after `patience` rounds without improvement, unless it is None."""

    rounds: int = 1_000
    depth: int = 8
    rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    min_child_weight: float = 3.0
    min_split_gain: float = 0.1
    l1_penalty: float = 0.1
    penalty: float = 1.0
    patience: int | None = 50
    balanced: bool = True

    def fit_each(
        self, train_sets: Sequence[Examples], validation_sets: Sequence[Examples] = ()
    ) -> list[BoostedPredictor]:
        class_sizes = [train.class_sizes for train in train_sets]
        base_margins = [
            0.0 if self.balanced else math.log(defaulted / repaid)
            for repaid, defaulted in class_sizes
        ]
        with TreeGrower(
            self, train_sets, base_margins, validation_sets, self.balanced
        ) as grower:
            return self._boost(
                grower,
                base_margins,
                logistic=True,
                patience=self.patience if validation_sets else None,
            )
