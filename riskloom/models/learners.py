"""The base learner interface and the logistic regression learner."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from riskloom.models.predictors import LinearPredictor, Predictor
from riskloom.models.preparation import Examples, stack_fit_examples
from riskloom.operators.logistic import fit_logistics


class Learner(ABC):
    """Base class for estimators that hold hyperparameters and fit a `Predictor`."""

    @abstractmethod
    def fit_each(
        self, train_sets: Sequence[Examples], validation_sets: Sequence[Examples] = ()
    ) -> Sequence[Predictor]:
        """Fit an independent model on each of `train_sets`, sharing every Spark job across all of them.

        Learners that support early stopping use it when given a validation set for each training set.
        """

    def fit(self, train: Examples, validation: Examples | None = None) -> Predictor:
        """Fit a single model."""
        return self.fit_each([train], [] if validation is None else [validation])[0]


def best_iteration(aucs: Sequence[float]) -> int:
    """Return the 1-based index of the first round or epoch with the highest AUC."""
    return aucs.index(max(aucs)) + 1


@dataclass(frozen=True)
class Logistic(Learner):
    """Logistic regression that minimizes summed log loss plus `penalty` times half the sum of squared coefficients."""

    penalty: float = 1.0
    balanced: bool = False

    def fit_each(
        self, train_sets: Sequence[Examples], validation_sets: Sequence[Examples] = ()
    ) -> list[LinearPredictor]:
        return list(
            map(
                LinearPredictor,
                fit_logistics(
                    stack_fit_examples(train_sets, balanced=self.balanced), self.penalty
                ),
            )
        )
