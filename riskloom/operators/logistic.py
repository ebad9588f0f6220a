"""L2-regularized logistic regression using Newton's method.

Derived loan features are highly collinear, so a gradient-based solver needs hundreds of scans. Each
Newton step is one aggregation of the gradient and Hessian, and convergence takes about seven steps.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.columns import with_sql_columns
from riskloom.functions.literals import double
from riskloom.functions.numeric import sigmoid
from riskloom.kernels.arrays import split_batches_by_fit
from riskloom.kernels.moments import log_loss_sums

MAX_STEPS = 1_000
LOSS_TOLERANCE = 1e-11


def warn_unconverged(model_description: str, steps: int) -> None:
    """Warn that a fit reached its iteration limit without converging, so its last iterate is used."""
    warnings.warn(
        f"{model_description} did not converge in {steps} steps",
        RuntimeWarning,
        stacklevel=3,
    )


@dataclass(frozen=True)
class LogisticCurve:
    """A logistic model whose log-odds are linear in the inputs."""

    coefficients: Sequence[float]
    intercept: float

    def probability(self, inputs: Sequence[str]) -> str:
        """Return SQL for the predicted probability, given one SQL expression per coefficient."""
        products = (
            f"{double(weight)} * {x}"
            for weight, x in zip(self.coefficients, inputs, strict=True)
            if weight
        )
        return sigmoid(" + ".join([double(self.intercept), *products]))


class NewtonSearch:
    """Minimizes total log loss plus `penalty` / 2 times the squared L2 norm of the coefficients.

    The intercept is not regularized. The caller evaluates the unregularized loss at `trial`, which
    holds the coefficients followed by the intercept.
    """

    def __init__(self, width: int, default_rate: float, penalty: float = 1.0):
        self.trial = self._accepted = np.append(
            np.zeros(width), math.log(default_rate / (1 - default_rate))
        )
        self._penalties = np.append(np.full(width, penalty), 0.0)
        self._loss, self.converged = math.inf, False

    @property
    def curve(self) -> LogisticCurve:
        *coefficients, intercept = self.trial.tolist()
        return LogisticCurve(coefficients, intercept)

    def advance(self, aggregates: Sequence[float]) -> None:
        """Take a Newton step, or halve the previous step if the loss increased.

        `aggregates` holds the loss, the gradient and the flattened Hessian, in that order.
        """
        num_params = len(self.trial)
        loss = aggregates[0] + self._penalties @ self.trial**2 / 2
        if loss > self._loss * (1 + LOSS_TOLERANCE):
            self.trial = (self.trial + self._accepted) / 2
            return
        gradient = aggregates[1 : num_params + 1] + self._penalties * self.trial
        step = np.linalg.solve(
            np.reshape(aggregates[num_params + 1 :], (num_params, num_params))
            + np.diag(self._penalties),
            gradient,
        )
        self._accepted, self._loss, self.trial = self.trial, loss, self.trial - step
        self.converged = step @ gradient < LOSS_TOLERANCE * loss


def fit_logistics(
    df: DataFrame, penalty: float = 1.0, max_steps: int = MAX_STEPS
) -> list[LogisticCurve]:
    """Fit one logistic model per `fit` value and return the models in `fit` order.

    `df` also has a feature `vector`, a 0/1 `label` and a `weight`. Each scan advances all unconverged fits by one step.
    """
    default_rate = F.expr("try_divide(sum(label * weight), sum(weight)) AS rate")
    fits = sorted(
        df.groupBy("fit").agg(F.first("vector").alias("origin"), default_rate).collect()
    )
    if not fits or any(rate in (None, 0, 1) for *_, rate in fits):
        raise ValueError("A logistic regression needs rows of both classes")
    # Center on an actual row so that a constant feature, and therefore its coefficient, is exactly 0.
    origins = {fit_id: np.array(origin) for fit_id, origin, _ in fits}
    active_solvers = solvers = {
        fit_id: NewtonSearch(len(origin), rate, penalty)
        for fit_id, origin, rate in fits
    }
    for _ in range(max_steps):
        loss_kernel = partial(
            log_loss_sums,
            {
                fit_id: (origins[fit_id], solver.trial)
                for fit_id, solver in active_solvers.items()
            },
        )
        partial_sums = df.filter(F.col("fit").isin(*active_solvers)).mapInArrow(
            loss_kernel, "fit bigint, entry bigint, part double"
        )
        for fit_id, aggregates in split_batches_by_fit(
            [
                partial_sums.groupBy("fit", "entry")
                .sum("part")
                .toArrow()
                .sort_by("entry")
            ]
        ):
            solvers[fit_id].advance(aggregates[2].to_numpy())
        if not (
            active_solvers := {
                fit_id: solver
                for fit_id, solver in active_solvers.items()
                if not solver.converged
            }
        ):
            break
    else:
        warn_unconverged("The logistic regression", max_steps)
    curves = [(solver.curve, origins[fit_id]) for fit_id, solver in solvers.items()]
    return [
        LogisticCurve(
            c.coefficients, c.intercept - float(np.dot(c.coefficients, origin))
        )
        for c, origin in curves
    ]


def fit_logistic(
    df: DataFrame, penalty: float = 1.0, max_steps: int = MAX_STEPS
) -> LogisticCurve:
    """Fit a logistic model on a feature `vector`, a 0/1 `label` and a `weight`, scanning `df` once per step."""
    return fit_logistics(with_sql_columns(df, fit="0"), penalty, max_steps)[0]
