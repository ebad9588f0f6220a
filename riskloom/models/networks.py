"""Train multilayer perceptrons using local Adam steps with periodic parameter averaging (Stich, 2019)."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.draws import DEFAULT_SEED, pick
from riskloom.functions.literals import double_array_literal
from riskloom.kernels.arrays import to_matrix
from riskloom.kernels.perceptron import AdamState, TrainingConfig, Perceptron
from riskloom.kernels.ranking import auc_from_histogram
from riskloom.models.learners import Learner, best_iteration
from riskloom.models.predictors import NetworkPredictor, EpochMetrics
from riskloom.models.preparation import Examples, stack_fit_examples
from riskloom.resident import SumsByKey, to_blocks, cached, sum_by_key

PREFERRED_WORKERS = 32
PREFERRED_SYNC_ROUNDS = 32


@dataclass(frozen=True)
class Network(Learner):
    """A multilayer perceptron trained on standardized inputs with balanced class weights.

    `dropout` gives the dropout rate per hidden layer; the last value is reused for any remaining layers. `penalty`
    is the L2 regularization coefficient for the hidden layers' weights.

    Each epoch is divided into sync rounds. In each round, the `workers` take about `local_steps` steps on their own
    rows, or fewer if the epoch has too few rows. Their weights and Adam moments are then averaged, and all workers
    resume from that state. By default, the number of workers is derived from the row count.

    With validation data, every epoch is evaluated. The learning rate is multiplied by `plateau_factor`, down to
    `lowest_rate`, whenever validation loss has not improved by more than `plateau_gain` for `plateau_patience`
    consecutive epochs. Training stops `patience` epochs after the best validation AUC and keeps that epoch's weights.
    """

    hidden: Sequence[int] = (256, 128, 64)
    dropout: Sequence[float] | float = (0.3, 0.3, 0.2)
    penalty: float = 0.001
    passes: int = 50
    patience: int = 10
    batch_rows: int = 128
    rate: float = 0.001
    plateau_patience: int = 5
    plateau_factor: float = 0.5
    plateau_gain: float = 0.0001
    lowest_rate: float = 0.000001
    local_steps: int = 80
    workers: int | None = None
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not np.size(self.dropout) or not all(
            0 <= dropout_rate < 1 for dropout_rate in np.ravel(self.dropout)
        ):
            raise ValueError("Dropout needs shares of at least 0 and below 1")
        counts = (
            self.passes,
            self.batch_rows,
            self.local_steps,
            self.plateau_patience,
            self.workers or 1,
        )
        if min(counts) < 1 or not 0 < self.plateau_factor <= 1:
            raise ValueError(
                "A network's counts must be positive, and its plateau factor above 0 and at most 1"
            )

    def descent(self, rate: float) -> TrainingConfig:
        dropout_rates = np.ravel(self.dropout).take(
            range(len(self.hidden)), mode="clip"
        )
        return TrainingConfig(
            self.batch_rows, rate, dropout_rates.tolist(), self.penalty
        )

    def division(self, rows: int) -> tuple[int, int]:
        """Return the number of workers and sync rounds per epoch for the given training row count."""
        num_shards = math.ceil(rows / (self.local_steps * self.batch_rows))
        num_workers = self.workers or max(
            min(num_shards, PREFERRED_WORKERS),
            math.ceil(num_shards / PREFERRED_SYNC_ROUNDS),
        )
        return num_workers, math.ceil(num_shards / num_workers)

    def next_rate(self, validation_losses: Sequence[float]) -> float:
        """Return the learning rate for the next epoch, given the validation losses so far."""
        rate = float(self.rate)
        best_loss = math.inf
        plateau_epochs = 0
        for loss in validation_losses:
            best_loss, plateau_epochs = (
                (loss, 0)
                if loss < best_loss - self.plateau_gain
                else (best_loss, plateau_epochs + 1)
            )
            if plateau_epochs == self.plateau_patience:
                rate = max(rate * self.plateau_factor, min(rate, self.lowest_rate))
                plateau_epochs = 0
        return rate

    def fit_each(
        self, train_sets: Sequence[Examples], validation_sets: Sequence[Examples] = ()
    ) -> list[NetworkPredictor]:
        examples_df = stack_fit_examples(train_sets, validation_sets, balanced=True)
        runs = [
            _TrainingState(AdamState.at(network))
            for network in self._initial(examples_df)
        ]
        with ExitStack() as stack:
            round_rdds = [
                stack.enter_context(cached(rdd))
                for rdd in self._legs(examples_df, train_sets, runs)
            ]
            for epoch in range(self.passes):
                if not (
                    active_runs := {
                        fit: run
                        for fit, run in enumerate(runs)
                        if not run.is_over(self.patience)
                    }
                ):
                    break
                configs = {
                    fit: self.descent(self.next_rate(run.validation_losses))
                    for fit, run in active_runs.items()
                }
                for round_idx, rdd in enumerate(round_rdds):
                    _run_leg(rdd, active_runs, configs, (self.seed, epoch, round_idx))
                if validation_sets:
                    _measure(
                        examples_df.sparkSession.sparkContext.union(round_rdds),
                        active_runs,
                        configs,
                    )
        return [run.predictor() for run in runs]

    def _initial(self, rows: DataFrame) -> Iterator[Perceptron]:
        by_feature = (
            rows.filter("weight > 0")
            .selectExpr("fit", "posexplode(vector)")
            .groupBy("fit", "pos")
        )
        fits, _, means, stddevs = np.array(
            sorted(by_feature.agg(F.avg("col"), F.stddev_pop("col")).collect())
        ).T
        for mask in (fits == fit for fit in np.unique(fits)):
            yield Perceptron.initial(
                means[mask],
                np.where(stddevs[mask], stddevs[mask], 1),
                self.hidden,
                self.seed,
            )

    def _legs(
        self,
        rows: DataFrame,
        train_sets: Sequence[Examples],
        runs: Sequence[_TrainingState],
    ) -> Iterator[RDD]:
        """Yield an RDD of (fit, rows, worker) blocks per sync round. A row's id determines its round and worker.

        A worker's local steps take no longer than launching a task, so workers are coalesced into one task per core.
        """
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        worker_counts, round_counts = zip(
            *(self.division(train.count) for train in train_sets), strict=True
        )
        scaling_params = [
            (run.adam.network.centers, run.adam.network.scales) for run in runs
        ]

        def standardize_batch(fit: int, batch: pa.RecordBatch) -> list[np.ndarray]:
            inputs = (
                to_matrix(batch["vector"]) - scaling_params[fit][0]
            ) / scaling_params[fit][1]
            return [
                np.column_stack([inputs, batch["label"], batch["weight"]]).astype(
                    np.float32
                )
            ]

        def add_worker_id(
            partition_id: int, blocks: Iterator[tuple]
        ) -> Iterator[tuple]:
            return ((*block, partition_id) for block in blocks)

        worker_id = F.expr(
            f"int({pick(f'{double_array_literal(worker_counts)}[fit]', 'example_id', 'worker', self.seed)}) - 1"
        )
        for round_no in range(1, max(round_counts) + 1):
            round_df = rows.filter(
                f"{pick(f'{double_array_literal(round_counts)}[fit]', 'example_id', 'leg', self.seed)} = {round_no}"
            )
            partitioned_df = round_df.repartitionById(
                max(worker_counts), worker_id
            ).sortWithinPartitions("fit", "example_id")
            blocks = to_blocks(
                partitioned_df, standardize_batch
            ).mapPartitionsWithIndex(add_worker_id)
            yield (
                blocks.coalesce(num_cores) if max(worker_counts) > num_cores else blocks
            )


@dataclass
class _TrainingState:
    """The optimizer state, per-epoch metrics and best network so far for one fit."""

    adam: AdamState
    history: list[EpochMetrics] = field(default_factory=list)
    best: Perceptron | None = None

    @property
    def validation_losses(self) -> list[float]:
        return [metrics.validation_loss for metrics in self.history]

    @property
    def best_pass(self) -> int:
        return best_iteration([metrics.validation_auc for metrics in self.history])

    def is_over(self, patience: int) -> bool:
        return bool(self.history) and len(self.history) - self.best_pass >= patience

    def record(self, rate: float, losses: np.ndarray, aucs: np.ndarray) -> None:
        self.history.append(
            EpochMetrics(
                len(self.history) + 1,
                rate,
                *losses.tolist(),
                *aucs.tolist(),
                is_best=False,
            )
        )
        if self.best_pass == len(self.history):
            self.best = self.adam.network

    def predictor(self) -> NetworkPredictor:
        history = [
            metrics._replace(is_best=metrics.pass_no == self.best_pass)
            for metrics in self.history
        ]
        return NetworkPredictor(self.best or self.adam.network, history)


def _run_leg(
    blocks: RDD,
    runs: Mapping[int, _TrainingState],
    descents: Mapping[int, TrainingConfig],
    seed: Sequence[int],
) -> None:
    """Run one sync round: train each worker from the shared state, then average the results weighted by row count."""
    states = {fit: run.adam for fit, run in runs.items()}

    def train_partition(
        partition: Iterator[tuple[int, np.ndarray, int]],
    ) -> Iterator[SumsByKey]:
        yield {}
        for fit, rows, worker_id in partition:
            if fit in states and len(rows := rows[rows[:, -1] > 0]):
                yield {
                    fit: states[fit]
                    .descend(rows, descents[fit], [*seed, worker_id])
                    .weighted(len(rows))
                }

    for fit, weighted_sum in sum_by_key(blocks.mapPartitions(train_partition)).items():
        runs[fit].adam = runs[fit].adam.averaged(weighted_sum)


def _measure(
    blocks: RDD,
    runs: Mapping[int, _TrainingState],
    descents: Mapping[int, TrainingConfig],
) -> None:
    """Record the AUC and unweighted, regularized log loss on all training and validation rows, without dropout."""
    networks = {fit: run.adam.network for fit, run in runs.items()}
    active_blocks = blocks.filter(lambda block: block[0] in networks)
    for fit, sums in sum_by_key(
        active_blocks.map(
            lambda block: {block[0]: networks[block[0]].outcomes(block[1])}
        )
    ).items():
        counts = sums[..., :-1]
        losses = sums[..., -1].sum(axis=1)
        penalty = descents[fit].penalty * networks[fit].squared_weights
        runs[fit].record(
            descents[fit].rate,
            losses / counts.sum(axis=(1, 2)) + penalty,
            auc_from_histogram(counts),
        )
