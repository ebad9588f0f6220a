"""Grow many trees concurrently on rows that are binned and cached once, following PLANET (Panda et al., 2009).

The root and all large nodes are split using histograms that Spark computes locally on each block and then sums.
Each block tracks the node of each of its rows, and one pass covers many nodes across trees and fits. A small
node has fewer rows than its subtree has histogram entries, so its rows are shuffled to a single task, which
builds that subtree locally. All sums are exact, so both strategies produce the same trees.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from riskloom.functions.draws import DEFAULT_SEED, uniform
from riskloom.functions.literals import double_array_literal
from riskloom.kernels.arrays import split_batches_by_fit, groups, to_matrix
from riskloom.kernels.growth import (
    MAX_BINS,
    MAX_FRONT_SUMS,
    Frontier,
    TreeBuilder,
    SplitRule,
)
from riskloom.kernels.parcels import serialize_arrays, unpack
from riskloom.kernels.ranking import (
    UniformBins,
    auc_from_histogram,
    encode_label_groups,
)
from riskloom.kernels.trees import BinnedBlock, TreeSampler, Tree
from riskloom.models.preparation import Examples, stack_fit_examples
from riskloom.resident import (
    MAX_COALESCED_PARTITIONS,
    MAX_PASS_SUMS,
    StatefulBlockCache,
    SumsByKey,
    to_blocks,
    rebalance_blocks,
    sum_by_key,
)

MAX_DEPTH = 30
AUC_BINS = 8_192

# Bytes shuffled per row in addition to its bins: id, label, weight and margin.
ROW_BYTES = 32
SUM_BYTES = 8
# Above this partition count, a pass covers fewer nodes to keep the total histogram size bounded.
FULL_PASS_PARTITIONS = 4
# Maximum rows that one partition may shuffle at a time, counted once per destination task.
MAX_SENT_ROWS = 1_000_000

# Identifies a tree as (fit index, tree index).
TreeKey = tuple[int, int]
# Block state kept between passes: each row's margin and its node in each tree being grown.
Progress = tuple[np.ndarray, dict[TreeKey, np.ndarray]]
# The leaves, keyed by tree, that one task expands into subtrees.
NodeBatch = dict[TreeKey, list[int]]


@dataclass(frozen=True, kw_only=True)
class TreeSettings:
    """Settings shared by random forests and boosted trees.

    Each feature is discretized into `bins` quantile bins, with edges estimated from about `edge_rows` sampled rows.
    Subtrees with at most `task_rows` rows may be built within a single task, which affects only performance.
    """

    bins: int = 64
    edge_rows: int = 20_000
    task_rows: int = 200_000
    seed: int = DEFAULT_SEED

    def luck_of(self, tree_idx: int) -> tuple[np.uint64, np.random.Generator]:
        """Return a tree's row-sampling salt and the generator for its other random choices."""
        rng = np.random.default_rng([self.seed, tree_idx])
        return rng.integers(2**64, dtype=np.uint64), rng


def _compute_bin_edges(
    rows: DataFrame, train_sets: Sequence[Examples], settings: TreeSettings
) -> dict[int, np.ndarray]:
    """Compute distinct quantiles per fit and feature, padded with inf so low-cardinality features use the first bins."""
    fractions = double_array_literal(
        settings.edge_rows / train.count for train in train_sets
    )
    sample_df = rows.filter(
        f"weight > 0 AND {uniform('example_id', 'edges')} < {fractions}[fit]"
    ).select("fit", "vector")
    edges = {}
    for fit, batch in split_batches_by_fit([sample_df.toArrow()]):
        ranks = np.arange(settings.bins - 1) * (len(batch) - 1) // (settings.bins - 1)
        quantiles = np.sort(to_matrix(batch["vector"]).T)[:, ranks]
        quantiles[:, 1:][quantiles[:, 1:] == quantiles[:, :-1]] = np.inf
        edges[fit] = np.sort(quantiles)
    return edges


def _last_bin_indices(edges: np.ndarray) -> np.ndarray:
    """Return each feature's overflow bin, which holds NaN and values above all of its finite edges."""
    return (edges < np.inf).sum(axis=1)


def _build_binned_blocks(
    rows: DataFrame, edges: Mapping[int, np.ndarray], sizes: Sequence[int]
) -> RDD:
    def bin_batch(fit: int, batch: pa.RecordBatch) -> list[np.ndarray]:
        bins = np.array(
            list(map(np.searchsorted, edges[fit], to_matrix(batch["vector"]).T)),
            np.uint8,
        )
        bins = np.minimum(bins, _last_bin_indices(edges[fit]).astype(np.uint8)[:, None])
        return [
            batch["example_id"].to_numpy(),
            bins.T,
            batch["label"].to_numpy(),
            batch["weight"].to_numpy(),
        ]

    def build_block(
        fit: int, ids: np.ndarray, bins: np.ndarray, *labels_and_weights: np.ndarray
    ) -> BinnedBlock:
        return BinnedBlock(
            fit, ids.view(np.uint64), np.ascontiguousarray(bins.T), *labels_and_weights
        )

    return rebalance_blocks(to_blocks(rows, bin_batch), sizes).map(
        lambda arrays: build_block(*arrays)
    )


def _take_next_frontiers(
    builders: Mapping[TreeKey, TreeBuilder], parts: int
) -> dict[TreeKey, Frontier]:
    """Pop one frontier per tree until the pass's histogram budget is used, given `parts` partitions per tree."""
    fronts = {}
    budget = MAX_PASS_SUMS * min(
        FULL_PASS_PARTITIONS / min(parts, MAX_COALESCED_PARTITIONS), 1
    )
    for key, builder in builders.items():
        if builder.fronts and budget > 0:
            fronts[key] = builder.fronts.pop()
            budget -= len(fronts[key].counted) * builder.sums_per_node
    return fronts


class TreeGrower:
    """Grows trees on the cached, binned rows of one or more fits, tracking each row's margin as trees are added.

    If `validation_sets` is given, `aucs` lists each fit's training and validation AUC after every added tree.
    """

    def __init__(
        self,
        settings: TreeSettings,
        train_sets: Sequence[Examples],
        base_margins: Sequence[float],
        validation_sets: Sequence[Examples] = (),
        balanced: bool = False,
    ):
        if not 2 <= settings.bins <= min(MAX_BINS, settings.edge_rows):
            raise ValueError(
                f"There must be between 2 and {MAX_BINS} bins, and as many rows to find their edges"
            )
        examples_df = stack_fit_examples(train_sets, validation_sets, balanced)
        self._settings = settings
        self._trains = train_sets
        self._starts = base_margins
        self._edges = _compute_bin_edges(examples_df, train_sets, settings)
        row_counts = [
            train.count + (validation_sets[fit].count if validation_sets else 0)
            for fit, train in enumerate(train_sets)
        ]
        blocks = _build_binned_blocks(examples_df, self._edges, row_counts)
        self._partitions = blocks.getNumPartitions()
        self._parts_per_fit = math.ceil(self._partitions / len(train_sets))
        self._resident = StatefulBlockCache(examples_df.sparkSession, blocks)
        self._added: dict[int, Tree] = {}
        self._scales = {
            fit: UniformBins(base_margins[fit], base_margins[fit], AUC_BINS)
            for fit in range(len(validation_sets))
        }
        self.aucs: list[list[tuple[float, float]]] = [[] for _ in train_sets]

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._resident.__exit__(*exc_info)

    def width(self, fit: int) -> int:
        """Return the number of features in a fit."""
        return len(self._edges[fit])

    def draw(
        self,
        key: TreeKey,
        logistic: bool,
        row_share: float | None,
        feature_share: float = 1.0,
        per_node: int = 0,
    ) -> TreeSampler:
        """Create a tree's seeded row and feature sampler. By default, each node considers all of the tree's features."""
        (fit, tree_idx), train = key, self._trains[key[0]]
        salt, rng = self._settings.luck_of(tree_idx)
        features = np.sort(
            rng.permutation(self.width(fit))[
                : math.ceil(feature_share * self.width(fit))
            ]
        )
        quantization_step = math.ulp(4.0 * max(train.count, abs(train.label_total)))
        bins = self._settings.bins
        used_bins = _last_bin_indices(self._edges[fit]) + 1
        return TreeSampler(
            salt,
            logistic,
            row_share,
            features,
            per_node or len(features),
            bins,
            quantization_step,
            used_bins,
        )

    def grow(
        self, rule: SplitRule, samplers: Mapping[TreeKey, TreeSampler]
    ) -> dict[TreeKey, Tree]:
        """Fit one tree per sampler to the residuals of the trees added so far."""
        if not 1 <= rule.depth <= MAX_DEPTH or rule.min_rows < 1 or min(rule) < 0:
            raise ValueError(
                f"A tree needs a depth from 1 to {MAX_DEPTH}, a row per leaf, and no negative setting"
            )
        builders = {
            key: self._sapling(key[0], rule, sampler)
            for key, sampler in samplers.items()
        }
        while fronts := _take_next_frontiers(builders, self._parts_per_fit):
            histograms = self._pass(builders, fronts)
            for key, frontier in fronts.items():
                builders[key].split(frontier, samplers[key].padded(histograms[key]))
        subtrees = self._subtrees(builders)
        return {
            key: builder.tree(subtrees[key], self._edges[key[0]])
            for key, builder in builders.items()
        }

    def add(self, trees: Mapping[int, Tree]) -> None:
        """Queue one newly grown tree for each given fit. The next pass adds it to the margins and evaluates it."""
        self._added = dict(trees)

    def measure_last(self) -> None:
        """Record `aucs` for any pending trees. Call this once no more trees will be grown."""
        if self._added and self._scales:
            self._pass({}, {})

    def _sapling(self, fit: int, rule: SplitRule, sampler: TreeSampler) -> TreeBuilder:
        """Create a tree builder.

        On large datasets, a tree grows level by level if its widest level fits in one frontier, so small nodes need
        no extra pass.
        """
        builder = TreeBuilder(rule, sampler, self._small_rows(fit, rule, sampler))
        fits_one_frontier = (
            sampler.shares_features
            and 2 ** (rule.depth - 2) * builder.sums_per_node <= MAX_FRONT_SUMS
        )
        return replace(
            builder,
            in_step=fits_one_frontier
            and self._trains[fit].count > self._settings.task_rows,
        )

    def _small_rows(self, fit: int, rule: SplitRule, sampler: TreeSampler) -> int:
        """Return the maximum row count for a subtree built within a single task.

        Return 0 if the fit exceeds `task_rows` and all of a tree's histograms take fewer bytes than its rows.
        """
        num_rows = self._trains[fit].count
        num_nodes = 2 ** (rule.depth - sampler.shares_features)
        histogram_bytes = (
            num_nodes
            * TreeBuilder(rule, sampler).sums_per_node
            * SUM_BYTES
            * self._parts_per_fit
        )
        prefer_histograms = (
            num_rows > self._settings.task_rows
            and histogram_bytes < num_rows * (self.width(fit) + ROW_BYTES)
        )
        return 0 if prefer_histograms else self._settings.task_rows

    def _pass(
        self,
        builders: Mapping[TreeKey, TreeBuilder],
        fronts: Mapping[TreeKey, Frontier],
    ) -> SumsByKey:
        base_margins, active_keys, pending_trees, self._added = (
            self._starts,
            set(builders),
            self._added,
            {},
        )
        requests = {
            key: (builders[key].outline(), frontier.counted)
            for key, frontier in fronts.items()
        }
        updates = {
            fit: (tree.routes(binned=True), tree.value)
            for fit, tree in pending_trees.items()
        }
        auc_bins = {
            fit: bins._replace(
                low=bins.low + pending_trees[fit].value.min(),
                high=bins.high + pending_trees[fit].value.max(),
            )
            for fit, bins in self._scales.items()
            if fit in pending_trees
        }

        def aggregate_block(
            block: BinnedBlock, state: Progress | None
        ) -> tuple[Progress, SumsByKey]:
            margins, node_ids = state or (
                np.full(len(block.ids), base_margins[block.fit]),
                {},
            )
            node_ids, sums = {
                key: nodes for key, nodes in node_ids.items() if key in active_keys
            }, {}
            if block.fit in updates:
                routes, values = updates[block.fit]
                margins = margins + values[routes.leaves(block.bins)]
            if block.fit in auc_bins:
                sums[block.fit] = auc_bins[block.fit].tally(
                    margins, encode_label_groups(block.labels, block.weights), 4
                )
            for key, (builder, target_nodes) in requests.items():
                if key[0] == block.fit:
                    node_ids[key] = builder.routes.leaves(block.bins, node_ids.get(key))
                    sample = builder.sample(block, margins, node_ids[key], target_nodes)
                    histograms = builder.histograms(
                        block, sample, node_ids[key][sample.rows], target_nodes
                    )
                    sums[key] = builder.draw.trimmed(histograms)
            return (margins, node_ids), sums

        # With one tree per fit, recomputing a row's node is cheaper than caching it after every level.
        is_below_roots = bool(fronts) and all(
            len(builders[key].nodes) > 1 for key in fronts
        )
        if is_below_roots and len({fit for fit, _ in active_keys}) == len(active_keys):
            sums = sum_by_key(
                self._resident.pairs.map(lambda pair: aggregate_block(*pair)[1])
            )
        else:
            sums = self._resident.step(aggregate_block)
        for fit, bins in auc_bins.items():
            self.aucs[fit].append(
                tuple(auc_from_histogram(sums[fit].reshape(2, 2, -1)).tolist())
            )
            self._scales[fit] = bins.occupied(sums[fit])
        return sums

    def _bundles(self, builders: Mapping[TreeKey, TreeBuilder]) -> list[NodeBatch]:
        """Distribute the small leaves across enough tasks to keep all cores busy and bound each task's row count.

        A row is sent to a task only once, even if several trees need it, so a task never exceeds its fit's row count.
        """
        leaf_sizes = {
            key: builder.nodes["sums"][builder.small, 2]
            for key, builder in builders.items()
        }
        num_cores = self._trains[0].rows.sparkSession.sparkContext.defaultParallelism
        rows_per_core = sum(map(np.sum, leaf_sizes.values())) / num_cores
        max_task_rows = self._settings.task_rows
        batches = defaultdict(lambda: defaultdict(list))
        assigned_rows = defaultdict(int)
        for (fit, tree_idx), builder in builders.items():
            rows_per_task = (
                rows_per_core
                if self._trains[fit].count <= max_task_rows
                else min(rows_per_core, max_task_rows)
            )
            for leaf, num_rows in zip(
                builder.small, leaf_sizes[fit, tree_idx], strict=True
            ):
                batches[fit, assigned_rows[fit] // rows_per_task][fit, tree_idx].append(
                    leaf
                )
                assigned_rows[fit] += num_rows
        return list(map(dict, batches.values()))

    def _waves(self, builders: Mapping[TreeKey, TreeBuilder]) -> list[list[NodeBatch]]:
        """Group node batches into sequential shuffle rounds, since a single shuffle could copy each row once per tree."""
        shuffle_rounds = defaultdict(list)
        shuffled_rows = defaultdict(int)
        for batch in self._bundles(builders):
            fit, _ = next(iter(batch))
            shuffle_rounds[
                shuffled_rows[fit]
                * len(self._trains)
                // (MAX_SENT_ROWS * self._partitions)
            ].append(batch)
            num_rows = sum(
                builders[key].nodes["sums"][leaves, 2].sum()
                for key, leaves in batch.items()
            )
            shuffled_rows[fit] += min(num_rows, self._trains[fit].count)
        return list(shuffle_rounds.values())

    def _subtrees(
        self, builders: Mapping[TreeKey, TreeBuilder]
    ) -> dict[TreeKey, list[np.ndarray]]:
        subtrees = defaultdict(list)
        for batches in self._waves(builders):
            for key, nodes in self._finish(
                batches, {key: builders[key].outline() for key in set().union(*batches)}
            ):
                subtrees[key].append(nodes)
        return subtrees

    def _finish(
        self, batches: list[NodeBatch], builders: Mapping[TreeKey, TreeBuilder]
    ) -> list[tuple[TreeKey, np.ndarray]]:
        """Shuffle the rows of small leaves to the tasks that build their subtrees, then clean up the shuffle files."""
        task_by_node = {
            key: np.full(len(builder.nodes), -1) for key, builder in builders.items()
        }
        for task_id, batch in enumerate(batches):
            for key, leaves in batch.items():
                task_by_node[key][leaves] = task_id

        def route_rows(
            block: BinnedBlock, state: Progress
        ) -> Iterator[tuple[int, bytes]]:
            (margins, node_ids), indices_by_task = state, defaultdict(list)
            for key, builder in builders.items():
                if key[0] == block.fit:
                    task_ids = task_by_node[key][
                        builder.routes.leaves(block.bins, node_ids[key])
                    ]
                    row_indices = np.flatnonzero(
                        (task_ids >= 0) & (builder.draw.weights(block) > 0)
                    )
                    for task_id, positions in groups(task_ids[row_indices]).items():
                        indices_by_task[task_id].append(row_indices[positions])
            for task_id, index_arrays in indices_by_task.items():
                row_indices = np.flatnonzero(np.bincount(np.concatenate(index_arrays)))
                yield task_id, serialize_arrays(
                    *(
                        values.take(row_indices, axis=-1)
                        for values in (margins, *block[1:])
                    )
                )

        def build_subtrees(
            task_id: int, payloads: Iterable[tuple[int, bytes]]
        ) -> Iterator[tuple[TreeKey, np.ndarray]]:
            margins, *columns = map(
                np.hstack,
                zip(*(unpack(payload) for _, payload in payloads), strict=True),
            )
            for key, leaves in batches[task_id].items():
                yield key, builders[key].outline().finish(
                    leaves, BinnedBlock(key[0], *columns), margins
                )

        shuffled_rdd = self._resident.pairs.flatMap(
            lambda pair: route_rows(*pair)
        ).partitionBy(len(batches), int)
        try:
            return shuffled_rdd.mapPartitionsWithIndex(build_subtrees).collect()
        finally:
            shuffled_rdd.cleanShuffleDependencies()
