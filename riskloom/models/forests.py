"""Random forests (Breiman, 2001) trained on a single cached copy of the binned rows.

For 0/1 labels, the decrease in Gini impurity is twice that in squared error, so both forest types share a split rule.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.columns import with_sql_columns
from riskloom.kernels.arrays import to_list_array, to_matrix
from riskloom.kernels.growth import SplitRule
from riskloom.kernels.trees import out_of_bag_sums
from riskloom.models.growing import TreeGrower, TreeSettings
from riskloom.models.learners import Learner
from riskloom.models.predictors import ForestPredictor
from riskloom.models.preparation import Examples

NODE_INDEX_BYTES = 4

# Number of candidate features per split, as a function of the total feature count.
FEATURE_SUBSET_STRATEGIES = {
    "all": float,
    "onethird": lambda num_features: num_features / 3,
    "sqrt": math.sqrt,
    "log2": math.log2,
}


@dataclass(frozen=True)
class _Forest(TreeSettings, Learner):
    """Base random forest learner. Each tree is trained on a bootstrap sample.

    Every row stores a node index for each tree being grown, so trees are grown in batches sized to fit in
    `index_bytes` per row. Apart from that, each row is cached once, at one byte per feature. A smaller budget takes
    more passes but produces the same forest.
    """

    trees: int
    depth: int = 15
    min_leaf_rows: int = 5
    features_per_split: str = "all"
    index_bytes: int = 200

    def __post_init__(self) -> None:
        if self.trees < 1 or self.index_bytes < NODE_INDEX_BYTES:
            raise ValueError(
                f"A forest needs a tree, and {NODE_INDEX_BYTES} bytes per row to grow it"
            )
        if self.features_per_split not in FEATURE_SUBSET_STRATEGIES:
            raise ValueError(
                f"Choose the features per split from {sorted(FEATURE_SUBSET_STRATEGIES)}"
            )

    @property
    def grove_size(self) -> int:
        """The number of trees grown per batch."""
        return self.index_bytes // NODE_INDEX_BYTES

    def _grow(
        self, train_sets: Sequence[Examples], balanced: bool
    ) -> list[ForestPredictor]:
        fits, trees = range(len(train_sets)), {}
        with TreeGrower(
            self, train_sets, [0.0] * len(train_sets), balanced=balanced
        ) as grower:
            subset_sizes = [
                max(
                    math.ceil(
                        FEATURE_SUBSET_STRATEGIES[self.features_per_split](
                            grower.width(fit)
                        )
                    ),
                    1,
                )
                for fit in fits
            ]
            for tree_batch in batched(range(self.trees), self.grove_size):
                keys = product(fits, tree_batch)
                samplers = {
                    key: grower.draw(
                        key,
                        logistic=False,
                        row_share=None,
                        per_node=subset_sizes[key[0]],
                    )
                    for key in keys
                }
                trees |= grower.grow(
                    SplitRule(self.depth, self.min_leaf_rows), samplers
                )
        return [
            ForestPredictor([trees[fit, tree_idx] for tree_idx in range(self.trees)])
            for fit in fits
        ]

    def out_of_bag(
        self,
        forest: ForestPredictor,
        df: DataFrame,
        tree_counts: Sequence[int],
        holdout_condition: str,
    ) -> DataFrame:
        """Compute out-of-bag predictions from the first n trees of `forest`, for each n in `tree_counts`.

        `forest` must have been trained with these settings. The SQL predicate `holdout_condition` marks rows excluded
        from training, which all trees score. Each row is returned once per `tree_count`, with the number of trees that
        scored it (`voters`) and their mean `prediction`, which is null if there are none. Bootstrap samples are
        recomputed from `example_id`, so nothing is stored or shuffled, and one pass covers all tree counts.
        """
        tree_counts = sorted(set(tree_counts))
        if (
            not tree_counts
            or not 1 <= tree_counts[0] <= tree_counts[-1] <= forest.tree_count
        ):
            raise ValueError(f"Choose sizes between 1 and {forest.tree_count} trees")
        indexed_trees = enumerate(forest.trees[: tree_counts[-1]])
        trees = [
            (tree.routes(binned=False), tree.value, self.luck_of(tree_idx)[0])
            for tree_idx, tree in indexed_trees
        ]

        @F.arrow_udf("array<double>")
        def compute_oob_sums(
            vectors: pa.Array, ids: pa.Array, is_holdout: pa.Array
        ) -> pa.Array:
            keys = ids.to_numpy().view(np.uint64)
            holdout_mask = is_holdout.to_numpy(zero_copy_only=False)
            running_sums = enumerate(
                out_of_bag_sums(trees, to_matrix(vectors), keys, holdout_mask), 1
            )
            return to_list_array(
                np.hstack(
                    [
                        sums
                        for tree_count, sums in running_sums
                        if tree_count in tree_counts
                    ]
                )
            )

        stack_args = ", ".join(
            f"{tree_count}, _sums[{2 * i}], int(_sums[{2 * i + 1}])"
            for i, tree_count in enumerate(tree_counts)
        )
        stack_sql = f"stack({len(tree_counts)}, {stack_args}) AS (tree_count, prediction, voters)"
        sums_df = df.withColumn(
            "_sums", compute_oob_sums("vector", "example_id", F.expr(holdout_condition))
        )
        unpivoted_df = sums_df.selectExpr("* EXCEPT (vector, _sums)", stack_sql)
        return with_sql_columns(
            unpivoted_df, prediction="try_divide(prediction, voters)"
        )


@dataclass(frozen=True)
class ForestClassifier(_Forest):
    """Random forest classifier that averages the leaves' weighted default rates across trees."""

    trees: int = 200
    features_per_split: str = "sqrt"
    balanced: bool = True

    def fit_each(
        self, train_sets: Sequence[Examples], validation_sets: Sequence[Examples] = ()
    ) -> list[ForestPredictor]:
        return self._grow(train_sets, self.balanced)


@dataclass(frozen=True)
class ForestRegressor(_Forest):
    """Random forest regressor that averages the leaves' mean labels across trees."""

    trees: int = 100

    def fit_each(
        self, train_sets: Sequence[Examples], validation_sets: Sequence[Examples] = ()
    ) -> list[ForestPredictor]:
        return self._grow(train_sets, balanced=False)
