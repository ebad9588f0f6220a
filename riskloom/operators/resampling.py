"""Class rebalancing: oversample defaulted loans and remove ambiguous rows near the class boundary.

Implements SMOTE and its categorical variant SMOTE-NC (Chawla et al. 2002), Borderline-SMOTE (Han et
al. 2005), SVM-SMOTE (Nguyen et al. 2011), ADASYN (He et al. 2008), and cleaning by Tomek links or
edited nearest neighbors (Batista et al. 2004). The oversamplers differ only in how they select seed loans.
"""

from __future__ import annotations

import math
import statistics
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.columns import (
    KEY_COLUMN,
    LABEL_COLUMN,
    with_sql_columns,
    to_aliased_columns,
    require_columns,
)
from riskloom.functions.draws import DEFAULT_SEED, pick, uniform
from riskloom.functions.literals import double, quoted
from riskloom.functions.numeric import is_finite
from riskloom.kernels.space import DistanceMetric
from riskloom.operators.logistic import MAX_STEPS, warn_unconverged
from riskloom.operators.neighbors import nearest_neighbors
from riskloom.operators.ordering import with_random_row_numbers
from riskloom.operators.rows import deduplicate_by_key, filter_settled, union_all
from riskloom.operators.splits import exact_fraction
from riskloom.runtime import (
    SMALL_TABLE_ROWS,
    Workspace,
    broadcast_if_small,
    run_concurrently,
    materialize,
)
from riskloom.session import SHUFFLE_CLEANUP_SETTINGS, tuned

MISSING_CATEGORY = "missing"
BORDER_NEIGHBORS = 10
EXTRAPOLATION_STEP = 0.5
EDITING_NEIGHBORS = 3
COPIES_PER_BLOCK = 50_000
MAX_BROADCAST_VALUES = 4 * SMALL_TABLE_ROWS
# Each batch of synthetic loans joins against all defaults to look up neighbors, so keep the batch count low.
MIN_PORTION_ROWS = 2**16
MAX_BATCHES = 3


@dataclass(frozen=True)
class Oversampling:
    """Oversampling settings: the target `ratio` of defaulted to repaid loans, and `neighbors` per seed loan.

    Neighbor search is exact by default, which with many features is quadratic in the number of defaults. A
    `recall` below 1 uses an approximate search that targets that fraction of true neighbors in near-linear time.
    """

    ratio: float = 0.6
    neighbors: int = 5
    seed: int = DEFAULT_SEED
    recall: float = 1.0


def complete_loans(loans: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return deduplicated settled loans whose `features` are all finite."""
    require_columns(loans, [KEY_COLUMN, LABEL_COLUMN, *features], "loan table")
    return deduplicate_by_key(
        filter_settled(loans).filter(
            " AND ".join(is_finite(quoted(name)) for name in features)
        )
    )


def _vector_sql(features: Sequence[str], categories: Sequence[str] = ()) -> str:
    """Return SQL for an array of the features, then one hash per category, truncated to fit exactly in a double."""
    numeric_exprs = [f"double({quoted(name)})" for name in features]
    hash_exprs = [
        f"double(shiftright(xxhash64({quoted(name)}), 11))" for name in categories
    ]
    return f"array({', '.join(numeric_exprs + hash_exprs)})"


@dataclass(frozen=True)
class LoanSpace:
    """Feature vectors of complete, settled loans, with their distance metric and class counts.

    `features` names the vector's elements. If it is empty, synthetic loans also use a `vector` column.
    """

    points: DataFrame
    features: Sequence[str]
    categories: Sequence[str]
    metric: DistanceMetric
    repaid: int
    defaulted: int

    @classmethod
    def of(
        cls,
        loans: DataFrame,
        features: Sequence[str],
        categories: Sequence[str] = (),
        standardize: bool = True,
    ) -> LoanSpace:
        """Build the feature space, scaling each feature by its population standard deviation if `standardize` is set.

        The penalty for a category mismatch is the median of the feature standard deviations among defaults.
        """
        fill_exprs = {
            name: f"coalesce(string({quoted(name)}), '{MISSING_CATEGORY}')"
            for name in categories
        }
        vectors_df = with_sql_columns(
            with_sql_columns(loans, **fill_exprs),
            vector=_vector_sql(features, categories),
        )
        points_df = materialize(
            vectors_df.selectExpr(
                KEY_COLUMN, LABEL_COLUMN, "vector", *map(quoted, categories)
            )
        )

        def build_stddev_sql(enabled: bool, condition: str) -> str:
            stddev_exprs = (
                f"stddev_pop(vector[{index}]) FILTER (WHERE {condition})"
                for index in range(len(features))
            )
            return (
                f"array({', '.join(stddev_exprs)})"
                if enabled
                else f"array_repeat(0D, {len(features)})"
            )

        count_exprs = (f"count_if({LABEL_COLUMN} = 0)", f"count_if({LABEL_COLUMN} = 1)")
        stddev_exprs = (
            build_stddev_sql(standardize, "true"),
            build_stddev_sql(bool(categories), f"{LABEL_COLUMN} = 1"),
        )
        repaid_count, defaulted_count, overall_stddevs, defaulted_stddevs = (
            points_df.selectExpr(*count_exprs, *stddev_exprs).first()
        )
        scales = tuple(stddev or 1.0 for stddev in overall_stddevs)
        scaled_stddevs = [
            (stddev or 0.0) / scale
            for stddev, scale in zip(defaulted_stddevs, scales, strict=True)
        ]
        return cls(
            points_df,
            features,
            categories,
            DistanceMetric(scales, statistics.median(scaled_stddevs) ** 2),
            repaid_count,
            defaulted_count,
        )

    @classmethod
    def of_vectors(cls, vectors_df: DataFrame) -> LoanSpace:
        """Build the feature space from materialized loans whose `vector` is already scaled."""
        agg_exprs = (
            f"count_if({LABEL_COLUMN} = 0)",
            f"count_if({LABEL_COLUMN} = 1)",
            "coalesce(max(size(vector)), 1)",
        )
        repaid_count, defaulted_count, vector_size = vectors_df.selectExpr(
            *agg_exprs
        ).first()
        return cls(
            vectors_df,
            (),
            (),
            DistanceMetric((1.0,) * vector_size),
            repaid_count,
            defaulted_count,
        )

    @property
    def defaults(self) -> DataFrame:
        return self.points.filter(f"{LABEL_COLUMN} = 1")

    def shortfall(self, ratio: float) -> int:
        """Return the synthetic row count needed to reach `ratio`, or 0 without two real defaults to interpolate."""
        return (
            max(math.floor(exact_fraction(ratio) * self.repaid) - self.defaulted, 0)
            if self.defaulted > 1
            else 0
        )

    def default_neighbors(self, k: int, recall: float = 1.0) -> DataFrame:
        """Find each defaulted loan's `k` nearest neighbors among the other defaults."""
        return nearest_neighbors(
            self.defaults, self.metric, k, KEY_COLUMN, recall=recall
        )

    def repaid_neighbors(self, k: int, seed_filter: str = "true") -> DataFrame:
        """Count repaid loans among the `k` nearest neighbors of each default (`seed_id`) matching `seed_filter`."""
        pairs_df = nearest_neighbors(
            self.points,
            self.metric,
            k,
            f"struct({KEY_COLUMN}, {LABEL_COLUMN})",
            f"{LABEL_COLUMN} = 1 AND {seed_filter}",
        )
        counts_df = pairs_df.groupBy("key").agg(
            *to_aliased_columns(
                {"majority_neighbors": f"int(count_if(neighbor.{LABEL_COLUMN} = 0))"}
            )
        )
        return counts_df.selectExpr(
            f"key.{KEY_COLUMN} AS seed_id", "majority_neighbors"
        )


def _draw_seeds(
    seeds_df: DataFrame, seed_count: int, numbers: range, seed: int
) -> DataFrame:
    """Sample one row of `seeds_df` uniformly, with replacement, for each `synthetic_no` in `numbers`."""
    numbered_df = with_random_row_numbers(
        seeds_df, [], "seed order", seed, "seed_id"
    ).drop("group_size")
    synthetic_ids_df = seeds_df.sparkSession.range(
        numbers.start, numbers.stop if seed_count else numbers.start
    )
    samples_df = synthetic_ids_df.selectExpr(
        "id AS synthetic_no", f"{pick(f'{seed_count}L', 'id', 'seed', seed)} AS row_no"
    )
    return samples_df.join(broadcast_if_small(numbered_df, seed_count), "row_no").drop(
        "row_no"
    )


def _default_columns(space: LoanSpace, *columns: str) -> DataFrame:
    """Select `columns` from the defaulted loans, with a sort-merge join hint if they are too large to broadcast.

    Spark estimates a vector's size as a single number and would otherwise broadcast too much data.
    """
    selected_df = space.defaults.selectExpr(*columns)
    return (
        selected_df.hint("merge")
        if space.defaulted * len(space.metric.scales) > MAX_BROADCAST_VALUES
        else selected_df
    )


def _join_neighbor(pairs_df: DataFrame, space: LoanSpace, *columns: str) -> DataFrame:
    """Join the neighbor's `columns`. Duplicate points share one neighbor, so they join on their own id to avoid skew."""
    zero_distance_is_duplicate = not space.categories or space.metric.mismatch > 0
    join_key = (
        "IF(distance = 0, seed_id, neighbor_id)"
        if zero_distance_is_duplicate
        else "neighbor_id"
    )
    return pairs_df.join(
        _default_columns(space, f"{KEY_COLUMN} AS _source", *columns),
        F.expr(f"{join_key} = _source"),
    )


def _neighbor_lists(space: LoanSpace, settings: Oversampling) -> DataFrame:
    """Collect each default's nearest defaults in rank order, with their mode for each categorical column."""
    pairs_df = space.default_neighbors(settings.neighbors, settings.recall)
    pairs_df = pairs_df.withColumnsRenamed(
        {"key": "seed_id", "neighbor": "neighbor_id"}
    )
    if space.categories:
        pairs_df = _join_neighbor(pairs_df, space, *map(quoted, space.categories))
    agg_exprs = {name: f"mode({quoted(name)}, true)" for name in space.categories}
    agg_exprs["nearest"] = (
        "sort_array(collect_list(struct(neighbor_rank, neighbor_id, distance)))"
    )
    return pairs_df.groupBy("seed_id").agg(*to_aliased_columns(agg_exprs))


def _neighborhoods(space: LoanSpace, settings: Oversampling) -> DataFrame:
    """Join `_neighbor_lists` with each defaulted loan's vector."""
    return _neighbor_lists(space, settings).join(
        _default_columns(space, f"{KEY_COLUMN} AS seed_id", "vector"), "seed_id"
    )


def _synthesize(
    samples_df: DataFrame,
    sample_key: str,
    neighborhoods_df: DataFrame,
    seed_count: int,
    space: LoanSpace,
    settings: Oversampling,
    gap_scale: str = "1",
) -> DataFrame:
    """Interpolate from each sampled seed toward a random neighbor by a random fraction, `gap`.

    With many seeds, samples shuffle evenly. With few, the join is skewed, but the lookup data can be broadcast.
    """
    if (
        can_broadcast := seed_count
        * (settings.neighbors + 1)
        * len(space.metric.scales)
        <= MAX_BROADCAST_VALUES
    ):
        sampled_ids_df = F.broadcast(samples_df.select("seed_id").distinct())
        neighborhoods_df = F.broadcast(
            materialize(neighborhoods_df.join(sampled_ids_df, "seed_id", "left_semi"))
        )
    neighbor_sql = f"element_at(nearest, int({pick('size(nearest)', sample_key, 'neighbor', settings.seed)}))"
    pairs_df = with_sql_columns(
        samples_df.join(neighborhoods_df, "seed_id"),
        neighbor_id=f"{neighbor_sql}.neighbor_id",
        distance=f"{neighbor_sql}.distance",
        gap=f"{gap_scale} * {uniform(sample_key, 'gap', settings.seed)}",
    )
    feature_exprs = [
        f"vector[{index}] + gap * (target[{index}] - vector[{index}]) AS {quoted(name)}"
        for index, name in enumerate(space.features)
    ] or [
        "zip_with(vector, target, (start, stop) -> start + gap * (stop - start)) AS vector"
    ]
    if can_broadcast:
        neighbor_ids_df = F.broadcast(
            neighborhoods_df.selectExpr("explode(nearest.neighbor_id) AS neighbor_id")
        )
        targets_df = space.defaults.selectExpr(
            f"{KEY_COLUMN} AS neighbor_id", "vector AS target"
        )
        joined_df = pairs_df.join(
            F.broadcast(targets_df.join(neighbor_ids_df, "neighbor_id", "left_semi")),
            "neighbor_id",
        )
    else:
        joined_df = _join_neighbor(pairs_df, space, "vector AS target")
    return joined_df.selectExpr(
        *samples_df.columns,
        "neighbor_id",
        "gap",
        *feature_exprs,
        *map(quoted, space.categories),
    )


def _draw_uniform_seeds(space: LoanSpace, settings: Oversampling) -> DataFrame:
    seeds_df = space.defaults.selectExpr(f"{KEY_COLUMN} AS seed_id")
    return _draw_seeds(
        seeds_df,
        space.defaulted,
        range(1, space.shortfall(settings.ratio) + 1),
        settings.seed,
    )


def smote(space: LoanSpace, settings: Oversampling = Oversampling()) -> DataFrame:
    """Generate synthetic defaults from seeds sampled uniformly across all real defaults."""
    samples_df = _draw_uniform_seeds(space, settings)
    return _synthesize(
        samples_df,
        "synthetic_no",
        _neighborhoods(space, settings),
        space.defaulted,
        space,
        settings,
    )


def materialize_smote(
    space: LoanSpace,
    settings: Oversampling,
    materialize_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute and store the output of `smote` using `materialize_fn`.

    Large outputs are batched by seed, so only one batch's shuffled vectors are on disk at a time.
    """
    num_batches = min(space.shortfall(settings.ratio) // MIN_PORTION_ROWS, MAX_BATCHES)
    spark = space.points.sparkSession
    if num_batches <= 1:
        return materialize_fn(smote(space, settings))
    with tuned(spark, SHUFFLE_CLEANUP_SETTINGS), Workspace(
        spark, "oversampling"
    ) as workspace:
        neighbor_lists_df = workspace.stage(_neighbor_lists(space, settings))
        samples_df = workspace.stage(_draw_uniform_seeds(space, settings))
        seeds_df = _default_columns(space, f"{KEY_COLUMN} AS seed_id", "vector")
        batches = []
        for batch_no in range(1, num_batches + 1):
            batch_filter = (
                f"{pick(str(num_batches), 'seed_id', 'portion')} = {batch_no}"
            )
            neighborhoods_df = neighbor_lists_df.filter(batch_filter).join(
                seeds_df.filter(batch_filter), "seed_id"
            )
            batches.append(
                _synthesize(
                    samples_df.filter(batch_filter),
                    "synthetic_no",
                    neighborhoods_df,
                    space.defaulted,
                    space,
                    settings,
                )
            )
        return union_all(list(map(materialize_fn, batches)))


def smote_mixed(space: LoanSpace, settings: Oversampling = Oversampling()) -> DataFrame:
    """Run SMOTE-NC: like `smote`, with each categorical column set to its mode among the seed's neighbors."""
    if not space.categories:
        raise ValueError("Oversampling mixed types needs a list of category columns")
    return smote(space, settings)


def _run_borderline_searches(
    space: LoanSpace, settings: Oversampling, k: int, seed_filter: str = "true"
) -> list[DataFrame]:
    """Concurrently run the two independent neighbor searches used by the boundary-aware methods."""
    return run_concurrently(
        space.points.sparkSession,
        lambda: materialize(space.repaid_neighbors(k, seed_filter)),
        lambda: materialize(_neighborhoods(space, settings)),
    )


def borderline_smote(
    space: LoanSpace, settings: Oversampling = Oversampling()
) -> DataFrame:
    """Oversample defaults for which at least half, but not all, of the ten nearest neighbors were repaid."""
    majority_counts_df, neighborhoods_df = _run_borderline_searches(
        space, settings, BORDER_NEIGHBORS
    )
    seeds_df = majority_counts_df.filter(
        f"majority_neighbors BETWEEN {BORDER_NEIGHBORS // 2} AND {BORDER_NEIGHBORS - 1}"
    )
    seed_count = seeds_df.count()
    samples_df = _draw_seeds(
        seeds_df,
        seed_count,
        range(1, space.shortfall(settings.ratio) + 1),
        settings.seed,
    )
    return _synthesize(
        samples_df, "synthetic_no", neighborhoods_df, seed_count, space, settings
    )


def _inside_margin_sql(space: LoanSpace) -> str:
    """Fit a class-balanced linear SVM and return a predicate for defaults on or inside its margin (support vectors)."""
    weighted_df = with_sql_columns(
        space.points,
        weight=f"IF({LABEL_COLUMN} = 1, {double(space.repaid / space.defaulted)}, 1D)",
    )
    svm = LinearSVC(
        labelCol=LABEL_COLUMN,
        weightCol="weight",
        regParam=0.5 / space.repaid,
        maxIter=MAX_STEPS,
        tol=1e-3,
    )
    model = svm.fit(weighted_df.withColumn("features", array_to_vector("vector")))
    if model.summary().totalIterations >= MAX_STEPS:
        warn_unconverged("The support vector machine", MAX_STEPS)
    dot_product_sql = " + ".join(
        f"{double(weight)} * vector[{index}]"
        for index, weight in enumerate(model.coefficients)
    )
    return f"{dot_product_sql} + {double(model.intercept)} <= 1"


def svm_smote(space: LoanSpace, settings: Oversampling = Oversampling()) -> DataFrame:
    """Generate synthetic defaults from support vectors, excluding those whose neighbors were all repaid.

    Half are interpolated from `on_border` seeds. The rest are extrapolated from safe seeds, away from
    the neighbor, and have a negative `gap`. If only one seed type exists, it is used for all samples.
    """
    synthetic_ids = range(1, space.shortfall(settings.ratio) + 1)
    support_filter = _inside_margin_sql(space) if synthetic_ids else "false"
    majority_counts_df, neighborhoods_df = _run_borderline_searches(
        space, settings, BORDER_NEIGHBORS, support_filter
    )
    support_df = majority_counts_df.filter(f"majority_neighbors < {BORDER_NEIGHBORS}")
    support_df = with_sql_columns(
        support_df, on_border=f"majority_neighbors >= {BORDER_NEIGHBORS // 2}"
    )
    border_count, safe_count = support_df.selectExpr(
        "count_if(on_border)", "count_if(NOT on_border)"
    ).first()
    interpolated_count = (
        len(synthetic_ids) // 2
        if border_count and safe_count
        else len(synthetic_ids) * bool(border_count)
    )
    samples_df = _draw_seeds(
        support_df.filter("on_border"),
        border_count,
        synthetic_ids[:interpolated_count],
        settings.seed,
    ).unionByName(
        _draw_seeds(
            support_df.filter("NOT on_border"),
            safe_count,
            synthetic_ids[interpolated_count:],
            settings.seed,
        )
    )
    gap_scale = f"IF(on_border, 1D, {double(-EXTRAPOLATION_STEP)})"
    return _synthesize(
        samples_df,
        "synthetic_no",
        neighborhoods_df,
        border_count + safe_count,
        space,
        settings,
        gap_scale,
    )


def adasyn(space: LoanSpace, settings: Oversampling = Oversampling()) -> DataFrame:
    """Generate synthetic defaults in proportion to each seed's repaid neighbor count, numbered by `copy_no`."""
    majority_counts_df, neighborhoods_df = _run_borderline_searches(
        space, settings, settings.neighbors
    )
    seeds_df = majority_counts_df.filter("majority_neighbors > 0")
    seed_count, majority_total = seeds_df.selectExpr(
        "count(*)", "coalesce(sum(majority_neighbors), 0)"
    ).first()
    quota_sql = f"bigint(rint(try_divide(majority_neighbors * {space.shortfall(settings.ratio)}D, {majority_total}D)))"
    # A single seed can be allocated every sample, so split quotas into blocks and repartition to avoid skew.
    blocks_df = with_sql_columns(
        with_sql_columns(majority_counts_df, quota=quota_sql).filter("quota > 0"),
        start=f"explode(sequence(1L, quota, {COPIES_PER_BLOCK}))",
    )
    copy_no_sql = f"explode(sequence(int(start), int(least(start + {COPIES_PER_BLOCK - 1}, quota)))) AS copy_no"
    samples_df = blocks_df.repartition("seed_id", "start").selectExpr(
        "seed_id", copy_no_sql, "majority_neighbors"
    )
    return _synthesize(
        samples_df, "seed_id, copy_no", neighborhoods_df, seed_count, space, settings
    )


def with_synthetic(loans: DataFrame, synthetic_df: DataFrame) -> DataFrame:
    """Union the unchanged real loans with the synthetic defaults, flagged by `is_synthetic`.

    `row_id` is the loan id for real rows, and `synthetic_no` for synthetic rows if the method assigns one.
    """
    row_id_sql = (
        "synthetic_no" if "synthetic_no" in synthetic_df.columns else "bigint(NULL)"
    )
    flagged_df = with_sql_columns(
        synthetic_df, is_synthetic="true", row_id=row_id_sql, **{LABEL_COLUMN: "1"}
    )
    return union_all(
        [with_sql_columns(loans, is_synthetic="false", row_id=KEY_COLUMN), flagged_df]
    )


def _labelled_neighbors(rows: DataFrame, space: LoanSpace, k: int) -> DataFrame:
    """Find nearest neighbors across real and synthetic rows. Ties prefer real rows, then the lower `row_id`."""
    points_df = with_sql_columns(
        rows, vector=_vector_sql(space.features, space.categories)
    )
    return nearest_neighbors(
        points_df, space.metric, k, f"struct(is_synthetic, row_id, {LABEL_COLUMN})"
    )


def _mark_kept(rows: DataFrame, removed_keys_df: DataFrame) -> DataFrame:
    flags_df = removed_keys_df.selectExpr(
        "key.is_synthetic", "key.row_id", "false AS kept"
    )
    return rows.join(flags_df, ["is_synthetic", "row_id"], "left").fillna(
        True, ["kept"]
    )


def mark_tomek_links(rows: DataFrame, space: LoanSpace) -> DataFrame:
    """Add a `kept` flag, false for both rows of a Tomek link (mutual nearest neighbors with different labels)."""
    cross_class_df = _labelled_neighbors(rows, space, 1).filter(
        f"key.{LABEL_COLUMN} <> neighbor.{LABEL_COLUMN}"
    )
    pairs_df = cross_class_df.selectExpr(
        "least(key, neighbor) AS one", "greatest(key, neighbor) AS other"
    )
    tomek_links_df = pairs_df.groupBy("one", "other").count().filter("count = 2")
    return _mark_kept(
        rows, tomek_links_df.selectExpr("explode(array(one, other)) AS key")
    )


def mark_disputed(
    rows: DataFrame, space: LoanSpace, k: int = EDITING_NEIGHBORS
) -> DataFrame:
    """Add a `kept` flag, true only if all `k` nearest neighbors share the row's label (edited nearest neighbors)."""
    cross_class_df = _labelled_neighbors(rows, space, k).filter(
        f"key.{LABEL_COLUMN} <> neighbor.{LABEL_COLUMN}"
    )
    return _mark_kept(rows, cross_class_df.select("key").distinct())
