"""Tests for oversampling and class-boundary cleaning, checked against brute-force nearest neighbors."""

import numpy as np
import pandas as pd
import pytest

from riskloom.jobs import sampling as jobs
from riskloom.models.preparation import TRAINING_OVERSAMPLING
from riskloom.operators import resampling
from riskloom.operators.audit import SplitCounts, audit_resampling, count_splits
from riskloom.operators.neighbors import MIN_CELL_ROWS
from riskloom.operators.resampling import LoanSpace, Oversampling
from riskloom.plans import sampling as queries
from riskloom.sources.tables import read_table
from tests.support import NAN, to_pandas, brute_force_neighbors, read_deduplicated, rows

FEATURES = list(jobs.SIMILARITY_FEATURES)


class SettledLoans:
    """Repaid or defaulted loans with finite feature values, read from a data directory and ordered by id."""

    def __init__(self, data_dir):
        loans = read_deduplicated(data_dir, "loans")
        self.loans = loans[
            loans.is_default.isin([0, 1]) & np.isfinite(loans[FEATURES]).all(axis=1)
        ]
        self.defaults = self.loans[self.loans.is_default == 1]
        self.scales = self.loans[FEATURES].std(ddof=0).to_numpy()
        self.shortfall = (len(self.loans) - len(self.defaults)) * 3 // 5 - len(
            self.defaults
        )

    def nearest_defaults(self, penalties=0.0):
        indices, _ = brute_force_neighbors(
            self.defaults[FEATURES], 5, self.scales, penalties
        )
        return pd.DataFrame(
            self.defaults.index.to_numpy()[indices], self.defaults.index
        )

    def repaid_neighbors(self, k):
        indices, _ = brute_force_neighbors(self.loans[FEATURES], k, self.scales)
        counts = pd.Series(
            (self.loans.is_default.to_numpy()[indices] == 0).sum(axis=1),
            self.loans.index,
        )
        return counts[self.defaults.index]

    def assert_on_lines(self, synthetic, penalties=0.0):
        seeds, targets = (
            self.defaults.loc[synthetic[key], FEATURES].to_numpy()
            for key in ("seed_id", "neighbor_id")
        )
        np.testing.assert_allclose(
            synthetic[FEATURES],
            seeds + synthetic[["gap"]].to_numpy() * (targets - seeds),
        )
        nearest = self.nearest_defaults(penalties).loc[synthetic.seed_id]
        is_selected = nearest.to_numpy() == synthetic[["neighbor_id"]].to_numpy()
        assert is_selected.any(axis=1).all()
        assert is_selected.mean(axis=0) == pytest.approx([0.2] * 5, abs=0.1)


@pytest.fixture(scope="module")
def book(small_data):
    return SettledLoans(small_data)


def test_smote_samples_seeds_neighbors_and_gaps_uniformly(
    spark, small_data, book, tmp_path
):
    synthetic = to_pandas(
        jobs.oversample(spark, f"{small_data}/loans.parquet", f"{tmp_path}/out.parquet")
    )
    assert sorted(synthetic.synthetic_no) == list(range(1, book.shortfall + 1))
    book.assert_on_lines(synthetic)
    assert synthetic.gap.between(0, 1).all() and synthetic.gap.mean() == pytest.approx(
        0.5, abs=0.06
    )
    seed_fraction = synthetic.seed_id.nunique() / len(book.defaults)
    assert seed_fraction == pytest.approx(
        1 - np.exp(-book.shortfall / len(book.defaults)), abs=0.08
    )

    written = to_pandas(read_table(spark, f"{tmp_path}/out.parquet"))
    real = written[~written.is_synthetic].set_index("row_id").sort_index()
    assert written.is_synthetic.sum() == book.shortfall
    pd.testing.assert_frame_equal(
        real[book.loans.columns], book.loans, check_names=False, check_dtype=False
    )


def test_mixed_type_smote_penalizes_category_mismatches_and_uses_neighbor_mode(
    spark, small_data, book
):
    synthetic = to_pandas(queries.smote_mixed_types(spark, small_data))
    categories = book.defaults[["home_ownership", "purpose", "term"]].fillna("missing")
    mismatch_counts = (categories.to_numpy()[:, None] != categories.to_numpy()).sum(
        axis=2
    )
    penalties = (
        mismatch_counts
        * np.median(book.defaults[FEATURES].std(ddof=0) / book.scales) ** 2
    )
    assert len(synthetic) == book.shortfall
    book.assert_on_lines(synthetic, penalties)
    nearest = book.nearest_defaults(penalties)
    for _, row in synthetic.iterrows():
        assert all(
            row[name] in set(categories.loc[nearest.loc[row.seed_id], name].mode())
            for name in categories
        )


def test_borderline_smote_selects_borderline_seeds_and_excludes_noise(
    spark, small_data, book
):
    synthetic = to_pandas(queries.borderline_smote(spark, small_data))
    assert len(synthetic) == book.shortfall
    assert (
        synthetic.majority_neighbors.tolist()
        == book.repaid_neighbors(10)[synthetic.seed_id].tolist()
    )
    assert set(synthetic.majority_neighbors) == {5, 6, 7, 8, 9}
    book.assert_on_lines(synthetic)


def test_svm_smote_interpolates_borderline_seeds_and_extrapolates_safe_seeds(
    spark, small_data, book
):
    synthetic = to_pandas(queries.svm_smote(spark, small_data))
    assert sorted(synthetic.synthetic_no) == list(range(1, book.shortfall + 1))
    assert (
        synthetic.majority_neighbors.tolist()
        == book.repaid_neighbors(10)[synthetic.seed_id].tolist()
    )
    borderline = synthetic[synthetic.on_border]
    safe = synthetic[~synthetic.on_border]
    assert (
        borderline.majority_neighbors.between(5, 9).all()
        and borderline.gap.between(0, 1).all()
    )
    assert (safe.majority_neighbors < 5).all() and safe.gap.between(-0.5, 0).all()
    book.assert_on_lines(synthetic)


def test_svm_smote_seeds_are_near_margin(table):
    feature_values = np.random.default_rng(7).normal([-1.5] * 500 + [1.5] * 100)
    loans = table(
        "id bigint, is_default int, x double",
        *((i, int(i >= 500), x) for i, x in enumerate(feature_values.tolist())),
    )
    seed_ids = to_pandas(resampling.svm_smote(LoanSpace.of(loans, ["x"]))).seed_id
    assert len(seed_ids) == 200
    assert feature_values[seed_ids].max() < np.median(feature_values[500:])


def test_adasyn_allocates_samples_by_majority_neighbor_count(
    spark, small_data, book, monkeypatch
):
    monkeypatch.setattr(resampling, "COPIES_PER_BLOCK", 1)
    synthetic = to_pandas(queries.adasyn_oversample(spark, small_data))
    majority_counts = book.repaid_neighbors(5)
    quotas = (
        (majority_counts * book.shortfall / majority_counts.sum()).round().astype(int)
    )
    expected = [
        (seed_id, copy_no)
        for seed_id, quota in quotas.items()
        for copy_no in range(1, quota + 1)
    ]
    assert sorted(zip(synthetic.seed_id, synthetic.copy_no, strict=True)) == expected
    book.assert_on_lines(synthetic)


def run_query_with_reference_neighbors(query, spark, data_dir, book, k):
    result = to_pandas(query(spark, data_dir)).sort_values(
        ["is_synthetic", "row_id"], ignore_index=True
    )
    assert result.row_id.tolist() == [*book.loans.index, *range(1, book.shortfall + 1)]
    return (
        result,
        result.is_default.to_numpy(),
        brute_force_neighbors(result[FEATURES], k, book.scales)[0],
    )


def test_smote_tomek_removes_both_rows_of_each_link(spark, small_data, book):
    result, labels, nearest = run_query_with_reference_neighbors(
        queries.smote_tomek, spark, small_data, book, 1
    )
    neighbor_idx = nearest[:, 0]
    in_tomek_link = (neighbor_idx[neighbor_idx] == result.index) & (
        labels[neighbor_idx] != labels
    )
    assert in_tomek_link.any() and result.kept.tolist() == (~in_tomek_link).tolist()


def test_smote_enn_keeps_only_rows_matching_all_neighbor_labels(
    spark, small_data, book
):
    result, labels, nearest = run_query_with_reference_neighbors(
        queries.smote_enn, spark, small_data, book, 3
    )
    assert (
        result.kept.tolist()
        == (labels[nearest] == labels[:, None]).all(axis=1).tolist()
    )


def test_smote_is_independent_of_partitioning_with_many_duplicates(spark):
    loans = spark.range(600).selectExpr(
        "id", "int(id < 120) AS is_default", "IF(id < 60, 0D, sin(id)) AS x"
    )
    first, second = (
        rows(
            resampling.smote(LoanSpace.of(loans.repartition(n), ["x"])), "synthetic_no"
        )
        for n in (1, 5)
    )
    assert first == second and len(first) == 168


def test_adasyn_with_single_seed_avoids_shuffle_on_seed_key(table, monkeypatch):
    values = [*range(100, 2_100), 0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 98.0]
    loans = table(
        "id bigint, is_default int, x double",
        *((i, int(x < 100), float(x)) for i, x in enumerate(values)),
    )
    synthetic = resampling.adasyn(LoanSpace.of(loans, ["x"]))
    result = rows(synthetic, "copy_no")
    assert len(result) == 1_193 and {row[0] for row in result} == {2_006}
    assert (
        "SortMergeJoin" not in synthetic._jdf.queryExecution().executedPlan().toString()
    )
    monkeypatch.setattr(resampling, "MAX_BROADCAST_VALUES", 0)
    assert rows(resampling.adasyn(LoanSpace.of(loans, ["x"])), "copy_no") == result


def test_cleaned_rows_are_written_with_all_columns(spark, small_data, book, tmp_path):
    result = to_pandas(
        jobs.oversample_and_clean(
            spark, f"{small_data}/loans.parquet", f"{tmp_path}/out.parquet"
        )
    )
    written = to_pandas(read_table(spark, f"{tmp_path}/out.parquet"))
    keys = ["is_synthetic", "row_id"]
    assert sorted(written[keys].to_numpy().tolist()) == sorted(
        result.loc[result.kept, keys].to_numpy().tolist()
    )
    assert set(book.loans) < set(written)


@pytest.mark.parametrize(
    "settings",
    [TRAINING_OVERSAMPLING, Oversampling(0.4, recall=1)],
    ids=["default", "exact"],
)
def test_training_neighbors_meet_recall_target_across_multiple_cells(
    table, workspace, settings
):
    rng = np.random.default_rng(11)
    loans = (
        (i, int(i < 3_400), *values)
        for i, values in enumerate(rng.normal(size=(14_000, 8)).tolist())
    )
    schema = "id bigint, is_default int, " + ", ".join(
        f"x{index} double" for index in range(8)
    )
    resampled = jobs.resample_splits(table(schema, *loans), workspace, settings)
    train = to_pandas(resampled.rows.where("split = 'train' AND is_default = 1"))
    real = train[~train.is_synthetic].sort_values("row_id")
    synthetic = train[train.is_synthetic]
    assert len(real) > MIN_CELL_ROWS and len(synthetic) > 500
    nearest = pd.DataFrame(
        real.row_id.to_numpy()[brute_force_neighbors(np.stack(real.vector), 5)[0]],
        real.row_id,
    )
    is_true_neighbor = (
        nearest.loc[synthetic.seed_id].to_numpy()
        == synthetic[["neighbor_id"]].to_numpy()
    ).any(axis=1)
    assert is_true_neighbor.mean() >= settings.recall


@pytest.mark.parametrize("method", ["smote", "borderline", "svm", "adasyn"])
@pytest.mark.parametrize(
    "labels", [[0, 0, 0, 0, 0, 1], [1, 1, 1]], ids=["one default", "no shortfall"]
)
def test_oversampling_returns_no_rows_when_impossible_or_unnecessary(
    table, method, labels
):
    loans = table(
        "id bigint, is_default int, x double",
        *((i, label, float(i)) for i, label in enumerate(labels)),
    )
    assert jobs.OVERSAMPLERS[method](
        LoanSpace.of(loans, ["x"]), Oversampling()
    ).isEmpty()


def test_invalid_arguments_raise_value_error(spark, small_data, tmp_path):
    paths = (f"{small_data}/loans.parquet", f"{tmp_path}/out.parquet")
    with pytest.raises(ValueError, match="category columns"):
        jobs.oversample(spark, *paths, method="mixed")
    with pytest.raises(ValueError, match="Unknown method"):
        jobs.oversample(spark, *paths, method="random")
    with pytest.raises(ValueError, match="is_default"):
        jobs.prepare_training_data(
            spark, f"{small_data}/new_loans.parquet", str(tmp_path)
        )


def test_failed_audit_writes_no_output_and_returns_no_rows(spark, small_data, tmp_path):
    assert jobs.prepare_training_data(
        spark, f"{small_data}/loans.parquet", str(tmp_path), ratio=0.05
    ).isEmpty()
    assert not list(tmp_path.iterdir())


def test_audit_passes_for_valid_resampling(spark, small_data):
    assert [
        check.passed for check in queries.verify_resampling(spark, small_data).collect()
    ] == [True] * 8


def test_audit_reports_each_failed_check(table):
    invalid_df = table(
        "split string, is_default int, vector array<double>",
        ("train", 0, [1.0]),
        ("train", 1, [NAN]),
        ("train", 1, [None]),
        ("test", 1, [1.0]),
    )
    before = {
        "train": SplitCounts(2, 1),
        "validation": SplitCounts(),
        "test": SplitCounts(1, 0),
    }
    after = count_splits(invalid_df)
    assert after["train"] == SplitCounts(1, 2, incomplete=2)
    failed = [
        check.check_name
        for check in audit_resampling(before, after)
        if check.required and not check.passed
    ]
    assert failed == [
        "train grew",
        "train non-defaults are unchanged",
        "test is unchanged",
        "no value is missing",
    ]
