"""Tests for data cleaning and feature engineering against hand-computed values."""

import numpy as np
import pytest

from riskloom.jobs import preprocessing
from riskloom.operators.categories import Vocabulary
from riskloom.operators.cleaning import (
    Cleaner,
    CleaningSettings,
    NotFittedError,
    cap_outliers,
    fit_bounds,
    repair_nonfinite,
)
from riskloom.operators.features import ALL_GROUPS, FeatureEngineer
from riskloom.plans.features import engineer_features
from riskloom.sources.files import read_json
from riskloom.sources.tables import read_table, write_table
from tests.support import INF, NAN, collect_column, read_pandas, rows


@pytest.fixture(scope="module")
def history(table):
    return table(
        "id int, is_default int, x double, half double, sparse double, constant double, job string, note string",
        (1, 0, 1.0, 1.0, 1.0, 0.1, "b", None),
        (2, 0, 2.0, 2.0, 1.0, 0.1, "a", None),
        (3, 1, 3.0, 3.0, INF, 0.1, "c", None),
        (4, 1, 4.0, NAN, None, 0.1, "c", None),
        (5, 0, 100.0, None, None, 0.1, "b", "x"),
        (6, 0, None, INF, NAN, None, None, ""),
    )


@pytest.fixture(scope="module")
def cleaner(history):
    return Cleaner().fit(history)


def test_drops_only_columns_more_than_half_missing(cleaner):
    assert cleaner.state.features == ["x", "half", "constant", "job"]
    assert cleaner.state.dropped == ["sparse", "note"]


def test_numeric_columns_are_imputed_capped_then_scaled_with_uncapped_statistics(
    cleaner, table
):
    new_df = table(
        "id int, x double, constant double",
        (1, 1e6, 5.0),
        (2, -INF, None),
        (3, -50.0, 0.1),
    )
    imputed = np.array([1, 2, 3, 4, 100, 3])
    cleaned_df = cleaner.transform(new_df)
    assert collect_column(cleaned_df, "x") == pytest.approx(
        (np.array([10, 3, -4]) - imputed.mean()) / imputed.std()
    )
    assert (
        collect_column(cleaned_df, "constant")
        == collect_column(cleaned_df, "half")
        == [0.0] * 3
    )


def test_imputes_categories_with_smallest_mode_and_encodes_unseen_as_zero(
    cleaner, table
):
    new_df = table(
        "id int, job string", (1, "c"), (2, "z"), (3, None), (4, "C"), (5, "")
    )
    assert collect_column(cleaner.transform(new_df), "job") == [2, 0, 1, 0, 0]


def test_feature_vector_matches_transformed_columns(cleaner, history):
    features_df = cleaner.transform(history).select("id", *cleaner.state.vector_order)
    assert collect_column(cleaner.vectorize(history), "vector") == [
        list(row[1:]) for row in rows(features_df, "id")
    ]


def test_cleaning_steps_can_be_disabled(history):
    settings = CleaningSettings(
        leakage=["job", "absent"], uncapped=["x"], standardize=False
    )
    cleaned_df = Cleaner(settings).fit(history).transform(history)
    assert "job" not in cleaned_df.columns
    assert collect_column(cleaned_df, "x") == [1, 2, 3, 4, 100, 3]


def test_unfitted_cleaner_raises_on_transform_and_save(history, tmp_path):
    with pytest.raises(NotFittedError):
        Cleaner().transform(history)
    with pytest.raises(NotFittedError):
        Cleaner().save(str(tmp_path))


def test_saved_cleaner_round_trips_and_reports_missing_columns_and_unseen_values(
    spark, cleaner, table, tmp_path
):
    new_df = table(
        "id int, job string, x double, extra int",
        (1, "z", 2.0, 0),
        (2, "z", None, 0),
        (3, "a", 9.0, 0),
    )
    write_table(new_df, f"{tmp_path}/later.parquet")
    cleaner.save(f"{tmp_path}/state")
    cleaned_df = preprocessing.apply_cleaning(
        spark, f"{tmp_path}/later.parquet", f"{tmp_path}/state", f"{tmp_path}/out"
    )
    assert rows(cleaned_df, "id") == rows(cleaner.transform(new_df), "id")
    report = read_json(spark, f"{tmp_path}/out/report.json")
    assert report["absent_columns"] == ["half", "constant"]
    assert report["unseen_values"] == [
        {"feature": "job", "unseen_categories": 1, "unseen_rows": 2}
    ]


@pytest.mark.parametrize("broadcast_bytes", [10**6, 1])
def test_encoding_is_identical_for_broadcast_and_shuffle_joins(table, broadcast_bytes):
    titles = ["Teacher"] * 100 + [f"job {i}" for i in range(200)]
    vocabulary = Vocabulary.fit(
        table("id int, title string", *enumerate(titles)), ["title"]
    )
    new_df = table("id int, title string", *enumerate([*titles, "unseen", None]))
    codes = {title: code for code, title in enumerate(sorted(set(titles)))}
    assert collect_column(
        vocabulary.encode(new_df, ["title"], broadcast_bytes), "title"
    ) == [*map(codes.get, titles), 0, None]


def test_outlier_capping_requires_two_values_and_is_idempotent(table):
    df = table(
        "id int, x double, lone double",
        (1, -1.0, 5.0),
        (2, 1.0, INF),
        (3, 0.0, NAN),
        (4, INF, None),
    )
    bounds = fit_bounds(df, ["x", "lone"], "zscore")
    capped_df = cap_outliers(df, bounds)
    assert rows(capped_df, "id") == [
        (1, -1.0, 5.0),
        (2, 1.0, INF),
        (3, 0.0, None),
        (4, 3.0, None),
    ]
    assert rows(cap_outliers(capped_df, bounds), "id") == rows(capped_df, "id")
    with pytest.raises(ValueError, match="outlier method"):
        fit_bounds(df, ["x"], "mad")


def test_repair_nonfinite_falls_back_to_zero(table):
    df = table(
        "id int, x double, empty double, note string",
        (1, 1.0, NAN, None),
        (2, INF, None, None),
        (3, 2.0, INF, None),
    )
    assert rows(repair_nonfinite(df), "id") == [
        (1, 1.0, 0.0, "0"),
        (2, 1.5, 0.0, "0"),
        (3, 2.0, 0.0, "0"),
    ]


def test_selected_and_conformed_tables_share_feature_schema(
    spark, small_data, tmp_path
):
    paths = (f"{small_data}/loans.parquet", f"{small_data}/new_loans.parquet")
    preprocessing.select_columns(spark, *paths, str(tmp_path), leakage=["int_rate"])
    train_df, new_df = (
        read_table(spark, f"{tmp_path}/{name}.parquet")
        for name in ("selected", "conformed")
    )
    assert train_df.drop("is_default").dtypes == new_df.dtypes
    assert {"int_rate", "hardship_amount"}.isdisjoint(train_df.columns)
    assert new_df.where("total_bc_limit IS NOT NULL").isEmpty()


def test_derives_all_fifty_features_for_every_new_loan(spark, small_data):
    new_loans = read_pandas(small_data, "new_loans")
    features_df = engineer_features(spark, small_data)
    assert features_df.columns[: new_loans.shape[1]] == list(new_loans)
    assert (features_df.count(), len(features_df.columns)) == (
        len(new_loans),
        new_loans.shape[1] + 50,
    )


def test_missing_input_columns_skip_features_or_contribute_zero_to_scores(table):
    row = (
        FeatureEngineer()
        .transform(
            table("pub_rec double, fico_range_low int, dti double", (2.0, 700, 10.0))
        )
        .first()
    )
    assert "loan_to_income" not in row and "total_balance_all" not in row
    assert (
        row.delinquency_score,
        row.overall_risk_score,
        row.fico_x_dti,
        row.fico_bucket,
    ) == (6.0, 1.5, 7000.0, 2)


def test_nulls_propagate_to_dependent_scores_before_zero_fill(table):
    df = table(
        "id int, earliest_cr_line string, home_ownership string, pub_rec double",
        (1, "n/a", "OWN", 1.0),
        (2, "1950-01-01", "OWN", 1.0),
    )
    features_df = FeatureEngineer().transform(df)
    assert collect_column(features_df, "credit_stability_score") == [0.0, 5.0]
    assert collect_column(features_df, "composite_delinquency_risk") == [3.0, 3.0]
    assert collect_column(features_df.where("id = 1"), "overall_risk_score") == [0.0]


def test_risk_grades_at_boundary_values(table):
    months = [None, 12.0, 13.0, 36.0, 37.0]
    utilization = ["80%", "80.1%", "40%", "n/a", "40.1"]
    df = table(
        "id int, mths_since_last_delinq double, revol_util string",
        *zip(range(5), months, utilization, strict=True),
    )
    features_df = FeatureEngineer().transform(df)
    assert collect_column(features_df, "delinq_recency_risk") == [0, 3, 2, 1, 0]
    assert collect_column(features_df, "high_utilization_risk") == [2, 3, 0, 0, 1]


def test_feature_groups_can_be_disabled_and_bucket_edges_are_saved(
    spark, table, tmp_path
):
    train_df = table(
        "annual_inc double, loan_amnt double",
        *((float(x), None) for x in range(0, 101, 10)),
    )
    FeatureEngineer([group for group in ALL_GROUPS if group != "ratios"]).fit(
        train_df
    ).save(spark, str(tmp_path))
    new_df = table(
        "id int, annual_inc double, loan_amnt double",
        *((i, x, 5.0) for i, x in enumerate([-1, 0, 60, 61, 101])),
    )
    features_df = FeatureEngineer.load(spark, str(tmp_path)).transform(new_df)
    assert "loan_to_income" not in features_df.columns
    assert collect_column(features_df, "income_bucket") == [None, 0, 2, 3, None]
    assert set(collect_column(features_df, "loan_amnt_bucket")) == {None}
    with pytest.raises(ValueError, match="feature groups"):
        FeatureEngineer(["polynomials"])


def test_label_loans_keeps_known_outcomes_and_reports_dropped_rows(
    spark, table, tmp_path
):
    statuses = [
        (1, "Fully Paid"),
        (1, "Fully Paid"),
        (2, "Charged Off"),
        (3, "Current"),
        (4, None),
        (5, "fully paid"),
    ]
    paths = [f"{tmp_path}/{name}.parquet" for name in ("loans", "statuses")]
    write_table(
        table(
            "id bigint, is_default int",
            *((loan_id, 1) for loan_id in (1, 2, 2, 3, 4, 5, 6)),
        ),
        paths[0],
    )
    write_table(
        table("id bigint, loan_status string", *statuses, (9, "Default")), paths[1]
    )
    assert rows(preprocessing.label_loans(spark, *paths, f"{tmp_path}/out"), "id") == [
        (1, 0),
        (2, 1),
        (2, 1),
    ]
    assert read_json(spark, f"{tmp_path}/out/report.json") == {
        "dropped_rows": 4,
        "repaid": 1,
        "defaulted": 2,
    }
