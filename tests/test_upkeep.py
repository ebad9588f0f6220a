"""Test backtest metrics against hand-computed values, and recalibration after portfolio drift, on synthetic loans."""

import numpy as np
import pytest

from riskloom.jobs import upkeep
from riskloom.operators.backtest import backtest
from riskloom.sources.tables import read_table, write_table
from tests.support import NAN, to_pandas, rows

SCORED_LOANS_SCHEMA = "is_default int, pd double, loan_amnt double"


def test_backtest_compares_observed_and_expected_defaults_per_grade(table):
    loans = [
        *[(1, 0.05, 100.0)] * 10,
        *[(0, 0.05, NAN)] * 30,
        *[(0, 0.6, 10.0)] * 20,
        (1, 0.5, None),
        (0, 0.5, 4.0),
    ]
    invalid_loans = [(2, 0.1, 1.0), (None, 0.1, 1.0), (1, None, 1.0), (1, NAN, 1.0)]
    report = to_pandas(
        backtest(table(SCORED_LOANS_SCHEMA, *loans, *invalid_loans))
    ).set_index("grade")
    assert report.verdict.to_dict() == {
        "A": "understated",
        "F": "consistent",
        "G": "overstated",
        "ALL": "consistent",
    }
    assert report.loan_count.to_dict() == {"A": 40, "F": 2, "G": 20, "ALL": 62}
    assert report.z_score["A"] == pytest.approx((10 - 2) / np.sqrt(40 * 0.05 * 0.95))
    assert report.expected_default_amount["ALL"] == pytest.approx(50 + 120 + 2)
    assert report.actual_default_amount["ALL"] == 1_000


def test_backtest_handles_zero_variance_and_empty_input(table):
    report = backtest(table(SCORED_LOANS_SCHEMA, (1, 0.0, 1.0), (1, 1.0, 1.0))).select(
        "grade", "z_score", "verdict"
    )
    assert rows(report, "grade") == [
        ("A", None, "understated"),
        ("ALL", None, "understated"),
        ("G", None, "consistent"),
    ]
    assert backtest(table(SCORED_LOANS_SCHEMA)).isEmpty()


@pytest.fixture(scope="module")
def drifted(spark, table, tmp_path_factory):
    """Return the output directory and out-of-time report for a portfolio with concept drift.

    The feature distribution is unchanged, but the default rate is much higher in 2018.
    """
    output_dir = tmp_path_factory.mktemp("upkeep")
    rng = np.random.default_rng(5)
    years = np.repeat([2015, 2018], 3_000)
    dti = rng.uniform(0, 40, len(years))
    labels = rng.logistic(size=len(years)) < dti / 10 - 4 + 1.2 * (years == 2018)
    loans = [
        (n, int(labels[n]), dti[n], 1_000.0 + n % 7, f"Mar-{year}")
        for n, year in enumerate(years)
    ]
    schema = "id long, is_default int, dti double, loan_amnt double, issue_d string"
    write_table(table(schema, *loans, *loans[-50:]), f"{output_dir}/book.parquet")
    report = upkeep.validate_out_of_time(
        spark, f"{output_dir}/book.parquet", str(output_dir), recent_share=0.5
    )
    return output_dir, to_pandas(report.where("grade = 'ALL'")).set_index("calibration")


def test_only_refitted_calibration_passes_backtest_after_drift(drifted):
    _, report = drifted
    assert report.verdict.to_dict() == {
        "none": "overstated",
        "saved": "understated",
        "refitted": "consistent",
    }
    assert report.loan_count.nunique() == 1 and 900 <= report.loan_count["none"] <= 902
    assert report.brier_score["refitted"] < report.brier_score["saved"]


def test_recalibration_rejects_single_class_input_and_model_overwrite(
    spark, drifted, tmp_path
):
    output_dir, _ = drifted
    model_dir = f"{output_dir}/trained"
    recent_path = f"{output_dir}/loans/recent.parquet"
    with pytest.raises(ValueError, match="overwrite the model"):
        upkeep.recalibrate_model(spark, recent_path, model_dir, model_dir)
    write_table(
        read_table(spark, recent_path).where("is_default = 0"),
        f"{tmp_path}/repaid.parquet",
    )
    with pytest.raises(ValueError, match="both repaid and defaulted"):
        upkeep.recalibrate_model(
            spark, f"{tmp_path}/repaid.parquet", model_dir, f"{tmp_path}/model"
        )
