"""Tests for scalar SQL expression helpers on valid and malformed input."""

import datetime
import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.functions import draws, numeric, parsing
from riskloom.functions.literals import double, quoted, text
from tests.support import INF, NAN, to_pandas, collect_column


@pytest.fixture
def check(table):
    def assert_cases(build_expr, data_type, cases):
        df = table(f"id int, x {data_type}", *enumerate(cases))
        assert collect_column(
            df.selectExpr("id", f"{build_expr('x')} AS y"), "y"
        ) == list(cases.values())

    return assert_cases


def test_percent_accepts_only_plain_decimals(check):
    valid_cases = {"45.2%": 45.2, " 55.7% ": 55.7, "69": 69.0, "-3%": -3.0, "1%2": 12.0}
    invalid_inputs = [
        "",
        "n/a",
        "1e3",
        ".5",
        "5.",
        "+5",
        "NaN",
        "5\n",
        "\t5",
        "٣",
        None,
    ]
    check(parsing.percent, "string", valid_cases | dict.fromkeys(invalid_inputs))


def test_loan_date_parses_two_formats_and_rejects_invalid_dates(check):
    march = datetime.date(2015, 3, 1)
    valid_cases = {
        "Mar-2015": march,
        "mAR-2015": march,
        "2016-02-29": datetime.date(2016, 2, 29),
    }
    invalid_inputs = [
        "2015-02-29",
        "0000-00-00",
        "2015-3-17",
        "March-2015",
        "Mrz-2015",
        " Mar-2015",
        "2015",
        "",
        None,
    ]
    check(parsing.loan_date, "string", valid_cases | dict.fromkeys(invalid_inputs))


def test_employment_labels_match_exactly(check):
    valid_cases = {
        "< 1 year": 0.0,
        "1 year": 1.0,
        "9 years": 9.0,
        "10+ years": 10.0,
        "7.5": 7.5,
    }
    invalid_inputs = [
        "10+ Years",
        "1 years",
        "11 years",
        "1 year,2 years",
        "n/a",
        "",
        None,
    ]
    check(
        parsing.employment_years, "string", valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_first_digits(check):
    check(
        parsing.first_digits,
        "string",
        {" 36 months": 36.0, "60": 60.0, "a1b22": 1.0, "n/a": None, None: None},
    )


def test_finite_and_clip_preserve_nulls(check):
    check(
        numeric.finite,
        "double",
        {1.5: 1.5, NAN: None, INF: None, -INF: None, None: None},
    )
    check(
        lambda x: numeric.clip(x, 0, 1),
        "double",
        {-INF: 0.0, 0.25: 0.25, 7.0: 1.0, None: None},
    )


def test_buckets_are_right_closed(check):
    cases = {
        -1.0: None,
        0.0: 0,
        600.0: 0,
        601.0: 1,
        850.0: 4,
        851.0: None,
        NAN: None,
        None: None,
    }
    check(lambda x: numeric.bucketize(x, [0, 600, 660, 720, 780, 850]), "double", cases)
    check(lambda x: numeric.bucketize(x, [0, 5, 5, 9]), "double", {5.0: 0, 6.0: 2})


@settings(max_examples=10, deadline=None, database=None)
@given(
    words=st.lists(st.text(), min_size=5),
    numbers=st.lists(st.floats(allow_nan=False), min_size=5),
)
def test_literals_round_trip_through_sql_parser(spark, words, numbers):
    words = [*words, "it's", "back\\slash", "${spark.app.name}", None]
    assert (
        list(
            spark.range(1).selectExpr(*map(text, words), *map(double, numbers)).first()
        )
        == words + numbers
    )


def test_quoted_escapes_special_characters_in_column_names(spark):
    assert (
        spark.range(1)
        .toDF("odd `name`.x")
        .selectExpr(quoted("odd `name`.x"))
        .first()[0]
        == 0
    )


def test_random_draws_match_expected_distributions_and_are_uncorrelated(spark):
    expressions = [
        draws.uniform("id", "a"),
        draws.uniform("id", "b"),
        draws.uniform("id", "a", seed=1),
    ]
    samples = to_pandas(
        spark.range(20_000).selectExpr(
            "id", *expressions, draws.normal("id", "a"), draws.pick("5", "id", "c")
        )
    )
    samples.columns = ["id", "uniform", "other_salt", "other_seed", "normal", "pick"]
    assert samples.uniform.between(0, 1, inclusive="neither").all()
    assert samples.uniform.mean() == pytest.approx(0.5, abs=0.01)
    assert (samples.normal.mean(), samples.normal.std()) == pytest.approx(
        (0, 1), abs=0.03
    )
    assert samples.pick.value_counts(normalize=True).to_dict() == pytest.approx(
        dict.fromkeys(range(1, 6), 0.2), abs=0.015
    )
    assert np.abs(samples.corr().to_numpy() - np.eye(6)).max() < 0.03


def test_auditable_uniform_matches_md5_reference(check):
    expected = (int(hashlib.md5(b"17:delinq").hexdigest()[:8], 16) + 0.5) / 2**32
    check(lambda x: draws.auditable_uniform(x, "delinq"), "bigint", {17: expected})
