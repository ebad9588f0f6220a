"""Test scorecards, loss labels, expected loss and stress scenarios."""

import math

import numpy as np
import pandas as pd
import pytest
from riskloom.models.scorecards import (
    MODEL_SCHEMA,
    TERM_SCHEMA,
    Scorecard,
    Scorecards,
    Term,
)
from riskloom.operators.loss_labels import (
    label_summary,
    with_derived_ead,
    with_derived_lgd,
)
from riskloom.plans import portfolio as queries
from riskloom.sources.tables import read_table
from tests.support import (
    INF,
    NAN,
    to_pandas,
    collect_column,
    read_deduplicated,
    read_pandas,
    rows,
)


def make_exposure_model(*terms):
    return Scorecards((Scorecard("only", "ead", 1.0, 0.0, terms),))


def test_ranges_are_right_closed_and_overlapping_terms_are_summed(table):
    scorer = make_exposure_model(
        Term("dti", "range", 1.0, upper=10.0),
        Term("dti", "range", 100.0, slope=2.0, lower=5.0, upper=20.0),
        Term("dti", "missing", 7.0, slope=9.0),
        Term("dti", "category", 1e4, category="5.0"),
        Term("int_rate", "range", 1e4),
    )
    loans = table(
        "id int, dti double", *enumerate([5.0, 10.0, 20.0, 20.5, None, NAN, INF])
    )
    assert collect_column(scorer.score(loans, ["ead"]), "ead") == [
        1,
        121,
        140,
        0,
        7,
        7,
        7,
    ]


def test_categories_match_exactly_and_derived_inputs_can_be_missing(table):
    scorer = make_exposure_model(
        Term("home_ownership", "category", 1.0, category="O'WN"),
        Term("home_ownership", "missing", 2.0),
        Term("loan_to_income", "missing", 10.0),
        Term("revol_util", "missing", 100.0),
    )
    loans = table(
        "id int, home_ownership string, loan_amnt double, annual_inc double",
        (1, "O'WN", 1.0, 0.0),
        (2, "o'wn", 1.0, -1.0),
        (3, None, None, 5.0),
    )
    assert collect_column(scorer.score(loans, ["ead"]), "ead") == [101, 110, 112]


def test_models_without_terms_are_skipped_and_ensemble_scores_are_clipped(table):
    models = table(
        MODEL_SCHEMA,
        ("a", "pd", 1.0, 0.0),
        ("b", "pd", 3.0, math.log(3)),
        ("lost", "pd", 9.0, 5.0),
        ("c", "ead", 1.0, 1e6),
        ("d", "lgd", 0.0, 0.5),
    )
    terms = table(
        TERM_SCHEMA,
        *(
            (i, name, "dti", "range", None, None, None, 0.0, 0.0)
            for i, name in enumerate("abcd")
        ),
    )
    scorer = Scorecards.from_tables(models, terms)
    assert scorer.skipped == ("lost",)
    assert rows(scorer.score(table("dti double", (1.0,)))) == [
        (1.0, pytest.approx(0.6875), None, 35_000.0)
    ]


def load_parsed_loans(data_dir):
    loans = read_deduplicated(data_dir, "loans").replace([INF, -INF], NAN)
    return loans.assign(
        revol_util=pd.to_numeric(loans.revol_util.str.replace("%", ""), errors="coerce")
    )


def test_missing_columns_are_ignored_and_undefined_inputs_yield_null_labels(table):
    loans = table("id int, is_default int, loan_amnt double", (1, 1, 0.0), (2, 0, 9.0))
    assert collect_column(with_derived_lgd(loans.drop("loan_amnt")), "lgd_base") == [
        0.45,
        None,
    ]
    assert collect_column(with_derived_lgd(loans), "lgd") == [None, None]
    assert collect_column(with_derived_ead(loans), "utilization_base") == [0.85, None]


def test_label_summary_includes_label_with_no_values(table):
    assert rows(label_summary(table("lgd double"), ["lgd"])) == [
        ("lgd", 0, None, None, None, None, None)
    ]


def compute_reference_score(loans, terms, intercept):
    """Compute raw scorecard scores in pandas by adding each term to the intercept."""
    total = pd.Series(intercept, loans.index)
    for term in terms.fillna({"lower_bound": -INF, "upper_bound": INF}).itertuples():
        x = loans[term.feature]
        if term.kind == "range":
            total += (term.base + term.slope * x).where(
                x.between(term.lower_bound, term.upper_bound, "right"), 0
            )
        else:
            total += term.base * (
                x.isna() if term.kind == "missing" else x == term.category
            )
    return total


def test_saved_loss_models_are_evaluated_on_finite_labels(spark, dirty_data):
    report = to_pandas(queries.loss_model_accuracy(spark, dirty_data)).set_index(
        ["predicts", "model"]
    )
    losses = read_deduplicated(dirty_data, "loan_losses")
    loans = (
        load_parsed_loans(dirty_data).query("is_default == 1").join(losses, how="inner")
    )
    loans["loan_to_income"] = loans.loan_amnt / (loans.annual_inc + 1).replace(0, NAN)
    models = read_pandas(dirty_data, "saved_models").set_index("model")
    terms = read_pandas(dirty_data, "model_terms")
    for target, model_cap, ensemble_cap in (("lgd", 1, 1), ("ead", INF, 35_000)):
        labelled, target_models = (
            loans.dropna(subset=target),
            models[models.predicts == target],
        )
        raw_scores = pd.DataFrame(
            {
                name: compute_reference_score(
                    labelled, terms[terms.model == name], target_models.intercept[name]
                )
                for name in target_models.index
            }
        )
        predictions = raw_scores.clip(0, model_cap).assign(
            ensemble=(
                raw_scores @ target_models.weight / target_models.weight.sum()
            ).clip(0, ensemble_cap)
        )
        errors = predictions.sub(labelled[target], axis=0)
        actual = report.loc[target]
        r2 = 1 - errors.pow(2).mean() / labelled[target].var(ddof=0)
        assert set(actual.loan_count) == {len(labelled)}
        assert actual.mae.to_dict() == pytest.approx(errors.abs().mean().to_dict())
        assert actual.r2.to_dict() == pytest.approx(r2.to_dict())
        assert actual.index[actual.is_best].tolist() == [r2.idxmax()]
