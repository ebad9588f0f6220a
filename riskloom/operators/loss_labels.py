"""LGD and EAD labels for defaulted loans, either observed or derived for portfolios without recovery data."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.columns import (
    KEY_COLUMN,
    LABEL_COLUMN,
    build_numeric_casts,
    with_sql_columns,
    to_aliased_columns,
    require_columns,
)
from riskloom.functions.draws import DEFAULT_SEED, normal
from riskloom.functions.literals import double
from riskloom.functions.numeric import clip_upper, clip, is_finite
from riskloom.operators.quantiles import summarize_columns
from riskloom.operators.rows import deduplicate_by_key
from riskloom.runtime import create_small_dataframe

LOSS_LABELS = ("lgd", "ead", "ead_utilization")
NOISE_STD = 0.05

# Baseline loss given default (LGD) and the additive effect of each borrower attribute {x}.
# {log_max} is ln(1 + the attribute's maximum among defaulted loans).
BASE_LGD = 0.45
LGD_RANGE = (0.05, 0.95)
LGD_EFFECTS = {
    "fico_range_low": "-0.15D * ({x} - 600) / 250",
    "loan_amnt": "0.10D * try_divide(log1p({x}), {log_max})",
    "home_ownership": "IF({x} IN ('OWN', 'MORTGAGE'), -0.10D, 0.05D)",
    "dti": f"0.08D * {clip('{x} / 50', 0, 1)}",
    "annual_inc": "-0.08D * try_divide(log1p({x}), {log_max})",
}

# Baseline fraction of the loan outstanding at default and the additive effect of each attribute {x}.
BASE_UTILIZATION = 0.85
UTILIZATION_RANGE = (0.5, 1.0)
UTILIZATION_EFFECTS = {
    "revol_util": "0.10D * coalesce({x}, 50) / 100",
    "dti": f"0.08D * {clip('{x} / 50', 0, 1)}",
    "fico_range_low": "-0.06D * ({x} - 600) / 250",
    "delinq_2yrs": clip_upper("0.02D * {x}", 0.05),
}

LABEL_STATISTICS = {
    "value_count": "count",
    "mean_value": "mean",
    "median_value": 0.5,
    "min_value": "min",
    "max_value": "max",
    "std_value": "std",
}


def _defaults_only_sql(sql: str) -> str:
    return f"IF({LABEL_COLUMN} = 1, {sql}, NULL)"


def _noise_sql(salt: str, seed: int) -> str:
    return _defaults_only_sql(f"{double(NOISE_STD)} * {normal(KEY_COLUMN, salt, seed)}")


def _log_maxima(loans: DataFrame, numeric_exprs: Mapping[str, str]) -> dict[str, float]:
    max_exprs = {
        name: f"max({sql})"
        for name, sql in numeric_exprs.items()
        if "{log_max}" in LGD_EFFECTS[name]
    }
    if not max_exprs:
        return {}
    max_values = (
        loans.filter(f"{LABEL_COLUMN} = 1")
        .agg(*to_aliased_columns(max_exprs))
        .first()
        .asDict()
    )
    return {
        name: math.log1p(value)
        for name, value in max_values.items()
        if value is not None and value > -1
    }


def with_derived_lgd(loans: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Deduplicate loans and add `lgd_base`, deterministic `noise` and their clipped sum `lgd`.

    The new columns are populated only for defaulted loans. An attribute whose column is absent has
    no effect; a null numeric attribute makes the label null.
    """
    inputs = build_numeric_casts(loans, set(LGD_EFFECTS) - {"home_ownership"})
    log_maxima = _log_maxima(loans, inputs)
    if "home_ownership" in loans.columns:
        inputs["home_ownership"] = "home_ownership"
    effects = [
        effect.format(x=inputs[name], log_max=double(log_maxima.get(name)))
        for name, effect in LGD_EFFECTS.items()
        if name in inputs
    ]
    base_sql = " + ".join([double(BASE_LGD), *effects])
    with_noise = with_sql_columns(
        deduplicate_by_key(loans),
        lgd_base=_defaults_only_sql(base_sql),
        noise=_noise_sql("lgd", seed),
    )
    return with_sql_columns(with_noise, lgd=clip("lgd_base + noise", *LGD_RANGE))


def with_derived_ead(loans: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add `utilization_base`, `noise`, their clipped sum `ead_utilization`, and `ead` as a monetary amount.

    As in `with_derived_lgd`, loans are deduplicated and the new columns are populated only for defaulted loans.
    """
    require_columns(loans, ["loan_amnt"], "loan table")
    inputs = build_numeric_casts(loans, [*UTILIZATION_EFFECTS, "loan_amnt"])
    effects = [
        effect.format(x=inputs[name])
        for name, effect in UTILIZATION_EFFECTS.items()
        if name in inputs
    ]
    base_sql = " + ".join([double(BASE_UTILIZATION), *effects])
    with_noise = with_sql_columns(
        deduplicate_by_key(loans),
        utilization_base=_defaults_only_sql(base_sql),
        noise=_noise_sql("ead", seed),
    )
    clipped = with_sql_columns(
        with_noise, ead_utilization=clip("utilization_base + noise", *UTILIZATION_RANGE)
    )
    return with_sql_columns(clipped, ead=f"ead_utilization * {inputs['loan_amnt']}")


def labelled_defaults(
    loans: DataFrame, losses: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Join deduplicated defaulted loans to their observed `labels`, keeping those with at least one finite label."""
    observed_losses = losses.select(KEY_COLUMN, *labels).filter(
        " OR ".join(map(is_finite, labels))
    )
    defaulted_loans = loans.filter(f"{LABEL_COLUMN} = 1").drop(*LOSS_LABELS)
    return deduplicate_by_key(defaulted_loans).join(
        deduplicate_by_key(observed_losses), KEY_COLUMN
    )


def label_summary(defaulted_loans: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Summarize the finite values of each label, returning one row per label keyed by `measure`."""
    measures = create_small_dataframe(
        defaulted_loans.sparkSession, [(label,) for label in labels], "measure string"
    )
    summary = summarize_columns(
        defaulted_loans, labels, LABEL_STATISTICS
    ).withColumnRenamed("feature", "measure")
    return measures.join(summary, "measure", "left").fillna(0, ["value_count"])
