"""Recourse analysis: find the feature changes that would get a rejected loan approved, and their cost."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.columns import (
    KEY_COLUMN,
    build_numeric_casts,
    with_sql_columns,
    to_aliased_columns,
)
from riskloom.functions.draws import DEFAULT_SEED, uniform
from riskloom.functions.literals import double, text
from riskloom.functions.numeric import clip_lower, clip_upper
from riskloom.models.scorer import Scorer
from riskloom.operators.ordering import top_ranked
from riskloom.operators.quantiles import summarize_groups
from riskloom.operators.rows import deduplicate_by_key
from riskloom.operators.what_if import (
    FeatureAdjustment,
    find_first_passing_steps,
    adjustment_case_sql,
)

APPROVAL_THRESHOLD = 0.5

# Base cost of changing each feature, reflecting how difficult that is for a borrower.
BASE_COSTS = {
    "fico_range_low": 10.0,
    "fico_range_high": 10.0,
    "dti": 7.0,
    "revol_util": 5.0,
    "loan_amnt": 2.0,
}


def change_cost(base_cost: str, change: str) -> str:
    """Return SQL for the cost of a change: the base cost plus 1% of it per unit changed."""
    return f"{base_cost} * (1 + abs({change}) / 100D)"


@dataclass(frozen=True, kw_only=True)
class Strategy(FeatureAdjustment):
    """A feature adjustment with a cost. `changes` holds the requested signed deltas, before clipping."""

    changes: Mapping[str, str]
    description: str
    free: tuple[str, ...] = ()

    @property
    def cost(self) -> str:
        costed_changes = {
            name: change
            for name, change in self.changes.items()
            if name not in self.free
        }
        return " + ".join(
            change_cost(double(BASE_COSTS.get(name, 0)), change)
            for name, change in costed_changes.items()
        )

    @property
    def change_map(self) -> str:
        return f"map({', '.join(f'{text(name)}, double({change})' for name, change in self.changes.items())})"


STRATEGIES = (
    Strategy(
        name="Improve FICO Score",
        steps="sequence(10, 100, 10)",
        new_values={
            "fico_range_low": clip_upper("fico_range_low + step", 850),
            "fico_range_high": clip_upper("fico_range_high + step", 850),
        },
        changes={"fico_range_low": "step", "fico_range_high": "step"},
        free=("fico_range_high",),
        description="format_string('Raise the FICO score by %d points, to %.0f', step, fico_range_low)",
    ),
    Strategy(
        name="Reduce Debt-to-Income Ratio",
        applies="dti > 5",
        steps="sequence(2, 20, 2)",
        new_values={"dti": clip_lower("dti - step", 0)},
        changes={"dti": "-step"},
        description="format_string('Lower the debt-to-income ratio by %d points, to %.1f%%', step, dti)",
    ),
    Strategy(
        name="Reduce Loan Amount",
        applies="loan_amnt > 1000",
        steps="sequence(5, 30, 5)",
        new_values={"loan_amnt": clip_lower("loan_amnt * (100 - step) / 100", 1000)},
        changes={"loan_amnt": "-before.loan_amnt * step / 100"},
        description="format_string('Cut the loan amount by %d%%, to %,.0f', step, loan_amnt)",
    ),
    Strategy(
        name="Reduce Credit Utilization",
        applies="revol_util > 10",
        steps="sequence(5, 50, 5)",
        new_values={"revol_util": clip_lower("revol_util - step", 0)},
        changes={"revol_util": "-step"},
        description="format_string('Lower credit utilization by %d points, to %.1f%%', step, revol_util)",
    ),
    Strategy(
        name="Combined Small Improvements",
        steps="array(1)",
        new_values={
            "fico_range_low": "fico_range_low + 20",
            "fico_range_high": "fico_range_high + 20",
            "dti": clip_lower("dti - 5", 0),
            "revol_util": clip_lower("revol_util - 10", 0),
        },
        changes={
            "fico_range_low": "20",
            "fico_range_high": "20",
            "dti": "-5",
            "revol_util": "-10",
        },
        description="'Raise the FICO score by 20 points, lower debt-to-income by 5 and credit utilization by 10'",
    ),
)

SUMMARY_STATISTICS = {
    "loan_count": ("rows", "cost_score"),
    "mean_cost": ("mean", "cost_score"),
    "median_cost": (0.5, "cost_score"),
    "min_cost": ("min", "cost_score"),
    "max_cost": ("max", "cost_score"),
    "mean_pd_reduction": ("mean", "pd_reduction"),
    "mean_new_pd": ("mean", "new_pd"),
}

PLAN_PARTS = 1_024
PLAN_NUMBERS = (
    "current_value",
    "change_amount",
    "max_change",
    "min_value",
    "max_value",
    "base_cost",
)
VERDICT_SQL = """
    CASE WHEN direction IS NULL THEN 'unlisted'
         WHEN direction = 'immutable' THEN 'immutable'
         WHEN current_value IS NULL OR change_amount IS NULL THEN 'incomplete'
         WHEN direction = 'increase' AND change_amount < 0
           OR direction = 'decrease' AND change_amount > 0 THEN 'wrong_direction'
         WHEN abs(change_amount) > max_change THEN 'too_large'
         WHEN current_value + change_amount < min_value
           OR current_value + change_amount > max_value THEN 'out_of_bounds'
         ELSE 'ok' END"""


def approval_counts(
    scored_df: DataFrame, threshold: float = APPROVAL_THRESHOLD
) -> DataFrame:
    """Return one row with the count and share of rejected (`pd` >= `threshold`) and approved loans."""
    rejected_count_sql = f"count_if(pd >= {double(threshold)})"
    agg_exprs = {
        "rejected_count": rejected_count_sql,
        "approved_count": f"count(*) - {rejected_count_sql}",
        "rejected_share": f"try_divide({rejected_count_sql}, count(*))",
        "approved_share": f"try_divide(count(*) - {rejected_count_sql}, count(*))",
    }
    return scored_df.agg(*to_aliased_columns(agg_exprs))


def sample_rejected(
    scored_df: DataFrame,
    size: int = 100,
    threshold: float = APPROVAL_THRESHOLD,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a deterministic uniform sample of up to `size` rejected loans, numbered by `sample_no`."""
    rejected_df = scored_df.filter(f"pd >= {double(threshold)}")
    return top_ranked(
        rejected_df,
        [uniform(KEY_COLUMN, "sample", seed), KEY_COLUMN],
        size,
        "sample_no",
    )


def recourse_options(
    loans: DataFrame,
    scorer: Scorer,
    threshold: float = APPROVAL_THRESHOLD,
    strategies: Sequence[Strategy] = STRATEGIES,
) -> DataFrame:
    """Return every strategy that gets a rejected loan approved, at its smallest passing step, ranked by cost.

    Costs are compared to six decimal places, with ties broken by the order of `strategies`.
    """
    return recourse_options_from_scored(
        scorer.score(scorer.with_codes(loans), ["pd"]), scorer, threshold, strategies
    )


def recourse_options_from_scored(
    scored_df: DataFrame,
    scorer: Scorer,
    threshold: float = APPROVAL_THRESHOLD,
    strategies: Sequence[Strategy] = STRATEGIES,
) -> DataFrame:
    """Return `recourse_options` for loans that already have a `pd` column computed by `scorer`."""
    rejected_df = with_sql_columns(scored_df, target_pd=double(threshold)).filter(
        "pd >= target_pd"
    )
    options_df = with_sql_columns(
        find_first_passing_steps(rejected_df, scorer, strategies, KEY_COLUMN),
        strategy="lever",
        cost_score=adjustment_case_sql(strategy.cost for strategy in strategies),
        changes=adjustment_case_sql(strategy.change_map for strategy in strategies),
        description=adjustment_case_sql(
            strategy.description for strategy in strategies
        ),
    )
    rank_sql = f"row_number() OVER (PARTITION BY {KEY_COLUMN} ORDER BY round(cost_score, 6), lever_no) AS option_rank"
    return options_df.selectExpr(
        KEY_COLUMN,
        "strategy",
        rank_sql,
        "step",
        "original_pd",
        "new_pd",
        "cost_score",
        "description",
        "changes",
    )


def cheapest_options(options_df: DataFrame) -> DataFrame:
    """Return each loan's lowest-cost option, with the number of features it changes."""
    return with_sql_columns(
        options_df.filter("option_rank = 1").drop("option_rank"),
        num_changes="size(changes)",
    )


def explain(options_df: DataFrame) -> DataFrame:
    """Format recourse options as borrower-facing text."""
    changes_sql = "transform(map_entries(changes), change -> format_string('%s: %+.1f', change.key, change.value))"
    return options_df.selectExpr(
        KEY_COLUMN,
        "option_rank",
        "strategy",
        "description",
        "format_string('%.2f%%', 100 * new_pd) AS new_pd",
        "format_string('%.1f', cost_score) AS cost_score",
        f"array_join({changes_sql}, ', ') AS changes",
    )


def summarize_recourse(plans_df: DataFrame) -> DataFrame:
    """Summarize loan count, cost and PD reduction per strategy and for 'ALL'. Scans `plans_df` several times."""
    exploded_df = with_sql_columns(
        plans_df,
        strategy="explode(array(strategy, 'ALL'))",
        pd_reduction="original_pd - new_pd",
    )
    return summarize_groups(exploded_df, ["strategy"], SUMMARY_STATISTICS)


def check_plans(changes_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Validate proposed changes, one row per `plan_id` and `feature`, against each feature's rule.

    Returns each change's `verdict` and `cost_score`, with its plan's `plan_cost` and `plan_feasible`.
    A feature without a rule is unconstrained and has zero cost. Plan totals use a salted aggregation
    to avoid skew, so a very large plan is never processed by a single task.
    """
    joined_df = deduplicate_by_key(changes_df, "plan_id", "feature").join(
        rules_df, "feature", "left"
    )
    validated_df = with_sql_columns(
        joined_df, **build_numeric_casts(joined_df, PLAN_NUMBERS)
    ).selectExpr(
        "plan_id",
        "feature",
        f"{VERDICT_SQL} AS verdict",
        f"coalesce({change_cost('base_cost', 'change_amount')}, 0D) AS cost_score",
        f"pmod(hash(feature), {PLAN_PARTS}) AS part",
    )
    subtotal_exprs = {
        "plan_cost": "sum(cost_score)",
        "plan_feasible": "bool_and(verdict IN ('ok', 'unlisted'))",
    }
    totals_df = with_sql_columns(
        validated_df.groupBy("plan_id", "part").agg(
            *to_aliased_columns(subtotal_exprs)
        ),
        plan_cost="sum(plan_cost) OVER (PARTITION BY plan_id)",
        plan_feasible="bool_and(plan_feasible) OVER (PARTITION BY plan_id)",
    )
    return validated_df.join(totals_df, ["plan_id", "part"]).drop("part")
