"""Streaming jobs. Each writes its result table and checkpoint under `output` and returns the table.

Duplicates and late data can arrive after any delay and must still be counted correctly, so no
watermark is set: the deduplication state holds one key per loan or submission.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import KEY_COLUMN, with_sql_columns, to_aliased_columns
from riskloom.models.scorecards import Scorecards
from riskloom.operators import decisions, loss
from riskloom.operators.decisions import SUBMISSION_KEY
from riskloom.runtime import run_concurrently, create_small_dataframe
from riskloom.streaming.inbox import FileStreamSource, run_stream
from riskloom.streaming.latest_table import UpsertTable, ManifestTable

LOAN_SCHEMA = (
    "id bigint, loan_amnt double, annual_inc double, dti double, fico_range_low double, "
    "revol_util string, delinq_2yrs double, inq_last_6mths double, home_ownership string"
)
APPLICATION_SCHEMA = (
    "submission_id bigint, applicant_id bigint, submitted_at timestamp_ntz, received_at timestamp_ntz, "
    "loan_amnt double, fico_range_low int, annual_inc double, dti double, revol_util double, "
    "term int, delinq_2yrs int, inq_last_6mths int, emp_length int"
)
DECISION_SCHEMA = (
    "applicant_id bigint, submission_id bigint, submitted_at timestamp_ntz, "
    "pd double, expected_loss double, decision string, tier string"
)
DAILY_TOTALS = {
    "submission_count": "count(*)",
    "total_amount": "sum(loan_amnt)",
    "mean_pd": "avg(pd)",
    "total_el": "sum(expected_loss)",
}


def _write_totals_stream(
    totals: DataFrame, output: str, interval: str | None
) -> DataFrame:
    """Overwrite the aggregates on each micro-batch. They are small, and a full overwrite makes replays idempotent."""
    table = ManifestTable(f"{output}/totals")
    run_stream(
        totals,
        "complete",
        lambda batch_df, _: table.replace(batch_df),
        f"{output}/checkpoint",
        interval,
    )
    return table.read(totals.sparkSession, totals.schema.toDDL())


def track_risk_segments(
    spark: SparkSession,
    loans: FileStreamSource,
    models: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Maintain expected loss per risk band, scoring loans with the scorecards in the `models` directory."""
    deduplicated_df = loans.stream(spark, LOAN_SCHEMA).dropDuplicates([KEY_COLUMN])
    scored_df = loss.with_expected_loss(deduplicated_df, Scorecards.load(spark, models))
    return _write_totals_stream(loss.risk_segments(scored_df), output, interval)


def track_tier_mix(
    spark: SparkSession,
    applications: FileStreamSource,
    models: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Maintain daily submission counts, loan amounts and expected loss per tier. Late rows update their event date's totals."""
    deduplicated_df = decisions.valid_submissions(
        applications.stream(spark, APPLICATION_SCHEMA)
    ).dropDuplicates([SUBMISSION_KEY])
    decisions_df = with_sql_columns(
        decisions.decide_submissions(deduplicated_df, Scorecards.load(spark, models)),
        submitted_on="date(submitted_at)",
    )
    return _write_totals_stream(
        decisions_df.groupBy("submitted_on", "tier").agg(
            *to_aliased_columns(DAILY_TOTALS)
        ),
        output,
        interval,
    )


def track_decisions(
    spark: SparkSession,
    applications: FileStreamSource,
    models: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the decision for each applicant's latest valid submission, and quarantine invalid submissions."""
    scorecards = Scorecards.load(spark, models)
    table = UpsertTable(
        f"{output}/decisions", "applicant_id", ["submitted_at", SUBMISSION_KEY]
    )
    columns = create_small_dataframe(spark, [], DECISION_SCHEMA).columns

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        decisions_df = decisions.decide_submissions(
            table.latest(decisions.valid_submissions(batch_df)), scorecards
        )
        quarantine_writer = decisions.invalid_submissions(batch_df).write.mode(
            "overwrite"
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: table.upsert(decisions_df.select(*columns)),
            lambda: quarantine_writer.parquet(
                f"{output}/quarantine.parquet/batch={batch_id}"
            ),
        )

    run_stream(
        applications.stream(spark, APPLICATION_SCHEMA),
        "append",
        write_batch,
        f"{output}/checkpoint",
        interval,
    )
    return table.read(spark, DECISION_SCHEMA)
