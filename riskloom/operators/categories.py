"""Ordinal encoding and modes for string columns. Strings are compared exactly and sorted by code point."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import KEY_COLUMN, with_sql_columns, to_aliased_columns
from riskloom.functions.literals import quoted, text, texts
from riskloom.operators.fold_statistics import replicate_per_held_out_fold
from riskloom.operators.ordering import with_row_numbers
from riskloom.operators.rows import to_long_form
from riskloom.runtime import materialize, get_shuffle_partitions
from riskloom.sources.files import read_json, write_json
from riskloom.sources.tables import read_table, write_table

MAX_BROADCAST_BYTES = 16 * 2**20
ENTRY_OVERHEAD_BYTES = 48
LOW_CARDINALITY_LIMIT = 64
CODE_SCHEMA = "feature string, category string, code bigint, fit_count bigint"

ENTRY_BYTES = f"(octet_length(category) + {ENTRY_OVERHEAD_BYTES})"
MODE_SQL = "min(struct(-fit_count, category)).category"
COLUMN_STATISTICS = {
    "commonest": MODE_SQL,
    "value_count": "sum(fit_count)",
    "size_bytes": f"sum({ENTRY_BYTES})",
    "few": f"sort_array(collect_list(IF(group_size <= {LOW_CARDINALITY_LIMIT}, category, NULL)))",
}


def category_counts(
    table: DataFrame, columns: Sequence[str], count_col: str = "fit_count"
) -> DataFrame:
    """Count rows per `feature` and non-null `category`."""
    long_df = to_long_form(table, columns, "string", value="category").filter(
        "category IS NOT NULL"
    )
    return long_df.groupBy("feature", "category").agg(
        *to_aliased_columns({count_col: "count(*)"})
    )


def column_modes(table: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the mode of each column, choosing the smallest value on ties. All-null columns are omitted."""
    return dict(
        category_counts(table, columns)
        .groupBy("feature")
        .agg(F.expr(MODE_SQL))
        .collect()
    )


@dataclass(frozen=True)
class ColumnVocabulary:
    """Vocabulary statistics for one column, available without reading the code table.

    `few` lists the categories of a low-cardinality column and is empty otherwise.
    """

    commonest: str
    value_count: int
    size_bytes: int
    few: Sequence[str]


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from each category to its index among its column's sorted distinct values.

    The cardinality of columns such as job title grows with the data, so codes are kept in a DataFrame and joined.
    """

    codes: DataFrame
    columns: Mapping[str, ColumnVocabulary]

    @classmethod
    def fit(cls, table: DataFrame, columns: Sequence[str]) -> Vocabulary:
        ranked_df = materialize(
            with_row_numbers(category_counts(table, columns), ["feature"], ["category"])
        )
        return cls._of(
            ranked_df,
            ranked_df.groupBy("feature")
            .agg(*to_aliased_columns(COLUMN_STATISTICS))
            .collect(),
        )

    @classmethod
    def fit_folds(
        cls, table: DataFrame, columns_by_fold: Mapping[int, Sequence[str]]
    ) -> dict[int, Vocabulary]:
        """Fit a vocabulary for each held-out fold's columns on all other folds, counting categories only once."""
        long_df = to_long_form(
            table,
            sorted(set().union(*columns_by_fold.values())),
            "string",
            ["fold"],
            "category",
        )
        partial_counts_df = (
            long_df.filter("category IS NOT NULL")
            .groupBy("fold", "feature", "category")
            .count()
        )
        predicates = (
            f"left_out = {fold} AND array_contains({texts(fold_cols)}, feature)"
            for fold, fold_cols in columns_by_fold.items()
        )
        replicated_df = replicate_per_held_out_fold(
            partial_counts_df, columns_by_fold
        ).filter(" OR ".join(predicates))
        counts_df = replicated_df.groupBy("left_out", "feature", "category").agg(
            *to_aliased_columns({"fit_count": "sum(count)"})
        )
        ranked_df = materialize(
            with_row_numbers(counts_df, ["left_out", "feature"], ["category"])
        )
        column_stats = (
            ranked_df.groupBy("left_out", "feature")
            .agg(*to_aliased_columns(COLUMN_STATISTICS))
            .collect()
        )
        return {
            fold: cls._of(
                ranked_df.filter(f"left_out = {fold}"),
                (row[1:] for row in column_stats if row.left_out == fold),
            )
            for fold in columns_by_fold
        }

    @classmethod
    def _of(cls, ranked_df: DataFrame, column_stats: Iterable[tuple]) -> Vocabulary:
        codes_df = ranked_df.selectExpr(
            "feature", "category", "row_no - 1 AS code", "fit_count"
        )
        return cls(
            codes_df,
            {
                feature: ColumnVocabulary(*values)
                for feature, *values in sorted(column_stats)
            },
        )

    def encode(
        self,
        table: DataFrame,
        columns: Sequence[str],
        broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> DataFrame:
        """Replace string `columns` with their codes. Unseen values get code 0 and nulls stay null."""
        joined_df, code_exprs = self.look_up(
            table, {name: quoted(name) for name in columns}, broadcast_bytes
        )
        encoded_exprs = {
            name: f"IF({quoted(name)} IS NULL, NULL, {code_sql}) AS {quoted(name)}"
            for name, code_sql in code_exprs.items()
        }
        return joined_df.selectExpr(
            *(encoded_exprs.get(name, quoted(name)) for name in table.columns)
        )

    def look_up(
        self,
        table: DataFrame,
        value_exprs: Mapping[str, str],
        broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> tuple[DataFrame, dict[str, str]]:
        """Return `table` joined to the lookups that `value_exprs` need, and a SQL expression for each feature's code.

        Low-cardinality columns need no join, and small vocabularies are broadcast. Large ones are first joined to
        the distinct (value, salt) pairs, so that frequent values, whether seen or unseen, do not cause skew.
        """
        joined_df, code_exprs = table, {}
        for index, (name, value_sql) in enumerate(value_exprs.items()):
            stats = self.columns.get(name)
            alias = f"_code_{index}"
            if stats is None or stats.few:
                code_exprs[name] = (
                    f"greatest(array_position({texts(stats.few if stats else ())}, {value_sql}) - 1, 0)"
                )
                continue
            lookup_df = self.codes.filter(f"feature = {text(name)}")
            join_condition = f"{value_sql} = {alias}_of"
            lookup_df = lookup_df.selectExpr(
                f"category AS {alias}_of", f"code AS {alias}"
            )
            if stats.size_bytes <= broadcast_bytes:
                lookup_df = F.broadcast(lookup_df)
            else:
                hash_input_sql = (
                    KEY_COLUMN
                    if KEY_COLUMN in table.columns
                    else ", ".join(map(quoted, table.columns))
                )
                salt_sql = f"pmod(xxhash64({hash_input_sql}), {get_shuffle_partitions(table.sparkSession)})"
                salted_keys_df = table.selectExpr(
                    f"{value_sql} AS {alias}_of", f"{salt_sql} AS {alias}_salt"
                ).distinct()
                lookup_df = salted_keys_df.join(lookup_df, f"{alias}_of")
                join_condition = f"{join_condition} AND {salt_sql} = {alias}_salt"
            joined_df, code_exprs[name] = (
                joined_df.join(lookup_df, F.expr(join_condition), "left"),
                f"coalesce({alias}, 0L)",
            )
        return joined_df, code_exprs

    def moments(self, row_count: int) -> dict[str, tuple[float, float]]:
        """Return the mean and population standard deviation of each column's codes after mode imputation.

        `row_count` is the number of rows the vocabulary was fitted on.
        """
        agg_exprs = {
            "present": "sum(fit_count)",
            "total": "sum(double(code) * fit_count)",
            "squares": "sum(double(code) * code * fit_count)",
            "filler": "min(struct(-fit_count, code)).code",
        }
        moments = {}
        for feature, non_null_count, code_sum, sum_of_squares, mode_code in (
            self.codes.groupBy("feature").agg(*to_aliased_columns(agg_exprs)).collect()
        ):
            mean = (code_sum + (row_count - non_null_count) * mode_code) / row_count
            moments[feature] = (
                mean,
                max(
                    (sum_of_squares + (row_count - non_null_count) * mode_code**2)
                    / row_count
                    - mean**2,
                    0,
                )
                ** 0.5
                or 1.0,
            )
        return moments

    def coverage(self, table: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return every category in the vocabulary or `table`, with its row count in each and an `unseen` flag."""
        counts_df = category_counts(
            table, [name for name in columns if name in table.columns], "new_count"
        )
        return with_sql_columns(
            self.codes.join(counts_df, ["feature", "category"], "full").fillna(0),
            unseen="fit_count = 0",
        )

    def save(self, directory: str) -> None:
        write_table(self.codes, f"{directory}/codes.parquet")
        column_stats = {name: asdict(stats) for name, stats in self.columns.items()}
        write_json(self.codes.sparkSession, column_stats, f"{directory}/columns.json")

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Vocabulary:
        column_stats = read_json(spark, f"{directory}/columns.json")
        columns = {
            name: ColumnVocabulary(**stats) for name, stats in column_stats.items()
        }
        return cls(
            read_table(spark, f"{directory}/codes.parquet", CODE_SCHEMA), columns
        )
