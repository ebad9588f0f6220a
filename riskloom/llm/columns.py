"""Column helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.literals import quoted
from riskloom.llm.kernels.texts import iter_text_slices


def column(name: str) -> Column:
    """Reference a column by name, quoting it so special characters are taken literally."""
    return F.col(quoted(name))


def null_to_empty(text: Column) -> Column:
    """Cast to string and replace null with an empty string."""
    return F.coalesce(text.cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def trimmed(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(string.whitespace))


def extract_words(text: Column) -> Column:
    """Extract the words delimited by ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def split_into_lines(text: Column) -> Column:
    """Split text on line feeds. An empty string yields one empty line."""
    return F.split(text, "\n")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once instead of once per element inside an array function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any with the same names.

    The fields come from a single-row generator, so a downstream filter on them does not recompute them.
    """
    fields = {
        name.lower(): name for name in df.select(struct_col).schema[0].dataType.names
    }
    other_columns = [column(name) for name in df.columns if name.lower() not in fields]
    column_order = dict.fromkeys(
        [*(fields.get(name.lower(), name) for name in df.columns), *fields.values()]
    )
    return df.select(*other_columns, F.inline(F.array(struct_col))).select(
        *map(column, column_order)
    )


def map_texts(
    text: Column,
    kernel_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    data_type: str,
) -> Column:
    """Apply a kernel to bounded slices of a text column. Each task calls `kernel_factory` once to create it."""

    @F.arrow_udf(data_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for texts in batches:
            kernel = kernel or kernel_factory()
            yield from (
                kernel(texts[text_slice]) for text_slice in iter_text_slices(texts)
            )

    return apply(null_to_empty(text))
