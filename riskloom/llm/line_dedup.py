"""Remove boilerplate lines that appear on a large fraction of a site's pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.columns import column, unique_column_name, trimmed, with_struct_fields
from riskloom.llm.site_lines import FrequentLineFilter, PageColumns, remove_lines_at

BOILERPLATE_RATIO = 0.01


def drop_boilerplate(
    pages: DataFrame,
    max_ratio: float = BOILERPLATE_RATIO,
    min_pages: int = 3,
    columns: PageColumns = PageColumns(),
    copies_once: bool = False,
) -> DataFrame:
    """Remove lines that appear on more than `max_ratio` of a host's pages.

    Lines are compared after trimming whitespace. A line must also appear on at least `min_pages` pages, otherwise
    a small host would lose all of its text. Every row is returned with its cleaned text and `removed_lines`, the
    zero-based indices of the removed lines. Set `copies_once` if the pages have not been deduplicated yet: each
    group of exact or near duplicates then counts as one page, so its text is not mistaken for boilerplate.

    Blank lines and lines exactly at the threshold are kept. Null text stays null, and a page containing only
    boilerplate becomes empty. Duplicate rows count as one page, and each line counts once per page. Long texts are
    not truncated, empty input produces empty output, and an existing `removed_lines` column is overwritten.
    """
    if not 0 <= max_ratio <= 1:
        raise ValueError("The boilerplate ratio must lie between 0 and 1")
    line_filter = FrequentLineFilter(
        normalize=trimmed,
        min_pages=min_pages,
        exceeds=lambda line_pages, host_pages: line_pages / host_pages > max_ratio,
        copies_once=copies_once,
    )
    removed_col = unique_column_name(pages, "removed")
    marked = line_filter.mark(
        pages, columns, pages.withColumn(removed_col, columns.key()), removed_col
    )
    text = remove_lines_at(column(columns.text), column(removed_col))
    return with_struct_fields(
        marked,
        F.struct(text.alias(columns.text), column(removed_col).alias("removed_lines")),
    ).drop(removed_col)
