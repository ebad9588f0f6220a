"""SQL expressions that parse numbers and dates from loan string fields. Unparseable values become null."""

from __future__ import annotations

INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
MONTH_YEAR_PATTERN = r"\A[A-Za-z]{3}-[0-9]{4}\z"
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# Employment length labels; each label's index is its number of years.
EMPLOYMENT_LABELS = (
    "< 1 year",
    "1 year",
    *(f"{years} years" for years in range(2, 10)),
    "10+ years",
)


def _find_in_set(x: str, options: tuple[str, ...]) -> str:
    """Find the one-based index of `x` in `options`, or null if not found. Options must not contain commas."""
    return f"nullif(find_in_set({x}, '{','.join(options)}'), 0)"


def parse_plain_number(x: str, data_type: str = "double") -> str:
    """Parse digits with an optional minus sign and, for a non-integer `data_type`, an optional fractional part."""
    pattern = INTEGER_PATTERN if data_type.endswith("int") else DECIMAL_PATTERN
    return f"try_cast(IF({x} RLIKE r'{pattern}', {x}, NULL) AS {data_type})"


def percent(x: str) -> str:
    """Parse a percentage string, e.g. '45.2%' as 45.2."""
    return parse_plain_number(f"trim(replace({x}, '%', ''))")


def first_digits(x: str) -> str:
    """Extract the first digit sequence as a double from a string such as ' 36 months'."""
    return f"try_cast(regexp_substr({x}, '[0-9]+') AS DOUBLE)"


def employment_years(x: str) -> str:
    """Parse years of employment from one of `EMPLOYMENT_LABELS` or a plain number."""
    return (
        f"coalesce({_find_in_set(x, EMPLOYMENT_LABELS)} - 1D, {parse_plain_number(x)})"
    )


def loan_date(x: str) -> str:
    """Parse a date formatted as 'Mar-2015' (case-insensitive, first day of the month) or '2015-03-17'."""
    month = _find_in_set(f"lower(substr({x}, 1, 3))", MONTHS)
    return (
        f"CASE WHEN {x} RLIKE r'{MONTH_YEAR_PATTERN}' THEN make_date(try_cast(substr({x}, 5) AS INT), {month}, 1) "
        f"WHEN {x} RLIKE r'{ISO_DATE_PATTERN}' THEN try_cast({x} AS DATE) END"
    )
