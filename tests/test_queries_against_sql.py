"""Tests that each named query matches its DuckDB reference SQL, where one exists."""

import importlib
import inspect
import pkgutil

import pytest

from riskloom import plans
from riskloom.plans import lending, lending_sql
from tests.support import assert_same_table, run_sql


def collect_query_sql_pairs():
    """Pair each constant in a `<topic>_sql` module with the query function of the same name in `<topic>`."""
    modules = {module.name for module in pkgutil.iter_modules(plans.__path__)}
    for topic in sorted(name for name in modules if f"{name}_sql" in modules):
        query_module = importlib.import_module(f"riskloom.plans.{topic}")
        statements = vars(importlib.import_module(f"riskloom.plans.{topic}_sql"))
        for name, query in inspect.getmembers(query_module, inspect.isfunction):
            if (
                query.__module__ == query_module.__name__
                and not name.startswith("_")
                and name.upper() in statements
            ):
                yield pytest.param(query, statements[name.upper()], id=name)


@pytest.mark.parametrize(("query", "statement"), list(collect_query_sql_pairs()))
def test_query_matches_sql(spark, dirty_data, query, statement):
    expected = run_sql(dirty_data, statement)
    assert expected.num_rows > 0
    assert_same_table(query(spark, dirty_data).toArrow(), expected)


def test_recourse_options_match_sql(spark, dirty_data):
    options = lending.recourse_options(spark, dirty_data).toArrow()
    assert options["description"].null_count == 0
    expected = run_sql(dirty_data, lending_sql.RANKED_OPTIONS)
    assert_same_table(
        options.drop_columns("description"), expected.drop_columns("original_pd")
    )
