"""Shared test helpers: brute-force reference implementations and comparison utilities."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import combinations_with_replacement
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

NAN, INF = float("nan"), float("inf")


def rows(df, *order):
    """Collect a DataFrame's rows as tuples, sorted by the given columns, if any."""
    return [tuple(row) for row in (df.orderBy(*order) if order else df).collect()]


def collect_column(df, column, order="id"):
    return [row[column] for row in df.orderBy(order).collect()]


def to_pandas(df):
    return df.toArrow().to_pandas()


def read_pandas(data_dir, table_name):
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def read_deduplicated(data_dir, table_name):
    """Read a table into pandas, deduplicated, indexed and sorted by id."""
    return (
        read_pandas(data_dir, table_name)
        .drop_duplicates("id")
        .set_index("id")
        .sort_index()
    )


def to_pandas_by_id(df):
    return to_pandas(df).set_index("id").sort_index()


def run_sql(data_dir, query):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def _sort_canonically(table):
    float_columns = [
        name for name in table.column_names if pa.types.is_floating(table[name].type)
    ]
    sort_keys = {
        name: table[name] for name in table.column_names if name not in float_columns
    }
    sort_keys |= {
        name: pc.cast(table[name], pa.float32(), safe=False) for name in float_columns
    }
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def assert_same_table(actual, expected):
    """Assert equal column names, types, nulls and values (floats within 1e-9), ignoring row and column order."""
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_canonically(actual), _sort_canonically(
        expected.select(actual.column_names)
    )
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null().to_pylist()
                == expected[name].is_null().to_pylist()
            ), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def pairwise_auc(labels, scores):
    """Compute ROC AUC by comparing every positive (default) with every negative (non-default)."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def weight_grid(n_models):
    """Return all weight vectors of length `n_models` that sum to 1, in steps of 0.1."""
    assignments = np.array(list(combinations_with_replacement(range(n_models), 10)))
    return (assignments[:, :, None] == np.arange(n_models)).sum(axis=1) / 10


def brute_force_neighbors(points, k, scales=1.0, penalties=0.0):
    """Return indices and distances of each row's k nearest neighbors, excluding itself; break ties by lowest index."""
    points = np.asarray(points, dtype=float)
    penalties = np.broadcast_to(penalties, (len(points), len(points)))
    neighbor_indices, neighbor_distances = [], []
    for index, point in enumerate(points):
        distances = np.sqrt(
            np.square((points - point) / scales).sum(axis=1) + penalties[index]
        )
        order = np.argsort(distances, kind="stable")
        neighbor_indices.append(order[order != index][:k])
        neighbor_distances.append(distances[neighbor_indices[-1]])
    return np.array(neighbor_indices), np.array(neighbor_distances)


@contextmanager
def losing_shuffles(spark, every):
    """Simulate executor loss by dropping all shuffle output once per `every` jobs. Yield the affected job IDs."""
    sc = spark.sparkContext
    stop_event = threading.Event()
    affected_jobs = []

    def drop_shuffle_output():
        while not stop_event.wait(0.01):
            latest_job_id = max(sc.statusTracker().getActiveJobsIds(), default=-1)
            if latest_job_id >= (affected_jobs[-1] + every if affected_jobs else 0):
                sc._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor("driver")
                affected_jobs.append(latest_job_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_output)
        try:
            yield affected_jobs
        finally:
            stop_event.set()
        future.result()
