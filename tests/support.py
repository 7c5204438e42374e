"""Helpers for comparing results."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from panelcast.plans.sql import render_definition

TABLES = (
    "panel_raw",
    "panel_updates",
    "panel_unlabeled",
    "panel_lines",
    "daily_returns",
    "forecasts",
    "entities",
    "feature_sets",
    "run_configs",
)


def run_reference_sql(name, data_dir):
    """Run the named SQL statement in DuckDB against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(render_definition(name)))


def to_pandas(data):
    """Convert a Spark DataFrame or Arrow table to a pandas DataFrame."""
    return (data if isinstance(data, pa.Table) else data.toArrow()).to_pandas()


def assert_tables_equal(actual, expected):
    """Assert that two tables have the same columns, types and rows, ignoring order and within float tolerance."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    nested_cols = [
        field.name for field in actual.schema if pa.types.is_nested(field.type)
    ]
    if sort_keys := [
        (name, "ascending")
        for name in actual.column_names
        if name not in float_cols + nested_cols
    ]:
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        assert name in nested_cols or left.type == right.type, name
        if name in float_cols:
            assert left.is_null().equals(right.is_null()), name
            left = left.drop_null().to_numpy()
            right = right.drop_null().to_numpy()
            atol = 1e-9 * np.abs(right).mean() if len(right) else 0
            np.testing.assert_allclose(
                left, right, 1e-9, atol, equal_nan=False, err_msg=name
            )
        else:
            assert left.to_pylist() == right.to_pylist(), name


def reference_information_ratio(
    pdf: pd.DataFrame, target="t1_return", signal="group_e_all_sg90"
):
    """Compute the annualised information ratio in pandas as a reference value."""
    positions = (
        pdf[["trade_date", "entity_id", signal, target]].dropna().drop_duplicates()
    )
    daily_returns = (
        (np.sign(positions[signal]) * positions[target])
        .groupby(positions["trade_date"])
        .mean()
    )
    log_returns = np.log1p(daily_returns[daily_returns > -1])
    return np.sqrt(252) * log_returns.mean() / log_returns.std(ddof=0)
