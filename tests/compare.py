"""Helpers for comparing a Spark query result with its reference SQL statement."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from contractflow import statements


def run_sql(data_dir: str | Path, sql: str, **tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL against the tables in ``data_dir`` and any additional Arrow ``tables``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert [(column.name, column.type) for column in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    columns_floats_last = sorted(
        actual.schema, key=lambda column: pa.types.is_floating(column.type)
    )
    sort_keys = [(column.name, "ascending") for column in columns_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for column in columns_floats_last:
        actual_col, expected_col = actual[column.name], expected[column.name]
        if actual_col.equals(expected_col):
            continue
        if pa.types.is_floating(column.type):
            is_close = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                equal_nan=True,
            )
            matches = is_close & (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(
                        actual_col.to_pylist(), expected_col.to_pylist(), strict=True
                    )
                ]
            )
        first_mismatch = int(np.argmin(matches))
        assert matches.all(), (
            f"{column.name} differs in {np.sum(~matches)} rows, first:\n"
            f"{actual.slice(first_mismatch, 1).to_pylist()}\n{expected.slice(first_mismatch, 1).to_pylist()}"
        )


def assert_matches_statement(name: str, result: pa.Table, data_dir: str | Path) -> None:
    """Assert that ``result`` matches the reference SQL. Id columns omitted by the SQL must be non-null and unique."""
    id_columns = statements.get_omitted_columns(name)
    for column in id_columns:
        assert result[column].null_count == 0
        assert len(result[column].unique()) == result.num_rows
    assert_same_rows(
        result.drop_columns(id_columns),
        run_sql(data_dir, statements.load_statement(name)),
    )
