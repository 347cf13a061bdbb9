"""Test helpers for writing input tables and collecting results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from contractflow.runtime import to_struct_type
from contractflow.sources.tables import SCHEMAS

ALL_SCHEMAS = {
    **SCHEMAS,
    "orders": "o_orderkey bigint, o_orderdate timestamp_ntz",
    "lineitem": "l_orderkey bigint, l_quantity double, l_shipdate timestamp_ntz",
    "events": "event_id bigint, ts timestamp_ntz, value double",
}


def write_file(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file using the schema of ``table_name``. Missing columns default to null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(to_struct_type(ALL_SCHEMAS[table_name]))
        ),
        path,
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write the given tables to ``data_dir`` and return its path. All other tables are written empty."""
    for table_name in ALL_SCHEMAS:
        write_file(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
