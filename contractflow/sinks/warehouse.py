"""Warehouse directory layout: the locations of tables, exports and logs under one root path."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from contractflow.contract import FINAL_SCHEMA, Contract, ContractError
from contractflow.runtime import to_struct_type, new_scratch_path
from contractflow.sinks.audit import UNKNOWN, AuditLogs, RunLog
from contractflow.sinks.export import CsvExport, FeedExports
from contractflow.sinks.table import Partitioning, Table
from contractflow.sources.tables import SCHEMAS, OverlayFolder

FINAL_LINEAGE_SCHEMA = "load_dts timestamp_ntz NOT NULL, source_id bigint NOT NULL"

# Input tables that the load jobs maintain in the warehouse under the same names.
_LOADED_TABLES = ("weather_facts", "fx_facts", "source_systems", "calendar_days")


class Warehouse:
    """A root folder on shared storage. Without ``root`` a new one is made under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "warehouse")).rstrip("/")
        self.logs = AuditLogs(spark, self.path("logs"))

    def path(self, name: str) -> str:
        """Resolve ``name`` under the root. Names come from contracts, so path traversal is rejected."""
        if name.startswith("/") or ".." in name.split("/"):
            raise ContractError(f"{name!r} must be a path inside the warehouse")
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        schema: StructType | str,
        partitioning: Partitioning | None = None,
    ) -> Table:
        return Table(self.spark, self.path(name), schema, partitioning)

    def export(self, name: str, schema: StructType | str) -> Table:
        """Return the named CSV export for appending."""
        return CsvExport(
            self.spark, self.path(name), to_struct_type(schema).toNullable()
        )

    def new_export(
        self, name: str, schema: StructType, partitioning: Partitioning | None = None
    ) -> Table:
        """Return a CSV export whose first write replaces any existing export with the same name."""
        return CsvExport.replacing(
            self.spark, self.path(name), schema.toNullable(), partitioning
        )

    def feed_exports(self, name: str, schema: StructType) -> FeedExports:
        """Return the CSV exports of all feeds that share this schema."""
        return FeedExports(self.spark, self.path(name), schema.toNullable())

    def staging(
        self, contract: Contract, lineage: str, partitioning: Partitioning | None = None
    ) -> Table:
        """Return a contract's staging table: its core columns, the source label and the job's ``lineage`` columns."""
        contract.require("staging_schema", "table")
        schema = _build_table_schema(
            contract,
            [*contract.schema, *to_struct_type(f"source string NOT NULL, {lineage}")],
        )
        return self.table(
            f"{contract.staging_schema.lower()}/{contract.table}", schema, partitioning
        )

    def final(self, contract: Contract, lineage: str = FINAL_LINEAGE_SCHEMA) -> Table:
        """Return a contract's final table: a surrogate key, its core columns and the lineage columns.

        If the key includes a date, the table is partitioned by month and bucketed by the remaining key columns.
        """
        contract.require("final_schema", "table", "keys")
        schema = _build_table_schema(
            contract,
            [
                *to_struct_type("id bigint NOT NULL"),
                *contract.schema,
                *to_struct_type(lineage),
            ],
        )
        date_keys = [
            field.name
            for field in contract.key_fields
            if field.base_type in ("date", "datetime")
        ]
        bucket_keys = [name for name in contract.keys if name not in date_keys[:1]]
        partitioning = (
            Partitioning.by_month(date_keys[0], bucket_keys, contract.buckets_per_month)
            if date_keys
            else None
        )
        return self.table(
            f"{contract.final_schema.lower()}/{contract.table}", schema, partitioning
        )

    def sources(self) -> Table:
        return self.table(f"{FINAL_SCHEMA}/source_systems", SCHEMAS["source_systems"])

    def calendar(self) -> Table:
        return self.table(f"{FINAL_SCHEMA}/calendar_days", SCHEMAS["calendar_days"])

    def record(self, name: str, df: DataFrame, label: str) -> DataFrame:
        """Append ``df`` to a table that uses its schema and return the stored rows. Idempotent per ``label``."""
        table = self.table(name, df.schema.toNullable())
        table.append(df, label)
        return table.read(label=label)

    def quarantine(self, name: str, df: DataFrame, label: str) -> int:
        """Append ``df`` to a quarantine table and return the row count. Idempotent per ``label``.

        Rows are rebalanced first to avoid small files, because each task holds only a few of them.
        """
        return self.table(f"quarantine/{name}", df.schema.toNullable()).append(
            df.hint("rebalance"), label
        )

    def read(self, name: str, label: str | None = None) -> DataFrame:
        """Read a warehouse table by its relative path, such as ``quarantine/weather_responses``."""
        return Table.open(self.spark, self.path(name)).read(label=label)

    def read_export(self, name: str) -> DataFrame:
        return CsvExport.open(self.spark, self.path(name)).read()

    def over(self, data_dir: str) -> str:
        """Overlay this warehouse on ``data_dir`` so that reports and monitors read the loaded data.

        Final tables, dimensions and the run log come from this warehouse, and everything else from ``data_dir``.
        """

        def read_warehouse_table(name: str) -> DataFrame | None:
            if name == "run_logs":
                df = self.logs.read("steps")
            elif (
                name in _LOADED_TABLES
                and (table := self.table(f"{FINAL_SCHEMA}/{name}", StructType())).exists
            ):
                df = table.read()
            else:
                return None
            return df.select(*to_struct_type(SCHEMAS[name]).names)

        return OverlayFolder(data_dir, read_warehouse_table)

    def run_log(self, job: Contract | str, run_time: datetime) -> RunLog:
        """Return the log for one run of a contract, or of a named job that is not tied to a single contract."""
        if isinstance(job, Contract):
            return RunLog(self.logs, job.name, job.source_system, run_time)
        return RunLog(self.logs, job, UNKNOWN, run_time)


def _build_table_schema(
    contract: Contract, columns: Iterable[StructField]
) -> StructType:
    schema = StructType(list(columns))
    duplicates = [
        name
        for name, count in Counter(map(str.lower, schema.names)).items()
        if count > 1
    ]
    if duplicates:
        raise ContractError(
            f"contract {contract.name!r} would give a table two columns named {', '.join(duplicates)}"
        )
    return schema
