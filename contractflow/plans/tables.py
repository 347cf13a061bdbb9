"""Table provisioning and schema drift detection, based on comparing contracts with the database catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.contract import (
    CORE_ROLES,
    FINAL_SCHEMA,
    MAX_TEXT_LENGTH,
    STAGING_SCHEMA,
    ContractError,
)
from contractflow.functions.casts import base_type
from contractflow.functions.text import literals
from contractflow.sources.registry import Registry
from contractflow.sources.tables import read_table

_TEXT_TYPE = f"NVARCHAR({MAX_TEXT_LENGTH})"
_BEFORE_CORE, _AFTER_CORE = 0, len(CORE_ROLES) + 1

# Non-nullable metadata columns added to the declared columns, as (schema, position, name, SQL type).
_METADATA_COLUMNS = (
    (FINAL_SCHEMA, _BEFORE_CORE, "ID", "INT"),
    (FINAL_SCHEMA, _AFTER_CORE, "load_dts", "DATETIME2(7)"),
    (FINAL_SCHEMA, _AFTER_CORE, "SourceID", "INT"),
    (STAGING_SCHEMA, _AFTER_CORE, "source", _TEXT_TYPE),
)
_TABLE_KEY = ["table_schema", "table_name"]


def _get_target_tables(contracts_df: DataFrame) -> DataFrame:
    stack_expr = "stack(2, 'staging', lower(staging_schema), 'final', lower(final_schema)) AS (target, table_schema)"
    targets_df = contracts_df.selectExpr("contract_id", stack_expr, "table_name")
    return targets_df.filter("table_schema IS NOT NULL AND table_name IS NOT NULL")


def _disable_broadcast(df: DataFrame) -> DataFrame:
    """Force a sort-merge join, since table metadata compresses so well that Spark would broadcast millions of rows."""
    return df.hint("merge")


def _get_core_columns(columns_df: DataFrame) -> DataFrame:
    declared_type = base_type("data_type")
    return columns_df.filter(f"column_role IN ({literals(CORE_ROLES)})").selectExpr(
        "contract_id",
        f"array_position(array({literals(CORE_ROLES)}), column_role) AS place",
        "ordinal",
        "column_name",
        f"if({declared_type} = 'string', '{_TEXT_TYPE}', upper({declared_type})) AS sql_type",
        "is_nullable",
    )


def find_missing_tables(registry: Registry, catalog_df: DataFrame) -> DataFrame:
    """Return column definitions, with ordinals, for each target table missing from the catalog."""
    tables_df = catalog_df.select(*_TABLE_KEY).distinct()
    missing_df = _get_target_tables(registry.contracts).join(
        _disable_broadcast(tables_df), _TABLE_KEY, "left_anti"
    )
    stack_args = ", ".join(
        f"'{schema}', {position}, {ordinal}, '{name}', '{sql_type}'"
        for ordinal, (schema, position, name, sql_type) in enumerate(_METADATA_COLUMNS)
    )
    metadata_columns_df = (
        missing_df.selectExpr(
            "*",
            f"stack({len(_METADATA_COLUMNS)}, {stack_args}) AS (added_in, place, ordinal, column_name, sql_type)",
            "false AS is_nullable",
        )
        .filter("added_in = table_schema")
        .drop("added_in")
    )
    return (
        missing_df.join(
            _disable_broadcast(_get_core_columns(registry.columns)), "contract_id"
        )
        .unionByName(metadata_columns_df)
        .selectExpr(
            "contract_id",
            "target",
            "row_number() OVER (PARTITION BY contract_id, target ORDER BY place, ordinal) AS ordinal",
            *_TABLE_KEY,
            "column_name",
            "sql_type",
            "is_nullable",
        )
    )


def drift(registry: Registry, catalog_df: DataFrame) -> DataFrame:
    """Return declared columns that are missing or mismatched in their target table. Extra columns are ignored."""
    tables_df = (
        catalog_df.select(*_TABLE_KEY).distinct().selectExpr("*", "true AS table_found")
    )
    actual_columns_df = catalog_df.selectExpr(
        *_TABLE_KEY,
        "column_name",
        "lower(data_type) AS found_type",
        "is_nullable AS found_nullable",
    )
    finding_expr = (
        "CASE WHEN table_found IS NULL THEN 'missing_table' "
        "WHEN found_type IS NULL THEN 'missing_column' "
        "WHEN found_type != expected_type THEN 'type_mismatch' "
        "WHEN found_nullable != if(is_nullable, 'YES', 'NO') THEN 'nullability_mismatch' END AS finding"
    )
    return (
        _get_target_tables(registry.contracts)
        .join(_disable_broadcast(tables_df), _TABLE_KEY, "left")
        .join(_disable_broadcast(_get_core_columns(registry.columns)), "contract_id")
        .filter(f"lower(column_name) != 'id' OR table_schema = '{FINAL_SCHEMA}'")
        .withColumn("expected_type", F.expr("lower(substring_index(sql_type, '(', 1))"))
        .join(
            _disable_broadcast(actual_columns_df), [*_TABLE_KEY, "column_name"], "left"
        )
        .selectExpr(
            "contract_id",
            "target",
            "ordinal",
            "column_name",
            finding_expr,
            "expected_type",
            "found_type",
        )
        .filter("finding IS NOT NULL")
    )


def raise_on_schema_drift(findings_df: DataFrame) -> None:
    """Raise ``ContractError`` if there are any findings, reporting the count and the first one."""
    count, first = findings_df.selectExpr("count(*)", "min(struct(*))").first()
    if count:
        raise ContractError(
            f"{count} columns differ from their contracts; first: {first.finding} for {first.column_name!r} "
            f"in the {first.target} table of contract {first.contract_id}"
        )


def table_provision_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns, with ordinals and SQL types, of the tables that need to be created.

    In addition to the declared columns, final tables get ID and lineage columns and staging tables get a source label.
    """
    return find_missing_tables(
        Registry.read(spark, data_dir), read_table(spark, data_dir, "catalog_columns")
    )


def schema_drift(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return declared columns that are missing from the database or differ in type or nullability.

    Tables are never migrated automatically, so any finding would fail a load. With ``strict``, any finding raises a
    ``ContractError``.
    """
    findings_df = drift(
        Registry.read(spark, data_dir), read_table(spark, data_dir, "catalog_columns")
    )
    if strict:
        raise_on_schema_drift(findings_df)
    return findings_df
