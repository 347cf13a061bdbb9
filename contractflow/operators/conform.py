"""Conform DataFrames to a contract's schema without adding or dropping rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractflow.contract import SPARK_TYPES, Contract, Field
from contractflow.functions.casts import as_type, finite_or_null, has_fraction
from contractflow.functions.text import all_matching_cases, literal, quoted
from contractflow.operators.lookup import as_lookup

# These columns come first in a CSV export, when present.
EXPORT_LEADING_COLUMNS = ("date", "city", "dts")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def project(df: DataFrame, contract: Contract) -> DataFrame:
    """Select only the contract's columns, preserving their input order and types."""
    contract_columns = {field.name for field in contract.core}
    return df.selectExpr(
        *(quoted(name) for name in df.columns if name in contract_columns)
    )


def projected_names(input_columns: str, contract_columns: str) -> str:
    """Build the SQL equivalent of ``project`` for per-row arrays of input and contract column names."""
    return f"filter({input_columns}, name -> array_contains({contract_columns}, name))"


def build_cast_exprs(df: DataFrame, fields: Sequence[Field]) -> dict[str, str]:
    """Map each field name to a SQL expression that casts its column in ``df`` to the declared type."""
    source_types = {column.name: column.dataType for column in df.schema}
    temporal_types = (SPARK_TYPES["date"], SPARK_TYPES["datetime"])

    def build_cast(field: Field) -> str:
        name = quoted(field.name)
        source_type = source_types.get(field.name)
        target_type = SPARK_TYPES[field.base_type]
        if source_type is None:
            return f"CAST(NULL AS {target_type.simpleString()})"
        if source_type == target_type:
            return finite_or_null(name) if field.base_type == "float" else name
        if target_type in temporal_types and (
            source_type in temporal_types or source_type.typeName() == "timestamp"
        ):
            return f"CAST({name} AS {target_type.simpleString()})"
        string_expr = (
            name if source_type == SPARK_TYPES["string"] else f"CAST({name} AS string)"
        )
        return as_type(string_expr, field.base_type, field.pattern)

    return {field.name: build_cast(field) for field in fields}


def conform(
    df: DataFrame,
    fields: Sequence[Field],
    lead: Sequence[str] = (),
    trail: Sequence[str] = (),
) -> DataFrame:
    """Select the fields, cast to their declared types, between the ``lead`` and ``trail`` expressions.

    Values that cannot be cast become null, and missing columns are filled with null.
    """
    cast_exprs = [
        f"{expr} AS {quoted(name)}"
        for name, expr in build_cast_exprs(df, fields).items()
    ]
    return df.selectExpr(*lead, *cast_exprs, *trail)


def align_staging(
    df: DataFrame, contract: Contract, lead: Sequence[str] = ()
) -> DataFrame:
    """Conform to the staging schema: ``source`` (the contract's label if absent), then the contract's columns."""
    source_expr = (
        "source" if "source" in df.columns else f"{literal(contract.label)} AS source"
    )
    return conform(df, contract.core, lead=[*lead, source_expr])


def align_final(
    df: DataFrame, contract: Contract, run_time: datetime, lead: Sequence[str] = ()
) -> DataFrame:
    """Conform to the final table schema: ``load_dts``, then the contract's columns."""
    return conform(df, contract.core, lead=[*lead, f"{literal(run_time)} AS load_dts"])


def align_export(
    df: DataFrame, contract: Contract, run_time: datetime, lead: Sequence[str] = ()
) -> DataFrame:
    """Conform to the CSV export schema: the contract's columns and the export timestamp ``dts``."""
    typed_df = conform(df, contract.core, lead=[*lead, f"{literal(run_time)} AS dts"])
    leading_columns = [
        *lead,
        *(name for name in EXPORT_LEADING_COLUMNS if name in typed_df.columns),
    ]
    return typed_df.selectExpr(
        *map(quoted, dict.fromkeys([*leading_columns, *typed_df.columns]))
    )


def find_failed_casts(
    df: DataFrame, fields: Sequence[Field], batch_key: str
) -> DataFrame:
    """Return each batch's ``failed_columns``: integer fields with fractional values. Valid batches are omitted."""
    fraction_checks = {
        field.name: has_fraction(f"CAST({quoted(field.name)} AS string)")
        for field in fields
        if field.base_type == "int" and field.name in df.columns
    }
    return (
        df.filter(" OR ".join(fraction_checks.values()) or "false")
        .selectExpr(
            batch_key,
            f"explode(CAST({all_matching_cases(fraction_checks)} AS array<string>)) AS column_name",
        )
        .groupBy(batch_key)
        .agg(F.expr("collect_set(column_name) AS failed_columns"))
    )


def nullify_failed_columns(
    typed_df: DataFrame, failures_df: DataFrame, fields: Sequence[Field], batch_key: str
) -> DataFrame:
    """Apply strict casting: set each failed integer column to null for the whole batch.

    A fractional value indicates that the column has a different meaning in that batch, so none of it is trusted.
    """
    nullify_exprs = {
        field.name: F.expr(
            f"if(array_contains(failed_columns, {literal(field.name)}), NULL, {quoted(field.name)})"
        )
        for field in fields
        if field.base_type == "int"
    }
    joined_df = typed_df.join(failures_df, batch_key, "left").withColumns(nullify_exprs)
    return joined_df.selectExpr(*map(quoted, typed_df.columns), "failed_columns")


def backfill_source(df: DataFrame, labels_df: DataFrame, batch_key: str) -> DataFrame:
    """Fill ``source`` from ``labels_df`` by ``contract_id`` in batches where it is all null, and set ``backfilled``.

    Partially labelled batches keep their nulls, which indicate a data quality issue that should stay visible rather
    than a missing column.
    """
    batches_df = df.groupBy(batch_key).agg(F.expr("count(source) = 0 AS _unlabelled"))
    unlabelled_df = as_lookup(batches_df.filter("_unlabelled"))
    backfill_exprs = {
        "source": F.expr("if(_unlabelled, _label, source)"),
        "backfilled": F.expr("_unlabelled IS NOT NULL"),
    }
    return (
        df.join(unlabelled_df, batch_key, "left")
        .join(
            labels_df.selectExpr("contract_id", "source AS _label"),
            "contract_id",
            "left",
        )
        .withColumns(backfill_exprs)
        .drop("_unlabelled", "_label")
    )
