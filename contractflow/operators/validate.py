"""Validation of database-style constraints before any data is written."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractflow.contract import MAX_TEXT_LENGTH, Contract, Field
from contractflow.functions.text import first_matching_case, quoted
from contractflow.operators.conform import conform, build_cast_exprs


def _missing_value_reason(field: Field) -> str:
    """Return the reason code for a null required field. For non-string types, the null may be a failed cast."""
    return f"null_{field.name}" if field.base_type == "string" else f"bad_{field.name}"


def _exceeds_max_length(text: str, utf16: bool = False) -> str:
    if utf16:
        # Characters outside the Basic Multilingual Plane take two UTF-16 code units each.
        text = rf"regexp_replace({text}, r'[\x{{10000}}-\x{{10FFFF}}]', '..')"
    return f"length({text}) > {MAX_TEXT_LENGTH}"


def build_validation_rules(
    df: DataFrame, fields: Sequence[Field], utf16: bool = False
) -> dict[str, str]:
    """Map each reason code to the SQL condition under which a raw row violates ``fields``, in order of precedence.

    Lengths are in characters or, with ``utf16``, in the UTF-16 code units that relational databases size columns in.
    """
    rules = {}
    for field, cast_expr in zip(
        fields, build_cast_exprs(df, fields).values(), strict=True
    ):
        if field.required:
            rules[_missing_value_reason(field)] = f"{cast_expr} IS NULL"
        if field.base_type == "string":
            rules[f"long_{field.name}"] = _exceeds_max_length(cast_expr, utf16)
    return rules


def split_valid_invalid(
    df: DataFrame, fields: Sequence[Field], utf16: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows and invalid rows with a ``reason``. Both keep their raw, uncast values."""
    reason_expr = first_matching_case(build_validation_rules(df, fields, utf16))
    return df.filter(f"{reason_expr} IS NULL"), df.selectExpr(
        "*", f"{reason_expr} AS reason"
    ).filter("reason IS NOT NULL")


def get_valid_typed_rows(
    df: DataFrame, fields: Sequence[Field], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the valid rows cast to the types in ``fields``, with ``passthrough_cols`` appended."""
    return conform(split_valid_invalid(df, fields)[0], fields, trail=passthrough_cols)


def count_batch_violations(
    df: DataFrame, contract: Contract, batch_col: str
) -> DataFrame:
    """Count not-null, length and unique key violations per batch. A batch is ``accepted`` if it has none.

    A batch whose ``source`` is entirely null passes the source check, because the label is assigned during staging.
    """
    string_cols = [
        quoted(field.name) for field in contract.core if field.base_type == "string"
    ]
    rules = {
        quoted(_missing_value_reason(field)): f"{quoted(field.name)} IS NULL"
        for field in contract.core
        if field.required
    }
    rules["null_source"] = "source IS NULL"
    rules["too_long"] = " OR ".join(map(_exceeds_max_length, [*string_cols, "source"]))
    key_counts_df = (
        conform(df, contract.core, lead=[batch_col, "source"])
        .groupBy(batch_col, *map(quoted, contract.keys))
        .agg(
            F.expr("count(*) AS copies"),
            *(F.expr(f"count_if({rule}) AS {name}") for name, rule in rules.items()),
        )
    )
    has_key = " AND ".join(f"{quoted(key)} IS NOT NULL" for key in contract.keys)
    total_exprs = {name: f"sum({name})" for name in rules}
    total_exprs["null_source"] = (
        "if(sum(null_source) = sum(copies), 0, sum(null_source))"
    )
    total_exprs["duplicate_keys"] = f"sum(if({has_key}, copies - 1, 0))"
    return (
        key_counts_df.groupBy(batch_col)
        .agg(
            F.expr("sum(copies) AS row_count"),
            *(F.expr(f"{expr} AS {name}") for name, expr in total_exprs.items()),
        )
        .selectExpr("*", f"{' + '.join(total_exprs)} = 0 AS accepted")
    )
