from __future__ import annotations

import math
import re
from datetime import date, datetime
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from contractflow import FX, Contract, Field
from contractflow.functions.casts import as_type, has_fraction
from contractflow.functions.text import literal
from contractflow.operators.conform import (
    align_export,
    align_staging,
    backfill_source,
    conform,
    project,
    union_by_name,
)
from contractflow.operators.validate import split_valid_invalid
from contractflow.runtime import RUN_TIME, create_local_df
from tests.tables import collect_sorted_rows


def cast_all(spark, texts, type_name):
    df = create_local_df(spark, enumerate(texts), "place int, text string")
    return [
        value
        for _, value in collect_sorted_rows(
            df.selectExpr("place", as_type("text", type_name))
        )
    ]


@pytest.mark.parametrize(
    ("type_name", "fitting", "unfit"),
    [
        (
            "int",
            {"3": 3, "3.0": 3, " 7 ": 7, "1e3": 1000, "-2147483648": -(2**31)},
            ["x", "", "2.5", "2147483648", "1e999", "3f", None],
        ),
        (
            "float",
            {
                "1.5": 1.5,
                "+3.2": 3.2,
                ".5": 0.5,
                "7.": 7.0,
                " 1E1 ": 10.0,
                "1" + "0" * 30: 1e30,
            },
            [
                "NaN",
                "Infinity",
                "1e999",
                "1d",
                "0x1p3",
                "12,5",
                "−2",
                "1\n",
                "1 2",
                "9" * 400,
            ],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29), " 0001-01-01 ": date.min},
            [
                "2025-02-29",
                "2025",
                "2025-1-1",
                "2025-01-01T00:00",
                "0000-01-01",
                "01.02.2025",
            ],
        ),
        (
            "datetime",
            {
                "2025-03-30T02:30": datetime(2025, 3, 30, 2, 30),
                "2025-10-26T02:30:59 ": datetime(2025, 10, 26, 2, 30, 59),
            },
            [
                "2025-03-30",
                "2025-03-30 02:30",
                "2025-03-30T24:00",
                "2025-03-30T02:30:60",
                "2025-03-30T02:30Z",
            ],
        ),
    ],
)
def test_casts_convert_valid_values_and_return_null_otherwise(
    spark, type_name, fitting, unfit
):
    assert cast_all(spark, [*fitting, *unfit], type_name) == [
        *fitting.values(),
        *[None] * len(unfit),
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text("0123456789+-.eE df", max_size=7) | st.floats().map(repr),
        min_size=50,
        max_size=200,
    )
)
def test_float_cast_matches_python(spark, texts):
    def parse_float(text):
        try:
            return (
                float(text)
                if re.fullmatch(r"[0-9eE+. -]*", text) and math.isfinite(float(text))
                else None
            )
        except ValueError:
            return None

    assert cast_all(spark, texts, "float") == [parse_float(text) for text in texts]


def test_fractional_part_is_detected_before_rounding(spark):
    mantissas = [
        "0",
        "0.0",
        ".5",
        "7.",
        "0012.50",
        "1200",
        "2." + "0" * 18 + "1",
        "2." + "9" * 20,
        "9" * 17 + ".5",
    ]
    exponents = ["", "e0", "e1", "E+19", "e-2", "e-3", "e-400"]
    texts = [
        f"{sign}{mantissa}{exponent}"
        for sign in ("", " -")
        for mantissa in mantissas
        for exponent in exponents
    ]

    def make_expected_row(text):
        number = Fraction(text)
        return (
            text,
            int(number) if number.denominator == 1 and abs(number) < 2**31 else None,
            number.denominator != 1,
        )

    df = create_local_df(spark, zip([*texts, "x", "1e", "1.5e999"]), "text string")
    actual = collect_sorted_rows(
        df.selectExpr("text", as_type("text", "int"), has_fraction("text"))
    )
    assert actual == sorted(
        [
            *map(make_expected_row, texts),
            *((text, None, False) for text in ("x", "1e", "1.5e999")),
        ]
    )


def test_date_and_datetime_fields_support_custom_patterns(spark):
    fields = [
        Field("day", "date", pattern="dd.MM.yyyy"),
        Field("at", "datetime", pattern="M/d/yyyy H:mm"),
    ]
    df = create_local_df(
        spark,
        [(" 30.03.2025", "3/30/2025 2:30"), ("30.02.2025", "noon")],
        "day string, at string",
    )
    assert collect_sorted_rows(conform(df, fields)) == [
        (None, None),
        (date(2025, 3, 30), datetime(2025, 3, 30, 2, 30)),
    ]


def test_literals_and_column_names_support_special_characters(spark):
    special_text = "it's a `b`.c \\ ${env:HOME}"
    assert spark.range(1).selectExpr(literal(special_text)).first()[0] == special_text
    df = spark.range(1).selectExpr("'4' AS `a.b ``c```")
    assert conform(df, [Field("a.b `c`", "int")]).first().asDict() == {"a.b `c`": 4}


def test_conform_casts_typed_input_and_adds_missing_columns_as_typed_nulls(spark):
    df = spark.range(1).selectExpr(
        "double('inf') a",
        "2.5D b",
        "3.0D c",
        "5 d",
        "TIMESTAMP_NTZ '2025-01-02 03:04' e",
    )
    fields = list(
        map(Field, "abcdef", ["float", "int", "int", "string", "date", "datetime"])
    )
    conformed_df = conform(df, fields)
    assert collect_sorted_rows(conformed_df) == [
        (None, None, 3, "5", date(2025, 1, 2), None)
    ]
    assert conformed_df.dtypes[-1] == ("f", "timestamp_ntz")


def test_projection_and_schema_alignment(spark):
    df = spark.range(1).selectExpr(
        "'1.1' exchange_rate", "'x' other", "'USD' currency", "'2025-01-02' date"
    )
    assert project(df, FX).columns == ["exchange_rate", "currency", "date"]
    assert collect_sorted_rows(align_staging(df, FX)) == [
        ("rate service | fx", date(2025, 1, 2), "USD", None, 1.1)
    ]
    assert align_export(df, FX, RUN_TIME).columns == [
        "date",
        "dts",
        "currency",
        "base_currency",
        "exchange_rate",
    ]
    assert collect_sorted_rows(
        union_by_name(df.select("other"), df.select("currency", "other"))
    ) == [("x", None), ("x", "USD")]


def test_backfill_only_fills_all_null_batches_and_is_idempotent(spark):
    schema = "batch int, contract_id int, source string"
    df = create_local_df(
        spark, [(1, 1, None), (1, 9, None), (2, 1, None), (2, 1, "")], schema
    )
    labels = create_local_df(spark, [(1, "label")], "contract_id int, source string")
    backfilled_df = backfill_source(df, labels, "batch")
    assert collect_sorted_rows(backfilled_df, "batch", "source", "backfilled") == [
        (1, None, True),
        (1, "label", True),
        (2, None, False),
        (2, "", False),
    ]
    assert collect_sorted_rows(
        backfill_source(backfilled_df, labels, "batch"), "batch", "source"
    ) == collect_sorted_rows(backfilled_df, "batch", "source")


def test_validation_reports_first_violation_and_preserves_raw_values(spark):
    contract = Contract(
        name="c",
        source_system="s",
        fields=(Field("k", role="business_key"), Field("n", "int", nullable=False)),
    )
    emoji_key = "\U0001f327" * 200
    df = create_local_df(
        spark,
        [(None, "x"), ("k" * 256, "1"), ("", "x"), (emoji_key, "1")],
        "k string, n string",
    )
    valid_df, invalid_df = split_valid_invalid(df, contract.core)
    assert collect_sorted_rows(valid_df) == [(emoji_key, "1")]
    assert collect_sorted_rows(invalid_df, "reason", "n") == [
        ("bad_n", "x"),
        ("long_k", "1"),
        ("null_k", "x"),
    ]
    assert split_valid_invalid(df, contract.core, utf16=True)[0].isEmpty()
