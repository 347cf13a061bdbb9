from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from contractflow import WEATHER, Contract, ContractError, Field
from contractflow.sources.registry import Registry
from tests.feeds import example


def test_schema_orders_fields_by_role_and_keeps_first_duplicate():
    fields = (
        Field("amount", "float"),
        Field("note", role="attribute"),
        Field("source", role="staging_only"),
        Field("shop", role="business_key"),
        Field("amount", "string"),
    )
    contract = Contract(name="sales", source_system="Till", fields=fields)
    assert (
        contract.schema.simpleString()
        == "struct<shop:string,note:string,amount:double>"
    )
    assert (contract.keys, contract.values, contract.label) == (
        ["shop"],
        ["note", "amount"],
        "Till | sales",
    )
    assert not contract.schema["shop"].nullable


@pytest.mark.parametrize(
    ("declared", "base"),
    [
        ("FLOAT(53)", "float"),
        ("Int", "int"),
        ("bit", "string"),
        ("decimal(9,2)", "string"),
    ],
)
def test_base_type_ignores_case_and_size(declared, base):
    assert Field("x", declared).base_type == base


def test_rejects_unknown_role_and_medium():
    with pytest.raises(ContractError, match="role"):
        Field("x", role="key")
    with pytest.raises(ContractError, match="XLSX"):
        assert replace(WEATHER, medium="XLSX").exports_csv
    assert replace(WEATHER, medium="Csv").exports_csv


def test_contracts_round_trip_through_registry(spark):
    weather = replace(example("weather_ports"), contract_id=1)
    fx = replace(example("fx_daily"), contract_id=2)
    registry = Registry.of(spark, weather, fx)
    assert fx.date_end == date(2025, 1, 31)
    for contract in (weather, fx):
        loaded = registry.contract(contract.contract_id)
        assert loaded.schema == contract.schema
        assert replace(loaded, fields=()) == replace(contract, fields=())
    with pytest.raises(ContractError, match="no contract 3"):
        registry.contract(3)
    with pytest.raises(ContractError, match="own contract_id"):
        Registry.of(spark, weather, weather)
