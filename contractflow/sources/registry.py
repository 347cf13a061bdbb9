"""The feed registry, which stores contracts as tables so that one job can process any number of them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.contract import (
    CORE_ROLES,
    LAYER_ROLES,
    Contract,
    ContractError,
    Field,
    Location,
)
from contractflow.functions.casts import base_type
from contractflow.functions.text import literals
from contractflow.runtime import create_local_df
from contractflow.sources.tables import SCHEMAS, read_table

MEDIUM = "upper(coalesce(medium, 'DB'))"
LISTED_CURRENCIES = "array_distinct(array_compact(currencies))"
VALUE_ROLES = CORE_ROLES[1:]

# Maps each feed_contracts column, in table order, to its contract setting.
_COLUMN_TO_SETTING = {
    "contract_id": "contract_id",
    "contract_name": "name",
    "feed_kind": "kind",
    "source_system": "source_system",
    "description": "description",
    "contract_url": "url",
    "medium": "medium",
    "staging_schema": "staging_schema",
    "final_schema": "final_schema",
    "table_name": "table",
    "truncate_before_load": "truncate_before_load",
    "data_csv_file": "csv_file",
    "date_start": "date_start",
    "date_end": "date_end",
    "base_currency": "base_currency",
    "currencies": "currencies",
    "frequency": "frequency",
}
_DEFAULT_IF_NULL_SETTINGS = ("medium", "truncate_before_load", "frequency")


@dataclass(frozen=True)
class Registry:
    contracts: DataFrame
    locations: DataFrame
    columns: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Registry:
        table_names = ("feed_contracts", "feed_locations", "contract_columns")
        return cls(*(read_table(spark, data_dir, name) for name in table_names))

    @classmethod
    def of(cls, spark: SparkSession, *contracts: Contract) -> Registry:
        """Build a registry from contracts declared in code."""
        if len({contract.contract_id for contract in contracts}) < len(contracts):
            raise ContractError("each contract of a registry needs its own contract_id")
        contract_rows = [
            [getattr(contract, name) for name in _COLUMN_TO_SETTING.values()]
            for contract in contracts
        ]
        contract_locations = [
            (contract.contract_id, location)
            for contract in contracts
            for location in contract.locations
        ]
        location_rows = [
            (
                location_id,
                contract_id,
                location.city,
                location.latitude,
                location.longitude,
                location.timezone,
            )
            for location_id, (contract_id, location) in enumerate(contract_locations, 1)
        ]
        column_rows = [
            (
                contract.contract_id,
                ordinal,
                field.name,
                field.role,
                field.data_type,
                not field.required,
            )
            for contract in contracts
            for ordinal, field in enumerate(contract.core, 1)
        ]
        return cls(
            create_local_df(spark, contract_rows, SCHEMAS["feed_contracts"]),
            create_local_df(spark, location_rows, SCHEMAS["feed_locations"]),
            create_local_df(spark, column_rows, SCHEMAS["contract_columns"]),
        )

    def contract(self, contract_id: int) -> Contract:
        """Load a registered feed as a ``Contract`` so that it can be run on its own."""
        contract_filter = f"contract_id = {int(contract_id)}"
        row = self.contracts.filter(contract_filter).first()
        if row is None:
            raise ContractError(f"there is no contract {contract_id}")
        settings = {
            name: row[column]
            for column, name in _COLUMN_TO_SETTING.items()
            if row[column] is not None or column not in _DEFAULT_IF_NULL_SETTINGS
        }
        columns = self.columns.filter(
            f"{contract_filter} AND column_role IN ({literals(CORE_ROLES + LAYER_ROLES)})"
        )
        fields = columns.orderBy("ordinal").select(
            "column_name", "data_type", "column_role", "is_nullable"
        )
        locations = (
            self.locations.filter(contract_filter)
            .orderBy("location_id")
            .select("city", "latitude", "longitude", "timezone")
        )
        return Contract(
            **{**settings, "currencies": tuple(row.currencies or ())},
            fields=tuple(Field(*field) for field in fields.collect()),
            locations=tuple(Location(*location) for location in locations.collect()),
        )


def get_declared_columns(
    columns: DataFrame, roles: Sequence[str] = CORE_ROLES
) -> DataFrame:
    """Return one row per contract and column name, keeping the first declaration of a duplicated name."""
    first_declaration = f"min(struct(ordinal, column_role, {base_type('data_type')} AS base_type, is_nullable)) AS first"
    return (
        columns.filter(f"column_role IN ({literals(roles)})")
        .groupBy("contract_id", "column_name")
        .agg(F.expr(first_declaration))
        .select("contract_id", "column_name", "first.*")
    )
