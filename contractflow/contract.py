"""Data contracts that define a feed's source, schema and destination."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CORE_ROLES = ("business_key", "attribute", "measure")
LAYER_ROLES = ("staging_only", "dbo_only")
STAGING_SCHEMA = "stg"
FINAL_SCHEMA = "dbo"
MAX_TEXT_LENGTH = 255
LABEL_SEPARATOR = " | "

# The types that a contract can declare. Any other name is treated as "string".
SPARK_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "float": DoubleType(),
    "date": DateType(),
    "datetime": TimestampNTZType(),
}


class ContractError(ValueError):
    """Raised when a contract is incomplete, or when data or tables violate it."""


@dataclass(frozen=True)
class Field:
    """A column definition. Set ``pattern`` for non-ISO dates and timestamps, e.g. ``dd.MM.yyyy``."""

    name: str
    data_type: str = "string"
    role: str = "measure"
    nullable: bool = True
    description: str | None = None
    pattern: str | None = None

    def __post_init__(self) -> None:
        if self.role not in CORE_ROLES + LAYER_ROLES:
            raise ContractError(
                f"column {self.name!r} has the unknown role {self.role!r}"
            )

    @property
    def base_type(self) -> str:
        """The declared type, lowercased and without its size, e.g. ``float`` for ``FLOAT(53)``."""
        type_name = self.data_type.partition("(")[0].lower()
        return type_name if type_name in SPARK_TYPES else "string"

    @property
    def required(self) -> bool:
        """Whether the column must be non-null. Always true for business keys, as null keys never match in a merge."""
        return not self.nullable or self.role == "business_key"

    def struct_field(self) -> StructField:
        metadata = {"comment": self.description} if self.description else {}
        return StructField(
            self.name, SPARK_TYPES[self.base_type], not self.required, metadata
        )


@dataclass(frozen=True)
class Location:
    """A location whose weather is requested in its local time zone."""

    city: str
    latitude: float
    longitude: float
    timezone: str | None = None


@dataclass(frozen=True, kw_only=True)
class Contract:
    """The source, schema and load settings of a feed."""

    name: str
    source_system: str
    fields: tuple[Field, ...]
    kind: str = "rows"
    contract_id: int = 0
    description: str | None = None

    url: str | None = None
    date_start: date | None = None
    date_end: date | None = None
    locations: tuple[Location, ...] = ()
    base_currency: str | None = None
    currencies: tuple[str, ...] = ()
    frequency: str = "D"

    medium: str = "DB"
    table: str | None = None
    staging_schema: str | None = STAGING_SCHEMA
    final_schema: str | None = FINAL_SCHEMA
    truncate_before_load: bool = True
    # Number of key buckets per monthly partition of a new final table. A load rewrites only the affected buckets.
    buckets_per_month: int = 4
    merge_procedure: str | None = None
    csv_file: str | None = None

    @property
    def core(self) -> tuple[Field, ...]:
        """Business keys, attributes and measures, in that order. Duplicate names keep their first definition."""
        fields_by_name: dict[str, Field] = {}
        for field in self.fields:
            if field.role in CORE_ROLES:
                fields_by_name.setdefault(field.name, field)
        return tuple(
            sorted(
                fields_by_name.values(), key=lambda field: CORE_ROLES.index(field.role)
            )
        )

    @property
    def key_fields(self) -> tuple[Field, ...]:
        return tuple(field for field in self.core if field.role == "business_key")

    @property
    def keys(self) -> list[str]:
        return [field.name for field in self.key_fields]

    @property
    def values(self) -> list[str]:
        """Names of the attribute and measure columns, which a merge updates."""
        return [field.name for field in self.core if field.role != "business_key"]

    @property
    def label(self) -> str:
        """The source label that identifies this feed's staged rows."""
        return self.source_system + LABEL_SEPARATOR + self.name

    @property
    def schema(self) -> StructType:
        return StructType([field.struct_field() for field in self.core])

    @property
    def exports_csv(self) -> bool:
        """Whether the output is CSV rather than tables. Raises ``ContractError`` for an unknown medium."""
        medium = self.medium.upper()
        if medium not in ("DB", "CSV"):
            raise ContractError(
                f"contract {self.name!r} has the unknown medium {self.medium!r}"
            )
        return medium == "CSV"

    def require(self, *settings: str) -> None:
        """Raise ``ContractError`` if any of the named settings is missing or empty."""
        missing = [name for name in settings if not getattr(self, name)]
        if missing:
            raise ContractError(f"contract {self.name!r} lacks {', '.join(missing)}")

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> Contract:
        """Build a contract from parsed JSON or YAML."""
        settings = dict(config)
        settings["fields"] = tuple(
            Field(**field) for field in settings.get("fields", ())
        )
        settings["locations"] = tuple(
            Location(**location) for location in settings.get("locations", ())
        )
        settings["currencies"] = tuple(settings.get("currencies", ()))
        for key in ("date_start", "date_end"):
            if isinstance(settings.get(key), str):
                settings[key] = date.fromisoformat(settings[key])
        return cls(**settings)


# Schema shared by all daily weather feeds. Variable names match the weather API.
WEATHER = Contract(
    name="weather",
    kind="weather",
    source_system="weather service",
    table="weather_facts",
    csv_file="exports/weather.csv",
    fields=(
        Field("city", "string", "business_key", nullable=False),
        Field("date", "date", "business_key", nullable=False),
        Field("weather_code", "int", "attribute"),
        Field("temperature_2m_max", "float"),
        Field("temperature_2m_min", "float"),
        Field("temperature_2m_mean", "float"),
        Field("precipitation_sum", "float"),
        Field("rain_sum", "float"),
        Field("snowfall_sum", "float"),
        Field("sunrise", "datetime"),
        Field("sunset", "datetime"),
        Field("daylight_duration", "float"),
        Field("wind_speed_10m_max", "float"),
        Field("wind_gusts_10m_max", "float"),
    ),
)

# Schema shared by all exchange-rate feeds.
FX = Contract(
    name="fx",
    kind="fx",
    source_system="rate service",
    table="fx_facts",
    csv_file="exports/fx.csv",
    fields=(
        Field("date", "date", "business_key", nullable=False),
        Field("currency", "string", "business_key", nullable=False),
        Field("base_currency", "string", "attribute", nullable=False),
        Field("exchange_rate", "float"),
    ),
)
