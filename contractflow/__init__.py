"""Contract-driven ingestion and warehouse loading on PySpark."""

from contractflow.contract import FX, WEATHER, Contract, ContractError, Field, Location
from contractflow.runtime import build_session
from contractflow.sinks.warehouse import Warehouse

__all__ = [
    "FX",
    "WEATHER",
    "Contract",
    "ContractError",
    "Field",
    "Location",
    "Warehouse",
    "build_session",
]
