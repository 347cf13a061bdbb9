"""Reference implementations of each job and report, in plain DuckDB SQL over the input tables.

The statements live in the ``sql`` directory next to the code they describe. They favor clarity over scalability, and
the tests compare their results with Spark's. A ``{{name}}`` placeholder includes the text of another SQL file.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_statement(name: str) -> str:
    """Load the named SQL statement, expanding includes recursively."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: load_statement(match[1]),
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def get_omitted_columns(name: str) -> list[str]:
    """Return the result columns that a statement omits because their values are arbitrary, such as generated IDs."""
    return re.findall(r"^-- Leaves out (\w+)", load_statement(name), re.MULTILINE)


def has_exact_statement(name: str) -> bool:
    return has_statement(name) and not get_omitted_columns(name)
