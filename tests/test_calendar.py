from __future__ import annotations

import calendar as gregorian
from datetime import date

import pytest

from contractflow.functions.dates import calendar_columns


def test_rejects_invalid_week_start():
    with pytest.raises(ValueError, match="week_start"):
        calendar_columns("day", week_start=0)
