from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from contractflow.llm.scratch import BROADCAST_SETTING


@pytest.fixture
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins to exercise the plans used when lookup tables are too large to broadcast."""
    config_keys = BROADCAST_SETTING, "spark.sql.autoBroadcastJoinThreshold"
    for key in config_keys:
        spark.conf.set(key, "-1")
    yield
    for key in config_keys:
        spark.conf.unset(key)
