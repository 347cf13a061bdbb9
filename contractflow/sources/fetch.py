"""Calling a service from all executors at once."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from contractflow.functions.text import quote_identifiers
from contractflow.runtime import to_struct_type
from contractflow.sources import transport as task_code
from contractflow.sources.transport import (
    RetryingClient,
    FetchPolicy,
    RecordedTransport,
    Transport,
)

# Sending this one module along with the tasks means that executors don't need the package installed.
cloudpickle.register_pickle_by_value(task_code)

RESPONSE_SCHEMA = "calls int, fetched_at timestamp_ntz, http_status int, body string"


def fetch(
    requests: DataFrame,
    transport: Transport,
    policy: FetchPolicy,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add each request's final answer. Columns in ``drop`` are for the transport only.

    Every action on the result calls the service again, so write it to a table and read from there.
    """
    if policy.connections:
        requests = requests.repartition(policy.connections)
    schema = StructType(
        [*requests.drop(*drop).schema, *to_struct_type(RESPONSE_SCHEMA)]
    ).toNullable()
    return requests.mapInArrow(
        partial(RetryingClient(transport, policy).answer_all, to_arrow_schema(schema)),
        schema,
    )


def group_recorded_responses(
    recorded: DataFrame, request: Sequence[str], order: Sequence[str], max_calls: int
) -> DataFrame:
    """Each request's ``tape``: its recorded answers in ``order``, but only those that ``max_calls`` can reach."""
    turn = f"row_number() OVER (PARTITION BY {quote_identifiers(request)} ORDER BY {quote_identifiers(order)}) AS turn"
    return (
        recorded.selectExpr("*", turn)
        .where(f"turn <= {max_calls}")
        .groupBy(*request)
        .agg(
            F.expr(
                f"sort_array(collect_list(struct({quote_identifiers(order)}, delay_ms, http_status, body))) AS tape"
            )
        )
    )


def replay(
    responses: DataFrame, request: Sequence[str], max_calls: int = 3
) -> DataFrame:
    """Run the fetch against landed answers, each held once, to see what a retry policy would have made of them."""
    requests = group_recorded_responses(
        responses.withColumn("delay_ms", F.lit(0)),
        request,
        ["fetched_at", "response_id"],
        max_calls,
    )
    policy = FetchPolicy(max_calls=max_calls, backoff_seconds=0, connections=None)
    answers = fetch(
        requests.selectExpr("*", "tape.response_id AS response_ids"),
        RecordedTransport(),
        policy,
        ["tape"],
    )
    return answers.selectExpr(
        "* EXCEPT (response_ids, fetched_at)", "response_ids[calls - 1] AS response_id"
    )
