"""Tests for the JDBC sink, using a Derby database embedded in the Spark process."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

import pytest

from contractflow import Field
from contractflow.jobs.feed import run_contract
from contractflow.runtime import RUN_TIME, to_struct_type, create_local_df
from contractflow.sinks.database import Database
from tests.feeds import LATER, SALES_CONTRACT, example, make_fake_weather_service
from tests.tables import collect_sorted_rows

OPENED_AT = datetime(2025, 3, 30, 2, 30)
DETAILED_SALES_CONTRACT = replace(
    SALES_CONTRACT,
    source_system="O'Till",
    fields=(*SALES_CONTRACT.fields, Field("note"), Field("opened", "datetime")),
)


@pytest.fixture
def database(spark):
    return Database.configured(spark)


def test_reload_recovers_from_duplicates_inserted_by_task_retry(
    spark, database, monkeypatch
):
    original_insert, attempts = Database._insert, []

    def insert_with_retry(self, name, df):
        attempts.append(name)
        original_insert(self, name, df.union(df.limit(2)) if len(attempts) == 1 else df)

    monkeypatch.setattr(Database, "_insert", insert_with_retry)
    database.ensure_table("stg", "t", to_struct_type("id bigint"))
    assert database.reload("stg", "t", spark.range(5)) == 5
    assert collect_sorted_rows(database.read("stg", "t", split_by="id")) == [
        (n,) for n in range(5)
    ]


def test_failed_statement_rolls_back_transaction(database):
    database.ensure_table("stg", "t", to_struct_type("id int NOT NULL"))
    with pytest.raises(Exception, match="NULL"):
        database.execute(
            'INSERT INTO "stg"."t" VALUES (1)', 'INSERT INTO "stg"."t" VALUES (NULL)'
        )
    assert database.read("stg", "t").isEmpty()


def test_run_contract_loads_into_database(warehouse, database):
    contract = replace(example("fx_daily"), medium="DB")
    for run_time in (RUN_TIME, LATER):
        final_df = run_contract(
            warehouse, contract, run_time, offline=True, database=database
        )
        assert collect_sorted_rows(final_df, "ID", "load_dts") == [
            (row_id, run_time) for row_id in range(1, 63)
        ]


def test_weather_contract_also_loads_calendar_table(warehouse, database, tmp_path):
    service = make_fake_weather_service(tmp_path / "calls")
    assert (
        run_contract(
            warehouse, example("weather_ports"), RUN_TIME, service, database=database
        ).count()
        == 4
    )
    assert (
        collect_sorted_rows(database.read("dbo", "calendar_days"))
        == collect_sorted_rows(warehouse.calendar().read())
        != []
    )


def test_jvm_timezone_never_shifts_timestamps(request, spark):
    timezone_cls = spark._jvm.java.util.TimeZone
    request.addfinalizer(
        lambda: timezone_cls.setDefault(timezone_cls.getTimeZone("UTC"))
    )
    timezone_cls.setDefault(timezone_cls.getTimeZone("America/New_York"))
    with pytest.raises(RuntimeError, match="times would shift"):
        Database.embedded(spark)
    assert timezone_cls.getDefault().getID() == "America/New_York"

    timezone_cls.setDefault(timezone_cls.getTimeZone("UTC"))
    database = Database.embedded(spark)
    timestamps = [(datetime(2025, 3, 9, 2, 30),), (datetime(2025, 11, 2, 5, 30),)]
    df = create_local_df(spark, timestamps, "at timestamp_ntz")
    database.ensure_table("stg", "t", df.schema)
    database.reload("stg", "t", df)
    assert collect_sorted_rows(database.read("stg", "t")) == timestamps


def test_create_statement_uses_sql_server_types(spark):
    schema = to_struct_type(
        "ID int NOT NULL, city string NOT NULL, rain double, sunrise timestamp_ntz"
    )
    assert Database(spark, "jdbc:sqlserver://db.example").create_statement(
        "dbo", "t", schema, "ID"
    ) == (
        'CREATE TABLE "dbo"."t" ("ID" INT IDENTITY(1,1) PRIMARY KEY, "city" NVARCHAR(255) NOT NULL, '
        '"rain" FLOAT, "sunrise" DATETIME)'
    )
