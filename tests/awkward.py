"""Small input tables covering a wide range of edge cases and malformed data.

All names, addresses and malformed strings are synthetic. Values are sampled from short lists to produce duplicate
keys and tied timestamps.
"""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta
from random import Random

from contractflow import FX, WEATHER

CITIES = [
    *["Hot"] * 8,
    *(
        "hot",
        "Hot ",
        " Hot",
        "HOT  ",
        "",
        "Åre",
        "A\u030are",
        "ÅRE",
        'a,"b"',
        "two\nlines",
        "cr\r\nlf",
        "back\\slash",
    ),
    *("#1", "null", "x" * 255, "x" * 256, "\U0001f327" * 200, "\uff21", "\U00010000"),
]
CURRENCIES = [
    "USD",
    "USD",
    "GBP",
    "EUR",
    "usd",
    "AAA",
    "BBB",
    "CCC",
    "DDD",
    "",
    "Z" * 256,
]
NUMBER_STRINGS = [
    *["1.5"] * 12,
    *(
        None,
        "",
        " ",
        " 2.5 ",
        "+3.2",
        ".5",
        "7.",
        "1e1",
        "1.50",
        "-0.0",
        "0",
        "1e999",
        "-1E-999",
        "NaN",
        "inf",
        "1d",
    ),
    *("0x1F", "12,5", "−2", "\u0663", ".", "1e", "1.5\n", "9" * 400),
]
WEATHER_CODE_STRINGS = [
    *["3"] * 40,
    None,
    "3.0",
    " 61 ",
    "1e1",
    "2147483647",
    "-2147483648",
    "2147483648",
    "x",
    "2.5",
    "1e999",
]
TIMESTAMP_STRINGS = [
    *["2025-12-01T07:42"] * 10,
    *(
        None,
        "",
        "2025-03-30T02:30",
        "2025-10-26T02:30:15",
        " 2025-12-01T07:42 ",
        "2025-12-01T24:00",
        "2025-12-01",
    ),
    *(
        "2025-12-01 07:42",
        "2025-02-30T07:42",
        "2025-12-01T07:42:60",
        "2025-12-01T07:42Z",
        "2025-12-01T7:42",
    ),
]
DAYS = [date(2025, 12, day) for day in range(1, 5)] + [
    date(2024, 2, 29),
    date(2024, 12, 30),
    date(2026, 1, 1),
]
DATE_STRINGS = [
    *map(str, DAYS * 3),
    None,
    "",
    " 2025-12-01 ",
    "2025-02-30",
    "2025-1-1",
    "2025",
    "2025-12-01T00:00",
]
MEASURES = [
    *[0.0] * 6,
    0.5,
    1.0,
    1.5,
    1.5,
    -0.0,
    -3.0,
    21.25,
    90000.0,
    None,
    math.nan,
    math.inf,
    -math.inf,
]
TIMESTAMPS = [
    datetime(2025, 3, 30, 1, 50),
    datetime(2025, 11, 30, 23, 50),
    datetime(2025, 12, 31, 23, 50),
]
MALFORMED_BODIES = [
    *(None, "", "null", "3", "[]", "{}", "{}{}", "<html>", "{'data': 1}"),
    '[{"daily": {"time": []}}]',
    '{"daily": {"time": []}} x',
    '{"daily": {',
    '{"daily": null}',
    '{"daily": [1]}',
    '{"daily": "{}"}',
    '{"Daily": {"time": []}}',
    '{"daily": {}}',
    '{"daily": {"time": "2025-12-01"}}',
    '{"daily": {"time": null}}',
    '{"daily": {"time": [], "unit": "mm"}}',
    '{"daily": {"time": ["2025-12-01"], "rain_sum": []}}',
    '{"daily": {"rain_sum": null, "time": []}}',
    '{"data": {}}',
    '{"data": []}',
    '{"data": {"observations": {}}}',
    '{"data": {"observations": null}}',
]
JSON_TOKENS = ["1.50", "-2", "1E2", "0.1e1", "true", "null", "12345678901234567890"]
SOURCE_SYSTEMS = ["Alpha", "alpha", "Beta", "Gamma | Ltd", ""]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    pick = rng.choice

    def random_timestamp() -> datetime:
        return pick(TIMESTAMPS) + timedelta(
            minutes=10 * rng.randrange(14), microseconds=pick([0, 0, 0, 1, 999_999])
        )

    def random_date() -> date:
        return pick(
            [date(2024, 2, 20), date(2025, 2, 20), date(2025, 11, 25)]
        ) + timedelta(rng.randrange(14))

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.sample(rows, len(rows) // 5) + rows[:1] * 20
        return rng.sample(rows, len(rows))

    def random_raw_value(name: str) -> str | None:
        return pick(
            WEATHER_CODE_STRINGS
            if name == "weather_code"
            else TIMESTAMP_STRINGS if name.startswith("sun") else NUMBER_STRINGS
        )

    def random_json_value(name: str) -> str:
        return pick([json.dumps(random_raw_value(name)), pick(JSON_TOKENS)])

    def make_weather_body() -> str:
        size = pick([0, 1, 2, 4])
        daily = {
            name: [random_json_value(name) for _ in range(size)]
            for name in rng.sample(WEATHER.values, 8)
        }
        daily["time"] = [json.dumps(pick(DATE_STRINGS)) for _ in range(size)]
        daily[pick(["station_note", "city", "Rain_sum", "a.b"])] = [
            json.dumps(pick(CITIES)) for _ in range(size)
        ]
        return (
            '{"daily": {'
            + ",\n ".join(f'"{name}": [{", ".join(v)}]' for name, v in daily.items())
            + "}}"
        )

    def make_fx_body() -> str:
        well_formed = [
            {
                "seriesKey": {"CURRENCY": pick(CURRENCIES)},
                "obsDimension": pick(DATE_STRINGS),
                "obsValue": value,
            }
            for value in [1.25, 0, -1, *rng.sample(NUMBER_STRINGS, 4)]
        ]
        malformed = [
            None,
            7,
            {},
            {"seriesKey": "USD"},
            {"seriesKey": {"CURRENCY": "USD"}, "obsValue": [1]},
        ]
        return json.dumps(
            {
                "data": {
                    "observations": rng.sample(well_formed + malformed, pick([0, 3, 8]))
                }
            }
        )

    def make_responses(make_body: object) -> list[dict]:
        return add_duplicates(
            [
                {
                    "response_id": i,
                    "contract_id": pick([1, 1, 2, rng.randrange(42)]),
                    "city": pick([None, *CITIES]),
                    "latitude": pick([1.5, None]),
                    "longitude": 2.5,
                    "start_date": DAYS[0],
                    "end_date": DAYS[1],
                    "fetched_at": random_timestamp(),
                    "http_status": pick(
                        [*[200] * 9, None, 204, 404, 429, 500, 599, 600]
                    ),
                    "body": pick([make_body(), make_body(), pick(MALFORMED_BODIES)]),
                }
                for i in range(400)
            ]
        )

    contracts = [
        {
            "contract_id": i,
            "contract_name": pick([f"feed {i}"] * 5 + ["shared", "n" * 250]),
            "feed_kind": pick(["weather", "weather", "fx", "fx", "Weather"]),
            "source_system": pick(SOURCE_SYSTEMS),
            "contract_url": pick(["https://weather.example/a"] * 5 + ["", None]),
            "medium": pick(["DB", "db", "CSV", "Csv", None, "DB ", ""]),
            "staging_schema": pick(["stg"] * 4 + ["STG", "dbo", "landing", None]),
            "final_schema": pick(["dbo"] * 4 + ["DBO", "stg", "mart", None]),
            "table_name": pick(["T1", "T1", "t1", "T2", "T3", "", None]),
            "truncate_before_load": pick([True, False, None]),
            "data_csv_file": pick(["exports/a.csv"] * 4 + ["", None]),
            "date_start": pick(
                [
                    date(2024, 2, 1),
                    date(2025, 11, 28),
                    date(2025, 12, 2),
                    date(2026, 1, 12),
                    None,
                ]
            ),
            "date_end": pick(
                [
                    date(2025, 12, 2),
                    date(2026, 1, 10),
                    date(2026, 2, 1),
                    date(2026, 2, 1),
                    None,
                ]
            ),
            "base_currency": pick(["EUR"] * 4 + ["USD", "", "a/%s", None]),
            "currencies": pick(
                [None, [], [None], *[rng.choices([None, *CURRENCIES], k=7)] * 8]
            ),
            "frequency": pick(["D", "M", "", None]),
        }
        for i in range(1, 40)
    ]
    extra_columns = [
        "id",
        "ID",
        "city",
        "latitude",
        "time",
        "station_note",
        "rain_sum",
        "a.b",
    ]
    columns = [
        {
            "contract_id": i,
            "ordinal": 3 * ordinal,
            "column_name": name,
            "column_role": pick(
                [role] * 8 + ["attribute", "business_key", "staging_only"]
            ),
            "data_type": pick(
                [data_type] * 6
                + [data_type.upper(), "string", "int(4)", "date", "bit", "float (53)"]
            ),
            "is_nullable": pick([True] * 9 + [False]),
        }
        for i in range(1, 38)
        for ordinal, (name, role, data_type) in enumerate(
            [
                (field.name, field.role, field.data_type)
                for field in pick([WEATHER, WEATHER, FX]).core
            ]
            + [(name, "attribute", "string") for name in rng.sample(extra_columns, 2)]
        )
    ]
    coordinates = [
        (48.2, 16.37),
        (0.0, 179.998),
        (0.0, -179.998),
        (89.999, 0.0),
        (89.999, 170.0),
        (48.5, 16.5),
    ]
    locations = [
        {
            "location_id": i,
            "contract_id": rng.randrange(42),
            "city": pick([None, "Elsewhere", *CITIES]),
            "latitude": pick(
                [latitude] * 2
                + [latitude + rng.uniform(-0.05, 0.05)] * 8
                + [None, math.nan, 91.0]
            ),
            "longitude": pick(
                [longitude] * 2 + [longitude + rng.uniform(-0.05, 0.05)] * 8 + [None]
            ),
            "timezone": pick(["Europe/Vienna"] * 6 + ["", None]),
        }
        for i, (latitude, longitude) in enumerate(rng.choices(coordinates, k=300))
    ]
    weather_raw = [
        {
            "row_id": 7 * i - 20,
            "batch_id": pick([0, rng.randrange(150)]),
            "contract_id": pick([1, rng.randrange(42)]),
            "received_at": random_timestamp(),
            "source": pick([None, None, None, "", "a | b", "a | b", "s" * 256]),
            "city": pick([None, *CITIES]),
            "date": pick(DATE_STRINGS),
            **{
                name: random_raw_value(name)
                for name in pick([WEATHER.values, ["weather_code"]])
            },
        }
        for i in range(700)
    ]
    float_columns = [field.name for field in WEATHER.core if field.base_type == "float"]
    weather_facts = [
        {
            "id": 3 * i + 5,
            "city": pick(CITIES),
            "date": random_date(),
            "weather_code": pick([None, 1, 3, 3]),
            **pick(
                [
                    {},
                    *[
                        {
                            "sunrise": random_timestamp(),
                            "sunset": random_timestamp(),
                            **{name: pick(MEASURES) for name in float_columns},
                        }
                    ]
                    * 9,
                ]
            ),
            "load_dts": random_timestamp(),
            "source_id": pick([1, 2, 5, -1]),
        }
        for i in range(1200)
    ]
    weather_facts += [
        {
            **pick(weather_facts),
            "id": 3 * i + 6,
            "city": "Steady",
            "date": date(2023, 12, 1) + timedelta(i),
            "precipitation_sum": pick([0.0, 0.99] * 10 + MEASURES),
        }
        for i in rng.sample(range(520), 500)
    ]
    fx_facts = [
        {
            "id": 2 * i + 1,
            "date": random_date(),
            "currency": currency,
            "base_currency": "EUR" if currency == "USD" else pick(["EUR", *CURRENCIES]),
            "exchange_rate": pick(
                [rng.uniform(0.9, 1.2)] * 25 + [0.0, -1.0, None, math.nan, math.inf]
            ),
            "load_dts": random_timestamp(),
            "source_id": pick([1, 4, 6]),
        }
        for i, currency in enumerate(rng.choices(CURRENCIES, k=900))
    ]
    steps = [
        "JOB START",
        "JOB END",
        "STAGING LOADED",
        "STAGING LOADED",
        "BATCH RECEIVED",
        "job start",
        "",
        "\nlate",
    ]
    logs = [
        {
            "log_id": i,
            "execution_date": random_timestamp(),
            "level": pick(["INFO", "WARN", "warn", "ERROR", "Error", "WARN "]),
            "contract_name": pick(
                [None, "shared", "shared", "", f"feed {rng.randrange(6)}"]
            ),
            "source_system": pick([None, *SOURCE_SYSTEMS]),
            "step": pick([*steps, f"Row {i} of 7\r\nat 3", f"Code \u0663{i}"]),
            "row_count": pick([None, 0, 1, 2, 4, 5, 10, -3]),
        }
        for i in range(700)
    ]
    years = (1582, 1900, 2000, 2011, 2020, 2024, 2028)
    days = ((1, 1), (2, 28), (10, 10), (12, 30), (12, 31))
    boundary_times = [
        None,
        *(datetime(year, *day, 23, 59) for year in years for day in days),
    ]
    sources = {4: "Alpha", 1: "Alpha", 2: "Beta"}
    calendar = sorted({random_date() for _ in range(30)})
    return {
        "feed_contracts": contracts,
        "feed_locations": locations,
        "contract_columns": columns,
        "catalog_columns": [
            {
                "table_schema": schema,
                "table_name": table,
                "column_name": name,
                "ordinal": ordinal,
                "data_type": pick(["float", "FLOAT", "nvarchar", "date"]),
                "is_nullable": pick(["YES", "YES", "NO", "yes"]),
            }
            for schema, table in (
                ("stg", "T1"),
                ("dbo", "T1"),
                ("DBO", "T2"),
                ("mart", "T3"),
            )
            for ordinal, name in enumerate(
                rng.sample([*WEATHER.schema.names, "ID"], 12)
            )
        ],
        "weather_responses": make_responses(make_weather_body),
        "fx_responses": make_responses(make_fx_body),
        "weather_raw": add_duplicates(weather_raw),
        "weather_facts": weather_facts,
        "fx_facts": fx_facts,
        "run_logs": logs,
        "source_systems": [
            {"source_id": n, "source_system": name} for n, name in sources.items()
        ],
        "calendar_days": [
            {"date_id": day, "year": pick([None, day.year])} for day in calendar
        ],
        "orders": [
            {"o_orderkey": i, "o_orderdate": time}
            for i, time in enumerate(boundary_times)
        ],
        "lineitem": [
            {
                "l_orderkey": 1,
                "l_quantity": pick(MEASURES),
                "l_shipdate": pick(boundary_times),
            }
            for _ in range(90)
        ],
        "events": [
            {
                "event_id": i // 2,
                "ts": pick(
                    [
                        None,
                        *[
                            datetime.combine(
                                random_date() + timedelta(pick([0, 8])),
                                datetime.max.time(),
                            )
                        ]
                        * 5,
                    ]
                ),
                "value": pick(MEASURES),
            }
            for i in range(120)
        ],
    }
