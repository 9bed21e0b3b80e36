"""Small input tables covering edge cases. All content, including the corrupted text, is synthetic test data."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from orderloom.queries.inputs import TABLES
from orderloom.sources.schemas import ORDERS

FIRST_DAY = date(2022, 12, 20)
LAST_DAY = date(2025, 1, 10)
COUNTRIES = ["US", "US", "US", "DE", "DE", "de", " DE", "NA", "", None]
PRODUCTS = [
    "Lamp",
    "Lamp",
    "Lamp",
    "lamp",
    "Lamp ",
    "Café",
    "Cafe\u0301",
    "Mug, \U0001f600 ½",
    "",
    None,
]
EDGE_CASE_AMOUNTS = [None, nan, inf, -inf, 0.0, -0.0, -12.5]

CSV_HEADER = ",".join(ORDERS.names)
CSV_ROW = "1,Ann,2024-01-01,US,West,Lamp,2,1.5,3.0,3.0"

FILES = {
    "orders/a/plain.csv": f"{CSV_HEADER}\n{CSV_ROW}\n2,Bo,2024-01-02,DE,Nord,Lamp,1,2,2,2.5\n",
    "orders/b/plain.csv": f"{CSV_HEADER}\r\n{CSV_ROW}\r\n3,Cy,2024-01-20,DE,Nord,lamp,1,2,2,1e3",
    "orders/c/plain.csv": f"{CSV_HEADER}\n,,,,,,,,,\n",
    "orders/c/Plain.csv": f"\ufeff{CSV_HEADER}\n{CSV_ROW}\n",
    "orders/a/repeats.csv": f'{CSV_HEADER}\n{CSV_ROW}\n"1"{CSV_ROW[1:]}\n\n \t\n{CSV_ROW},\n{CSV_ROW}\n1,NA\n1,"null",,\n{CSV_HEADER}\n',
    "orders/a/quoted.csv": f'{CSV_HEADER}\n4,"Di, ""D""\r\n\nEve",2024-02-30,US,5" wide,"La"mp,+7,.5,5.,1e999\n',
    "orders/a/reordered.csv": ",".join(reversed(ORDERS.names))
    + "\n"
    + ",".join(reversed(CSV_ROW.split(","))),
    "orders/a/drift.csv": "order_id,Country,order_date,total_amount,total_amount,\nA-1,US,2024-03-01,7,8,x\n",
    "orders/a/types.csv": (
        "big,huge,flag,day,padded,blank,year_zero,digits\n"
        "9223372036854775807,9223372036854775808,TRUE,2024-02-29, 1,,0000-01-01,\u0661\n"
        "-0,1,fAlse,1999-12-31,2,NaN,2024-01-01,1\n"
    ),
    "orders/a/odd names.csv": 'a.b,`c`,"d,e",object_name,it\'s,${x},load_batch,_key\n1,2,3,4,5,6,7,8\n',
    "orders/a/broken.csv": f'{CSV_HEADER}\n{CSV_ROW}\n5,"never closed""\n',
    "orders/a/lost.csv": None,
    "orders/a/empty.csv": "",
    "orders/a/blank.csv": "\n  \r\n\t",
    "orders/a/header only.csv": CSV_HEADER,
    "orders/a/overlong.csv": "a,b\n1,2,3\n1,2,,y\n",
    "orders/a/one_column.csv": 'a\n""\n" "\nx\ry\nx\r',
    "orders/a/.csv": "a\n1\n",
    "orders/a/..csv": "a\n2\n",
    "orders/a/_hidden.csv": "a\n3\n3\n",
    "orders/a/2024-sales.v1.csv": "a\n4\n",
    "orders/a/\U0001f600é.csv": "a\n5\n",
    "orders/a/\uff5eé.csv": "a\n6\n",
    "orders/a/upper.CSV": "a\n7\n",
    "orders/placeholder/": "",
    "top.csv": "a\n8\n",
    "lookups/country_lookup.csv": "country_name,country_code\nNamibia,NA\nOne,01\nOne,01\nUno,01\n",
    "lookups/old/product_catalog.csv": "product,category\nLamp,Old\n",
    "lookups/product_catalog.csv": "product,category\n007,1.50\n",
    "lookups/changes/1.csv": "product,category,price\nLamp,A,1\nLamp,B,2\nLamp,A,1\nNew,C,cheap\nlamp,,3\n",
    "lookups/changes/2.csv": "category,product\nD,Café\n",
    "lookups/changes/3.csv": "product,category,price\nCafé,E,4\n",
    "lookups/changes/4.csv": "product,price\nLamp,9\n",
    "lookups/changes/5.csv": 'product,category\nLamp,"F\n',
}

# Landing files small enough to trace through the whole pipeline by hand.
LANDING_FILES = {
    "orders/eu.csv": "order_date,country,product,total_amount\n2024-01-01,DE,Lamp,10\n2024-01-02,XX,Lamp,20\n",
    "orders/us.csv": "total_amount,order_date,product\n1.5,2024-01-02,Mug\nmuch,2024-01-03,Mug\n",
    "lookups/country_lookup.csv": "country_name,country_code\nGermany,DE\n",
    "lookups/products.csv": "product,category\nLamp,Home\nMug,Home\nMug,Kitchen\n",
}


def write_edge_case_tables(data_dir: Path) -> None:
    rng = random.Random(7)
    eu_orders = _generate_orders(rng, 700)
    for name, offsets in {
        "One day": [0],
        "Two days": [0, 1],
        "13": [0, 6, 13],
        "14": [0, 3, 7, 14],
    }.items():
        days = (LAST_DAY - timedelta(offset) for offset in offsets)
        eu_orders += [
            {
                "country": name,
                "product": name,
                "order_date": day,
                "total_amount": day.day,
            }
            for day in days
        ]
    refund = {
        "country": "Refund",
        "product": "Refund",
        "order_date": FIRST_DAY,
        "total_amount": -(2.0**30),
    }
    tables = {
        "landing_files": _generate_landing_files(),
        "eu_orders": [*eu_orders, {}, {}, {"product": "Never sold"}, refund],
        "us_orders": [*_generate_orders(rng, 200), *eu_orders[:20]],
        "temp_order_rows": _generate_orders(rng, 5),
        "reseller_orders": _generate_reseller_orders(rng),
        "order_feed": _generate_messages(rng),
        "country_lookup": [
            dict(zip(("country_name", "country_code", "region"), row))
            for row in [
                ("States", "US", "A"),
                ("States", "US", "A"),
                ("Union", "US", None),
                (None, "DE", "B"),
            ]
            + [("Nowhere", None, None), ("Unused", "XX", "C"), ("Unused", "XX", "D")]
        ],
        "product_catalog": [
            dict(zip(("product", "category", "price"), row))
            for row in [
                ("Lamp", "Home", nan),
                ("Lamp", "Home", None),
                ("Lamp", "home", 1.0),
                ("Café", None, 0.0),
            ]
            + [("Café", None, -0.0), ("", "Blank", 2.0), ("One day", "Rare", 3.0)]
        ],
        "holiday_calendar": [
            {
                "country_code": country,
                "holiday_date": date(year, month, day),
                "holiday_name": name,
            }
            for country in ("US", "US", "DE")
            for year in range(2022, 2026)
            for month, day, name in (
                (1, 1, "New Year"),
                (1, 1, "Founding"),
                (12, 25, "Winter"),
                (1, 20, "Kings"),
            )
        ],
        "published_forecasts": _generate_forecast_runs(rng),
    }
    for name, rows in tables.items():
        _write_table(data_dir, name, rows)


def write_empty_tables(data_dir: Path) -> None:
    for name in TABLES:
        _write_table(data_dir, name, [])


def _write_table(data_dir: Path, name: str, rows: list[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name])),
        data_dir / f"{name}.parquet",
    )


def _generate_landing_files() -> list[dict]:
    midnight = datetime(2024, 9, 1, tzinfo=timezone.utc)
    return [
        {
            "object_name": name,
            "updated_at": midnight + timedelta(seconds=i % 3 - 1),
            "size_bytes": (
                10**8 if name.endswith("repeats.csv") else len((content or "").encode())
            ),
            "content": content,
        }
        for i, (name, content) in enumerate(FILES.items())
    ]


def _generate_amount(rng: random.Random) -> float | None:
    return (
        rng.choice(EDGE_CASE_AMOUNTS)
        if rng.random() < 0.15
        else round(rng.uniform(1, 100), 2)
    )


def _generate_orders(rng: random.Random, count: int) -> list[dict]:
    """Generate orders, half in recent weeks and half over two years, plus duplicates (one with a -0.0 price)."""
    rows = []
    for _ in range(count):
        days_back = rng.randrange(rng.choice([40, (LAST_DAY - FIRST_DAY).days]))
        row = {
            "order_id": rng.choice(
                [None, 2**62 + rng.randrange(3), *[rng.randrange(150)] * 8]
            ),
            "customer_name": rng.choice(["Ann", "Ann", 'Bo, "B"\n', "N/A", "", None]),
            "order_date": (
                LAST_DAY - timedelta(days_back) if rng.random() > 0.04 else None
            ),
            "country": rng.choice(COUNTRIES),
            "region": rng.choice(
                ["North", "north", "\uff5e", "\U0001f600", "N/A", "", None]
            ),
            "product": rng.choice(PRODUCTS),
            "quantity": rng.choice([None, -1, 0, 1, 2, 3, 4, 5]),
        }
        rows.append(
            {
                **row,
                **{
                    column: _generate_amount(rng)
                    for column in ("price", "item_total", "total_amount")
                },
            }
        )
    earliest_order = dict(
        zip(
            ORDERS.names,
            (900, "Ann", FIRST_DAY, "US", "North", "Lamp", 1, 0.0, 1.0, 1.0),
        )
    )
    return [
        *rows,
        *rng.choices(rows, k=count // 5),
        earliest_order,
        {**earliest_order, "price": -0.0},
    ]


def _generate_reseller_orders(rng: random.Random) -> list[dict]:
    rows = [
        {
            **row,
            "order_id": rng.choice(["MP-1", "007", "7", None]),
            "ship_to": row["country"],
            "channel": rng.choice(["web", "Web", "web ", "", None, None]),
            "quantity": rng.choice([1.0, 0.5, nan, None]),
            "discount": rng.choice([0.1, nan, None]),
        }
        for row in _generate_orders(rng, 120)
    ]
    return rows + rows[:10]


def _generate_messages(rng: random.Random) -> list[dict]:
    """Generate out-of-order messages with corrections, timestamp ties, resends under new IDs and redeliveries."""
    orders = _generate_orders(rng, 250)
    start = datetime(2025, 1, 1, tzinfo=timezone.utc)
    rows = []
    for message_id, order in enumerate(orders):
        day = order["order_date"]
        time_offset = timedelta(days=1, microseconds=-1) * (order["quantity"] == 2)
        message = {
            "message_id": message_id,
            "source": "us_orders" if order["customer_name"] == "Ann" else "eu_orders",
            "published_at": start + timedelta(hours=12 * rng.randrange(8)),
            "ordered_at": day
            and datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
            + time_offset,
        }
        rows.append({**order, **message})
    rows += rng.choices(rows, k=60)
    return rng.sample(rows, len(rows))


def _generate_forecast_runs(rng: random.Random) -> list[dict]:
    rows = []
    for product in (
        "Lamp",
        "lamp",
        "Mug, \U0001f600 ½",
        "Cafe\u0301",
        "Café",
        "",
        "Never sold",
    ):
        for model in ("additive", "random_forest", "boosted_trees"):
            for days_back in rng.sample([5, 15, 25, 35], rng.randint(1, 3)):
                run_date = LAST_DAY - timedelta(days_back)
                for days_ahead in range(-2, rng.choice([0, 12, 31, 31])):
                    bounds = rng.choice(
                        [(20.0, 90.0)] * 6
                        + [(None, 90.0), (nan, 9.0), (0.0, inf), (60.0, 30.0)]
                    )
                    sales = rng.choice(
                        [
                            nan,
                            inf,
                            0.0,
                            -5.0,
                            20.0,
                            90.0,
                            90.0,
                            *[rng.uniform(1, 99)] * 9,
                        ]
                    )
                    values = (
                        run_date + timedelta(days_ahead),
                        sales,
                        *(bounds if model == "additive" else (None, None)),
                    )
                    rows.append(
                        dict(
                            zip(
                                TABLES["published_forecasts"].names,
                                (product, model, run_date, *values),
                            )
                        )
                    )
    return rows + rng.choices(rows, k=100)
