"""Synthetic input data for tests, including deliberately invalid values."""

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from larder.settings import AS_OF
from larder.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

EDGE_CASE_STRINGS = [
    None,
    "",
    " padded ",
    'a 12" pie, "hot"',
    '"',
    '""',
    "two\nlines",
    "two\r\nlines\r",
    "\n",
    "back\\slash\\",
    "\\N",
    "null",
    "#tag\ttab",
    "crème 食堂 🙂",
]


def to_epoch_seconds(iso_timestamp: str) -> int:
    """Convert an ISO 8601 string, interpreted as UTC, to epoch seconds."""
    return int(
        datetime.fromisoformat(iso_timestamp).replace(tzinfo=timezone.utc).timestamp()
    )


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with nulls."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table].items()}
    )
    if table in ("places", "food_orders", "order_items"):
        schema = schema.append(pa.field("note", pa.string()))
    return pa.Table.from_pylist(rows, schema)


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table, [])),
            folder / f"{table}.parquet",
        )
    return str(folder)


def make_purchase(
    user, item, quantity=1, price=2.0, time="2025-01-01T10:00:00Z", **profile
) -> dict:
    """Build a purchase row for the ``user_events`` table."""
    sale = {
        "item_id": item,
        "quantity": quantity,
        "originalprice": price,
        "eventtime": time,
    }
    return {"visitorid": user, **sale, **profile}


def order_tables(
    demand: dict[tuple[int, int], list[int]], last_week: str = "2025-01-06"
) -> dict:
    """Build places, orders and order items for the given weekly demand, ending in ``last_week``."""
    orders, order_items = [], []
    for (place_id, item_id), counts in demand.items():
        for weeks_ago, count in enumerate(reversed(counts)):
            order_id = len(orders)
            created = to_epoch_seconds(last_week) - weeks_ago * 7 * 86_400
            orders.append({"id": order_id, "created": created, "place_id": place_id})
            order_item = {
                "order_id": order_id,
                "item_id": item_id,
                "created": created,
                "status": "Fulfilled",
            }
            order_items += [order_item] * count
    places = [{"id": place_id} for place_id in {place_id for place_id, _ in demand}]
    return {"places": places, "food_orders": orders, "order_items": order_items}


def make_messy_tables() -> dict[str, list[dict]]:
    """Generate all tables with nulls, duplicates, skew, orphaned keys and boundary values."""
    rng = random.Random(7)
    tables = {**_make_messy_orders(rng), **_make_messy_purchases(rng)}
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 20)
        rng.shuffle(rows)

    clean_tables = order_tables(
        {(4, 1): [2] * 120, (4, 2): [0] * 119 + [5], (4, 3): list(range(30))}
    )
    for table, rows in clean_tables.items():
        tables[table] += rows
    missing_week = range(to_epoch_seconds("2023-03-06"), to_epoch_seconds("2023-03-13"))
    tables["food_orders"] = [
        order
        for order in tables["food_orders"]
        if (order["created"] or 0) not in missing_week
    ]
    return {**tables, **_make_messy_requests(rng)}


def _inject_nulls(rng: random.Random, row: dict) -> dict:
    return {name: None if rng.random() < 0.03 else value for name, value in row.items()}


def _make_messy_orders(rng: random.Random) -> dict:
    places = [
        {"id": place_id, "title": "Inn", "latitude": 1.5}
        for place_id in (0, 1, 2, 2, 3, None, 8)
    ]
    boundary_dates = [
        "2024-12-14",
        "2024-12-01",
        "2024-12-29",
        "2025-01-01",
        "2025-01-05",
        "2025-01-06",
    ]
    timestamps = [
        to_epoch_seconds(day) + offset
        for day in boundary_dates
        for offset in (-1, 0, 1)
    ] * 3
    timestamps += [
        to_epoch_seconds("2025-01-12") - rng.randrange(119 * 7 * 86_400)
        for _ in range(1_200)
    ]
    item_time_offsets = [0] * 12 + [-86_401, -86_400, 30 * 86_400, 30 * 86_400 + 1]
    statuses = ["Fulfilled"] * 8 + ["fulfilled", "Fulfilled ", "Cancelled", ""]
    orders, order_items = [], []
    for order_id, created in enumerate(timestamps, start=5_000_000_000):
        order = {
            "id": order_id,
            "created": created,
            "status": rng.choice(["Settled", "", "Open"]),
        }
        for _ in range(1 + (rng.random() < 0.02)):
            place_id = rng.choice([0, 1, 1, 1, 2, 2, 3, 9])
            orders.append(_inject_nulls(rng, {**order, "place_id": place_id}))
        for _ in range(rng.choice([0, 1, 2, 2, 3, 6])):
            order_item = {
                "id": len(order_items),
                "created": created + rng.choice(item_time_offsets),
                "title": rng.choice(EDGE_CASE_STRINGS),
                "item_id": int(rng.expovariate(0.45)),
                "order_id": order_id if rng.random() < 0.98 else -order_id,
                "status": rng.choice(statuses),
                "note": rng.choice(EDGE_CASE_STRINGS),
            }
            order_items.append(_inject_nulls(rng, order_item))
    order_items += [{}, {**order_items[0], "note": "differs only here"}]
    return {"places": places, "food_orders": orders, "order_items": order_items}


_VISITORS = ["guest"] * 30 + ["", "7", "07", "7 ", "Guest", 'q"uo\\te\n🙂', "Ｚ"]
_VISITORS += [f"c{i}" for i in range(50)]
_INVALID_TIMESTAMPS = [
    "",
    "n/a",
    "12:30",
    "2024",
    "0000-00-00 00:00:00",
    "2023-02-30T08:15:00Z",
]


def _format_timestamp_randomly(rng: random.Random, timestamp: datetime) -> str:
    tz = timezone(timedelta(minutes=rng.choice([-720, -300, 120, 330, 840])))
    variants = [
        f"{timestamp:%Y-%m-%dT%H:%M:%S}Z",
        f"{timestamp:%Y-%m-%dT%H:%M:%S}.250Z",
        f"{timestamp:%Y-%m-%d %H:%M:%S}",
        timestamp.astimezone(tz).isoformat(),
    ]
    return rng.choice(
        variants * 4 + [f"{timestamp:%Y-%m-%d}", rng.choice(_INVALID_TIMESTAMPS)]
    )


def _make_messy_purchases(rng: random.Random) -> dict:
    catalog = [
        {
            "id": item_id,
            "title": rng.choice(EDGE_CASE_STRINGS),
            "price": rng.choice([2.5, 2.5, 4.0, 4.0, 9.95, 0.0, -1.0, math.nan]),
            "currencycode": "EUR",
            "availabletime": _format_timestamp_randomly(
                rng, AS_OF - timedelta(hours=rng.randrange(99))
            ),
        }
        for item_id in [*range(2, 20), *range(2, 8), *range(2, 5), None]
    ]
    events = [
        make_purchase(
            rng.choice(_VISITORS),
            int(rng.expovariate(0.25)),
            rng.choice([1, 1, 1, 1, 2, 2, 3, 7, 0, -1]),
            rng.choice(
                [0.1, 2.5, 2.5, 4.35, 4.35, 9.95, 9.95, 19.99, 0.0, -3.0, math.nan]
            ),
            _format_timestamp_randomly(
                rng, AS_OF - timedelta(hours=12 * int(rng.expovariate(0.006) - 3))
            ),
            age_group=rng.choice(["18-24", "25-34", "Unknown", "", None]),
            area=rng.choice(
                ["a", "B", " B", "é", "é", "Ｚ", "🏠", "x", "y", "z", None]
            ),
            gender="female",
            country=rng.choice(["Brevia", "brevia", None]),
            orders_count=rng.randrange(4),
        )
        for _ in range(900)
    ]
    edge_case_events = [
        make_purchase("no item", None),
        make_purchase("only free", 1, price=0.0),
        make_purchase("no quantity", 1, quantity=None),
        make_purchase("untimed", 2, time="n/a"),
        make_purchase("endless", 3, price=math.inf, time="2024-12-01"),
        make_purchase("endless", 3, time="2025-01-05"),
        make_purchase("newcomer", 999, area="never seen", gender="other"),
        make_purchase("newcomer", 1, area="never seen", gender="other"),
    ]
    return {
        "catalog_items": [_inject_nulls(rng, row) for row in catalog],
        "user_events": [_inject_nulls(rng, row) for row in events] + edge_case_events,
    }


def _make_messy_requests(rng: random.Random) -> dict:
    def sample_received_time() -> datetime:
        jitter = timedelta(microseconds=rng.choice([0, 0, -1, 1, 250_000, 1_000_000]))
        return AS_OF - timedelta(hours=12 * rng.randrange(90)) + jitter

    customer_ids = (
        _VISITORS + ["stranger", "only free", "no item", "no quantity", "endless"] * 3
    )
    top_n_values = [None, "1", "5", "05", "+2", " 4 ", "25", "9" * 400, "0", "-0", "-2"]
    top_n_values += ["2.5", "", "٣", "5\n"]
    return {
        "forecast_requests": [
            {
                "request_id": request_id,
                "received": sample_received_time(),
                "place_id": rng.choice([1, 1, 1, 2, 2, 3, 4, 4, 9, 0, None]),
                "item_id": rng.choice([1, 1, 1, 2, 2, 3, 3, 9, 77, 0, None]),
                "steps": rng.choice(
                    [None, None, None, 1, 2, 13, 104, 0, -3, 2**31 - 1]
                ),
            }
            for request_id in range(300)
        ],
        "recommendation_requests": [
            {
                "request_id": request_id,
                "received": sample_received_time(),
                "customer_id": rng.choice(customer_ids),
                "top_n": rng.choice(top_n_values),
            }
            for request_id in range(400)
        ],
    }
