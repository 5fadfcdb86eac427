"""Input table schemas, limited to the columns the jobs use. All columns are nullable."""

from collections.abc import Iterable

SCHEMAS: dict[str, dict[str, str]] = {
    "places": {
        "id": "bigint",
        "title": "string",
        "latitude": "double",
        "longitude": "double",
    },
    "food_orders": {
        "id": "bigint",
        "created": "bigint",
        "place_id": "bigint",
        "status": "string",
    },
    "order_items": {
        "id": "bigint",
        "created": "bigint",
        "title": "string",
        "item_id": "bigint",
        "order_id": "bigint",
        "status": "string",
    },
    "catalog_items": {
        "id": "bigint",
        "title": "string",
        "price": "double",
        "currencycode": "string",
        "availabletime": "string",
    },
    "user_events": {
        "visitorid": "string",
        "item_id": "bigint",
        "quantity": "bigint",
        "originalprice": "double",
        "eventtime": "string",
        "age_group": "string",
        "area": "string",
        "gender": "string",
        "country": "string",
        "orders_count": "bigint",
    },
    "forecast_requests": {
        "request_id": "bigint",
        "received": "timestamp",
        "place_id": "bigint",
        "item_id": "bigint",
        "steps": "int",
    },
    "recommendation_requests": {
        "request_id": "bigint",
        "received": "timestamp",
        "customer_id": "string",
        "top_n": "string",
    },
}


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def require_columns(table: str, columns: Iterable[str]) -> None:
    """Raise if a declared column is missing, since a reader would silently fill it with nulls."""
    present = {name.lower() for name in columns}
    missing = [name for name in SCHEMAS[table] if name not in present]
    if missing:
        raise MissingColumnError(f"{table} lacks the column(s) {', '.join(missing)}")


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
