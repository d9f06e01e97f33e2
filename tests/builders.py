"""Builders for small test input tables. All names, places and amounts are fictional."""

import itertools
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from basketwatch.settings import FOCAL_PLATFORM
from basketwatch.sources.schemas import TABLE_SCHEMAS

FOCAL = FOCAL_PLATFORM
RIVAL = "Zorvi Bites"
OTHER_RIVAL = "Quelmo Meals"

# A Monday.
START_TIME = datetime(2025, 9, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<struct<name:string,value:string>>": pa.list_(
        pa.struct({"name": pa.string(), "value": pa.string()})
    ),
}
_record_ids = itertools.count(1)


def timestamp_at(**offset) -> datetime:
    return START_TIME + timedelta(**offset)


def make_observation(
    platform: str = FOCAL, price: float | None = 100.0, **fields
) -> dict:
    """Build a successful observation with an auto-incrementing id; unspecified columns are null."""
    defaults = {
        "record_id": next(_record_ids),
        "run_id": 1,
        "platform": platform,
        "address_label": "Town-Centre",
        "city": "Town",
        "zone_type": "middle",
        "product_id": "burger",
        "product_name": "Burger",
        "product_price": price,
        "scrape_timestamp": START_TIME,
        "scrape_success": True,
        "received_at": fields.get("scrape_timestamp", START_TIME),
    }
    return defaults | fields


def make_large_observations(count: int, **fields) -> list[dict]:
    """Build observations one minute apart, each with 10,000 bytes of promotion text."""
    return [
        make_observation(
            scrape_timestamp=timestamp_at(minutes=n),
            active_promotions="x" * 10_000,
            **fields,
        )
        for n in range(count)
    ]


def address(label: str, ordinal: int = 0, **fields) -> dict:
    return {
        "label": label,
        "ordinal": ordinal,
        "address": f"1 {label} Street",
        "city": "Town",
        **fields,
    }


def visit(visit_id: int, **fields) -> dict:
    defaults = {
        "run_id": 1,
        "platform": FOCAL,
        "address_label": "Town-Centre",
        "address_ok": True,
        "restaurant_ok": True,
    }
    return {"visit_id": visit_id, **defaults, **fields}


def node(
    visit_id: int,
    ordinal: int,
    text: str | None,
    css_class: str | None = None,
    **fields,
) -> dict:
    attrs = [{"name": "class", "value": css_class}] if css_class else []
    defaults = {
        "last_ordinal": ordinal,
        "tag": "span",
        "attrs": attrs,
        "text": text,
        "visible": True,
    }
    return {"visit_id": visit_id, "ordinal": ordinal, **defaults, **fields}


def make_class_rule(
    field: str, priority: int, css_class: str, platform: str = FOCAL
) -> dict:
    condition = {"attr": "class", "attr_op": "contains", "attr_values": [css_class]}
    return {"platform": platform, "field": field, "priority": priority, **condition}


def run(run_id: int, **fields) -> dict:
    return {
        "run_id": run_id,
        "started_at": timestamp_at(hours=6 * run_id),
        "panel": 0,
        "restaurant": "Grill",
        **fields,
    }


def make_product(product_id: str, name: str, restaurant: str = "Grill") -> dict:
    return {
        "product_id": product_id,
        "product_name": name,
        "category": "food",
        "restaurant": restaurant,
    }


def make_platform(name: str, enabled: bool = True, colour: str | None = None) -> dict:
    return {
        "name": name,
        "base_url": "https://shop.example",
        "search_restaurant": "Grill",
        "enabled": enabled,
        "colour": colour,
    }


def make_result_file(path: str, content: str | None, **fields) -> dict:
    return {
        "path": path,
        "run_id": 1,
        "written_at": START_TIME,
        "content": content,
        **fields,
    }


def append_parquet_file(
    data_dir: Path | str, table_name: str, rows: list[dict]
) -> None:
    """Append one Parquet file to a table."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in TABLE_SCHEMAS[table_name].items()
        }
    )
    pq.write_table(
        pa.Table.from_pylist(rows, schema),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables, leaving unspecified ones empty."""
    for table_name in TABLE_SCHEMAS:
        append_parquet_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def load(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
