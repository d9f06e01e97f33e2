"""Explicit schemas for the input tables. Schema inference is never used."""

from collections.abc import Mapping

# The fields of one collected record, in the order in which collectors write them.
RECORD_FIELDS = {
    "platform": "string",
    "address_label": "string",
    "city": "string",
    "zone_type": "string",
    "product_id": "string",
    "product_name": "string",
    "product_price": "double",
    "delivery_fee": "double",
    "service_fee": "double",
    "estimated_delivery_minutes": "int",
    "active_promotions": "string",
    "total_final_price": "double",
    "restaurant_name": "string",
    "scrape_timestamp": "timestamp",
    "scrape_success": "boolean",
    "error_message": "string",
}

# One DOM node of a page. Its descendants have ordinals greater than its own, up to ``last_ordinal``.
NODE_FIELDS = {
    "ordinal": "int",
    "last_ordinal": "int",
    "tag": "string",
    "attrs": "array<struct<name:string,value:string>>",
    "text": "string",
    "visible": "boolean",
}

TABLE_SCHEMAS = {
    "observations": {
        "record_id": "bigint",
        "run_id": "bigint",
        **RECORD_FIELDS,
        "received_at": "timestamp",
    },
    "sample_observations": RECORD_FIELDS,
    "result_files": {
        "path": "string",
        "run_id": "bigint",
        "written_at": "timestamp",
        "content": "string",
    },
    "visits": {
        "visit_id": "bigint",
        "run_id": "bigint",
        "platform": "string",
        "address_label": "string",
        "visited_at": "timestamp",
        "address_ok": "boolean",
        "restaurant_ok": "boolean",
        "restaurant_name": "string",
        "exc_text": "string",
    },
    "page_nodes": {"visit_id": "bigint", **NODE_FIELDS},
    "node_labels": {"visit_id": "bigint", "ordinal": "int", "node_role": "string"},
    "page_archive": {
        "page_id": "bigint",
        "platform": "string",
        "address_label": "string",
        "restaurant": "string",
        "url": "string",
        "captured_at": "timestamp",
        "html": "string",
    },
    "addresses": {
        "label": "string",
        "ordinal": "bigint",
        "address": "string",
        "city": "string",
        "zone_type": "string",
        "latitude": "double",
        "longitude": "double",
        "panel": "int",
    },
    "scrape_runs": {
        "run_id": "bigint",
        "started_at": "timestamp",
        "finished_at": "timestamp",
        "panel": "int",
        "restaurant": "string",
    },
    "platforms": {
        "name": "string",
        "base_url": "string",
        "search_restaurant": "string",
        "enabled": "boolean",
        "colour": "string",
    },
    "products": {
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "restaurant": "string",
    },
    "selector_rules": {
        "platform": "string",
        "field": "string",
        "priority": "int",
        "tag": "string",
        "attr": "string",
        "attr_op": "string",
        "attr_values": "array<string>",
        "text_contains": "array<string>",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
