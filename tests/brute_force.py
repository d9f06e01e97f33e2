"""Brute-force reference implementations of the jobs' logic in plain Python."""

import csv
import io
import json
import math
from collections import defaultdict
from datetime import UTC, datetime
from html.parser import HTMLParser

from basketwatch.sources.schemas import RECORD_FIELDS


def group_rows(rows, *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def distinct(rows: list[dict], key: str = "record_id") -> list[dict]:
    return list({row[key]: row for row in rows}.values())


def get_valid_quotes(observations: list[dict]) -> list[dict]:
    return [
        row
        for row in distinct(observations)
        if row["scrape_success"]
        and row["product_id"] is not None
        and (row["product_price"] or 0) > 0
    ]


def edit_distance(source: str, target: str) -> int:
    previous_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        current_row = [i]
        for j, target_char in enumerate(target, 1):
            current_row.append(
                min(
                    current_row[-1] + 1,
                    previous_row[j] + 1,
                    previous_row[j - 1] + (source_char != target_char),
                )
            )
        previous_row = current_row
    return previous_row[-1]


def haversine_km(start: dict, end: dict) -> float:
    lat1, lon1, lat2, lon2 = (
        math.radians(point[coord])
        for point in (start, end)
        for coord in ("latitude", "longitude")
    )
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(min(haversine, 1)))


def find_connected_components(items: list, is_adjacent) -> list[list]:
    unvisited, components = list(items), []
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            component += [item for item in unvisited if is_adjacent(member, item)]
            unvisited = [item for item in unvisited if not is_adjacent(member, item)]
        components.append(component)
    return components


def parse_result_file(path: str, content: str | None) -> list[dict | None] | None:
    """Parse a result file into typed records, with None for each invalid one. Return None if the file is malformed."""
    if path.endswith(".csv"):
        header, *lines = [
            line for line in csv.reader(io.StringIO(content or "", newline="")) if line
        ] or [[]]
        return [
            (
                _validate_record(dict(zip(header, line)), _cast_csv_value)
                if len(line) == len(header)
                else None
            )
            for line in lines
        ]
    try:
        records = json.loads(content or "")
    except ValueError:
        return None
    if not isinstance(records, list) or not all(
        isinstance(record, dict) for record in records
    ):
        return None
    return [_validate_record(record, _cast_json_value) for record in records]


def parse_valid_records(files: list[dict], *suffixes: str) -> list[dict]:
    """Return the valid records of matching result files, excluding samples, each merged with its file's columns."""
    return [
        file | record
        for file in files
        if file["path"].endswith(suffixes)
        and file["path"].rpartition("/")[2] != "sample_data.json"
        for record in parse_result_file(file["path"], file["content"]) or []
        if record
    ]


def _validate_record(fields: dict, cast_value) -> dict | None:
    try:
        record = {
            name: cast_value(fields.get(name), data_type)
            for name, data_type in RECORD_FIELDS.items()
        }
    except (ValueError, KeyError):
        return None
    if None in (
        record["platform"],
        record["address_label"],
        record["scrape_timestamp"],
    ):
        return None
    return record | {
        "zone_type": record["zone_type"] and record["zone_type"].lower().strip(" ")
    }


def _cast_csv_value(text: str | None, data_type: str):
    if not text:
        return None
    if data_type == "boolean":
        return {"true": True, "false": False}[text.lower()]
    return _cast_json_value(
        float(text) if data_type in ("double", "int") else text, data_type
    )


def _cast_json_value(value, data_type: str):
    if value is None:
        return None
    if type(value) not in {
        "boolean": [bool],
        "double": [int, float],
        "int": [int, float],
    }.get(data_type, [str]):
        raise ValueError(value)
    if data_type == "int" and (value % 1 or not -(2**31) <= value < 2**31):
        raise ValueError(value)
    if data_type == "timestamp":
        timestamp = datetime.fromisoformat(value)
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    return {"double": float, "int": int}.get(data_type, lambda x: x)(value)


class PageParser(HTMLParser):
    """Extracts a page's elements using the standard library's HTML parser."""

    def __init__(self, page: str | None):
        super().__init__()
        self.elements, self.opened = [], []
        self.feed(page or "")
        self.close()

    def handle_startendtag(self, tag, attrs):
        attrs = [{"name": name, "value": value or ""} for name, value in attrs]
        is_hidden = tag in ("head", "script", "style") or any(
            attr["name"] == "hidden"
            or (
                attr["name"] == "style"
                and "display:none" in attr["value"].lower().replace(" ", "")
            )
            for attr in attrs
        )
        is_visible = not is_hidden and all(parent["visible"] for parent in self.opened)
        self.elements.append(
            {
                "ordinal": len(self.elements),
                "tag": tag,
                "attrs": attrs,
                "text": "",
                "visible": is_visible,
            }
        )
        for element in (*self.opened, self.elements[-1]):
            element["last_ordinal"] = len(self.elements) - 1

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in ("br", "img", "meta", "hr", "input", "link"):
            self.opened.append(self.elements[-1])

    def handle_endtag(self, tag):
        if depths := [
            depth for depth, element in enumerate(self.opened) if element["tag"] == tag
        ]:
            del self.opened[depths[-1] :]

    def handle_data(self, data):
        if not any(element["tag"] in ("script", "style") for element in self.opened):
            for element in self.opened:
                element["text"] += data
