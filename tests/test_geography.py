import random
import statistics

import pytest

from basketwatch.geography import jobs
from basketwatch.operators import spatial
from tests import brute_force
from tests.builders import FOCAL, RIVAL, address, load, make_observation, write_tables
from tests.compare import assert_rows_equal, collect_sorted_rows


@pytest.fixture(scope="module")
def awkward_places(tmp_path_factory) -> str:
    """Write synthetic spatial edge cases: two clusters about 1 km apart, a chain, identical points, a pole and the antimeridian."""
    rng = random.Random(5)

    def sample_coordinates(latitude, longitude, span_degrees, count):
        return [
            (
                latitude + rng.random() * span_degrees,
                longitude + rng.random() * span_degrees,
            )
            for _ in range(count)
        ]

    coordinates_by_city = {
        "Crowds": sample_coordinates(20, -100, 0.001, 60)
        + sample_coordinates(20.0099, -100, 0.001, 60)
        + sample_coordinates(20, -100.05, 0.04, 40),
        "Chain": [(0.0, 10 + step * 0.0089) for step in range(40)],
        "Spot": [(5.0, 5.0)] * 30,
        "Pole": [
            (89.99 + rng.random() / 100, rng.uniform(-180, 180)) for _ in range(20)
        ],
        "Date line": [
            (rng.random() / 50, sign * (180 - rng.random() / 100))
            for sign in [-1, 1] * 10
        ],
        "World": [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(30)],
        None: [(20.0, -100.0), (None, -100.0)],
    }
    locations = [
        (city, *point)
        for city, points in coordinates_by_city.items()
        for point in points
    ]
    addresses = [
        address(
            f"{rng.random():.8f}",
            city=city,
            latitude=latitude,
            longitude=longitude,
            zone_type=rng.choice([" Popular", "wealthy"]),
        )
        for city, latitude, longitude in locations
    ]
    observations = [
        make_observation(
            platform, address_label=address_row["label"], delivery_fee=rng.choice(fees)
        )
        for address_row in addresses
        for platform, fees in {
            FOCAL: [0, 19, 21, 23.25, 25.25, 30, None],
            RIVAL: [20],
        }.items()
        for _ in range(rng.choice([1, 2]))
    ]
    return write_tables(
        tmp_path_factory.mktemp("places"),
        addresses=addresses,
        observations=observations + observations[:50],
    )


@pytest.fixture(params=["collected", "awkward"])
def places(request, monkeypatch) -> str:
    if request.param == "collected":
        return request.getfixturevalue("data_dir")
    request.getfixturevalue("tiny_shards")
    monkeypatch.setattr(spatial, "BOX_CAPACITY", 4)
    return request.getfixturevalue("awkward_places")


def load_fees_with_locations(data_dir: str) -> list[dict]:
    addresses = {
        row["label"]: row
        for row in load(data_dir, "addresses")
        if None not in (row["latitude"], row["longitude"])
    }
    records = [
        row
        for row in brute_force.distinct(load(data_dir, "observations"))
        if row["scrape_success"] and row["delivery_fee"] is not None
    ]
    return [
        addresses[label]
        | {"platform": platform, "fees": [row["delivery_fee"] for row in rows]}
        for (platform, label), rows in brute_force.group_rows(
            records, "platform", "address_label"
        ).items()
        if label in addresses
    ]


def test_nearest_wealthy_address_matches_brute_force_search(spark, places):
    focal_locations = [
        location
        for location in load_fees_with_locations(places)
        if location["platform"] == FOCAL and location["city"] is not None
    ]
    zones = brute_force.group_rows(
        [
            location | {"zone": (location["zone_type"] or "").lower().strip()}
            for location in focal_locations
        ],
        "city",
        "zone",
    )
    expected = []
    for (city, zone), members in zones.items():
        if zone == "popular" and (city, "wealthy") in zones:
            for location in members:
                nearest = min(
                    zones[city, "wealthy"],
                    key=lambda candidate: (
                        round(brute_force.haversine_km(location, candidate), 9),
                        candidate["label"],
                    ),
                )
                mean_fees = (
                    statistics.fmean(row["fees"]) for row in (location, nearest)
                )
                expected.append(
                    (
                        location["label"],
                        city,
                        nearest["label"],
                        brute_force.haversine_km(location, nearest),
                        *mean_fees,
                    )
                )
    assert_rows_equal(collect_sorted_rows(jobs.nearby_fee_gap(spark, places)), expected)


def test_fee_zones_match_brute_force_connected_components(spark, places):
    def are_adjacent(left, right):
        is_similar = (
            left["platform"] == right["platform"]
            and abs(left["fee"] - right["fee"]) <= 2
        )
        return is_similar and brute_force.haversine_km(left, right) <= 1

    paid_delivery_locations = [
        location | {"fee": statistics.median(filter(None, location["fees"]))}
        for location in load_fees_with_locations(places)
        if any(location["fees"])
    ]
    expected = [
        (
            location["platform"],
            location["label"],
            location["fee"],
            min(member["label"] for member in zone),
            len(zone),
        )
        for zone in brute_force.find_connected_components(
            paid_delivery_locations, are_adjacent
        )
        for location in zone
    ]
    assert_rows_equal(collect_sorted_rows(jobs.fee_zones(spark, places)), expected)


def test_zone_metrics_weight_addresses_equally(spark, tables):
    fees_by_address = {"a": ("Popular ", [10, 10, 10]), "b": ("popular", [0, 32, None])}
    fees_by_address |= {"c": ("wealthy", [0]), "d": ("wealthy", [8])}
    rows = [
        make_observation(address_label=label, delivery_fee=fee)
        for label, (_, fees) in fees_by_address.items()
        for fee in fees
    ]
    addresses = [
        address(label, zone_type=zone) for label, (zone, _) in fees_by_address.items()
    ]
    data_dir = tables(
        observations=[*rows, rows[3], make_observation(delivery_fee=99)],
        addresses=addresses,
    )
    assert_rows_equal(
        collect_sorted_rows(jobs.zone_fee_test(spark, data_dir)),
        [(FOCAL, 2, 2, 13.0, 4.0, 1.8, False)],
    )
    shares_df = jobs.free_delivery_share(spark, data_dir)
    assert collect_sorted_rows(shares_df) == [
        (FOCAL, "popular", 2, 25, 21),
        (FOCAL, "wealthy", 2, 50, 8),
    ]
