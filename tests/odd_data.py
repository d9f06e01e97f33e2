"""Generate random test tables that cover the edge cases the schemas allow. All data is synthetic.

Values have low cardinality, so ties, duplicates and boundary values are common. The data is skewed: one
address has over a third of the records, and one record and one page node are duplicated hundreds of times.
"""

import random
from datetime import timedelta

from basketwatch.sources.schemas import RECORD_FIELDS
from tests.builders import (
    FOCAL,
    OTHER_RIVAL,
    RIVAL,
    address,
    timestamp_at,
    make_platform,
    make_product,
    run,
)

PLATFORMS = [
    FOCAL,
    FOCAL,
    RIVAL,
    RIVAL,
    OTHER_RIVAL,
    "Ñandrú Va Ya",
    "Not/Listed: 100%",
]
CITIES = ["Ciudad Orvalle", "Xocotlén", "XOCOTLÉN", "", "𝒜 <town>", None]
ZONES = [
    "wealthy",
    "popular",
    "popular",
    " Popular ",
    "WEALTHY",
    "middle",
    "rural",
    "",
    None,
]
PRODUCTS = [
    make_product("burger", "Burger"),
    make_product("burger_xl", 'Burger (XL), 12"'),
    make_product("tea", "Té Frío", "Tea & Co's"),
]
PROMOTIONS = [
    *[None] * 4,
    *["15% menos", " 15% MENOS "] * 2,
    "",
    " ",
    "2x1",
    "Ahorra $ 1,000.5",
    "50\N{NO-BREAK SPACE}% o $5",
    "1.2.3%",
    'say "hi", \\ then\r\nmore\n🔥',
    "\rlone return",
]
ERRORS = [
    None,
    "",
    "Restaurant not found",
    "Failed to set delivery address",
    "Tea not found",
    "X not found on page",
    "#boom\\",
]
PAGE_TEXTS = [
    None,
    "",
    "$12.50",
    "MXN 1,299.",
    "Gratis",
    "FREE over $99",
    "15-26 min",
    "20\N{NO-BREAK SPACE}- 30 MIN",
    "10\N{EN DASH}20 min",
    "99999999999-5 min",
    "soon",
    "BURGER $90",
    'burger (xl), 12" $120',
    "Té  Frío",
    "té frío $30",
    " Salad\n",
]
OFFSETS = [0, 0, 1, 120, 121, 299, 300, 1800, 1801, 3600, -1, -120, -1800]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    addresses = _generate_addresses(rng)
    observations = _generate_observations(rng, addresses)
    visits = _generate_visits(rng, addresses)
    return {
        "addresses": addresses,
        "observations": observations,
        "sample_observations": [
            {name: row[name] for name in RECORD_FIELDS}
            for row in rng.sample(observations, 60)
        ],
        "visits": visits,
        "page_nodes": _nodes(rng, visits),
        "selector_rules": _rules(rng),
        "products": PRODUCTS,
        "platforms": [
            make_platform(FOCAL, colour="#123456"),
            make_platform(RIVAL),
            make_platform(PLATFORMS[5]),
            make_platform(OTHER_RIVAL, False),
        ],
        "scrape_runs": [
            run(1, finished_at=timestamp_at(days=1)),
            run(2, restaurant="Tea & Co's", panel=1),
            run(3, started_at=timestamp_at(hours=6)),
            run(4, restaurant="No basket"),
            run(50, panel=1),
        ],
    }


def _generate_addresses(rng: random.Random) -> list[dict]:
    return [
        address(
            f"Town-Place {i}",
            ordinal=rng.randrange(8),
            city=rng.choice(CITIES[:2] * 3 + CITIES),
            zone_type=rng.choice(ZONES),
            latitude=rng.choice([None, *[20 + rng.random() / 40] * 9]),
            longitude=-100 + rng.random() / 40,
            panel=rng.choice([0, 1, None]),
        )
        for i in range(16)
    ]


def _generate_observations(rng: random.Random, addresses: list[dict]) -> list[dict]:
    rows = []
    for record_id in range(2500):
        address_row = rng.choice(
            [addresses[0]] * 10 + addresses + [address("Unlisted, Town")]
        )
        product = rng.choice(
            PRODUCTS * 4 + [make_product(None, "Burg"), make_product("unlisted", None)]
        )
        day = rng.choice([0, 0, 1, 2, 7, 8, 14, 28, 41, 49, 50])
        scraped_at = timestamp_at(
            days=day, seconds=rng.choice(OFFSETS), microseconds=rng.choice([0, 0, 0, 1])
        )
        price = rng.choice(
            [100.0] * 5 + [90.0, 98.0, 102.0, 110.0, 95.25, 0.0, 9000.0, None]
        )
        fee = rng.choice([None, 0.0, 20.0, 22.0, 24.25, 31.0])
        rows.append(
            {
                "record_id": record_id,
                "run_id": day + rng.randrange(3),
                "platform": rng.choice(PLATFORMS),
                "address_label": address_row["label"],
                "city": rng.choice([address_row["city"]] * 20 + CITIES),
                "zone_type": rng.choice([address_row.get("zone_type")] * 20 + ZONES),
                "product_id": product["product_id"],
                "product_name": product["product_name"],
                "product_price": price,
                "delivery_fee": fee,
                "service_fee": rng.choice([None, None, 4.5]),
                "estimated_delivery_minutes": rng.choice(
                    [None, 0, 20, 25, 45, 2**31 - 1 if day == 41 else 30]
                ),
                "active_promotions": rng.choice(PROMOTIONS),
                "total_final_price": rng.choice(
                    [None, 120.0, *[price and price + (fee or 0)] * 4]
                ),
                "restaurant_name": rng.choice([None, "Grill", " Grill "]),
                "scrape_timestamp": scraped_at,
                "scrape_success": rng.choice(
                    [True] * (1 if address_row["ordinal"] == 3 else 8)
                    + [False, False, None]
                ),
                "error_message": rng.choice(ERRORS),
                "received_at": scraped_at
                + timedelta(hours=rng.choice([0, 0, 1, 2, 24, 25, 24 * 45])),
            }
        )
    priced_row = next(
        row for row in rows if row["scrape_success"] and row["product_price"]
    )
    rows += rng.sample(rows, 200) + [priced_row] * 300
    rng.shuffle(rows)
    return rows


def _generate_visits(rng: random.Random, addresses: list[dict]) -> list[dict]:
    rows = [
        {
            "visit_id": visit_id,
            "run_id": rng.choice([1, 1, 2, 2, 3, 3, 4, 99]),
            "platform": rng.choice(PLATFORMS),
            "address_label": rng.choice(
                [addresses[0]] * 10 + addresses + [address("Unlisted")]
            )["label"],
            "visited_at": rng.choice([None, timestamp_at(minutes=visit_id)]),
            "address_ok": rng.choice([True] * 12 + [False, None]),
            "restaurant_ok": rng.choice([True] * 12 + [False, None]),
            "restaurant_name": rng.choice([None, "", "Grill · Centro"]),
            "exc_text": rng.choice([None] * 20 + ["", "timed out"]),
        }
        for visit_id in range(240)
    ]
    return rows + rng.sample(rows, 30)


def _nodes(rng: random.Random, visits: list[dict]) -> list[dict]:
    def generate_attribute() -> dict | None:
        attribute = {
            "name": rng.choice(["class", "class", "role", None]),
            "value": rng.choice(["a", "b", "a b", "A", "", None]),
        }
        return rng.choice([attribute] * 15 + [None])

    rows = []
    for visit_id in [*rng.sample(sorted({row["visit_id"] for row in visits}), 200), -1]:
        node_count = rng.choice([1, 12, 25, 40])
        rows += [
            {
                "visit_id": visit_id,
                "ordinal": ordinal,
                "last_ordinal": ordinal + rng.choice([0, 0, 0, 4, 12]),
                "tag": rng.choice(["span", "div", "h3"]),
                "attrs": rng.choice(
                    [
                        None,
                        *[[generate_attribute() for _ in range(rng.randrange(4))]] * 9,
                    ]
                ),
                "text": rng.choice(PAGE_TEXTS),
                "visible": rng.choice([True] * 6 + [False, None]),
            }
            for ordinal in range(node_count)
        ]
    return rows + rng.sample(rows, 200) + [rows[20]] * 300


def _rules(rng: random.Random) -> list[dict]:
    return [
        {
            "platform": platform,
            "field": field,
            "priority": priority,
            "tag": rng.choice([None, None, "span", "div"]),
            "attr": rng.choice([None, "class", "role"]),
            "attr_op": rng.choice(["equals", "contains", None]),
            "attr_values": rng.choice([None, [], ["a"], ["b", None], ["a", "b"]]),
            "text_contains": rng.choice(
                [None, None, [], [None], ["$"], ["MIN"], [""], ["$", "."]]
            ),
        }
        for platform in (FOCAL, RIVAL, OTHER_RIVAL, PLATFORMS[5])
        for field in ("product", "price", "promo", "time", "fee", "service")
        for priority in (-1, 2, 10)
        if (platform, field) != (RIVAL, "service")
    ]
