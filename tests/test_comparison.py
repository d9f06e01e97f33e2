"""Test the comparison jobs on a small dataset with hand-calculated expected results."""

import pytest

from basketwatch.comparison import jobs
from tests.builders import FOCAL, OTHER_RIVAL, RIVAL, make_observation, write_tables
from tests.compare import assert_rows_equal, collect_sorted_rows

DUPLICATE_OBSERVATION = make_observation(
    price=10,
    delivery_fee=0,
    service_fee=3,
    estimated_delivery_minutes=10,
    total_final_price=99,
    active_promotions="",
)
ROWS = [
    DUPLICATE_OBSERVATION,
    DUPLICATE_OBSERVATION,
    make_observation(
        price=0, delivery_fee=10, estimated_delivery_minutes=11, zone_type=" Middle"
    ),
    make_observation(
        price=0.5,
        service_fee=50,
        estimated_delivery_minutes=18,
        total_final_price=1,
        city="town",
    ),
    make_observation(price=None, product_name="Tea", zone_type=None, city=None),
    make_observation(price=999, delivery_fee=999, scrape_success=None),
    make_observation(
        RIVAL, 4, product_name=None, zone_type="Rural", total_final_price=6
    ),
]

EXPECTED = {
    jobs.price_comparison: [
        (FOCAL, "Burger", 5.12, 5.25, 0.0, 10.0, 4),
        (FOCAL, "Tea", None, None, None, None, 0),
    ],
    jobs.delivery_fee_comparison: [(FOCAL, 3.33, 0.0, 0.0, 10.0, 3.0, 3)],
    jobs.delivery_time_comparison: [(FOCAL, 12.2, 10.5, 10, 18, 4)],
    jobs.total_cost_comparison: [(FOCAL, "Burger", 66.33, 99.0, 3)],
    jobs.geographic_comparison: [
        (FOCAL, "Town", 6.67, 3.33, 99.0, 10.33, 3),
        (FOCAL, "town", 0.5, None, 1.0, 18.0, 1),
        (RIVAL, "Town", 4.0, None, 6.0, None, 1),
    ],
    jobs.zone_type_comparison: [
        (FOCAL, "middle", 5.12, 3.33, 66.33, 12.25, 4),
        (RIVAL, "rural", 4.0, None, 6.0, None, 1),
    ],
    jobs.promotion_summary: [(FOCAL, 5, 2, 40.0), (RIVAL, 1, 0, 0.0)],
    jobs.competitive_position: [
        (
            "computed",
            5.12,
            4.0,
            28.1,
            "more_expensive",
            3.33,
            None,
            12.2,
            None,
            66.33,
            6.0,
        )
    ],
    jobs.geo_pivot: [
        ("Town", 99.0, 6.0, None, None, None),
        ("town", 1.0, None, None, None, None),
    ],
}


@pytest.fixture(scope="module")
def hand_made(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("hand_made"), observations=ROWS)


@pytest.mark.parametrize("job", EXPECTED)
def test_handles_duplicates_nulls_and_rounding_ties(spark, hand_made, job):
    assert_rows_equal(collect_sorted_rows(job(spark, hand_made)), EXPECTED[job])


def test_price_position_uses_unrounded_gap_to_pooled_competitors(spark, tables):
    rows = [make_observation(run_id=9)]
    for run_id, price in enumerate([97.99, 98, 102, 102.01]):
        competitor_quotes = [(RIVAL, 90), (RIVAL, 90), (OTHER_RIVAL, 120)]
        rows += [
            make_observation(*quote, run_id=run_id)
            for quote in [(FOCAL, price), *competitor_quotes]
        ]
    result_df = jobs.position_by_run(spark, tables(observations=rows))
    assert collect_sorted_rows(
        result_df, "run_id", "price_difference_pct", "price_position"
    ) == [
        (0, -2.0, "cheaper"),
        (1, -2.0, "similar"),
        (2, 2.0, "similar"),
        (3, 2.0, "more_expensive"),
        (9, None, None),
    ]


def test_cube_distinguishes_null_dimensions_from_totals(spark, hand_made):
    cube_df = jobs.position_cube(spark, hand_made)
    assert collect_sorted_rows(cube_df.groupBy("level").sum("records")) == [
        (level, 6) for level in range(8)
    ]
    assert_rows_equal(
        collect_sorted_rows(
            cube_df.filter("level IN (3, 7)"),
            "city",
            "records",
            "addresses",
            "focal_price",
            "competitor_price",
        ),
        [
            ("(all)", 6, 1, 5.125, 4.0),
            ("(unknown)", 1, 1, None, None),
            ("Town", 4, 1, 20 / 3, 4.0),
            ("town", 1, 1, 0.5, None),
        ],
    )
