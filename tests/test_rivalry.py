"""Test the competitor comparison jobs on small inputs with hand-computed expected results."""

from basketwatch.rivalry import jobs
from tests.builders import (
    FOCAL,
    OTHER_RIVAL,
    RIVAL,
    address,
    timestamp_at,
    make_observation,
    make_product,
)
from tests.compare import assert_rows_equal, collect_sorted_rows


def test_price_gap_of_exactly_two_percent_counts_as_similar(spark, tables):
    rows = [
        make_observation(RIVAL, 1, run_id=0),
        make_observation(FOCAL, 500, run_id=9),
    ]
    for run_id, price in enumerate([97, 98, 102, 103]):
        rows += [
            make_observation(FOCAL, price, run_id=run_id, total_final_price=price),
            make_observation(
                RIVAL,
                100,
                run_id=run_id,
                total_final_price=110 if run_id == 0 else None,
            ),
        ]
    result_df = jobs.matched_price_gap(spark, tables(observations=rows * 2))
    assert collect_sorted_rows(result_df) == [
        (RIVAL, "burger", 4, 100, 100, 1, 2, 1, 97, 110)
    ]


def test_cost_gap_components_sum_to_total(spark, tables):
    rows = [
        make_observation(FOCAL, 110, delivery_fee=0, service_fee=4),
        make_observation(RIVAL, 100, delivery_fee=25),
    ]
    result_df = jobs.cost_gap_breakdown(
        spark, tables(observations=[*rows, make_observation(OTHER_RIVAL)])
    )
    assert collect_sorted_rows(result_df) == [("Town", RIVAL, 1, 10, -25, 4, -11)]


def test_cheapest_platform_share_splits_ties_and_excludes_null_delivery_fees(
    spark, tables
):
    offers = [
        (1, FOCAL, 50),
        (1, RIVAL, 50),
        (2, FOCAL, 60),
        (2, RIVAL, 40),
        (3, FOCAL, 9),
    ]
    rows = [
        make_observation(
            platform, run_id=run_id, total_final_price=total, delivery_fee=0
        )
        for run_id, platform, total in offers
    ]
    rows.append(make_observation(RIVAL, run_id=3, total_final_price=1))
    result_df = jobs.cheapest_platform_share(spark, tables(observations=rows * 2))
    assert collect_sorted_rows(result_df) == [
        ("Town", FOCAL, 2, 0.5, 25, 10),
        ("Town", RIVAL, 2, 1.5, 75, 0),
    ]


def test_complete_basket_applies_latest_offer_fees_once(spark, tables):
    rows = [
        make_observation(
            FOCAL,
            20,
            product_id="tea",
            delivery_fee=8,
            service_fee=2,
            scrape_timestamp=timestamp_at(seconds=1),
        ),
        make_observation(FOCAL, 100, delivery_fee=99),
        make_observation(RIVAL, 100),
        make_observation(RIVAL, 30, product_id="tea"),
        make_observation(OTHER_RIVAL, 1),
    ]
    result_df = jobs.basket_cost(
        spark,
        tables(
            observations=rows,
            products=[make_product("burger", "B"), make_product("tea", "T")],
        ),
    )
    assert collect_sorted_rows(
        result_df, "platform", "goods", "fees", "fee_known", "cost_rank"
    ) == [
        (FOCAL, 120, 10, True, 1),
        (RIVAL, 130, 0, False, 1),
    ]


def test_address_ranking_requires_five_comparisons_and_breaks_ties_by_label(
    spark, tables
):
    address_cases = {"b": (5, 110), "a": (5, 110), "few": (4, 900), "cheap": (6, 95)}
    rows = [
        make_observation(
            platform, run_id=run_id, address_label=label, total_final_price=total
        )
        for label, (comparison_count, focal_total) in address_cases.items()
        for run_id in range(comparison_count)
        for platform, total in {
            FOCAL: focal_total,
            RIVAL: 100,
            OTHER_RIVAL: 300,
        }.items()
    ]
    result_df = jobs.least_competitive_addresses(
        spark, tables(observations=rows, addresses=[*map(address, address_cases)])
    )
    assert collect_sorted_rows(result_df) == [
        ("Town", 1, "a", 5, 10),
        ("Town", 2, "b", 5, 10),
        ("Town", 3, "cheap", 6, -5),
    ]


def test_asof_competitor_quote_uses_inclusive_24_hour_lookback(spark, tables):
    timestamps = [
        timestamp_at(microseconds=-1),
        timestamp_at(),
        timestamp_at(seconds=1.9),
        timestamp_at(hours=24),
        timestamp_at(hours=24, microseconds=1),
    ]
    rows = [
        make_observation(RIVAL, 7),
        make_observation(RIVAL, 8),
        make_observation(OTHER_RIVAL, product_id="tea"),
    ]
    rows += [
        make_observation(FOCAL, price, scrape_timestamp=timestamp)
        for price, timestamp in enumerate(timestamps, 1)
    ]
    result_df = jobs.asof_competitor_quote(spark, tables(observations=rows * 2))
    assert collect_sorted_rows(
        result_df, "age_seconds", "focal_price", "competitor_price"
    ) == [(0, 2, 8), (1, 3, 8), (86_400, 4, 8)]


def test_price_follow_lag_counts_strictly_later_changes_within_one_week(spark, tables):
    rival_responses = {
        "a": (timestamp_at(hours=168), 110),
        "b": (timestamp_at(hours=2), 110),
        "late": (timestamp_at(hours=168, microseconds=1), 110),
    }
    rival_responses |= {
        "at once": (timestamp_at(), 110),
        "other way": (timestamp_at(hours=1), 90),
    }
    baseline_quotes = [
        (platform, timestamp_at(days=-1), 100) for platform in (FOCAL, RIVAL)
    ]
    rows = [
        make_observation(
            platform, price, address_label=label, scrape_timestamp=timestamp
        )
        for label, response in rival_responses.items()
        for platform, timestamp, price in [
            *baseline_quotes,
            (FOCAL, timestamp_at(), 120),
            (RIVAL, *response),
        ]
    ]
    assert_rows_equal(
        collect_sorted_rows(jobs.price_follow_lag(spark, tables(observations=rows))),
        [(FOCAL, RIVAL, 5, 2, 85.0)],
    )
