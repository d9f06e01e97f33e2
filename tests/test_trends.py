"""Tests for the trend jobs, using small inputs with hand-calculated expected results."""

from datetime import date

from basketwatch.trends import jobs
from tests.builders import FOCAL, RIVAL, timestamp_at, make_observation
from tests.compare import assert_rows_equal, collect_sorted_rows


def make_observation_on_day(
    day: float, price: float, platform: str = FOCAL, **fields
) -> dict:
    return make_observation(
        platform, price, scrape_timestamp=timestamp_at(days=day), **fields
    )


def test_price_intervals_ignore_failed_scrapes_and_superseded_quotes(spark, tables):
    rows = [
        make_observation_on_day(0, 100),
        make_observation_on_day(1, 5, scrape_success=False),
        make_observation_on_day(2, 7),
    ]
    rows += [
        make_observation_on_day(2, 100),
        make_observation_on_day(3, 125),
        make_observation_on_day(9, 100),
    ]
    result_df = jobs.price_history_intervals(spark, tables(observations=rows * 2))
    assert_rows_equal(
        collect_sorted_rows(
            result_df, "valid_from", "valid_to", "product_price", "quotes", "change_pct"
        ),
        [
            (timestamp_at(), timestamp_at(days=3), 100.0, 2, None),
            (timestamp_at(days=3), timestamp_at(days=9), 125.0, 1, 25.0),
            (timestamp_at(days=9), None, 100.0, 1, -20.0),
        ],
    )


def test_hour_weekday_profile_normalizes_prices_per_series(spark, tables):
    rows = [
        make_observation_on_day(0, 50, delivery_fee=0),
        make_observation_on_day(0, 7, product_id="tea", delivery_fee=10),
        make_observation_on_day(6.99, 150),
    ]
    result_df = jobs.hour_weekday_profile(
        spark, tables(observations=[*rows, rows[0], make_observation_on_day(0, 0)])
    )
    assert_rows_equal(
        collect_sorted_rows(result_df),
        [(FOCAL, 1, 0, 2, 75.0, 5.0, None), (FOCAL, 7, 23, 1, 150.0, None, None)],
    )


def test_rolling_price_gap_covers_exactly_seven_calendar_days(spark, tables):
    rows = [
        make_observation_on_day(0, 90),
        make_observation_on_day(0.9, 90),
        make_observation_on_day(6.9, 120),
        make_observation_on_day(6, 50, RIVAL),
        make_observation_on_day(7, 70, RIVAL),
    ]
    result_df = jobs.rolling_price_gap(
        spark,
        tables(observations=[*rows, *rows, make_observation_on_day(1, 5, city=None)]),
    )
    assert_rows_equal(
        collect_sorted_rows(
            result_df, "day", "focal_quotes", "competitor_quotes", "price_index"
        ),
        [
            (date(2025, 9, 1), 2, 0, None),
            (date(2025, 9, 7), 3, 1, 200.0),
            (date(2025, 9, 8), 1, 2, 200.0),
        ],
    )


def test_weekly_price_index_chains_only_consecutive_weeks(spark, tables):
    rows = [
        make_observation_on_day(0, 50),
        make_observation_on_day(6.9, 150),
        make_observation_on_day(7, 400),
        make_observation_on_day(21, 999),
    ]
    rows += [make_observation_on_day(day, 10, product_id="tea") for day in (0, 7)] + [
        make_observation_on_day(7, 77, product_id="new")
    ]
    assert_rows_equal(
        collect_sorted_rows(
            jobs.compute_weekly_price_index(spark, tables(observations=rows)),
            "week",
            "matched",
            "link",
            "price_index",
        ),
        [
            (date(2025, 9, 1), 0, None, 100.0),
            (date(2025, 9, 8), 2, 2.0, 200.0),
            (date(2025, 9, 22), 0, None, 200.0),
        ],
    )


def test_outlier_detection_requires_nonzero_mad(spark, tables):
    rows = [make_observation(price=price) for price in (0, 99, 100, 102, 103, 111)]
    rows += [make_observation(price=price, city="Flat") for price in (5, 5, 5, 900)]
    result_df = jobs.detect_price_outliers(spark, tables(observations=[*rows, rows[0]]))
    assert_rows_equal(
        collect_sorted_rows(result_df, "product_price", "median_price", "mad", "score"),
        [(0, 101, 2, -34.06225)],
    )


def test_promotion_episodes_ignore_case_and_treat_empty_string_as_promotion(
    spark, tables
):
    offers = [(100, None), (80, "2x1"), (70, " 2X1"), (90, "")]
    rows = [
        make_observation_on_day(day, price, active_promotions=text)
        for day, (price, text) in enumerate(offers)
    ]
    result_df = jobs.find_promotion_episodes(spark, tables(observations=rows * 2))
    assert collect_sorted_rows(
        result_df,
        "promotion",
        "last_seen",
        "quotes",
        "mean_price",
        "price_before",
        "ongoing",
    ) == [
        ("", timestamp_at(days=3), 1, 90, 70, True),
        ("2x1", timestamp_at(days=2), 2, 75, 100, False),
    ]


def test_discounts_prefer_percentage_over_amount_and_are_capped_at_price(spark, tables):
    promotion_texts = [None, "$5 or 12.5 %", "-$ 1,000", "$20", "2x1", ""]
    result_df = jobs.compute_promotion_discounts(
        spark,
        tables(
            observations=[
                make_observation_on_day(0, 200, active_promotions=text)
                for text in promotion_texts
            ]
        ),
    )
    assert collect_sorted_rows(result_df.drop("platform")) == [
        ("amount", 2, 110, 55),
        ("none", 1, 0, 0),
        ("other", 2, 0, 0),
        ("percent", 1, 25, 12.5),
    ]
