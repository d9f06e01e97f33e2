import json
import random
import statistics
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest

from basketwatch.estimates import bootstrap, jobs
from basketwatch.estimates.summaries import (
    QUANTILE_PROBABILITIES,
    estimate_addresses_between,
)
from basketwatch.sources.schemas import RECORD_FIELDS
from tests import brute_force
from tests.builders import FOCAL, RIVAL, timestamp_at, load, make_observation
from tests.compare import collect_sorted_rows


def test_quantile_rank_error_is_within_half_a_percent(spark, tables):
    totals = np.random.default_rng(2).lognormal(5, 1, 40_000)
    rows = [make_observation(total_final_price=total) for total in totals.tolist()]
    rows += [
        make_observation(total_final_price=1, product_name=None),
        make_observation(total_final_price=1, scrape_success=None),
    ]
    ((_, _, count, *estimates),) = collect_sorted_rows(
        jobs.approx_price_quantiles(
            spark, tables(observations=[*rows, make_observation()])
        )
    )
    assert count == len(totals)
    for estimate, quantile in zip(
        estimates, QUANTILE_PROBABILITIES.values(), strict=True
    ):
        assert estimate in totals and (totals <= estimate).mean() == pytest.approx(
            quantile, abs=0.005
        )


def test_address_counts_are_within_five_percent(spark, tables, output):
    addresses_by_day = {
        0: range(30_000),
        3: range(20_000, 45_000),
        7: range(5),
        20: range(1),
    }
    rows = [
        make_observation(
            address_label=str(label or ""), scrape_timestamp=timestamp_at(days=day)
        )
        for day in addresses_by_day
        for label in addresses_by_day[day]
    ]
    coverage = collect_sorted_rows(
        jobs.approx_address_coverage(
            spark, tables(observations=rows * 2), output_dir=output.path
        )
    )
    for (_, day, record_count, daily_estimate, weekly_estimate), offset in zip(
        coverage, addresses_by_day, strict=True
    ):
        weekly_addresses = set().union(
            *(
                labels
                for other_offset, labels in addresses_by_day.items()
                if 0 <= offset - other_offset < 7
            )
        )
        assert (day, record_count) == (
            date(2025, 9, 1) + timedelta(offset),
            2 * len(addresses_by_day[offset]),
        )
        assert (daily_estimate, weekly_estimate) == pytest.approx(
            (len(addresses_by_day[offset]), len(weekly_addresses)), rel=0.05
        )
    monthly_df = estimate_addresses_between(
        output.published("address_sketches").read(), date(2025, 9, 1), date(2025, 9, 30)
    )
    assert collect_sorted_rows(monthly_df) == [(FOCAL, pytest.approx(45_000, rel=0.05))]


def test_stratified_sample_is_balanced_unbiased_and_deterministic(
    spark, data_dir, tables, output
):
    observations = load(data_dir, "observations")
    quotes_with_zone = [
        row | {"zone_type": row["zone_type"].lower().strip()}
        for row in brute_force.get_valid_quotes(observations)
        if row["zone_type"] is not None
    ]
    strata = brute_force.group_rows(
        quotes_with_zone, "platform", "product_id", "zone_type"
    )
    sample_df = jobs.stratified_demo_sample(spark, data_dir, output_dir=output.path)
    sampled_strata = brute_force.group_rows(
        sample_df.orderBy("record_id").toArrow().to_pylist(),
        "platform",
        "product_id",
        "zone_type",
    )

    assert sampled_strata.keys() == strata.keys()
    ranks = []
    for stratum, rows in sampled_strata.items():
        chronological_ids = [
            row["record_id"]
            for row in sorted(strata[stratum], key=lambda row: row["scrape_timestamp"])
        ]
        assert [(row["position"], row["stratum_size"]) for row in rows] == [
            (n + 1, len(chronological_ids))
            for n in range(min(20, len(chronological_ids)))
        ]
        ranks += [
            (chronological_ids.index(record_id) + 0.5) / len(chronological_ids)
            for record_id in {row["record_id"] for row in rows}
        ]
    assert statistics.fmean(ranks) == pytest.approx(0.5, abs=0.02)
    exported_records = json.loads(
        Path(output.path, "sample", "sample_data.json").read_text(encoding="utf-8")
    )
    assert [list(record) for record in exported_records] == [list(RECORD_FIELDS)] * len(
        ranks
    )
    reordered_dir = tables(observations=observations[::-1] + observations[:999])
    assert collect_sorted_rows(
        jobs.stratified_demo_sample(spark, reordered_dir)
    ) == collect_sorted_rows(sample_df)


@pytest.mark.parametrize(
    ("addresses", "block"), [(40, bootstrap.BLOCK_ADDRESSES), (1500, 256)]
)
def test_confidence_intervals_match_address_level_bootstrap(
    spark, tables, monkeypatch, addresses, block
):
    monkeypatch.setattr(bootstrap, "BLOCK_ADDRESSES", block)
    rng = random.Random(4)
    rows, totals = [], np.zeros((addresses, 2, 2))
    for address_index in range(addresses):
        for platform_index, platform in enumerate((FOCAL, RIVAL)):
            price, count = rng.randrange(80, 140), (
                addresses // 2
                if address_index == 0
                else rng.randrange(platform_index, 3)
            )
            rows += [
                make_observation(platform, price, address_label=str(address_index))
                for _ in range(count)
            ]
            totals[address_index, platform_index] = price * count, count
    rows += [
        make_observation(FOCAL, 30, product_id="rare"),
        make_observation(RIVAL, 20, product_id="rare"),
        make_observation(product_id="own"),
    ]

    def compute_price_index(weights):
        sums = np.tensordot(weights, totals, 1)
        return (
            100
            * sums[..., 0, 0]
            / sums[..., 0, 1]
            / (sums[..., 1, 0] / sums[..., 1, 1])
        )

    low, high = np.percentile(
        compute_price_index(
            np.random.default_rng(9).multinomial(
                addresses, [1 / addresses] * addresses, 10_000
            )
        ),
        [2.5, 97.5],
    )
    bounds = (pytest.approx(bound, abs=(high - low) / 8) for bound in (low, high))
    intervals = collect_sorted_rows(
        jobs.price_gap_confidence(spark, tables(observations=rows + rows[:9]))
    )
    assert intervals == [
        (
            "burger",
            addresses,
            pytest.approx(compute_price_index(np.ones(addresses))),
            *bounds,
        ),
        ("rare", 1, 150, None, None),
    ]
    assert (
        collect_sorted_rows(
            jobs.price_gap_confidence(spark, tables(observations=rows[::-1]))
        )
        == intervals
    )


def test_block_counts_sum_to_address_count_per_resample():
    address_count = 4 * bootstrap.BLOCK_ADDRESSES + 10
    block_counts = np.array(
        [bootstrap.sample_block_counts(block, address_count) for block in range(5)]
    )
    assert set(block_counts.sum(axis=0)) == {address_count}
    assert (block_counts[-1].mean(), block_counts[-1].var()) == pytest.approx(
        (10, 10), rel=0.1
    )


def test_opposite_outliers_widen_the_interval_instead_of_cancelling(spark, tables):
    focal_prices = {f"Town-{n}": 100 for n in range(28)} | {
        "Town-42": 160,
        "Town-97": 40,
    }
    rows = [
        make_observation(FOCAL, price, address_label=label)
        for label, price in focal_prices.items()
    ]
    rows += [
        make_observation(RIVAL, 100, address_label=label) for label in focal_prices
    ]
    assert collect_sorted_rows(
        jobs.price_gap_confidence(spark, tables(observations=rows)), "low", "high"
    ) == [(94, 106)]


def test_frequent_promotions_normalizes_case_and_breaks_ties_by_text(spark, tables):
    rows = [
        make_observation(active_promotions=text)
        for text in ("2x1", " 2X1", "b", "", None)
    ]
    assert collect_sorted_rows(
        jobs.frequent_promotions(spark, tables(observations=rows * 2), per_platform=2)
    ) == [
        (FOCAL, 1, "2x1", 4, 8),
        (FOCAL, 2, "", 2, 8),
    ]
