import pytest

from basketwatch.comparison.measures import read_measures
from basketwatch.findings import jobs, rules, sql
from basketwatch.findings.assessment import assess, rank_findings
from basketwatch.findings.wording import FINDING_TEMPLATES
from tests.builders import FOCAL, OTHER_RIVAL, RIVAL, timestamp_at, make_observation
from tests.compare import assert_matches_sql, collect_sorted_rows


def make_focal_rival_pair(column: str, focal_value, rival_value) -> list[dict]:
    return [
        make_observation(FOCAL, **{column: focal_value}),
        make_observation(RIVAL, **{column: rival_value}),
    ]


def make_promotion_observations(focal_pct: int, rival_pct: int) -> list[dict]:
    return [
        make_observation(platform, active_promotions="" if i < promotion_pct else None)
        for platform, promotion_pct in {FOCAL: focal_pct, RIVAL: rival_pct}.items()
        for i in range(100)
    ]


def make_city_observations(*prices: float) -> list[dict]:
    return [
        make_observation(price=price, city=f"City {i}")
        for i, price in enumerate(prices)
    ]


def make_zone_observations(popular_fee: float, wealthy_fee: float | None) -> list[dict]:
    return [
        make_observation(zone_type=" Popular", delivery_fee=popular_fee),
        make_observation(zone_type="WEALTHY", delivery_fee=wealthy_fee),
    ]


# Each case is (rule_seq, input records, expected outcome). Thresholds are exclusive.
CASES = [
    (1, make_focal_rival_pair("product_price", 102, 100), "similar"),
    (1, make_focal_rival_pair("product_price", 98, 100), "similar"),
    (1, make_focal_rival_pair("product_price", 102.01, 100), "more_expensive"),
    (1, make_focal_rival_pair("product_price", 97.99, 100), "cheaper"),
    (1, make_focal_rival_pair("product_price", 50, 0), "similar"),
    (1, make_focal_rival_pair("product_price", None, 100), "similar"),
    (1, make_focal_rival_pair("scrape_success", True, None), None),
    (2, make_focal_rival_pair("estimated_delivery_minutes", 33, 30), None),
    (2, make_focal_rival_pair("estimated_delivery_minutes", 34, 30), "slower"),
    (2, make_focal_rival_pair("estimated_delivery_minutes", 26, 30), "faster"),
    (2, make_focal_rival_pair("estimated_delivery_minutes", 60, None), None),
    (3, make_focal_rival_pair("delivery_fee", 21, 20), None),
    (3, make_focal_rival_pair("delivery_fee", 21.01, 20), "higher"),
    (3, make_focal_rival_pair("delivery_fee", 18.99, 20), "lower"),
    (3, make_focal_rival_pair("delivery_fee", 30, 0), None),
    (
        3,
        [
            *make_focal_rival_pair("delivery_fee", 20, 20),
            make_observation(service_fee=50),
        ],
        None,
    ),
    (4, make_promotion_observations(15, 10), None),
    (4, make_promotion_observations(16, 10), "more"),
    (4, make_promotion_observations(4, 10), "fewer"),
    (5, make_city_observations(95, 105), None),
    (5, make_city_observations(95, 105.01), "wide_spread"),
    (5, make_city_observations(0, 0), None),
    (6, make_focal_rival_pair("total_final_price", 103, 100), None),
    (6, make_focal_rival_pair("total_final_price", 103.01, 100), "higher"),
    (6, make_focal_rival_pair("total_final_price", 96.99, 100), "lower"),
    (7, make_zone_observations(20.004, 20), None),
    (7, make_zone_observations(20.01, 20), "popular_pays_more"),
    (7, make_zone_observations(20, None), None),
]


def test_rules_fire_only_beyond_their_thresholds(spark, tables):
    rows = [
        row | {"run_id": case}
        for case, (_, records, _) in enumerate(CASES)
        for row in records
    ]
    assessment = assess(
        read_measures(spark, tables(observations=rows)), FOCAL, ["run_id"]
    )
    findings = collect_sorted_rows(
        rank_findings(assessment, ["run_id"], len(rules.RULES)),
        "run_id",
        "rule_seq",
        "outcome",
    )
    outcomes = {(case, seq): outcome for case, seq, outcome in findings}
    assert [outcomes.get((case, seq)) for case, (seq, _, _) in enumerate(CASES)] == [
        outcome for *_, outcome in CASES
    ]


def test_breaks_ties_alphabetically(spark, tables):
    rows = [
        make_observation(platform, estimated_delivery_minutes=20)
        for platform in (RIVAL, OTHER_RIVAL)
    ]
    rows += [
        row | {"estimated_delivery_minutes": 40}
        for row in make_city_observations(50, 200, 50, 200)
    ]
    findings_df = jobs.all_findings(spark, tables(observations=rows)).filter(
        "entity IS NOT NULL"
    )
    assert collect_sorted_rows(findings_df, "rule_seq", "entity") == [
        (2, OTHER_RIVAL),
        (5, "City 1|City 0"),
    ]


def test_focal_platform_is_configurable(spark, tables):
    rows = [make_observation("O'Hare 100%", 80), make_observation(FOCAL, 100)]
    assert collect_sorted_rows(
        jobs.top_findings(spark, tables(observations=rows), focal="O'Hare 100%"),
        "outcome",
        "message",
    ) == [
        (
            "cheaper",
            "O'Hare 100% lists products at $80.00 on average, 20.0% below the competitors' $100.00.",
        )
    ]


def test_totals_are_averaged_over_records_or_over_products(spark, tables):
    rows = [
        make_observation(FOCAL, total_final_price=90),
        make_observation(RIVAL, total_final_price=200, product_name="Feast"),
    ]
    rows += [make_observation(RIVAL, total_final_price=40)] * 3
    assert collect_sorted_rows(
        jobs.mean_of_means(spark, tables(observations=rows))
    ) == [
        ("competitors", 80, 120),
        ("focal", 90, 90),
    ]


@pytest.mark.parametrize(
    ("job", "limit"), [(jobs.top_findings, 5), (jobs.all_findings, 7)]
)
def test_findings_are_ranked_and_limited(spark, data_dir, job, limit):
    findings_df = job(spark, data_dir)
    assert_matches_sql(
        findings_df.drop("message"),
        f"{sql.FINDING_FIGURES} WHERE insight_number <= {limit}",
        data_dir,
    )
    assert all(
        FOCAL in message and "null" not in message
        for (message,) in collect_sorted_rows(findings_df, "message")
    )


def test_every_outcome_has_a_message_template():
    outcomes = {
        (rule.seq, outcome.name)
        for rule in rules.RULES
        for outcome in (rule.above, rule.below, rule.between)
        if outcome
    }
    assert outcomes == set(FINDING_TEMPLATES)


def test_compares_only_consecutive_active_weeks(spark, tables):
    rows = [
        make_observation(scrape_timestamp=timestamp_at(weeks=week)) for week in (0, 4)
    ]
    for week, price in {1: 110, 2: 120, 3: 90, 6: 90}.items():
        rows += [
            make_observation(*quote, scrape_timestamp=timestamp_at(weeks=week))
            for quote in ((FOCAL, price), (RIVAL, 100))
        ]
    assert collect_sorted_rows(
        jobs.weekly_finding_changes(spark, tables(observations=rows)).drop("city")
    ) == [
        (timestamp_at(weeks=1).date(), 1, "none", "more_expensive", "opened"),
        (timestamp_at(weeks=3).date(), 1, "more_expensive", "cheaper", "changed"),
        (timestamp_at(weeks=4).date(), 1, "cheaper", "none", "closed"),
    ]
