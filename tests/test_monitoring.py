from collections import Counter
from datetime import timedelta

from basketwatch.extraction.jobs import parse_coverage
from basketwatch.monitoring import jobs
from basketwatch.sources.schemas import TABLE_SCHEMAS
from tests import brute_force
from tests.builders import (
    FOCAL,
    RIVAL,
    address,
    timestamp_at,
    make_class_rule,
    load,
    node,
    make_observation,
    make_platform,
    make_product,
    run,
    visit,
)
from tests.compare import assert_rows_equal, collect_sorted_rows


def test_failure_streak_requires_three_failed_runs_and_ends_on_any_success(
    spark, tables
):
    outcomes = [
        [False],
        [None],
        [False, True],
        [False],
        [False, False],
        [None],
        [True],
        [False],
        [False],
        [False],
    ]
    rows = [
        make_observation(
            run_id=run_id,
            scrape_timestamp=timestamp_at(hours=run_id),
            scrape_success=success,
        )
        for run_id, success_flags in enumerate(outcomes)
        for success in success_flags
    ]
    streaks_df = jobs.failure_streaks(spark, tables(observations=rows))
    assert collect_sorted_rows(
        streaks_df, "first_run_id", "attempts", "recovered_at"
    ) == [(3, 3, timestamp_at(hours=6)), (7, 3, None)]


def test_selector_drift_flags_rule_when_hit_rate_drops_by_more_than_half(spark, tables):
    hits_by_run = {1: 8, 2: 4, 3: 2}
    visits = [
        visit(10 * run_id + page, run_id=run_id)
        for run_id in hits_by_run
        for page in range(8)
    ]
    nodes = [
        node(
            row["visit_id"],
            0,
            "$5",
            "old" if row["visit_id"] % 10 < hits_by_run[row["run_id"]] else "new",
        )
        for row in visits
    ]
    data_dir = tables(
        visits=visits,
        page_nodes=nodes,
        selector_rules=[make_class_rule("fee", 1, "old")],
        scrape_runs=[run(1), run(2), run(3)],
    )
    drift_df = jobs.selector_drift(spark, data_dir)
    assert collect_sorted_rows(
        drift_df, "run_id", "hits", "earlier_hits", "broken"
    ) == [
        (1, 8, 0, False),
        (2, 4, 8, False),
        (3, 2, 12, True),
    ]


def test_layout_changes_match_python_reference(spark, data_dir):
    page_counts, class_counts = Counter(), Counter()
    for page in brute_force.distinct(load(data_dir, "page_archive"), "page_id"):
        if elements := brute_force.PageParser(page["html"]).elements:
            platform_week = page["platform"], page["captured_at"].date() - timedelta(
                page["captured_at"].weekday()
            )
            class_values = [
                attr["value"]
                for element in elements
                for attr in element["attrs"]
                if attr["name"] == "class"
            ]
            page_counts[platform_week] += 1
            class_counts.update(
                (*platform_week, css_class)
                for css_class in set(" ".join(class_values).split())
            )
    expected = []
    for (platform, week), total_pages in page_counts.items():
        previous_week = week - timedelta(7)
        for css_class in (
            {key[2] for key in class_counts}
            if page_counts[platform, previous_week]
            else ()
        ):
            current_count = class_counts[platform, week, css_class]
            previous_count = class_counts[platform, previous_week, css_class]
            if (current_count > total_pages / 2) != (
                previous_count > page_counts[platform, previous_week] / 2
            ):
                expected.append(
                    (
                        platform,
                        week,
                        css_class,
                        "rose" if current_count > total_pages / 2 else "fell",
                        current_count,
                        previous_count,
                    )
                )
    assert_rows_equal(
        collect_sorted_rows(jobs.layout_changes(spark, data_dir)), expected
    )


def test_selector_repair_proposes_new_class_and_ignores_mislabelled_node(spark, tables):
    node_specs_by_role = {
        "price": ("$90", "x7 bold"),
        "other": ("$120", "was bold"),
        "fee": ("$15", "ride"),
    }
    nodes = [
        node(visit_id, ordinal, *spec)
        for visit_id in range(6)
        for ordinal, spec in enumerate(node_specs_by_role.values())
    ]
    labels = [
        {
            "visit_id": row["visit_id"],
            "ordinal": row["ordinal"],
            "node_role": list(node_specs_by_role)[row["ordinal"]],
        }
        for row in nodes
    ]
    labels[1]["node_role"] = "fee"
    rules = [make_class_rule("price", 4, "amount"), make_class_rule("fee", 1, "ride")]
    data_dir = tables(
        visits=[visit(visit_id) for visit_id in range(6)] * 2,
        page_nodes=nodes * 2,
        node_labels=labels,
        selector_rules=rules,
    )
    assert collect_sorted_rows(jobs.selector_repair(spark, data_dir)) == [
        (FOCAL, "price", 5, "span", "class", "contains", ["x7"], None, 6, 1.0, 6, 6, 6)
    ]


def test_selector_repair_restores_price_coverage_on_unlabelled_pages(
    spark, data_dir, tables
):
    labelled_visit_ids = {row["visit_id"] for row in load(data_dir, "node_labels")}
    holdout_tables = {
        name: load(data_dir, name) for name in ("page_nodes", "scrape_runs", "products")
    }
    holdout_tables["visits"] = [
        row
        for row in load(data_dir, "visits")
        if row["visit_id"] not in labelled_visit_ids
    ]
    rules = load(data_dir, "selector_rules")
    proposals = (
        jobs.selector_repair(spark, data_dir)
        .select(*TABLE_SCHEMAS["selector_rules"])
        .toArrow()
        .to_pylist()
    )

    def compute_min_price_coverage(selector_rules):
        coverage_df = parse_coverage(
            spark, tables(**holdout_tables, selector_rules=selector_rules)
        ).filter("field = 'price' AND attempts > 50")
        return min(
            parsed / attempts
            for parsed, attempts in collect_sorted_rows(
                coverage_df, "parsed", "attempts"
            )
        )

    assert compute_min_price_coverage(rules) < 0.7
    assert compute_min_price_coverage(rules + proposals) > 0.85


def test_success_rates_round_half_to_even_and_include_duplicates(spark, tables):
    rows = [
        make_observation(),
        *[make_observation(scrape_success=None)] * 7,
        *[make_observation(RIVAL)] * 2,
    ]
    rows.append(make_observation(run_id=2, scrape_success=False))
    assert collect_sorted_rows(jobs.run_stats(spark, tables(observations=rows))) == [
        (1, FOCAL, 8, 1, 12, 10, 3, 30, False),
        (1, RIVAL, 2, 2, 100, 10, 3, 30, False),
        (2, FOCAL, 1, 0, 0, 1, 0, 0, True),
    ]


def test_failures_are_classified_by_exact_error_message(spark, tables):
    messages = [
        None,
        "Failed to set delivery address",
        "Restaurant not found",
        "restaurant not found",
        "",
    ]
    rows = [
        make_observation(scrape_success=None, error_message=message)
        for message in messages
    ]
    rows += [make_observation(error_message=message) for message in messages]
    assert collect_sorted_rows(
        jobs.failure_breakdown(spark, tables(observations=rows * 2)),
        "reason",
        "failures",
        "share_pct",
    ) == [
        (reason, 1, 10)
        for reason in ("address", "exception", "product", "restaurant", "unexplained")
    ]


def test_coverage_is_stale_only_when_older_than_one_week(spark, tables):
    rows = [
        make_observation(address_label="fresh"),
        make_observation(
            address_label="stale", scrape_timestamp=timestamp_at(microseconds=-1)
        ),
        make_observation(
            address_label="never_succeeded",
            scrape_success=None,
            scrape_timestamp=timestamp_at(hours=168),
        ),
    ]
    data_dir = tables(
        observations=rows * 2,
        addresses=[*map(address, ("fresh", "stale", "never_succeeded", "never_tried"))],
        platforms=[make_platform(FOCAL), make_platform(RIVAL, enabled=False)],
        products=[make_product("burger", "Burger")],
    )
    assert collect_sorted_rows(
        jobs.coverage_gaps(spark, data_dir), "address_label", "status", "records"
    ) == [
        (status, status, record_count)
        for status, record_count in {
            "never_succeeded": 1,
            "never_tried": 0,
            "stale": 1,
        }.items()
    ]


def test_second_proposed_selector_recovers_nodes_missed_by_first(spark, tables):
    node_specs = (
        [("price", "b", "cost")] * 5
        + [("price", "i", "sale")] * 2
        + [("other", "i", "note")] * 3
    )
    data_dir = tables(
        visits=[visit(1)],
        page_nodes=[
            node(1, ordinal, "9", css_class, tag=tag)
            for ordinal, (_, tag, css_class) in enumerate(node_specs)
        ],
        node_labels=[
            {"visit_id": 1, "ordinal": ordinal, "node_role": role}
            for ordinal, (role, *_) in enumerate(node_specs)
        ],
    )
    proposals_df = jobs.selector_repair(spark, data_dir)
    assert collect_sorted_rows(
        proposals_df, "priority", "attr_values", "recovered_nodes"
    ) == [(1, ["cost"], 5), (2, ["sale"], 2)]
