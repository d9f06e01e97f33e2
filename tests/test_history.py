import json
from datetime import date

import pytest

from basketwatch.history import jobs, sql
from basketwatch.sources.tables import SchemaMismatchError, read_observations
from tests import brute_force
from tests.builders import (
    FOCAL,
    address,
    timestamp_at,
    load,
    make_observation,
    make_product,
    make_result_file,
    make_large_observations,
)
from tests.compare import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.interruptions import stopped_while_writing

KEY_COLUMNS = ("platform", "address_label", "product_name", "scrape_timestamp")


def make_result_json(*records: tuple[str | None, int, float | None]) -> str:
    base_fields = {"platform": FOCAL, "address_label": "Town-Centre"}
    return json.dumps(
        [
            base_fields
            | {
                "product_name": name,
                "scrape_timestamp": timestamp_at(days=day).isoformat(),
                "product_price": price,
            }
            for name, day, price in records
        ]
    )


def test_validation_splits_all_records_into_clean_and_quarantine(
    spark, odd_data_dir, output
):
    jobs.observation_validation(spark, odd_data_dir, output_dir=output.path)
    clean_ids, quarantined_ids = (
        collect_sorted_rows(output.published(name).read(), "record_id")
        for name in ("clean", "quarantine")
    )
    assert clean_ids and sorted(clean_ids + quarantined_ids) == sorted(
        {(row["record_id"],) for row in load(odd_data_dir, "observations")}
    )


def test_validation_raises_on_schema_mismatch(spark, odd_data_dir, tmp_path):
    mismatched_df = read_observations(spark, odd_data_dir).selectExpr(
        "* EXCEPT (city, product_price)", "'9' AS product_price"
    )
    mismatched_df.write.parquet(str(tmp_path / "observations.parquet"))
    with pytest.raises(
        SchemaMismatchError,
        match="city should be string but is missing; product_price should be double",
    ):
        jobs.observation_validation(spark, str(tmp_path))


def test_merge_matches_python_reference(spark, data_dir):
    def get_prices(row):
        return row["product_price"], row["total_final_price"]

    def get_precedence_key(row):
        return (
            row["written_at"],
            row["path"],
            [-1 if price is None else price for price in get_prices(row)],
        )

    merged_by_key = {
        key: ("kept", *get_prices(max(rows, key=lambda row: row["record_id"])), None)
        for key, rows in brute_force.group_rows(
            load(data_dir, "observations"), *KEY_COLUMNS
        ).items()
    }
    incoming_rows = brute_force.parse_valid_records(
        load(data_dir, "result_files"), ".json", ".csv"
    )
    for key, rows in brute_force.group_rows(incoming_rows, *KEY_COLUMNS).items():
        latest_row = max(rows, key=get_precedence_key)
        if key not in merged_by_key or merged_by_key[key][1:3] != get_prices(
            latest_row
        ):
            merged_by_key[key] = (
                "updated" if key in merged_by_key else "inserted",
                *get_prices(latest_row),
                latest_row["path"],
            )
    expected = [
        (*key, *outcome) for key, outcome in merged_by_key.items() if key[2] is not None
    ]
    assert {row[4] for row in expected} == {"kept", "updated", "inserted"}
    assert_rows_equal(
        collect_sorted_rows(jobs.history_merge(spark, data_dir)), expected
    )


def test_merge_recovers_from_interruption_and_is_idempotent(spark, tables, output):
    existing_rows = [
        make_observation(price=1),
        make_observation(price=2),
        make_observation(price=None, scrape_timestamp=timestamp_at(days=1)),
    ]
    existing_rows += [make_observation(product_name=None)]
    files = [
        make_result_file("z.json", make_result_json(("Burger", 0, 99))),
        make_result_file(
            "a.json",
            make_result_json(("Burger", 0, 5), ("Burger", 0, None), (None, 0, 1)),
            written_at=timestamp_at(hours=1),
        ),
        make_result_file(
            "b.json", make_result_json(("Burger", 1, None), ("Fries", 2, None))
        ),
    ]
    data_dir = tables(observations=existing_rows, result_files=files)
    history = output.table("history")
    with stopped_while_writing("history", after_writes=1):
        jobs.history_merge(spark, data_dir, output_dir=output.path)
    assert collect_sorted_rows(history.read(), "product_price") == [(2,), (None,)]
    unchanged_partition_dirs = history.folders([date(2025, 9, 2)])

    columns = ("scrape_timestamp", "action", "product_price", "source_path")
    assert sorted(
        collect_sorted_rows(
            jobs.history_merge(spark, data_dir, output_dir=output.path), *columns
        )
    ) == [
        (timestamp_at(), "updated", 5, "a.json"),
        (timestamp_at(days=1), "kept", None, None),
        (timestamp_at(days=2), "inserted", None, "b.json"),
    ]
    assert sorted(
        collect_sorted_rows(
            jobs.history_merge(spark, data_dir, output_dir=output.path), *columns
        )
    ) == [
        (timestamp_at(days=day), "kept", price, None)
        for day, price in enumerate([5, None, None])
    ]
    assert history.folders([date(2025, 9, 2)]) == unchanged_partition_dirs
    ids = [row["record_id"] for row in existing_rows]
    assert collect_sorted_rows(history.read(), "record_id") == [
        (ids[1],),
        (ids[2],),
        (max(ids) + 1,),
    ]
    assert collect_sorted_rows(
        output.published("quarantine").read(), "path", "reason"
    ) == [("a.json", "product_name is missing")]
    assert output.published("unnamed_observations").read().count() == 1


def test_merge_shuffles_only_records_with_key_conflicts(
    spark, tables, shuffled_bytes, no_size_broadcasts
):
    existing_rows = [
        *make_large_observations(200),
        make_observation(price=7, scrape_timestamp=timestamp_at(minutes=1)),
    ]
    files = [
        make_result_file("a.json", make_result_json(("Burger", 0, 5), ("Fries", 0, 6)))
    ]
    merged_df = jobs.history_merge(
        spark, tables(observations=existing_rows, result_files=files)
    )
    expected = [("inserted", 6), ("kept", 7), *[("kept", 100)] * 198, ("updated", 5)]
    assert collect_sorted_rows(merged_df, "action", "product_price") == expected
    assert 0 < sum(shuffled_bytes) < 200_000


def test_merge_rewrites_only_directories_with_updated_records(
    spark, tables, output, tiny_shards
):
    existing_rows = [
        make_observation(scrape_timestamp=timestamp_at(minutes=n)) for n in range(50)
    ]
    history = output.table("history")
    for merge_count, price in enumerate([5, 6], 1):
        files = [make_result_file("a.json", make_result_json(("Burger", 0, price)))]
        merged_df = jobs.history_merge(
            spark,
            tables(observations=existing_rows, result_files=files),
            output_dir=output.path,
        )
        assert collect_sorted_rows(merged_df, "action", "product_price") == [
            *[("kept", 100)] * 49,
            ("updated", price),
        ]
        assert (
            spark.read.parquet(history.path).count() == len(existing_rows) + merge_count
        )

    files = [
        make_result_file(
            "b.json", make_result_json(("Burger", 0, 7)).replace("T00:00", "T00:01")
        )
    ]
    merged_df = jobs.history_merge(
        spark,
        tables(observations=existing_rows, result_files=files),
        output_dir=output.path,
    )
    assert collect_sorted_rows(merged_df, "action", "product_price") == [
        ("kept", 6),
        *[("kept", 100)] * 48,
        ("updated", 7),
    ]


@pytest.mark.parametrize("highest", ["Burger", "Tea", None])
def test_initial_load_handles_duplicates_and_nulls_for_any_max_id_record(
    spark, tables, output, tiny_shards, highest
):
    existing_rows = [
        make_observation(price=1),
        make_observation(price=2),
        make_observation(product_name=None),
    ] * 2
    existing_rows += [
        make_observation(price=3, platform=None),
        make_observation(price=4, platform=None),
    ]
    existing_rows += [
        make_observation(price=8, scrape_timestamp=None),
        make_observation(price=9, product_name=highest),
    ]
    files = [
        make_result_file(
            "a.json",
            make_result_json(("Burger", 0, 5), ("Fries", 0, 6), ("Fries", 0, 6)),
        )
    ]
    files += [make_result_file("b.json", None), make_result_file("c.json", "[]")]
    jobs.history_merge(
        spark,
        tables(observations=existing_rows, result_files=files),
        output_dir=output.path,
    )

    ids = [row["record_id"] for row in existing_rows]
    updated_id = ids[9] if highest == "Burger" else ids[1]
    expected = [
        (updated_id, 5),
        (ids[7], 4),
        (ids[8], 8),
        *[(ids[9], 9)] * (highest == "Tea"),
        (ids[9] + 1, 6),
    ]
    assert_rows_equal(
        collect_sorted_rows(
            output.table("history").read(), "record_id", "product_price"
        ),
        expected,
    )
    assert output.published("unnamed_observations").read().count() == 1 + (
        highest is None
    )


def test_initial_load_is_atomic_and_accepts_empty_observations(
    spark, tables, output, tiny_shards
):
    with stopped_while_writing("history"):
        jobs.history_merge(
            spark, tables(observations=[make_observation()]), output_dir=output.path
        )
    assert not output.table("history").exists()

    files = [make_result_file("a.json", make_result_json(("Fries", 0, 6)))]
    jobs.history_merge(spark, tables(result_files=files), output_dir=output.path)
    assert collect_sorted_rows(
        output.table("history").read(), "record_id", "product_name"
    ) == [(1, "Fries")]


def test_quote_upsert_resumes_after_interruption_and_is_independent_of_batch_boundaries(
    spark, odd_data_dir, output
):
    with stopped_while_writing("current_quotes", after_writes=1):
        jobs.latest_quote_upsert(spark, odd_data_dir, output_dir=output.path)
    assert list(output.table("current_quotes").notes()["applied_batches"]) == [
        "../2025-09-22T00:00:00+00:00"
    ]

    resumed_df = jobs.latest_quote_upsert(spark, odd_data_dir, output_dir=output.path)
    assert_matches_sql(resumed_df, sql.LATEST_QUOTE_UPSERT, odd_data_dir)
    assert len(output.table("current_quotes").notes()["applied_batches"]) == 3
    replayed_df = jobs.latest_quote_upsert(
        spark, odd_data_dir, cuts=[timestamp_at(days=2)], output_dir=output.path
    )
    assert_matches_sql(replayed_df, sql.LATEST_QUOTE_UPSERT, odd_data_dir)


@pytest.mark.parametrize("day", [1, 50])
def test_incremental_upsert_applies_new_quotes_and_rewrites_only_affected_bucket(
    spark, tables, output, day
):
    rows = [
        make_observation(address_label=str(n), scrape_timestamp=timestamp_at(days=30))
        for n in range(9)
    ]
    rows.append(make_observation(scrape_timestamp=timestamp_at(days=day)))
    jobs.latest_quote_upsert(spark, tables(observations=rows), output_dir=output.path)
    initial_dirs = set(output.table("current_quotes").folders())

    rows.append(
        make_observation(price=150, scrape_timestamp=timestamp_at(days=day + 1))
    )
    current_df = jobs.latest_quote_upsert(
        spark, tables(observations=rows), output_dir=output.path
    )
    assert collect_sorted_rows(current_df, "product_price") == [(100,)] * 9 + [(150,)]
    assert (
        len(initial_dirs - set(output.table("current_quotes").folders()))
        == 1
        < len(initial_dirs)
    )


def test_daily_summary_refresh_rewrites_only_affected_partitions(spark, tables, output):
    rows = [
        make_observation(price=10),
        make_observation(price=30, received_at=timestamp_at(days=9)),
        make_observation(scrape_timestamp=timestamp_at(days=1)),
    ]
    data_dir = tables(observations=rows)
    with stopped_while_writing("daily_summary", after_writes=1):
        jobs.daily_summary_refresh(
            spark, data_dir, cut=timestamp_at(days=9), output_dir=output.path
        )
    unchanged_partition_dirs = output.table("daily_summary").folders([date(2025, 9, 2)])

    for _ in range(2):
        summary_df = jobs.daily_summary_refresh(
            spark, data_dir, cut=timestamp_at(days=9), output_dir=output.path
        )
        assert collect_sorted_rows(summary_df, "day", "median_price", "refreshed") == [
            (date(2025, 9, 1), 20, True),
            (date(2025, 9, 2), 100, False),
        ]
    assert (
        output.table("daily_summary").folders([date(2025, 9, 2)])
        == unchanged_partition_dirs
    )


def test_migration_matches_legacy_records_to_current_addresses_and_products(
    spark, tables, output
):
    addresses = [
        address("Town-Álamo", 5),
        address("Town-Álamos", 2),
        address("Town-North, East", 9),
    ]
    products = [
        make_product("small", "Burger Small"),
        make_product("big", "Burger Big", "Diner"),
        make_product("tea", "Té", "Diner"),
    ]
    cases = [
        ("ÁLAMO, Town", "burger", "Grill", ("Town-Álamo", 0, "small")),
        ("Álamoz, Town", "Burger", None, ("Town-Álamos", 1, None)),
        ("Alamo, Town", "TÉ", None, ("Town-Álamo", 1, "tea")),
        ("North, East, Town", "Té", "Grill", ("Town-North, East", 0, None)),
        ("Town-Álmo", None, "Grill", ("Town-Álamo", 1, None)),
        ("Áalmo, Town", "", "Grill", (None, None, "small")),
    ]
    legacy_fields = {
        "product_id": None,
        "zone_type": "Middle ",
        "service_fee": 5,
        "total_final_price": 100,
    }
    rows = [
        make_observation(
            address_label=label,
            product_name=name,
            restaurant_name=restaurant,
            **legacy_fields,
        )
        for label, name, restaurant, _ in cases
    ]
    data_dir = tables(
        observations=[*rows, *rows, make_observation()],
        addresses=addresses,
        products=products,
    )

    matched_df = jobs.legacy_record_migration(spark, data_dir, output_dir=output.path)
    assert sorted(collect_sorted_rows(matched_df)) == [
        (row["record_id"], *case[-1], "middle") for row, case in zip(rows, cases)
    ]
    migrated_rows = collect_sorted_rows(
        output.published("migrated").read(),
        "address_label",
        "product_name",
        "total_final_price",
    )
    assert migrated_rows == [
        ("Town-Álamo", "Burger Small", 105),
        ("Town-Álamo", "Té", 105),
    ]
    assert collect_sorted_rows(output.published("to_review").read(), "unmatched") == [
        ("address",),
        *[("product",)] * 3,
    ]


def test_legacy_labels_map_to_closest_address_by_edit_distance(spark, small_data_dir):
    addresses = load(small_data_dir, "addresses")
    legacy_rows = [
        row
        for row in brute_force.distinct(load(small_data_dir, "observations"))
        if row["product_id"] is None
    ]
    expected = []
    for (label,), rows in brute_force.group_rows(legacy_rows, "address_label").items():
        normalized_label = "-".join(reversed(label.rsplit(", ", 1))).lower()
        distance, _, closest_label = min(
            (
                brute_force.edit_distance(normalized_label, candidate["label"].lower()),
                candidate["ordinal"],
                candidate["label"],
            )
            for candidate in addresses
        )
        expected += [
            (
                row["record_id"],
                *((closest_label, distance) if distance <= 1 else (None, None)),
            )
            for row in rows
        ]
    assert_rows_equal(
        collect_sorted_rows(
            jobs.legacy_record_migration(spark, small_data_dir),
            "record_id",
            "new_label",
            "edits",
        ),
        expected,
    )
