from basketwatch.history import jobs, sql
from basketwatch.sources.tables import read_table
from tests.builders import (
    address,
    make_observation,
    make_product,
    make_large_observations,
)
from tests.compare import assert_matches_sql, collect_sorted_rows


def test_only_duplicate_and_address_mismatch_records_are_shuffled(
    spark, tables, output, shuffled_bytes, no_size_broadcasts, monkeypatch
):
    # The product list does not grow with the history, so it is still broadcast.
    monkeypatch.setattr(
        jobs, "read_list", lambda *args: read_table(*args).hint("broadcast")
    )
    valid_rows = make_large_observations(200, total_final_price=100)
    city_mismatch_row, unknown_address_row = (
        make_observation(total_final_price=100, **overrides)
        for overrides in ({"city": None}, {"address_label": "?"})
    )
    rows = [
        *valid_rows,
        valid_rows[0],
        city_mismatch_row,
        city_mismatch_row,
        unknown_address_row,
    ]
    data_dir = tables(
        observations=rows,
        addresses=[address("Town-Centre")],
        products=[make_product("burger", "Burger")],
    )
    problems_df = jobs.observation_validation(spark, data_dir, output_dir=output.path)
    assert collect_sorted_rows(problems_df, "problem", "deliveries") == [
        ("city", 2),
        ("unknown_address", 1),
    ]
    assert collect_sorted_rows(output.published("clean").read(), "record_id") == [
        (row["record_id"],) for row in valid_rows
    ]
    assert 0 < sum(shuffled_bytes) < 200_000


def test_validation_matches_sql_with_small_shards(spark, odd_data_dir, tiny_shards):
    assert_matches_sql(
        jobs.observation_validation(spark, odd_data_dir),
        sql.OBSERVATION_VALIDATION,
        odd_data_dir,
    )
