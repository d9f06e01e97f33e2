import itertools
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from basketwatch.models import jobs, node_roles, predictions
from basketwatch.models.effects import EffectModel
from basketwatch.models.segments import FEATURES
from basketwatch.settings import TRAINING_CUT
from basketwatch.sources.tables import read_table
from tests import brute_force
from tests.builders import (
    FOCAL,
    OTHER_RIVAL,
    RIVAL,
    timestamp_at,
    load,
    node,
    make_observation,
)
from tests.compare import assert_rows_equal, collect_sorted_rows


@pytest.fixture(params=["data_dir", "odd_data_dir"])
def any_data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def least_squares_levels(data_dir: str) -> list[tuple]:
    quotes_pdf = pd.DataFrame(
        brute_force.get_valid_quotes(load(data_dir, "observations"))
    )
    design_matrix = pd.get_dummies(
        quotes_pdf[["platform", "address_label", "product_id"]], dtype=float
    )
    effects = dict(
        zip(
            design_matrix,
            np.linalg.lstsq(design_matrix, np.log(quotes_pdf["product_price"]))[0],
        )
    )
    prices_by_platform = quotes_pdf.groupby("platform")["product_price"]
    return [
        (
            platform,
            len(prices),
            100
            * np.exp(effects[f"platform_{platform}"] - effects[f"platform_{FOCAL}"]),
            100 * prices.mean() / prices_by_platform.mean()[FOCAL],
        )
        for platform, prices in prices_by_platform
    ]


def test_price_levels_match_least_squares_solution(spark, any_data_dir):
    assert_rows_equal(
        collect_sorted_rows(jobs.mix_adjusted_price_level(spark, any_data_dir)),
        least_squares_levels(any_data_dir),
    )


def test_price_levels_are_exact_with_many_products_and_sparse_platform_overlap(
    spark, tables
):
    rng = random.Random(1)
    addresses_by_platform = {
        FOCAL: range(101),
        RIVAL: range(99, 200),
        OTHER_RIVAL: range(199, 210),
    }
    rows = [
        make_observation(
            platform,
            rng.uniform(50, 150),
            address_label=str(address_id),
            product_id=str(rng.randrange(1_200)),
        )
        for platform, address_ids in addresses_by_platform.items()
        for address_id in address_ids
        for _ in range(15)
    ]
    assert len({row["product_id"] for row in rows}) > 1_000
    data_dir = tables(observations=rows)
    assert_rows_equal(
        collect_sorted_rows(jobs.mix_adjusted_price_level(spark, data_dir)),
        least_squares_levels(data_dir),
    )


def test_price_levels_are_empty_without_focal_platform(spark, tables):
    assert jobs.mix_adjusted_price_level(
        spark, tables(observations=[make_observation(RIVAL)])
    ).isEmpty()


def test_platform_strength_expected_wins_match_observed_wins(spark, any_data_dir):
    valid_quotes = [
        row
        for row in brute_force.get_valid_quotes(load(any_data_dir, "observations"))
        if None not in (row["city"], row["total_final_price"])
    ]
    valid_quotes.sort(key=lambda row: (row["scrape_timestamp"], row["record_id"]))
    match_counts, win_counts = Counter(), Counter()
    for (city, *_), rows in brute_force.group_rows(
        valid_quotes, "city", "run_id", "address_label", "product_id"
    ).items():
        totals = {row["platform"]: row["total_final_price"] for row in rows}
        for platform, opponent in itertools.permutations(totals, 2):
            match_counts[city, platform, opponent] += 1
            win_counts[city, platform] += (
                np.sign(totals[opponent] - totals[platform]) + 1
            ) / 2

    strength_rows = jobs.platform_strength(spark, any_data_dir).toArrow().to_pylist()
    assert {
        (row["city"], row["platform"]): row["wins"] for row in strength_rows
    } == dict(win_counts)
    for (city,), rows in brute_force.group_rows(strength_rows, "city").items():
        assert sum(row["strength"] for row in rows) == pytest.approx(1)
        for row in rows:
            opponent_stats = [
                (
                    match_counts[city, row["platform"], other["platform"]],
                    other["strength"],
                )
                for other in rows
                if other is not row
            ]
            expected_wins = sum(
                (count + 1) * row["strength"] / (row["strength"] + strength)
                for count, strength in opponent_stats
            )
            assert row["matches"] == sum(count for count, _ in opponent_stats)
            assert expected_wins == pytest.approx(
                row["wins"] + len(opponent_stats) / 2, rel=1e-9
            )


def test_segments_are_compact_and_independent_of_row_order(
    spark, data_dir, tables, output
):
    observations = load(data_dir, "observations")
    quotes_pdf = pd.DataFrame(brute_force.get_valid_quotes(observations))
    quotes_pdf["level"] = quotes_pdf["product_price"] / quotes_pdf.groupby(
        "product_id"
    )["product_price"].transform("mean")
    profiles_pdf = (
        quotes_pdf.groupby("address_label")[
            ["level", "delivery_fee", "estimated_delivery_minutes"]
        ]
        .mean()
        .dropna()
    )
    segments_df = jobs.address_segments(spark, data_dir, output_dir=output.path)
    assert_rows_equal(
        collect_sorted_rows(segments_df.drop("segment")), profiles_pdf.itertuples()
    )

    segments_pdf = segments_df.toPandas()
    scaled_features = segments_pdf[list(FEATURES)].apply(
        lambda values: (values - values.mean()) / values.std(ddof=0)
    )
    centroids = scaled_features.groupby(segments_pdf["segment"]).mean().to_numpy()
    squared_distances = ((scaled_features.to_numpy()[:, None] - centroids) ** 2).sum(
        axis=2
    )
    assert len(centroids) == 4
    assert (squared_distances.argmin(axis=1) == segments_pdf["segment"]).mean() >= 0.95
    assert (
        squared_distances[segments_pdf.index, segments_pdf["segment"]].sum()
        <= 0.6 * scaled_features.size
    )
    segment_sizes = collect_sorted_rows(
        output.published("segment_centres").read(), "segment", "addresses"
    )
    assert segment_sizes == sorted(Counter(segments_pdf["segment"]).items())
    assert_rows_equal(
        collect_sorted_rows(
            jobs.address_segments(spark, tables(observations=observations[::-1]))
        ),
        collect_sorted_rows(segments_df),
    )


def test_outlier_address_does_not_cause_empty_segments(spark, tables):
    values = [*range(1, 60), 10**7]
    rows = [
        make_observation(
            price=value,
            address_label=str(value),
            delivery_fee=value,
            estimated_delivery_minutes=value,
        )
        for value in values
    ]
    assert set(
        collect_sorted_rows(
            jobs.address_segments(spark, tables(observations=rows)), "segment"
        )
    ) == {(0,), (1,), (2,), (3,)}


def test_identical_addresses_form_one_segment(spark, tables):
    rows = [
        make_observation(
            address_label=label, delivery_fee=0.1, estimated_delivery_minutes=0
        )
        for label in "abc"
    ]
    assert (
        collect_sorted_rows(
            jobs.address_segments(spark, tables(observations=rows)), "segment"
        )
        == [(0,)] * 3
    )


def platform_means(data_dir: str, column: str, *required_columns: str) -> pd.Series:
    observations_pdf = pd.DataFrame(
        brute_force.distinct(load(data_dir, "observations"))
    ).dropna(subset=[column, *required_columns])
    train_pdf = observations_pdf[
        observations_pdf["scrape_success"].eq(True)
        & (observations_pdf["scrape_timestamp"] < TRAINING_CUT)
    ]
    return train_pdf.groupby("platform")[column].mean()


def overall_quality(output) -> dict:
    return output.table("quality").read().where("platform IS NULL").first().asDict()


def test_fee_imputation_outperforms_platform_mean_on_test_set(spark, data_dir, output):
    test_pdf = (
        jobs.delivery_fee_imputation(spark, data_dir, output_dir=output.path)
        .where("role = 'test'")
        .toPandas()
    )
    model_mae = (test_pdf["predicted_fee"] - test_pdf["delivery_fee"]).abs().mean()
    baseline_mae = (
        (
            test_pdf["platform"].map(platform_means(data_dir, "delivery_fee"))
            - test_pdf["delivery_fee"]
        )
        .abs()
        .mean()
    )
    assert model_mae <= 0.8 * baseline_mae
    metrics = overall_quality(output)
    assert (metrics["model_error"], metrics["baseline_error"]) == pytest.approx(
        (model_mae, baseline_mae), abs=1e-3
    )


def test_forecasts_outperform_platform_mean_and_are_reproducible_from_saved_model(
    spark, data_dir, output
):
    forecasts_df = jobs.delivery_time_forecast(spark, data_dir, output_dir=output.path)
    test_pdf = forecasts_df.toPandas()
    baseline_means = platform_means(data_dir, "estimated_delivery_minutes", "city")
    model_mae = (test_pdf["forecast_minutes"] - test_pdf["actual_minutes"]).abs().mean()
    assert (
        model_mae
        <= 0.75
        * (test_pdf["platform"].map(baseline_means) - test_pdf["actual_minutes"])
        .abs()
        .mean()
    )
    assert overall_quality(output)["model_error"] == pytest.approx(model_mae)

    loaded_model = EffectModel.load(
        predictions.MINUTES_GROUPINGS, output.subfolder("model")
    )
    rescored_df = predictions.forecast_minutes(
        loaded_model, forecasts_df.drop("forecast_minutes")
    )
    assert collect_sorted_rows(
        rescored_df, *forecasts_df.columns
    ) == collect_sorted_rows(forecasts_df)


def test_failure_model_meets_auc_and_calibration_thresholds_on_test_set(
    spark, data_dir, output
):
    test_pdf = jobs.scrape_failure_model(
        spark, data_dir, output_dir=output.path
    ).toPandas()
    failure_count = test_pdf["failed"].sum()
    ranks = test_pdf["failure_probability"].rank()
    roc_auc = (ranks[test_pdf["failed"]].mean() - (failure_count + 1) / 2) / (
        len(test_pdf) - failure_count
    )
    assert roc_auc >= 0.68
    assert test_pdf["failure_probability"].mean() == pytest.approx(
        test_pdf["failed"].mean(), abs=0.08
    )
    assert overall_quality(output)["roc_area"] == pytest.approx(roc_auc)


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        (jobs.delivery_fee_imputation, "predicted_fee", [20] * 3),
        (jobs.delivery_time_forecast, "forecast_minutes", [30] * 2),
        (
            jobs.scrape_failure_model,
            "failure_probability",
            [predictions.MIN_PROBABILITY] * 4,
        ),
    ],
)
def test_models_train_only_before_cutoff_and_handle_unseen_categories(
    spark, tables, job, column, expected
):
    holdout_fields = {
        "scrape_timestamp": timestamp_at(days=1),
        "delivery_fee": 900,
        "estimated_delivery_minutes": 900,
    }
    rows = [
        make_observation(delivery_fee=20, estimated_delivery_minutes=30),
        make_observation(**holdout_fields),
        make_observation(
            "Unseen", city="Unseen", address_label="Unseen", **holdout_fields
        ),
        make_observation(
            city=None, zone_type=None, product_name=None, **holdout_fields
        ),
        make_observation(scrape_success=None, **holdout_fields),
    ]
    scored_df = job(spark, tables(observations=rows * 2), cut=timestamp_at(days=1))
    assert [value for (value,) in collect_sorted_rows(scored_df, column)] == expected


def test_node_role_classifier_is_accurate_with_and_without_attributes(
    spark, data_dir, tables, output
):
    def assert_precision_and_recall(predictions_df):
        pairs = collect_sorted_rows(
            predictions_df.where("node_role IS NOT NULL"), "node_role", "predicted_role"
        )
        true_positives = sum(
            label == prediction != "other" for label, prediction in pairs
        )
        assert true_positives >= 0.85 * sum(label != "other" for label, _ in pairs) > 0
        assert true_positives >= 0.85 * sum(
            prediction != "other" for _, prediction in pairs
        )

    predictions_df = jobs.node_role_classifier(spark, data_dir, output_dir=output.path)
    assert_precision_and_recall(predictions_df)
    assert {
        role for (role,) in collect_sorted_rows(predictions_df, "predicted_role")
    } == set(node_roles.ROLES)
    assert output.table("quality").read().count() == len(node_roles.ROLES)

    loaded_model = PipelineModel.load(output.table("quality").notes()["model"])
    nodes_df = read_table(spark, data_dir, "page_nodes").join(
        predictions_df.drop("predicted_role"), ["visit_id", "ordinal"]
    )
    empty_attrs_df = nodes_df.selectExpr(
        "* EXCEPT (attrs)", "slice(attrs, 1, 0) AS attrs"
    )
    assert_precision_and_recall(
        node_roles.with_predicted_role(empty_attrs_df, loaded_model)
    )

    split_price_df = read_table(
        spark, tables(page_nodes=[node(1, 0, "$99.00", last_ordinal=3)]), "page_nodes"
    )
    assert collect_sorted_rows(
        node_roles.with_predicted_role(split_price_df, loaded_model), "predicted_role"
    ) == [("price",)]
