import itertools
import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from basketwatch.functions.times import to_micros
from basketwatch.operators import joins, sizing
from basketwatch.operators.components import connected_components
from basketwatch.operators.medians import describe
from basketwatch.operators.ranking import number_rows
from basketwatch.operators.sequences import SLICE_DURATION, TimeSeries, merge_sessions
from basketwatch.operators.sizing import HotKeys
from basketwatch.operators.spelling import match_within_one_edit
from basketwatch.operators.temporal import asof_join, join_min_within_radius
from tests import brute_force
from tests.builders import timestamp_at
from tests.compare import assert_rows_equal, collect_sorted_rows


@pytest.fixture
def chance():
    return random.Random(3)


@pytest.fixture(
    params=["false", "(key IN ('a', 'dense'))", "true"],
    ids=["no key hot", "one key hot", "all keys hot"],
)
def hot(request):
    return HotKeys(request.param, shards=1 if request.param == "false" else 2)


def test_hot_key_condition_matches_across_column_types(spark, tiny_shards):
    hot_keys = HotKeys.of(
        spark.range(110).selectExpr("int(least(id, 10)) AS key"), ["key"]
    )
    assert hot_keys.shards == 5
    assert collect_sorted_rows(
        spark.range(20).toDF("key").filter(hot_keys.condition)
    ) == [(10,)]
    assert not HotKeys.of(spark.range(110), ["id"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, tiny_shards, monkeypatch, how):
    monkeypatch.setattr(sizing, "MAX_HOT_KEYS", 3)
    keys = ["hot"] * 300 + [None] * 200 + ["unmatched"] * 100 + ["warm"] * 50 + ["cold"]
    df = spark.createDataFrame(list(enumerate(keys)), "id int, key string")
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("warm", 3), ("cold", 4), (None, 5)],
        "key string, n int",
    )
    assert collect_sorted_rows(
        joins.salted_join(df, lookup_df, ["key"], "id", how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("entries", [0, 3, 11])
def test_cross_join_options_returns_all_pairs_and_enforces_row_limit(
    spark, monkeypatch, entries
):
    monkeypatch.setattr(joins, "MAX_LITERAL_ROWS", entries)
    with pytest.raises(ValueError, match="more than"):
        joins.cross_join_options(spark.range(4), spark.range(entries + 1).toDF("name"))
    joined_df = joins.cross_join_options(
        spark.range(4), spark.range(entries).selectExpr("concat('\"', id) AS name")
    )
    assert_rows_equal(
        collect_sorted_rows(joined_df),
        itertools.product(range(4), (f'"{i}' for i in range(entries))),
    )


@pytest.fixture(params=["in one window", "range by range"])
def either_way(request):
    if request.param == "range by range":
        request.getfixturevalue("tiny_shards")


def test_medians_are_exact(spark, chance, many_tasks, either_way):
    groups = {
        "spread": [
            chance.lognormvariate(0, 6) * chance.choice([-1, 1]) for _ in range(1000)
        ],
        "crowded": [100 + chance.random() / 1000 for _ in range(501)],
        "far apart": [1.0, 1e12],
        "repeats": [0.0] * 5 + [7.0] * 5 + [None],
        "nulls": [None, None],
    }
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]],
        "key string, x double",
    )
    non_null_values = {
        key: [value for value in values if value is not None]
        for key, values in groups.items()
    }
    expected = [
        (key, len(values), statistics.median(values) if values else None)
        for key, values in non_null_values.items()
    ]
    assert sorted(
        collect_sorted_rows(describe(df, ["key"], "x"), "key", "count", "median")
    ) == sorted(expected)


def test_row_numbers_are_consecutive_across_range_partitions(
    spark, chance, many_tasks, either_way
):
    rows = sorted((chance.choice("aaaab"), chance.random()) for _ in range(500))
    numbered_df = number_rows(
        spark.createDataFrame(rows, "key string, x double"), ["key"], ["x"]
    )
    rows_by_key = itertools.groupby(rows, lambda row: row[0])
    assert_rows_equal(
        collect_sorted_rows(numbered_df),
        [
            (*row, row_number)
            for _, group in rows_by_key
            for row_number, row in enumerate(group, 1)
        ],
    )


@pytest.fixture
def series(chance):
    """Return (key, time, state) rows for dense, sparse and single-row series, ordered by time within each key."""
    span_seconds = int(20 * SLICE_DURATION.total_seconds())
    states = (
        state
        for _ in itertools.count()
        for state in [chance.choice([1, 2, None])] * chance.choice([1, 2, 5, 70])
    )
    return [
        (key, timestamp_at(seconds=second), next(states))
        for key, size in {"dense": 600, "sparse": 12, "single": 1}.items()
        for second in sorted(chance.sample(range(span_seconds), size))
    ]


def test_with_previous_lags_across_slice_boundaries(spark, series, hot):
    df = spark.createDataFrame(series, "key string, time timestamp, state int").drop(
        "state"
    )
    expected = [
        (
            key,
            time,
            previous_row[1] if previous_row and previous_row[0] == key else None,
        )
        for previous_row, (key, time, _) in zip([None, *series], series)
    ]
    result_df = TimeSeries.of(df, ["key"], ["time"], hot).with_previous(
        "time", "previous"
    )
    assert_rows_equal(collect_sorted_rows(result_df), expected)


def test_corrected_deduplicates_to_latest_version_per_timestamp(spark, series, hot):
    versioned_rows = [
        (key, time, version) for key, time, _ in series for version in (2, 1, 2)
    ]
    df = spark.createDataFrame(
        versioned_rows, "key string, time timestamp, version int"
    )
    result_df = (
        TimeSeries.of(df, ["key"], ["time"], hot)
        .corrected("version")
        .stretches("version")
    )
    assert collect_sorted_rows(result_df, "key", "version", "length") == [
        ("dense", 2, 600),
        ("single", 2, 1),
        ("sparse", 2, 12),
    ]


def test_state_runs_are_merged_across_slice_boundaries(spark, series, hot):
    df = spark.createDataFrame(series, "key string, time timestamp, state int")
    runs_df = TimeSeries.of(df, ["key"], ["time"], hot).stretches("state")
    result_df = runs_df.select(
        "key", "state", "length", "first_time", "last_time", "before_time", "after_time"
    )
    expected = []
    for key, group in itertools.groupby(series, lambda row: row[0]):
        runs = [
            (state, [row[1] for row in run])
            for state, run in itertools.groupby(group, lambda row: row[2])
        ]
        padded_runs = [[None], *(timestamps for _, timestamps in runs), [None]]
        for (state, timestamps), previous_run, next_run in zip(
            runs, padded_runs, padded_runs[2:]
        ):
            expected.append(
                (
                    key,
                    state,
                    len(timestamps),
                    timestamps[0],
                    timestamps[-1],
                    previous_run[-1],
                    next_run[0],
                )
            )
    assert_rows_equal(collect_sorted_rows(result_df), expected)


def test_merge_sessions_handles_nested_intervals(spark):
    intervals = [(0, 1000), (200, 200), (900, 900), (1120, 1120), (1241, 1241)]
    intervals_df = spark.createDataFrame(
        [
            ("a", timestamp_at(seconds=start), timestamp_at(seconds=end), 1)
            for start, end in intervals
        ],
        "key string, started_at timestamp, ended_at timestamp, records int",
    )
    assert collect_sorted_rows(
        merge_sessions(intervals_df, ["key"], timedelta(seconds=120), ["records"])
    ) == [
        ("a", timestamp_at(), timestamp_at(seconds=1120), 4),
        ("a", timestamp_at(seconds=1241), timestamp_at(seconds=1241), 1),
    ]


STEP_MICROS = to_micros(SLICE_DURATION) // 4
TOLERANCE_MICROS = 10 * STEP_MICROS


@pytest.fixture
def timeline(spark, chance):
    """Return probes and events as lists of (key, time, id) tuples, followed by their DataFrames."""
    probes, events = (
        [
            (
                chance.choice("aab"),
                chance.randrange(-150, 150) * STEP_MICROS + chance.choice([0, 0, 1]),
                n,
            )
            for n in range(count)
        ]
        for count in (400, 60)
    )
    probes_df, events_df = (
        spark.createDataFrame(rows, "key string, at bigint, n int")
        for rows in (probes, events)
    )
    return probes, events, probes_df, events_df.withColumn("event", F.struct("n"))


def test_asof_join_matches_brute_force(timeline, hot):
    probes, events, *dfs = timeline
    expected = [
        (probe_id, max(candidates)[1])
        for probe_key, probe_time, probe_id in probes
        if (
            candidates := [
                (event_time, event_id)
                for event_key, event_time, event_id in events
                if event_key == probe_key
                and 0 <= probe_time - event_time <= TOLERANCE_MICROS
            ]
        )
    ]
    assert (
        collect_sorted_rows(
            asof_join(*dfs, ["key"], TOLERANCE_MICROS, hot).selectExpr(
                "n", "event.n AS event"
            )
        )
        == expected
    )


def test_join_min_within_radius_matches_brute_force(timeline, hot):
    probes, events, *dfs = timeline
    expected = [
        (probe_id, min(candidates))
        for probe_key, probe_time, probe_id in probes
        if (
            candidates := [
                event_id
                for event_key, event_time, event_id in events
                if event_key == probe_key
                and abs(probe_time - event_time) <= TOLERANCE_MICROS
            ]
        )
    ]
    assert (
        collect_sorted_rows(
            join_min_within_radius(*dfs, ["key"], TOLERANCE_MICROS, hot).selectExpr(
                "n", "event.n AS event"
            )
        )
        == expected
    )


def test_fuzzy_match_agrees_with_brute_force_edit_distance(spark, chance):
    def generate_words(count):
        return [
            "".join(chance.choices("1:=é𝒜", k=chance.randrange(6)))
            for _ in range(count)
        ]

    vocabulary = list(enumerate(generate_words(60)))
    texts = set(generate_words(400))
    best_matches = {
        text: min(
            (brute_force.edit_distance(text, word), entry_id)
            for entry_id, word in vocabulary
        )
        for text in texts
    }
    result_df = match_within_one_edit(
        spark.createDataFrame([(text,) for text in texts], "text string"),
        spark.createDataFrame(vocabulary, "entry int, text string"),
    )
    assert_rows_equal(
        collect_sorted_rows(result_df),
        [(text, *match) for text, match in best_matches.items() if match[0] <= 1],
    )


def test_oversized_text_has_no_fuzzy_match(spark):
    texts_df = spark.createDataFrame([("abc",), ("ab" * 500_000,)], "text string")
    vocabulary_df = spark.createDataFrame([(1, "ab")], "entry int, text string")
    assert collect_sorted_rows(match_within_one_edit(texts_df, vocabulary_df)) == [
        ("abc", 1, 1)
    ]


def test_connected_components_span_partitions_and_long_chains(
    spark, chance, many_tasks
):
    chain_edges = [(node_id, node_id + 1) for node_id in range(400)]
    star_edges = [(1000, node_id) for node_id in range(1001, 1100)]
    random_edges = [
        (chance.randrange(2000, 2200), chance.randrange(2200, 2400)) for _ in range(180)
    ]
    edges = {*chain_edges, *star_edges, *random_edges}
    result_df = connected_components(
        spark.createDataFrame([*edges, (5000, 5000)], "a bigint, b bigint")
    )
    components_df = result_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    expected = brute_force.find_connected_components(
        list({*itertools.chain(*edges)}),
        lambda a, b: (a, b) in edges or (b, a) in edges,
    )
    assert [
        nodes for (nodes,) in collect_sorted_rows(components_df, "nodes")
    ] == sorted(map(sorted, expected))
