"""Tests that compare the generic operators with brute-force reference implementations."""

import random
import statistics
from collections import defaultdict
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.operators import ordered
from tallyline.operators.keyed import first_per_key, last_per_key, join_lookup
from tallyline.operators.quantiles import describe
from tests import support
from tests.support import assert_same_rows, collect_sorted_rows

HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)
IDS = st.one_of(
    st.integers(-3, 3), st.integers(-(2**18), 2**18), st.integers(-(2**63), 2**63 - 1)
)


@HYPOTHESIS_SETTINGS
@given(
    st.dictionaries(
        IDS, st.tuples(st.booleans(), st.none() | st.integers(-9, 9)), min_size=20
    )
)
@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("cut", [ordered.by_id, ordered.by_ranges])
def test_running_totals_match_sequential_scan(spark, cut, backwards, entries):
    rows = [(row_id, *entry) for row_id, entry in entries.items()]
    expected, preceding = [], defaultdict(list)
    for row_id, key, value in sorted(rows, reverse=backwards):
        expected.append(
            (row_id, key, value, sum(preceding[key]), max(preceding[key], default=None))
        )
        preceding[key] += [] if value is None else [value]

    order = cut("number").reversed() if backwards else cut("number")
    df = spark.createDataFrame(rows, "number bigint, key boolean, value int")
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = ordered.with_running_totals(
            df,
            ["key"],
            order,
            sums={"total": "value"},
            maxima={"peak": "value"},
            before=True,
        )
    assert_same_rows(collect_sorted_rows(result_df), expected)


@pytest.fixture(scope="module")
def histories():
    """Return series with lengths around a chunk boundary, plus 1,000 zeros to test pure EMA decay."""
    rng = random.Random(1)
    values = {
        n: [rng.uniform(-1e6, 1e6) for _ in range(n)] for n in (1, 511, 512, 513, 9000)
    }
    return values | {0: [0.0] * 1000}


@pytest.fixture(scope="module")
def steps(spark, histories):
    rows = [
        (key, n, value)
        for key, values in histories.items()
        for n, value in enumerate(values, 1)
    ]
    return spark.createDataFrame(rows, "key int, n bigint, value double")


def levels(values):
    return list(accumulate(values, lambda ema, value: (ema + value) / 2, initial=0.3))


def test_with_ema_matches_reference_over_full_history(steps, histories):
    ema_df = ordered.with_ema(steps, ["key"], "n", "value", "0.3D")
    expected = {key: levels(values) for key, values in histories.items()}
    rows = collect_sorted_rows(ema_df, "key", "n", "level_before", "level")
    assert len(rows) == sum(map(len, histories.values()))
    for key, n, *ema_before_and_after in rows:
        assert ema_before_and_after == pytest.approx(
            expected[key][n - 1 : n + 1], rel=1e-10, abs=0
        )


def test_aggregate_ema_yields_final_ema(steps, histories):
    aggregated_df = ordered.aggregate_ema(
        steps, ["key"], ordered.by_id("n * 100"), "value"
    )
    expected = {key: levels(values)[-1] for key, values in histories.items()}
    actual = dict(
        collect_sorted_rows(aggregated_df, "key", ordered.final_ema_expr("0.3D"))
    )
    assert actual == pytest.approx(expected, rel=1e-10, abs=0)


def test_rolling_measures_span_chunk_boundaries(steps, histories):
    rolling_sum_expr = "sum(value) OVER ({window} ROWS 2 PRECEDING)"
    result_df = ordered.with_rolling_measures(
        steps, ["key"], "n", 2, recent=rolling_sum_expr
    )
    expected = [
        (key, n, sum(values[max(n - 3, 0) : n]))
        for key, values in histories.items()
        for n in range(1, len(values) + 1)
    ]
    assert_same_rows(collect_sorted_rows(result_df, "key", "n", "recent"), expected)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.integers(-5, 5) | st.integers(-(10**12), 10**12), min_size=1),
        min_size=8,
    )
)
def test_medians_are_exact(spark, groups):
    values_by_key = dict(zip([None, *range(len(groups))], groups))
    rows = [(key, value) for key, values in values_by_key.items() for value in values]
    result_df = describe(
        spark.createDataFrame(rows, "key int, micros bigint"), ["key"], "micros"
    )
    expected = [
        (
            key,
            len(values),
            statistics.mean(values),
            statistics.median(values),
            max(values),
        )
        for key, values in values_by_key.items()
    ]
    assert_same_rows(collect_sorted_rows(result_df), expected, tolerance=1e-14)


def test_first_and_last_per_key_preserve_nulls(spark):
    df = spark.createDataFrame(
        [(1, 1, None, 5), (1, 2, 6, None)], "key int, n int, a int, b int"
    )
    assert collect_sorted_rows(first_per_key(df, ["key"], ["n"])) == [(1, 1, None, 5)]
    assert collect_sorted_rows(last_per_key(df, ["key"], ["n"])) == [(1, 2, 6, None)]


def test_lookup_keeps_unmatched_rows(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "key int")
    lookup_df = spark.createDataFrame([(1, "one")], "key int, name string")
    assert collect_sorted_rows(join_lookup(df, lookup_df, ["key"])) == [
        (1, "one"),
        (1, "one"),
        (2, None),
        (None, None),
    ]
