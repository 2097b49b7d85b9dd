"""Tests for score formulas and ratings against hand-calculated results."""

from itertools import combinations

import pytest

from tallyline.functions.scores import CORRECTED, METRICS
from tallyline.operators.football import pairs, ratings
from tallyline.operators.football.scores import score_player_matches, score
from tallyline.plans import rating, scoring
from tallyline.sources.tables import read_table
from tests.samples import timestamp_at, event
from tests.support import assert_same_rows, collect_sorted_rows, write_tables

SCORE_COLUMNS = ("match_id", "player_id", *METRICS, "contribution", "performance")
SEASON_EVENTS = [
    *(event(8, *tags) for tags in ([1801], [1801, 302], [1802, 302], [1802], [1802])),
    *(event(1, *tags) for tags in ([703], [702], [])),
    *(event(3, *tags) for tags in ([1801], [1802])),
    *(event(3, *tags, sub_code=35) for tags in ([1801, 101], [1802])),
    *(event(10, *tags) for tags in ([1801, 101], [1801], [1802], [])),
    event(2),
    event(2),
    event(7, 102),
    event(8, 1801, 302, player=9),
    event(8, 1801, 1801, player=11),
    event(8, 1802, 702, player=11),
    event(10, 1801, match=99, time=3600),
]


@pytest.fixture(scope="module")
def season(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("season"), match_events=SEASON_EVENTS
    )
    return read_table(spark, data_dir, "match_events")


def test_standard_formulas(season):
    expected = [
        (100, 7, 0.8, 2 / 3, 1, 0.5, 2, 1, 0.575, 0.5405),
        (100, 9, 3, None, None, None, 0, 0, 0.75, 0.75),
        (100, 11, 0.25, None, None, None, 0, 0, 0.0625, 0.0625),
        (99, 7, None, None, None, 1, 0, 0, 0.25, 0.25),
    ]
    assert_same_rows(
        collect_sorted_rows(score_player_matches(season), *SCORE_COLUMNS), expected
    )


def test_corrected_formulas(season):
    expected = [
        (100, 7, 4 / 9, 0.5, 1, 0.5, 2, 1, 11 / 18, 11 / 18 * 0.94),
        (100, 9, 1, None, None, None, 0, 0, 0.25, 0.25),
        (100, 11, 0.5, None, None, None, 0, 0, 0.125, 0.125),
        (99, 7, None, None, None, 1, 0, 0, 0.25, 0.25),
    ]
    assert_same_rows(
        collect_sorted_rows(score_player_matches(season, CORRECTED), *SCORE_COLUMNS),
        expected,
    )


def test_score_without_grouping_keys_aggregates_all_events(season):
    expected = [(len(SEASON_EVENTS), (0.8 + 1 + 0.6) / 4)]
    assert_same_rows(
        collect_sorted_rows(score(season, []), "event_count", "contribution"), expected
    )


def test_rating_history_is_ordered_by_time_not_match_id(season):
    history_df = ratings.rating_history(season).filter("player_id = 7")
    expected = [(100, 1, 0.5, 0.52025), (99, 2, 0.52025, 0.385125)]
    assert_same_rows(
        collect_sorted_rows(
            history_df, "match_id", "match_no", "rating_before", "rating"
        ),
        expected,
    )


def test_performance_is_not_clamped(spark, tables):
    data_dir = tables(match_events=[event(10, 1801), *[event(None, 102)] * 30])
    assert_same_rows(
        collect_sorted_rows(
            scoring.player_match_scores(spark, data_dir), "performance"
        ),
        [(-0.125,)],
    )


def test_prior_rating_uses_latest_finite_value(spark, tables):
    priors = [(0.9, None), (0.2, 5), (0.3, 5), (float("nan"), 9), (0.8, 1)]
    data_dir = tables(
        match_events=[event(2), event(2, player=8)],
        prior_ratings=[
            {"player_id": 7, "rating": r, "rated_at": timestamp_at(time)}
            for r, time in priors
        ],
    )
    ratings_df = rating.player_rating(spark, data_dir)
    assert collect_sorted_rows(ratings_df, "player_id", "prior_rating", "rating") == [
        (7, 0.3, 0.15),
        (8, 0.5, 0.25),
    ]


def test_chemistry_rises_when_ratings_move_together_and_falls_when_they_diverge(
    spark, tables
):
    # Ratings decrease by 0.125 for players 1 and 2 and increase by 0.125 for player 3.
    passes = [
        event(8, 1801, player=1),
        event(8, 1801, player=2),
        event(8, 1801, 302, player=3),
    ]
    result_df = rating.player_chemistry(spark, tables(match_events=passes))
    assert collect_sorted_rows(result_df, "player_a", "player_b", "chemistry") == [
        (1, 2, 0.75),
        (2, 3, 0.25),
    ]


def test_builds_all_teammate_pairs_when_team_exceeds_squad_size(spark, monkeypatch):
    monkeypatch.setattr(pairs, "SQUAD_SIZE", 7)
    players_df = spark.range(45).selectExpr(
        "id AS player_id", "id div 40 AS team_id", "id / 64 AS rating"
    )
    teammate_pairs = [
        (a, b) for a, b in combinations(range(45), 2) if a // 40 == b // 40
    ]
    expected = [(a, b, a // 40, a / 64, b / 64, 0.5) for a, b in teammate_pairs]
    assert collect_sorted_rows(pairs.build_teammate_pairs(players_df)) == expected


def test_pair_ratings_accepts_arbitrary_pairs(spark):
    pairs_df = spark.createDataFrame([(1, 2)], "player_a bigint, player_b bigint")
    ratings_df = spark.createDataFrame([(1, 0.7)], "player_id bigint, rating double")
    assert collect_sorted_rows(pairs.pair_ratings(pairs_df, ratings_df)) == [
        (1, 2, 0.7, 0.5, 0.5)
    ]
