"""Incrementally update stored player profiles from match events."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.scores import INITIAL_CHEMISTRY, INITIAL_RATING
from tallyline.operators.football.ratings import MATCH_ORDER
from tallyline.operators.football.rosters import with_initial_scores
from tallyline.operators.football.scores import score_player_matches
from tallyline.operators.keyed import join_lookup
from tallyline.operators.ordered import aggregate_ema, final_ema_expr
from tallyline.sources.store import KeyedTable
from tallyline.sources.tables import read_tables


def update_profiles(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Update the stored profiles with new players, new matches and late-arriving events.

    New and changed scores are first upserted into ``applied_matches``, so ``source`` must contain
    all events for every match it includes. The players in each commit are then re-rated from
    their recorded matches and upserted into ``profiles`` under the same commit label. If a run
    fails between the two steps, the next run completes it, and no match is applied twice.
    """
    players, events = read_tables(spark, source, "players", "match_events")
    initial_profiles = with_initial_scores(
        players.selectExpr("player_id", "full_name", "0L AS match_count")
    )
    profiles = KeyedTable(
        spark, f"{output}/profiles", ["player_id"], initial_profiles.schema
    )
    profiles.upsert(_build_registration_updates(initial_profiles, profiles.read()))

    scores = score_player_matches(events).select(
        "player_id", "match_id", "played_at", "contribution", "performance"
    )
    applied_matches = KeyedTable(
        spark, f"{output}/applied_matches", ["player_id", "match_id"], scores.schema
    )
    applied_matches.upsert(
        join_lookup(scores, applied_matches.read(), scores.columns, "left_anti")
    )

    for label in applied_matches.labels:
        if label not in profiles.labels:
            affected_players = (
                applied_matches.written_as(label).select("player_id").distinct()
            )
            matches = join_lookup(
                applied_matches.read(), affected_players, ["player_id"], "left_semi"
            )
            profiles.upsert(_build_match_updates(matches, profiles.read()), label)
    return profiles.read()


def _build_registration_updates(
    initial_profiles: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return profiles for new players and players whose registered name has changed."""
    registered_names = initial_profiles.selectExpr(
        "player_id", "full_name AS registered_name"
    )
    renamed = profiles.join(registered_names, "player_id").filter(
        "NOT full_name <=> registered_name"
    )
    return initial_profiles.join(profiles, "player_id", "left_anti").unionByName(
        renamed.drop("full_name").withColumnRenamed("registered_name", "full_name")
    )


def _build_match_updates(scores: DataFrame, profiles: DataFrame) -> DataFrame:
    """Recompute profiles from each player's full match history. Unregistered players get a null name."""
    player_stats = aggregate_ema(
        scores,
        ["player_id"],
        MATCH_ORDER,
        "performance",
        contribution="min_by(contribution, recency)",
        performance="min_by(performance, recency)",
    )
    return player_stats.join(
        profiles.select("player_id", "full_name"), "player_id", "left"
    ).selectExpr(
        "player_id",
        "full_name",
        "steps AS match_count",
        "contribution",
        "performance",
        f"{final_ema_expr(INITIAL_RATING)} AS rating",
        f"{INITIAL_CHEMISTRY} AS chemistry",
    )
