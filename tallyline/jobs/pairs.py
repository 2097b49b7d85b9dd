"""Compute ratings for a user-supplied list of player pairs."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators.football.pairs import pair_ratings
from tallyline.operators.football.ratings import with_season_rating
from tallyline.sources.scratch import cached
from tallyline.sources.store import overwrite_table
from tallyline.sources.tables import read_tables


def rate_pair_list(
    spark: SparkSession, source: str, output: str, pairs: str = ""
) -> DataFrame:
    """Compute both player ratings and the initial chemistry for each listed pair, regardless of club.

    ``pairs`` is the path to a Parquet table or a ``.csv`` file with a header, with columns
    ``player_a`` and ``player_b``. It defaults to ``pairs.csv`` in ``source``. Writes ``pair_ratings``.
    """
    path = pairs or f"{source}/pairs.csv"
    raw_pairs = (
        spark.read.csv(path, header=True)
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )
    id_cols = {
        name: raw_pairs[name].try_cast("bigint") for name in ("player_a", "player_b")
    }
    return rate_pairs(raw_pairs.withColumns(id_cols), source, output)


def rate_pairs(pairs: DataFrame, source: str, output: str) -> DataFrame:
    """Write ``pair_ratings`` for a DataFrame of pairs, preserving duplicate, reversed and self pairs."""
    events, priors = read_tables(
        pairs.sparkSession, source, "match_events", "prior_ratings"
    )
    players = pairs.selectExpr(
        "explode(array(player_a, player_b)) AS player_id"
    ).distinct()
    with cached(pairs), cached(with_season_rating(players, events, priors)) as ratings:
        return overwrite_table(pair_ratings(pairs, ratings), f"{output}/pair_ratings")
