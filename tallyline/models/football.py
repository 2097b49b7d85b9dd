"""Models for goals, match outcomes, player performance and rating by age."""

from pyspark.sql import DataFrame

from tallyline.functions.columns import is_finite, alias_columns
from tallyline.functions.events import GOAL, PENALTY, SHOT, has_tag, is_event
from tallyline.functions.scores import INITIAL_RATING
from tallyline.functions.times import utc_date
from tallyline.models.fitting import (
    fit_predict_classifier,
    default_holdout,
    fit_predict_regressor,
)
from tallyline.operators.football.events import filter_known_players
from tallyline.operators.football.registers import (
    deduplicate_match_records,
    get_latest_prior_ratings,
    get_player_roles,
)
from tallyline.operators.football.scores import score_player_matches
from tallyline.operators.keyed import join_lookup
from tallyline.operators.ordered import by_time, with_running_totals
from tallyline.sources.scratch import materialize

OUTCOMES = ("home", "draw", "away")
ROLES = ("GK", "DF", "MD", "FW")

# Number of matches at which a player's own history and the prior have equal weight.
CREDIBLE_MATCHES = 12

DAYS_PER_YEAR = 365.25
OBSERVED_AGES = (15, 45)
CHARTED_AGES = (18, 36)

# Input ratings are not validated, so clamp them to keep an outlier from dominating a fit.
_SKILL = f"if(prior_rating IS NULL, NULL, greatest(least(prior_rating, 1), 0) - {INITIAL_RATING})"
_UNRATED = "int(prior_rating IS NULL)"


def predict_goal_probabilities(
    events: DataFrame,
    prior_ratings: DataFrame,
    held_out: str = default_holdout("match_id"),
) -> DataFrame:
    """Predict ``goal_probability`` for each held-out shot from its location, type and player rating."""
    shots = events.filter(f"{is_event(SHOT)} AND match_id IS NOT NULL")
    examples = join_lookup(
        shots, get_latest_prior_ratings(prior_ratings), ["player_id"]
    ).select(
        "event_seq",
        "x",
        "y",
        "sub_event_code",
        "prior_rating",
        *alias_columns(is_goal=has_tag(GOAL), held_out=held_out),
    )
    features = [
        "hypot(100D - x, 50D - y) - 20",
        "abs(50D - y) - 10",
        "int(x IS NULL OR y IS NULL)",
        f"int(sub_event_code = {PENALTY})",
        _SKILL,
        _UNRATED,
    ]
    return fit_predict_classifier(
        examples, features, "string(is_goal)", ("false", "true")
    ).selectExpr("event_seq", "is_goal", "chances[1] AS goal_probability")


def predict_outcome_probabilities(
    match_records: DataFrame,
    players: DataFrame,
    prior_ratings: DataFrame,
    held_out: str = default_holdout("match_id"),
) -> DataFrame:
    """Predict outcome probabilities for each held-out match from both teams' mean prior ratings."""
    team_skills = (
        players.filter("team_id IS NOT NULL")
        .join(get_latest_prior_ratings(prior_ratings), "player_id")
        .groupBy("team_id")
        .agg(*alias_columns(skill=f"avg({_SKILL})"))
    )
    matches = deduplicate_match_records(match_records).filter(f"outcome IN {OUTCOMES}")
    for side in ("home", "away"):
        side_skills = team_skills.selectExpr(
            f"team_id AS {side}_team_id", f"skill AS {side}_skill"
        )
        matches = join_lookup(matches, side_skills, [f"{side}_team_id"])
    examples = matches.selectExpr(
        "match_id",
        "outcome",
        "home_skill - away_skill AS edge",
        f"{held_out} AS held_out",
    )
    return fit_predict_classifier(examples, ["edge"], "outcome", OUTCOMES).selectExpr(
        "match_id AS wy_id",
        "outcome",
        *(f"chances[{index}] AS p_{outcome}" for index, outcome in enumerate(OUTCOMES)),
    )


def forecast_performances(
    events: DataFrame, players: DataFrame, prior_ratings: DataFrame, cutoff_date: str
) -> DataFrame:
    """Forecast every performance on or after ``cutoff_date``, training on those before it.

    The ``forecast`` shrinks the player's mean over strictly earlier matches towards a prior based
    on their role and prior rating. The weight of the mean grows with the number of matches.
    """
    scores = materialize(
        score_player_matches(filter_known_players(events))
        .filter("played_at IS NOT NULL")
        .select("player_id", "match_id", "played_at", "performance")
    )
    totals_by_time = scores.groupBy("player_id", "played_at").agg(
        *alias_columns(matches="count(*)", total="sum(performance)")
    )
    running_sums = {"earlier_matches": "matches", "earlier_total": "total"}
    history = with_running_totals(
        totals_by_time,
        ["player_id"],
        by_time("played_at"),
        sums=running_sums,
        before=True,
    )
    player_attributes = get_player_roles(players).join(
        get_latest_prior_ratings(prior_ratings), "player_id", "full"
    )
    examples = join_lookup(
        join_lookup(
            scores, history.drop("matches", "total"), ["player_id", "played_at"]
        ),
        player_attributes,
        ["player_id"],
    ).selectExpr("*", f"{utc_date('played_at')} >= DATE '{cutoff_date}' AS held_out")

    prior_features = [
        _SKILL,
        _UNRATED,
        *(f"int(player_role = '{role}')" for role in ROLES),
    ]
    history_weight = f"earlier_matches / (earlier_matches + {CREDIBLE_MATCHES})"
    features = [
        f"earlier_total / (earlier_matches + {CREDIBLE_MATCHES})",
        history_weight,
        *(f"{feature} * (1 - {history_weight})" for feature in prior_features),
    ]
    return fit_predict_regressor(examples, features, "performance").selectExpr(
        "player_id", "match_id", "performance", "prediction AS forecast"
    )


def fit_age_curves(prior_ratings: DataFrame, players: DataFrame) -> DataFrame:
    """Fit a least-squares quadratic of rating on age per role and evaluate it at integer ages.

    A single aggregation computes the covariances for all roles, and each role's two normal
    equations are solved in closed form. Ages are centred on 30 to keep them well conditioned.
    """
    age = f"datediff({utc_date('rated_at')}, birth_date) / {DAYS_PER_YEAR}D"
    observations = (
        prior_ratings.filter(f"{is_finite('rating')} AND rated_at IS NOT NULL")
        .distinct()
        .join(get_player_roles(players, "birth_date"), "player_id")
        .filter(f"{age} BETWEEN {OBSERVED_AGES[0]} AND {OBSERVED_AGES[1]}")
        .selectExpr(
            "player_role", "rating", f"{age} - 30 AS u", f"pow({age} - 30, 2) AS v"
        )
    )
    moments = alias_columns(
        observation_count="count(*)",
        ages="count(DISTINCT u)",
        mean_u="avg(u)",
        mean_v="avg(v)",
        mean_rating="avg(rating)",
        uu="var_pop(u)",
        vv="var_pop(v)",
        uv="covar_pop(u, v)",
        ur="covar_pop(u, rating)",
        vr="covar_pop(v, rating)",
    )
    coefficients = alias_columns(
        slope="try_divide(ur * vv - vr * uv, uu * vv - uv * uv)",
        bend="try_divide(vr * uu - ur * uv, uu * vv - uv * uv)",
    )
    fitted_rating = (
        "mean_rating + slope * (age - 30 - mean_u) + bend * (pow(age - 30, 2) - mean_v)"
    )
    return (
        observations.groupBy("player_role")
        .agg(*moments)
        .filter("ages >= 3")
        .select(
            "*", *coefficients, *alias_columns(age=f"explode(sequence{CHARTED_AGES})")
        )
        .selectExpr(
            "player_role",
            "age",
            "observation_count",
            f"{fitted_rating} AS fitted_rating",
        )
    )
