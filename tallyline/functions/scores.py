"""Event count aggregates and the formulas that compute scores from them.

Counts are additive across batches, deliveries and groups; ratios are not. Incrementally updated
tables therefore store the counts, and the formulas are applied after aggregation.
"""

from dataclasses import dataclass

from tallyline.functions.events import (
    ACCURATE,
    DUEL,
    FOUL,
    FREE_KICK,
    GOAL,
    KEY_PASS,
    NEUTRAL,
    OWN_GOAL,
    PASS,
    PENALTY,
    SHOT,
    WON,
    has_tag,
    is_event,
)

EVENT_COUNT_CONDITIONS = {
    "event_count": "true",
    "passes": is_event(PASS),
    "accurate_passes": is_event(PASS, ACCURATE),
    "accurate_key_passes": is_event(PASS, ACCURATE, KEY_PASS),
    "key_passes": is_event(PASS, KEY_PASS),
    "neutral_passes": is_event(PASS, NEUTRAL),
    "duels": is_event(DUEL),
    "won_duels": is_event(DUEL, WON),
    "neutral_duels": is_event(DUEL, NEUTRAL),
    "free_kicks": is_event(FREE_KICK),
    "accurate_free_kicks": is_event(FREE_KICK, ACCURATE),
    "penalties": is_event(FREE_KICK, sub_code=PENALTY),
    "shots": is_event(SHOT),
    "on_target_goals": is_event(SHOT, ACCURATE, GOAL),
    "on_target_non_goals": is_event(SHOT, ACCURATE, without=GOAL),
    "fouls": is_event(FOUL),
    "own_goals": has_tag(OWN_GOAL),
}
COUNT_AGGREGATES = {
    name: f"count_if({condition})" for name, condition in EVENT_COUNT_CONDITIONS.items()
}
SUM_AGGREGATES = {name: f"sum({name})" for name in COUNT_AGGREGATES}

RATIOS = (
    "pass_accuracy",
    "duel_effectiveness",
    "free_kick_effectiveness",
    "shot_effectiveness",
)
METRICS = (*RATIOS, "fouls", "own_goals")

# Each foul reduces the contribution by 0.5% and each own goal by 5%. The result is not clamped.
PERFORMANCE = "contribution * (1 - 0.005D * fouls - 0.05D * own_goals)"

# Default scores for a player with no history.
INITIAL_RATING = "0.5D"
INITIAL_CHEMISTRY = "0.5D"
INITIAL_SCORES = {
    "contribution": "0D",
    "performance": "0D",
    "rating": INITIAL_RATING,
    "chemistry": INITIAL_CHEMISTRY,
}


@dataclass(frozen=True)
class Formulas:
    """SQL expressions for the four ratios, and the names of those included in the contribution.

    Each ratio is null when its denominator is 0.
    """

    ratios: dict[str, str]
    contributing: tuple[str, ...]

    @property
    def contribution(self) -> str:
        """SQL expression for the sum of the contributing ratios divided by 4, treating nulls as 0."""
        return (
            "("
            + " + ".join(f"coalesce({name}, 0D)" for name in self.contributing)
            + ") / 4"
        )


# The established scoring formulas. Pass accuracy weights key passes in the numerator but neutral
# passes in the denominator, so it can reach 3. Duels are reported but excluded from the contribution.
STANDARD = Formulas(
    ratios={
        "pass_accuracy": (
            "try_divide(accurate_passes + 2 * accurate_key_passes, passes + 2 * neutral_passes)"
        ),
        "duel_effectiveness": "try_divide(won_duels + neutral_duels, duels)",
        "free_kick_effectiveness": "try_divide(accurate_free_kicks + penalties, free_kicks)",
        "shot_effectiveness": "try_divide(on_target_goals + on_target_non_goals, shots)",
    },
    contributing=("pass_accuracy", "free_kick_effectiveness", "shot_effectiveness"),
)

# Key passes have the same weight in the numerator and denominator, a neutral duel counts as half
# a win, and duels are included in the contribution.
CORRECTED = Formulas(
    ratios={
        **STANDARD.ratios,
        "pass_accuracy": (
            "try_divide(accurate_passes + 2 * accurate_key_passes, passes + 2 * key_passes)"
        ),
        "duel_effectiveness": "try_divide(won_duels + 0.5D * neutral_duels, duels)",
    },
    contributing=RATIOS,
)
