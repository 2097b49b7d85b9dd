"""Match event codes, tag ids and row-level event predicates."""

# The provider's event codes.
DUEL = 1
FOUL = 2
FREE_KICK = 3
PASS = 8
SHOT = 10

# The provider's free kick sub-code for penalties.
PENALTY = 35

# The provider's tag ids. On a shot, ACCURATE means on target.
GOAL = 101
OWN_GOAL = 102
KEY_PASS = 302
NEUTRAL = 702
WON = 703
ACCURATE = 1801

# Sentinel player id for events whose player was not identified.
UNIDENTIFIED_PLAYER = 0

# An event's non-null tag ids as a comma-separated string, in their original order.
TAG_LIST = "concat_ws(',', cast(tags.id AS array<string>))"


def has_tag(tag: int) -> str:
    """Return a predicate matching events with ``tag``. It is never null, so it is safe to negate."""
    return f"coalesce(array_contains(tags.id, {tag:d}), false)"


def is_event(
    code: int, *tags: int, sub_code: int | None = None, without: int | None = None
) -> str:
    """Return a predicate matching events with ``code`` and all of ``tags``.

    Optionally require ``sub_code`` and exclude events that have the ``without`` tag.
    """
    conditions = [f"event_code = {code:d}", *map(has_tag, tags)]
    if sub_code is not None:
        conditions.append(f"sub_event_code = {sub_code:d}")
    if without is not None:
        conditions.append(f"NOT {has_tag(without)}")
    return f"({' AND '.join(conditions)})"
