"""Convert class probabilities to predicted labels and directions."""

from __future__ import annotations

DECISION_THRESHOLD = 0.5
# Minimum score for a ZIP to count as an opportunity.
HIGH_SCORE = 0.60
# Net directions within this distance of zero count as stable.
STABLE_BAND = 0.15

NET_DIRECTION = "(prob_up - prob_down)"

# Argmax over classes -1, 0 and 1, with ties going to the lowest; null if any probability is null.
MOST_LIKELY_DIRECTION = """CASE
    WHEN prob_down + prob_stable + prob_up IS NULL THEN NULL
    WHEN prob_down >= greatest(prob_stable, prob_up) THEN -1
    WHEN prob_stable >= prob_up THEN 0
    ELSE 1 END"""


def predicted_label(score: str) -> str:
    """Return 1 if the score is at or above the decision threshold, otherwise 0."""
    return f"int({score} >= {DECISION_THRESHOLD}D)"


def direction_name(net: str) -> str:
    """Map a net direction to 'Heating', 'Cooling' or 'Stable', preserving nulls."""
    return (
        f"CASE WHEN {net} > {STABLE_BAND}D THEN 'Heating' WHEN {net} < -{STABLE_BAND}D "
        f"THEN 'Cooling' WHEN {net} IS NOT NULL THEN 'Stable' END"
    )


def round_for_ranking(value: str) -> str:
    """Round to nine decimal places so that floating-point error cannot break a tie."""
    return f"round({value}, 9)"
