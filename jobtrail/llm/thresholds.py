"""Decision threshold tuning for classifiers."""

from collections.abc import Sequence

THRESHOLD_STEPS = 100


def find_best_threshold(
    score_counts: Sequence[tuple[float, int, int]], false_negative_cost: float = 1.0
) -> float:
    """Return the lowest-cost threshold in steps of 0.01, given (score, positive count, total count) tuples.

    A false positive costs 1. A regularization penalty of 1 per 0.1 of distance from 0.5 prevents overfitting to
    small samples.
    """

    def compute_cost(threshold: float) -> float:
        error_costs = (
            n - n_positive if score >= threshold else false_negative_cost * n_positive
            for score, n_positive, n in score_counts
        )
        return sum(error_costs) + 10 * abs(threshold - 0.5)

    return min(
        (step / THRESHOLD_STEPS for step in range(1, THRESHOLD_STEPS + 1)),
        key=compute_cost,
    )
