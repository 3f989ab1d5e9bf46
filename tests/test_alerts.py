"""Test both alert grouping strategies against a reference sequential scan of each session's errors."""

import random
from datetime import datetime, timedelta

import pytest

from jobtrail.operators.alerts import SEQUENTIAL_SCAN_LIMIT, group_errors_into_alerts
from tests.compare import to_sorted_tuples

COLUMNS = "session_id line_no logged_at line"

parametrize_walk_limit = pytest.mark.parametrize(
    "walk_limit", [SEQUENTIAL_SCAN_LIMIT, 40, 0], ids=["walked", "mixed", "chained"]
)


def at(seconds: float) -> datetime:
    return datetime(2025, 3, 9, 1, 50) + timedelta(seconds=seconds)


def walked(errors: list[tuple]) -> list[tuple]:
    alerts = []
    for session_id, line_no, logged_at, line in sorted(
        set(errors), key=lambda error: (error[0], error[2], error[1])
    ):
        if (
            alerts
            and alerts[-1][0] == session_id
            and logged_at - alerts[-1][2] < timedelta(minutes=10)
        ):
            alerts[-1][4] += 1
        else:
            alerts.append([session_id, line_no, logged_at, line, 1])
    return sorted(map(tuple, alerts))


@parametrize_walk_limit
def test_sustained_errors_open_an_alert_every_ten_minutes(table, walk_limit):
    errors_df = table(
        "session_logs", COLUMNS, *[(1, n, at(n * 140), "e") for n in range(103)]
    )
    expected = [(1, n, at(n * 140), "e", min(5, 103 - n)) for n in range(0, 103, 5)]
    assert (
        to_sorted_tuples(group_errors_into_alerts(errors_df, walk_limit=walk_limit))
        == expected
    )


@parametrize_walk_limit
def test_handles_timestamp_ties_duplicates_and_expiry_boundaries(table, walk_limit):
    rng = random.Random(8)
    errors = [
        (
            session_id,
            line_no,
            at(200 * rng.randrange(90) + rng.choice([0, 0, 1e-6, -1e-6])),
            f"e{line_no}",
        )
        for session_id, n_errors in enumerate([1, 2, 15, 60, 200])
        for line_no in range(n_errors)
    ]
    errors += rng.choices(errors, k=50)
    assert to_sorted_tuples(
        group_errors_into_alerts(
            table("session_logs", COLUMNS, *errors), walk_limit=walk_limit
        )
    ) == walked(errors)
