"""Test sketch-based and sample-based estimates against exact results."""

import math
import random
from bisect import bisect_left, bisect_right

import pytest
from jobtrail.plans.statements import jobs as statements
from jobtrail.sources.stored import StoredTable
from tests.compare import run_sql, to_sorted_tuples


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_runtime_quantiles(spark, folder):
    reference_sql = """
        SELECT coalesce(script_name, ''), list_sort(list(epoch_us(ts) - epoch_us(submitted_at)))
        FROM statements JOIN (
            SELECT session_id, statement_id, arg_min(ts, seq) AS ts FROM statement_polls
            WHERE ((CASE WHEN json_valid(payload) THEN payload END) ->> 'state') = 'available' GROUP BY ALL
        ) USING (session_id, statement_id)
        WHERE ts >= submitted_at GROUP BY 1"""
    runtimes = dict(to_sorted_tuples(run_sql(folder, reference_sql)))
    estimates = to_sorted_tuples(statements.approx_runtime_quantiles(spark, folder))
    assert {script: n for script, n, *_ in estimates} == {
        script: len(values) for script, values in runtimes.items()
    }
    for script, n, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            lowest_rank = bisect_left(runtimes[script], value) + 1
            highest_rank = bisect_right(runtimes[script], value)
            assert lowest_rank <= highest_rank
            assert (
                lowest_rank - (0.01 * n + 1)
                <= probability * n
                <= highest_rank + (0.01 * n + 1)
            )


def assert_frequency_estimates_within_margin(
    estimates: dict[str, int], counts: dict[str, int]
) -> None:
    margin = 0.001 * sum(counts.values())
    assert {
        pattern for pattern, n in counts.items() if n >= 2 * margin
    } <= estimates.keys()
    assert all(
        counts[pattern] >= margin and abs(counts[pattern] - n) <= margin
        for pattern, n in estimates.items()
    )
