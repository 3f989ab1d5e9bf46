"""Test edge cases of the client's rules against hand-computed expected results."""

import json
from datetime import datetime, timedelta

from jobtrail.operators import (
    capacity,
    cleanup,
    configs,
    listings,
    log_ends,
    log_errors,
    reuse,
    runs,
    sessions,
)
from jobtrail.operators.failures import find_interrupted_statements
from jobtrail.operators.ingest import parse_session_pages, filter_readable_pages
from jobtrail.operators.log_records import assemble_log_records
from jobtrail.operators.startup import compute_startup_outcomes, estimate_timeout_curve
from jobtrail.operators.statements import compute_statement_outcomes
from tests.compare import to_sorted_tuples

ONE_MICROSECOND = 1e-6
VALID_CONNECTION = ("https://gateway.invalid", "ana", True)


def at(seconds: float) -> datetime:
    return datetime(2025, 3, 9, 1, 50) + timedelta(seconds=seconds)


def answer(state: str, **output) -> str:
    return json.dumps({"state": state, "output": output})


def test_startup_checks_state_before_timeout(table):
    polls_by_session = {
        1: [(0, "starting"), (901, "IDLE")],
        2: [(0, "starting"), (900, "starting")],
        3: [(0, "starting"), (900 + ONE_MICROSECOND, None), (910, "idle")],
        4: [(0, "starting"), (-5, "shutting_down")],
    }
    rows = [
        (sid, seq, "wait", at(s), state)
        for sid, polls in polls_by_session.items()
        for seq, (s, state) in enumerate(polls)
    ]
    assert to_sorted_tuples(
        compute_startup_outcomes(
            table("session_polls", "session_id seq phase ts state", *rows)
        )
    ) == [
        (1, "ready", 1, 901_000_000),
        (2, "pending", None, None),
        (3, "timeout", 1, 900_000_001),
        (4, "terminal", 1, -5_000_000),
    ]


def test_timeout_curve_censors_incomplete_waits_at_last_poll(table):
    final_polls = [(10, "idle"), (20, "starting"), (30, "dead"), (40, "idle")]
    rows = [(sid, 0, "wait", at(0), "starting") for sid in range(4)]
    rows += [
        (sid, 1, "wait", at(seconds), state)
        for sid, (seconds, state) in enumerate(final_polls)
    ]
    curve_df = estimate_timeout_curve(
        table("session_polls", "session_id seq phase ts state", *rows)
    )
    assert to_sorted_tuples(
        curve_df.select("wait_s", "still_waiting", "ready_share")
    ) == [
        (10, 0.75, 0.25),
        (20, 0.75, 0.25),
        (30, 0.375, 0.25),
        (40, 0.0, 0.625),
    ]


def test_first_terminal_poll_determines_statement_outcome(table):
    polls = {
        1: [
            answer("running"),
            answer("available", data={"text/plain": "3"}, ename=""),
            answer("error"),
        ],
        2: [answer("available", evalue="bad")],
        3: [answer("cancelling"), answer("available")],
        4: [answer("AVAILABLE"), answer("available")[:-1]],
    }
    rows = [
        (0, sid, seq, payload)
        for sid, payloads in polls.items()
        for seq, payload in enumerate(payloads)
    ]
    outcomes_df = compute_statement_outcomes(
        table("statement_polls", "session_id statement_id seq payload", *rows)
    )
    assert to_sorted_tuples(
        outcomes_df.select("statement_id", "outcome", "seq", "output_text")
    ) == [
        (1, "succeeded", 1, "3"),
        (2, "failed", 0, ""),
        (3, "aborted", 0, ""),
        (4, "pending", None, None),
    ]


def test_first_unsuccessful_step_determines_run_result(table):
    success_payload = answer("available")
    results_df = runs.compute_run_results(
        table(
            "client_runs",
            "run_id config_id command",
            (0, 9, "run"),
            *[(n, 1, "run") for n in range(1, 5)],
        ),
        table(
            "job_configs",
            "config_id endpoint username has_password",
            (1, *VALID_CONNECTION),
        ),
        table(
            "session_polls",
            "run_id session_id seq phase ts state",
            (3, 30, 0, "wait", at(0), "dead"),
        ),
        table(
            "statements",
            "run_id session_id statement_id",
            (0, 7, 0),
            (1, 7, 1),
            (2, 7, 2),
        ),
        table(
            "statement_polls",
            "session_id statement_id seq payload",
            (7, 0, 0, success_payload),
            (7, 1, 0, success_payload),
        ),
    )
    assert to_sorted_tuples(results_df.drop("reuse_session")) == [
        (0, "bad_config", 7, None),
        (1, "succeeded", 7, ""),
        (2, "pending", 7, None),
        (3, "startup_failed", 30, None),
        (4, "not_submitted", None, None),
    ]


def test_config_validation_reports_first_failed_rule(table):
    configs_df = table(
        "job_configs",
        "config_id other_keys endpoint auth_method username has_password",
        (1, ["spark.queu"], None, "bearer", None, None),
        (2, ["notes"], "HTTP://a", "bearer", None, None),
        (3, None, "http://a", "bearer", None, None),
        (4, None, "http://a", None, "ana", None),
        (5, [None], "http://a", "BASIC", "ana", True),
    )
    verdicts = [
        verdict
        for _, verdict in to_sorted_tuples(
            configs.with_validation_verdict(configs_df).select("config_id", "verdict")
        )
    ]
    assert verdicts == [
        "unknown_key",
        "bad_endpoint",
        "unsupported_auth",
        "missing_credentials",
        "valid",
    ]


def test_extra_conf_takes_precedence_in_session_request(table):
    extra_conf = [
        ("spark.yarn.queue", "a"),
        ("z", None),
        (None, "skipped"),
        ("spark.yarn.queue", 'é"'),
    ]
    columns = "config_id endpoint username has_password executor_instances dynamic_allocation extra_conf"
    configs_df = table(
        "job_configs", columns, (1, *VALID_CONNECTION, 0, True, extra_conf)
    )
    ((_, request),) = to_sorted_tuples(configs.session_requests(configs_df))
    assert request == (
        '{"kind":"pyspark","driverMemory":"2g","executorMemory":"4g","executorCores":2,"numExecutors":0,"conf":'
        '{"spark.dynamicAllocation.enabled":"true","spark.master":"yarn","spark.yarn.queue":"é\\"","z":null}}'
    )


def test_saved_id_zero_is_ignored_for_reuse_but_valid_for_logs(table):
    runs_df = table(
        "client_runs",
        "run_id command saved_text",
        (1, "run", "0"),
        (2, "run", "5"),
        (3, "run", "6\n"),
    )
    inventory_df = table(
        "sessions", "session_id state", (0, "idle"), (5, "IDLE"), (6, "idle")
    )
    decisions_df = reuse.decide_session_reuse(
        runs_df, table("job_configs"), inventory_df
    )
    assert to_sorted_tuples(decisions_df.select("run_id", "reason")) == [
        (1, "no_saved_id"),
        (2, "not_idle"),
        (3, "idle"),
    ]
    assert to_sorted_tuples(
        sessions.resolve_sessions(runs_df, table("job_configs"), inventory_df)
    )[0] == (1, 0, "saved")


def test_log_request_resolves_session_by_priority(table):
    requests_df = table(
        "client_runs",
        "run_id config_id explicit_id forced_id saved_text saved_text_alt",
        (1, 1, 10, 20, "30", "40"),
        (2, 1, None, 20, "30", "40"),
        (3, 1, None, None, "3.0", "40"),
        (4, 1, None, None, None, None),
        (5, 2, None, None, None, None),
    )
    configs_df = table("job_configs", "config_id username", (1, "ana"), (2, ""))
    owners = [(9, "ana", None), (10, "", "ana"), (11, "bo", "ana")]
    inventory_df = table("sessions", "session_id owner_name proxy_user", *owners)
    assert to_sorted_tuples(
        sessions.resolve_sessions(requests_df, configs_df, inventory_df)
    ) == [
        (1, 10, "explicit"),
        (2, 20, "forced"),
        (3, 40, "saved"),
        (4, 10, "latest"),
        (5, None, "unresolved"),
    ]


def test_printed_listing_aligns_columns(table):
    entry = {
        "id": 120,
        "state": "idle",
        "appId": "",
        "appInfo": {"applicationId": "app_77"},
    }
    listing = json.dumps({"sessions": [entry, None, {"proxyUser": "bo"}]})
    pages_df = table(
        "session_pages",
        "page_id http_status payload",
        (1, 200, listing),
        (2, 200, "null"),
    )
    formatted_df = listings.printed_listings(
        filter_readable_pages(parse_session_pages(pages_df))
    )
    assert [
        line
        for _, _, line in to_sorted_tuples(listings.to_numbered_lines(formatted_df))
    ] == [
        "ID    STATE  KIND  APPID   USER",
        "----  -----  ----  ------  ----",
        "120   idle         app_77      ",
        "None                       bo  ",
        "No sessions.",
    ]


def test_cleanup_continues_after_failed_delete(table):
    listing = json.dumps({"sessions": [{"id": n} for n in (1, 2, 3, 4, None)]})
    attempts = [
        (1, 0, 203, "first"),
        (1, 1, None, "last"),
        (2, 2, 500, "retry"),
        (2, 3, 204, ""),
        (3, 4, 404, ""),
    ]
    responses = [
        (7, session_id, at(seconds), *rest) for session_id, seconds, *rest in attempts
    ]
    pages_df = table(
        "session_pages", "page_id run_id http_status payload", (1, 7, 200, listing)
    )
    ledger_df = cleanup.cleanup_ledger(
        cleanup.get_cleanup_listings(
            table("client_runs", "run_id command", (7, "clean")), pages_df
        ),
        table("delete_responses", "run_id session_id ts http_status body", *responses),
    )
    assert to_sorted_tuples(ledger_df.drop("run_id")) == [
        (1, "failed", 2, "last"),
        (2, "deleted", 2, None),
        (3, "not_found", 1, None),
        (4, "not_attempted", 0, None),
    ]


def test_failure_report_keeps_unmatched_sessions_and_logs(table):
    inventory_df = table(
        "sessions", "session_id state", (1, "dead"), (2, "idle"), (3, None)
    )
    lines = [
        (1, 10**9, "late"),
        (1, 10**6, None),
        (1, 5, "a"),
        (1, 5, "a"),
        (1, 10**7, "b"),
        (2, 0, "x"),
        (4, 0, "y"),
    ]
    report_df = log_ends.build_failure_report(
        inventory_df,
        table("session_logs", "session_id line_no line", *lines),
        n_lines=3,
    )
    assert to_sorted_tuples(
        report_df.select("session_id", "found", "n_lines", "log_text")
    ) == [
        (1, True, 3, "a\n\nb"),
        (3, True, 0, ""),
        (4, False, 1, "y"),
    ]


def test_stack_trace_is_grouped_with_header_until_line_number_gap(table):
    lines = [
        (0, "2025-03-04 10:22:31 ERROR Script: it: failed "),
        (1, "Caused by: X"),
        (2, None),
        (4, "\tat y"),
    ]
    records_df = assemble_log_records(
        table(
            "session_logs", "session_id line_no line", *[(1, *line) for line in lines]
        )
    )
    assert to_sorted_tuples(records_df.drop("session_id", "logged_at")) == [
        (0, "ERROR", "Script", "it: failed ", 3, "Caused by: X\n"),
        (4, None, None, "\tat y", 1, None),
    ]


def test_adjacent_session_intervals_do_not_overlap(table):
    noon = datetime(2025, 3, 8, 12)
    midnight = datetime(2025, 3, 10)
    intervals = [(1, 1, noon - timedelta(hours=1), noon), (2, 1, noon, midnight)]
    inventory_df = table(
        "sessions", "session_id config_id created_at seen_at", *intervals
    )
    peaks_df = capacity.compute_queue_peak_load(
        inventory_df, table("job_configs", "config_id", (1,))
    )
    assert to_sorted_tuples(peaks_df.drop("queue", "utc_day")) == [
        (1, 1, 4, datetime(2025, 3, 9)),
        (2, 1, 4, datetime(2025, 3, 8, 11)),
    ]


def test_cleanup_is_complete_only_if_all_targets_are_deleted_or_not_found(table):
    listing = json.dumps({"sessions": [{"id": 1}, {"id": 2}]})
    pages = [
        (1, 1, 200, listing),
        (2, 2, 200, listing),
        (3, 3, 200, "null"),
        (4, 4, 503, listing),
    ]
    responses = [(1, 1, at(0), 200), (1, 2, at(0), 404), (2, 1, at(0), 200)]
    summary_df = cleanup.summarize_cleanups(
        table("client_runs", "run_id command", *[(n, "clean") for n in range(1, 6)]),
        table("session_pages", "page_id run_id http_status payload", *pages),
        table("delete_responses", "run_id session_id ts http_status", *responses),
    )
    assert to_sorted_tuples(
        summary_df.select("run_id", "status", "n_listed", "n_not_attempted")
    ) == [
        (1, "complete", 2, 0),
        (2, "incomplete", 2, 1),
        (3, "nothing_listed", 0, 0),
        (4, "blind", 0, 0),
        (5, "blind", 0, 0),
    ]


def test_session_is_orphaned_unless_saved_closed_or_dead(table):
    reuse_run_id, no_reuse_run_id = 1, 2
    startup_polls = [
        (10, reuse_run_id, "idle"),
        (11, reuse_run_id, "starting"),
        (12, reuse_run_id, "dead"),
    ]
    startup_polls += [
        (session_id, no_reuse_run_id, "idle") for session_id in (20, 21, 22)
    ]
    orphans_df = cleanup.find_orphaned_sessions(
        table(
            "client_runs",
            "run_id config_id",
            (reuse_run_id, None),
            (no_reuse_run_id, 7),
        ),
        table("job_configs", "config_id reuse_session", (7, False)),
        table(
            "session_polls",
            "seq phase session_id run_id state",
            *[(0, "wait", *poll) for poll in startup_polls],
        ),
        table(
            "delete_responses",
            "session_id http_status",
            (20, 500),
            (20, 200),
            (21, 500),
        ),
    )
    expected = [(11, "never_saved"), (21, "close_failed"), (22, "never_closed")]
    assert to_sorted_tuples(orphans_df.select("session_id", "reason")) == expected


def test_detects_stale_settings_in_reused_session(table):
    config_versions = [
        (1, None, "etl", None),
        (2, "4g", None, [("spark.yarn.queue", "etl")]),
        (3, "8g", "etl", [("x", "1")]),
    ]
    stale_df = configs.find_stale_settings(
        table("client_runs", "run_id config_id", (1, 1), (2, 2), (3, 3)),
        table("statements", "run_id session_id", (1, 9), (2, 9), (3, 9)),
        table("sessions", "session_id config_id", (9, 1)),
        table(
            "job_configs",
            "config_id executor_memory queue extra_conf",
            *config_versions,
        ),
    )
    assert to_sorted_tuples(stale_df) == [
        (3, "conf.x", 9, "1", None),
        (3, "executor_memory", 9, "8g", "4g"),
    ]


def test_statement_is_interrupted_only_if_poll_fails_before_terminal_state(table):
    success_payload = answer("available")
    polls = {
        1: [(502, None), (200, success_payload)],
        2: [(200, success_payload), (502, None)],
        3: [(200, answer("running")), (None, None)],
    }
    rows = [
        (0, sid, seq, *poll)
        for sid, responses in polls.items()
        for seq, poll in enumerate(responses)
    ]
    interrupted_df = find_interrupted_statements(
        table(
            "statement_polls", "session_id statement_id seq http_status payload", *rows
        )
    )
    assert to_sorted_tuples(
        interrupted_df.select("statement_id", "seq", "later_outcome")
    ) == [(1, 0, "succeeded"), (3, 1, "unknown")]


def test_reports_errors_beyond_fetched_page(table):
    error = "d t ERROR x"
    page = json.dumps({"log": [error]})
    unfetched_df = log_errors.find_unfetched_errors(
        table(
            "session_logs",
            "session_id line_no line",
            (1, 0, error),
            (1, 2000, error),
            (2, 0, error),
            (3, 0, error),
        ),
        table(
            "log_pages",
            "session_id first_line http_status payload",
            (1, 0, 200, page),
            (2, 0, 200, page),
        ),
    )
    assert to_sorted_tuples(unfetched_df.drop("last_fetched_at")) == [(1, 2, 1, 2000)]
