"""Test column expressions against hand-computed expected values."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from jobtrail.functions import (
    log_lines,
    payloads,
    scripts,
    settings,
    states,
    text,
    times,
)
from jobtrail.sources.catalog import from_rows


@pytest.fixture
def check(spark):
    """Assert that an expression maps each key of ``cases`` to its value."""

    def assert_expression(expression, cases: dict, data_type: str = "string") -> None:
        input_df = from_rows(spark, [(value,) for value in cases], f"x {data_type}")
        assert dict(input_df.select("x", expression(col("x"))).collect()) == cases

    return assert_expression


def test_parse_id_accepts_only_signed_64_bit_ascii_integers(check):
    valid_ids = {
        "7": 7,
        " \t7\r\n": 7,
        "+007": 7,
        "-3": -3,
        "0": 0,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid_ids = [
        str(2**63),
        "1.0",
        "1e3",
        "1 2",
        "1_000",
        "0x10",
        "\ufeff1",
        "\u00a01",
        "\u0663",
        "-",
        "",
        None,
    ]
    check(text.parse_id, {**valid_ids, **dict.fromkeys(invalid_ids)})


def test_format_cell_truncates_by_code_point(check):
    cases = {
        None: "NULL",
        "": "",
        "abcde": "abcde",
        "abcdef": "ab...",
        "\U0001f600" * 6: "\U0001f600" * 2 + "...",
    }
    check(lambda value: text.format_cell(value, 5), cases)


def test_error_signatures_mask_quotes_before_numbers(check):
    cases = {
        " no  table 'db.t1' at 12 \nmore": "no table ? at #",
        "it's 3": "it's #",
        "''1": "?#",
        None: "",
    }
    check(text.error_signature, cases)


def test_valid_payload_requires_exactly_one_json_value(check):
    valid = ['{"state":"a"}', ' {\n "state": "a"\n}\n', "{}", "null"]
    # Synthetic payloads, intentionally malformed.
    malformed = [
        '{"state":"a"',
        '{"state":"a"} x',
        '{"state":"a"}}',
        "{},{}",
        "{}]}",
        '{"state":"a",}',
        "{'state':'a'}",
    ]
    malformed += ['{"x":NaN}', '{"state":"a\nb"}', "<html>", " ", "", None]
    malformed += [
        '{"state":"a"},{"_end_of_payload":%s}]} junk' % sentinel
        for sentinel in ("true", "0")
    ]
    cases = {**dict.fromkeys(valid, True), **dict.fromkeys(malformed, False)}
    check(
        lambda payload: payloads.is_whole(payloads.decode(payload, "state string")),
        cases,
    )


@pytest.mark.parametrize(
    "value",
    ['"' + "x" * 21_000_000 + '"', "1" * 2000, "[" * 2000 + "]" * 2000],
    ids=["string", "number", "nesting"],
)
def test_payload_with_oversized_value_is_valid(spark, value):
    field = "state" if value.startswith('"') else "unknown"
    input_df = from_rows(spark, [(f'{{"{field}":{value}}}',)], "payload string")
    assert input_df.select(
        payloads.is_whole(payloads.decode(col("payload"), "state string"))
    ).first() == (True,)


def test_oversized_key_is_ignored_unless_malformed(check):
    long_text = "k" * 60_000
    cases = {
        f'{{"{long_text}" : 1, "state": "a"}}': "a",
        f'{{"x": {{"\\"{long_text}\\u00e9": "\\\\"}}, "state": "{long_text}"}}': long_text,
        f'{{"state": "\\"{long_text}\\":"}}': f'"{long_text}":',
        f'{{"{long_text}\\q": 1, "state": "a"}}': None,
        f'{{"state": "a", "{long_text}': None,
    }
    check(
        lambda payload: payloads.body(payloads.decode(payload, "state string"))[
            "state"
        ],
        cases,
    )


def test_malformed_payload_returns_no_partial_result(check):
    cases = {'{"state":"a"}': "a", '{"state":"a","more":': None, "null": None}
    check(
        lambda payload: payloads.body(payloads.decode(payload, "state string"))[
            "state"
        ],
        cases,
    )


def test_substring_prefilter_keeps_unicode_escaped_words(check):
    cases = {
        '{"state":"dead"}': True,
        '{"state":"d\\u0065ad"}': True,
        '{"state":"running"}': False,
    }
    check(lambda payload: payloads.may_contain_any(payload, ["dead"]), cases)


def test_health_ignores_case_but_is_idle_is_case_sensitive(check):
    check(
        states.health,
        {
            "IDLE": "ready",
            "Dead": "terminal",
            "idle ": "pending",
            "": "pending",
            None: "pending",
        },
    )
    check(states.is_idle, {"idle": True, "IDLE": False, None: False})


def test_delete_outcome_maps_http_status_codes(check):
    cases = {
        **dict.fromkeys([200, 201, 202, 204], "deleted"),
        404: "not_found",
        203: "failed",
        None: "failed",
    }
    check(states.delete_outcome, cases, "int")


def test_parses_memory_sizes_as_gibibytes(check):
    invalid_sizes = dict.fromkeys(["1.5g", "4096", " 4g", "4g\n", "4gib", "g", ""])
    check(
        settings.gibibytes,
        {
            "4g": 4.0,
            "8GB": 8.0,
            "512m": 0.5,
            "1t": 1024.0,
            "1048576k": 1.0,
            **invalid_sizes,
        },
    )


def test_log_level_is_third_space_delimited_field(check):
    error_lines = ["d t ERROR x", "d t ERROR", "  ERROR"]
    other_lines = [
        "d t INFO ERROR x",
        "d t ERRORS",
        "d t  ERROR",
        "ERROR",
        "d t error",
        None,
    ]
    cases = {**dict.fromkeys(error_lines, True), **dict.fromkeys(other_lines, False)}
    check(lambda line: log_lines.has_level(line, "ERROR"), cases)


def test_table_references_ignore_whitespace_and_comment_lines(check):
    cases = {
        'sql("SELECT * FROM\r\n\tDB.A join `db.b` JOIN db.a")': ["db.a", "db.b"],
        "  # from db.a\nx = 1  # from db.b": ["db.b"],
        "from a.b.c from plain from .t xfrom db.a": [],
        "from \N{KELVIN SIGN}a.b": ["a.b"],
        "from\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}a.b": ["a.b"],
    }
    check(
        lambda code: scripts.get_tables_by_action(
            scripts.extract_table_references(code), "read"
        ),
        cases,
    )


def test_time_arithmetic_ignores_session_time_zone_dst_gap(check):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 1)
    start = times.timestamp_ntz_literal(datetime(2025, 3, 9, 3, 30))
    check(
        lambda ts: times.micros_between(start, ts),
        {dst_gap_time: -3_599_999_999},
        "timestamp_ntz",
    )
    hour_buckets = {
        dst_gap_time: datetime(2025, 3, 9, 2),
        datetime(1969, 12, 31, 23, 59): datetime(1969, 12, 31, 23),
    }
    check(
        lambda ts: times.get_bucket_start(times.get_time_bucket(ts, 3600), 3600),
        hour_buckets,
        "timestamp_ntz",
    )
