"""Test the log models against synthetic ground truth."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, desc, lit

from jobtrail.models import templates
from jobtrail.models.anomalies import compute_anomaly_scores
from jobtrail.models.failure_clusters import NO_EVIDENCE, NO_LOG, cluster_failures
from jobtrail.plans.learning import jobs as learning
from jobtrail.sources.catalog import from_rows
from jobtrail.sources.records import RecordReader
from tests.awkward import to_arrow_table
from tests.compare import run_sql, to_sorted_tuples

NORMAL_LOG_TEMPLATES = [
    "INFO Runner: step {number} done in {number} ms",
    "INFO Runner: user {name} opened table {name} today",
    "INFO Runner: wrote {path}",
    "INFO Runner: all is well",
    "INFO Runner: queue is empty",
    "DEBUG Planner: plan {list}",
]
FAILURE_LOG_TEMPLATES = {
    "heap": [
        "WARN Memory: heap at {number} percent",
        "ERROR Memory: out of heap",
        "Caused by: HeapError: {number}",
    ],
    "access": [
        "WARN Auth: pass for {name} expires",
        "ERROR Auth: {path} is closed",
        "Caused by: DeniedError",
    ],
    "network": [
        "WARN Net: {number} beats missed",
        "ERROR Net: gave up on the peer",
        "Caused by: TimeoutError",
    ],
}
FAILED_SESSIONS = {
    100 + n: kind
    for n, kind in enumerate(["heap"] * 12 + ["access"] * 8 + ["network"] * 6)
}
SILENT_FAILURE = 200
UNLOGGED_FAILURE = 201
ODD_ONE_OUT = 0


def template_of(message: str) -> str:
    return message.format(
        **dict.fromkeys(["number", "name", "path", "list"], templates.WILDCARD)
    )


@pytest.fixture(scope="module")
def planted(spark):
    """Generate synthetic sessions and logs from known messages, with the expected template for each line."""
    rng = random.Random(4)

    def generate_name() -> str:
        return "".join(rng.choices("abcdefgh", k=7))

    def render_log_line(message: str) -> str:
        values = {
            "number": rng.randrange(999),
            "path": f"/data/{generate_name()}",
            "list": " > ".join(["x"] * rng.randint(4, 9000)),
        }
        text = message.replace("{name}", generate_name(), 1).format(
            name=generate_name(), **values
        )
        return text if text.startswith("Caused") else f"2025-03-04 10:22:31 {text}"

    states = {
        **dict.fromkeys(range(40), "idle"),
        **dict.fromkeys([*FAILED_SESSIONS, SILENT_FAILURE], "dead"),
    }
    messages = {
        session_id: NORMAL_LOG_TEMPLATES
        + FAILURE_LOG_TEMPLATES.get(FAILED_SESSIONS.get(session_id), [])
        for session_id in states
    }
    messages[100] = messages[100][:-1]
    messages[1] = NORMAL_LOG_TEMPLATES[:-1] * 200
    messages[ODD_ONE_OUT] = [*NORMAL_LOG_TEMPLATES, "WARN Disk: strange noise"]
    lines = [
        (session_id, *numbered_line)
        for session_id, session_messages in messages.items()
        for numbered_line in enumerate(session_messages)
    ]
    logs = [
        {"session_id": key, "line_no": line_no, "line": render_log_line(message)}
        for key, line_no, message in lines
    ]
    sessions = [
        {"session_id": key, "state": state}
        for key, state in {**states, UNLOGGED_FAILURE: "KILLED"}.items()
    ]
    return (
        spark.createDataFrame(to_arrow_table("sessions", sessions)),
        spark.createDataFrame(to_arrow_table("session_logs", logs + logs[:50])),
        [
            (session_id, line_no, template_of(message))
            for session_id, line_no, message in lines
        ],
    )


@pytest.fixture(scope="module")
def bags(planted):
    return templates.count_session_templates(planted[1])


def test_mined_templates_match_ground_truth(planted):
    _, logs_df, expected = planted
    assert (
        to_sorted_tuples(templates.assign_templates(logs_df).drop("template_id"))
        == expected
    )


def test_failure_clusters_match_ground_truth(planted, bags):
    members = defaultdict(set)
    labels = {}
    example_cluster_ids = []
    for session_id, _, cluster_id, _, label, is_example in to_sorted_tuples(
        cluster_failures(planted[0], bags)
    ):
        members[cluster_id].add(session_id)
        labels[session_id] = label
        example_cluster_ids += [cluster_id] * is_example
    for cluster_id, kind in enumerate(FAILURE_LOG_TEMPLATES, start=1):
        assert members[cluster_id] == {
            session_id
            for session_id, expected_kind in FAILED_SESSIONS.items()
            if expected_kind == kind
        }
        assert labels[min(members[cluster_id])] in map(
            template_of, FAILURE_LOG_TEMPLATES[kind]
        )
    assert (labels[SILENT_FAILURE], labels[UNLOGGED_FAILURE]) == (NO_EVIDENCE, NO_LOG)
    assert sorted(example_cluster_ids) == [1, 2, 3, 4, 5]


def test_anomaly_scores_rank_novel_message_then_known_failures_then_long_log(
    planted, bags
):
    top_anomaly, *others = ranked = compute_anomaly_scores(planted[0], bags).collect()
    assert [row.rank_no for row in ranked] == list(range(1, planted[0].count() + 1))
    assert (top_anomaly.session_id, top_anomaly.rarest_template) == (
        ODD_ONE_OUT,
        "WARN Disk: strange noise",
    )
    assert {
        row.session_id for row in others[: len(FAILED_SESSIONS)]
    } == FAILED_SESSIONS.keys()
    assert (ranked[-1].session_id, ranked[-1].score) == (UNLOGGED_FAILURE, 0)


def test_novel_error_ranks_in_top_percentile_regardless_of_routine_log_volume(
    spark, data_dir
):
    input_dir = str(data_dir / "sf0.1")
    target_session_sql = """SELECT session_id FROM session_logs JOIN sessions USING (session_id) WHERE state = 'idle'
        GROUP BY ALL ORDER BY abs(count(*) - 60), session_id LIMIT 1"""
    ((target_id,),), reader = to_sorted_tuples(
        run_sql(input_dir, target_session_sql)
    ), RecordReader(spark, input_dir)
    error_row = {
        "session_id": target_id,
        "line_no": 10**6,
        "line": "2025-03-04 10:22:31 ERROR Disk: the platter has melted",
    }
    logs_df = reader.session_logs.union(
        spark.createDataFrame(to_arrow_table("session_logs", [error_row]))
    )
    template_counts_df = templates.count_session_templates(logs_df)
    is_target = col("session_id") == target_id
    common_templates_df = (
        template_counts_df.groupBy("template")
        .count()
        .orderBy(desc("count"), "template")
        .limit(15)
    )
    extra_templates_df = common_templates_df.join(
        template_counts_df.filter(is_target), "template", "left_anti"
    )
    padded_counts_df = template_counts_df.union(
        extra_templates_df.select(lit(target_id), "template", lit(100))
    )
    baseline, padded = (
        compute_anomaly_scores(reader.sessions, df).filter(is_target).first()
        for df in (template_counts_df, padded_counts_df)
    )
    assert baseline.rarest_template == "ERROR Disk: the platter has melted"
    assert baseline.rank_no <= reader.sessions.count() / 100
    assert padded.score >= baseline.score


def test_one_example_per_failure_kind_despite_shared_and_missing_templates(spark):
    shared_templates = [
        "routine",
        "ERROR Runner: exiting",
        "at <*>",
        "Caused by: Failure",
    ]
    logs = {n: shared_templates[:1] for n in range(50)}
    for kind in range(1, 41):
        failure_templates = [
            *shared_templates,
            f"WARN kind {kind}",
            f"ERROR kind {kind}",
        ]
        logs |= {1000 * kind + n: failure_templates for n in range(2 + 60 // kind)} | {
            1000 * kind + 999: failure_templates[2:-1]
        }
    sessions_df = from_rows(
        spark,
        [(n, "idle" if n < 1000 else "dead") for n in logs],
        ["session_id", "state"],
    )
    session_templates_df = from_rows(
        spark,
        [(n, template) for n in logs for template in logs[n]],
        ["session_id", "template"],
    )
    clusters = cluster_failures(sessions_df, session_templates_df).collect()
    assert len({(row.session_id // 1000, row.cluster_id) for row in clusters}) == 40
    assert sorted(row.session_id // 1000 for row in clusters if row.is_example) == list(
        range(1, 41)
    )


def test_stored_templates_give_the_same_scores(spark, awkward_dir, tmp_path):
    learning.log_template_mining(spark, awkward_dir, tmp_path)
    scores_df = learning.log_anomaly_scores(
        spark, awkward_dir, templates_dir=str(tmp_path)
    )
    assert to_sorted_tuples(scores_df) == to_sorted_tuples(
        learning.log_anomaly_scores(spark, awkward_dir)
    )


@pytest.mark.parametrize("records", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("job", "subjects"),
    [
        (
            learning.log_template_mining,
            "SELECT DISTINCT session_id, line_no FROM session_logs",
        ),
        (
            learning.failure_log_clusters,
            "SELECT session_id FROM sessions WHERE lower(state) IN ('dead', 'error', 'killed')",
        ),
        (
            learning.log_anomaly_scores,
            "SELECT session_id FROM sessions UNION SELECT session_id FROM session_logs",
        ),
    ],
    ids=["templates", "clusters", "anomalies"],
)
def test_log_models_return_one_row_per_key(spark, request, records, job, subjects):
    input_dir = request.getfixturevalue(records)
    expected = run_sql(input_dir, subjects)
    assert to_sorted_tuples(
        job(spark, input_dir).select(expected.column_names)
    ) == to_sorted_tuples(expected)
