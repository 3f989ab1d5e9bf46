"""Test forecasts against synthetic ground truth, and against their baselines on the held-out week."""

import json
import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from statistics import fmean

import pytest
from pyspark.sql.functions import col, expr, when

from jobtrail.models import forecasts
from jobtrail.plans.learning import jobs as learning
from jobtrail.sources.catalog import from_rows
from jobtrail.sources.records import RecordReader
from tests.awkward import write_tables
from tests.compare import run_sql, to_sorted_tuples

STARTUPS_SQL = """
    SELECT session_id, failed, executor_memory, created_at > max(created_at) OVER () - INTERVAL 7 DAYS
    FROM sessions JOIN job_configs USING (config_id) JOIN (
        SELECT session_id, arg_min(lower(state), seq) <> 'idle' AS failed FROM session_polls
        WHERE phase = 'wait' AND lower(state) IN ('idle', 'dead', 'error', 'killed', 'shutting_down') GROUP BY 1
    ) USING (session_id)
    WHERE created_at IS NOT NULL"""

RUNTIMES_SQL = """
    SELECT run_id, epoch_us(ts) - epoch_us(submitted_at), script_name,
           submitted_at > max(submitted_at) OVER () - INTERVAL 7 DAYS
    FROM statements JOIN (
        SELECT session_id, statement_id, arg_min(ts, seq) AS ts FROM statement_polls
        WHERE ((CASE WHEN json_valid(payload) THEN payload END) ->> 'state') = 'available' GROUP BY ALL
    ) USING (session_id, statement_id)
    WHERE ts > submitted_at"""


def split(folder: str, query: str) -> tuple[dict, list[tuple]]:
    """Return training labels keyed by baseline group, and held-out examples as (id, label, group) tuples."""
    training, held_out = defaultdict(list), []
    for key, label, group, is_held_out in to_sorted_tuples(run_sql(folder, query)):
        if is_held_out:
            held_out.append((key, label, group))
        else:
            training[group].append(label)
    return training, held_out


def log_loss(labels_and_risks) -> float:
    return fmean(
        -math.log(risk if failed else 1 - risk) for failed, risk in labels_and_risks
    )


def test_startup_risk_outperforms_failure_rate_per_memory_size(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    training, held_out = split(folder, STARTUPS_SQL)
    baseline = [
        (failed, (sum(training[memory]) + 1) / (len(training[memory]) + 2))
        for _, failed, memory in held_out
    ]
    risks = to_sorted_tuples(learning.startup_failure_model(spark, folder))
    assert log_loss(row[1:] for row in risks) < log_loss(baseline)


def test_runtime_forecast_outperforms_mean_per_script(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    training, held_out = split(folder, RUNTIMES_SQL)
    global_log_mean = fmean(
        math.log(runtime) for runtimes in training.values() for runtime in runtimes
    )
    log_mean_by_script = {
        script: fmean(map(math.log, runtimes)) for script, runtimes in training.items()
    }
    baseline_mse = fmean(
        (math.log(runtime) - log_mean_by_script.get(script, global_log_mean)) ** 2
        for _, runtime, script in held_out
    )
    predictions = to_sorted_tuples(learning.statement_runtime_model(spark, folder))
    assert (
        fmean(
            math.log(runtime / predicted) ** 2 for _, runtime, predicted in predictions
        )
        < baseline_mse
    )


@pytest.mark.parametrize("records", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("job", "statement", "limit"),
    [
        (learning.startup_failure_model, STARTUPS_SQL, 1),
        (learning.statement_runtime_model, RUNTIMES_SQL, math.inf),
    ],
    ids=["startup", "runtime"],
)
def test_forecast_covers_exactly_the_latest_week(
    spark, request, records, job, statement, limit
):
    folder = request.getfixturevalue(records)
    forecast = to_sorted_tuples(job(spark, folder))
    assert [row[:2] for row in forecast] == [
        row[:2] for row in split(folder, statement)[1]
    ]
    assert all(0 < value < limit for _, _, value in forecast)


def test_held_out_week_does_not_leak_into_risk_model(spark, sample_dir):
    records = RecordReader(spark, sample_dir)
    original = to_sorted_tuples(
        forecasts.predict_startup_risks(
            records.sessions, records.job_configs, records.session_polls
        )
    )
    state = when(
        col("session_id").isin([row[0] for row in original]), "dead"
    ).otherwise(col("state"))
    polls = records.session_polls.withColumn("state", state)
    all_failed_df = forecasts.predict_startup_risks(
        records.sessions, records.job_configs, polls
    )
    assert to_sorted_tuples(all_failed_df) == [
        (session_id, True, pytest.approx(risk, abs=1e-6))
        for session_id, _, risk in original
    ]


def test_held_out_week_does_not_leak_into_runtime_model(spark, sample_dir):
    records = RecordReader(spark, sample_dir)

    def run_forecast(polls):
        return to_sorted_tuples(
            forecasts.forecast_runtimes(
                records.statements, polls, records.client_runs, records.job_configs
            )
        )

    original = run_forecast(records.statement_polls)
    held_out_df = records.statements.filter(
        col("run_id").isin([row[0] for row in original])
    )
    delayed_polls = records.statement_polls.join(
        held_out_df, ["session_id", "statement_id"], "left"
    ).withColumn("ts", expr("if(run_id IS NULL, ts, ts + INTERVAL 1000 SECONDS)"))
    assert run_forecast(delayed_polls.select(records.statement_polls.columns)) == [
        (run_id, runtime_us + 10**9, pytest.approx(predicted_us))
        for run_id, runtime_us, predicted_us in original
    ]


def test_runtime_regression_fits_on_one_or_two_rows(spark):
    columns = ["script", "size", "other", "log_runtime"]
    df = from_rows(spark, [("a", 1.0, 0.0, 1.0), ("a", 2.0, 0.0, 3.0)], columns)
    predicted = dict(
        forecasts.fit_log_runtime(df, ["size", "other"])(df)
        .select("size", "predicted_log")
        .collect()
    )
    assert 1 < predicted[1] < 2 < predicted[2] < 3
    single_row_df = df.filter("size = 1")
    assert forecasts.fit_log_runtime(single_row_df, ["size", "other"])(df).first()[
        "predicted_log"
    ] == pytest.approx(1.0)


def test_models_handle_zero_variance_training_data(spark):
    df = from_rows(
        spark, [(1.0, False, "a", 2.0)] * 8, ["size", "failed", "script", "log_runtime"]
    )
    assert forecasts.fit_startup_risk(df, ["size"])(df).first()["risk"] == 0.1
    assert forecasts.fit_log_runtime(df, ["size"])(df).first()[
        "predicted_log"
    ] == pytest.approx(2.0)


def day_to_datetime(day_offset: int) -> datetime:
    return datetime(2025, 3, 3) + timedelta(days=day_offset)


TRUE_FAILURE_PROBABILITIES = {None: 0.1, "64g": 0.5, "lots": 0.9}
UNUSED_CONFIG, UNHEARD_OF_CONFIG = 10, 11


@pytest.fixture(scope="module")
def planted_startups(spark, tmp_path_factory) -> str:
    """Write four weeks of sessions with an exact failure rate per memory size. Every poll is duplicated."""
    configs = [
        {"config_id": n, "executor_memory": memory}
        for n, memory in enumerate(TRUE_FAILURE_PROBABILITIES)
    ]
    configs.append({"config_id": UNUSED_CONFIG, "executor_memory": "lots"})
    configs.append(
        {
            "config_id": UNHEARD_OF_CONFIG,
            "executor_memory": "9" * 400 + "t",
            "executor_instances": -1,
        }
    )
    sessions, polls = [], []
    for config_id, risk in enumerate(TRUE_FAILURE_PROBABILITIES.values()):
        for i in range(280):
            session = {
                "session_id": len(sessions),
                "config_id": config_id,
                "created_at": day_to_datetime(i // 10),
            }
            sessions.append(session)
            polls.append(
                {
                    **session,
                    "seq": 0,
                    "phase": "wait",
                    "state": "DEAD" if i % 10 < risk * 10 else "idle",
                }
            )
    folder = tmp_path_factory.mktemp("startups")
    return write_tables(
        folder, job_configs=configs, sessions=sessions, session_polls=polls * 2
    )


def test_recovers_true_risks_for_held_out_week(spark, planted_startups):
    risks = [
        risk
        for _, _, risk in to_sorted_tuples(
            learning.startup_failure_model(spark, planted_startups)
        )
    ]
    assert risks == pytest.approx(
        [risk for risk in TRUE_FAILURE_PROBABILITIES.values() for _ in range(70)],
        abs=0.02,
    )


def test_unused_config_gets_risk_of_similar_config(spark, planted_startups):
    risks = {
        config_id: risk
        for config_id, _, risk in to_sorted_tuples(
            learning.config_startup_risks(spark, planted_startups)
        )
    }
    assert 0 < risks.pop(UNHEARD_OF_CONFIG) < 1
    assert risks == pytest.approx(
        {
            **dict(enumerate(TRUE_FAILURE_PROBABILITIES.values())),
            UNUSED_CONFIG: TRUE_FAILURE_PROBABILITIES["lots"],
        },
        abs=0.02,
    )


@pytest.mark.parametrize("records", ["awkward_dir", "empty_dir"])
def test_predicts_risk_for_every_config(spark, request, records):
    folder = request.getfixturevalue(records)
    risks = learning.config_startup_risks(spark, folder).filter("risk > 0 AND risk < 1")
    assert to_sorted_tuples(risks.select("config_id")) == to_sorted_tuples(
        run_sql(folder, "SELECT config_id FROM job_configs")
    )


def test_recovers_true_runtimes_for_held_out_week(spark, tmp_path):
    """True runtime is a script's total work divided by its executor count. Runs without a config use two executors."""
    rng = random.Random(6)
    work_s = {"small.py": 8, "large.py": 800, None: 80}
    executor_counts = {1: 1, 2: 8, None: 2}
    runs = []
    statements = []
    polls = []
    true_runtimes_us = {}
    for run_id in range(1400):
        script, config_id = rng.choice(list(work_s)), rng.choice(list(executor_counts))
        true_runtimes_us[run_id] = work_s[script] / executor_counts[config_id] * 1e6
        key = {"session_id": 1, "statement_id": run_id}
        submitted_at = day_to_datetime(run_id % 28)
        completed_at = submitted_at + timedelta(
            microseconds=true_runtimes_us[run_id] * rng.lognormvariate(0, 0.3)
        )
        runs.append({"run_id": run_id, "config_id": config_id})
        statements.append(
            {
                **key,
                "run_id": run_id,
                "script_name": script,
                "submitted_at": submitted_at,
            }
        )
        polls.append(
            {
                **key,
                "seq": 0,
                "ts": completed_at,
                "payload": json.dumps({"state": "available"}),
            }
        )
    configs = [
        {"config_id": config_id, "executor_instances": n}
        for config_id, n in executor_counts.items()
        if config_id
    ]
    folder = write_tables(
        tmp_path,
        client_runs=runs,
        job_configs=configs,
        statements=statements,
        statement_polls=polls,
    )
    forecast = {
        run_id: predicted
        for run_id, _, predicted in to_sorted_tuples(
            learning.statement_runtime_model(spark, folder)
        )
    }
    assert forecast == pytest.approx(
        {
            run_id: runtime_us
            for run_id, runtime_us in true_runtimes_us.items()
            if run_id % 28 > 20
        },
        rel=0.15,
    )
