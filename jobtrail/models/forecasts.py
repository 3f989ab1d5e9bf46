"""Forecasting models that hold out the latest week for evaluation and train on all earlier data."""

from collections.abc import Callable

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    make_dt_interval,
    octet_length,
    struct,
)

from jobtrail.functions.settings import get_effective_queue, gibibytes, setting
from jobtrail.operators.configs import join_config_values
from jobtrail.operators.joins import lookup_join
from jobtrail.operators.startup import compute_observed_waits
from jobtrail.operators.statements import with_runtime
from jobtrail.sources.scratch import materialize

SCORED_DAYS = 7

_N_HASHED_FEATURES = 1 << 13
_MIN_RISK = 1e-6
# Each iteration is a full pass over the training data, and holdout loss converges well before this limit.
_MAX_ITERATIONS = 25
# Pseudo-count, in statements, used to shrink each script's mean towards the global mean.
_SCRIPT_PRIOR_WEIGHT = 1.0

Scorer = Callable[[DataFrame], DataFrame]


def split_by_time(
    examples: DataFrame, timestamp_col: str, holdout_days: int
) -> tuple[DataFrame, DataFrame]:
    """Split into training and holdout sets, holding out rows less than ``holdout_days`` older than the latest."""
    examples = materialize(examples)
    (max_timestamp,) = examples.agg(F.max(timestamp_col).cast("string")).first()
    age = lit(max_timestamp).cast("timestamp_ntz") - col(timestamp_col)
    is_holdout = age < make_dt_interval(lit(holdout_days))
    return examples.filter(~is_holdout), examples.filter(is_holdout)


def _build_resource_features() -> dict[str, Column]:
    """Build log-scaled features for the resources that a configuration requests."""
    return {
        "log_instances": log(greatest(setting("executor_instances"), lit(1))),
        "log_cores": log(greatest(setting("executor_cores"), lit(1))),
        "log_gib": log1p(
            least(coalesce(gibibytes(setting("executor_memory")), lit(0)), lit(1 << 20))
        ),
    }


def _build_startup_features() -> dict[str, Column]:
    categorical_settings = (
        "executor_memory",
        "driver_memory",
        "master",
        "dynamic_allocation",
    )
    return {
        **{name: setting(name) for name in categorical_settings},
        "queue": get_effective_queue(),
        "memory_is_unreadable": gibibytes(setting("executor_memory")).isNull(),
        **_build_resource_features(),
    }


def fit_startup_risk(training: DataFrame, feature_cols: list[str]) -> Scorer:
    """Fit a logistic regression for ``failed``, using feature hashing so unseen values need no special handling.

    Sessions with identical features and outcome are first aggregated into one weighted example. If the training
    data does not contain both classes, every session gets the smoothed failure rate instead.
    """
    n_sessions, n_failed = training.agg(count("*"), count_if("failed")).first()
    if n_failed in (0, n_sessions):
        return lambda df: df.withColumn("risk", lit((n_failed + 1) / (n_sessions + 2)))
    weighted_examples = training.groupBy(
        *feature_cols, col("failed").cast("double").alias("label")
    ).count()
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=_N_HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=1 / n_sessions,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    )
    model = Pipeline(stages=[hasher, regression]).fit(weighted_examples)
    risk = least(
        greatest(vector_to_array(col("probability"))[1], lit(_MIN_RISK)),
        lit(1 - _MIN_RISK),
    )
    return lambda df: model.transform(df).select(*df.columns, risk.alias("risk"))


def _build_startup_examples(
    sessions: DataFrame,
    configs: DataFrame,
    session_polls: DataFrame,
    **features: Column
) -> DataFrame:
    """Return sessions with an observed startup outcome, along with their config features and ``failed`` label."""
    outcomes = (
        compute_observed_waits(session_polls)
        .select("session_id", (~col("ready")).alias("failed"))
        .dropna()
    )
    labelled = (
        sessions.select("session_id", "config_id", "created_at")
        .dropna()
        .join(outcomes, "session_id")
    )
    return join_config_values(labelled, configs, "inner", **features)


def predict_startup_risks(
    sessions: DataFrame,
    configs: DataFrame,
    session_polls: DataFrame,
    holdout_days: int = SCORED_DAYS,
) -> DataFrame:
    """Return each holdout session's actual startup outcome (``failed``) and the ``risk`` predicted from its settings."""
    features = _build_startup_features()
    training, holdout = split_by_time(
        _build_startup_examples(sessions, configs, session_polls, **features),
        "created_at",
        holdout_days,
    )
    return fit_startup_risk(training, list(features))(holdout).select(
        "session_id", "failed", "risk"
    )


def predict_config_risks(
    sessions: DataFrame, configs: DataFrame, session_polls: DataFrame
) -> DataFrame:
    """Train on the full history and predict the startup failure ``risk`` of every config, including unused ones."""
    features = _build_startup_features()
    scorer = fit_startup_risk(
        materialize(
            _build_startup_examples(sessions, configs, session_polls, **features)
        ),
        list(features),
    )
    config_features = configs.select(
        "config_id", "workspace", *[expr.alias(name) for name, expr in features.items()]
    )
    return scorer(config_features).select("config_id", "workspace", "risk")


def fit_log_runtime(training: DataFrame, feature_cols: list[str]) -> Scorer:
    """Model ``log_runtime`` as a smoothed per-script mean plus a ridge regression on the numeric ``feature_cols``.

    Script means are stored in a lookup table rather than as model coefficients, so script cardinality is not limited.
    """
    n_examples, global_mean = training.agg(count("*"), avg("log_runtime")).first()
    if not n_examples:
        return lambda df: df.withColumn("predicted_log", log(lit(1e6)))
    smoothed_mean = (F.sum("log_runtime") + _SCRIPT_PRIOR_WEIGHT * global_mean) / (
        count("*") + _SCRIPT_PRIOR_WEIGHT
    )
    script_means = materialize(
        training.groupBy("script").agg(smoothed_mean.alias("usual"))
    )

    def with_script_mean(df: DataFrame) -> DataFrame:
        return lookup_join(df, script_means, "script").fillna(global_mean, ["usual"])

    regression = LinearRegression(
        solver="normal", regParam=10 * len(feature_cols) / n_examples
    )
    residuals = with_script_mean(training).withColumn(
        "label", col("log_runtime") - col("usual")
    )
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            regression,
        ]
    ).fit(residuals)
    predicted = (col("usual") + col("prediction")).alias("predicted_log")
    return lambda df: model.transform(with_script_mean(df)).select(
        *df.columns, predicted
    )


def forecast_runtimes(
    statements: DataFrame,
    statement_polls: DataFrame,
    runs: DataFrame,
    configs: DataFrame,
    holdout_days: int = SCORED_DAYS,
) -> DataFrame:
    """Return each holdout statement's actual ``runtime_us`` and its ``predicted_us`` from submission-time features."""
    features = {
        **_build_resource_features(),
        "log_code_length": log1p(coalesce("code_length", lit(0))),
    }
    resources = {
        name: col(name)
        for name in ("executor_instances", "executor_cores", "executor_memory")
    }
    runtimes = with_runtime(
        statements.withColumn("code_length", octet_length("code")), statement_polls
    )
    with_configs = join_config_values(
        runtimes.join(runs.select("run_id", "config_id"), "run_id", "left"),
        configs,
        **resources,
    )
    examples = with_configs.filter(col("runtime_us") > 0).select(
        "run_id",
        "submitted_at",
        "runtime_us",
        log("runtime_us").alias("log_runtime"),
        # Wrap in a struct to make the join key null-safe, so unnamed scripts form one group with its own mean.
        struct("script_name").alias("script"),
        *[expr.alias(name) for name, expr in features.items()],
    )
    training, holdout = split_by_time(examples, "submitted_at", holdout_days)
    predictions = fit_log_runtime(training, list(features))(holdout)
    return predictions.select(
        "run_id", "runtime_us", exp("predicted_log").alias("predicted_us")
    )
