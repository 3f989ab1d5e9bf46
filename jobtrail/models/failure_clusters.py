"""Cluster failed sessions by their log messages.

Most log lines are routine regardless of the session's outcome, so each log is first reduced to its *symptoms*:
the templates associated with failure. That set is the session's *signature* (the ``picture`` column). Only the
few distinct signatures are clustered: each either joins a more frequent signature that shares most of its
symptoms or starts a new cluster (the ``kind`` column).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    max_by,
    row_number,
    sqrt,
    struct,
    when,
    xxhash64,
)

from jobtrail.functions import states
from jobtrail.operators.graphs import find_forest_roots
from jobtrail.operators.joins import lookup_join
from jobtrail.sources.scratch import materialize

NO_LOG = "(no log)"
NO_EVIDENCE = "(nothing unusual)"

# Minimum ratio of observed to expected failed sessions logging a template for it to count as a symptom.
_MIN_SYMPTOM_LIFT = 2.0
# Minimum fraction of a signature's weight that a more frequent signature must share for the two to be merged.
_MIN_CLUSTER_OVERLAP = 0.6
_UNCLEAR = "unclear"


def find_failure_symptoms(sessions: DataFrame, template_counts: DataFrame) -> DataFrame:
    """Return the failure-associated templates of each failed session.

    A template qualifies if failed sessions log it at least twice as often as the healthy baseline predicts and
    the excess is statistically significant, which excludes templates seen in only one session.
    """
    state = col("state")
    outcomes = sessions.select(
        "session_id",
        states.has_failed(state).alias("failed"),
        states.is_healthy(state).alias("healthy"),
    )
    labelled = lookup_join(template_counts, outcomes, "session_id", "inner")
    count_exprs = count_if("failed"), count_if("healthy")
    n_failed, n_healthy = (
        labelled.select(outcomes.columns).distinct().agg(*count_exprs).first()
    )
    observed = count_exprs[0]
    expected = count_exprs[1] / max(n_healthy, 1) * n_failed
    is_symptom = (observed >= _MIN_SYMPTOM_LIFT * expected) & (
        observed > expected + 2 * sqrt(expected) + 1
    )
    symptoms = (
        labelled.groupBy("template")
        .agg(is_symptom.alias("is_telling"))
        .filter("is_telling")
    )
    return lookup_join(
        labelled.filter("failed"), symptoms, "template", "left_semi"
    ).select("session_id", "template")


def _link_parent_signatures(signature_symptoms: DataFrame) -> DataFrame:
    """Link each signature (``node``) to a more frequent one (``parent``) that covers most of its symptom weight.

    Only the most frequent signature for each symptom is a candidate parent, which avoids an all-pairs comparison.
    """
    top_signatures = signature_symptoms.groupBy("symptom").agg(
        max_by("picture", "standing").alias("parent")
    )
    candidates = (
        lookup_join(signature_symptoms, top_signatures, "symptom")
        .filter(col("parent") != col("picture"))
        .groupBy("picture", "parent")
        .agg(F.round(F.sum("weight"), 9).alias("support"))
        .groupBy("picture")
        .agg(max_by("parent", struct("support", "parent")).alias("parent"))
    )
    parent_symptoms = signature_symptoms.select(
        col("picture").alias("parent"), "symptom", col("weight").alias("shared")
    )
    return (
        lookup_join(
            lookup_join(signature_symptoms, candidates, "picture", "inner"),
            parent_symptoms,
            ["parent", "symptom"],
        )
        .groupBy(col("picture").alias("node"), "parent")
        .agg(
            (F.sum("shared") >= _MIN_CLUSTER_OVERLAP * F.sum("weight")).alias(
                "is_explained"
            )
        )
        .filter("is_explained")
    )


def _cluster_signatures(signature_symptoms: DataFrame) -> DataFrame:
    """Assign each signature (``picture``) to a cluster (``kind``). Each signature without a parent roots one cluster.

    An incomplete log yields a partial signature. If all of its symptoms occur in multiple clusters, as with a bare
    stack trace, it is ambiguous. All ambiguous signatures are grouped together.
    """
    with_roots = lookup_join(
        signature_symptoms,
        find_forest_roots(
            materialize(_link_parent_signatures(signature_symptoms))
        ).withColumnRenamed("node", "picture"),
        "picture",
    )
    is_root = col("root").isNull()
    cluster_counts = with_roots.groupBy("symptom").agg(
        count_if(is_root).alias("n_kinds")
    )
    is_ambiguous = ~is_root & (F.min("n_kinds") > 1)
    cluster_key = when(is_ambiguous, _UNCLEAR).otherwise(
        coalesce("root", "picture").cast("string")
    )
    return (
        lookup_join(with_roots, cluster_counts, "symptom")
        .groupBy("picture", "root")
        .agg(cluster_key.alias("kind"))
        .drop("root")
    )


def _weight_signature_symptoms(
    session_symptoms: DataFrame, signatures: DataFrame
) -> DataFrame:
    """Return the symptoms of each distinct signature, with higher weights for those seen in fewer failed sessions."""
    counts = (
        lookup_join(session_symptoms, signatures, "session_id")
        .groupBy("picture", "n_symptoms", xxhash64("template").alias("symptom"))
        .agg(count("*").alias("n_sessions"))
    )
    weights = counts.groupBy("symptom").agg(
        F.pow(F.sum("n_sessions"), -0.5).alias("weight")
    )
    rank_key = struct("n_sessions", "n_symptoms", "picture").alias("standing")
    return materialize(
        lookup_join(counts, weights, "symptom").select(
            "picture", rank_key, "symptom", "weight"
        )
    )


def cluster_failures(sessions: DataFrame, template_counts: DataFrame) -> DataFrame:
    """Assign each failed session to a cluster, using the output of `count_session_templates`.

    Clusters are numbered by descending size. ``label`` is the cluster's most distinctive symptom. ``is_example``
    flags one session per cluster that has the cluster's most frequent signature. Sessions without symptoms and
    sessions without logs each form their own cluster.
    """
    failed = sessions.filter(states.has_failed(col("state"))).select(
        "session_id", "state"
    )
    session_symptoms = materialize(find_failure_symptoms(sessions, template_counts))
    # Identify each signature by a hash of its symptoms to avoid collecting them into a single row.
    signature_hash = bit_xor(xxhash64("template")).alias("picture")
    signatures = session_symptoms.groupBy("session_id").agg(
        signature_hash, count("*").alias("n_symptoms")
    )
    sessions_with_logs = template_counts.select(
        "session_id", lit(NO_EVIDENCE).alias("quiet_kind")
    ).distinct()
    members = materialize(
        failed.join(
            lookup_join(
                signatures,
                _cluster_signatures(
                    _weight_signature_symptoms(session_symptoms, signatures)
                ),
                "picture",
            ),
            "session_id",
            "left",
        )
        .join(sessions_with_logs, "session_id", "left")
        .select(
            "session_id",
            "state",
            "picture",
            coalesce("kind", "quiet_kind", lit(NO_LOG)).alias("kind"),
        )
    )
    return lookup_join(
        members, _summarize_clusters(members, session_symptoms), "kind"
    ).select(
        "session_id",
        "state",
        "cluster_id",
        "cluster_size",
        "label",
        (col("session_id") == col("example_id")).alias("is_example"),
    )


def _summarize_clusters(members: DataFrame, session_symptoms: DataFrame) -> DataFrame:
    """Return one row per cluster with its ID, size, label and example session."""
    labels = (
        lookup_join(
            session_symptoms, members.select("session_id", "kind"), "session_id"
        )
        .groupBy("kind", "template")
        .count()
        .withColumn(
            "exclusivity",
            col("count") / F.sum("count").over(Window.partitionBy("template")),
        )
        .groupBy("kind")
        .agg(
            max_by(
                "template", struct(col("count") * col("exclusivity"), "template")
            ).alias("symptom")
        )
    )
    clusters = (
        members.groupBy("kind", "picture")
        .agg(count("*").alias("n"), F.max("session_id").alias("newest"))
        .groupBy("kind")
        .agg(
            F.sum("n").alias("cluster_size"),
            max_by("newest", struct("n", "newest")).alias("example_id"),
        )
    )
    label = coalesce("symptom", "kind")
    cluster_id = row_number().over(Window.orderBy(desc("cluster_size"), "example_id"))
    return clusters.join(labels, "kind", "left").withColumns(
        {"label": label, "cluster_id": cluster_id}
    )
