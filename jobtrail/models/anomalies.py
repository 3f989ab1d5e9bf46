"""Score session logs by how far they deviate from the logs of healthy sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    min_by,
    row_number,
)

from jobtrail.functions import states
from jobtrail.operators.joins import lookup_join
from jobtrail.operators.ordered import sort_with_row_numbers
from jobtrail.sources.scratch import materialize

# Weights for a session's top three template surprise scores, highest first.
_SURPRISE_WEIGHTS = (1.0, 0.25, 0.0625)


def compute_anomaly_scores(
    sessions: DataFrame, template_counts: DataFrame
) -> DataFrame:
    """Rank every session in either input by anomaly score, using the output of `count_session_templates`.

    A template's surprise score is its rarity among healthy sessions times its rarity among all sessions, where
    rarity is the negative log of the fraction of sessions that log it. Unseen messages therefore outrank those of
    common failures. Frequencies are leave-one-out, so a session cannot bias its own baseline. ``score`` is a
    weighted sum of the top three surprise scores, so routine messages do not dilute it and log length has little
    effect. ``rarest_template`` is the top contributor. Sessions without logs score 0.
    """
    is_healthy = states.is_healthy(col("state"))
    line_counts = template_counts.groupBy("session_id").agg(
        F.sum("n_lines").alias("n_lines")
    )
    session_states = sessions.select("session_id", "state")
    all_sessions = materialize(
        session_states.join(line_counts, "session_id", "full").fillna(0, ["n_lines"])
    )
    n_healthy, n_logged = (
        all_sessions.filter(col("n_lines") > 0)
        .agg(count_if(is_healthy), count("*"))
        .first()
    )
    healthy_flag = col("own_vote")
    session_flags = all_sessions.select(
        "session_id", is_healthy.cast("int").alias("own_vote")
    )
    occurrences = lookup_join(
        template_counts.select("session_id", "template"), session_flags, "session_id"
    )
    frequencies = occurrences.groupBy("template").agg(
        F.sum(healthy_flag).alias("n_votes"), count("*").alias("n_seen")
    )
    healthy_rarity = log(
        (n_healthy - healthy_flag + 1) / (col("n_votes") - healthy_flag + 0.5)
    )
    overall_rarity = log(n_logged / (col("n_seen") - 0.5))
    rank_window = Window.partitionBy("session_id").orderBy(
        desc("surprise"), desc("template")
    )
    scores = (
        lookup_join(occurrences, frequencies, "template")
        .withColumn("surprise", healthy_rarity * overall_rarity)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= len(_SURPRISE_WEIGHTS))
        .groupBy("session_id")
        .agg(
            F.round(
                F.sum(col("surprise") * lit(list(_SURPRISE_WEIGHTS))[col("place") - 1]),
                9,
            ).alias("score"),
            min_by("template", "place").alias("rarest_template"),
        )
    )
    scored = all_sessions.join(scores, "session_id", "left").fillna(0.0, ["score"])
    return sort_with_row_numbers(
        scored, [desc("score"), "session_id"], "rank_no", start=1
    )
