"""Join strategies for skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# Row limit for explicitly broadcasting a table of a few integer columns (tens of megabytes in memory).
BROADCAST_ROWS = 500_000
# Maximum number of tasks across which `salted_lookup_join` distributes a single key.
N_SALT_BUCKETS = 1024
# For `tiled_join`: the target rows per tile from each side, and the target output rows per task.
TILE_SIDE = 500
PAIRS_PER_TASK = 2_000_000


def can_broadcast(df: DataFrame) -> bool:
    """Return whether a table of a few integer columns is small enough to broadcast. Triggers a count."""
    return df.count() <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a table of a few integer columns if it passes `can_broadcast`."""
    return broadcast(df) if can_broadcast(df) else df


def lookup_join(
    df: DataFrame, table: DataFrame, key: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on a key that may be skewed in ``df``. Null keys never match.

    Adaptive query execution (AQE) broadcasts ``table`` if it is small and otherwise splits skewed partitions.
    Splitting requires both sides to come directly from a shuffle, but a ``table`` just aggregated by the join key
    is not reshuffled. Null-safe equality makes the join require a different partitioning, forcing that shuffle.
    """
    key_cols = [key] if isinstance(key, str) else list(key)
    aliases = {name: f"_lookup_{name}" for name in key_cols}
    lookup_df = table.dropna(subset=key_cols).withColumnsRenamed(aliases)
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return df.join(lookup_df, join_conditions, how).drop(*aliases.values())


def size_aware_lookup_join(
    df: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Like `lookup_join`, for a table of a few integer columns. Broadcast it if small to avoid shuffling ``df``."""
    if not can_broadcast(table):
        return lookup_join(df, table, key, how)
    # The broadcast table uses far less memory with a plain integer join key than with a null-safe one.
    alias = f"_lookup_{key}"
    return df.join(
        broadcast(table.withColumnRenamed(key, alias)), col(key) == col(alias), how
    ).drop(alias)


def salted_lookup_join(
    df: DataFrame, table: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Perform a salted left join to a ``table`` whose rows are much wider than those of ``df``.

    AQE sizes partitions by their input, so it cannot detect a hot key's oversized output. Rows are salted with
    a hash of ``spread_by``, and each ``table`` row is replicated to the salt buckets used by its key.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(N_SALT_BUCKETS)))
    replicated = salted.select(key, "_salt").distinct().join(table, key)
    return salted.join(replicated, [key, "_salt"], "left").select(
        *df.columns, *table.drop(key).columns
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, n_pairs: float
) -> DataFrame:
    """Inner join on a key that may be skewed on both sides. ``n_pairs`` is the estimated output row count.

    Each key's cross product is split into tiles of bounded size: rows are hashed into bands and replicated across
    the other side's bands. The tiles are then repartitioned, with the partition count based on ``n_pairs``.
    Falls back to a plain join if the output fits in one task.
    """
    if n_pairs <= PAIRS_PER_TASK:
        return left.join(right, key)

    def count_bands(df: DataFrame, band: str) -> DataFrame:
        return df.groupBy(key).agg(ceil(count("*") / TILE_SIDE).alias(f"{band}s"))

    band_counts = count_bands(left, "_left_band").join(
        count_bands(right, "_right_band"), key
    )
    tile_key = [key, "_left_band", "_right_band"]

    def partition_by_tile(df: DataFrame, own_band: str, other_band: str) -> DataFrame:
        return (
            lookup_join(df, band_counts, key, "inner")
            .select(
                *df.columns,
                pmod(xxhash64(*df.columns), f"{own_band}s").alias(own_band),
                explode(sequence(lit(0), col(f"{other_band}s") - 1)).alias(other_band),
            )
            .repartition(math.ceil(n_pairs / PAIRS_PER_TASK), *tile_key)
        )

    joined = partition_by_tile(left, "_left_band", "_right_band").join(
        partition_by_tile(right, "_right_band", "_left_band"), tile_key
    )
    return joined.drop("_left_band", "_right_band")


def union_by_name(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union all inputs by column name, filling missing columns with null."""
    for other in others:
        first = first.unionByName(other, allowMissingColumns=True)
    return first
