"""Skew-resistant joins for data with hot keys. None of these optimisations changes the join result."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    xxhash64,
)

from fundtally.session import (
    is_shuffle_free_file_scan,
    is_broadcastable,
    get_shuffle_partitions,
)
from fundtally.sources.scratch import materialize, materialize_with_metrics

# Size estimates are based on compressed files, so apply a safety factor before broadcasting a table.
_BROADCAST_MARGIN = 4

_SKEW_SAMPLE_FRACTION = 0.01
_ROWS_PER_SALT = 20_000
_ROWS_PER_BLOCK = 64

# Maximum number of 64-bit words in the Bloom filter used by `sieve`, regardless of the number of keys.
_SIEVE_WORDS = 2**19


def _key_hash(keys: Sequence[str]) -> Column:
    return expr(f"xxhash64({', '.join(keys)}) AS key_hash")


def lookup_join(
    rows: DataFrame, lookup_table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join `rows` to `lookup_table` so that adaptive query execution (AQE) can split hot keys of `rows`.

    Spark splits a skewed join partition only when both sides come directly from a shuffle. A table
    that was just grouped by the join keys is not shuffled again, so all rows of a hot key would end
    up in one task. Adding the key hash to the join keys forces a shuffle of that smaller side. No
    join hint is used: Spark broadcasts a side if it is small enough and uses a sort-merge join otherwise.
    """
    left = rows.select("*", _key_hash(keys))
    right = lookup_table.select("*", _key_hash(keys))
    return left.join(right, ["key_hash", *keys], how).drop("key_hash")


def salted_lookup_join(
    rows: DataFrame,
    lookup_table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join like `lookup_join`, salting hot keys in unaggregated `rows` that may contain many duplicates.

    Duplicates compress very well, so Spark, which plans by byte size, would broadcast them or leave
    them in one task. A small `lookup_table` is therefore broadcast explicitly. Otherwise hot keys are
    detected first: their rows are spread over several salts, and the matching lookup rows are replicated
    per salt. If `rows` is expensive to compute twice, pass a cheaper DataFrame with the same keys as `probe`.
    """
    if is_broadcastable(lookup_table, _BROADCAST_MARGIN):
        return rows.join(broadcast(lookup_table), list(keys), how)
    probe = rows if probe is None else probe
    if rows.isStreaming or is_broadcastable(probe):
        return lookup_join(rows, lookup_table, keys, how)
    hot_keys, metrics = materialize_with_metrics(
        _hot_keys(probe, keys), "hot-keys", number="count(*)"
    )
    if not metrics.number:
        return rows.join(lookup_table, list(keys), how)

    def with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        with_salt_counts = (
            df.select("*", _key_hash(keys))
            .join(broadcast(hot_keys), "key_hash", "left")
            .fillna({"salts": 1})
        )
        return with_salt_counts.withColumn("salt", expr(salt_sql)).drop(
            "key_hash", "salts"
        )

    left = with_salt(
        _with_partition_row_index(rows), "int(place_in_task % salts)"
    ).drop("place_in_task")
    return left.join(
        with_salt(lookup_table, "explode(sequence(0, salts - 1))"), [*keys, "salt"], how
    ).drop("salt")


def _with_partition_row_index(rows: DataFrame) -> DataFrame:
    """Add `place_in_task`, which distinguishes duplicates and, unlike a random number, is stable across task retries.

    File scans have a deterministic row order. Rows from a shuffle or a database do not, so they are sorted first.
    """
    if not is_shuffle_free_file_scan(rows):
        rows = rows.sortWithinPartitions(xxhash64(*rows.columns))
    return rows.withColumn("place_in_task", monotonically_increasing_id())


def _hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `key_hash` and number of `salts` for the most frequent keys, estimated from a sample.

    The result has at most one row per shuffle partition, so it is safe to broadcast. Any key beyond
    that limit has fewer rows than an average partition.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    num_salts = ceil(count("*") / (_SKEW_SAMPLE_FRACTION * _ROWS_PER_SALT))
    return (
        rows.sample(_SKEW_SAMPLE_FRACTION, seed=0)
        .groupBy(_key_hash(keys))
        .agg(num_salts.alias("salts"))
        .filter("salts > 1")
        .orderBy(desc("salts"))
        .limit(num_partitions)
        .selectExpr("key_hash", f"int(least(salts, {num_partitions})) AS salts")
    )


def sieve(
    rows: DataFrame, lookup_table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into possible matches in `lookup_table` and definite non-matches.

    Uses a single-hash Bloom filter: each lookup key sets one bit in a broadcast bitmap of bounded size.
    The false positive rate is about 3% for a million keys, so possible matches still need an exact join.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = expr(f"pmod(shiftright({key_hash}, 6), {_SIEVE_WORDS}) AS sieve_word")
    bit_mask = f"if({' OR '.join(f'{key} IS NULL' for key in keys)}, 0, shiftleft(1L, int({key_hash} & 63)))"
    bitmap = materialize(
        lookup_table.groupBy(word_index).agg(expr(f"bit_or({bit_mask}) AS sieve_bits")),
        "sieve",
    )
    joined = rows.select("*", word_index).join(broadcast(bitmap), "sieve_word", "left")
    may_match = expr(f"coalesce(sieve_bits, 0) & {bit_mask} <> 0")
    return joined.filter(may_match).drop(*bitmap.columns), joined.filter(
        ~may_match
    ).drop(*bitmap.columns)


def join_in_blocks(
    left: DataFrame, right: DataFrame, keys: Sequence[str], member: str
) -> DataFrame:
    """Run a many-to-many equi-join that spreads the output of a hot key across many tasks.

    A hot key produces far more output rows than input rows, which AQE cannot detect. Its rows in
    `right` are hashed into blocks by the `member` column, and each row of `left` is replicated per block.
    """
    block_counts = right.groupBy(*keys).agg(
        ceil(count("*") / _ROWS_PER_BLOCK).alias("blocks")
    )
    replicated_left = lookup_join(left, block_counts, keys).selectExpr(
        *left.columns, "explode(sequence(0, blocks - 1)) AS block"
    )
    blocked_right = lookup_join(right, block_counts, keys).selectExpr(
        *right.columns, f"pmod(xxhash64({member}), blocks) AS block"
    )
    join_keys = [*keys, "block"]
    repartitioned_left = replicated_left.repartition(
        get_shuffle_partitions(left.sparkSession), *join_keys
    )
    return repartitioned_left.join(blocked_right.hint("merge"), join_keys).drop("block")
