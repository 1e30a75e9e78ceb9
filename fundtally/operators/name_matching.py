"""Fuzzy matching of manually entered security names to reference names within two edits, without a cross join.

Each name is split into eight segments. Two edits affect at most two segments, so names within that edit
distance always share a signature: the name with two segments removed. Signatures act as blocking keys,
so only names that share one are compared. When many reference names share a signature, as with one
issuer's numbered series, the same step is repeated on the two removed segments. There are no false negatives.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, levenshtein, struct

from fundtally.functions.text import normalise_text
from fundtally.operators.joins import lookup_join
from fundtally.session import get_shuffle_partitions
from fundtally.sources.scratch import materialize, materialize_with_metrics

MAX_EDITS = 2

_SEGMENTS = 8

# Above this many reference names per signature, splitting again is cheaper than pairwise comparison.
_CROWD = 256


def _generate_signatures(names: DataFrame, length_deltas: tuple[int, ...]) -> DataFrame:
    """Return one row per way of removing two segments from `rest`.

    The removed segments become the new `rest`, and the others are hashed into `signature`. Non-zero
    `length_deltas` treat the text as a misspelling in which each removed segment changed length by
    that amount, and produce the signatures of the original spelling.
    """
    splits = {
        (
            first,
            second,
            first_delta if second > first + 1 else 0,
            first_delta + second_delta,
        )
        for first, second in combinations(range(_SEGMENTS), MAX_EDITS)
        for first_delta, second_delta in product(length_deltas, repeat=MAX_EDITS)
    }

    def segment_start_sql(segment: str) -> str:
        return f"int(({segment}) * original_length div {_SEGMENTS})"

    head_end = segment_start_sql("first")
    middle_start = f"{segment_start_sql('first + 1')} + shift"
    middle_end = f"{segment_start_sql('second')} + shift"
    tail_start = f"{segment_start_sql('second + 1')} + growth"

    def substr_sql(start: str, end: str) -> str:
        return f"substr(rest, {start} + 1, {end} - ({start}))"

    retained_sql = f"{substr_sql('0', head_end)}, {substr_sql(middle_start, middle_end)}, {substr_sql(tail_start, 'length(rest)')}"
    removed_sql = (
        f"{substr_sql(head_end, middle_start)} || {substr_sql(middle_end, tail_start)}"
    )
    splits_sql = ", ".join(f"struct{split}" for split in sorted(splits))
    return (
        names.repartition(
            get_shuffle_partitions(names.sparkSession), "signature", "rest"
        )
        .selectExpr(
            "*", f"inline(array({splits_sql})) AS (first, second, shift, growth)"
        )
        .withColumn("original_length", expr("length(rest) - growth"))
        .filter("original_length >= 0")
        .selectExpr(
            *names.drop("signature", "rest").columns,
            f"xxhash64(signature, original_length, first, second, {retained_sql}) AS signature",
            f"if(second = first + 1, {substr_sql(head_end, tail_start)}, {removed_sql}) AS rest",
        )
    )


def _candidates(input_names: DataFrame, ref_names: DataFrame) -> Iterator[DataFrame]:
    """Yield candidate pairs of input (`typed`) and reference (`known`) names, one DataFrame per blocking level."""
    input_names = input_names.selectExpr("*", "0L AS signature", "typed AS rest")
    ref_names = ref_names.selectExpr("*", "0L AS signature", "known AS rest")
    while True:
        input_names, ref_names = _generate_signatures(
            input_names, (-1, 0, 1)
        ), _generate_signatures(ref_names, (0,))
        signature_counts = (
            ref_names.filter(length("rest") > MAX_EDITS).groupBy("signature").count()
        )
        hot_signatures, metrics = materialize_with_metrics(
            signature_counts.filter(col("count") > _CROWD), "crowded", number="count(*)"
        )
        non_hot_ref_names = (
            ref_names.join(hot_signatures, "signature", "left_anti")
            if metrics.number
            else ref_names
        )
        # Force a sort-merge join: Spark would use pre-explode size estimates and broadcast a side that is too large.
        yield input_names.join(non_hot_ref_names.hint("merge"), "signature").select(
            "typed", "known", "matched_symbol"
        )
        if not metrics.number:
            return
        input_names, ref_names = (
            materialize(
                names.join(hot_signatures, "signature", "left_semi").distinct(),
                "crowded-names",
            )
            for names in (input_names, ref_names)
        )


def match_names(positions: DataFrame, equity_reference: DataFrame) -> DataFrame:
    """Match each security name of positions without an identifier to the closest equity name within two edits.

    Case and surrounding whitespace are ignored. Ties are broken by the smallest symbol.
    """
    input_names = (
        positions.filter(
            "symbol IS NULL AND security_identifier IS NULL AND security_name IS NOT NULL"
        )
        .groupBy("security_name")
        .agg(count("*").alias("positions"))
        .withColumn("typed", normalise_text("security_name"))
    )
    ref_names = (
        equity_reference.filter("symbol IS NOT NULL AND security_name IS NOT NULL")
        .groupBy(normalise_text("security_name").alias("known"))
        .agg(F.min("symbol").alias("matched_symbol"))
    )
    best_matches = (
        reduce(
            DataFrame.unionByName,
            _candidates(input_names.select("typed").distinct(), ref_names),
        )
        .withColumn("distance", levenshtein("typed", "known", MAX_EDITS))
        .filter("distance >= 0")
        .groupBy("typed")
        .agg(F.min(struct("distance", "matched_symbol")).alias("nearest"))
    )
    return lookup_join(input_names, best_matches, ["typed"], "left").select(
        "security_name", "positions", "nearest.matched_symbol", "nearest.distance"
    )
