"""Weighted MinHash document fingerprints using consistent weighted sampling, in pure Spark SQL.

Each text is a bag of words weighted by term frequency. The probability that two fingerprints match in a
given sample equals the texts' generalised Jaccard similarity: the sum of the minimum weights divided by
the sum of the maximum weights. Sampling follows Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1
Sketching" (2010). For every term and sample, a hash yields r and c from Gamma(2, 1) and a uniform beta:

    t = floor(ln(weight) / r + beta)        a = c / exp(r * (t - beta + 1))

The term with the minimum `a` is sampled, together with its `t`. Since `a` depends only on that pair, it
also serves as the pair's identifier.

Here r = -ln(u1 * u2), c = -ln(u3 * u4) and beta = -ln(u1) / r, which is uniform and independent of r.
Then a = c * u2 * (u1 * u2)^t, where t is the smallest exponent for which u2 * (u1 * u2)^t < 1 / weight.
Usually t is 0 or 1, in which case it is computed without a logarithm.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    expr,
    lit,
    regexp_extract_all,
    xxhash64,
    zip_with,
)

_HEX_DIGITS_PER_SAMPLE = 8

# Bits of a 64-bit hash allocated to u1 to u4. A long text's minimum `a` comes from a very small u1 or u2.
_UNIFORM_BITS = (22, 22, 10, 10)

# A text's minimum `a` is exponentially distributed, with the total weight as its rate. It exceeds this
# multiple of its mean once in ten million samples, so values guaranteed to be larger are pruned.
_PRUNING_FACTOR = 16


def _compute_term_weights(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per text and distinct `term`, with its `weight` and the text's pruning `ceiling` for `a`.

    Term frequencies are computed by sorting the words within each row, which avoids a shuffle.
    """
    run_ends_sql = (
        "filter(sequence(1, size(terms)), n -> NOT get(terms, n - 1) <=> get(terms, n))"
    )
    return (
        texts.selectExpr(*keys, r"array_remove(split(lower(text), '\\s'), '') AS words")
        .selectExpr(
            *keys,
            "sort_array(transform(if(size(words) = 0, array(''), words), w -> xxhash64(w))) AS terms",
        )
        .selectExpr(*keys, "terms", f"{run_ends_sql} AS run_ends")
        # posexplode_outer avoids an inferred non-empty filter, which would re-evaluate the expressions above.
        .selectExpr("*", "posexplode_outer(run_ends) AS (run, run_end)")
        .selectExpr(
            *keys,
            "get(terms, run_end - 1) AS term",
            "double(run_end - coalesce(get(run_ends, run - 1), 0)) AS weight",
            f"{_PRUNING_FACTOR}D / size(terms) AS ceiling",
        )
    )


def _weighted_sample_sql(bits_column: str) -> str:
    """Build SQL for a term's `a` from the random bits in `bits_column`, or null if it must exceed the ceiling."""
    u1, u2, u3, u4 = (
        f"(((shiftright({bits_column}, {sum(_UNIFORM_BITS[:i])}) & {2**width - 1}L) + 0.5D) * {2**-width}D)"
        for i, width in enumerate(_UNIFORM_BITS)
    )
    c = f"-ln({u3} * {u4})"
    c_lower_bound = f"(1 - {u3} * {u4})"
    step = f"({u1} * {u2})"
    fast_paths = (
        f"WHEN {factor} * weight < 1 THEN if({c_lower_bound} * {factor} < ceiling, {c} * {factor}, NULL)"
        for factor in (u2, f"({u2} * {step})")
    )
    general_case = f"{c} * {u2} * pow({step}, floor(ln({u1} / weight) / ln({step})))"
    return f"CASE {' '.join(fast_paths)} WHEN {c_lower_bound} * {step} < ceiling * weight THEN {general_case} END"


def compute_fingerprints(
    docs: DataFrame,
    samples: int = 64,
    keys: Sequence[str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Return each document's `keys` and `fingerprint`, which has eight hex digits for each of the `samples`.

    Text is lowercased and split on whitespace; word order is ignored. Null and blank texts share one
    fingerprint that matches no other. Rows are deduplicated on keys and text, and null keys are treated
    as ordinary values. Other columns are ignored.
    """
    if samples < 1:
        raise ValueError("samples must be at least 1")
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    texts = docs.select(*keys, coalesce(text_column, lit(""))).toDF(
        *key_aliases, "text"
    )
    group_columns = [*key_aliases, "text_hash"]
    hex_sql = f"lpad(hex(xxhash64(draw) & {16**_HEX_DIGITS_PER_SAMPLE - 1}), {_HEX_DIGITS_PER_SAMPLE}, '0')"
    min_draws_sql = ", ".join(
        f"min({_weighted_sample_sql(f'bits_{sample}')})" for sample in range(samples)
    )
    return (
        _compute_term_weights(
            texts.withColumn("text_hash", xxhash64("text")), group_columns
        )
        .selectExpr(
            "*",
            *(
                f"xxhash64({sample}, term) AS bits_{sample}"
                for sample in range(samples)
            ),
        )
        .groupBy(*group_columns)
        .agg(expr(f"array({min_draws_sql}) AS draws"))
        .selectExpr(
            *key_aliases, f"lower(array_join(transform(draws, draw -> {hex_sql}), ''))"
        )
        .toDF(*keys, "fingerprint")
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of matching samples in two fingerprints."""
    sample_pattern = lit(f"(.{{{_HEX_DIGITS_PER_SAMPLE}}})")
    matches = zip_with(
        regexp_extract_all(left, sample_pattern),
        regexp_extract_all(right, sample_pattern),
        lambda a, b: a == b,
    )
    return array_size(array_remove(matches, False)) / array_size(matches)
