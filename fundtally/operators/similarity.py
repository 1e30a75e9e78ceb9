"""Find funds with similar holdings.

Funds are compared by the Jaccard similarity of their instrument sets: intersection size over union size.
Only `Portfolios` that share a bucket are candidates, and their overlap is then computed exactly.
"""

from dataclasses import dataclass
from fractions import Fraction
from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    struct,
    xxhash64,
)

from fundtally.operators.graph import connected_components
from fundtally.operators.joins import (
    join_in_blocks,
    lookup_join,
    salted_lookup_join,
    sieve,
)
from fundtally.operators.portfolios import Portfolios
from fundtally.schemas import FUND_MONTH_KEY, MONTH_KEY
from fundtally.session import get_shuffle_partitions
from fundtally.sources.scratch import materialize, materialize_with_metrics

NEAR_DUPLICATE_THRESHOLD = Fraction(4, 5)
PEER_SIMILARITY_THRESHOLD = Fraction(1, 2)

# If a bucket has at least this many portfolios from one family, its members are compared with a hub first.
_CROWD = 32

# Buckets with at most this many portfolios are collected into a single row to generate pairs.
_GATHERED = 256


def _alias_pair_side(name: str, prefix: str = "") -> list[str]:
    """Return SQL expressions that alias a portfolio's columns as one side of a pair."""
    return [
        f"{prefix}portfolio AS {name}",
        f"{prefix}size AS {name}_size",
        f"{prefix}bitmap AS {name}_bitmap",
    ]


@dataclass(frozen=True)
class _PortfolioMatcher:
    """Finds portfolio pairs (`a`, `b`) that meet `threshold`, with their `shared` count and `similarity`.

    `screen` is a SQL predicate on bitmaps and sizes that prefilters pairs before exact verification.
    """

    portfolios: Portfolios
    threshold: Fraction
    screen: str

    def all_pairs(self, buckets: DataFrame) -> DataFrame:
        """Return every similar pair that shares a bucket.

        Small buckets are collected into arrays so their bitmaps are shuffled once. Large buckets use a block join.
        """
        bucket_key = [*self.portfolios.scope, "bucket"]
        large, small = sieve(
            buckets,
            buckets.groupBy(bucket_key).count().filter(f"count > {_GATHERED}"),
            bucket_key,
        )
        pairs = self._gathered_pairs(small).unionByName(
            self._dealt_pairs(large.filter("seeking"), large)
        )
        return self._verify(self._candidates(pairs))

    def connecting_pairs(self, buckets: DataFrame) -> DataFrame:
        """Return enough pairs to produce the same connected components as `all_pairs`.

        Each hot bucket is assigned a hub from its largest family. Portfolios similar to the hub are
        connected through it, so pairs among them are never generated.
        """
        scope = self.portfolios.scope
        hubs, hub_metrics = materialize_with_metrics(
            self._hubs(buckets), "hubs", number="count(*)"
        )
        if not hub_metrics.number:
            return self.all_pairs(buckets)
        members = lookup_join(buckets, hubs, [*scope, "bucket"], "left")
        hub_candidates = members.filter("b IS NOT NULL").selectExpr(
            *scope, "portfolio AS a", "b", "size AS a_size", "b_size"
        )
        hub_pairs = materialize(self._verify(hub_candidates.distinct()), "spokes")
        linked_members = hub_pairs.selectExpr(
            *scope, "a AS portfolio", "b", "true AS linked"
        )
        members = lookup_join(
            members, linked_members, [*scope, "portfolio", "b"], "left"
        ).fillna({"linked": False})

        # Split each bucket by `linked`. Portfolios linked to the hub probe only the unlinked sub-bucket.
        sub_buckets = expr("explode(if(linked, array(false), array(false, true)))")
        probe_side = (
            members.filter("seeking")
            .withColumn("half", sub_buckets)
            .withColumn("bucket", xxhash64("bucket", "half"))
        )
        index_side = members.withColumn("bucket", xxhash64("bucket", "linked"))
        return hub_pairs.unionByName(
            self._verify(self._candidates(self._dealt_pairs(probe_side, index_side)))
        )

    def _hubs(self, buckets: DataFrame) -> DataFrame:
        bucket_key = [*self.portfolios.scope, "bucket"]
        return (
            buckets.groupBy(*bucket_key, "family")
            .agg(
                count("*").alias("members"),
                expr("min(struct(portfolio AS b, size AS b_size))").alias("hub"),
            )
            .filter(col("members") >= _CROWD)
            .groupBy(bucket_key)
            .agg(expr("max(struct(members, hub)).hub").alias("hub"))
            .select(*bucket_key, "hub.*")
        )

    def _gathered_pairs(self, buckets: DataFrame) -> DataFrame:
        bucket_key = [*self.portfolios.scope, "bucket"]
        return (
            buckets.repartition(
                get_shuffle_partitions(buckets.sparkSession), *bucket_key
            )
            .groupBy(bucket_key)
            .agg(
                collect_list(struct("portfolio", "size", "bitmap", "seeking")).alias(
                    "members"
                )
            )
            .filter("size(members) > 1")
            .withColumn("one", explode("members"))
            .filter("one.seeking")
            .withColumn("other", explode("members"))
            .selectExpr(
                *bucket_key,
                *_alias_pair_side("a", "one."),
                *_alias_pair_side("b", "other."),
            )
        )

    def _dealt_pairs(self, probe_side: DataFrame, index_side: DataFrame) -> DataFrame:
        bucket_key = [*self.portfolios.scope, "bucket"]
        sides = (
            probe_side.selectExpr(*bucket_key, *_alias_pair_side("a")),
            index_side.selectExpr(*bucket_key, *_alias_pair_side("b")),
        )
        return join_in_blocks(*sides, bucket_key, member="b")

    def _candidates(self, pairs: DataFrame) -> DataFrame:
        """Return the distinct pairs that pass the size and bitmap prefilters."""
        scope, (numerator, denominator) = (
            self.portfolios.scope,
            self.threshold.as_integer_ratio(),
        )
        return (
            pairs.filter(f"""{self.screen}
                    AND a_size * {denominator} >= b_size * {numerator}
                    AND (a_size < b_size OR a_size = b_size AND a < b)""")
            .select(*scope, "a", "b", "a_size", "b_size")
            .distinct()
        )

    def _verify(self, candidates: DataFrame) -> DataFrame:
        """Keep the candidates whose exact Jaccard similarity meets the threshold."""
        scope, (numerator, denominator) = (
            self.portfolios.scope,
            self.threshold.as_integer_ratio(),
        )
        exploded_pairs = materialize(
            candidates.withColumn("fund_name", expr("explode(array(a, b))")),
            "candidates",
        )
        return (
            salted_lookup_join(
                self.portfolios.held, exploded_pairs, [*scope, "fund_name"]
            )
            .groupBy(*candidates.columns)
            .agg(count_distinct("instrument_id").alias("in_either"))
            .withColumn("shared", expr("a_size + b_size - in_either"))
            .filter(f"shared * {denominator} >= in_either * {numerator}")
            .selectExpr(*scope, "a", "b", "shared", "shared / in_either AS similarity")
        )


def _exact_prefilter(threshold: Fraction) -> str:
    """Build a prefilter with no false negatives: bitmap Hamming distance never exceeds the symmetric difference."""
    numerator, denominator = threshold.as_integer_ratio()
    return f"bit_count(a_bitmap ^ b_bitmap) * {denominator + numerator} <= (a_size + b_size) * {denominator - numerator}"


def _minhash_prefilter(threshold: Fraction, bands: int, band_width: int) -> str:
    """Build a prefilter allowing the expected Hamming distance at `threshold` plus 3.5 standard deviations."""
    num_bits = bands * band_width
    mismatch_prob = float(1 - threshold) / 2
    words = range(-(-bands // (64 // band_width)))
    hamming_distance = " + ".join(
        f"bit_count(a_bitmap[{word}] ^ b_bitmap[{word}])" for word in words
    )
    return f"{hamming_distance} <= {int(num_bits * mismatch_prob + 3.5 * sqrt(num_bits * mismatch_prob * (1 - mismatch_prob)))}"


def _build_monthly_portfolios(positions: DataFrame, min_size: int) -> Portfolios:
    return Portfolios(positions.filter("quantity <> 0"), MONTH_KEY, min_size)


def find_similar_pairs(
    positions: DataFrame,
    threshold: Fraction = NEAR_DUPLICATE_THRESHOLD,
    min_size: int = 5,
) -> DataFrame:
    """Find all fund pairs whose open holdings in the same month have a similarity of at least `threshold`."""
    portfolios = _build_monthly_portfolios(positions, min_size)
    matcher = _PortfolioMatcher(portfolios, threshold, _exact_prefilter(threshold))
    return portfolios.fund_pairs(
        matcher.all_pairs(portfolios.rare_instrument_buckets(threshold))
    )


def find_overlap_groups(
    positions: DataFrame,
    threshold: Fraction = NEAR_DUPLICATE_THRESHOLD,
    min_size: int = 5,
) -> DataFrame:
    """Group each month's funds into the connected components of the `find_similar_pairs` graph.

    Avoids enumerating all pairs within large clusters of duplicate or near-duplicate funds.
    """
    portfolios = _build_monthly_portfolios(positions, min_size)
    matcher = _PortfolioMatcher(portfolios, threshold, _exact_prefilter(threshold))
    similar_pairs = matcher.connecting_pairs(
        portfolios.rare_instrument_buckets(threshold)
    )
    edges = similar_pairs.select(
        *(
            struct(*MONTH_KEY, col(side).alias("portfolio")).alias(side)
            for side in ("a", "b")
        )
    )
    components = connected_components(edges).selectExpr(
        "node.*", "root.portfolio AS root"
    )
    members = lookup_join(
        portfolios.funds, components, [*MONTH_KEY, "portfolio"], "left"
    ).selectExpr(*FUND_MONTH_KEY, "coalesce(root, portfolio) AS group_name")
    sizes = members.groupBy(*MONTH_KEY, "group_name").agg(count("*").alias("funds"))
    return (
        positions.select(*FUND_MONTH_KEY)
        .distinct()
        .join(
            lookup_join(members, sizes, [*MONTH_KEY, "group_name"]),
            list(FUND_MONTH_KEY),
            "left",
        )
        .selectExpr(
            *FUND_MONTH_KEY,
            "coalesce(group_name, fund_name) AS group_name",
            "coalesce(funds, 1) AS group_size",
        )
    )


def find_approx_peers(
    positions: DataFrame,
    threshold: Fraction = PEER_SIMILARITY_THRESHOLD,
    min_size: int = 10,
    bands: int = 168,
    band_width: int = 5,
) -> DataFrame:
    """Find fund pairs with similar all-time holdings using MinHash LSH, and return their exact similarity.

    With the default bands, recall is 99.5% at a similarity of 0.5, higher for more similar pairs and
    100% for identical sets. Chance bucket collisions are filtered out by MinHash signature before
    any holdings are compared.
    """
    portfolios = Portfolios(positions, (), min_size)
    matcher = _PortfolioMatcher(
        portfolios, threshold, _minhash_prefilter(threshold, bands, band_width)
    )
    return portfolios.fund_pairs(
        matcher.all_pairs(portfolios.minhash_buckets(bands, band_width))
    ).drop("shared")
