"""Distinct instrument sets held by funds, and the bucketing used to generate similarity candidates.

Funds with identical sets are deduplicated into one portfolio, so each set is processed once. Sets are
stored as one row per instrument and are never collected into an array.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_or, bit_xor, col, count, expr, xxhash64

from fundtally.operators.joins import join_in_blocks, lookup_join
from fundtally.operators.positions import filter_identified_positions
from fundtally.session import get_shuffle_partitions
from fundtally.sources.scratch import materialize

_PORTFOLIO_COLUMNS = ("portfolio", "size", "bitmap", "family")


class Portfolios:
    """Distinct sets of at least `min_size` instruments held by funds within each `scope`.

    A `portfolio` is identified by its minimum fund name. Sets are treated as identical if their size and
    128-bit fingerprint match. `bitmap` XORs one bit per instrument, so the Hamming distance between two
    bitmaps is a lower bound on the size of the sets' symmetric difference. `family` combines two
    MinHashes, so near-duplicate sets usually share it.
    """

    def __init__(self, positions: DataFrame, scope: Sequence[str], min_size: int):
        self.scope = list(scope)
        self.held = materialize(
            filter_identified_positions(positions)
            .select(*scope, "fund_name", "instrument_id")
            .distinct(),
            "held",
        )
        signatures = (
            self.held.selectExpr(
                "*",
                "xxhash64(1, instrument_id) AS hash_1",
                "xxhash64(2, instrument_id) AS hash_2",
            )
            .groupBy(*scope, "fund_name")
            .agg(
                count("*").alias("size"),
                expr("bit_xor(shiftleft(1L, int(pmod(hash_1, 64))))").alias("bitmap"),
                expr("min(hash_1) ^ min(hash_2)").alias("family"),
                bit_xor("hash_1").alias("print_1"),
                bit_xor("hash_2").alias("print_2"),
            )
            .filter(col("size") >= min_size)
        )
        signature_key = [*scope, "size", "bitmap", "family", "print_1", "print_2"]
        distinct_sets = signatures.groupBy(signature_key).agg(
            F.min("fund_name").alias("portfolio"), count("*").alias("copies")
        )
        self.funds = materialize(
            lookup_join(signatures, distinct_sets, signature_key).drop(
                "print_1", "print_2"
            ),
            "portfolios",
        )
        self._portfolios = self.funds.filter("fund_name = portfolio")
        self._items = lookup_join(self.held, self._portfolios, [*scope, "fund_name"])

    def rare_instrument_buckets(self, threshold: Fraction) -> DataFrame:
        """Assign buckets by prefix filtering, so every pair at or above `threshold` shares one.

        With instruments ordered rarest first, two sufficiently similar sets must have overlapping prefixes.
        Only prefix instruments become buckets, which excludes most widely held ones. The smaller set of a
        similar pair is flagged `seeking` in at least one shared bucket. Instruments are ranked into a bounded
        number of levels to keep the sort small even for the largest fund; ties at the cutoff level are kept.
        """
        instrument_key = [*self.scope, "instrument_id"]
        portfolio_key = [*self.scope, "portfolio"]
        level = expr(
            "floor(4 * log2(count(*))) * 256 + pmod(xxhash64(instrument_id), 256)"
        )
        ranked = lookup_join(
            self._items,
            self.held.groupBy(instrument_key).agg(level.alias("level")),
            instrument_key,
        )

        def cutoff_level_sql(overlap: Fraction) -> str:
            return f"max(level) FILTER (WHERE (size - rarer) * {overlap.denominator} >= size * {overlap.numerator})"

        cutoffs = (
            ranked.groupBy(*portfolio_key, "size", "level")
            .agg(count("*").alias("items"))
            .withColumn(
                "rarer",
                F.sum("items").over(Window.partitionBy(portfolio_key).orderBy("level"))
                - col("items"),
            )
            .groupBy(portfolio_key)
            .agg(
                expr(cutoff_level_sql(threshold)).alias("cut_as_larger"),
                expr(cutoff_level_sql(2 * threshold / (1 + threshold))).alias(
                    "cut_as_smaller"
                ),
            )
        )
        prefix_items = lookup_join(ranked, cutoffs, portfolio_key).filter(
            "level <= cut_as_larger"
        )
        bucket_exprs = (
            "xxhash64(instrument_id) AS bucket",
            "level <= cut_as_smaller AS seeking",
        )
        return materialize(
            prefix_items.selectExpr(*self.scope, *_PORTFOLIO_COLUMNS, *bucket_exprs),
            "buckets",
        )

    def minhash_buckets(self, bands: int, band_width: int) -> DataFrame:
        """Assign one LSH bucket per band, shared by sets whose MinHashes all match in that band.

        A pair with similarity s shares a bucket with probability 1 - (1 - s ** band_width) ** bands. The
        usual `bitmap` is replaced by an array packing the lowest bit of each MinHash. About (1 - s) / 2
        of these bits differ for such a pair, regardless of set size.
        """
        minhashes = [f"min(xxhash64(item, band, {row}))" for row in range(band_width)]
        low_bits = " | ".join(
            f"shiftleft({minhash} & 1, {row})" for row, minhash in enumerate(minhashes)
        )
        bands_per_word = 64 // band_width
        group_cols = [*self.scope, "portfolio", "size", "family"]
        shifted_bits = f"shiftleft(last_bits, band % {bands_per_word} * {band_width})"
        words = (
            expr(f"if(band div {bands_per_word} = {word}, {shifted_bits}, 0)")
            for word in range(-(-bands // bands_per_word))
        )
        # Repartition by portfolio first. Otherwise every task would shuffle all bands of every set.
        buckets = (
            self._items.select(*group_cols, xxhash64("instrument_id").alias("item"))
            .repartition(get_shuffle_partitions(self.held.sparkSession), *group_cols)
            .withColumn("band", expr(f"explode(sequence(0, {bands - 1}))"))
            .groupBy(*group_cols, "band")
            .agg(
                expr(f"xxhash64({', '.join(minhashes)}) AS bucket"),
                expr(f"{low_bits} AS last_bits"),
            )
            .withColumn(
                "bitmap",
                array(
                    *(
                        bit_or(word).over(Window.partitionBy(group_cols))
                        for word in words
                    )
                ),
            )
        )
        return materialize(
            buckets.selectExpr(
                *self.scope, *_PORTFOLIO_COLUMNS, "bucket", "true AS seeking"
            ),
            "buckets",
        )

    def fund_pairs(self, similar_pairs: DataFrame) -> DataFrame:
        """Expand portfolio pairs (`a`, `b`) into fund pairs with `fund_a` < `fund_b`.

        Funds that share a portfolio are also paired. Every generated pair belongs in the result.
        """
        self_pairs = self._portfolios.filter("copies > 1").selectExpr(
            *self.scope,
            "portfolio AS a",
            "portfolio AS b",
            "size AS shared",
            "1D AS similarity",
        )
        left_funds = self.funds.selectExpr(
            *self.scope, "portfolio AS a", "fund_name AS one"
        )
        right_funds = self.funds.selectExpr(
            *self.scope, "portfolio AS b", "fund_name AS other"
        )
        left_expanded = similar_pairs.unionByName(self_pairs).join(
            left_funds, [*self.scope, "a"]
        )
        return (
            join_in_blocks(
                left_expanded, right_funds, [*self.scope, "b"], member="other"
            )
            .filter("a <> b OR one < other")
            .selectExpr(
                *self.scope,
                "least(one, other) AS fund_a",
                "greatest(one, other) AS fund_b",
                "shared",
                "similarity",
            )
        )
