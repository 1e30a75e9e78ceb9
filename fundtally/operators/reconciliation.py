"""Reconcile fund-reported prices against reference prices.

A price break is the fund's price minus the reference price.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from fundtally.functions.dates import month_index
from fundtally.functions.evaluation import prevent_filter_pushdown
from fundtally.functions.text import normalise_text
from fundtally.operators.joins import lookup_join, salted_lookup_join
from fundtally.operators.positions import (
    filter_identified_positions,
    with_instrument_id,
    with_last_available_prices,
    with_month_prices,
)
from fundtally.operators.prices import rename_to_report_month
from fundtally.operators.ranking import compute_medians, compute_cumulative_counts
from fundtally.schemas import EQUITIES, FUND_MONTH_KEY, INSTRUMENT_MONTH_KEY, MONTH_KEY

# A break is material if it exceeds this fraction of the reference price.
MATERIALITY_THRESHOLD = 0.01

_POSITION_COLUMNS = ("fund_name", "financial_type", *INSTRUMENT_MONTH_KEY)
REPORT_COLUMNS = (*_POSITION_COLUMNS, "price_break")


def is_material(materiality: float = MATERIALITY_THRESHOLD) -> Column:
    """Return whether `price_break` exceeds the given fraction of `ref_price` in magnitude; null if either is null."""
    return F.abs("price_break") > materiality * F.abs("ref_price")


def compute_price_breaks(positions: DataFrame, month_prices: DataFrame) -> DataFrame:
    """Build the reconciliation report: one break per position quoted in its month, including zero and null breaks."""
    return compute_breaks_from_priced(with_month_prices(positions, month_prices))


def compute_breaks_from_priced(priced_positions: DataFrame) -> DataFrame:
    """Compute price breaks for positions already joined to their monthly prices."""
    return priced_positions.selectExpr(
        *_POSITION_COLUMNS, "price - eom_price AS price_break"
    )


def break_details(positions: DataFrame, month_prices: DataFrame) -> DataFrame:
    """Return price breaks with the fund price, reference price, reference date and value impact."""
    return with_month_prices(positions, month_prices).selectExpr(
        *_POSITION_COLUMNS,
        "eom_date AS ref_date",
        "eom_price AS ref_price",
        "price AS fund_price",
        "quantity",
        "price - eom_price AS price_break",
        "(price - eom_price) * quantity AS value_impact",
    )


def compute_as_of_breaks(positions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Reconcile every position against the latest price as of month end, regardless of its age."""
    return with_last_available_prices(positions, quotes).selectExpr(
        *_POSITION_COLUMNS,
        "price AS fund_price",
        "closing_date AS ref_date",
        "closing_price AS ref_price",
        "price - closing_price AS price_break",
    )


def compute_breaks_by_sedol(
    positions: DataFrame, month_prices: DataFrame, bond_reference: DataFrame
) -> DataFrame:
    """Reconcile bonds reported by SEDOL against reference prices keyed by ISIN.

    `status` is `priced`, `no_price`, or `ambiguous` if the SEDOL maps to multiple ISINs.
    """
    sedol_to_isin = (
        bond_reference.filter("sedol IS NOT NULL AND isin IS NOT NULL")
        .groupBy("sedol")
        .agg(expr("if(min(isin) = max(isin), min(isin), NULL)").alias("isin"))
    )
    bonds = positions.filter(~col("financial_type").eqNullSafe(EQUITIES)).selectExpr(
        *FUND_MONTH_KEY, "security_identifier AS sedol", "price AS fund_price"
    )
    closes = rename_to_report_month(month_prices).selectExpr(
        "instrument_id AS isin", *MONTH_KEY, "eom_price AS ref_price"
    )
    sedol_closes = lookup_join(sedol_to_isin, closes, ["isin"]).drop("isin")
    matched_bonds = salted_lookup_join(bonds, sedol_to_isin, ["sedol"])
    return salted_lookup_join(
        matched_bonds, sedol_closes, ["sedol", *MONTH_KEY], "left", probe=bonds
    ).selectExpr(
        *FUND_MONTH_KEY,
        "sedol",
        "isin",
        "CASE WHEN isin IS NULL THEN 'ambiguous' WHEN ref_price IS NULL THEN 'no_price' ELSE 'priced' END AS status",
        "fund_price",
        "ref_price",
        "fund_price - ref_price AS price_break",
    )


def reconcile_market_values(
    positions: DataFrame, month_prices: DataFrame, tolerance: float = 1.0
) -> DataFrame:
    """Compute market value per fund and month as reported, at fund prices and at reference prices.

    All three totals cover the same positions: those with no null inputs. `inconsistent` counts positions
    whose market value differs from their own price times quantity by more than `tolerance`.
    """
    return (
        with_month_prices(positions, month_prices)
        .filter(
            "price IS NOT NULL AND quantity IS NOT NULL AND market_value IS NOT NULL AND eom_price IS NOT NULL"
        )
        .groupBy(*FUND_MONTH_KEY)
        .agg(
            count("*").alias("positions"),
            F.sum("market_value").alias("reported_value"),
            expr("sum(price * quantity)").alias("own_price_value"),
            expr("sum(eom_price * quantity)").alias("reference_value"),
            count_if(expr("abs(market_value - price * quantity)") > tolerance).alias(
                "inconsistent"
            ),
        )
    )


def summarise_unmatched_positions(
    positions: DataFrame, month_prices: DataFrame
) -> DataFrame:
    """Summarise positions excluded from the reports by fund, month and reason, with their share of gross value.

    The reason is the first that applies of `no_id`, `spelling` (the month has a quote whose ID differs
    only in case or padding), `priced_earlier`, `priced_later` and `never_priced`.
    """
    quoted_keys = rename_to_report_month(month_prices).select(*INSTRUMENT_MONTH_KEY)
    normalised_id = prevent_filter_pushdown(normalise_text("instrument_id"))
    normalised_keys = quoted_keys.select(
        normalised_id.alias("folded_id"), *MONTH_KEY, lit(True).alias("respelled")
    )
    first_quoted_months = quoted_keys.groupBy("instrument_id").agg(
        F.min(month_index()).alias("first_quoted")
    )

    # Classify each instrument and month once, so the positions need only a single join.
    unmatched_keys = (
        filter_identified_positions(positions)
        .select(*INSTRUMENT_MONTH_KEY)
        .distinct()
        .join(quoted_keys, list(INSTRUMENT_MONTH_KEY), "left_anti")
        .join(first_quoted_months, "instrument_id", "left")
        .withColumn("folded_id", normalised_id)
    )
    reasons = lookup_join(
        unmatched_keys, normalised_keys.distinct(), ["folded_id", *MONTH_KEY], "left"
    ).select(
        *INSTRUMENT_MONTH_KEY,
        when(col("respelled"), "spelling")
        .when(col("first_quoted") < month_index(), "priced_earlier")
        .when(col("first_quoted").isNotNull(), "priced_later")
        .otherwise("never_priced")
        .alias("reason"),
    )
    return (
        salted_lookup_join(
            with_instrument_id(positions), reasons, INSTRUMENT_MONTH_KEY, "left"
        )
        .withColumn("reason", expr("if(instrument_id IS NULL, 'no_id', reason)"))
        .groupBy(*FUND_MONTH_KEY, "reason")
        .agg(
            count("*").alias("positions"),
            expr("coalesce(sum(abs(market_value)), 0)").alias("gross_value"),
        )
        .withColumn(
            "value_share",
            expr(
                f"try_divide(gross_value, sum(gross_value) OVER (PARTITION BY {', '.join(FUND_MONTH_KEY)}))"
            ),
        )
        .filter("reason IS NOT NULL")
    )


def compute_price_consensus(
    positions: DataFrame,
    month_prices: DataFrame,
    min_funds: int = 3,
    materiality: float = MATERIALITY_THRESHOLD,
) -> DataFrame:
    """Compute the consensus (median) fund price per instrument and month, alongside the reference price.

    Each fund contributes only its highest positive price. If the funds agree with each other but not
    with the reference, the reference price is suspect.
    """
    fund_prices = (
        filter_identified_positions(positions)
        .filter("price > 0")
        .groupBy(*INSTRUMENT_MONTH_KEY, "fund_name")
        .agg(F.max("price").alias("price"))
    )
    price_counts = compute_cumulative_counts(
        fund_prices, INSTRUMENT_MONTH_KEY, "price"
    ).filter(col("total") >= min_funds)
    is_outlier = expr("abs(price - median)") > materiality * col("median")
    consensus = (
        lookup_join(
            price_counts,
            compute_medians(price_counts, INSTRUMENT_MONTH_KEY, "price"),
            INSTRUMENT_MONTH_KEY,
        )
        .groupBy(*INSTRUMENT_MONTH_KEY)
        .agg(
            F.sum("ties").alias("funds"),
            F.min("price").alias("low_price"),
            F.max("median").alias("median_price"),
            F.max("price").alias("high_price"),
            F.sum(when(is_outlier, col("ties")).otherwise(0)).alias("dissenting_funds"),
        )
    )
    closes = rename_to_report_month(month_prices).selectExpr(
        *INSTRUMENT_MONTH_KEY, "eom_price AS ref_price"
    )
    return consensus.join(closes, list(INSTRUMENT_MONTH_KEY), "left")
