"""Sector, country and asset class lookups built from the static reference tables.

The reference tables contain duplicate and conflicting rows. Each function returns one row per
identifier, taking the minimum value on a conflict, so that joins to positions do not fan out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from fundtally.schemas import EQUITIES, GOVERNMENT_BONDS

UNKNOWN = "Unknown"
OTHER = "Other"


def get_equity_classes(equity_reference: DataFrame) -> DataFrame:
    """Return `country`, `sector` and `industry` per equity symbol, with the symbol aliased to `instrument_id`."""
    return (
        equity_reference.filter("symbol IS NOT NULL")
        .groupBy(col("symbol").alias("instrument_id"))
        .agg(*(F.min(name).alias(name) for name in ("country", "sector", "industry")))
    )


def get_sectors(equity_reference: DataFrame, bond_reference: DataFrame) -> DataFrame:
    """Return the `sector` per `instrument_id`. Bonds are keyed by ISIN and all share one sector."""
    equities = equity_reference.filter("sector IS NOT NULL").selectExpr(
        "symbol AS instrument_id", "sector"
    )
    return (
        equities.unionByName(
            bond_reference.selectExpr("isin AS instrument_id"), allowMissingColumns=True
        )
        .groupBy("instrument_id")
        .agg(coalesce(F.min("sector"), lit(GOVERNMENT_BONDS)).alias("sector"))
    )


def get_asset_classes(
    equity_reference: DataFrame, bond_reference: DataFrame
) -> DataFrame:
    """Return `asset_class`, `country` and `sector` per symbol, ISIN and SEDOL.

    An identifier present in both tables is classified as an equity.
    """
    equities = equity_reference.selectExpr(
        "symbol AS instrument_id", "true AS equity", "country", "sector"
    )
    bonds = bond_reference.selectExpr(
        "explode(array(isin, sedol)) AS instrument_id", "country AS bond_country"
    )
    is_equity = F.max("equity")
    return (
        equities.unionByName(bonds, allowMissingColumns=True)
        .groupBy("instrument_id")
        .agg(
            when(is_equity, EQUITIES).otherwise(GOVERNMENT_BONDS).alias("asset_class"),
            when(is_equity, F.min("country"))
            .otherwise(F.min("bond_country"))
            .alias("country"),
            F.min("sector").alias("sector"),
        )
    )
