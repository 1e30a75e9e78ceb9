"""Queries backed by models fitted to the store's tables."""

from pyspark.sql import DataFrame, SparkSession

from fundtally.datasets import Datasets
from fundtally.models import (
    anomalies,
    break_prediction,
    price_estimation,
    style_clusters,
)
from fundtally.operators import classification


def price_break_prediction(spark: SparkSession, store: str) -> DataFrame:
    """Predict each holding's price break probability in the latest month from earlier months."""
    return break_prediction.predict_breaks(Datasets(spark, store).break_details)


def missing_price_estimation(spark: SparkSession, store: str) -> DataFrame:
    """Estimate month-end equity prices from the price movements of other equities."""
    data = Datasets(spark, store)
    return price_estimation.estimate_prices(
        data.month_prices, classification.get_equity_classes(data.equity_reference)
    )


def fund_style_clusters(spark: SparkSession, store: str) -> DataFrame:
    """Cluster funds into eight peer groups by their allocation to bonds and equity sectors."""
    data = Datasets(spark, store)
    return style_clusters.cluster_styles(
        data.positions, classification.get_equity_classes(data.equity_reference)
    )


def position_anomaly_scores(spark: SparkSession, store: str) -> DataFrame:
    """Compute an anomaly score for each position and identify the feature behind it."""
    data = Datasets(spark, store)
    return anomalies.score_positions(data.positions, data.month_prices)
