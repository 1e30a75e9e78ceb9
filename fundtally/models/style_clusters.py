"""Cluster funds into peer groups by investment style using k-means.

A fund's profile is the weight of each category (bonds or an equity sector) in its absolute market
value. Clusters are initialised by grouping funds by largest category. No iteration increases the
within-cluster variance, so the result is at least as good as that grouping and needs no random
initialisation. Only the centroids, one value per cluster and category, are collected to the driver.
"""

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    from_json,
    least,
    lit,
    map_from_entries,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from fundtally.functions.sums import stable_sum
from fundtally.operators.classification import OTHER
from fundtally.operators.joins import salted_lookup_join
from fundtally.schemas import EQUITIES, GOVERNMENT_BOND, GOVERNMENT_BONDS
from fundtally.sources.scratch import materialize

BONDS = "Bonds"

Centroids = dict[int, list[float]]


def _sum_exposure_by_category(
    positions: DataFrame, equity_classes: DataFrame
) -> DataFrame:
    sectors = equity_classes.selectExpr("instrument_id AS symbol", "sector")
    category = (
        when(col("financial_type").isin(GOVERNMENT_BOND, GOVERNMENT_BONDS), BONDS)
        .when(
            (col("financial_type") == EQUITIES) & col("sector").isNotNull(),
            col("sector"),
        )
        .otherwise(OTHER)
    )
    return (
        salted_lookup_join(
            positions.filter("market_value <> 0"), sectors, ["symbol"], "left"
        )
        .groupBy("fund_name", category.alias("category"))
        .agg(stable_sum("abs(market_value)").alias("value"))
        .groupBy("fund_name")
        .agg(
            map_from_entries(collect_list(struct("category", "value"))).alias(
                "by_category"
            ),
            stable_sum("value").alias("total"),
            expr("min(struct(-value, category)).category").alias("main_category"),
        )
        .filter("total > 0")
    )


def _typed_literal(value: list, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _centroid_distances(centroids: Centroids) -> Column:
    """Return an array with the Euclidean `distance` from a fund's profile to the centroid of each `cluster_no`."""
    entries = [
        {"cluster_no": cluster_id, "centre": centroid}
        for cluster_id, centroid in centroids.items()
    ]

    def compute_distance(cluster: Column) -> Column:
        squared_diffs = zip_with(
            "profile",
            cluster["centre"],
            lambda weight, mean: (weight - mean) * (weight - mean),
        )
        distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
        return struct(
            distance.alias("distance"), cluster["cluster_no"].alias("cluster_no")
        )

    return transform(
        _typed_literal(
            entries, "array<struct<cluster_no: int, centre: array<double>>>"
        ),
        compute_distance,
    )


def _means(profiles: DataFrame, cluster_no: Column) -> Centroids:
    mean_weights = (
        profiles.withColumn("cluster_no", cluster_no)
        .selectExpr("cluster_no", "posexplode(profile) AS (axis, share)")
        .groupBy("cluster_no", "axis")
        .agg((stable_sum("share") / count("*")).alias("mean"))
    )
    centroids: Centroids = {}
    for cluster_id, _, mean in sorted(mean_weights.collect()):
        centroids.setdefault(cluster_id, []).append(mean)
    return centroids


def _reseed_empty_clusters(
    profiles: DataFrame, centroids: Centroids, clusters: int
) -> Centroids:
    """Reseed empty clusters with the profiles farthest from their nearest centroid."""
    empty_ids = [
        cluster_id for cluster_id in range(clusters) if cluster_id not in centroids
    ]
    if not empty_ids:
        return centroids
    candidates = profiles.select(
        "profile",
        array_min(_centroid_distances(centroids))["distance"].alias("distance"),
    ).distinct()
    farthest = (
        candidates.filter("distance > 0")
        .orderBy(desc("distance"), "profile")
        .take(len(empty_ids))
    )
    return centroids | {
        cluster_id: row.profile for cluster_id, row in zip(empty_ids, farthest)
    }


def cluster_styles(
    positions: DataFrame,
    equity_classes: DataFrame,
    clusters: int = 8,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return each fund's `main_category`, its `cluster_no` and its `distance` from that cluster's centroid.

    Iteration stops when no centroid moves by more than `tolerance`. Convergence is guaranteed, since each
    update reduces the within-cluster variance and the number of possible assignments is finite.
    """
    exposures = materialize(
        _sum_exposure_by_category(positions, equity_classes), "fund-profiles"
    )
    main_category_counts = (
        exposures.selectExpr(
            "main_category", "explode(map_keys(by_category)) AS category"
        )
        .groupBy("category")
        .agg(expr("count_if(category = main_category)").alias("funds"))
    )
    ranked_categories = [
        row.category
        for row in sorted(
            main_category_counts.collect(), key=lambda row: (-row.funds, row.category)
        )
    ]
    categories = _typed_literal(ranked_categories, "array<string>")
    weights = transform(
        categories,
        lambda name: coalesce(col("by_category")[name], lit(0)) / col("total"),
    )
    profiles = exposures.withColumn("profile", weights)

    cluster_no = (
        least(array_position(categories, col("main_category")), lit(clusters)).cast(
            "int"
        )
        - 1
    )
    centroids = _means(profiles, cluster_no)
    while True:
        previous = _reseed_empty_clusters(profiles, centroids, clusters)
        cluster_no = array_min(_centroid_distances(previous))["cluster_no"]
        centroids = _means(profiles, cluster_no)
        if all(
            math.dist(centroid, previous[cluster_id]) <= tolerance
            for cluster_id, centroid in centroids.items()
        ):
            break
    assigned_distance = F.filter(
        _centroid_distances(centroids),
        lambda entry: entry["cluster_no"] == col("cluster_no"),
    )
    return profiles.withColumn("cluster_no", cluster_no).select(
        "fund_name",
        "main_category",
        "cluster_no",
        assigned_distance[0]["distance"].alias("distance"),
    )
