"""Exact ranks and medians for groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, spark_partition_id

from fundtally.sources.scratch import materialize


def compute_cumulative_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return cumulative row counts for each group and distinct value of `value_col`.

    `ties` counts the group's rows with that value, `below` those with a smaller value and `total` all rows.
    Rows are counted per value, then range-partitioned into similarly sized partitions. Running totals
    are computed within each partition, so only one count per partition is summed across a group.
    """
    counts = df.groupBy(*group_cols, value_col).agg(count("*").alias("ties"))
    # Range boundaries are sampled, so materialize to give both downstream reads the same partition IDs.
    partitioned = materialize(
        counts.repartitionByRange(*group_cols, value_col).withColumn(
            "slice", spark_partition_id()
        ),
        "value-slices",
    )
    running_window = Window.partitionBy(*group_cols).orderBy("slice")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(*group_cols, "slice")
        .agg(F.sum("ties").alias("size"))
        .select(
            *group_cols,
            "slice",
            (F.sum("size").over(running_window) - col("size")).alias("offset"),
            F.sum("size").over(group_window).alias("total"),
        )
    )
    running_count = F.sum("ties").over(
        Window.partitionBy(*group_cols, "slice").orderBy(value_col)
    )
    return partitioned.join(offsets, [*group_cols, "slice"]).select(
        *group_cols,
        value_col,
        "ties",
        (col("offset") + running_count - col("ties")).alias("below"),
        "total",
    )


def compute_medians(
    cumulative_counts: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's exact `median` from `compute_cumulative_counts`, averaging the middle two for even counts."""
    return (
        cumulative_counts.filter("2 * below <= total AND total <= 2 * (below + ties)")
        .groupBy(*group_cols)
        .agg(avg(value_col).alias("median"))
    )
