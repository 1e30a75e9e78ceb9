"""Expansion of rows with counts back into duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fundtally.session import get_shuffle_partitions

_COPIES_PER_ROW = 1000


def explode_copies(row_counts: DataFrame) -> DataFrame:
    """Repeat each row `copies` times. Large counts are split into batches and repartitioned first to avoid skew."""
    return (
        row_counts.withColumn(
            "left_over", expr(f"explode(sequence(copies, 1, -{_COPIES_PER_ROW}))")
        )
        .repartition(get_shuffle_partitions(row_counts.sparkSession))
        .withColumn(
            "copy", expr(f"explode(sequence(1, least(left_over, {_COPIES_PER_ROW})))")
        )
        .drop("copies", "left_over", "copy")
    )
