"""Materialise narrow side tables of per-row results and join them back to the wide source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, struct, xxhash64

from fundtally.operators.joins import salted_lookup_join
from fundtally.sources.scratch import materialize_with_metrics

BROADCAST_ROWS_SETTING = "spark.fundtally.llm.broadcastRows"

_BROADCAST_ROWS = 500_000


def _materialise_and_check_size(df: DataFrame, label: str) -> tuple[DataFrame, bool]:
    """Return the materialised DataFrame and whether its row count is within the broadcast threshold."""
    materialised, metrics = materialize_with_metrics(df, label, number="count(*)")
    return materialised, metrics.number <= int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(_BROADCAST_ROWS))
    )


def materialise_side_table(df: DataFrame, label: str) -> DataFrame:
    """Materialise a DataFrame of a few fixed-width columns for joining to documents.

    Rows are counted during the write. Tables of up to `spark.fundtally.llm.broadcastRows` rows are
    broadcast to avoid shuffling the texts. Larger tables use a shuffle join, where adaptive query
    execution (AQE) splits skewed keys. The join result is the same either way.
    """
    materialised, can_broadcast = _materialise_and_check_size(df, label)
    return broadcast(materialised) if can_broadcast else materialised


def join_on_content_hash(
    df: DataFrame, side_table: DataFrame, hash_column: str, label: str
) -> DataFrame:
    """Left-join `df` to a side table (see `materialise_side_table`) on a content hash.

    A shuffle join would send all rows with the same hash to one task, and they compress too well for
    AQE to detect the skew. The join key is therefore salted when the table is too large to broadcast.
    """
    lookup, can_broadcast = _materialise_and_check_size(side_table, label)
    return (
        df.join(broadcast(lookup), hash_column, "left")
        if can_broadcast
        else salted_lookup_join(df, lookup, [hash_column], "left")
    )


def document_key(docs: DataFrame, id_column: str, text_column: str) -> Column:
    """Build a join key that identifies a document even if its id is null or shared with a different text."""
    return struct(
        docs[id_column].alias("id"), xxhash64(docs[text_column]).alias("text_hash")
    )
