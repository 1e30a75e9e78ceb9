"""Monthly ranking of funds by return, updated incrementally from a position stream."""

from pyspark.sql import DataFrame

from fundtally.operators import performance
from fundtally.operators.prices import month_prices
from fundtally.sources.scratch import materialize
from fundtally.streaming.maintained_table import MaintainedTable


def maintain_leader_board(
    position_stream: DataFrame, quotes_df: DataFrame, folder: str, top_n: int = 3
) -> DataFrame:
    """Process new positions since the checkpoint in `folder` and return the funds in each month's `top_n` ranks.

    The state table stores unrounded subtotals, so funds with identical positions tie regardless of
    how their rows were split across micro-batches.
    """
    prices_df = materialize(month_prices(quotes_df), "month-prices")

    def summarise_batch(batch_df: DataFrame) -> DataFrame:
        return performance.compute_fund_subtotals(batch_df, prices_df)

    def rank_funds(subtotals_df: DataFrame) -> DataFrame:
        returns_df = performance.with_return(
            performance.values_from_subtotals(subtotals_df)
        )
        return performance.rank_top_funds(
            returns_df.filter("rate_of_return IS NOT NULL"), top_n
        )

    schema_ddl = "report_year int, report_month int, fund_name string, return_rank int, rate_of_return double"
    return MaintainedTable(
        folder,
        schema_ddl,
        summarise_batch,
        performance.merge_fund_subtotals,
        rank_funds,
    ).catch_up(position_stream)
