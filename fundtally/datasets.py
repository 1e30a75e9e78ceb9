"""A store's tables and the derived DataFrames that most queries build on."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fundtally.operators import feeds, performance, prices, reconciliation
from fundtally.sources.scratch import new_scratch_path
from fundtally.sources.stores import check_destinations, open_store


class Datasets:
    """Lazy DataFrames over the store at `location`. Only the tables that are accessed need to exist."""

    def __init__(self, spark: SparkSession, location: str):
        self.store = open_store(spark, location)

    def destination(self, path: str | None, label: str) -> str:
        """Return `path` after checking that it does not overlap the store, or a new scratch path if it is None."""
        if path is None:
            return new_scratch_path(self.store.spark, label)
        check_destinations(self.store, path)
        return path

    @cached_property
    def positions(self) -> DataFrame:
        return self.store.position_table().read()

    @cached_property
    def files(self) -> DataFrame:
        return self.store.read("feed_files")

    @cached_property
    def rules(self) -> DataFrame:
        return self.store.read("feed_rules")

    @cached_property
    def equity_reference(self) -> DataFrame:
        return self.store.read("equity_reference")

    @cached_property
    def bond_reference(self) -> DataFrame:
        return self.store.read("bond_reference")

    @cached_property
    def quotes(self) -> DataFrame:
        return prices.combine_quotes(
            self.store.read("bond_prices"), self.store.read("equity_prices")
        )

    @cached_property
    def month_prices(self) -> DataFrame:
        return prices.month_prices(self.quotes)

    @cached_property
    def break_details(self) -> DataFrame:
        return reconciliation.break_details(self.positions, self.month_prices)

    @cached_property
    def returns(self) -> DataFrame:
        return performance.compute_fund_returns(self.positions, self.month_prices)

    @cached_property
    def offered_positions(self) -> DataFrame:
        return feeds.offered_positions(self.files, self.rules)
