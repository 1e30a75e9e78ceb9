"""Incremental table maintenance for streams with arbitrarily late data.

Unbounded lateness rules out a watermark, so a streaming aggregation would keep every key in the
executors' state store indefinitely. State is instead persisted in a Parquet table partitioned by
month and, optionally, by bucket. Each micro-batch is reduced to a partial aggregate and merged into
the affected state partitions. The output for those months is recomputed, and all other partitions
are neither read nor written.

Each partition's state is double-buffered in two alternating slots, so old versions do not accumulate.
A batch never overwrites the state it starts from, so a run that is interrupted at any point can be
recovered by rerunning it.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, max_by
from pyspark.sql.types import StructType

from fundtally.errors import FundtallyError
from fundtally.schemas import MONTH_KEY
from fundtally.sources.declared_schema import declare_schema
from fundtally.sources.filesystem import exists, make_folder
from fundtally.sources.partitions import (
    MonthColumns,
    build_month_filter,
    overwrite_partitions,
    replace_months,
)
from fundtally.sources.scratch import materialize_with_metrics, private_scratch
from fundtally.streaming.runner import process_batches


@dataclass(frozen=True)
class MaintainedTable:
    """A Parquet table updated incrementally from a stream.

    `folder` holds the output `table`, its state (`balances`) and the `checkpoint`, which must be kept together.

    `summarise` reduces a micro-batch to a partial aggregate, and `merge` combines partial aggregates
    into one with the same schema. `publish` converts the state for a set of months into output rows
    matching the DDL schema in `columns`. All results must include the month columns in `by`.

    When monthly state is large, partial aggregates also have an integer `bucket` column. `subtotal`
    then aggregates the state per bucket, and `publish` receives the months' subtotals instead.
    """

    folder: str
    columns: str
    summarise: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    publish: Callable[[DataFrame], DataFrame]
    by: MonthColumns = MONTH_KEY
    subtotal: Callable[[DataFrame], DataFrame] | None = None

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last call and return the updated table."""
        declare_schema(
            stream.sparkSession, self._table, StructType.fromDDL(self.columns)
        )
        process_batches(stream, self._take_in, f"{self.folder}/checkpoint")
        return self.read(stream.sparkSession)

    def read(self, spark: SparkSession) -> DataFrame:
        schema = StructType.fromDDL(self.columns)
        return spark.read.schema(schema).parquet(self._table).select(*schema.names)

    @property
    def _table(self) -> str:
        return f"{self.folder}/table"

    @property
    def _ledger(self) -> str:
        return f"{self.folder}/balances"

    @property
    def _buckets(self) -> list[str]:
        return ["bucket"] if self.subtotal else []

    @property
    def _part(self) -> str:
        """SQL expression for a row's state partition key. Filtering on it enables partition pruning."""
        return f"concat_ws('/', {', '.join([*self.by, *self._buckets])})"

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id and not exists(spark, self._ledger):
            raise FundtallyError(
                f"the checkpoint in {self.folder} has lost its ledger; start in a new folder"
            )
        make_folder(spark, self._ledger)
        with private_scratch(spark):
            partitions_expr = f"collect_set({self._part})"
            summary_df, metrics = materialize_with_metrics(
                self.summarise(batch), "summary", parts=partitions_expr
            )
            if metrics.parts:
                self._publish(
                    self._merged_into_ledger(summary_df, metrics.parts, batch_id),
                    metrics.parts,
                )

    def _merged_into_ledger(
        self, summary_df: DataFrame, parts: Collection[str], batch_id: int
    ) -> DataFrame:
        """Merge `summary_df` into the given state partitions, then write and return their updated state."""
        state_schema = (
            StructType(summary_df.schema.fields[:])
            .add("batch", "long")
            .add("slot", "integer")
        )

        def read_state(condition: Column) -> DataFrame:
            return (
                summary_df.sparkSession.read.schema(state_schema)
                .parquet(self._ledger)
                .filter(in_partitions(parts) & condition)
            )

        def in_partitions(partition_keys: Collection[str]) -> Column:
            return expr(
                f"{self._part} IN ({', '.join(map(repr, partition_keys))})"
                if partition_keys
                else "false"
            )

        committed_slots_df = (
            read_state(col("batch") < batch_id)
            .groupBy(expr(self._part))
            .agg(max_by("slot", "batch"))
        )
        target_slot = in_partitions(
            [key for key, slot in committed_slots_df.collect() if slot == 0]
        ).cast("int")
        merged_df = self.merge(
            read_state(col("slot") != target_slot)
            .select(summary_df.columns)
            .union(summary_df)
        )
        state_df = merged_df.withColumns(
            {"batch": lit(batch_id).cast("long"), "slot": target_slot}
        )
        overwrite_partitions(state_df, self._ledger, self.by, *self._buckets, "slot")
        return read_state(col("slot") == target_slot).select(summary_df.columns)

    def _publish(self, state_df: DataFrame, parts: Collection[str]) -> None:
        months = {tuple(map(int, key.split("/")[:2])) for key in parts}
        if self.subtotal:
            subtotals_df = self.subtotal(state_df)
            path = f"{self.folder}/subtotals"
            overwrite_partitions(subtotals_df, path, self.by, "bucket")
            all_subtotals_df = state_df.sparkSession.read.schema(
                subtotals_df.schema
            ).parquet(path)
            state_df = all_subtotals_df.filter(build_month_filter(months, self.by))
        replace_months(
            self.publish(state_df).to(StructType.fromDDL(self.columns)),
            self._table,
            months,
            self.by,
        )
