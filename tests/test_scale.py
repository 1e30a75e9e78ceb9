"""Tests for plan properties that matter on a cluster: pruning, data skew and shared scratch space."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import Mock, patch
from urllib.parse import unquote, urlsplit

import pytest
from pyspark.sql.functions import least, lit, spark_partition_id

from fundtally.errors import InvalidSettingsError
from fundtally.jobs.statements import sort_material_breaks
from fundtally.operators import joins
from fundtally.operators.joins import join_in_blocks, salted_lookup_join
from fundtally.operators.performance import compute_fund_returns
from fundtally.operators.prices import month_prices
from fundtally.plans.estimates import position_anomaly_scores
from fundtally.plans.performance import top_performing_fund
from fundtally.plans.reports import monthly_report_job
from fundtally.session import session_settings
from fundtally.sources import scratch
from fundtally.sources.partitions import build_month_filter
from fundtally.sources.position_table import copy_positions
from tests.builders import make_position, make_positions_df, make_quotes_df
from tests.comparison import assert_rows_equal, get_physical_plan, collect_rows

# Simulate gigabyte-scale behaviour on kilobytes of data: Spark stops broadcasting and splits skewed partitions.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "32",
}


def test_ranking_prunes_columns_and_limits_before_shuffle(spark, small_store):
    plan = get_physical_plan(top_performing_fund(spark, small_store))
    read_schemas = "".join(re.findall(r"ReadSchema: .*", plan))
    assert (
        "quantity" in read_schemas
        and "security_name" not in read_schemas
        and "market_value" not in read_schemas
    )
    assert re.search(r"rank\(.*\), 1, Partial", plan)


def test_month_filter_prunes_position_partitions(spark, tmp_path):
    table = copy_positions(
        make_positions_df(spark, make_position()), str(tmp_path / "positions")
    )
    march = table.read().filter(build_month_filter([(2024, 3)]))
    assert re.search(
        r"PartitionFilters: .*report_month#\d+ = 3", get_physical_plan(march)
    )


def test_skewed_instrument_triggers_adaptive_skew_join(spark):
    positions = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "concat('F', id) AS fund_name",
        "'Equities' AS financial_type",
        "concat('S', if(id % 3 = 0, 0, id % 1000)) AS symbol",
        "string(NULL) AS security_identifier",
        *(
            f"{value} AS {name}"
            for name, value in (("quantity", "1D"), ("realised_pl", "0D"))
        ),
        "2024 AS report_year",
        "3 AS report_month",
    )
    quotes = make_quotes_df(
        spark, *(("2024-03-28", f"S{i}", 10.0) for i in range(1000))
    )
    with session_settings(spark, LARGE_SCALE_CONF):
        returns = compute_fund_returns(positions, month_prices(quotes))
        assert returns.toArrow().num_rows == 60_000
        assert "skew=true" in get_physical_plan(returns)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_distributes_hot_keys_without_changing_join_result(spark, how):
    skewed = spark.range(0, 900_000, numPartitions=16).selectExpr(
        "array(7, NULL, id)[int(id % 3)] AS key"
    )
    lookup = spark.range(-1, 500).selectExpr("nullif(id, -1) AS key", "id * 2 AS value")
    with session_settings(
        spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        joined = salted_lookup_join(skewed, lookup, ["key"], how)
        partition_sizes = [
            count
            for _, count in collect_rows(joined.groupBy(spark_partition_id()).count())
        ]
        checksum = ("count(*)", "sum(hash(*))")
        assert_rows_equal(
            joined.selectExpr(*checksum),
            collect_rows(skewed.join(lookup, "key", how).selectExpr(*checksum)),
        )
    assert max(partition_sizes) < 300_000 / 3


@pytest.mark.parametrize("shuffled", [False, True])
def test_salting_distributes_hot_key_from_single_input_partition(spark, shuffled):
    skewed = spark.range(0, 1_600_000, numPartitions=8).selectExpr(
        "if(id < 200000, 7, id) AS key"
    )
    with session_settings(
        spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        joined = salted_lookup_join(
            skewed.repartition("key") if shuffled else skewed,
            spark.range(10).toDF("key"),
            ["key"],
        )
        partition_sizes = [
            count
            for _, count in collect_rows(joined.groupBy(spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 200_000 and max(partition_sizes) < 200_000 / 3
    assert (
        bool(re.search(r"xxhash64\(key#\d+L, 42\) ASC", get_physical_plan(joined)))
        == shuffled
    )


def test_monthly_report_detects_hot_keys_once(spark, small_store):
    with session_settings(spark, LARGE_SCALE_CONF), patch.object(
        joins, "_hot_keys", wraps=joins._hot_keys
    ) as spy:
        monthly_report_job(spark, small_store)
    assert spy.call_count == 1


def test_anomaly_scoring_joins_positions_once(spark, small_store):
    with session_settings(spark, LARGE_SCALE_CONF), patch.object(
        joins, "_hot_keys", wraps=joins._hot_keys
    ) as spy:
        plan = get_physical_plan(position_anomaly_scores(spark, small_store))
    assert (
        spy.call_count == 1
        and len(re.findall(r"ReadSchema: .*market_value", plan)) == 1
    )


def test_statement_sort_distributes_skewed_fund_across_partitions(spark):
    details = spark.range(30_000).selectExpr(
        "concat('F', if(id % 2 = 0, 0, id % 100)) AS fund_name",
        "concat('S', if(id % 4 = 0, 0, id)) AS instrument_id",
        "2024 AS report_year",
        "3 AS report_month",
        "1D AS ref_price",
        "1D AS price_break",
    )
    with session_settings(spark, LARGE_SCALE_CONF):
        partition_sizes = [
            count
            for _, count in collect_rows(
                sort_material_breaks(details).groupBy(spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 2 * 30_000 / 32


def test_block_join_distributes_hot_key_pairs_across_partitions(spark):
    skewed = spark.range(1000).withColumn("key", least("id", lit(0)))
    with session_settings(spark, LARGE_SCALE_CONF):
        pairs = join_in_blocks(
            skewed, skewed.withColumnRenamed("id", "partner"), ["key"], member="partner"
        )
        partition_sizes = [
            count
            for _, count in collect_rows(pairs.groupBy(spark_partition_id()).count())
        ]
    assert (
        sum(partition_sizes) == 1000 * 1000
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_scratch_uses_shared_folder_and_cleans_up_private_files(spark):
    def write_scratch_files(label: str) -> list[Path]:
        return [
            Path(unquote(urlsplit(uri).path))
            for uri in scratch.materialize(spark.range(1), label).inputFiles()
        ]

    retained_files = write_scratch_files("kept")
    with scratch.private_scratch(spark):
        private_files = write_scratch_files("private")
        with ThreadPoolExecutor() as pool:
            retained_files += pool.submit(write_scratch_files, "elsewhere").result()
    shared_folder = urlsplit(scratch.get_shared_folder(spark)).path
    assert all(
        path.is_relative_to(shared_folder) for path in retained_files + private_files
    )
    assert retained_files and all(map(Path.exists, retained_files))
    assert private_files and not any(map(Path.exists, private_files))


def test_scratch_does_not_fall_back_to_local_folder_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(InvalidSettingsError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(mock_spark)
