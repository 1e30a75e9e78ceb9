"""Queries that publish CSV reports and return the published rows or their totals."""

from pyspark.sql import DataFrame, SparkSession

from fundtally.datasets import Datasets
from fundtally.jobs import reports, statements
from fundtally.operators import performance, reconciliation
from fundtally.settings import ReportSettings
from fundtally.sources.csv_reports import publish_report


def pricing_reconciliation_report(
    spark: SparkSession, store: str, destination: str | None = None
) -> DataFrame:
    """Publish price breaks: each fund's price minus the end-of-month reference price."""
    data = Datasets(spark, store)
    breaks = reconciliation.compute_price_breaks(data.positions, data.month_prices)
    return publish_report(
        breaks, data.destination(destination, "pricing-reconciliation")
    )


def top_performing_fund_report(
    spark: SparkSession, store: str, destination: str | None = None
) -> DataFrame:
    """Publish the fund with the highest rate of return in each month."""
    data = Datasets(spark, store)
    return publish_report(
        performance.build_top_fund_report(data.returns),
        data.destination(destination, "top-performing-fund"),
    )


def monthly_report_job(
    spark: SparkSession, store: str, destination: str | None = None
) -> DataFrame:
    """Publish the reconciliation and top fund reports in one run and return monthly control totals."""
    output_dir = Datasets(spark, store).destination(destination, "reports")
    settings = ReportSettings(
        store,
        f"{output_dir}/pricing_reconciliation",
        f"{output_dir}/top_performing_fund",
    )
    return reports.run_reports(spark, settings)


def fund_break_statements(
    spark: SparkSession, store: str, destination: str | None = None
) -> DataFrame:
    """Export one file of material breaks per fund and return each file's totals."""
    data = Datasets(spark, store)
    exported = statements.export_statements(
        data.break_details, data.destination(destination, "statements")
    )
    return statements.summarise_statements(exported)
