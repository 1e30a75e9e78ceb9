"""End-to-end CLI tests, from the drop folder to the published reports."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fundtally.cli import JOB_FAILED, SETTINGS_REFUSED, main
from fundtally.datasets import Datasets
from fundtally.jobs.late_prices import read_reconciliation
from fundtally.plans.catalogue import QUERIES
from tests.builders import (
    add_rows,
    make_bond_line,
    list_data_files,
    write_drop_file,
    make_equity_line,
    make_file_text,
    make_position,
    make_positions_df,
    write_store,
)
from tests.comparison import assert_rows_equal

pytestmark = pytest.mark.usefixtures("spark")

QUOTES = [("11/1/2024", "AAA", 8.0), ("11/29/2024", "AAA", 10.0)]


def read_published_lines(folder) -> list[str]:
    return sorted(
        line
        for path in list_data_files(folder)
        for line in path.read_text().splitlines()[1:]
    )


@pytest.fixture
def config(tmp_path) -> str:
    folders = (
        "store",
        "source",
        "checkpoint",
        "reconciliation_report",
        "top_fund_report",
    )
    (tmp_path / "jobs.toml").write_text(
        "".join(f"{name} = '{tmp_path / name}'\n" for name in folders)
    )
    add_rows(tmp_path / "store", "equity_prices", QUOTES)
    add_rows(tmp_path / "store", "bond_prices", [])
    write_drop_file(
        tmp_path / "source",
        "Magnum.30-11-2024.csv",
        make_file_text(make_equity_line("AAA", 10.5), make_bond_line("XB01")),
    )
    return str(tmp_path / "jobs.toml")


def test_close_publishes_reports_and_rerun_reflects_correction(tmp_path, config):
    assert main(["close", "--config", config]) == 0
    assert read_published_lines(tmp_path / "reconciliation_report") == [
        "Magnum,Equities,AAA,2024,11,0.5"
    ]
    assert read_published_lines(tmp_path / "top_fund_report") == ["2024,11,Magnum,0.25"]

    write_drop_file(
        tmp_path / "fixes",
        "Magnum.30-11-2024 fixed.csv",
        make_file_text(make_equity_line("AAA", 10)),
        hours=1,
    )
    assert (
        main(
            [
                "merge",
                "-c",
                config,
                "--source",
                f"{tmp_path}/fixes",
                "--quarantine",
                f"{tmp_path}/held",
            ]
        )
        == 0
    )
    assert main(["close", "--config", config]) == 0
    assert read_published_lines(tmp_path / "reconciliation_report") == [
        "Magnum,Equities,AAA,2024,11,0.0"
    ]


def test_header_check_query_reports_on_archived_files(tmp_path, config):
    write_drop_file(tmp_path / "source", "Notes [old].csv", "nothing new")
    write_drop_file(tmp_path / "source", "_blank.csv", "")
    assert main(["archive", "--config", config]) == 0
    assert (
        main(
            [
                "query",
                "--config",
                config,
                "--name",
                "feed_header_check",
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    report_lines = read_published_lines(tmp_path / "out")
    assert report_lines == [
        "Magnum.30-11-2024.csv,ok,ISIN,8,2",
        "Notes [old].csv,unrecognised,,1,0",
        "_blank.csv,empty,,0,0",
    ]


def test_loaded_reference_data_can_be_exported_as_parquet(spark, tmp_path):
    raw_store = write_store(tmp_path / "raw", equity_prices=QUOTES * 2)
    store_args = ["--store", f"{tmp_path}/master"]
    assert (
        main(
            [
                "load-reference",
                *store_args,
                "--source",
                raw_store,
                "--quarantine",
                f"{tmp_path}/held",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "query",
                *store_args,
                "--name",
                "eom_and_bom_pricing",
                "--output",
                f"{tmp_path}/out.parquet",
            ]
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out.parquet"), [(2024, 11, "AAA", 10.0, 8.0)]
    )


def test_reconcile_refreshes_incrementally_from_since_date(spark, tmp_path):
    store = write_store(
        tmp_path / "store",
        fund_positions=[make_position(month=(2024, 11))],
        equity_prices=QUOTES[:1],
    )
    command = ["reconcile", "--store", store, "--destination", f"{tmp_path}/table"]
    assert main(command) == 0
    add_rows(store, "equity_prices", QUOTES[1:])
    assert main([*command, "--since", "2024-11-15"]) == 0
    assert read_reconciliation(spark, f"{tmp_path}/table").first().price_break == 0


def test_appends_and_summarises_holdings_after_add_column(
    spark, tmp_path, config, capsys
):
    write_drop_file(
        tmp_path / "source",
        "Magnum.31-12-2024.csv",
        make_file_text(make_equity_line("BBB") + ",desk 7"),
    )
    assert (
        main(
            ["add-column", "-c", config, "--name", "account", "--after", "market_value"]
        )
        == 0
    )
    assert main(["append", "-c", config, "--quarantine", f"{tmp_path}/held"]) == 0
    stored_df = Datasets(spark, f"{tmp_path}/store").positions.select(
        "symbol", "account"
    )
    assert_rows_equal(stored_df, [("AAA", None), (None, None), ("BBB", "desk 7")])
    assert (
        main(
            [
                "summarise",
                "-c",
                config,
                "--destination",
                f"{tmp_path}/sketches",
                "--since",
                "2024-11-30",
            ]
        )
        == 0
    )
    assert "|2024|12|1|1|3|3|" in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize("layout", ["flat folder", "single file"])
@pytest.mark.parametrize("command", ["ingest", "close", "append", "merge"])
def test_load_preserves_unpartitioned_parquet_history(
    spark, tmp_path, config, command, layout
):
    history = [make_position(month=(2024, month)) for month in (3, 4, 5)]
    add_rows(
        tmp_path / ("store" if layout == "flat folder" else "export"),
        "fund_positions",
        history,
    )
    if layout == "single file":
        arrow_table = pq.read_table(tmp_path / "export" / "fund_positions.parquet")
        pq.write_table(arrow_table, tmp_path / "store" / "fund_positions.parquet")
    assert main([command, "-c", config, "--quarantine", f"{tmp_path}/held"]) == 0
    positions = Datasets(spark, f"{tmp_path}/store").positions
    assert_rows_equal(positions.filter("fund_name = 'Alder'"), history)
    assert spark.read.parquet(f"{tmp_path}/store/fund_positions.parquet").count() == 5


def test_ingest_preserves_rows_and_extra_columns_of_differently_partitioned_history(
    spark, tmp_path, config
):
    history = make_positions_df(
        spark, make_position(), make_position("Birch")
    ).selectExpr("*", "'desk 7' AS account")
    history.write.partitionBy("report_year").parquet(
        f"{tmp_path}/store/fund_positions.parquet"
    )
    assert main(["ingest", "-c", config]) == 0
    stored_df = Datasets(spark, f"{tmp_path}/store").positions.select(
        "fund_name", "account"
    )
    assert_rows_equal(
        stored_df,
        [("Alder", "desk 7"), ("Birch", "desk 7"), ("Magnum", None), ("Magnum", None)],
    )


def test_reads_and_writes_reject_files_outside_month_partitions(tmp_path, config):
    assert main(["ingest", "-c", config]) == 0
    add_rows(tmp_path / "store", "fund_positions", [make_position()])
    files_before = list_data_files(tmp_path)
    assert (
        main(["report", "-c", config])
        == main(["ingest", "-c", config])
        == SETTINGS_REFUSED
    )
    assert list_data_files(tmp_path) == files_before


def test_refresh_persists_complete_change_log(spark, tmp_path):
    positions = [make_position(f"F{i}", month=(2024, 11)) for i in range(75)]
    store = write_store(
        tmp_path / "store", fund_positions=positions, equity_prices=QUOTES[:1]
    )
    command = ["reconcile", "--store", store, "--destination", f"{tmp_path}/table"]
    assert main(command) == 0
    add_rows(store, "equity_prices", QUOTES[1:])
    assert (
        main([*command, "--since", "2024-11-15", "--output", f"{tmp_path}/changes"])
        == 0
    )
    (change_log_path,) = (tmp_path / "table" / "_changes").iterdir()
    assert (
        len(read_published_lines(tmp_path / "changes"))
        == spark.read.parquet(str(change_log_path)).count()
        == 75
    )


def test_append_with_progress_tracking_reads_only_new_files(tmp_path, config):
    command = [
        "append",
        "-c",
        config,
        "--quarantine",
        f"{tmp_path}/held",
        "--output",
        f"{tmp_path}/out",
    ]
    command += ["--progress", f"{tmp_path}/progress"]
    assert main(command) == 0
    write_drop_file(
        tmp_path / "source",
        "Magnum.31-12-2024.csv",
        make_file_text(make_equity_line("BBB")),
        hours=1,
    )
    assert main(command) == 0
    assert read_published_lines(tmp_path / "out") == ["Magnum.31-12-2024.csv,1,0,0,0"]


def test_onboards_fund_and_withdraws_file(spark, tmp_path, config):
    Path(tmp_path, "rules.csv").write_text(
        "fund_name,date_format\nMagnum,dd-MM-yyyy\nYew,\n"
    )
    Path(tmp_path, "faulty.txt").write_text("Magnum.30-11-2024.csv\n")
    common_args = ["-c", config, "--rules", f"{tmp_path}/rules.csv"]
    write_drop_file(
        tmp_path / "source", "Yew.20241130.csv", make_file_text(make_equity_line("BBB"))
    )
    assert main(["ingest", *common_args]) == main(["onboard", *common_args]) == 0
    write_drop_file(
        tmp_path / "source",
        "Yew.20241231.csv",
        make_file_text(make_equity_line("CCC")),
        hours=1,
    )
    assert (
        main(["ingest", *common_args])
        == main(["withdraw", "-c", config, "--files", f"{tmp_path}/faulty.txt"])
        == 0
    )
    assert_rows_equal(
        Datasets(spark, f"{tmp_path}/store").positions.select("symbol"),
        [("BBB",), ("CCC",)],
    )


def test_failed_job_returns_non_zero_exit_code(tmp_path, config):
    write_drop_file(tmp_path / "source", "Nobody.30-11-2024.csv", make_file_text())
    assert main(["ingest", "--config", config, "--strict"]) == JOB_FAILED
    assert (
        main(["report", "--config", config, "--store", f"{tmp_path}/nowhere"])
        == JOB_FAILED
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["report", "--store", "anywhere"],
        ["report", "--config", "missing.toml"],
        ["query", "--store", "anywhere", "--name", "no_such_query"],
        [
            "query",
            "--store",
            "anywhere",
            "--name",
            "fund_performance",
            "--destination",
            "somewhere",
        ],
        [
            "summarise",
            "--store",
            "anywhere",
            "--destination",
            "somewhere",
            "--since",
            "yesterday",
        ],
        ["ingest", "--store", "a", "--source", "b", "--checkpoint", "b/inside"],
        [
            "ingest",
            "--store",
            "a",
            "--source",
            "b",
            "--checkpoint",
            "c",
            "--max-files-per-batch",
            "0",
        ],
    ],
)
def test_rejects_invalid_settings(arguments):
    assert main(arguments) == SETTINGS_REFUSED


@pytest.mark.parametrize(
    "text",
    ["stroe = 'x'", "strict = 'yes'", "[spark]\nspark.master = 'yarn'", "store = "],
)
def test_rejects_invalid_config_file(tmp_path, text):
    (tmp_path / "jobs.toml").write_text(text)
    arguments = [
        "query",
        "--config",
        str(tmp_path / "jobs.toml"),
        "--store",
        "anywhere",
        "--name",
        "fund_performance",
    ]
    assert main(arguments) == SETTINGS_REFUSED


def test_every_query_is_listed_with_a_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()
