"""Tests that the cost of a batch scales with its size, not with the number of files in the drop folder."""

from unittest.mock import patch

import pytest
from fundtally.sources import drop_folder
from tests.builders import write_drop_file, make_file_text


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "drop")


def test_lists_skipped_files_without_per_file_jvm_calls(spark, folder):
    for name in (
        *(f"{i}.csv" for i in range(300)),
        "_hidden.csv",
        ".0.csv.crc",
        "_folder/inner.csv",
    ):
        write_drop_file(folder, name, make_file_text())
    write_drop_file(folder, "empty.csv", "")
    client = spark.sparkContext._gateway._gateway_client
    with patch.object(
        client, "send_command", wraps=client.send_command
    ) as send_command_spy:
        skipped_files = drop_folder.list_skipped_files(spark, folder)
    assert {file.name for file in skipped_files} == {"_hidden.csv", "empty.csv"}
    assert (
        sum(call.args[0].startswith("c\n") for call in send_command_spy.call_args_list)
        < 100
    )
