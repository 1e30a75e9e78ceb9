"""Archive raw files from the drop folder in the store's `feed_files` table for use by the feed checks."""

from pyspark.sql import DataFrame

from fundtally.errors import InvalidSettingsError
from fundtally.sources.drop_folder import Arrivals
from fundtally.sources.parquet_layout import is_stream_output
from fundtally.sources.partitions import append_new_keys
from fundtally.sources.stores import FolderStore
from fundtally.streaming.arrivals import process_arrivals


def archive_files(
    store: FolderStore,
    rules_df: DataFrame,
    source_path: str,
    max_files_per_batch: int | None = None,
) -> None:
    """Append each file in `source_path` to `feed_files` exactly once, and overwrite `feed_rules` with `rules_df`."""
    archive_path = store.path("feed_files")
    if is_stream_output(store.spark, archive_path):
        raise InvalidSettingsError(
            f"{archive_path} has the log of a file sink, which would hide all that is added to it"
        )
    store.replace("feed_rules", rules_df)

    def archive_batch(arrivals: Arrivals) -> None:
        append_new_keys(arrivals.contents(), archive_path, ["file_name"])

    process_arrivals(
        store.spark,
        source_path,
        f"{store.location}/feed_files.checkpoint",
        archive_batch,
        max_files_per_batch,
    )
