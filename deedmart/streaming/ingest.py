"""Incrementally load staging and refresh the warehouse as files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from deedmart.operators.lookup import broadcast_if_small
from deedmart.plans.chain import Delivery, refresh_and_validate
from deedmart.plans.load import ALL_TEXT, RowFormat, load_lines
from deedmart.runtime import cached
from deedmart.schemas import LANDED_FILE
from deedmart.sources.export_files import stream_file_lines, with_positions
from deedmart.sources.landing_zone import LandingZone
from deedmart.sources.warehouse import Warehouse
from deedmart.streaming.runner import FILE_SOURCE_OPTIONS, start_stream


def load_stream(
    zone: LandingZone,
    source: str,
    every: str | None = None,
    row_format: RowFormat = ALL_TEXT,
    **options: str,
) -> StreamingQuery:
    """Load each CSV file arriving in ``source`` into ``zone`` exactly once.

    Files already committed to the zone are skipped, which covers retried batches, lost checkpoints
    and files ingested by the batch loader. Spark's file source reads each path only once, so use
    the batch loader for new content at a path the stream has already processed.
    """

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        loaded_files = broadcast_if_small(zone.committed_files())
        new_lines = with_positions(batch_df).join(
            loaded_files, [*LANDED_FILE], "left_anti"
        )
        load_lines(zone, new_lines, row_format)

    lines = stream_file_lines(zone.spark, source, **{**FILE_SOURCE_OPTIONS, **options})
    zone.ensure_table(row_format.columns)
    return start_stream(lines, load_batch, f"{zone.root}/stream_progress", every)


def refresh_stream(
    warehouse: Warehouse, staged: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Refresh and validate the warehouse for each micro-batch of the ``staged`` stream.

    Rows are deduplicated against the fact table, so the query is stateless and detects duplicates
    however late they arrive. Failed checks are recorded without stopping the stream.
    """

    def refresh_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            refresh_and_validate(warehouse, batch_df, Delivery("stream", str(batch_id)))

    projected_df = staged.select(*warehouse.layout.staged_columns)
    return start_stream(
        projected_df, refresh_batch, f"{warehouse.folder}/stream_progress", every
    )
