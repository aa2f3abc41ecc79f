"""Helpers for reading staged rows as a stream and for starting and replaying streaming queries."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from deedmart.runtime import scratch_scope
from deedmart.schemas import STAGING, to_ddl

# By default the file source ignores files more than a week older than the newest one. Copies of
# old exports keep their original modification times and must still be loaded.
FILE_SOURCE_OPTIONS = {"maxFileAge": "36500d"}


def stream_staged_rows(
    spark: SparkSession, folder: str, extra_columns: Sequence[str] = (), **options: str
) -> DataFrame:
    """Stream the Parquet files in ``folder`` with the staging schema plus any extra string columns.

    ``options`` are passed to Spark's file source; use ``maxBytesPerTrigger`` to split a backlog
    into micro-batches.
    """
    schema = to_ddl({**STAGING, **dict.fromkeys(extra_columns, "string")})
    reader = spark.readStream.schema(schema).options(
        **{**FILE_SOURCE_OPTIONS, **options}
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def start_stream(
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], object],
    checkpoint_location: str,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``handle_batch``, resuming from its checkpoint.

    Scratch tables created by a batch are removed when the batch ends.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            handle_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.start(outputMode=output_mode, checkpointLocation=checkpoint_location)


def replay(
    df: DataFrame,
    arrival_order: str,
    deliver: Callable[[DataFrame], object],
    start: Callable[[], StreamingQuery],
) -> None:
    """Replay stored rows through a stream in two runs: the earliest arrivals, then the backlog.

    ``deliver`` writes rows to the source of the query that ``start`` launches. The two runs share
    only the checkpoint, as with any restart.
    """
    earliest = df.agg(F.min(arrival_order)).collect()[0][0]
    is_earliest = col(arrival_order).eqNullSafe(earliest)
    for batch_df in (df.where(is_earliest), df.where(~is_earliest)):
        deliver(batch_df)
        start().awaitTermination()
