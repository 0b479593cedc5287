"""Starting file-source streams and running them to the end of the available input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortkit.sources.schemas import TABLE_SCHEMAS


def landing_stream(
    spark: SparkSession, landing_dir: str, table: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Parquet files arriving in ``landing_dir`` as a stream, typed as ``table``.

    Each micro-batch takes at most ``max_files_per_trigger`` new files; the
    list of files in every batch is logged in the checkpoint before the batch
    runs, so a restarted query neither skips nor repeats a file.
    """
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


def run_until_caught_up(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    name: str | None = None,
    output_mode: str = "append",
) -> None:
    """Process every file available now in micro-batches, then stop.

    Scheduling this regularly gives an incremental job that resumes from
    ``checkpoint_dir`` each time; the same function works with a
    processing-time trigger for an always-on stream.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch).option("checkpointLocation", checkpoint_dir)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name or ''} failed: {query.exception()}")
