"""Helpers for streaming files from a folder and replaying stored data through a streaming job in rounds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from smelthouse.sources.archive import unpack_archive
from smelthouse.sources.deliveries import Delivery, build_file_stream_reader
from smelthouse.storage.locations import Location
from smelthouse.storage.scratch import new_scratch_folder
from smelthouse.storage.splits import PartitionSpec

FILES_PER_BATCH = 10_000
NUM_REPLAY_ROUNDS = 3


def read_parquet_stream(
    folder: Location, schema: StructType, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files that land anywhere under ``folder``."""
    folder.make_folder()
    return (
        build_file_stream_reader(folder.spark, files_per_batch)
        .schema(schema)
        .parquet(folder.path)
    )


def run_available_now(*writers: DataStreamWriter) -> None:
    """Start the streaming queries from their checkpoints, process all available data, and stop them."""
    queries = []
    try:
        queries.extend(writer.trigger(availableNow=True).start() for writer in writers)
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay_table(
    df: DataFrame,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    num_rounds: int = NUM_REPLAY_ROUNDS,
) -> None:
    """Replay each row of ``df`` once through a streaming job, restarting the job between rounds.

    Rows are assigned round-robin, so the job sees late and duplicate records across restarts.
    """
    folder = new_scratch_folder(df.sparkSession, "replay")
    round_robin = PartitionSpec(
        "wave", F.monotonically_increasing_id() % num_rounds, coarse=True
    )
    staged_folders = round_robin.write(df, folder / "waiting")
    landing_folder = folder / "landed"
    writer = build_writer(read_parquet_stream(landing_folder, df.schema))
    for round_id, staged_folder in staged_folders.items():
        staged_folder.move_to(landing_folder / round_id)
        run_available_now(writer)


def replay_archive(
    archive_df: DataFrame, round_expr: Column, run_job: Callable[[Delivery], None]
) -> None:
    """Deliver the archived CSV files in rounds, with one rename per round, and call ``run_job`` after each.

    ``round_expr`` assigns each line one of a few small round numbers, and must be constant within a file.
    """
    folder = new_scratch_folder(archive_df.sparkSession, "replay")
    landing_folder = folder / "landed"
    landing_folder.make_folder()
    for (round_id,) in sorted(archive_df.select(round_expr).distinct().collect()) or [
        (0,)
    ]:
        unpack_archive(
            archive_df.filter(round_expr == round_id), folder / "waiting"
        ).folder.move_to(landing_folder / f"wave-{round_id}")
        run_job(Delivery(landing_folder, in_waves=True))
