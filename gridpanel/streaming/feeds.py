"""File-source streaming over a table's files, with durable checkpoints for resuming across runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring_index
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from gridpanel.operators.rows import SHUFFLE_PARTITIONS
from gridpanel.session import clone_session
from gridpanel.sources.files import Journal, Location
from gridpanel.sources.listing import Snapshot, list_files, compute_snapshot

# Takes the streaming DataFrame and its checkpoint name, which changes when the stream is reset.
type Consumer = Callable[[DataFrame, str], DataStreamWriter]

MIN_BATCHES = 2
MAX_BATCH_BYTES = 8 << 30
BYTES_PER_STATE_PARTITION = 4 << 20


def read_feed(
    feed_dir: Location, schema: StructType | str, **options: str | int
) -> DataFrame:
    """Stream Parquet files recursively from ``feed_dir``, regardless of file age."""
    reader = feed_dir.spark.readStream.schema(schema).options(**options)
    return reader.options(recursiveFileLookup=True, maxFileAge="36500d").parquet(
        feed_dir.uri
    )


def run_available_now(writer: DataStreamWriter, checkpoint: Location) -> None:
    """Process all data available since the last checkpoint, then stop."""
    query = (
        writer.option("checkpointLocation", checkpoint.uri)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def consume_new_files(
    source: Location,
    schema: StructType | str,
    consumer: Consumer,
    output_dir: Location,
    depends_on: str = "",
) -> None:
    """Stream a table's unprocessed files to a consumer in size-limited micro-batches.

    The checkpoint is stored in ``output_dir`` with the consumer's output, so a later call resumes an
    interrupted run and picks up new files. If a known file is modified or deleted, or
    ``depends_on`` changes, the stream is reset. A new stream stops after its first file and
    restarts from the checkpoint, so recovery failures surface before a long backfill.
    """
    stream_dir, snapshot = _resume_or_init_stream(
        source, output_dir / "_stream", depends_on
    )
    feed_dir = (
        source if source.is_folder() else _split_single_file(source, schema, stream_dir)
    )
    feed_dir = Location(
        _create_streaming_session(output_dir.spark, snapshot.total_bytes), feed_dir.uri
    )
    checkpoint = stream_dir / "checkpoint"
    if snapshot.total_bytes and not checkpoint.exists():
        (first_file,) = (
            list_files([feed_dir]).agg(F.min(substring_index("path", "/", -1))).first()
        )
        run_available_now(
            consumer(
                read_feed(feed_dir, schema, pathGlobFilter=first_file), stream_dir.name
            ),
            checkpoint,
        )
    batch_bytes = min(snapshot.total_bytes // MIN_BATCHES + 1, MAX_BATCH_BYTES)
    stream_df = read_feed(feed_dir, schema, maxBytesPerTrigger=batch_bytes)
    run_available_now(consumer(stream_df, stream_dir.name), checkpoint)


def _resume_or_init_stream(
    source: Location, state_dir: Location, depends_on: str
) -> tuple[Location, Snapshot]:
    """Return the directory of the resumed or new stream, and the current source snapshot."""
    files_df = list_files([source])
    journal = Journal(state_dir / "journal")
    snapshot, (_, last_entry) = compute_snapshot(files_df), journal.last()
    stream_dir = state_dir.unique_child("start")
    if last_entry is not None and last_entry["depends_on"] == depends_on:
        known_snapshot = compute_snapshot(
            files_df.filter(col("modified") <= last_entry["modified"])
        )
        if known_snapshot.fingerprint == last_entry["fingerprint"]:
            stream_dir = state_dir / last_entry["start"]
    journal.append(
        {"start": stream_dir.name, "depends_on": depends_on, **snapshot._asdict()}
    )
    return stream_dir, snapshot


def _split_single_file(
    source_file: Location, schema: StructType | str, stream_dir: Location
) -> Location:
    """Split a single-file table once and reuse the result, since micro-batches read whole files."""
    journal = Journal(stream_dir / "cut")
    _, dir_name = journal.last()
    if dir_name is None:
        dir_name = stream_dir.unique_child("files").name
        df = source_file.spark.read.schema(schema).parquet(source_file.uri)
        df.repartition(MIN_BATCHES).write.parquet((stream_dir / dir_name).uri)
        journal.append(dir_name)
    return stream_dir / dir_name


def _create_streaming_session(spark: SparkSession, source_bytes: int) -> SparkSession:
    """Clone the session, capping the number of state partitions based on the source size.

    Spark never coalesces state partitions, and each one writes files in every micro-batch.
    """
    max_partitions = max(
        spark.sparkContext.defaultParallelism, source_bytes // BYTES_PER_STATE_PARTITION
    )
    num_partitions = min(int(spark.conf.get(SHUFFLE_PARTITIONS)), max_partitions)
    return clone_session(spark, {SHUFFLE_PARTITIONS: num_partitions})
