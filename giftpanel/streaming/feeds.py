"""Read an input as a stream and incrementally maintain a table from it."""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from giftpanel.errors import InputChangedError
from giftpanel.runtime.journal import Journal
from giftpanel.runtime.paths import SharedPath
from giftpanel.runtime.workspace import scratch_scope
from giftpanel.schemas import conform_to_schema
from giftpanel.sinks.parts import write_partitioned
from giftpanel.sinks.tables import KeyedTable
from giftpanel.sources.listing import fingerprint

# Process a backlog in several chunks so that an interruption loses only part of the work.
N_CHUNKS = 3
MAX_BATCH_BYTES = 256 << 30
_MIN_ROWS_PER_FILE = 25_000


@dataclass(frozen=True)
class StreamingTable:
    """A configured stream writer and a function that reads its output table."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Resume from the checkpoint, process all available data, then stop and return the table."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()


StreamingTableFactory = Callable[[DataFrame, str], StreamingTable]


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read the Parquet files arriving in a folder and its subfolders as a stream."""
    # Override maxFileAge: by default Spark skips files over a week older than the newest one it has seen.
    options = {
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": max_batch_bytes,
        "maxFileAge": "36500d",
    }
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def build_foreach_batch_writer(
    df: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` with each micro-batch's new or updated rows and its batch ID.

    The checkpoint is stored in ``folder``. After a crash, Spark replays the last batch with the same ID, so
    ``process_batch`` must be idempotent.
    """
    writer = df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/_checkpoint"
    )
    return writer.foreachBatch(scratch_scope()(process_batch))


def upsert_streaming_aggregate(
    aggregate: DataFrame, folder: str, keys: list[str]
) -> StreamingTable:
    """Maintain a streaming aggregate in a table by upserting changed groups, which is idempotent."""
    table = KeyedTable(aggregate.sparkSession, folder, aggregate.schema, keys)
    return StreamingTable(
        build_foreach_batch_writer(
            aggregate, folder, lambda batch, _: table.upsert(batch)
        ),
        table.read,
    )


def refresh_streaming_table(
    spark: SparkSession,
    source: str,
    schema: StructType,
    folder: str,
    table_factory: StreamingTableFactory,
    static_fingerprint: str = "",
) -> DataFrame:
    """Refresh the table defined by ``table_factory(stream_df, folder)`` from ``source`` and return it.

    When rerun with the same ``folder``, the stream resumes from its checkpoint and processes new or pending
    data: files added to a folder, or rows appended to a single file. ``schema`` only needs the columns that
    the stream uses.

    A stream cannot retract processed rows, so this raises :class:`InputChangedError` if a single file's earlier
    rows have changed, or if ``static_fingerprint``, the fingerprint of the stream's static inputs, has changed.
    """
    source_path = SharedPath(spark, source)
    source_metadata = {
        "is_file": source_path.is_file(),
        "fixed_inputs": static_fingerprint,
    }
    source_journal = _open_journal(spark, folder, "_origin")
    n_bytes = source_path.size()
    if (
        not source_journal.latest()[0]
        and not SharedPath(spark, f"{folder}/_checkpoint").exists()
    ):
        source_journal.add(source_metadata, after=0)
    if source_journal.latest()[1] != source_metadata:
        raise InputChangedError(
            f"{folder} was built from other inputs; start again in a new project folder"
        )
    if source_metadata["is_file"]:
        return _ingest_file_in_chunks(spark, source, schema, folder, table_factory)
    return table_factory(
        read_parquet_stream(
            spark, source, schema, min(n_bytes // N_CHUNKS + 1, MAX_BATCH_BYTES)
        ),
        folder,
    ).catch_up()


def _open_journal(spark: SparkSession, folder: str, name: str) -> Journal:
    return Journal(SharedPath(spark, f"{folder}/feed/{name}"))


def _ingest_file_in_chunks(
    spark: SparkSession,
    source: str,
    schema: StructType,
    folder: str,
    table_factory: StreamingTableFactory,
) -> DataFrame:
    """Ingest a file's new rows in consecutive chunks, one at a time, since a stream cannot checkpoint mid-file.

    The stream is resumed for each chunk, and a later call picks up any chunks still pending.
    """
    feed_dir = SharedPath(spark, f"{folder}/feed")
    version_journal = _open_journal(spark, folder, "_versions")
    version, previous_state = version_journal.latest()
    pending_chunks = [
        name
        for name in previous_state.get("portions", [])
        if (feed_dir / name).exists()
    ]
    if previous_state.get("fingerprint") != (
        current_fingerprint := fingerprint(spark, source)
    ):
        staging_id = uuid4().hex
        file_stats = _copy_new_rows(
            spark.read.parquet(source),
            schema,
            previous_state,
            str(feed_dir / staging_id),
        )
        pending_chunks += [
            name
            for n in range(N_CHUNKS)
            if (feed_dir / (name := f"{staging_id}/portion={n}")).exists()
        ]
        version_journal.add(
            file_stats
            | {"fingerprint": current_fingerprint, "portions": pending_chunks},
            after=version,
        )

    landing_dir = feed_dir / "landed"
    landing_dir.make_folder()
    streaming_table = table_factory(
        read_parquet_stream(spark, str(landing_dir), schema), folder
    )
    for name in pending_chunks:
        (feed_dir / name).move_to(landing_dir / name.replace("/portion=", "-"))
        streaming_table.catch_up()
    return streaming_table.read() if pending_chunks else streaming_table.catch_up()


def _copy_new_rows(
    df: DataFrame, schema: StructType, previous_state: dict, folder: str
) -> dict:
    """Write the rows appended since ``previous_state`` in chunks, and return the file's row count and checksum."""
    row_index = df.metadataColumn("_metadata")["row_index"]
    n_copied = previous_state.get("n_rows", 0)
    row_hash = F.xxhash64(row_index, *schema.names, *map(F.isnull, schema.names))
    hashes_df = df.select(
        row_hash.alias("all"), F.when(row_index < n_copied, row_hash).alias("earlier")
    )
    n_rows, checksum, prefix_checksum = hashes_df.agg(
        F.count("*"), F.bit_xor("all"), F.bit_xor("earlier")
    ).first()
    if prefix_checksum != previous_state.get("checksum"):
        raise InputChangedError(
            "rows that the stream has taken in have changed; start again in a new project folder"
        )

    n_new = max(n_rows - n_copied, 1)
    # Split each chunk into enough files to use all cores during its micro-batch.
    rows_per_file = max(
        n_new // (N_CHUNKS * df.sparkSession.sparkContext.defaultParallelism) + 1,
        _MIN_ROWS_PER_FILE,
    )
    chunked_df = conform_to_schema(df, schema).withColumn(
        "portion", F.floor((row_index - n_copied) * N_CHUNKS / n_new)
    )
    write_partitioned(
        chunked_df.filter("portion >= 0"),
        "portion",
        N_CHUNKS,
        folder,
        maxRecordsPerFile=rows_per_file,
    )
    return {"n_rows": n_rows, "checksum": checksum}
