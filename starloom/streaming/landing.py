"""Continuous processing of landed complaint rows with Structured Streaming.

Landed rows arrive as Parquet files in a folder. Each job reads them as a
stream, keeps its progress in a checkpoint folder, and writes to a sink that
survives restarts:

* cleaning appends to a Parquet file sink (exactly-once through the sink's
  commit log);
* de-duplication leaves out lines that earlier batches stored for the same delivered
  files; nothing is forgotten, so a copy is recognised however late it comes;
* each batch's latest versions per id are added to a table that resolves the latest on
  reading, so a batch replayed after a failure changes nothing;
* running counts are a stateful streaming aggregation;
* late-arrival counts are stored per batch and UTC day of arrival and added up on
  reading; rows of any day count whenever they come.

Where batches are stored apart, each has its own folder, named by its number, which a
replay of the batch writes anew.

The date format of the filing date is fixed in advance: a stream cannot look
ahead to detect it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from starloom.operators import timeline
from starloom.operators.clean import clean_complaints
from starloom.operators.history import dedupe_lines, merge_latest
from starloom.spec import LINE_KEY, UNRESOLVED_STATUS

DEFAULT_DATE_FORMAT = "yyyy-MM-dd"
BATCH_COLUMN = "_batch"


def landed_stream(
    spark: SparkSession,
    source_dir: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed rows arriving as Parquet files in ``source_dir``, as a streaming DataFrame.

    The schema is taken from the files already present (footer only).
    ``file_glob`` restricts the files read; ``max_files_per_trigger`` sets the
    batch size in files.
    """
    reader = spark.read
    stream = spark.readStream
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
        stream = stream.option("pathGlobFilter", file_glob)
    schema = reader.parquet(source_dir).schema
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return stream.schema(schema).parquet(source_dir)


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_clean_landing(
    rows: DataFrame, sink: str, checkpoint: str, date_format: str = DEFAULT_DATE_FORMAT, available_now: bool = True
) -> StreamingQuery:
    """Clean every arriving row and append it to the Parquet table at ``sink``."""
    clean = clean_complaints(rows, date_format=date_format)
    writer = clean.writeStream.format("parquet").option("path", sink).outputMode("append")
    return _run(writer, checkpoint, available_now)


def _stored_before(spark: SparkSession, table: str, schema: StructType, batch_id: int) -> DataFrame:
    """What batches before ``batch_id`` stored in ``table``."""
    stored = StructType([*schema.fields, StructField(BATCH_COLUMN, LongType())])
    if batch_id == 0:
        return spark.createDataFrame([], stored)
    return spark.read.schema(stored).parquet(table).where(F.col(BATCH_COLUMN) < batch_id)


def start_dedupe_lines(rows: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Pass each line once; later copies of an already passed line are dropped, whenever they arrive."""
    lines = rows.select("_id", "src_file", "src_line", "received_at", "estado_procesal")

    def add(batch: DataFrame, batch_id: int) -> None:
        # Every batch writes a folder, an empty one too, so that the next can read them all.
        known = _stored_before(batch.sparkSession, sink, batch.schema, batch_id).select(*LINE_KEY)
        fresh = dedupe_lines(batch).join(known, list(LINE_KEY), "left_anti").select(*batch.columns)
        fresh.write.mode("overwrite").parquet(f"{sink}/{BATCH_COLUMN}={batch_id}")

    return _run(lines.writeStream.foreachBatch(add), checkpoint, available_now)


def start_latest_status(
    rows: DataFrame,
    table: str,
    checkpoint: str,
    date_format: str = DEFAULT_DATE_FORMAT,
    available_now: bool = True,
) -> StreamingQuery:
    """Add each batch's latest clean version of every id to the versions at ``table``."""
    clean = clean_complaints(rows, date_format=date_format).select(
        "_id", "estado_procesal", "src_file", "src_line", "received_at"
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch, table)

    writer = clean.writeStream.foreachBatch(upsert).outputMode("append")
    return _run(writer, checkpoint, available_now)


def start_unresolved_counts(
    rows: DataFrame, table: str, checkpoint: str, date_format: str = DEFAULT_DATE_FORMAT, available_now: bool = True
) -> StreamingQuery:
    """Keep a running count of 'No Conciliada' rows per clean giro, stored as a table.

    The counts live in the aggregation's state; after each batch the full
    result (one row per giro) replaces the stored table.
    """
    clean = clean_complaints(rows, date_format=date_format)
    counts = (
        clean.where(F.col("estado_procesal") == UNRESOLVED_STATUS)
        .groupBy("giro")
        .agg(F.count(F.lit(1)).alias("total_quejas"))
    )

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    writer = counts.writeStream.foreachBatch(replace).outputMode("complete")
    return _run(writer, checkpoint, available_now)


def start_late_arrivals(
    rows: DataFrame, table: str, checkpoint: str, date_format: str = DEFAULT_DATE_FORMAT, available_now: bool = True
) -> StreamingQuery:
    """Store the late-arrival counts of every batch per day of arrival; :func:`timeline.monthly_from_daily` adds them up."""
    clean = clean_complaints(rows, date_format=date_format)

    def count(batch: DataFrame, batch_id: int) -> None:
        timeline.daily_lateness(batch).write.mode("overwrite").parquet(f"{table}/{BATCH_COLUMN}={batch_id}")

    return _run(clean.writeStream.foreachBatch(count), checkpoint, available_now)
