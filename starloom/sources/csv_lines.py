"""Splittable reading of delivered CSV files: records found from lines, file by file split.

Reading a file as one value puts the whole file in one task and caps it at
the 2 GB limit of a Spark value. Here the files are read as lines, which
Spark splits across tasks, and records are rebuilt without ever gathering a
file:

1. Each line gets its quote transition: whether it ends inside a quoted field
   when it starts outside one, and when it starts inside one. The dialect is
   the one of :mod:`starloom.sources.csv_text`: a quote opens a quoted field
   only at the start of a field; elsewhere it is a literal character.
2. The state at the start of every line is the composition of the transitions
   of all earlier lines of its file. A transition either keeps the state,
   flips it, or sets it; composing them is a prefix scan, done as a window
   within each file split plus a window over the small table of splits.
3. A line that starts outside quotes and is not blank starts a record. Record
   numbers are a prefix count of starts, done the same two-level way.
4. Lines are grouped by (file, record number) and joined with line breaks.
   A group is one record, so a hot file spreads over many tasks.

The split table has one row per file split (total bytes divided by the split
size). It is joined back to the lines by broadcast when its measured size is
under ``starloom.broadcast.maxBytes``, else by a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.session import checkpoint_dir
from starloom.sources import deliveries
from starloom.sources.csv_text import fields_of

# A quoted field's body: characters other than quotes, and doubled quotes.
_QUOTED_BODY = r'(?:[^"]|"")*+'
# A complete field on one line: quoted (closed, plus any text up to the next
# comma), unquoted, or empty (then followed by a comma or the line's end).
_FIELD = rf'(?:"{_QUOTED_BODY}"[^,]*+|[^,"][^,]*+|(?=,|$))'
# Starting outside quotes, the line ends inside an unclosed quoted field.
OUT_ENDS_INSIDE = rf'^(?:{_FIELD},)*+"{_QUOTED_BODY}$'
# Starting inside a quoted field, the line ends inside one: the field stays
# open, or it closes and a later field opens without closing.
IN_ENDS_INSIDE = rf'^{_QUOTED_BODY}(?:$|"[^,]*+(?:,{_FIELD})*+,"{_QUOTED_BODY}$)'

_BLANK = r"^\r?$"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the files under ``path`` with their file, split and position.

    Lines end at LF; a CR before it stays on the line. ``_seq`` orders the
    lines of one split (it grows with the position within the task).
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    meta = F.col("_metadata")
    return lines.select(
        meta["file_path"].alias("file_name"),
        meta["file_modification_time"].alias("received_at"),
        meta["file_block_start"].alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )


def _transition(line: Column) -> tuple[Column, Column]:
    """``(kind, value)`` of a line's transition: 0 keep, 1 flip, 2 set to ``value`` (1 = inside)."""
    out_in = line.rlike(OUT_ENDS_INSIDE)
    in_in = line.rlike(IN_ENDS_INSIDE)
    kind = F.when(out_in == in_in, F.lit(2)).when(out_in, F.lit(1)).otherwise(F.lit(0))
    return kind, out_in.cast("int")


def _prefix_state(before: Column, entry: Column) -> Column:
    """State from the last set before a line, or from ``entry``, flipped by the flips since."""
    flips = F.col("_flips_before") - F.coalesce(before["flips"], F.lit(0))
    start = F.when(before.isNotNull(), before["value"]).otherwise(entry)
    return ((start + flips) % 2).cast("int")


def _broadcast_if_small(table: DataFrame) -> DataFrame:
    """``table`` (one row per file split, already checkpointed) marked for broadcast if its measured size allows."""
    limit = int(table.sparkSession.conf.get("starloom.broadcast.maxBytes", str(64 * 1024 * 1024)))
    size = table.agg(F.sum(F.octet_length("file_name") + F.lit(32)).alias("b")).first()["b"] or 0
    return F.broadcast(table) if size <= limit else table


def line_states(lines: DataFrame) -> DataFrame:
    """``lines`` with ``_inside``: 1 when the line starts inside a quoted field."""
    checkpoint_dir(lines.sparkSession)
    kind, value = _transition(F.col("line"))
    marked = lines.withColumns({"_kind": kind, "_value": value})
    in_split = Window.partitionBy("file_name", "_block").orderBy("_seq")
    before = in_split.rowsBetween(Window.unboundedPreceding, -1)
    upto = in_split.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flip = F.when(F.col("_kind") == 1, F.lit(1)).otherwise(F.lit(0))
    scanned = marked.withColumns(
        {
            "_flips_upto": F.sum(flip).over(upto),
            "_flips_before": F.coalesce(F.sum(flip).over(before), F.lit(0)),
        }
    )
    # The last set before each line, with the flip count at that point.
    last_set = F.struct(F.col("_seq").alias("seq"), F.col("_value").alias("value"), F.col("_flips_upto").alias("flips"))
    scanned = scanned.withColumns(
        {
            "_set_before": F.max(F.when(F.col("_kind") == 2, last_set)).over(before),
            "_set_upto": F.max(F.when(F.col("_kind") == 2, last_set)).over(upto),
        }
    )
    # The split table, the record numbering and the records all read this:
    # store it once so every line is matched and shuffled only once.
    scanned = scanned.checkpoint(eager=True)
    # Each split as one transition: set (to its last set value, flipped by
    # the flips after it) or a keep/flip by its flip count.
    last = F.max(F.struct("_seq", "_flips_upto", "_set_upto")).alias("_last")
    splits = scanned.groupBy("file_name", "_block").agg(last)
    splits = splits.select(
        "file_name",
        "_block",
        F.when(
            F.col("_last._set_upto").isNotNull(),
            F.lit(2),
        ).otherwise(F.col("_last._flips_upto") % 2).alias("_skind"),
        F.when(
            F.col("_last._set_upto").isNotNull(),
            (F.col("_last._set_upto.value") + F.col("_last._flips_upto") - F.col("_last._set_upto.flips")) % 2,
        ).otherwise(F.lit(0)).alias("_svalue"),
    )
    # The state entering each split: the same scan over the splits of a file.
    by_file = Window.partitionBy("file_name").orderBy("_block")
    split_before = by_file.rowsBetween(Window.unboundedPreceding, -1)
    sflip = F.when(F.col("_skind") == 1, F.lit(1)).otherwise(F.lit(0))
    splits = splits.withColumn("_sflips_upto", F.sum(sflip).over(by_file.rowsBetween(Window.unboundedPreceding, 0)))
    split_set = F.struct(F.col("_block").alias("seq"), F.col("_svalue").alias("value"), F.col("_sflips_upto").alias("flips"))
    entries = splits.select(
        "file_name",
        "_block",
        F.coalesce(F.sum(sflip).over(split_before), F.lit(0)).alias("_flips_before"),
        F.max(F.when(F.col("_skind") == 2, split_set)).over(split_before).alias("_set_before"),
    ).select("file_name", "_block", _prefix_state(F.col("_set_before"), F.lit(0)).alias("_entry"))
    entries = _broadcast_if_small(entries.checkpoint(eager=True))
    joined = scanned.join(entries, ["file_name", "_block"])
    return joined.withColumn("_inside", _prefix_state(F.col("_set_before"), F.col("_entry"))).select(
        *lines.columns, "_inside"
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of the CSV files under ``path``, one row each: header first, blank lines skipped.

    Columns: ``drop_id`` (hash of the file path), ``file_name``,
    ``received_at`` (file modification time), ``record_no`` (0 for the
    header, then 1, 2, ...), ``record`` (text without its line ending) and
    ``fields`` (empty fields null), as :func:`starloom.sources.deliveries.csv_scan`
    gives for the same files read whole.
    """
    states = line_states(read_lines(spark, path))
    starts = states.withColumn(
        "_start", ((F.col("_inside") == 0) & ~F.col("line").rlike(_BLANK)).cast("int")
    )
    in_split = Window.partitionBy("file_name", "_block").orderBy("_seq")
    counted = starts.withColumn("_starts_upto", F.sum("_start").over(in_split.rowsBetween(Window.unboundedPreceding, 0)))
    totals = counted.groupBy("file_name", "_block").agg(F.sum("_start").alias("_n"))
    by_file = Window.partitionBy("file_name").orderBy("_block")
    offsets = totals.select(
        "file_name",
        "_block",
        F.coalesce(F.sum("_n").over(by_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    offsets = _broadcast_if_small(offsets.checkpoint(eager=True))
    numbered = counted.join(offsets, ["file_name", "_block"]).withColumn(
        "_record", F.col("_offset") + F.col("_starts_upto") - F.lit(1)
    )
    # Blank lines outside quotes belong to no record; lines before the first
    # record cannot exist (a file starts outside quotes).
    kept = numbered.where((F.col("_start") == 1) | (F.col("_inside") == 1))
    grouped = kept.groupBy("file_name", "_record").agg(
        F.first("received_at").alias("received_at"),
        F.array_sort(F.collect_list(F.struct(F.col("_block"), F.col("_seq"), F.col("line")))).alias("_lines"),
    )
    text = F.regexp_replace(F.array_join(F.transform("_lines", lambda x: x["line"]), "\n"), r"\r$", "")
    return grouped.select(
        F.xxhash64("file_name").alias("drop_id"),
        "file_name",
        "received_at",
        F.col("_record").cast("bigint").alias("record_no"),
        text.alias("record"),
    ).withColumn("fields", fields_of(F.col("record")))


def land_files_with_rejects(spark: SparkSession, path: str, run_root: str) -> tuple[str, str]:
    """Read the CSV files under ``path`` in splits, validate and land them; return the record and reject paths.

    The splittable counterpart of
    :func:`starloom.sources.deliveries.land_with_rejects`, for files too large
    or too skewed in size to be read as one value each.
    """
    from_records = deliveries.landing_outputs_from_records(read_records(spark, path))
    return deliveries.store_landing(spark, from_records, run_root)
