"""Delivered CSV files: inventory, header checks, landing and rejects.

Input is a table with one row per delivered file (``drop_id``, ``file_name``,
``received_at``, ``body``). A file's body is already one row, so all per-file
work (parsing, validating, counting defects) is a projection of that row; only
landing explodes it into one row per record. Nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.csv_text import is_blank_line, parsed_records, physical_lines
from starloom.session import checkpoint_dir
from starloom.sources.warehouse import table_exists, write_table
from starloom.spec import OPTIONAL_COLUMNS, REQUIRED_COLUMNS


class SourceMissingError(FileNotFoundError):
    """The delivery location does not exist or holds no files."""


def read_delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """Delivered CSV files under ``path`` (a folder or glob) as one row per file.

    Columns match the deliveries table: ``drop_id`` (a stable hash of the file
    path), ``file_name`` (the path), ``received_at`` (the file's modification
    time) and ``body`` (the whole UTF-8 text). A missing path raises an error
    before anything is read.
    """
    files = spark.read.text(path, wholetext=True)
    meta = F.col("_metadata")
    return files.select(
        F.xxhash64(meta["file_path"]).alias("drop_id"),
        meta["file_path"].alias("file_name"),
        meta["file_modification_time"].alias("received_at"),
        F.col("value").alias("body"),
    )


def require_source(drops: DataFrame) -> DataFrame:
    """Fail when there is no delivered file at all; otherwise return ``drops`` unchanged."""
    if not drops.head(1):
        raise SourceMissingError("no delivered files found in the input location")
    return drops


def source_manifest(drops: DataFrame) -> DataFrame:
    """One row per file: its name, UTF-8 byte size and size in megabytes (10^6 bytes)."""
    size = F.octet_length("body").cast("bigint")
    return drops.select("file_name", size.alias("bytes"), (size / F.lit(1_000_000.0)).alias("size_mb"))


def with_records(drops: DataFrame) -> DataFrame:
    """Add ``_records``: the parsed records of each body (header first).

    The parse is produced by exploding a one-element array. A generator is a
    boundary the optimizer does not inline expressions through, so each body is
    parsed exactly once even when later filters and projections use the
    records several times.
    """
    return drops.select("*", F.explode(F.array(parsed_records(F.col("body")))).alias("_records"))


def _header(records: Column) -> Column:
    return F.try_element_at(records, F.lit(1))["fields"]


def _data(records: Column) -> Column:
    return F.slice(records, 2, F.greatest(F.size(records) - 1, F.lit(0)))


def missing_columns(header: Column, required: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Required names absent from the header (exact, case-sensitive), sorted."""
    wanted = F.array(*[F.lit(c) for c in sorted(required)])
    return F.filter(wanted, lambda c: ~F.coalesce(F.array_contains(header, c), F.lit(False)))


def _count(arr: Column, pred) -> Column:
    return F.size(F.filter(arr, pred)).cast("bigint")


def csv_scan(drops: DataFrame) -> DataFrame:
    """One row per record of every file: ``drop_id``, ``record_no`` (0 = header), ``fields``."""
    recs = with_records(drops).select("drop_id", F.posexplode("_records").alias("record_no", "r"))
    return recs.select("drop_id", F.col("record_no").cast("bigint"), F.col("r.fields").alias("fields"))


def require_columns(drops: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Per file: the required names missing from its header, and whether none is."""
    header = _header(F.col("_records"))
    checked = with_records(drops).select("drop_id", missing_columns(header, required).alias("missing"))
    return checked.withColumn("ok", F.size("missing") == 0)


def validated(drops: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Each file with ``_header``, ``_data`` records, ``missing_columns`` and ``overlong_records``."""
    recs = with_records(drops)
    header = _header(F.col("_records"))
    data = _data(F.col("_records"))
    return recs.select(
        "*",
        header.alias("_header"),
        data.alias("_data"),
        missing_columns(header, required).alias("missing_columns"),
        _count(data, lambda d: F.size(d["fields"]) > F.size(header)).alias("overlong_records"),
    ).drop("_records")


def _rejected(v: DataFrame) -> Column:
    return (F.size("missing_columns") > 0) | (F.col("overlong_records") > 0)


KIND_COLUMN = "_kind"
RECORD_KIND = "record"
REJECT_KIND = "reject"
REJECT_STRUCT = "_reject"
LANDED_RECORD_COLUMNS: tuple[str, ...] = REQUIRED_COLUMNS + OPTIONAL_COLUMNS + ("file_name", "src_line", "received_at")
REJECT_COLUMNS: tuple[str, ...] = ("drop_id", "file_name", "missing_columns", "overlong_records")


def landing_outputs(
    drops: DataFrame,
    required: Sequence[str] = REQUIRED_COLUMNS,
    optional: Sequence[str] = OPTIONAL_COLUMNS,
) -> DataFrame:
    """Both outputs of ingestion from one parse of every body, told apart by ``_kind``.

    A file is accepted whole when its header holds every required column and
    no record has more fields than the header. Each data record of an accepted
    file is a ``record`` row: the required and optional columns taken by header
    name (text; short records padded with null), ``file_name``, ``src_line``
    (1-based record ordinal) and ``received_at``; its ``_reject`` is null. Each
    rejected file is one ``reject`` row whose ``_reject`` struct holds
    ``drop_id``, ``file_name``, ``missing_columns`` and ``overlong_records``.
    Writing the result partitioned by ``_kind`` lands the records and the
    reject report in one pass over the files.
    """
    v = validated(drops, required)
    rejected = _rejected(v)
    cols = list(required) + list(optional)
    positions = {c: F.array_position(F.col("_header"), c) for c in cols}
    # A rejected file explodes an empty array, which posexplode_outer turns
    # into a single row with a null record: its reject row.
    records = F.when(rejected, F.slice(F.col("_data"), 1, 0)).otherwise(F.col("_data"))
    exploded = v.select(
        "drop_id",
        "file_name",
        "received_at",
        "missing_columns",
        "overlong_records",
        F.when(rejected, F.lit(REJECT_KIND)).otherwise(F.lit(RECORD_KIND)).alias(KIND_COLUMN),
        *[positions[c].alias(f"_pos_{c}") for c in cols],
        F.posexplode_outer(records).alias("_i", "_rec"),
    )
    # An accepted file without data records yields nothing.
    kept = exploded.where((F.col(KIND_COLUMN) == REJECT_KIND) | F.col("_i").isNotNull())
    is_record = F.col(KIND_COLUMN) == RECORD_KIND
    values = [
        F.when(F.col(f"_pos_{c}") > 0, F.try_element_at(F.col("_rec.fields"), F.col(f"_pos_{c}").cast("int"))).alias(c)
        for c in cols
    ]
    reject = F.struct(*[F.col(c) for c in REJECT_COLUMNS])
    return kept.select(
        *values,
        "file_name",
        (F.col("_i") + 1).cast("bigint").alias("src_line"),
        "received_at",
        F.when(~is_record, reject).alias(REJECT_STRUCT),
        KIND_COLUMN,
    )


def _of_kind(outputs: DataFrame, kind: str) -> DataFrame:
    if KIND_COLUMN in outputs.columns:
        return outputs.where(F.col(KIND_COLUMN) == kind)
    return outputs


def landed_part(outputs: DataFrame) -> DataFrame:
    """The landed records of :func:`landing_outputs`, or of its stored ``record`` partition."""
    return _of_kind(outputs, RECORD_KIND).select(*LANDED_RECORD_COLUMNS)


def reject_part(outputs: DataFrame) -> DataFrame:
    """The reject report of :func:`landing_outputs`, or of its stored ``reject`` partition."""
    return _of_kind(outputs, REJECT_KIND).select(f"{REJECT_STRUCT}.*")


def landing_outputs_from_records(
    records: DataFrame,
    required: Sequence[str] = REQUIRED_COLUMNS,
    optional: Sequence[str] = OPTIONAL_COLUMNS,
) -> DataFrame:
    """:func:`landing_outputs` for files already cut into records (one row per record).

    ``records`` has ``drop_id``, ``file_name``, ``received_at``, ``record_no``
    (0 for the header) and ``fields``, as
    :func:`starloom.sources.csv_lines.read_records` gives for files read in
    splits. Each file's status (missing columns, over-long records) is a
    grouped count over the records joined to their file's header, so a large
    file is checked by many tasks. The records are checkpointed once, since the
    status and the landing both read them. A file with no record at all
    (zero bytes) yields no row.
    """
    checkpoint_dir(records.sparkSession)
    records = records.select("drop_id", "file_name", "received_at", "record_no", "fields").checkpoint(eager=True)
    cols = list(required) + list(optional)
    headers = records.where(F.col("record_no") == 0).select(
        "drop_id",
        "file_name",
        "received_at",
        missing_columns(F.col("fields"), required).alias("missing_columns"),
        F.size("fields").alias("_width"),
        *[F.array_position(F.col("fields"), c).alias(f"_pos_{c}") for c in cols],
    )
    data = records.where(F.col("record_no") > 0).select("file_name", "record_no", "fields")
    overlong = (
        data.join(headers.select("file_name", "_width"), "file_name")
        .groupBy("file_name")
        .agg(F.count_if(F.size("fields") > F.col("_width")).alias("overlong_records"))
    )
    status = headers.join(overlong, "file_name", "left").withColumn(
        "overlong_records", F.coalesce(F.col("overlong_records"), F.lit(0)).cast("bigint")
    )
    rejected = (F.size("missing_columns") > 0) | (F.col("overlong_records") > 0)
    status = status.withColumn("_rejected", rejected)
    reject = F.struct(*[F.col(c) for c in REJECT_COLUMNS])
    landed = data.join(status.where(~F.col("_rejected")), "file_name").select(
        *[
            F.when(F.col(f"_pos_{c}") > 0, F.try_element_at(F.col("fields"), F.col(f"_pos_{c}").cast("int"))).alias(c)
            for c in cols
        ],
        "file_name",
        F.col("record_no").cast("bigint").alias("src_line"),
        "received_at",
        F.when(F.lit(False), reject).alias(REJECT_STRUCT),
        F.lit(RECORD_KIND).alias(KIND_COLUMN),
    )
    rejects = status.where(F.col("_rejected")).select(
        *[F.lit(None).cast("string").alias(c) for c in cols],
        "file_name",
        F.lit(None).cast("bigint").alias("src_line"),
        "received_at",
        reject.alias(REJECT_STRUCT),
        F.lit(REJECT_KIND).alias(KIND_COLUMN),
    )
    return landed.unionByName(rejects)


def store_landing(spark: SparkSession, outputs: DataFrame, run_root: str) -> tuple[str, str]:
    """Write landing outputs partitioned by kind under ``<run_root>/landing``; return the record and reject paths.

    A kind with no rows still gets an empty table, so both paths can always
    be read.
    """
    landing = f"{run_root}/landing"
    outputs.write.mode("overwrite").partitionBy(KIND_COLUMN).parquet(landing)
    paths = []
    for kind in (RECORD_KIND, REJECT_KIND):
        path = f"{landing}/{KIND_COLUMN}={kind}"
        if not table_exists(spark, path):
            empty = spark.createDataFrame([], outputs.drop(KIND_COLUMN).schema)
            write_table(empty, path)
        paths.append(path)
    return paths[0], paths[1]


def land_with_rejects(spark: SparkSession, drops: DataFrame, run_root: str) -> tuple[str, str]:
    """Parse every delivered file once; store its records and the reject report. Returns both paths.

    The combined output is written partitioned by kind, so the landed records
    and the rejected files land in ``<run_root>/landing/_kind=record`` and
    ``.../_kind=reject`` in one pass.
    """
    return store_landing(spark, landing_outputs(drops), run_root)


def reject_report(drops: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Files that fail validation: missing required columns or records longer than the header."""
    v = validated(drops, required)
    return v.where(_rejected(v)).select(*REJECT_COLUMNS)


def land_records(
    drops: DataFrame,
    required: Sequence[str] = REQUIRED_COLUMNS,
    optional: Sequence[str] = OPTIONAL_COLUMNS,
) -> DataFrame:
    """Data records of accepted files as text rows, columns taken by header name.

    The ``record`` rows of :func:`landing_outputs`: the required and optional
    columns (text), ``file_name``, ``src_line`` (1-based record ordinal) and
    ``received_at``.
    """
    return landed_part(landing_outputs(drops, required, optional))


def _open_quote(record: Column) -> Column:
    """Whether a field starts with a quote that nothing closes: it kept the quote, and their number is odd."""
    quotes = F.length(record["raw"]) - F.length(F.replace(record["raw"], F.lit('"'), F.lit("")))
    return (quotes % 2 == 1) & F.exists(record["fields"], lambda f: F.coalesce(f.startswith('"'), F.lit(False)))


def defective_records(drops: DataFrame) -> DataFrame:
    """Data records whose field count differs from the header's, one row each, for the data supplier.

    Columns: ``drop_id``, ``file_name``, ``record_no`` (1-based ordinal among
    the file's data records, as ``src_line`` of landed rows), ``header_fields``,
    ``record_fields``, ``defect`` (``short`` or ``long``) and ``record`` (the
    record's text without its line ending). A record of the right width whose last
    quote is never closed has the defect ``quote``. Records are numbered and filtered
    inside each file's array, so only the defective ones are exploded.
    """
    recs = with_records(drops)
    width = F.size(_header(F.col("_records")))
    numbered = F.transform(
        _data(F.col("_records")),
        lambda r, i: F.struct((i + 1).alias("no"), r["raw"].alias("raw"), F.size(r["fields"]).alias("n"), _open_quote(r).alias("open")),
    )
    bad = F.filter(numbered, lambda r: (r["n"] != width) | r["open"])
    exploded = recs.select("drop_id", "file_name", width.alias("_width"), F.explode(bad).alias("_r"))
    return exploded.select(
        "drop_id",
        "file_name",
        F.col("_r.no").cast("bigint").alias("record_no"),
        F.col("_width").cast("bigint").alias("header_fields"),
        F.col("_r.n").cast("bigint").alias("record_fields"),
        F.when(F.col("_r.n") < F.col("_width"), F.lit("short"))
        .when(F.col("_r.n") > F.col("_width"), F.lit("long"))
        .otherwise(F.lit("quote"))
        .alias("defect"),
        F.regexp_replace("_r.raw", r"\r?\n$", "").alias("record"),
    )


def drop_audit(drops: DataFrame) -> DataFrame:
    """Per file: header width, records, short and long records, blank lines, multi-line records, CRLF."""
    lines = physical_lines(F.col("body"))
    recs = with_records(drops)
    header = _header(F.col("_records"))
    data = _data(F.col("_records"))
    width = F.size(header)
    return recs.select(
        "drop_id",
        width.cast("bigint").alias("header_fields"),
        F.size(data).cast("bigint").alias("records"),
        _count(data, lambda d: F.size(d["fields"]) < width).alias("short_records"),
        _count(data, lambda d: F.size(d["fields"]) > width).alias("long_records"),
        _count(lines, is_blank_line).alias("blank_lines"),
        _count(data, lambda d: F.regexp_replace(d["raw"], r"\r?\n$", "").contains("\n")).alias("multiline_records"),
        F.coalesce(F.try_element_at(F.col("_records"), F.lit(1))["raw"].endswith("\r\n"), F.lit(False)).alias("crlf"),
    )
