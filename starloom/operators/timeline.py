"""Counts over time: filing months, delivery months, lateness and first appearances."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.time import delay_days, month_of, utc_date, utc_micros_of_midnight, utc_month
from starloom.spec import OPEN_STATUS, SOURCE_ORDER, UNRESOLVED_STATUS

_THIRTY_DAYS_MICROS = 30 * 86_400_000_000


def per_office_month(clean: DataFrame) -> DataFrame:
    """Complaints and unreconciled complaints per (office, filing month)."""
    return clean.groupBy("area_responsable", month_of("fecha_ingreso").alias("month")).agg(
        F.count(F.lit(1)).alias("complaints"),
        F.count_if(F.col("estado_procesal") == UNRESOLVED_STATUS).alias("unresolved"),
    )


def _lateness_counts() -> list[Column]:
    """Rows, dated rows, rows arriving over 30 days after filing, and the longest delay in days."""
    dated = F.col("fecha_ingreso").isNotNull()
    late = dated & (
        F.unix_micros("received_at") > utc_micros_of_midnight("fecha_ingreso") + F.lit(_THIRTY_DAYS_MICROS)
    )
    return [
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(dated).alias("dated"),
        F.count_if(late).alias("late"),
        F.max(F.when(dated, delay_days("fecha_ingreso", "received_at"))).cast("int").alias("max_delay_days"),
    ]


def late_arrivals(clean: DataFrame) -> DataFrame:
    """Per UTC delivery month: rows, dated rows, rows arriving over 30 days after filing, longest delay."""
    return clean.groupBy(utc_month("received_at").alias("month")).agg(*_lateness_counts())


def daily_lateness(clean: DataFrame) -> DataFrame:
    """The counts of :func:`late_arrivals` per UTC day of arrival, as event-time windows.

    Days start at UTC midnight. Counts of separate batches of rows add up. Columns: ``day`` (window start) and the counts.
    """
    daily = clean.groupBy(F.window("received_at", "1 day")).agg(*_lateness_counts())
    return daily.select(F.col("window.start").alias("day"), "row_count", "dated", "late", "max_delay_days")


def monthly_from_daily(daily: DataFrame) -> DataFrame:
    """Roll per-day counts of :func:`daily_lateness` up to the month rows of :func:`late_arrivals`."""
    return daily.groupBy(utc_month("day").alias("month")).agg(
        F.sum("row_count").cast("bigint").alias("row_count"),
        F.sum("dated").cast("bigint").alias("dated"),
        F.sum("late").cast("bigint").alias("late"),
        F.max("max_delay_days").cast("int").alias("max_delay_days"),
    )


def year_date_mismatch(clean: DataFrame) -> DataFrame:
    """Rows whose creation year differs from the filing year, counted per (year, filing year)."""
    filing_year = F.year("fecha_ingreso")
    both = clean.where(F.col("anio_creacion").isNotNull() & F.col("fecha_ingreso").isNotNull())
    return (
        both.where(F.col("anio_creacion") != filing_year)
        .groupBy("anio_creacion", filing_year.alias("filing_year"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def new_members_by_month(
    clean: DataFrame, columns: Sequence[str], order: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """Tuples of ``columns`` appearing for the first time per UTC month of arrival, with a running total.

    The first position of each tuple is a map-side reduced minimum; the running
    total is a window over the monthly table, whose size is the number of
    months, not of rows.
    """
    first = F.min(F.struct(*[F.col(c) for c in order])).alias("_first")
    firsts = clean.groupBy(*columns).agg(first)
    monthly = firsts.groupBy(utc_month(F.col("_first.received_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("new_providers")
    )
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("cumulative_providers", F.sum("new_providers").over(running).cast("bigint"))


def every_month(counts: DataFrame, group: str, value: str) -> DataFrame:
    """Fill ``counts`` (group, month, value) with zeros from each group's first month to the last month of any group.

    The filled table has at most one row per group and month, so it doesn't grow with the rows counted.
    """
    spans = counts.groupBy(group).agg(F.min("month").alias("first"), F.max("month").alias("last"))
    ends = spans.withColumn("last", F.max("last").over(Window.partitionBy()))
    months = F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month")
    empty = ends.select(group, months, F.lit(0).cast("long").alias(value))
    return counts.select(group, "month", value).union(empty).groupBy(group, "month").agg(F.sum(value).alias(value))


def against_months_before(filed: DataFrame, group: str, months: int = 12) -> DataFrame:
    """Rows per group and month (``month``: its first day), their mean over the ``months`` before, and the ratio of both.

    Months without rows count as 0. The mean is null until a group has that many months behind it.
    """
    monthly = every_month(filed.groupBy(group, "month").agg(F.count(F.lit(1)).alias("complaints")), group, "complaints")
    order = Window.partitionBy(group).orderBy("month")
    mean = F.avg("complaints").over(order.rowsBetween(-months, -1))
    based = monthly.withColumn("baseline", F.when(F.row_number().over(order) > months, mean))
    ratio = F.when(F.col("baseline") > 0, F.col("complaints") / F.col("baseline"))
    return based.select(group, "month", "complaints", "baseline", ratio.alias("ratio"))


def monthly_snapshots(clean: DataFrame, order: Sequence[str] = SOURCE_ORDER) -> DataFrame:
    """month, estado_procesal, complaints: how many complaints stood in each status at the end of every month.

    A version adds one to its status and takes one from the status before it, in the month it arrives; the snapshots are
    running sums of these changes. So no complaint is repeated for the months in which nothing happens to it. Copies of a
    line follow each other and change nothing.
    """
    versions = Window.partitionBy("_id").orderBy(*order)
    changed = clean.select(
        utc_month("received_at").alias("month"), "estado_procesal",
        F.lag("estado_procesal").over(versions).alias("before"), (F.row_number().over(versions) > 1).alias("again"),
    )
    plus = F.struct(F.col("estado_procesal"), F.lit(1).cast("long").alias("change"))
    minus = F.struct(F.col("before").alias("estado_procesal"), F.lit(-1).cast("long").alias("change"))
    events = changed.select("month", F.explode(F.when(F.col("again"), F.array(plus, minus)).otherwise(F.array(plus))).alias("e"))
    changes = events.groupBy("month", "e.estado_procesal").agg(F.sum("e.change").alias("change"))
    running = Window.partitionBy("estado_procesal").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    sums = every_month(changes, "estado_procesal", "change").withColumn("complaints", F.sum("change").over(running))
    return sums.where("complaints > 0").select("month", "estado_procesal", "complaints")


def time_to_close(clean: DataFrame, group: str = "giro", order: Sequence[str] = SOURCE_ORDER) -> DataFrame:
    """Per ``group`` and duration in days at which complaints close: how many lasted that long, closed then, and stay open.

    A complaint runs from its earliest filing date to the UTC day on which its first version with a closing status
    arrived; an empty status and ``En Proceso`` don't close it. One that is still open lasts until the last day of
    deliveries and counts as at risk up to then. ``open_share`` estimates the share of complaints still open after that
    many days (the product-limit estimate). Complaints without a filing date are left out. The group is that of the last version.

    After one pass per complaint, only counts per group and day remain, whose number doesn't grow with the complaints.
    """
    closing = ~F.lower("estado_procesal").isin("", OPEN_STATUS.lower())
    cases = clean.groupBy("_id").agg(
        F.min("fecha_ingreso").cast("date").alias("filed"), utc_date(F.min(F.when(closing, F.col("received_at")))).alias("closed_on"),
        utc_date(F.max("received_at")).alias("seen"), F.max(F.struct(*order, group))[group].alias(group),
    )
    lasted = F.greatest(F.datediff("closed_on", "filed"), F.lit(0))
    open_since = F.when(F.col("closed_on").isNull(), F.col("filed"))
    counts = cases.groupBy(group, lasted.alias("lasted"), open_since.alias("since"), F.col("filed").isNotNull().alias("dated")).agg(
        F.count(F.lit(1)).alias("n"), F.max("seen").alias("seen")
    )
    until = counts.withColumn("last_day", F.max("seen").over(Window.partitionBy())).where("dated")
    waited = F.greatest(F.datediff("last_day", "since"), F.lit(0))
    closed = F.sum(F.when(F.col("since").isNull(), F.col("n")).otherwise(0))
    daily = until.groupBy(group, F.when(F.col("since").isNull(), F.col("lasted")).otherwise(waited).alias("days")).agg(
        F.sum("n").alias("n"), closed.alias("closed")
    )
    longest_first = Window.partitionBy(group).orderBy(F.desc("days"))
    at_risk = daily.withColumn("at_risk", F.sum("n").over(longest_first)).where("closed > 0")
    running = Window.partitionBy(group).orderBy("days")
    share = F.product(1 - F.col("closed") / F.col("at_risk")).over(running)
    return at_risk.select(group, "days", "at_risk", "closed", share.alias("open_share"))
