"""Dense surrogate keys numbered by first appearance.

A global ``row_number()`` over an unpartitioned window would sort every member
in one task. Instead the members are range-partitioned and sorted by their first
position, each partition is numbered locally, and the per-partition counts
supply the offsets. The work spreads over all tasks however the positions are
skewed, because range bounds come from a sample of the data.

The sorted, locally numbered table is checkpointed to the session's shared
checkpoint folder, so the counts and the final numbering read the same
partitioning even if an executor is lost between the two steps. The counts
table has one row per (group, partition), a size fixed by the partition count
and not by the data; it is collected once, turned into offsets, and broadcast
back. The same pass measures each group's rows and text bytes, and totals an
optional weight column (such as the source rows each member stands for).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import checkpoint_dir


@dataclass(frozen=True)
class GroupSize:
    """Rows of one numbered group, the UTF-8 bytes of its measured text columns, and its total weight."""

    rows: int
    bytes: int
    weight: int = 0


def number_by_first_appearance(
    members: DataFrame,
    position: str,
    key: str,
    group: Sequence[str] = (),
    measured: Sequence[str] = (),
    weight: str | None = None,
) -> tuple[DataFrame, dict[tuple, GroupSize]]:
    """Add ``key``: 1..N per ``group`` in ascending order of ``position``.

    ``position`` must be unique within a group (a member's first position in
    source order); ``group`` numbers several dimensions in one pass. Returns
    the input columns plus ``key`` (bigint), and each group's size: rows,
    bytes of the ``measured`` text columns plus 8 per row, and the sum of the
    ``weight`` column (0 without one).
    """
    spark = members.sparkSession
    checkpoint_dir(spark)
    order = [F.col(c) for c in group] + [F.col(position)]
    ranked = (
        members.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    text = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in measured), F.lit(0)) + F.lit(8)
    weighed = F.col(weight) if weight else F.lit(0)
    # One row per (group, partition): bounded by the partition count.
    stats = (
        ranked.groupBy(*group, "_part")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min("_seq").alias("_seq0"),
            F.sum(text).alias("_bytes"),
            F.sum(weighed).alias("_weight"),
        )
        .collect()
    )
    stats.sort(key=lambda r: (tuple(r[g] for g in group), r["_part"]))
    offsets, sizes, running = [], {}, {}
    for r in stats:
        g = tuple(r[c] for c in group)
        before = running.get(g, 0)
        offsets.append((*g, r["_part"], r["_seq0"], before))
        running[g] = before + r["_n"]
        prev = sizes.get(g, GroupSize(0, 0))
        sizes[g] = GroupSize(
            prev.rows + r["_n"], prev.bytes + int(r["_bytes"] or 0), prev.weight + int(r["_weight"] or 0)
        )
    group_fields = [members.schema[c] for c in group]
    schema = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in group_fields] + ["_part int", "_seq0 bigint", "_before bigint"]
    )
    offset_table = spark.createDataFrame(offsets, schema)
    joined = ranked.join(F.broadcast(offset_table), [*group, "_part"])
    numbered = joined.withColumn(
        key, (F.col("_before") + F.col("_seq") - F.col("_seq0") + F.lit(1)).cast("bigint")
    )
    return numbered.drop("_part", "_seq", "_seq0", "_before"), sizes
