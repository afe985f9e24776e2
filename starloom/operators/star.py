"""Star-schema modelling: dimensions with first-appearance keys and the fact table.

All four dimensions are found in one pass over the clean rows: each row is
fanned out into one (dimension, tuple, position) record per dimension, reduced
map-side to the first position of every distinct tuple, and shuffled once. The
surviving tuples are numbered together (see :mod:`starloom.operators.keys`).

The fact table joins each clean row to its four tuples with null-safe equality,
so a tuple holding nulls is an ordinary member and no foreign key is ever null.
A dimension is broadcast only when its measured size is under a limit. A larger
one is shuffle-joined, but its hot tuples are split off first: a tuple holding
more rows than one shuffle partition's fair share (one provider may hold a
third of all rows) takes its key from a broadcast of the hot tuples, which are
provably few, and its rows are salted across partitions so that no single task
receives them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import number_by_first_appearance
from starloom.spec import DIMENSIONS, FACT_COLUMNS, FACT_TABLE, SOURCE_ORDER, Dimension

BROADCAST_LIMIT_CONF = "starloom.broadcast.maxBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
# A tuple is hot when it holds more rows than both this floor and its fair
# share (all rows divided by the shuffle partition count).
HOT_MIN_ROWS_CONF = "starloom.skew.minHotRows"
DEFAULT_HOT_MIN_ROWS = 100_000


@dataclass
class DimensionSize:
    """Members of a dimension, their text bytes, and the source rows they stand for (0 if unknown)."""

    rows: int
    bytes: int
    source_rows: int = 0


def _slots(dims: Sequence[Dimension]) -> int:
    return max(len(d.columns) for d in dims)


def first_positions(
    clean: DataFrame, dims: Sequence[Dimension] = DIMENSIONS, order: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """Distinct tuples of every dimension with their first position in ``order``.

    Columns: ``_dim`` (index into ``dims``), ``_k0``.. (the tuple, padded with
    nulls), ``_first`` (struct of the order columns), ``_rows`` (rows holding
    the tuple). Grouping treats null as an ordinary value, so a tuple with
    nulls is one member.
    """
    width = _slots(dims)
    position = F.struct(*[F.col(c) for c in order])
    records = []
    for i, d in enumerate(dims):
        parts = [F.col(c).cast("string") for c in d.columns]
        parts += [F.lit(None).cast("string")] * (width - len(parts))
        records.append(
            F.struct(F.lit(i).alias("_dim"), *[p.alias(f"_k{j}") for j, p in enumerate(parts)], position.alias("_pos"))
        )
    fanned = clean.select(F.explode(F.array(*records)).alias("r")).select("r.*")
    keys = ["_dim"] + [f"_k{j}" for j in range(width)]
    return fanned.groupBy(*keys).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows"))


def numbered_members(
    clean: DataFrame, dims: Sequence[Dimension] = DIMENSIONS, order: Sequence[str] = SOURCE_ORDER
) -> tuple[DataFrame, dict[str, DimensionSize]]:
    """All dimensions' members with their keys (1..N per dimension), and each dimension's size."""
    tuple_cols = [f"_k{j}" for j in range(_slots(dims))]
    members, by_group = number_by_first_appearance(
        first_positions(clean, dims, order), "_first", "_key", group=["_dim"], measured=tuple_cols, weight="_rows"
    )
    sizes = {}
    for i, d in enumerate(dims):
        found = by_group.get((i,))
        sizes[d.name] = DimensionSize(found.rows, found.bytes, found.weight) if found else DimensionSize(0, 0)
    return members, sizes


def dimension_from_members(members: DataFrame, dims: Sequence[Dimension], dim: Dimension) -> DataFrame:
    """One dimension table (key first, then its natural-key columns) out of the numbered members."""
    i = list(dims).index(dim)
    return members.where(F.col("_dim") == i).select(
        F.col("_key").alias(dim.key), *[F.col(f"_k{j}").alias(c) for j, c in enumerate(dim.columns)]
    )


def build_dimensions(
    clean: DataFrame, dims: Sequence[Dimension] = DIMENSIONS, order: Sequence[str] = SOURCE_ORDER
) -> dict[str, DataFrame]:
    """Every dimension of the star, keyed by table name."""
    members, _ = numbered_members(clean, dims, order)
    return {d.name: dimension_from_members(members, dims, d) for d in dims}


def build_dimension(
    clean: DataFrame, dim: Dimension, order: Sequence[str] = SOURCE_ORDER
) -> DataFrame:
    """A single dimension: distinct tuples of ``dim.columns`` numbered by first appearance."""
    return build_dimensions(clean, [dim], order)[dim.name]


def member_sizes(members: DataFrame, dims: Sequence[Dimension] = DIMENSIONS) -> dict[str, DimensionSize]:
    """Row count and text bytes of every dimension, in one small aggregate job.

    When the members carry ``_rows`` (source rows per tuple), its total is
    reported as each dimension's ``source_rows``.
    """
    width = _slots(dims)
    text = sum((F.coalesce(F.octet_length(f"_k{j}"), F.lit(0)) for j in range(width)), F.lit(0))
    weight = F.col("_rows") if "_rows" in members.columns else F.lit(0)
    rows = members.groupBy("_dim").agg(
        F.count(F.lit(1)).alias("n"), F.sum(text + 8).alias("b"), F.sum(weight).alias("w")
    ).collect()
    found = {r["_dim"]: DimensionSize(int(r["n"]), int(r["b"] or 0), int(r["w"] or 0)) for r in rows}
    return {d.name: found.get(i, DimensionSize(0, 0)) for i, d in enumerate(dims)}


def broadcast_limit(spark) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_LIMIT)))


def hot_threshold(spark, source_rows: int) -> int:
    """Row count above which a tuple is hot: its fair share of one shuffle partition, with a floor.

    Fewer tuples than there are shuffle partitions can exceed the fair share,
    so the hot tuples of a dimension are a table of bounded size.
    """
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    floor = int(spark.conf.get(HOT_MIN_ROWS_CONF, str(DEFAULT_HOT_MIN_ROWS)))
    return max(source_rows // partitions, floor)


def _null_safe_match(left: DataFrame, right: DataFrame, columns: Sequence[str], prefix: str):
    cond = None
    for c in columns:
        eq = left[c].eqNullSafe(right[f"{prefix}{c}"])
        cond = eq if cond is None else cond & eq
    return cond


def _member_rows(members: DataFrame, dims: Sequence[Dimension], dim: Dimension) -> DataFrame:
    i = list(dims).index(dim)
    return members.where(F.col("_dim") == i)


def hot_bytes(members: DataFrame, dims: Sequence[Dimension], dim: Dimension, threshold: int) -> int:
    """Text bytes (plus 8 per tuple) of ``dim``'s hot tuples: one small aggregate over the numbered members."""
    text = sum((F.coalesce(F.octet_length(f"_k{j}"), F.lit(0)) for j in range(len(dim.columns))), F.lit(0)) + F.lit(8)
    hot = _member_rows(members, dims, dim).where(F.col("_rows") > threshold)
    row = hot.agg(F.sum(text).alias("b")).first()
    return int(row["b"] or 0)


def _lookup_split_hot(
    out: DataFrame, members: DataFrame, dims: Sequence[Dimension], dim: Dimension, threshold: int, spread: Sequence[str]
) -> DataFrame:
    """Null-safe key lookup for a dimension too large to broadcast, with hot tuples split off.

    Hot tuples (more than ``threshold`` rows) are broadcast and looked up
    map-side; their rows get a salt in 1..P from a hash of ``spread`` (the
    source-order columns), so they scatter over the shuffle and match nothing
    there. Every other row has salt 0 and meets its tuple in a sort-merge join
    against the remaining members, which carry salt 0.
    """
    partitions = max(int(out.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    rows = _member_rows(members, dims, dim)
    tuple_cols = [F.col(f"_k{j}") for j in range(len(dim.columns))]
    hot = rows.where(F.col("_rows") > threshold).select(
        F.col("_key").alias("_hot_key"), *[t.alias(f"_h_{c}") for t, c in zip(tuple_cols, dim.columns)]
    )
    cold = rows.where(F.col("_rows") <= threshold).select(
        F.col("_key").alias(dim.key),
        *[t.alias(f"_d_{c}") for t, c in zip(tuple_cols, dim.columns)],
        F.lit(0).alias("_d_salt"),
    )
    hot = F.broadcast(hot)
    tagged = out.join(hot, _null_safe_match(out, hot, dim.columns, "_h_"), "left").drop(
        *[f"_h_{c}" for c in dim.columns]
    )
    scatter = F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.lit(partitions)) + F.lit(1)
    tagged = tagged.withColumn("_salt", F.when(F.col("_hot_key").isNull(), F.lit(0)).otherwise(scatter))
    cold = cold.hint("merge")
    cond = _null_safe_match(tagged, cold, dim.columns, "_d_") & (tagged["_salt"] == cold["_d_salt"])
    joined = tagged.join(cold, cond, "left")
    keyed = joined.withColumn(dim.key, F.coalesce(F.col("_hot_key"), F.col(dim.key)).cast("bigint"))
    return keyed.drop("_hot_key", "_salt", "_d_salt", *[f"_d_{c}" for c in dim.columns])


def attach_keys(
    clean: DataFrame,
    tables: dict[str, DataFrame],
    dims: Sequence[Dimension] = DIMENSIONS,
    sizes: dict[str, DimensionSize] | None = None,
    members: DataFrame | None = None,
    spread: Sequence[str] = SOURCE_ORDER,
) -> DataFrame:
    """Add each dimension's key to the clean rows by null-safe lookup of its tuple.

    Dimensions whose measured size is under the broadcast limit are broadcast.
    Larger ones are sort-merge joined, which spills instead of holding the
    dimension in memory; when the numbered ``members`` (with per-tuple row
    counts) are given, hot tuples are first split off and broadcast (see
    :func:`hot_threshold`), so a provider holding a third of all rows does not
    make one task of the join. The hot tuples are measured first and, should
    they exceed the broadcast limit too, the plain sort-merge join is used and
    adaptive execution splits the skewed partitions. Without ``sizes`` the
    optimizer decides.
    """
    spark = clean.sparkSession
    limit = broadcast_limit(spark)
    scatter_by = [c for c in spread if c in clean.columns] or list(clean.columns)
    out = clean
    for d in dims:
        size = sizes[d.name] if sizes is not None else None
        if size is not None and size.bytes > limit and members is not None and size.source_rows > 0:
            threshold = hot_threshold(spark, size.source_rows)
            if hot_bytes(members, dims, d, threshold) <= limit:
                out = _lookup_split_hot(out, members, dims, d, threshold, scatter_by)
                continue
        table = tables[d.name]
        renamed = table.select(F.col(d.key), *[F.col(c).alias(f"_d_{c}") for c in d.columns])
        if size is not None:
            renamed = F.broadcast(renamed) if size.bytes <= limit else renamed.hint("merge")
        cond = _null_safe_match(out, renamed, d.columns, "_d_")
        out = out.join(renamed, cond, "left").drop(*[f"_d_{c}" for c in d.columns])
    return out


def build_fact(
    clean: DataFrame,
    tables: dict[str, DataFrame],
    dims: Sequence[Dimension] = DIMENSIONS,
    sizes: dict[str, DimensionSize] | None = None,
    members: DataFrame | None = None,
) -> DataFrame:
    """The fact table: one row per clean row with its foreign keys."""
    return attach_keys(clean, tables, dims, sizes, members).select(*FACT_COLUMNS)


def build_star(clean: DataFrame, order: Sequence[str] = SOURCE_ORDER) -> dict[str, DataFrame]:
    """Four dimensions and the fact table, keyed by table name (fact first)."""
    members, sizes = numbered_members(clean, DIMENSIONS, order)
    dims = {d.name: dimension_from_members(members, DIMENSIONS, d) for d in DIMENSIONS}
    return {FACT_TABLE: build_fact(clean, dims, DIMENSIONS, sizes, members), **dims}


def star_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each star table, one row per table, as one union of counts."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def rebuild_from_star(tables: dict[str, DataFrame], dims: Sequence[Dimension] = DIMENSIONS) -> DataFrame:
    """Replace each fact key by its dimension tuple (the inverse of :func:`build_fact`)."""
    out = tables[FACT_TABLE]
    for d in dims:
        out = out.join(tables[d.name], d.key, "left")
    return out


def members_of(tables: dict[str, DataFrame], dims: Sequence[Dimension] = DIMENSIONS) -> DataFrame:
    """Stored dimensions stacked back into the numbered-members layout (``_dim``, ``_k*``, ``_key``)."""
    width = _slots(dims)
    parts = []
    for i, d in enumerate(dims):
        cols = [F.col(c).cast("string") for c in d.columns] + [F.lit(None).cast("string")] * (width - len(d.columns))
        parts.append(
            tables[d.name].select(
                F.lit(i).alias("_dim"), *[c.alias(f"_k{j}") for j, c in enumerate(cols)], F.col(d.key).alias("_key")
            )
        )
    return reduce(DataFrame.unionByName, parts)


def new_members(
    existing: DataFrame,
    clean: DataFrame,
    dims: Sequence[Dimension] = DIMENSIONS,
    order: Sequence[str] = SOURCE_ORDER,
    firsts: DataFrame | None = None,
) -> DataFrame:
    """Tuples of ``clean`` not yet in ``existing``, keyed after each dimension's largest key.

    Existing keys never change. New tuples are numbered N+1, N+2, ... per
    dimension in order of first appearance among the new rows. The largest
    existing key per dimension is a table of one row per dimension.
    ``firsts`` is :func:`first_positions` of ``clean`` when already computed.
    """
    width = _slots(dims)
    tuple_cols = [f"_k{j}" for j in range(width)]
    firsts = firsts if firsts is not None else first_positions(clean, dims, order)
    known = existing.select("_dim", *tuple_cols)
    cond = firsts["_dim"] == known["_dim"]
    for c in tuple_cols:
        cond = cond & firsts[c].eqNullSafe(known[c])
    fresh = firsts.join(known, cond, "left_anti")
    numbered, _ = number_by_first_appearance(fresh, "_first", "_key", group=["_dim"])
    tops = existing.groupBy("_dim").agg(F.max("_key").alias("_top"))
    shifted = numbered.join(F.broadcast(tops), "_dim", "left").withColumn(
        "_key", (F.col("_key") + F.coalesce(F.col("_top"), F.lit(0))).cast("bigint")
    )
    return shifted.select("_dim", *tuple_cols, "_key")


def batch_members(members: DataFrame, firsts: DataFrame, dims: Sequence[Dimension] = DIMENSIONS) -> DataFrame:
    """The numbered members holding the tuples of one batch, with the batch's rows per tuple.

    ``members`` are all stored members (``_dim``, ``_k*``, ``_key``), new ones
    included; ``firsts`` is :func:`first_positions` of the batch. Both are
    dimension-sized, and every tuple of the batch matches exactly one member.
    Columns: ``_dim``, ``_k*``, ``_key``, ``_rows``.
    """
    tuple_cols = [f"_k{j}" for j in range(_slots(dims))]
    cond = firsts["_dim"] == members["_dim"]
    for c in tuple_cols:
        cond = cond & firsts[c].eqNullSafe(members[c])
    return firsts.join(members, cond).select(
        firsts["_dim"], *[firsts[c] for c in tuple_cols], members["_key"], firsts["_rows"]
    )
