"""Data-quality findings over the clean rows: conflicts, spelling variants, linked names."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starloom.functions.text import WHITESPACE_CLASS
from starloom.session import checkpoint_dir


def value_conflicts(clean: DataFrame, key: str, value: str, values_name: str) -> DataFrame:
    """Keys recorded with two or more distinct non-null values, with the sorted values and the key's row count.

    The per-key set holds distinct values only, so it is bounded by the number
    of spellings, not by the number of rows.
    """
    rows = clean.where(F.col(key).isNotNull())
    grouped = rows.groupBy(key).agg(
        F.array_sort(F.collect_set(value)).alias(values_name), F.count(F.lit(1)).alias("row_count")
    )
    return grouped.where(F.size(values_name) >= 2)


@F.pandas_udf(StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC form of each value (Arrow-batched; nulls stay null)."""
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


# Characters dropped before folding: zero-width space and byte-order mark.
INVISIBLE_CHARS = "\u200b\ufeff"


def fold_key(c) -> F.Column:
    """NFC, invisible characters removed, inner whitespace runs as one space, trimmed, lower-cased."""
    col = F.col(c) if isinstance(c, str) else c
    text = F.translate(nfc(col), INVISIBLE_CHARS, "")
    text = F.regexp_replace(text, WHITESPACE_CLASS + "+", " ")
    return F.lower(F.btrim(text, F.lit(" ")))


def name_variants(clean: DataFrame, column: str = "razon_social") -> DataFrame:
    """Groups of distinct values that fold to the same key, with two or more members.

    Values are first reduced to one row per distinct value with its row count,
    so the Python normalisation runs once per distinct value, not per row.
    """
    distinct = clean.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    keyed = distinct.withColumn("fold_key", fold_key(column))
    groups = keyed.groupBy("fold_key").agg(F.count(F.lit(1)).alias("variants"), F.sum("_n").alias("row_count"))
    return groups.where(F.col("variants") >= 2).select("fold_key", "variants", F.col("row_count").cast("bigint"))


def merge_candidates(members: DataFrame, key: str, folded: Sequence[str], weight: str) -> DataFrame:
    """Members whose ``folded`` columns fold to another member's, each with the member it would merge into.

    Every ``folded`` column is folded with :func:`fold_key`; members with a
    null there are left out. In each folded group of two or more members the
    target is the member with the largest ``weight``, ties going to the
    smallest ``key``. It is found with one grouped maximum (reduced map-side)
    and joined back, so a group costs one row per member and no pairs are
    formed. Output: the columns of ``members``, then ``merge_into`` (the
    target's key, equal to ``key`` for the target itself) and ``group_size``.
    """
    fold_cols = [f"_fold{j}" for j in range(len(folded))]
    present = members.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in folded]))
    keyed = present.select("*", *[fold_key(c).alias(f) for c, f in zip(folded, fold_cols)])
    best = F.struct(F.col(weight).alias("w"), (-F.col(key)).alias("k"))
    groups = (
        keyed.groupBy(*fold_cols)
        .agg(F.count(F.lit(1)).alias("group_size"), F.max(best).alias("_best"))
        .where(F.col("group_size") >= 2)
        .select(*fold_cols, "group_size", (-F.col("_best.k")).alias("merge_into"))
    )
    joined = keyed.join(groups, fold_cols, "inner")
    return joined.select(
        *members.columns,
        F.col("merge_into").cast(members.schema[key].dataType),
        F.col("group_size").cast("bigint"),
    )


def fold_inflation(dim: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Members of a dimension and how many remain once every natural-key column is folded.

    One row: ``members``, ``folded_members`` (distinct folded tuples, null an
    ordinary value) and ``variant_members``, the members that exist only as
    spellings of another. Folding runs once per member, not per fact row.
    """
    folded = dim.select(*[fold_key(c).alias(f"_fold{j}") for j, c in enumerate(columns)])
    per_tuple = folded.groupBy(*folded.columns).agg(F.count(F.lit(1)).alias("_n"))
    counts = per_tuple.agg(F.sum("_n").alias("members"), F.count(F.lit(1)).alias("folded_members"))
    return counts.select(
        F.coalesce(F.col("members"), F.lit(0)).cast("bigint").alias("members"),
        F.col("folded_members").cast("bigint"),
        (F.coalesce(F.col("members"), F.lit(0)) - F.col("folded_members")).cast("bigint").alias("variant_members"),
    )


def linked_groups(clean: DataFrame, node: str = "razon_social", link: str = "nombre_comercial") -> DataFrame:
    """Connected components of ``node`` values linked by sharing a non-empty ``link`` value.

    Values are numbered first, and a link is known by the smallest number among
    its nodes, so the rounds carry pairs of numbers however long the values are.
    Links of one node are left out: they connect nothing.

    Min-label propagation over the bipartite node-link graph: every round, each
    link takes the smallest label of its nodes and each node the smallest label
    of its links, both as grouped minimums (reduced map-side, so a link shared
    by very many nodes is never gathered in one task). Each round then jumps
    pointers: a label is itself a node of the same group, so a node also takes
    its label's label, which makes the number of rounds grow with the logarithm
    of the group's diameter rather than with the diameter. Rounds repeat until
    no label changes; each round's labels are checkpointed to the shared
    checkpoint folder to keep the plan short. Returns ``node, group_key,
    group_size`` where ``group_key`` is the smallest node value of the group.
    """
    checkpoint_dir(clean.sparkSession)
    present = clean.where(F.col(node).isNotNull())
    pairs = present.select(F.col(node).alias("name"), F.when(F.col(link) != "", F.col(link)).alias("link")).distinct().checkpoint()
    names = pairs.select("name").distinct().withColumn("id", F.monotonically_increasing_id()).checkpoint()
    linked = pairs.where(F.col("link").isNotNull()).join(names, "name").select("id", "link")
    hubs = linked.groupBy("link").agg(F.min("id").alias("hub"), F.max("id").alias("_last")).where("hub <> _last")
    edges = linked.join(hubs, "link").select("id", "hub").checkpoint()
    labels = edges.select("id", F.col("id").alias("label")).distinct().checkpoint()
    while True:
        hub_labels = edges.join(labels, "id").groupBy("hub").agg(F.min("label").alias("label"))
        # A node's own label is among those of its links.
        propagated = edges.join(hub_labels, "hub").groupBy("id").agg(F.min("label").alias("label")).checkpoint()
        via = propagated.select(F.col("id").alias("label"), F.col("label").alias("_far"))
        updated = propagated.join(via, "label").select("id", F.least("label", "_far").alias("label")).checkpoint()
        changed = updated.join(labels.withColumnRenamed("label", "_old"), "id").where("label <> _old")
        labels = updated
        if changed.isEmpty():
            break
    grouped = names.join(labels, "id", "left").select("name", F.coalesce("label", "id").alias("label"))
    groups = grouped.groupBy("label").agg(F.min("name").alias("group_key"), F.count(F.lit(1)).alias("group_size"))
    return grouped.join(groups, "label").select(F.col("name").alias(node), "group_key", F.col("group_size").cast("bigint"))
