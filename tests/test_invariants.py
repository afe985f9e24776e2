"""Laws of the star, the merge, the streams and the estimates, checked on the given tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starloom.operators import estimates, history, quality, timeline
from starloom.operators import star as star_ops
from starloom.operators.clean import clean_complaints
from starloom.operators.star import build_star
from starloom.plans import cleaning, modelling, refresh, reports
from starloom.plans import history as history_plans
from starloom.spec import REQUIRED_COLUMNS
from starloom.streaming import landing


@pytest.fixture(scope="module")
def clean_small(spark, data_root):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.001", "complaint_rows.parquet"))
    return clean_complaints(rows).cache()


def _keyed(df, key):
    return sorted(tuple(r) for r in df.orderBy(key).collect())


def test_keys_are_dense_and_ignore_input_partitioning(spark, clean_small):
    star = build_star(clean_small)
    shuffled = build_star(clean_small.repartition(7, F.rand(seed=3)))
    for name in ("dim_proveedor", "dim_ubicacion", "dim_categoria", "dim_motivo"):
        key = star[name].columns[0]
        keys = [r[0] for r in star[name].select(key).orderBy(key).collect()]
        assert keys == list(range(1, len(keys) + 1))
        assert _keyed(star[name], key) == _keyed(shuffled[name], key)
    fact = star["fact_quejas"]
    assert fact.count() == clean_small.count()
    assert fact.where(F.col("proveedor_id").isNull() | F.col("motivo_id").isNull()).count() == 0


def test_roundtrip_check_is_clean(spark, small_dir):
    row = modelling.star_roundtrip_check(spark, small_dir).first()
    assert row["clean_rows"] == row["fact_rows"] and row["missing_rows"] == row["extra_rows"] == row["null_keys"] == 0


def test_merge_is_idempotent_and_equals_latest(spark, clean_small, scratch):
    table = os.path.join(scratch, "latest")
    cutoff = F.col("received_at") < F.lit("2022-01-01T00:00:00Z").cast("timestamp")
    files = lambda: {f: os.path.getmtime(os.path.join(table, f)) for f in os.listdir(table) if f.endswith(".parquet")}
    history.merge_latest(clean_small.where(cutoff), table)
    before = files()
    history.merge_latest(clean_small.where(~cutoff), table)
    # Stored files are not rewritten.
    assert before and before.items() <= files().items()
    once = sorted(map(tuple, history.read_merged(spark, table).collect()), key=str)
    history.merge_latest(clean_small.where(~cutoff), table)
    twice = sorted(map(tuple, history.read_merged(spark, table).collect()), key=str)
    want = sorted(map(tuple, history.latest_per_key(clean_small).collect()), key=str)
    assert once == twice == want
    compacted = spark.read.parquet(history.compact(spark, table, table + "-compact"))
    assert sorted(map(tuple, compacted.collect()), key=str) == want


def test_streams_survive_restarts(spark, data_root, scratch):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.001", "complaint_rows.parquet"))
    source = os.path.join(scratch, "arrivals")
    years = sorted(r[0] for r in rows.select(F.year("received_at")).distinct().collect())
    first, rest = years[: len(years) // 2], years[len(years) // 2:]

    def deliver(ys):
        for y in ys:
            rows.where(F.year("received_at") == y).write.mode("overwrite").parquet(os.path.join(source, f"y={y}"))

    def run(start, sink, state):
        stream = landing.landed_stream(spark, os.path.join(source, "y=*"), max_files_per_trigger=1)
        start(stream, sink, state).awaitTermination()

    names = ("clean", "dedupe", "latest", "counts", "late")
    sinks = {n: (os.path.join(scratch, n), os.path.join(scratch, n + "-state")) for n in names}
    starts = {
        "clean": landing.start_clean_landing,
        "dedupe": landing.start_dedupe_lines,
        "latest": landing.start_latest_status,
        "counts": landing.start_unresolved_counts,
        "late": landing.start_late_arrivals,
    }
    # The newest files arrive first: no row is too late to count.
    deliver(rest)
    for n in starts:
        run(starts[n], *sinks[n])
    deliver(first)
    for n in starts:
        run(starts[n], *sinks[n])
        run(starts[n], *sinks[n])
    clean_all = clean_complaints(rows, date_format="yyyy-MM-dd")
    as_set = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert as_set(spark.read.parquet(sinks["clean"][0]).select(*clean_all.columns)) == as_set(clean_all)
    dedupe_cols = ["_id", "src_file", "src_line", "received_at", "estado_procesal"]
    assert as_set(spark.read.parquet(sinks["dedupe"][0]).select(*dedupe_cols)) == as_set(
        history.dedupe_lines(rows).select(*dedupe_cols)
    )
    latest_cols = ["_id", "estado_procesal", "src_file", "src_line", "received_at"]
    assert as_set(history.read_merged(spark, sinks["latest"][0]).select(*latest_cols)) == as_set(
        history.latest_per_key(clean_all).select(*latest_cols)
    )
    assert as_set(spark.read.parquet(sinks["counts"][0])) == as_set(modelling.unresolved_by_giro(clean_all))
    late_daily = spark.read.parquet(sinks["late"][0])
    assert as_set(timeline.monthly_from_daily(late_daily)) == as_set(timeline.late_arrivals(clean_all))


def test_estimates_are_within_bounds(spark, clean_small):
    est = {r["estado"]: r["providers_estimate"] for r in estimates.distinct_per_group(
        clean_small, "estado", ["razon_social", "nombre_comercial"], "p").withColumnRenamed("p", "providers_estimate").collect()}
    exact = {r["estado"]: r["n"] for r in clean_small.groupBy("estado").agg(
        F.count_distinct(F.struct("razon_social", "nombre_comercial")).alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k in exact:
        assert abs(est[k] - exact[k]) <= 0.05 * exact[k]
    total = clean_small.count()
    shares = {r["razon_social"]: r["n"] / total for r in clean_small.where(F.col("razon_social").isNotNull())
              .groupBy("razon_social").agg(F.count("*").alias("n")).collect()}
    hits = {r["razon_social"]: r["share"] for r in estimates.heavy_hitters(clean_small, "razon_social", 0.01).collect()}
    assert {k for k, v in shares.items() if v >= 0.01} <= hits.keys()
    assert all(shares[k] >= 0.005 and abs(v - shares[k]) <= 0.05 * shares[k] for k, v in hits.items())
    delays = sorted(
        r[0] for r in clean_small.where(F.col("fecha_ingreso").isNotNull())
        .select(F.datediff(F.to_date("received_at"), F.to_date("fecha_ingreso"))).collect()
    )
    for r in estimates.delay_quantiles(clean_small, [0.5, 0.9, 0.99]).collect():
        ranks = [i + 1 for i, d in enumerate(delays) if d == r["delay_days"]]
        assert ranks and any(abs(k / len(delays) - r["q"]) <= 0.01 for k in range(ranks[0], ranks[-1] + 1))


def test_provider_groups_match_union_find(spark, clean_small):
    got = {r["razon_social"]: (r["group_key"], r["group_size"]) for r in quality.linked_groups(clean_small).collect()}
    pairs = clean_small.where(F.col("razon_social").isNotNull()).select("razon_social", "nombre_comercial").distinct().collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_trade = {}
    for name, trade in pairs:
        find(("n", name))
        if trade:
            by_trade.setdefault(trade, []).append(name)
    for names in by_trade.values():
        for other in names[1:]:
            parent[find(("n", other))] = find(("n", names[0]))
    groups = {}
    for node in list(parent):
        if node[0] == "n":
            groups.setdefault(find(node), []).append(node[1])
    want = {}
    for members in groups.values():
        key = min(members, key=lambda s: s.encode("utf-8"))
        for m in members:
            want[m] = (key, len(members))
    assert got == want


def test_refresh_rerun_publishes_the_complete_set(spark, small_dir):
    counts = {r["table_name"]: r["row_count"] for r in refresh.refresh_rerun(spark, small_dir).collect()}
    once = {r["table_name"]: r["row_count"] for r in refresh.daily_refresh(spark, small_dir).collect()}
    assert counts == once
    assert counts["fact_quejas"] == counts["clean"]


def test_plans_stay_in_the_jvm_and_push_filters(spark, small_dir):
    clean_plan = cleaning.clean_rows(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in clean_plan and "BatchEvalPython" not in clean_plan and "ArrowEvalPython" not in clean_plan
    unresolved = reports.unresolved_cases(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(estado_procesal), EqualTo(estado_procesal,No Conciliada)]" in unresolved
    ranking = reports.top_providers_per_state(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in ranking and "BroadcastNestedLoopJoin" not in ranking


def test_shuffle_joined_star_equals_broadcast_star(spark, clean_small):
    broadcast = build_star(clean_small)
    spark.conf.set("starloom.broadcast.maxBytes", "1")
    try:
        shuffled = build_star(clean_small)
        plan = shuffled["fact_quejas"]._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan
        for name in broadcast:
            assert sorted(map(tuple, shuffled[name].collect()), key=str) == sorted(map(tuple, broadcast[name].collect()), key=str)
    finally:
        spark.conf.unset("starloom.broadcast.maxBytes")


def test_hot_tuples_split_off_give_the_same_star(spark, clean_small):
    broadcast = build_star(clean_small)
    settings = {"starloom.skew.minHotRows": "1", "spark.sql.shuffle.partitions": "64"}
    before = {k: spark.conf.get(k, None) for k in (*settings, "starloom.broadcast.maxBytes")}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        members, sizes = star_ops.numbered_members(clean_small)
        dims = star_ops.DIMENSIONS
        assert sizes["dim_proveedor"].source_rows == clean_small.count()
        thresholds = {d.name: star_ops.hot_threshold(spark, sizes[d.name].source_rows) for d in dims}
        # The largest provider holds far more than 1/64 of the rows, so the split path has work.
        assert members.where((F.col("_dim") == 0) & (F.col("_rows") > thresholds["dim_proveedor"])).count() >= 1
        # A limit that holds every dimension's hot tuples but not the provider dimension itself.
        limit = max(star_ops.hot_bytes(members, dims, d, thresholds[d.name]) for d in dims)
        assert limit < sizes["dim_proveedor"].bytes
        spark.conf.set("starloom.broadcast.maxBytes", str(limit))
        split = build_star(clean_small)
        plan = split["fact_quejas"]._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "xxhash64" in plan
        for name in broadcast:
            assert sorted(map(tuple, split[name].collect()), key=str) == sorted(map(tuple, broadcast[name].collect()), key=str)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.mark.parametrize(
    "settings",
    [{}, {"starloom.skew.minHotRows": "1", "spark.sql.shuffle.partitions": "64", "starloom.broadcast.maxBytes": "4000"}],
    ids=["broadcast", "hot-split"],
)
def test_extended_star_keys_every_row_and_keeps_old_keys(spark, clean_small, scratch, settings):
    before_conf = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        cutoff = history_plans.first_load()
        root = os.path.join(scratch, "star")
        modelling.publish_star_from_clean(spark, clean_small.where(cutoff), root)
        dims = [d.name for d in star_ops.DIMENSIONS]
        as_set = lambda df: sorted(map(tuple, df.collect()), key=str)
        first_run = {name: set(as_set(spark.read.parquet(os.path.join(root, name)))) for name in dims}
        modelling.extend_star(spark, clean_small.where(~cutoff), root)
        tables = {name: spark.read.parquet(os.path.join(root, name)) for name in ["fact_quejas", *dims]}
        for name in dims:
            after = as_set(tables[name])
            assert first_run[name] <= set(after)
            keys = sorted(r[0] for r in after)
            assert keys == list(range(1, len(keys) + 1))
        cols = list(REQUIRED_COLUMNS)
        rebuilt = star_ops.rebuild_from_star(tables).select(*cols)
        assert as_set(rebuilt) == as_set(clean_small.select(*cols))
    finally:
        for k, v in before_conf.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_fact_keeps_rows_without_a_member(spark, clean_small):
    tables = star_ops.build_dimensions(clean_small)
    motives = tables["dim_motivo"]
    gone = motives.orderBy("motivo_id").first()["motivo_id"]
    fact = star_ops.build_fact(clean_small, {**tables, "dim_motivo": motives.where(F.col("motivo_id") != gone)})
    assert fact.count() == clean_small.count()
    assert fact.where("motivo_id is null").count() > 0


def test_stopped_rerun_leaves_the_published_tables(spark, data_root, scratch):
    drops = spark.read.parquet(os.path.join(data_root, "sf0.001", "csv_drops.parquet"))
    ids = [r[0] for r in drops.select("drop_id").orderBy("drop_id").collect()]

    def stop(name):
        if name == "fact_quejas":
            raise refresh.RefreshStopped(name)

    def contents():
        paths = refresh.published_paths(spark, scratch)
        return {n: sorted(map(tuple, spark.read.parquet(p).collect()), key=str) for n, p in paths.items()}

    refresh.refresh(spark, drops.where(F.col("drop_id").isin(ids[: len(ids) // 2])), scratch, "daily")
    first = contents()
    with pytest.raises(refresh.RefreshStopped):
        refresh.refresh(spark, drops, scratch, "daily", after_write=stop)
    assert contents() == first
    refresh.refresh(spark, drops, scratch, "daily")
    assert len(contents()["fact_quejas"]) > len(first["fact_quejas"])
