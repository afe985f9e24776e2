"""The warehouse as readers see it while it is refreshed and extended."""

from __future__ import annotations

import os
import threading
from collections import Counter, defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from starloom.operators import gate
from starloom.operators.clean import clean_complaints
from starloom.operators.timeline import against_months_before, monthly_snapshots
from starloom.plans.republish import WAREHOUSE_TABLES, republish
from starloom.sources.fixed_place import FixedPlace
from starloom.spec import DIMENSIONS, FACT_COLUMNS, FACT_TABLE, STAR_TABLES
from starloom.streaming.landing import landed_stream
from starloom.streaming.star_additions import GrowingStar, start_into_star


def _landed(spark, small_dir):
    return spark.read.parquet(os.path.join(small_dir, "complaint_rows.parquet"))


def test_readers_see_one_whole_set_during_a_refresh(spark, small_dir, scratch):
    landed = _landed(spark, small_dir)
    early = landed.where("received_at < timestamp '2022-01-01 00:00:00'")
    place = FixedPlace(spark, scratch + "/place", lead_seconds=4)
    republish(place, early)
    reader = spark.newSession()
    # One query over all six names, and a join that loses rows if its tables are of different sets.
    counts = ", ".join(f"(SELECT count(*) FROM default.`{t}`) AS `{t}`" for t in WAREHOUSE_TABLES)
    joins = " ".join(f"JOIN default.`{d.name}` USING ({d.key})" for d in DIMENSIONS)
    query = f"SELECT {counts}, (SELECT count(*) FROM default.{FACT_TABLE} {joins}) AS joined"
    seen, stop = [], threading.Event()

    def read():
        while not stop.is_set():
            seen.append(tuple(reader.sql(query).first()))

    thread = threading.Thread(target=read)
    thread.start()
    try:
        republish(place, landed)
    finally:
        stop.set()
        thread.join()
    after = tuple(reader.sql(query).first())
    assert len(set(seen)) <= 2 and set(seen) <= {seen[0], after} and seen[0] != after
    assert all(s[0] == s[1] == s[-1] for s in [*seen, after])

    place.remove_superseded()
    assert tuple(reader.sql(query).first()) == after
    stored = [spark.read.parquet(f"{place.root}/{t}").count() for t in WAREHOUSE_TABLES]
    assert stored == list(after[:-1])


def test_a_stopped_refresh_changes_nothing_for_readers(spark, small_dir, scratch):
    landed = _landed(spark, small_dir).limit(300)
    place = FixedPlace(spark, scratch + "/place", lead_seconds=2)
    republish(place, landed.limit(100))
    before = spark.table("default.clean").count()

    def stops(store):
        store("clean", clean_complaints(landed))
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        place.replace(stops)
    assert spark.newSession().table("default.clean").count() == before
    republish(FixedPlace(spark, place.root, lead_seconds=2), landed)
    assert spark.newSession().table("default.clean").count() == clean_complaints(landed).count()


def test_stream_into_a_star_loses_and_doubles_nothing(spark, small_dir, scratch):
    landed = _landed(spark, small_dir)
    # Several files, latest arrivals first; each is a batch.
    source = scratch + "/landed"
    for k in (2, 0, 1):
        landed.where(F.pmod(F.year("received_at"), F.lit(3)) == k).coalesce(1).write.mode("append").parquet(source)
    published = {t: os.path.join(small_dir, f"pub_{t}.parquet") for t in STAR_TABLES}
    star = GrowingStar(published, scratch + "/added")
    stops = {"left": 2}

    def stop_before_facts(name: str) -> None:
        if name == DIMENSIONS[-1].name and stops["left"]:
            stops["left"] -= 1
            raise RuntimeError("stopped between members and facts")

    for _ in range(2):
        with pytest.raises(StreamingQueryException):
            rows = landed_stream(spark, source, max_files_per_trigger=1)
            start_into_star(rows, star, scratch + "/state", after_write=stop_before_facts).awaitTermination()
        assert star.tables(spark)[FACT_TABLE].count() == spark.read.parquet(published[FACT_TABLE]).count()
    for _ in range(2):
        start_into_star(landed_stream(spark, source, max_files_per_trigger=1), star, scratch + "/state").awaitTermination()

    assert star.commits(spark).count() == 3
    clean = clean_complaints(landed, date_format="yyyy-MM-dd")
    star.add(clean, 1)  # a batch that is replayed after its commit
    tables = star.tables(spark)
    old = Counter(map(tuple, spark.read.parquet(published[FACT_TABLE]).select(*FACT_COLUMNS).collect()))
    new = Counter(map(tuple, tables[FACT_TABLE].select(*FACT_COLUMNS).collect())) - old
    assert new.total() == clean.count()

    members = {}
    for d in DIMENSIONS:
        rows = [tuple(r) for r in tables[d.name].select(d.key, *d.columns).collect()]
        assert len({r[0] for r in rows}) == len(rows)
        members[d.name] = {r[0]: r[1:] for r in rows}
        stored = defaultdict(list)
        for key, *values in spark.read.parquet(published[d.name]).select(d.key, *d.columns).collect():
            stored[tuple(values)].append(key)
        used = defaultdict(set)
        for fact in new:
            key = fact[FACT_COLUMNS.index(d.key)]
            used[members[d.name][key]].add(key)
        top = max(k for keys in stored.values() for k in keys)
        for values, keys in used.items():
            assert len(keys) == 1
            assert keys == {min(stored[values])} if values in stored else min(keys) > top
    facts = Counter()
    for fact, n in new.items():
        values = [v for d in DIMENSIONS for v in members[d.name][fact[FACT_COLUMNS.index(d.key)]]]
        facts[(*fact[:5], *values)] += n
    source_columns = [*FACT_COLUMNS[:5], *(c for d in DIMENSIONS for c in d.columns)]
    assert facts == Counter(map(tuple, clean.select(*source_columns).collect()))


def test_gate_sets_bad_lines_aside_with_their_reasons(spark, scratch):
    # Made-up lines: one good, one with a letter in its year, one with nothing right, and a copy.
    rows = [
        ("f", 1, "A1", "2021-03-04", " Conciliada ", "2021.0"),
        ("f", 2, "A2", "2021-03-04", "Conciliada", "2O21"),
        ("f", 3, "N/A", "2021-02-30", "conciliada", "2021\n"),
        ("f", 2, "A2", "2021-03-04", "Conciliada", "2O21"),
    ]
    landed = spark.createDataFrame(rows, "src_file string, src_line bigint, expediente string, fecha_ingreso string, estado_procesal string, anio_creacion string")
    counts = gate.pass_through_gate(landed, gate.complaint_rules("yyyy-MM-dd"), scratch + "/gate")
    assert counts == {"tested": 3, "expediente": 1, "fecha_ingreso": 1, "estado_procesal": 1, "anio_creacion": 2}
    stored = spark.read.parquet(scratch + "/gate")
    bad = {r["src_line"]: r for r in gate.gate_side(stored, gate.QUARANTINED).collect()}
    assert bad[2]["failed"] == ["anio_creacion"] and bad[2]["anio_creacion"] == "2O21"
    assert bad[3]["failed"] == ["anio_creacion", "estado_procesal", "expediente", "fecha_ingreso"]
    assert [(r["src_line"], r["estado_procesal"]) for r in gate.gate_side(stored, gate.ACCEPTED).collect()] == [(1, " Conciliada ")]


def test_snapshots_fill_months_without_deliveries(spark):
    rows = [
        (1, "open", "2021-01-05", 1), (1, "open", "2021-01-05", 1), (1, "shut", "2021-04-02", 2),
        (2, "open", "2021-04-03", 3), (2, "open", "2021-05-03", 4),
    ]
    clean = spark.createDataFrame(rows, "_id bigint, estado_procesal string, day string, src_line bigint").selectExpr(
        "_id", "estado_procesal", "cast(concat(day, 'T00:00:00Z') as timestamp) received_at", "'f' src_file", "src_line"
    )
    found = sorted((str(r["month"])[:7], r["estado_procesal"], r["complaints"]) for r in monthly_snapshots(clean).collect())
    assert found == [
        ("2021-01", "open", 1), ("2021-02", "open", 1), ("2021-03", "open", 1),
        ("2021-04", "open", 1), ("2021-04", "shut", 1), ("2021-05", "open", 1), ("2021-05", "shut", 1),
    ]


def test_trend_needs_twelve_months_and_counts_empty_ones(spark):
    filed = [("a", "2020-01-01")] * 6 + [("a", "2021-01-01")] * 2 + [("a", "2021-02-01")] + [(None, "2021-02-01")]
    found = against_months_before(spark.createDataFrame(filed, "giro string, month string").selectExpr("giro", "date(month) month"), "giro").collect()
    a = {str(r["month"])[:7]: r for r in found if r["giro"] == "a"}
    assert len(a) == 14 and a["2020-06"]["complaints"] == 0 and a["2020-12"]["baseline"] is None
    assert (a["2021-01"]["baseline"], a["2021-01"]["ratio"]) == (0.5, 4.0)
    assert a["2021-02"]["baseline"] == pytest.approx(2 / 12)
    assert [(str(r["month"])[:7], r["baseline"]) for r in found if r["giro"] is None] == [("2021-02", None)]
