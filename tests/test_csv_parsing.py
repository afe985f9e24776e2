"""CSV parsing in Spark against Python's csv module as a brute-force reference."""

from __future__ import annotations

import csv
import io
import os

import pytest

from starloom.plans import refresh
from starloom.sources import deliveries
from starloom.sources.csv_lines import land_files_with_rejects, read_records
from starloom.sources.deliveries import (
    csv_scan,
    defective_records,
    drop_audit,
    land_records,
    land_with_rejects,
    landed_part,
    reject_part,
    reject_report,
    require_columns,
)
from starloom.spec import REQUIRED_COLUMNS

SCHEMA = "drop_id bigint, file_name string, received_at timestamp, body string"


def reference_records(body: str) -> list[list[str | None]]:
    rows = [r for r in csv.reader(io.StringIO(body, newline="")) if r]
    return [[f if f != "" else None for f in r] for r in rows]


# Bodies made up for the test: every line-ending, quoting and blank-line case.
TRICKY = [
    'a,b\n1,"x\ny"\n\n"q""uote",,z\n',
    "a,b\r\n1,2\r\n3,4",
    "a,b\n",
    "a,b\n\n\n1,2\n\n",
    'a,b\n" lead",trail \n"",""\n',
    'a,b\n"comma, inside","line\r\nbreak"\r\n',
    "a,b,c\n1\n1,2,3,4\n",
    "only-header",
]


@pytest.mark.parametrize("body", TRICKY)
def test_tricky_bodies_match_reference(spark, body):
    drops = spark.createDataFrame([(1, "f.csv", None, body)], SCHEMA)
    got = [list(r["fields"]) for r in csv_scan(drops).orderBy("record_no").collect()]
    assert got == reference_records(body)


def test_delivered_files_match_reference(spark, data_root):
    for sub in ("sf0.01", "odd"):
        path = os.path.join(data_root, sub, "csv_drops.parquet")
        if not os.path.exists(path):
            continue
        drops = spark.read.parquet(path)
        bodies = {r["drop_id"]: r["body"] for r in drops.select("drop_id", "body").collect()}
        got: dict[int, list] = {}
        for r in csv_scan(drops).collect():
            got.setdefault(r["drop_id"], []).append((r["record_no"], list(r["fields"])))
        for drop_id, body in bodies.items():
            want = reference_records(body)
            have = [f for _, f in sorted(got.get(drop_id, []))]
            assert have == want, drop_id


def test_audit_and_landing_agree_with_reference(spark, data_root):
    drops = spark.read.parquet(os.path.join(data_root, "sf0.01", "csv_drops.parquet"))
    bodies = {r["drop_id"]: (r["file_name"], r["body"]) for r in drops.collect()}
    audit = {r["drop_id"]: r for r in drop_audit(drops).collect()}
    checks = {r["drop_id"]: r for r in require_columns(drops).collect()}
    landed_counts = {r["file_name"]: r["count"] for r in land_records(drops).groupBy("file_name").count().collect()}
    for drop_id, (name, body) in bodies.items():
        recs = reference_records(body)
        header, data = recs[0], recs[1:]
        a = audit[drop_id]
        assert a["header_fields"] == len(header)
        assert a["records"] == len(data)
        assert a["short_records"] == sum(len(d) < len(header) for d in data)
        assert a["long_records"] == sum(len(d) > len(header) for d in data)
        missing = sorted(c for c in REQUIRED_COLUMNS if c not in header)
        assert list(checks[drop_id]["missing"]) == missing
        accepted = not missing and a["long_records"] == 0
        assert landed_counts.get(name, 0) == (len(data) if accepted else 0)


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_defective_records_match_reference(spark, data_root, sub):
    path = os.path.join(data_root, sub, "csv_drops.parquet")
    if not os.path.exists(path):
        pytest.skip(f"no {sub} folder")
    drops = spark.read.parquet(path)
    # Bodies made up for the test: short, long, blank-line and quoted-newline records.
    extra = spark.createDataFrame(
        [(-1, "made-up.csv", None, 'a,b,c\r\n1,2\r\n\r\n"x\ny",2,3,4\r\n1,2,3\r\n,,,\r\n'), (-2, "header-only.csv", None, "a,b")],
        SCHEMA,
    )
    both = drops.unionByName(extra)
    bodies = {r["drop_id"]: r["body"] for r in both.select("drop_id", "body").collect()}
    want = set()
    for drop_id, body in bodies.items():
        recs = reference_records(body)
        header, data = recs[0], recs[1:]
        for no, rec in enumerate(data, start=1):
            if len(rec) != len(header):
                want.add((drop_id, no, len(header), len(rec), "short" if len(rec) < len(header) else "long"))
    rows = defective_records(both).collect()
    got = {(r["drop_id"], r["record_no"], r["header_fields"], r["record_fields"], r["defect"]) for r in rows}
    assert got == want
    assert (-1, 1, 3, 2, "short") in got and (-1, 2, 3, 4, "long") in got and (-1, 4, 3, 4, "long") in got
    # The reported text is the record itself: parsing it again gives the same field count.
    for r in rows:
        assert len(reference_records(r["record"] + "\n")[0]) == r["record_fields"]


def test_one_pass_landing_stores_records_and_rejects(spark, data_root, scratch):
    drops = spark.read.parquet(os.path.join(data_root, "sf0.01", "csv_drops.parquet"))
    raw_path, rejects_path = land_with_rejects(spark, drops, os.path.join(scratch, "run"))
    as_set = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert as_set(reject_part(spark.read.parquet(rejects_path))) == as_set(reject_report(drops))
    assert as_set(landed_part(spark.read.parquet(raw_path))) == as_set(land_records(drops))


def test_one_pass_landing_of_rejected_files_only(spark, scratch):
    # A made-up delivery whose only file lacks the giro column.
    body = ",".join(c for c in REQUIRED_COLUMNS if c != "giro") + "\n" + ",".join(["1"] * 11) + "\n"
    drops = spark.createDataFrame([(7, "made-up.csv", None, body)], SCHEMA)
    raw_path, rejects_path = land_with_rejects(spark, drops, os.path.join(scratch, "run"))
    assert spark.read.parquet(raw_path).count() == 0
    rejects = reject_part(spark.read.parquet(rejects_path)).collect()
    assert [(r["drop_id"], list(r["missing_columns"]), r["overlong_records"]) for r in rejects] == [(7, ["giro"], 0)]


@pytest.mark.parametrize("split_bytes", ["256", "4096"])
def test_split_reading_matches_whole_file_parsing(spark, data_root, scratch, split_bytes):
    path = os.path.join(data_root, "sf0.001", "csv_drops.parquet")
    rows = spark.read.parquet(path).select("drop_id", "body").collect()
    # Made-up bodies: a literal quote inside an unquoted field, quoted line
    # breaks (LF and CRLF) near split boundaries, blank lines, no final ending.
    made_up = [
        'a,b,c\nx"y,"q\n\nr",z\n"",,"\r\n"\r\n\n1,2,3',
        "a,b\r\n" + "\r\n".join(f'{i},"line one\r\nline ""two"""' for i in range(40)) + "\r\n",
    ]
    bodies = {r["drop_id"]: r["body"] for r in rows}
    bodies.update({-(i + 1): b for i, b in enumerate(made_up)})
    folder = os.path.join(scratch, "files")
    os.makedirs(folder)
    for drop_id, body in bodies.items():
        with open(os.path.join(folder, f"d{drop_id}.csv"), "wb") as f:
            f.write(body.encode("utf-8"))
    settings = {"spark.sql.files.maxPartitionBytes": split_bytes, "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        got = {
            (os.path.basename(r["file_name"]), r["record_no"], tuple(r["fields"]))
            for r in read_records(spark, folder).collect()
        }
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    want = {
        (f"d{drop_id}.csv", no, tuple(fields))
        for drop_id, body in bodies.items()
        for no, fields in enumerate(reference_records(body))
    }
    assert got == want


def test_split_landing_matches_whole_file_landing(spark, data_root, scratch):
    drops = spark.read.parquet(os.path.join(data_root, "sf0.01", "csv_drops.parquet"))
    folder = os.path.join(scratch, "files")
    os.makedirs(folder)
    file_of = {}
    for r in drops.select("drop_id", "file_name", "body").collect():
        file_of[r["file_name"]] = f"d{r['drop_id']}.csv"
        file_of[r["drop_id"]] = f"d{r['drop_id']}.csv"
        with open(os.path.join(folder, f"d{r['drop_id']}.csv"), "wb") as f:
            f.write(r["body"].encode("utf-8"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes", None)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        raw_path, rejects_path = land_files_with_rejects(spark, folder, os.path.join(scratch, "run"))
        landed = landed_part(spark.read.parquet(raw_path)).collect()
        rejects = reject_part(spark.read.parquet(rejects_path)).collect()
    finally:
        if before is None:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        else:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    cols = [c for c in landed[0].asDict() if c not in ("file_name", "received_at")] if landed else []
    got = {(os.path.basename(r["file_name"]), *[r[c] for c in cols]) for r in landed}
    want = {(file_of[r["file_name"]], *[r[c] for c in cols]) for r in land_records(drops).collect()}
    assert got == want and len(landed) == len(want)
    got_rejects = {(os.path.basename(r["file_name"]), tuple(r["missing_columns"]), r["overlong_records"]) for r in rejects}
    want_rejects = {
        (file_of[r["drop_id"]], tuple(r["missing_columns"]), r["overlong_records"]) for r in reject_report(drops).collect()
    }
    assert got_rejects == want_rejects


def test_refresh_from_files_equals_refresh_from_bodies(spark, data_root, scratch):
    drops = spark.read.parquet(os.path.join(data_root, "sf0.001", "csv_drops.parquet"))
    folder = os.path.join(scratch, "files")
    os.makedirs(folder)
    for r in drops.select("drop_id", "body").collect():
        with open(os.path.join(folder, f"d{r['drop_id']}.csv"), "wb") as f:
            f.write(r["body"].encode("utf-8"))
    from_bodies = refresh.refresh(spark, drops, os.path.join(scratch, "a"), "run")
    from_files = refresh.refresh_files(spark, folder, os.path.join(scratch, "b"), "run")
    counts = lambda paths: {r["table_name"]: r["row_count"] for r in refresh.stored_row_counts(spark, paths).collect()}
    assert counts(from_files) == counts(from_bodies)
    # Arrival times differ (file times against the table's), so keys may be
    # numbered in another order; the members are the same.
    dim = lambda paths: sorted(map(tuple, spark.read.parquet(paths["dim_categoria"]).select("giro", "sector").collect()), key=str)
    assert dim(from_files) == dim(from_bodies)
    with pytest.raises(Exception):
        refresh.refresh_files(spark, os.path.join(scratch, "missing"), os.path.join(scratch, "c"), "run")


def test_long_quotes_open_quotes_and_byte_order_marks(spark):
    long = "x" * 500_000 + '"' * 2 + "y,\n" * 100_000
    bodies = ["\ufeffa,b,c\n" + f'1,"{long}",3\n', 'a,b,c\n4,"open,6\n7,8,9\n']
    df = spark.createDataFrame([(i, f"f{i}.csv", b) for i, b in enumerate(bodies)], "drop_id bigint, file_name string, body string")
    found = {(r["drop_id"], r["record_no"]): r["fields"] for r in deliveries.csv_scan(df).collect()}
    assert found[0, 0] == ["a", "b", "c"]
    assert found[0, 1] == ["1", long.replace('""', '"'), "3"]
    assert found[1, 1] == ["4", '"open', "6"] and found[1, 2] == ["7", "8", "9"]
    assert [(r["record_no"], r["defect"]) for r in deliveries.defective_records(df).collect()] == [(1, "quote")]
