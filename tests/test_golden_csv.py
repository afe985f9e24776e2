"""The edge-case delivery, end to end: parse, land, clean, model, query.

The file below is made up for the test; every line exercises one rule (null
markers, padding, quotes, embedded newline, impossible dates, repeated case
numbers, null members of natural keys).
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.operators.clean import cleaning_audit, clean_complaints
from starloom.operators.star import build_star
from starloom.plans.modelling import unresolved_by_giro
from starloom.plans.refresh import landed_as_rows
from starloom.sources.deliveries import land_records, reject_report

TAB, NBSP, LF = "\t", "\u00a0", "\n"

EDGE_CSV = "\n".join(
    [
        "_id,expediente,fecha_ingreso,anio_creacion,estado_procesal,razon_social,nombre_comercial,giro,sector,area_responsable,estado,motivo_reclamacion,extra",
        "1,E-01,2022-01-10,2022,No Conciliada,Zeta SA,Zeta,Luz,Energía,Centro,Jalisco,Cobro,x",
        f'2,E-02,2022-01-11,2022.0," No Conciliada ",Zeta SA{TAB},{NBSP}Zeta,Luz,Energía,Centro,Jalisco,Cobro,x',
        "3,,2022-01-12,2022,No Conciliada,Nadie SA,Nadie,Agua,Servicios,Sur,Colima,Fuga,x",
        "4,E-04,,2022,No Conciliada,Nadie SA,Nadie,Agua,Servicios,Sur,Colima,Fuga,x",
        "5,E-05,2022-01-13,2022,N/A,Nadie SA,Nadie,Agua,Servicios,Sur,Colima,Fuga,x",
        "6,E-06,2022-02-30,,No Conciliada,Alfa SA,,Tienda,Comercio,Norte,Sonora,Garantía,x",
        "7,E-07,2022-03-01,2022,Conciliada,Alfa SA,NULL,Tienda,Comercio,Norte,Sonora,NA,x",
        '8,E-08,2022-03-02,2022,"  ",Alfa SA," ",Tienda,Comercio,Norte,Sonora," NA ",x',
        "9,E-01,01/04/2022,2022,No Conciliada,ZETA SA,Zeta,Luz,Servicios,Centro,,Cobro,x",
        f'11," E-11 ",2022-05-01,2022,No Conciliada,"Beta ""B"", SA",Beta,,,Centro,Jalisco,"Dos{LF}líneas",x',
        "10,E-10,2022-05-02,2022,no conciliada,Gama  SA,Gama,Taller,Servicios,Sur,Oaxaca,Cobro,x",
    ]
) + "\n"

RECEIVED = dt.datetime(2022, 6, 1, 12, 0, 0)


@pytest.fixture(scope="module")
def drops(spark):
    return spark.createDataFrame(
        [(1, "entrega/2022/edge.csv", RECEIVED, EDGE_CSV)], "drop_id bigint, file_name string, received_at timestamp, body string"
    )


@pytest.fixture(scope="module")
def clean(spark, drops):
    return clean_complaints(landed_as_rows(land_records(drops))).cache()


@pytest.fixture(scope="module")
def star(clean):
    return build_star(clean)


def test_file_is_accepted_and_all_records_land(drops):
    assert reject_report(drops).count() == 0
    landed = land_records(drops).orderBy("src_line").collect()
    assert len(landed) == 11
    assert landed[9]["razon_social"] == 'Beta "B", SA'
    assert landed[9]["motivo_reclamacion"] == "Dos\nlíneas"
    assert landed[9]["expediente"] == " E-11 "
    assert landed[5]["nombre_comercial"] is None


def test_cleaning_counts(spark, drops):
    audit = cleaning_audit(landed_as_rows(land_records(drops))).first().asDict()
    assert audit == {
        "rows_read": 11,
        "rows_dropped": 3,
        "rows_kept": 8,
        "kept_null_date": 2,
        "kept_null_year": 1,
        "kept_empty_status": 1,
    }


def _rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy(cols[0]).collect()]


def test_dimensions(star):
    assert _rows(star["dim_proveedor"], ["proveedor_id", "razon_social", "nombre_comercial"]) == [
        (1, "Zeta SA", "Zeta"),
        (2, "Alfa SA", None),
        (3, "Alfa SA", ""),
        (4, "ZETA SA", "Zeta"),
        (5, 'Beta "B", SA', "Beta"),
        (6, "Gama  SA", "Gama"),
    ]
    assert _rows(star["dim_ubicacion"], ["ubicacion_id", "estado", "area_responsable"]) == [
        (1, "Jalisco", "Centro"),
        (2, "Sonora", "Norte"),
        (3, None, "Centro"),
        (4, "Oaxaca", "Sur"),
    ]
    assert _rows(star["dim_categoria"], ["categoria_id", "giro", "sector"]) == [
        (1, "Luz", "Energía"),
        (2, "Tienda", "Comercio"),
        (3, "Luz", "Servicios"),
        (4, None, None),
        (5, "Taller", "Servicios"),
    ]
    assert _rows(star["dim_motivo"], ["motivo_id", "motivo_reclamacion"]) == [
        (1, "Cobro"),
        (2, "Garantía"),
        (3, None),
        (4, "NA"),
        (5, "Dos\nlíneas"),
    ]


def test_fact(star):
    midnight = lambda y, m, d: dt.datetime(y, m, d)
    cols = ["_id", "expediente", "fecha_ingreso", "anio_creacion", "estado_procesal",
            "proveedor_id", "ubicacion_id", "categoria_id", "motivo_id"]
    assert _rows(star["fact_quejas"], cols) == [
        (1, "E-01", midnight(2022, 1, 10), 2022, "No Conciliada", 1, 1, 1, 1),
        (2, "E-02", midnight(2022, 1, 11), 2022, "No Conciliada", 1, 1, 1, 1),
        (6, "E-06", None, None, "No Conciliada", 2, 2, 2, 2),
        (7, "E-07", midnight(2022, 3, 1), 2022, "Conciliada", 2, 2, 2, 3),
        (8, "E-08", midnight(2022, 3, 2), 2022, "", 3, 2, 2, 4),
        (9, "E-01", None, 2022, "No Conciliada", 4, 3, 3, 1),
        (10, "E-10", midnight(2022, 5, 2), 2022, "no conciliada", 6, 4, 5, 1),
        (11, " E-11 ", midnight(2022, 5, 1), 2022, "No Conciliada", 5, 1, 4, 5),
    ]


def test_top_unresolved(clean):
    counts = unresolved_by_giro(clean)
    top = counts.orderBy(F.col("total_quejas").desc(), F.col("giro").asc_nulls_last()).collect()
    assert [(r["giro"], r["total_quejas"]) for r in top] == [("Luz", 3), ("Tienda", 1), (None, 1)]


def test_failures(spark):
    def drop(body):
        return spark.createDataFrame([(1, "f.csv", RECEIVED, body)], "drop_id bigint, file_name string, received_at timestamp, body string")

    header = EDGE_CSV.split("\n")[0]
    missing = header.replace(",giro,sector", "")
    rejects = reject_report(drop(missing + "\n")).first()
    assert list(rejects["missing_columns"]) == ["giro", "sector"]
    renamed = header.replace(",giro,", ",Giro,")
    assert list(reject_report(drop(renamed + "\n")).first()["missing_columns"]) == ["giro"]
    surplus = EDGE_CSV + "12,E-12,2022-05-03,2022,Conciliada,A,B,C,D,E,F,G,x,surplus\n"
    assert reject_report(drop(surplus)).first()["overlong_records"] == 1
    assert land_records(drop(surplus)).count() == 0
    short = header + "\n1,E-01,2022-01-10\n"
    row = land_records(drop(short)).first()
    assert row["expediente"] == "E-01" and row["giro"] is None
    assert land_records(drop(header + "\n")).count() == 0
    bad_year = header + "\n1,E-01,2022-01-10,2022.5,No Conciliada,A,B,C,D,E,F,G,x\n"
    with pytest.raises(Exception, match="not a whole number"):
        clean_complaints(landed_as_rows(land_records(drop(bad_year)))).collect()


def test_reordered_columns_give_the_same_star(spark, drops, star):
    lines = EDGE_CSV.rstrip("\n").split("\n")
    import csv
    import io

    rows = list(csv.reader(io.StringIO(EDGE_CSV, newline="")))
    order = list(reversed(range(len(rows[0]))))
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\n")
    for r in rows:
        writer.writerow([r[i] for i in order])
    assert len(lines) > 1
    reordered = spark.createDataFrame(
        [(1, "entrega/2022/edge.csv", RECEIVED, out.getvalue())],
        "drop_id bigint, file_name string, received_at timestamp, body string",
    )
    again = build_star(clean_complaints(landed_as_rows(land_records(reordered))))
    for name in star:
        assert sorted(map(tuple, again[name].collect()), key=str) == sorted(map(tuple, star[name].collect()), key=str)


def test_files_on_disk_read_like_the_table(spark, scratch, star):
    import os

    from starloom.sources.deliveries import read_delivered_files, require_source

    folder = os.path.join(scratch, "entrega")
    os.makedirs(folder)
    with open(os.path.join(folder, "quejas_20220601_000.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(EDGE_CSV)
    drops = require_source(read_delivered_files(spark, folder))
    again = build_star(clean_complaints(landed_as_rows(land_records(drops))))
    for name in star:
        assert sorted(map(tuple, again[name].collect()), key=str) == sorted(map(tuple, star[name].collect()), key=str)
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        read_delivered_files(spark, os.path.join(scratch, "missing")).collect()
