"""Report queries against their DuckDB SQL statements, on the odd tables and a scale-factor set."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from borderweave.operators import reports
from borderweave.operators.ingest import VILLAGE_NAMES_SQL
from borderweave.plans import catalog

TABLES = ["midline_coverage", "original_boundaries", "survey_faces", "village_list"]

CASES = {
    "village_list_load": (catalog.village_list_load, VILLAGE_NAMES_SQL),
    "late_face_arrivals": (catalog.late_face_arrivals, reports.LATE_FACE_ARRIVALS_SQL),
    "survey_no_anomalies": (catalog.survey_no_anomalies, reports.SURVEY_NO_ANOMALIES_SQL),
    "multipart_villages": (catalog.multipart_villages, reports.MULTIPART_VILLAGES_SQL),
    "missing_original_boundaries": (catalog.missing_original_boundaries, reports.MISSING_ORIGINAL_BOUNDARIES_SQL),
    "face_area_check": (catalog.face_area_check, reports.FACE_AREA_CHECK_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _duck(base: str, sql: str, cols: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    return sorted(tuple(_norm(r[names.index(c)]) for c in cols) for r in rel.fetchall())


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_sql(spark, data_dir, which, name):
    base = os.path.join(data_dir, which)
    fn, sql = CASES[name]
    df = fn(spark, base)
    got = sorted(tuple(_norm(v) for v in r) for r in df.collect())
    assert got == _duck(base, sql, df.columns)
