"""Routing, header checks, line splitting and the incremental file loader."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest
from atelier.sources import landing

EQ_HEADER = landing.expected_header("equipments")
IV_HEADER = landing.expected_header("interventions")
T = dt.datetime(2025, 7, 1, 8, 0)

# Made-up landing bodies covering the awkward cases.
FILES = [
    ("interventions_a.csv", f"{IV_HEADER}\r\nIV1,WO1,Réglage,2025-07-01T10:00:00,1.5,0,82.5\r\nIV2,WO1,Soudure,2025-07-02T10:00:00,2,12,50\r\n"),
    ("interventions_b.csv", "\ufeff" + f"{IV_HEADER}\nIV3,WO2,Contrôle ,2025-07-03T10:00:00,abc,12.50 €,10\nIV4,WO2,X,2025-7-3 10:00,1,2,3\n\nIV5,too,few\n"),
    ("interventions_c.csv", f"{IV_HEADER},comment\r\nIV6,WO3,X,2025-07-03T10:00:00,1,2,3,\"a, b\"\r\n"),
    ("interventions_d.csv", ""),
    ("Interventions_e.CSV", f"{IV_HEADER}\nIV7,WO3,X,2025-07-03T10:00:00,1,2,3\n"),
    ("archive/interventions_f.csv", f"{IV_HEADER}\nIV8,WO3,X,2025-07-03T10:00:00,1,2,3\n"),
    ("equipments_h.csv", EQ_HEADER + "\r\n"),
    ("notes.txt", "hello\n"),
    ("equipments_i.csv", f"{EQ_HEADER}\r\nE1,N,T,L,M,MX,S,2020-01-01,Critique,En service\r\nE2,N,T,L,M,MX,S,01/02/2020,Standard,En service"),
]


@pytest.fixture()
def files(spark):
    rows = [(n, T, len(b.encode("utf-8")), b) for n, b in FILES]
    return spark.createDataFrame(rows, "file_name string, modified_at timestamp_ntz, size_bytes long, body string")


def test_manifest_routes_exactly(files):
    got = [(r.entity, r.file_name) for r in landing.stage_landing_manifest(files).collect()]
    assert got == [
        ("equipments", "equipments_h.csv"),
        ("equipments", "equipments_i.csv"),
        ("interventions", "interventions_a.csv"),
        ("interventions", "interventions_b.csv"),
        ("interventions", "interventions_c.csv"),
        ("interventions", "interventions_d.csv"),
    ]


def test_lines(files):
    lines = {(r.file_name, r.line_number): r.line for r in landing.route_landing_files(files).collect()}
    assert lines[("interventions_a.csv", 2)] == "IV2,WO1,Soudure,2025-07-02T10:00:00,2,12,50"
    assert lines[("interventions_b.csv", 3)] == ""
    assert ("interventions_a.csv", 3) not in lines
    assert lines[("equipments_i.csv", 2)].endswith("En service")
    assert not any(f == "equipments_h.csv" for f, _ in lines)


def test_headers(files):
    got = {r.file_name: (r.has_bom, r.header_ok, r.field_count, r.data_lines)
           for r in landing.validate_landing_headers(files).collect()}
    assert got["interventions_a.csv"] == (False, True, 7, 2)
    assert got["interventions_b.csv"] == (True, True, 7, 4)
    assert got["interventions_c.csv"] == (False, False, 8, 1)
    assert got["interventions_d.csv"] == (False, False, 0, 0)
    assert got["equipments_h.csv"] == (False, True, 10, 0)


def test_parse_rescues_and_quarantines(files):
    lines = landing.route_landing_files(files).where("file_name = 'interventions_b.csv'")
    rows, bad = landing.parse_lines(lines, "interventions")
    got = {r._line_number: r for r in rows.collect()}
    assert got[1].duration_hours is None and '"duration_hours":"abc"' in got[1]._rescued_data
    assert got[1].intervention_type == "Contrôle "
    assert got[2].started_at is None and "started_at" in got[2]._rescued_data
    assert sorted(r.line_number for r in bad.collect()) == [3, 4]


def _write(folder, name, body, when):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(body)
    os.utime(path, (when, when))


def test_lines_are_routed_without_splitting_the_body_for_each_line(files):
    plan = landing.route_landing_files(files)._jdf.queryExecution().optimizedPlan().toString()
    after_explode = plan.split("Generate")[0]
    assert "posexplode" in plan and "split(" not in after_explode
